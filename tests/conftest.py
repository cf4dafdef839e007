import os

import pytest

from civicfeed.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores="4", shuffle_partitions=8, app="civicfeed-tests")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")
