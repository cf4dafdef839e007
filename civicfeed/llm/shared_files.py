"""Files in the shared folder that tasks write and read themselves: token records and model arrays.

Spark has no writer for raw binary files. Every attempt of a task writes under a name of its own and
reports that name in its output rows, so only files of successful attempts are ever read, and a lost
executor only costs its unfinished files.
"""

from __future__ import annotations

import mmap
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or an absolute local path."""
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create and open a new, uniquely named file in ``folder``."""
    uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, path = resolve(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path)


def map_array(uri: str, dtype: str) -> np.ndarray:
    """The file's values as a read-only array: memory-mapped from a mounted folder, else read whole."""
    system, path = resolve(uri)
    if isinstance(system, fs.LocalFileSystem):
        with open(path, "rb") as f:
            return np.frombuffer(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ), dtype=dtype)
    with system.open_input_file(path) as f:
        return np.frombuffer(f.read_buffer(), dtype=dtype)
