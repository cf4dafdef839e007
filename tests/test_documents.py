"""Documents saved as files come back as they were. Keys and pages are made up for the test."""

import datetime as dt
import tempfile

from civicfeed.sources.documents import save_documents, scan_documents


def test_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="civicfeed-test-")
    at = dt.datetime(2025, 3, 4, 5, 6, 7, 123456)
    keys = ["A", "a", "", "a/b", "..", "50% off", "é漢", "k" * 700, "k" * 100, "x.html"]
    rows = [("registry", k, at, 200, f"page of {k}\r\n\t<é>", b"\x00\xff" if n % 2 else None) for n, k in enumerate(keys)]
    rows += [("a/b", "A", at, 200, "other feed", None), ("roster", "A", at, 404, "", b"photo"), ("roster", "B", at, 404, "", None)]
    table = spark.createDataFrame(rows, "feed string, entity_key string, fetched_at timestamp, status int, body string, content binary")
    assert save_documents(table, folder) == 17
    save_documents(table, folder)
    got = sorted((r.feed, r.entity_key, r.fetched_at, r.body, r.content and bytes(r.content)) for r in scan_documents(spark, folder).collect())
    assert got == sorted((f, k, t, body, content) for f, k, t, _, body, content in rows if body or content)
