"""Fetched documents as files: a page and a photo for each entity and fetch, with the key spelled out in the path.

Below the folder come the feed, the fetch time in microseconds and the entity key. Feed and key are in hexadecimal, a long key
over several levels, so that any key makes a valid path, also where file names ignore case.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEVEL_DIGITS = 200
PAGE, PHOTO = "page", "photo"


def document_folder(feed: str, key: str, micros: int) -> str:
    digits = key.encode().hex()
    levels = [digits[i:i + LEVEL_DIGITS] for i in range(0, len(digits), LEVEL_DIGITS)] or [""]
    return "/".join([f"f{feed.encode().hex()}", str(micros), *[f"k{level}" for level in levels]])


def _save(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    system, root = fs.FileSystem.from_uri(folder)
    for batch in batches:
        files = 0
        for feed, key, micros, body, content in zip(*(c.to_pylist() for c in batch.columns)):
            for name, data in ((PAGE, (body or "").encode()), (PHOTO, content)):
                if data:
                    path = f"{root}/{document_folder(feed, key, micros)}"
                    system.create_dir(path, recursive=True)
                    with system.open_output_stream(f"{path}/{name}") as out:
                        out.write(data)
                    files += 1
        yield pa.RecordBatch.from_arrays([pa.array([files], pa.int64())], ["files"])


def save_documents(details: DataFrame, folder: str) -> int:
    """Write the page and photo of every row of ``details`` as files below ``folder``; returns their number.

    Empty ones make no file. Saving a document again writes the same file again.
    """
    rows = details.select("feed", "entity_key", F.unix_micros("fetched_at").alias("micros"), "body", "content")
    return rows.mapInArrow(partial(_save, folder=folder), "files long").agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents saved below ``folder``: feed, entity_key, fetched_at, body (empty without a page) and content (the photo)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    part = lambda n: F.regexp_extract("path", r"/f([0-9a-f]*)/(-?\d+)/((?:k[0-9a-f]*/)+)(page|photo)$", n)
    text = lambda digits: F.decode(F.unhex(digits), "UTF-8")
    named = files.select(text(part(1)).alias("feed"), text(F.regexp_replace(part(3), "[k/]", "")).alias("entity_key"),
                         F.timestamp_micros(part(2).cast("long")).alias("fetched_at"), part(4).alias("kind"), F.col("content").alias("data"))
    of = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("data")))
    return named.groupBy("feed", "entity_key", "fetched_at").agg(
        F.coalesce(F.decode(of(PAGE), "UTF-8"), F.lit("")).alias("body"), of(PHOTO).alias("content"))
