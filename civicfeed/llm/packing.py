"""Fixed-length training sequences of documents that resemble each other.

Token ids are hashed into a document vector, which is projected to a few dimensions. Documents are sorted by
their place on a Hilbert curve through that space, so neighbours on the curve share vocabulary, and are laid end
to end in that order. Cuts fall wherever a sequence is full, so only the last sequence of a task has padding.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicfeed.llm.text import documents
from civicfeed.llm.token_records import in_chunks
from civicfeed.llm.tokens import encoder, tokenizer_path
from civicfeed.session import scratch_path

SEQUENCE_TOKENS = 2048
BUCKETS = 256
DIMENSIONS = 4
BITS = 8
# Pieces handed on at once, so that a task's memory does not grow with its documents.
BATCH_BYTES = 1 << 22
ENCODED = "doc_id long, doc_tokens long, width int, place array<double>, ids binary"
PIECES = ("doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


@functools.cache
def directions() -> np.ndarray:
    return np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS))


def project(ids: np.ndarray) -> np.ndarray:
    """The document's hashed token vector (damped counts, unit length) in ``DIMENSIONS`` random directions."""
    bucket = (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(24)
    vector = np.log1p(np.bincount(bucket, minlength=BUCKETS))
    return vector @ directions() / np.linalg.norm(vector)


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of integer ``cells`` (rows of coordinates below ``2 ** bits``).

    Skilling's transposed form: undo the curve's rotations from the highest bit down, Gray-encode, interleave.
    """
    x = cells.T.astype(np.int64).copy()
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(len(x)):
            turned = (x[i] >> b) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[i] ^= swap
            x[0] ^= np.where(turned, low, swap)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> b) & 1 == 1, (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> b) & 1
    return key


def _encode(batches: Iterator[pa.RecordBatch], path: str, end: int) -> Iterator[pa.RecordBatch]:
    import zstandard

    enc, squeeze = encoder(path), zstandard.ZstdCompressor(level=1)
    for batch in batches:
        doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for part in in_chunks(texts):
            data = enc.encode(texts[part], end)
            ids = [np.frombuffer(d, enc.dtype) for d in data]
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids[part], pa.int64()), pa.array(map(len, ids), pa.int64()),
                pa.array([enc.dtype.itemsize] * len(ids), pa.int32()),
                pa.array([project(i).tolist() for i in ids], pa.list_(pa.float64())),
                pa.array([squeeze.compress(d) for d in data], pa.binary())],
                ["doc_id", "doc_tokens", "width", "place", "ids"])


def _pack(batches: Iterator[pa.RecordBatch], length: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    import zstandard

    sequence, filled, rows, size = 0, 0, [], 0
    for batch in batches:
        *columns, packed = batch.columns
        for doc_id, total, width, task, data in zip(*(c.to_pylist() for c in columns), packed):
            ids = np.frombuffer(zstandard.decompress(data.as_buffer()), f"<u{width}")
            start = 0
            while start < total:
                piece = ids[start:start + length - filled].astype("<u4").tobytes()
                n = len(piece) // 4
                rows.append((doc_id, start, n, piece if keep_ids else None, zlib.crc32(piece), total,
                             (task << 40) + sequence, filled))
                start, filled = start + n, filled + n
                if filled == length:
                    sequence, filled = sequence + 1, 0
                size += len(piece) if keep_ids else 64
                if size >= BATCH_BYTES:
                    yield _pieces(rows)
                    rows, size = [], 0
    if rows:
        yield _pieces(rows)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 8
    kinds[3] = pa.binary()
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
        ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"])


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end: int = 1,
         keep_ids: bool = True, apart: bool = False) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of ``length`` token ids; one row per piece of a document.

    Each document is its text's ids and then ``end``; a null text counts as empty. ``start`` is the piece's place in
    its document, ``offset`` that in its sequence, ``ids`` its unsigned 32-bit little-endian ids. Rows with the
    same or no id are packed as separate documents. Texts are encoded once, into the shared folder.

    With ``apart``, rows that repeat a document (same id and tokens) go to further trips along the curve, one each, so
    no document follows its own copy unless a trip has no other document.
    """
    spark = docs.sparkSession
    store = scratch_path(spark, "packing")
    docs.select("doc_id", "text").mapInArrow(partial(_encode, path=tokenizer, end=end), ENCODED).write.parquet(store)
    encoded = spark.read.schema(ENCODED).parquet(store)
    axes = [F.col("place")[i] for i in range(DIMENSIONS)]
    stats = encoded.agg(*[f(a) for a in axes for f in (F.avg, F.stddev_pop)]).first()
    centre = np.array([m or 0.0 for m in stats[::2]])
    spread = np.array([s or 1.0 for s in stats[1::2]])

    @F.pandas_udf("long")
    def curve(place: pd.Series) -> pd.Series:
        z = (np.array(place.tolist()).reshape(-1, DIMENSIONS) - centre) / spread
        cells = np.clip((z + 3) / 6 * (1 << BITS), 0, (1 << BITS) - 1)  # three deviations to each side
        return pd.Series(hilbert_key(cells.astype(np.int64), BITS))

    placed = encoded.withColumn("curve", curve("place")).drop("place")
    if apart:
        placed = placed.groupBy(*placed.columns).agg(F.count("*").alias("copies")).withColumn(
            "trip", F.explode(F.sequence(F.lit(1), "copies")))
    order = ["trip", "curve"] if apart else ["curve"]
    ordered = (placed.repartitionByRange(*order, F.xxhash64("doc_id")).sortWithinPartitions(*order, "doc_id")
               .select("doc_id", "doc_tokens", "width", F.spark_partition_id().cast("long").alias("task"), "ids"))
    return ordered.mapInArrow(partial(_pack, length=length, keep_ids=keep_ids), PIECES)


def packing_query(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces in packed sequences of 2048 tokens, with a checksum for each piece."""
    return pack(documents(spark, base, "doc_id", "text"), tokenizer_path("byte_bpe_50k.json"), keep_ids=False).drop("ids")
