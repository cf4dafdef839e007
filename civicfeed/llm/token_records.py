"""Token ids as length-delimited binary record files, with an offset index for shuffled reads.

File layout, all numbers little-endian: for each record an unsigned 64-bit length of the payload, an
unsigned 32-bit masked checksum of those eight bytes, the payload, and the masked checksum of the payload.
A payload holds the document's id (signed 64-bit), the bytes per token id (one byte: 2 or 4), a flag byte
(1 when the document has no id) and the token ids. Checksums are CRC-32, rotated and offset so that stored
checksums can be summed again without cancelling out.

Files hold documents in ascending id order, and the index lists for every record its file, byte offset,
length, token count and rank in the whole corpus, so a reader can fetch records in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from civicfeed.llm.shared_files import new_file, resolve
from civicfeed.llm.text import documents
from civicfeed.llm.tokens import encoder, tokenizer_path
from civicfeed.session import scratch_path

MASK_DELTA = 0xA282EAD8
HEAD = struct.Struct("<QI")
DOCUMENT = struct.Struct("<qBB")
BATCH_CHARS = 1 << 20
INDEX = "file string, part int, offset long, length long, doc_id long, n_tokens long"
DECODED = "file string, part int, doc_id long, ids_before long, n_tokens long, ids binary, ids_crc32 long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record as it stands in a file."""
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked_crc(size)), payload, struct.pack("<I", masked_crc(payload))))


def read_frames(stream, where: str = "") -> Iterator[bytes]:
    """Payloads from an open file, in order. Raises ValueError on a damaged or cut record."""
    while head := stream.read(HEAD.size):
        if len(head) < HEAD.size:
            raise ValueError(f"cut record header {where}")
        size, crc = HEAD.unpack(head)
        if crc != masked_crc(head[:8]):
            raise ValueError(f"damaged record length {where}")
        payload, tail = stream.read(size), stream.read(4)
        if len(payload) < size or len(tail) < 4 or struct.unpack("<I", tail)[0] != masked_crc(payload):
            raise ValueError(f"damaged record {where}")
        yield payload


def in_chunks(texts: list, limit: int = BATCH_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` of about ``limit`` characters, so that one call never encodes too much at once."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= limit:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def _write(batches: Iterator[pa.RecordBatch], folder: str, path: str, end: int) -> Iterator[pa.RecordBatch]:
    enc, at, out = encoder(path), 0, None
    for batch in batches:
        ids, parts, texts = (batch.column(i).to_pylist() for i in range(3))
        rows = []
        for part in in_chunks(texts):
            for doc_id, k, tokens in zip(ids[part], parts[part], enc.encode(texts[part], end)):
                if out is None:
                    uri, out = new_file(folder, ".records")
                record = frame(DOCUMENT.pack(doc_id or 0, enc.dtype.itemsize, doc_id is None) + tokens)
                out.write(record)
                rows.append((uri, k, at, len(record), doc_id, len(tokens) // enc.dtype.itemsize))
                at += len(record)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int32(), *[pa.int64()] * 4))],
                ["file", "part", "offset", "length", "doc_id", "n_tokens"])
    if out is not None:
        out.close()


def write_records(docs: DataFrame, folder: str, tokenizer: str, end: int = 1) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write record files below ``folder``; returns the offset index.

    Documents are range-partitioned and sorted by id, one file per task. A null text counts as empty, and
    each of several rows with the same or no id becomes a record of its own. The index is itself kept in ``folder``.
    """
    parts = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
             .select("doc_id", F.spark_partition_id().alias("part"), "text"))
    index = parts.select("doc_id", "part", "text").mapInArrow(
        partial(_write, folder=f"{folder}/files", path=tokenizer, end=end), INDEX)
    index.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def _read(batches: Iterator[pa.RecordBatch], keep_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            system, path = resolve(uri)
            rows, size, before = [], 0, 0
            with system.open_input_stream(path, buffer_size=1 << 20) as stream:
                for payload in read_frames(stream, f"in {uri}"):
                    doc_id, width, no_id = DOCUMENT.unpack_from(payload)
                    ids = np.frombuffer(payload, f"<u{width}", offset=DOCUMENT.size)
                    wide = ids.astype("<u4").tobytes()
                    rows.append((uri, part, None if no_id else doc_id, before, len(ids), wide if keep_ids else None,
                                 zlib.crc32(wide)))
                    before += len(ids)
                    size += len(wide) if keep_ids else 64
                    if size > 1 << 24:
                        yield _decoded(rows)
                        rows, size = [], 0
            if rows:
                yield _decoded(rows)


def _decoded(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                      ["file", "part", "doc_id", "ids_before", "n_tokens", "ids", "ids_crc32"])


def read_records(index: DataFrame, keep_ids: bool = True) -> DataFrame:
    """Every record of the files in ``index``, decoded and checked: ids as unsigned 32-bit numbers and their CRC-32."""
    files = index.groupBy("file").agg(F.first("part").alias("part"))
    return files.repartition("file").mapInArrow(partial(_read, keep_ids=keep_ids), DECODED)


def with_starts(records: DataFrame) -> DataFrame:
    """Add ``start``: the number of token ids of all records before this one, in file order.

    Records carry the count within their file; a small table with one row per file carries the totals on.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carry = records.groupBy("part").agg(F.sum("n_tokens").alias("_n")).select(
        "part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return records.join(carry, "part").withColumn("start", F.col("_before") + F.col("ids_before")).drop("_before")


def token_records_query(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token records and read them back: position, length and checksum of each document."""
    index = write_records(documents(spark, base, "doc_id", "text"), scratch_path(spark, "token-records"),
                          tokenizer_path("word_bpe_49k.json"))
    read = read_records(index, keep_ids=False)
    return with_starts(read).select("doc_id", "start", "n_tokens", "ids_crc32")
