"""Exact duplicates through an extendible-hash index in the shared folder.

Texts are keyed by the leading bits of their digest. The directory doubles until no bucket holds more distinct keys
than its capacity, and two halves of a bucket that fit together share a page. Texts whose key occurs once are alone.
The others are looked up in the directory and compared byte for byte within their page, so different texts under one
key form a chain and never merge.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicfeed.llm.text import ascii_lower, documents
from civicfeed.operators.joins import bounded_broadcast
from civicfeed.session import scratch_path

KEY_BITS = 60
BUCKET_KEYS = 4096
# Keys (16 bytes a row) sent to every task to pick the texts to compare; more of them are joined by a shuffle.
SENT_KEYS = 500_000


def bucket_of(key: Column, depth: int, key_bits: int) -> Column:
    """Directory entry of ``key``: its leading ``depth`` bits."""
    return F.shiftright(key, key_bits - depth)


def build_directory(keys: DataFrame, capacity: int = BUCKET_KEYS, key_bits: int = KEY_BITS) -> tuple[int, DataFrame]:
    """Depth of the directory for distinct ``keys`` (key), and its entries: bucket, page, local depth and number of keys.

    Starts at the depth that evenly spread keys need and doubles while any bucket is overfull. Copies of a text
    share a key and so never split a bucket. A page is named after the first of its buckets.
    """
    depth = min(key_bits, max(0, math.ceil(math.log2(max(keys.count(), 1) / capacity))))
    while True:
        sizes = keys.groupBy(bucket_of(F.col("key"), depth, key_bits).alias("bucket")).agg(F.count("*").alias("n_keys"))
        if depth == key_bits or sizes.filter(F.col("n_keys") > capacity).isEmpty():
            break
        depth += 1
    pairs = sizes.groupBy(F.shiftright("bucket", 1).alias("pair")).agg(
        F.sum("n_keys").alias("together"), F.collect_list(F.struct("bucket", "n_keys")).alias("halves"))
    shared = (F.col("together") <= capacity) & F.lit(depth > 0)
    entries = pairs.select("pair", "together", F.explode("halves").alias("h")).select(
        "h.bucket", F.when(shared, F.shiftleft("pair", 1)).otherwise(F.col("h.bucket")).alias("page"),
        F.when(shared, depth - 1).otherwise(depth).alias("local_depth"), "h.n_keys")
    return depth, entries


def find_copies(docs: DataFrame, capacity: int = BUCKET_KEYS, key_bits: int = KEY_BITS) -> DataFrame:
    """For every row of ``docs`` (doc_id, text) the group of equal texts it belongs to.

    Texts are equal when they are the same after lower-casing A-Z; null counts as empty. The row with the largest
    doc_id stays; of rows that repeat that doc_id each is marked as kept, and a row without an id only stays in a group
    without ids. Adds keep_id, group_size, kept and text_sha256.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "exact-dedup")
    text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    keyed = docs.select("doc_id", text.alias("_text")).withColumn("text_sha256", F.sha2("_text", 256)).withColumn(
        "key", F.shiftright(F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long"), 60 - key_bits))
    keyed.drop("_text").write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    entries.groupBy("key").agg(F.count("*").alias("n")).write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    depth, directory = build_directory(keys, capacity, key_bits)
    directory.write.parquet(f"{folder}/directory")
    directory = spark.read.parquet(f"{folder}/directory").select("bucket", "page")
    chains = keys.filter("n > 1").withColumn("bucket", bucket_of(F.col("key"), depth, key_bits)).join(
        directory, "bucket").select("page", "key")
    chains.write.parquet(f"{folder}/chains")
    chains = bounded_broadcast(spark.read.parquet(f"{folder}/chains"), SENT_KEYS)
    # The text itself is a grouping key: equal bytes, not equal digests, make a group. Copies combine before the shuffle.
    groups = keyed.join(chains, "key").groupBy("page", "key", "text_sha256", "_text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).drop("_text")
    groups.repartitionByRange("page", "key").sortWithinPartitions("page", "key").write.parquet(f"{folder}/pages")
    index = spark.read.parquet(f"{folder}/pages").drop("page")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return entries.join(index, ["key", "text_sha256"], "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def exact_dedup_query(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the copy that stays, the size of its group and the digest of its text."""
    return find_copies(documents(spark, base, "doc_id", "text"))
