"""Corpus preparation: from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, base folder) and returns a DataFrame; all but the last
return the columns of ``documents``. ``run`` applies them one after the other and keeps every result as Parquet, so a
lost executor never sets the work back by more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicfeed.llm.exact_dedup import find_copies
from civicfeed.llm.mixing import mix, schedule, with_sizes
from civicfeed.llm.near_dedup import find_near_copies
from civicfeed.llm.packing import pack
from civicfeed.llm.quality_rules import judge
from civicfeed.llm.text import documents
from civicfeed.llm.tokens import tokenizer_path
from civicfeed.operators.store import materialize
from civicfeed.session import scratch_path
from civicfeed.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the fixed and the learned quality rules.

    The verdict is the text's, so rows that share an id or have none are judged each by their own text.
    """
    text_hash = F.xxhash64("text")
    verdicts = judge(docs.select("doc_id", "text", text_hash.alias("_hash")), read_table(spark, base, "labels", "doc_id", "quality"))
    good = verdicts.filter("kept").select(F.col("doc_id").alias("_id"), "_hash").distinct()
    return docs.join(good, F.col("doc_id").eqNullSafe(F.col("_id")) & (text_hash == F.col("_hash")), "left_semi")


def one_of_each(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of ``docs`` that ``find`` marks as ``kept``; it gets doc_id and text and returns a row for each doc_id.

    Where ids are missing or repeat, every row is numbered first and stands for itself, so no row is lost for want of
    an id and no two rows of a group stay because they share one.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.join(find(docs.select("doc_id", "text")).filter("kept").select("doc_id"), "doc_id", "left_semi")
    numbered = materialize(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("_doc")))
    found = find(numbered.select(F.struct("_doc.doc_id", "_row").alias("doc_id"), "_doc.text"))
    return numbered.join(found.filter("kept").select("doc_id._row"), "_row", "left_semi").select("_doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of equal texts."""
    return one_of_each(docs, find_copies)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each component of near-duplicates: texts that share four fifths of their shingles or more.

    Texts without words are near-duplicates of nothing and stay.
    """
    return one_of_each(docs, partial(find_near_copies, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the mixture of sources uses them; none is left out."""
    return mix(docs.select("doc_id", "source", F.struct("*").alias("_doc")), schedule(with_sizes(docs))).select("_doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pieces of documents in training sequences, with their token ids; repeats of a document lie apart."""
    return pack(docs, tokenizer_path("byte_bpe_50k.json"), apart=True)


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents below ``base``; each result is written to the shared folder and read again."""
    folder = scratch_path(spark, "corpus")
    docs = documents(spark, base)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
