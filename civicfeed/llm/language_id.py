"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A letter trigram is the product of its letters' vectors, each
rotated by its place, which gives nearly orthogonal vectors for different trigrams. A document is the sum of its
trigrams; a language's prototype is the sum of its documents, and the nearest prototype by cosine wins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicfeed.llm.text import documents, others

DIMENSIONS = 1024
CHUNK = 500_000
UNKNOWN = "und"
# Labelled documents of each language that training reads at most, chosen by a hash of their ids.
TRAINING_DOCS = 5_000


@functools.cache
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@functools.cache
def letter_vector(code: int) -> np.ndarray:
    """The letter's +1/-1 vector; 0 stands for anything between words."""
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def _slices(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Lower-cased texts in groups of about ``CHUNK`` characters; long texts in slices that overlap by two."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        text = f" {(text or '').lower()} "
        for start in range(0, max(1, len(text) - 2), CHUNK):
            rows.append(row)
            parts.append(text[start:start + CHUNK + 2])
            size += len(parts[-1])
            if size >= CHUNK:
                yield rows, parts
                rows, parts, size = [], [], 0
    if rows:
        yield rows, parts


def profiles(texts: list[str | None]) -> np.ndarray:
    """One row per text: the sum of the vectors of its letter trigrams (all zeros without letters)."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for rows, parts in _slices(texts):
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(letter_table()[codes], codes, 0).astype(np.int64)
        part = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        inside = (codes[1:-1] > 0) & (part[:-2] == part[2:])
        grams = (codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])[inside]
        if not len(grams):
            continue
        distinct, which = np.unique(grams, return_inverse=True)
        letters, at = np.unique(np.stack([distinct >> 42, distinct >> 21 & 0x1FFFFF, distinct & 0x1FFFFF]),
                                return_inverse=True)
        vectors = np.stack([letter_vector(int(c)) for c in letters])
        first, second, third = at.reshape(3, -1)
        bound = np.roll(vectors, 2, 1)[first] * np.roll(vectors, 1, 1)[second] * vectors[third]
        counts = np.bincount(part[1:-1][inside] * len(distinct) + which, minlength=len(parts) * len(distinct))
        np.add.at(out, rows, counts.reshape(len(parts), -1).astype(np.float32) @ bound.astype(np.float32))
    return out


def unit_rows(x: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(x, axis=1, keepdims=True)
    return np.divide(x, length, out=np.zeros_like(x), where=length > 0)


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        vectors = unit_rows(profiles(texts))
        for lang in set(langs):
            mine = vectors[[x == lang for x in langs]].sum(0, dtype=np.float64)
            sums[lang] = sums.get(lang, 0) + mine
    if sums:
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            ["lang", "vector"])


def train_prototypes(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS) -> dict[str, list[float]]:
    """Unit prototype vector of each language in ``labelled`` (doc_id, text, lang); rows without a language are ignored.

    The result has one vector per language, so its size does not depend on the number of documents.
    """
    labelled = labelled.filter(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, docs_per_language / n))])
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.filter(chance < share[F.col("lang")]).select("lang", "text")
    parts = sample.mapInArrow(_bundle, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("v"))
    found = {r["lang"]: r["v"] for r in sums.groupBy("lang").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "v"))), lambda x: x["v"]).alias("v")).collect()}
    return {k: unit_rows(np.array([v]))[0].tolist() for k, v in sorted(found.items())}


def _predict(batches: Iterator[pa.RecordBatch], prototypes: dict[str, list[float]]) -> Iterator[pa.RecordBatch]:
    names = np.array([*prototypes, UNKNOWN], object)
    matrix = np.array([*prototypes.values(), [0.0] * DIMENSIONS], np.float32)
    for batch in batches:
        vectors = unit_rows(profiles(batch.column("text").to_pylist()))
        cosines = vectors @ matrix.T
        best = np.where(vectors.any(1), cosines[:, :-1].argmax(1) if prototypes else len(names) - 1, len(names) - 1)
        score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(float)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in range(batch.num_columns - 1)), pa.array(names[best], pa.string()), pa.array(score)],
            [*batch.schema.names[:-1], "lang_pred", "score"])


def identify(docs: DataFrame, prototypes: dict[str, list[float]]) -> DataFrame:
    """Replace column ``text`` by ``lang_pred`` and ``score`` (cosine with the winning prototype, 0 to 1).

    Texts that are null or hold no letter get ``und`` and 0, as does every text when there are no prototypes.
    Other columns stay, but those called like a new one are replaced.
    """
    rest = others(docs, "text", "lang_pred", "score")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*rest).schema),
                        "lang_pred string", "score double"])
    return docs.select(*rest, "text").mapInArrow(partial(_predict, prototypes=prototypes), schema)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the document belongs to the fold that training leaves out."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds == fold


def language_query(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from training."""
    docs = documents(spark, base, "doc_id", "text", "lang").withColumn("held_out", held_out(F.col("doc_id"), 3, 1))
    return identify(docs.select("doc_id", "held_out", "text"), train_prototypes(docs.filter("not held_out")))
