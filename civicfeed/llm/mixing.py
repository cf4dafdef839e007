"""Mixing sources with a temperature.

A source's weight is its share of all tokens raised to an exponent between 0 (all alike) and 1 (as they are).
Bisection finds the flattest mixture that repeats no source too often, or the one with a wanted entropy. Each source
then fills its token budget with whole permutations of its documents, and a last one cut where the budget ends.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from civicfeed.llm.text import documents, words
from civicfeed.operators.store import materialize

MAX_PASSES = 2.0
# Documents in each block of random keys, about, when looking for the place where a budget ends.
BLOCK_ROWS = 100_000


class Mixture(NamedTuple):
    """Exponent, and for each source its weight and how often the mixture goes through it."""

    exponent: float
    weights: dict[str, float]
    passes: dict[str, float]


def weights(tokens: dict[str, int], exponent: float) -> dict[str, float]:
    largest = max(tokens.values())
    raw = {s: (n / largest) ** exponent for s, n in tokens.items()}
    total = sum(raw.values())
    return {s: w / total for s, w in raw.items()}


def entropy(w: dict[str, float]) -> float:
    """Entropy as a share of the largest possible one."""
    return -sum(x * math.log(x) for x in w.values() if x) / math.log(len(w)) if len(w) > 1 else 1.0


def plan(tokens: dict[str, int], max_passes: float = MAX_PASSES, min_entropy: float | None = None) -> Mixture:
    """Mixture of sources with the given token counts.

    The budget is the least that uses every source whole, so no document is left out. Without ``min_entropy`` the
    exponent is the smallest for which no source is passed more than ``max_passes`` times; with it, the largest
    whose weights reach that entropy (a share of the largest possible one), if the limit on passes allows it.
    Sources without tokens are passed once.
    """
    full = {s: n for s, n in tokens.items() if n > 0}
    if not full:
        return Mixture(1.0, {}, {s: 1.0 for s in tokens})

    def passes(exponent: float) -> dict[str, float]:
        w = weights(full, exponent)
        each = {s: w[s] / n for s, n in full.items()}
        least = min(each.values())
        return {s: x / least for s, x in each.items()}

    def bisect(is_high) -> float:
        low, high = 0.0, 1.0
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (low, middle) if is_high(middle) else (middle, high)
        return high

    flattest = 0.0 if max(passes(0.0).values()) <= max_passes else bisect(lambda x: max(passes(x).values()) <= max_passes)
    exponent = flattest
    if min_entropy is not None:
        reached = 1.0 if entropy(weights(full, 1.0)) >= min_entropy else bisect(lambda x: entropy(weights(full, x)) < min_entropy)
        exponent = max(flattest, reached)
    return Mixture(exponent, weights(full, exponent), {s: 1.0 for s in tokens} | passes(exponent))


class Schedule(NamedTuple):
    """For each source: its passes, and the random key at which its last, partial pass ends (None: no such pass)."""

    passes: dict[str, float]
    ends: dict[str, int | None]


def source_name(source: Column) -> Column:
    """Text that stands for a source; a null source is one of its own."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def last_pass_key() -> Column:
    """Place of a document in its source's last permutation."""
    return F.xxhash64("doc_id", F.lit("last pass"))


def with_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and ``n_tokens`` (words) of ``docs``, written to the shared folder."""
    return materialize(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("n_tokens")))


def schedule(sized: DataFrame, max_passes: float = MAX_PASSES, min_entropy: float | None = None) -> Schedule:
    """How often and how far to go through each source. Collects one row for each source, never one for each document."""
    keyed = sized.select(source_name(F.col("source")).alias("s"), last_pass_key().alias("key"), "doc_id", "n_tokens")
    totals = {r["s"]: r for r in keyed.groupBy("s").agg(F.sum("n_tokens").alias("n"), F.count("*").alias("rows")).collect()}
    if not totals:
        return Schedule({}, {})
    passes = plan({s: r["n"] for s, r in totals.items()}, max_passes, min_entropy).passes
    budget = _by_source({s: float(round((p - math.floor(p + 1e-9)) * totals[s]["n"])) for s, p in passes.items()}, "double")
    bits = max(0, math.ceil(math.log2(max(r["rows"] for r in totals.values()) / BLOCK_ROWS)))
    keyed = keyed.withColumn("block", F.shiftright("key", 64 - bits) if bits else F.lit(0).cast("long"))
    earlier = Window.partitionBy("s").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = keyed.groupBy("s", "block").agg(F.sum("n_tokens").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # The budget ends within one block of each source; only that block is put in order.
    edge = blocks.filter((F.col("before") < budget[F.col("s")]) & (F.col("before") + F.col("n") >= budget[F.col("s")]))
    within = Window.partitionBy("s", "block").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    reached = keyed.join(edge.drop("n"), ["s", "block"]).withColumn(
        "before", F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    ends = {r["s"]: r["end"] for r in reached.filter(F.col("before") < budget[F.col("s")]).groupBy("s").agg(
        F.max("key").alias("end")).collect()}
    return Schedule(passes, {s: ends.get(s) for s in passes})


def _by_source(values: dict, kind: str) -> Column:
    return F.create_map(*[F.lit(x).cast(t) for s, v in values.items() for x, t in ((s, "string"), (v, kind))])


def mix(docs: DataFrame, plan: Schedule) -> DataFrame:
    """Rows of ``docs`` (doc_id, source) as often as the mixture uses them, with ``pass`` and ``place``.

    A row appears in every whole pass over its source, and in the partial one if its key comes before the budget's end,
    so no row is left out. Sorting by ``place`` interleaves the sources by their weights. Other columns stay,
    but those called ``pass`` or ``place`` are replaced.
    """
    if not plan.passes:
        return docs.withColumn("pass", F.lit(0)).withColumn("place", F.lit(0.0))
    source = source_name(F.col("source"))
    passes = _by_source(plan.passes, "double")[source]
    partial = F.coalesce(last_pass_key() <= _by_source(plan.ends, "long")[source], F.lit(False))
    times = F.floor(passes + 1e-9).cast("int") + partial.cast("int")
    random = F.pmod(F.xxhash64("doc_id", "pass"), F.lit(1 << 52)) / (1 << 52)
    return docs.withColumn("pass", F.explode(F.sequence(F.lit(0), times - 1))).withColumn(
        "place", (F.col("pass") + random) / passes)


def mixing_query(spark: SparkSession, base: str) -> DataFrame:
    """The mixture of all documents: each one's passes and its place in the interleaved order."""
    sized = with_sizes(documents(spark, base, "doc_id", "text", "source"))
    return mix(sized, schedule(sized))
