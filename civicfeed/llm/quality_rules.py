"""Quality rules learned as a decision list: an ordered set of readable threshold conditions.

Sequential covering learns one rule at a time from labelled documents. A rule grows condition by condition towards
documents of low quality, is pruned on labels held back for that, and is kept only if it is precise there; the
documents it covers are then set aside. The list becomes one conditional Spark expression.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicfeed.llm.text import SEPARATORS, documents, let, others, words
from civicfeed.operators.store import materialize
from civicfeed.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
# Learned from, in thousandths, so that thresholds read well and do not depend on the text's length.
SHARES = {"symbol_share": "n_symbols", "mark_share": "n_marks", "upper_share": "n_upper", "digit_share": "n_digits",
          "repeat_share": "n_repeat_words", "line_share": "n_dup_lines", "word_length": "word_chars", "variety": "n_distinct_words"}
BINS = 20
MAX_RULES = 8
MAX_CONDITIONS = 3
MIN_COVER = 5
MIN_PRECISION = 0.95


def count_matching(text: Column, characters: str) -> Column:
    """How many characters of ``text`` belong to the regular expression class ``characters``."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def repeated_words(w: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that the text holds at least twice."""

    def covered(hashes: Column) -> Column:
        at = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(at, lambda s: F.filter(s, lambda x, k: F.coalesce(
            (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]),
            F.get(s, k - 1)["h"] == x["h"], F.get(s, k + 1)["h"] == x["h"], F.lit(False))))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        gaps = let(starts, lambda s: F.transform(
            s, lambda x, k: F.least(F.lit(window), F.coalesce(F.get(s, k + 1) - x, F.lit(window)))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, x: total + x)

    single = F.transform(w, lambda x: F.xxhash64(x))
    runs = let(single, lambda s: F.transform(F.sequence(F.lit(1), F.size(s) - window + 1),
                                             lambda i: F.xxhash64(F.slice(s, i, window))))
    counted = let(runs, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))
    return F.when(F.size(w) > window, counted).otherwise(F.lit(0).cast("long"))


def with_measures(docs: DataFrame) -> DataFrame:
    """Replace column ``text``, and those called like a count, by the text's counts; a null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    rest = others(docs, "text", "n_words", *SHARES.values())
    return docs.select(*rest, text.alias("_text"), words(text).alias("_words"), lines.alias("_lines")).select(
        *rest,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("_text", SEPARATORS, "")).cast("long").alias("word_chars"),
        count_matching(F.col("_text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct_words"),
        count_matching(F.col("_text"), "!?").cast("long").alias("n_marks"),
        count_matching(F.col("_text"), "A-Z").cast("long").alias("n_upper"),
        count_matching(F.col("_text"), "0-9").cast("long").alias("n_digits"))


def share(name: str) -> Column:
    """The measure ``name`` of a document in thousandths of its words or characters."""
    whole = "n_words" if name in ("repeat_share", "line_share", "word_length", "variety") else "word_chars"
    return F.coalesce(F.floor(F.try_divide(F.col(SHARES[name]) * 1000, F.col(whole))), F.lit(0))


class Condition(NamedTuple):
    """``name`` is at least ``bound``, or below it."""

    name: str
    at_least: bool
    bound: int

    def column(self) -> Column:
        value = share(self.name)
        return value >= self.bound if self.at_least else value < self.bound

    def __str__(self) -> str:
        return f"{self.name} {'>=' if self.at_least else '<'} {self.bound}"


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _gain(bad: int, good: int, was_bad: int, was_good: int) -> float:
    """How much a condition concentrates bad documents, times how many it keeps."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(was_bad / (was_bad + was_good)))


def bounds_reached(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``value``."""
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda x: x <= value))


def _grow(rows: DataFrame, bounds: dict[str, list[int]]) -> Rule:
    """Add the condition of the largest gain until no good document is left. One aggregation for each condition."""
    rule: Rule = ()
    cells = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), bounds_reached(share(name), b).alias("bin"))
                                for name, b in bounds.items()]))
    while len(rule) < MAX_CONDITIONS:
        found = rows.filter(holds(rule)).select("bad", cells.alias("c")).groupBy("c.name", "c.bin").agg(
            F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect()
        one = [r for r in found if r["name"] == next(iter(bounds))]
        bad, good = sum(r["bad"] for r in one), sum(r["good"] for r in one)
        if not bad or not good:
            break
        options = []
        for name, b in bounds.items():
            for k, bound in enumerate(b, 1):
                above = [r for r in found if r["name"] == name and r["bin"] >= k]
                n_bad, n_good = sum(r["bad"] for r in above), sum(r["good"] for r in above)
                options.append((_gain(n_bad, n_good, bad, good), Condition(name, True, bound)))
                options.append((_gain(bad - n_bad, good - n_good, bad, good), Condition(name, False, bound)))
        gain, best = max(options)
        if gain <= 1e-9:
            break
        rule = (*rule, best)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """The leading part of ``rule`` that separates best on ``rows``, and the bad and good documents it covers there."""
    parts = [rule[:n] for n in range(1, len(rule) + 1)]
    counts = rows.agg(*[F.count_if(holds(p) & (F.col("bad") == b)) for p in parts for b in (1, 0)]).first()
    scored = [((counts[2 * i] - counts[2 * i + 1]) / max(counts[2 * i] + counts[2 * i + 1], 1), -i) for i in range(len(parts))]
    best = -max(scored)[1]
    return parts[best], counts[2 * best], counts[2 * best + 1]


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Decision list from measured documents with column ``bad`` (1 or 0); empty if nothing precise is found.

    All labelled rows count, through sums per range of values; no rows come to the driver. A third of the labels,
    chosen by a hash of the id, is held back for pruning.
    """
    steps = [i / BINS for i in range(BINS + 1)]
    cuts = labelled.groupBy("bad").agg(*[F.percentile_approx(share(n), steps, 2000).alias(n) for n in SHARES]).collect()
    bounds = {n: sorted({v for r in cuts for v in r[n]} - {0}) for n in SHARES}
    bounds = {n: b for n, b in bounds.items() if b}
    held_back = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    rules: list[Rule] = []
    while bounds and len(rules) < MAX_RULES:
        left = labelled
        for rule in rules:
            left = left.filter(~holds(rule))
        rule = _grow(left.filter(~held_back), bounds)
        if not rule:
            break
        rule, bad, good = _prune(left.filter(held_back), rule)
        if bad < MIN_COVER or bad < MIN_PRECISION * (bad + good):
            break
        rules.append(rule)
    return rules


def rejecting_rule(rules: list[Rule]) -> Column:
    """Text of the first rule that a measured document meets; null if none does."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(holds(rule), " and ".join(map(str, rule))).otherwise(out)
    return out


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures of every document (doc_id, text) with ``base_failed``, ``rule`` and ``kept``.

    Fixed rules reject texts of fewer than 20 words and those with more than three tenths of their words in
    repeated runs; learned rules reject what resembles documents labelled with quality 0. Labels without a document,
    or without a value, are ignored; without usable labels only the fixed rules act. Other columns of ``docs`` stay,
    but those called like a new one are replaced.
    """
    measured = materialize(with_measures(docs))
    bad = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 0, 1).otherwise(0)).alias("bad"))
    fixed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    open_cases = measured.filter(~fixed).select("doc_id", "n_words", *dict.fromkeys(SHARES.values()))
    labelled = materialize(open_cases.join(bad, "doc_id"))
    rules = learn_rules(labelled)
    return measured.withColumn("base_failed", fixed).withColumn("rule", rejecting_rule(rules)).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())


def quality_query(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document, with the rule that rejects it."""
    return judge(documents(spark, base, "doc_id", "text"), read_table(spark, base, "labels", "doc_id", "quality"))
