"""Personal data in texts: strict patterns, and boosted trees over looser candidates.

Strict patterns with their checks (number ranges, check digits) give the base spans. Generators of high recall propose
further spans that may overlap them. Gradient-boosted trees learn from the base spans, and from written-out forms that
spell such data, how it is written and what stands around it. A threshold for each kind, calibrated on all candidates
held back, selects what else to redact.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicfeed.llm.text import documents, let
from civicfeed.operators.store import materialize

KINDS = ("email", "ip", "card", "phone")
# A match may begin where no such character stands before it, or where the match before it ended. This and the
# possessive quantifiers change no match; they keep long runs of characters from being tried again and again.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Looser forms: an at sign or dots in words or with spaces, and any run of seven or more digits with common separators.
LOOSE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)++",
    "number": r"[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+",
}
NEEDED = {"email": r"@|\(at\)|\[at\]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9]", "phone": r"\+[0-9]", "number": r"[0-9]"}
CONTEXT = 24
CONTEXT_WORDS = r"(?i)\b(?:tel|phone|call|fax|mobile|card|visa|account|mail|contact|ip|host|server)\b"
FEATURES = ["n_chars", "n_digits", "n_dots", "n_spaces", "n_hyphens", "brackets", "first_digit", "named", "joined_left", "joined_right"]
# Candidates the trees learn from at most, chosen by a hash of their document and place.
TRAINING_ROWS = 20_000
MIN_PRECISION = 0.95
MIN_SUPPORT = 20


def matches(text: Column, pattern: str, needed: str) -> Column:
    """Matches of ``pattern`` with their start and end (code points, end exclusive) and the text on both sides."""

    def placed(between: Column, found: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string,before:string,after:string>>").alias("out"))

        def step(acc: Column, i: Column) -> Column:
            begin = acc["at"] + F.length(between[i])
            end = begin + F.length(found[i])
            return F.struct(end.alias("at"), F.concat(acc["out"], F.array(F.struct(
                begin.alias("start"), end.alias("end"), found[i].alias("found"),
                F.right(between[i], F.lit(CONTEXT)).alias("before"), F.left(between[i + 1], F.lit(1)).alias("after")))).alias("out"))

        return F.when(F.size(found) > 0, F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, step)["out"])

    pieces = F.struct(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    return F.when(text.rlike(needed), let(pieces, lambda p: placed(p["between"], p["found"])))


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    def value(i: Column) -> Column:
        d = F.ascii(F.substr(number, i, F.lit(1))) - 48
        twice = (F.length(number) - i) % 2 == 1
        return F.when(twice, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def is_valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        part = lambda x: F.regexp_replace(x, "^0+(?=.)", "")
        return F.forall(F.split(found, r"\."), lambda x: (F.length(part(x)) <= 3) & (F.lpad(part(x), 3, "0") <= "255"))
    if kind == "card":
        return F.when(F.length(digits(found)).between(16, 19), passes_luhn(digits(found))).otherwise(False)
    if kind == "phone":
        return F.length(digits(found)).between(8, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Valid spans of the strict patterns: kind (its place in ``KINDS``), start and end, in that order."""
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return F.concat(*[F.coalesce(F.transform(
        F.filter(matches(text, PATTERNS[kind], NEEDED[kind]), _validity(kind)),
        _span(k)), none) for k, kind in enumerate(KINDS)])


def _validity(kind: str):
    return lambda m: is_valid(kind, m["found"])


def _span(k: int):
    return lambda m: F.struct(F.lit(k).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))


def spells(found: Column, kind: Column) -> Column:
    """Whether a loose match holds valid data once at signs and dots in words, or other separators, are normalised."""
    address = F.regexp_replace(F.regexp_replace(found, r" ?[(\[]at[)\]] ?", "@"), r" ?[(\[]dot[)\]] ?", ".")
    close = F.regexp_replace(found, " ", "")
    return F.when(kind == 0, address.rlike(PATTERNS["email"])).when(
        kind == 1, F.when(close.rlike(f"^{PATTERNS['ip']}$"), is_valid("ip", close)).otherwise(False)).when(
        kind == 2, is_valid("card", found)).otherwise(found.startswith("+") & is_valid("phone", found))


def _candidate(m: Column) -> Column:
    """A loose match with its kind, judged by its digits, and its features."""
    found = m["found"]
    count = lambda characters: F.length(F.regexp_replace(found, f"[^{characters}]", "")).cast("double")
    n = count("0-9")
    dots = count(".")
    kind = F.when(found.rlike(NEEDED["email"]), 0).when((dots == 3) & (n <= 12), 1).when(n >= 13, 2).otherwise(3)
    return F.struct(
        kind.alias("kind"), m["start"].alias("start"), m["end"].alias("end"), spells(found, kind).alias("spelled"), F.length(found).cast("double").alias("n_chars"),
        n.alias("n_digits"), dots.alias("n_dots"), count(" ").alias("n_spaces"), count("-").alias("n_hyphens"),
        count("()").alias("brackets"), (F.ascii(F.regexp_extract(found, "[0-9]", 0)) - 48).cast("double").alias("first_digit"),
        m["before"].rlike(CONTEXT_WORDS).cast("double").alias("named"),
        m["before"].rlike("[A-Za-z0-9]$").cast("double").alias("joined_left"),
        m["after"].rlike("^[A-Za-z0-9]").cast("double").alias("joined_right"))


def _train(cases: DataFrame) -> GBTClassificationModel | None:
    """Trees that tell personal data from other candidates; None if the cases hold only one of the two."""
    if cases.select("label").distinct().count() < 2:
        return None
    return GBTClassifier(maxIter=8, maxDepth=3, seed=1, featuresCol="features", labelCol="label").fit(cases)


def _thresholds(scored: DataFrame) -> dict[int, float]:
    """For each kind the lowest score, in steps of 0.05, from which nearly all candidates are personal data."""
    steps = scored.groupBy("kind", F.floor(F.col("score") * 20).alias("step")).agg(
        F.sum("label").alias("right"), F.count("*").alias("n")).collect()
    out = {}
    for kind in {r["kind"] for r in steps}:
        right = n = 0
        for r in sorted((r for r in steps if r["kind"] == kind), key=lambda r: -r["step"]):
            right, n = right + r["right"], n + r["n"]
            if right < MIN_PRECISION * n:
                break
            if n >= MIN_SUPPORT:
                out[kind] = r["step"] / 20
    return out


def find_personal_data(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text) its ``base`` spans and the ``added`` ones, each sorted by kind and start.

    Spans are structs of kind (place in ``KINDS``), start and end. A null text has none. No base span is ever dropped,
    and an added one never overlaps a base one. Without enough examples nothing is added.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    loose = F.concat(*[F.coalesce(F.transform(matches(text, p, NEEDED[k]), _candidate), F.array()) for k, p in LOOSE.items()])
    found = materialize(docs.select("doc_id", base_spans(text).alias("base"), loose.alias("loose")).withColumn(
        "row", F.monotonically_increasing_id()))
    exact = F.exists("base", lambda b: (b["start"] < F.col("c.end")) & (F.col("c.start") < b["end"]))
    cases = found.select("row", "base", F.explode("loose").alias("c")).select(
        "row", "c.*", exact.alias("covered")).withColumn("label", (F.col("covered") | F.col("spelled")).cast("double")).drop("spelled")
    cases = materialize(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(cases).drop(*FEATURES))
    share = min(1.0, TRAINING_ROWS / max(cases.count(), 1))
    draw = F.pmod(F.xxhash64("row", "start"), F.lit(1 << 30)) / (1 << 30)
    model = _train(cases.filter(draw < share).filter(F.col("start") % 3 != 0))
    added = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    if model is None:
        return found.select("doc_id", "base", added.alias("added"))
    scored = lambda rows: model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    limits = _thresholds(scored(cases.filter(F.col("start") % 3 == 0)))
    enough = F.lit(False)
    for kind, least in limits.items():
        enough = enough | ((F.col("kind") == kind) & (F.col("score") >= least))
    chosen = scored(cases.filter("not covered")).filter(enough).groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("added"))
    return found.join(chosen, "row", "left").select("doc_id", "base", F.coalesce("added", added).alias("added"))


def spelled(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def personal_data_query(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the base spans, and all spans."""
    found = find_personal_data(documents(spark, base, "doc_id", "text"))
    counts = [F.size(F.filter("base", _is_kind(k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(spelled(F.col("base")), 256).alias("base_sha256"),
                        spelled(F.sort_array(F.concat("base", "added"))).alias("spans"))


def _is_kind(k: int):
    return lambda s: s["kind"] == k
