"""URL filtering with explicit rules and path templates.

Every host has a tree of path segments. Segments that vary (numbers, titles) become wildcards, branches with much the
same share of bad pages are merged, and a template is rejected when nearly all its labelled pages are bad. Labels come
from the explicit rules and, for other pages, from what the pages show.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from civicfeed.llm.page_labels import label_pages
from civicfeed.llm.text import ascii_lower
from civicfeed.operators.store import materialize
from civicfeed.sources.tables import read_table

# Host and start of the path, and what to do; the longest rule that fits wins.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
# A segment stays literal if it holds this share of the pages below its parent, and so many pages.
LITERAL_SHARE = 0.02
LITERAL_PAGES = 5
# Labelled pages of the overall share that every template counts besides its own.
PRIOR_PAGES = 10
REJECT_FROM = 0.9
# Deviations by which neighbouring branches must differ to stay apart.
APART = 2.0


def host_and_path(url: Column) -> list[Column]:
    """Lower-case host and path of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return [ascii_lower(F.regexp_extract(url, parts, 1)).alias("host"), F.regexp_extract(url, parts, 2).alias("path")]


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits columns host and path; null if none does."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(f"/{path}"))
        out = F.when(fits, rule).otherwise(out)
    return out


def with_templates(pages: DataFrame) -> DataFrame:
    """Add ``template``: the path's segments, variable ones as ``*``.

    Works down the tree, one level at a time, for as long as any node has the pages that a literal segment needs. Only the
    few frequent segments below a node stay literal, so tables of them are small.
    """
    pages = pages.withColumn("_rest", F.array_remove(F.split("path", "/"), "")).withColumn("template", F.lit(""))
    while True:
        pages = materialize(pages.withColumn("_segment", F.get("_rest", F.lit(0))))
        children = pages.filter("_segment is not null").groupBy("host", "template", "_segment").agg(F.count("*").alias("n"))
        parents = children.groupBy("host", "template").agg(F.sum("n").alias("total"))
        literal = materialize(children.filter(F.col("n") >= LITERAL_PAGES).join(parents, ["host", "template"]).filter(
            F.col("n") >= LITERAL_SHARE * F.col("total")).select("host", "template", "_segment", F.lit(True).alias("_literal")))
        if parents.filter(F.col("total") >= LITERAL_PAGES).isEmpty():
            return pages.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), F.size("_rest")))).drop("_rest", "_segment")
        step = F.when(F.col("_segment").isNull(), "").when(F.col("_literal"), F.concat(F.lit("/"), "_segment")).otherwise("/*")
        pages = pages.join(literal, ["host", "template", "_segment"], "left").withColumn(
            "template", F.concat("template", step)).withColumn(
            "_rest", F.slice("_rest", F.lit(2), F.size("_rest"))).drop("_literal", "_segment")


def template_purity(pages: DataFrame) -> DataFrame:
    """For each host and template with labels the smoothed share of bad ones, after merging similar branches.

    ``pages`` has host, template and blocked (true, false, or null where nothing is known). Unknown pages do not count.
    Branches of a host in order of their shares join their neighbour unless the shares clearly differ.
    """
    counts = pages.filter("blocked is not null").groupBy("host", "template").agg(
        F.count("*").alias("n"), F.count_if("blocked").alias("bad"))
    overall = counts.agg((F.sum("bad") / F.sum("n")).alias("prior"))
    smooth = (F.col("bad") + PRIOR_PAGES * F.col("prior")) / (F.col("n") + PRIOR_PAGES)
    order = Window.partitionBy("host").orderBy("share", "template")
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / F.col("n")) + F.sqrt(F.col("_share") * (1 - F.col("_share")) / F.col("_n"))
    branches = counts.join(F.broadcast(overall)).withColumn("share", smooth).withColumn("_share", F.lag("share").over(order)).withColumn(
        "_n", F.lag("n").over(order)).withColumn("_new", F.coalesce((F.col("share") - F.col("_share") > APART * spread).cast("int"), F.lit(0)))
    branches = branches.withColumn("branch", F.sum("_new").over(order))
    merged = branches.groupBy("host", "branch").agg(
        ((F.sum("bad") + PRIOR_PAGES * F.first("prior")) / (F.sum("n") + PRIOR_PAGES)).alias("purity"))
    return branches.select("host", "template", "branch").join(merged, ["host", "branch"]).drop("branch")


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, labels: DataFrame | None = None) -> DataFrame:
    """Add host, path, rule, template, purity and verdict to ``pages`` (page_id, url).

    Where a rule fits, the verdict is the rule's. Other pages are blocked if nearly all labelled pages of their template
    are bad. A page's label is its rule's verdict, else ``spam`` of ``labels`` (page_id, spam); of several labels for one
    page a bad one counts. Pages of templates without labels are allowed, as are URLs that are null or have no ``://``,
    whose host and path are empty.
    """
    action = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    parsed = pages.select("page_id", *host_and_path(F.col("url"))).withColumn("rule", matching_rule(rules)).withColumn(
        "blocked", action[F.col("rule")] == "block")
    if labels is not None:
        # No filter on the label: it would be pushed below the counts and repeat the work on each page's text.
        known = labels.groupBy("page_id").agg(F.max("spam").alias("spam"))
        parsed = parsed.join(known, "page_id", "left").withColumn("blocked", F.coalesce("blocked", "spam")).drop("spam")
    placed = with_templates(parsed)
    purity = template_purity(placed.filter("host != ''"))
    verdict = F.coalesce(action[F.col("rule")], F.when(F.col("purity") >= REJECT_FROM, "block").otherwise("allow"))
    return placed.join(purity, ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity")


def url_query(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on every page's URL, with templates learned from the rules and from what the pages show."""
    labels = label_pages(read_table(spark, base, "pages", "page_id", "html"))
    return judge_urls(read_table(spark, base, "pages", "page_id", "url"), labels=labels)
