"""What landed captures lack or have overtaken: days and pages still to fetch, records that were changed or withdrawn."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicfeed.operators.store import materialize
from civicfeed.plans.bulletin import bulletin_items
from civicfeed.plans.feeds import capture_gate
from civicfeed.sources.pages import page_manifest, with_record_list
from civicfeed.sources.tables import read_table

FEEDS = ("bulletin", "calls", "registry", "roster", "supervision")


def complete_captures(pages: DataFrame) -> DataFrame:
    """Every capture with its feed, the feed day of its lowest page, and whether it is ``complete``.

    A bulletin capture is complete when it reaches an empty page and has every page before that with records. Captures of
    the other feeds are complete unless :func:`civicfeed.plans.feeds.capture_gate` calls them failed.
    """
    days = pages.groupBy("capture_id").agg(F.first("feed").alias("feed"), F.min_by("feed_day", "page").alias("day"))
    listed = with_record_list(pages.filter("feed = 'bulletin'").select("capture_id", "page", "status", "body")).select(
        "capture_id", "page", F.coalesce(F.size("items"), F.lit(-1)).alias("n"))
    listed = materialize(listed)
    ends = listed.filter("n = 0").groupBy("capture_id").agg(F.min("page").alias("end"))
    before = listed.join(ends, "capture_id").filter("n > 0 AND page >= 1 AND page < end").select("capture_id", "page").distinct()
    filled = before.groupBy("capture_id").agg(F.count("*").alias("filled"))
    whole = ends.join(filled, "capture_id", "left").select("capture_id", (F.coalesce("filled", F.lit(0)) >= F.col("end") - 1).alias("whole"))
    gate = capture_gate(pages.filter("feed != 'bulletin'")).select("capture_id", (~F.col("failed")).alias("passed"))
    return days.join(whole, "capture_id", "left").join(gate, "capture_id", "left").select(
        "capture_id", "feed", "day", F.coalesce("whole", "passed", F.lit(False)).alias("complete"))


def fetch_gaps(pages: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Ranges still to fetch between two days, both included (by default the first and last that landed).

    Day rows merge consecutive days on which a feed has no complete capture. Page rows merge consecutive pages that a
    supervision capture's reported total calls for and that did not arrive.
    """
    first, last = pages.agg(F.min("feed_day"), F.max("feed_day")).first()
    start, end = F.lit(start or first).cast("date"), F.lit(end or last).cast("date")
    captures = materialize(complete_captures(pages))
    have = captures.filter("complete").select("feed", "day").distinct()
    wanted = pages.sparkSession.createDataFrame([(f,) for f in FEEDS], "feed string").filter(start <= end).select(
        "feed", F.explode(F.sequence(start, F.greatest(start, end))).alias("day"))
    missing = wanted.join(have, ["feed", "day"], "left_anti")
    run = F.date_sub("day", F.row_number().over(Window.partitionBy("feed").orderBy("day")))
    none = lambda kind: F.lit(None).cast(kind)
    days = missing.withColumn("run", run).groupBy("feed", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("missing")).select(
        "feed", none("string").alias("capture_id"), "first_day", "last_day", none("int").alias("first_page"), none("int").alias("last_page"), "missing")
    within = captures.filter((F.col("feed") == "supervision") & F.col("day").between(start, end)).select("capture_id")
    lacking = page_manifest(pages).filter("NOT present").join(within, "capture_id", "left_semi").select("capture_id", "page").distinct()
    run = F.col("page") - F.row_number().over(Window.partitionBy("capture_id").orderBy("page"))
    holes = lacking.withColumn("run", run).groupBy("capture_id", "run").agg(
        F.min("page").alias("first_page"), F.max("page").alias("last_page"), F.count("*").alias("missing")).select(
        F.lit("supervision").alias("feed"), "capture_id", none("date").alias("first_day"), none("date").alias("last_day"), "first_page",
        "last_page", "missing")
    return days.union(holes)


def withdrawn_records(pages: DataFrame) -> DataFrame:
    """Bulletin records that an earlier capture of a day lists and the latest complete one doesn't.

    ``state`` is changed when that capture has a record with the same key and source id, whose id is new_id, else withdrawn.
    last_seen is the time of the latest earlier capture that lists the record.
    """
    pages = pages.filter("feed = 'bulletin'")
    times = pages.groupBy("capture_id").agg(F.max("fetched_at").alias("at"))
    captures = materialize(complete_captures(pages).join(times, "capture_id"))
    latest = captures.filter("complete").groupBy("day").agg(F.max(F.struct("at", "capture_id")).alias("ref"))
    dated = captures.join(latest, "day").select("capture_id", F.col("day").alias("feed_day"), "at", "ref")
    records = bulletin_items(pages).filter("key IS NOT NULL").select("capture_id", "id", "key", "site_id")
    listed = materialize(records.join(dated, "capture_id"))
    now = listed.filter("capture_id = ref.capture_id")
    before = listed.filter(F.struct("at", "capture_id") < F.col("ref")).groupBy("feed_day", "id", "key").agg(
        F.max("at").alias("last_seen"), F.min("site_id").alias("site_id"))
    gone = before.join(now.select("feed_day", "id", "key").distinct(), ["feed_day", "id", "key"], "left_anti")
    renewed = now.filter("site_id != ''").groupBy("feed_day", "key", "site_id").agg(F.min("id").alias("new_id"))
    return gone.join(renewed, ["feed_day", "key", "site_id"], "left").select(
        "feed_day", "id", "key", F.when(F.col("new_id").isNull(), "withdrawn").otherwise("changed").alias("state"), "new_id", "last_seen")


def bulletin_withdrawn_query(spark: SparkSession, base: str) -> DataFrame:
    """Records that the insert-only arrest log keeps although they were changed or withdrawn."""
    return withdrawn_records(read_table(spark, base, "feed_pages"))


def fetch_gaps_query(spark: SparkSession, base: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Days and pages still to fetch."""
    return fetch_gaps(read_table(spark, base, "feed_pages"), start, end)
