"""All five loads in one run, and what each of them found, loaded, skipped and rejected."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicfeed.functions.text import strip_ws
from civicfeed.operators.merge import stored_keys
from civicfeed.operators.store import append_once, materialize
from civicfeed.plans import bulletin, calls, details, feeds, jobs
from civicfeed.plans.registry import load_registry
from civicfeed.sources.pages import jget, page_items
from civicfeed.sources.tables import read_table

REPORT = "feed string, found long, loaded long, skipped long, rejected long, failed boolean"


def _line(feed: str, counts: DataFrame, failed) -> DataFrame:
    """The report's row for ``feed`` from one row of counts (found, loaded, rejected); what is left was skipped."""
    whole = counts.select(*[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts.columns])
    return whole.select(F.lit(feed).alias("feed"), "found", "loaded", (F.col("found") - F.col("loaded") - F.col("rejected")).alias("skipped"),
                        "rejected", failed.alias("failed"))


def bulletin_counts(spark: SparkSession, base: str) -> DataFrame:
    days = bulletin.bulletin_load_summary_query(spark, base)
    return _line("bulletin", days.agg(F.sum("seen").alias("found"), F.sum("inserted").alias("loaded"), F.sum("rejected").alias("rejected")),
                 F.lit(False))


def calls_counts(spark: SparkSession, base: str) -> DataFrame:
    items = materialize(calls.with_reasons(calls.call_items(read_table(spark, base, "feed_pages"))).select("id", "ok"))
    new = items.filter("ok").select("id").distinct().join(stored_keys(read_table(spark, base, "dispatch_calls", "id"), ["id"]), "id", "left_anti")
    counts = items.agg(F.count("*").alias("found"), F.count_if(~F.col("ok")).alias("rejected")).join(new.agg(F.count("*").alias("loaded")))
    return _line("calls", counts, F.col("found") == 0)


def roster_counts(spark: SparkSession, base: str) -> DataFrame:
    items = details.roster_snapshots(read_table(spark, base, "feed_pages")).select("capture_id", "book_id")
    groups = items.groupBy("capture_id", "book_id").agg(F.count("*").alias("n"))
    named = F.col("book_id").isNotNull()
    return _line("roster", groups.agg(F.sum("n").alias("found"), F.count_if(named).alias("loaded"), F.sum(F.when(~named, F.col("n"))).alias("rejected")),
                 F.col("found") == 0)


def supervision_counts(spark: SparkSession, base: str) -> DataFrame:
    """Failed when records were listed but none loaded, or when none of the loaded offenders has a detail page."""
    items = page_items(read_table(spark, base, "feed_pages").filter("feed = 'supervision'"), keep=("capture_id",))
    blank = F.coalesce(F.length(strip_ws(jget("item", "$.OffenderNumber"))), F.lit(0)) == 0
    loaded = details.supervision_load_query(spark, base).agg(F.count("*").alias("loaded"), F.count_if("has_detail").alias("detailed"))
    counts = items.agg(F.count("*").alias("found"), F.count_if(blank).alias("rejected")).join(loaded)
    return _line("supervision", counts, (F.col("found") > 0) & ((F.col("loaded") == 0) | (F.col("detailed") == 0)))


def registry_counts(spark: SparkSession, base: str) -> DataFrame:
    outcomes = feeds.triage_payloads(read_table(spark, base, "detail_pages").filter("feed = 'registry'"))
    return _line("registry", outcomes.agg(F.count("*").alias("found"), F.count_if(F.col("outcome") == "ok").alias("loaded"),
                                          F.count_if(F.col("outcome") == "error").alias("rejected")), F.col("rejected") > 0)


COUNTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "bulletin": bulletin_counts, "calls": calls_counts, "roster": roster_counts, "supervision": supervision_counts, "registry": registry_counts}


def load_report_query(spark: SparkSession, base: str) -> DataFrame:
    """One row for each feed, also for those of which nothing landed."""
    lines = [count(spark, base) for count in COUNTS.values()]
    report = lines[0]
    for line in lines[1:]:
        report = report.unionByName(line)
    return report


def load_all(spark: SparkSession, base: str, out: str, run_id: str) -> DataFrame:
    """Run all five loads, each also when another failed, and write their report to ``out/load_report``.

    Raises :class:`civicfeed.plans.jobs.LoadFailed` at the end if any feed failed, naming the errors.
    """
    loads = {"bulletin": lambda: jobs.load_bulletin(spark, base, out, run_id), "calls": lambda: jobs.load_calls(spark, base, out, run_id),
             "roster": lambda: jobs.sync_roster(spark, base, out), "supervision": lambda: jobs.load_supervision(spark, base, out, run_id),
             "registry": lambda: load_registry(spark, base, out, run_id)}
    lines, errors = [], {}
    for feed, load in loads.items():
        line = (feed, 0, 0, 0, 0, True)
        try:
            line = tuple(COUNTS[feed](spark, base).first())
            load()
        except Exception as e:  # whatever stops one feed must not stop the others
            errors[feed] = f"{type(e).__name__}: {e}"
            line = (*line[:5], True)
        if line[5]:
            errors.setdefault(feed, "its counts show that the load failed")
        lines.append(line)
    append_once(spark.createDataFrame(lines, REPORT), f"{out}/load_report", run_id)
    if errors:
        raise jobs.LoadFailed("; ".join(f"{feed}: {error}" for feed, error in errors.items()))
    return spark.createDataFrame(lines, REPORT)
