"""Runnable loads: compute, then write each output once.

Stored inputs are read from ``base`` (read-only); everything a job writes goes below ``out``:
appended parts named by run id (a rerun of the same run writes nothing twice), and complete
table versions published through a pointer (:mod:`civicfeed.operators.store`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicfeed.operators.dedup import keep_latest, semantic_dedup
from civicfeed.operators.merge import delete_keys, patch_columns
from civicfeed.operators.store import append_once, current_version, materialize, publish, read_current, read_parts
from civicfeed.plans import bulletin as B
from civicfeed.plans import calls as C
from civicfeed.plans import details as D
from civicfeed.plans import runs as R
from civicfeed.plans import upkeep as U
from civicfeed.plans.geocode import geocoder_for
from civicfeed.sources.pages import page_items
from civicfeed.sources.tables import read_table


class LoadFailed(RuntimeError):
    """A load gate failed: nothing fetched, nothing loaded, or error pages."""


def _with_appended(spark: SparkSession, stored: DataFrame, root: str, cols) -> DataFrame:
    parts = read_parts(spark, root)
    return stored if parts is None else stored.unionByName(parts.select(*cols))


def load_bulletin(spark: SparkSession, base: str, out: str, run_id: str, start: dt.date | None = None,
                  end: dt.date | None = None) -> dict:
    """Load landed bulletin pages into the arrest log.

    Writes: inserted rows (enriched before writing) appended once to ``out/arrest_log``; rejected
    records with their reason; the per-day load summary; the reconciliation of seen and stored
    keys with up to 50 missing keys and the count of the rest.
    """
    pages = read_table(spark, base, "feed_pages")
    stored = _with_appended(spark, read_table(spark, base, "arrest_log"), f"{out}/arrest_log", B.ARREST_COLUMNS)
    items = B.bulletin_items(pages).cache()
    rejected = items.filter(F.col("key").isNull() | F.col("invid").isNull()).withColumn(
        "reason", F.when(F.col("key").isNull(), "key_null").otherwise("invid_null"))
    append_once(rejected.select("capture_id", "page", "pos", "site_id", "key", "invid", "reason"),
                f"{out}/bulletin_rejects", run_id)
    classified = B.classify_records(items, stored.select(*B.KEY))
    append_once(B.load_summary(classified).withColumn("run_id", F.lit(run_id)), f"{out}/bulletin_summary", run_id)
    inserted = B.bulletin_inserts(pages, stored.select(*B.KEY), geocoder_for(spark, base))
    wrote = append_once(inserted, f"{out}/arrest_log", run_id)
    if start is None or end is None:
        lo, hi = pages.filter(F.col("feed") == "bulletin").agg(F.min("feed_day"), F.max("feed_day")).first()
        start, end = start or lo, end or hi
    after = _with_appended(spark, read_table(spark, base, "arrest_log"), f"{out}/arrest_log", B.ARREST_COLUMNS)
    rec = B.reconcile_range(items, after, start, end)
    sample, more = B.missing_sample(rec)
    append_once(sample, f"{out}/bulletin_missing", run_id)
    items.unpersist()
    return {"written": wrote, "more_missing": more.first()["more"]}


def load_calls(spark: SparkSession, base: str, out: str, run_id: str) -> bool:
    """Load landed call polls; geocode only inserted calls; fail when no page was fetched."""
    pages = read_table(spark, base, "feed_pages")
    if C.load_gate(pages).first()["failed"]:
        raise LoadFailed("no calls page was fetched")
    stored = _with_appended(spark, read_table(spark, base, "dispatch_calls", "id"), f"{out}/dispatch_calls", ["id"])
    _, rejected, per_rule = C.split_rejects(C.call_items(pages))
    append_once(rejected.select("capture_id", "page", "pos", "reasons"), f"{out}/calls_rejects", run_id)
    append_once(per_rule, f"{out}/calls_rejects_per_rule", run_id)
    return append_once(C.call_inserts(pages, stored, geocoder_for(spark, base)), f"{out}/dispatch_calls", run_id)


def sync_roster(spark: SparkSession, base: str, out: str) -> str:
    """Apply the snapshots that landed since the last run; publish roster, charge rows and counts per snapshot.

    Continues from the version published last. When a snapshot lands that is older than the last one applied, all landed
    ones are applied again to the first state. Incomplete snapshots (error status or empty list) never release anyone.
    """
    details = D.latest_roster_details(read_table(spark, base, "detail_pages"))
    snaps = materialize(D.roster_snapshots(read_table(spark, base, "feed_pages")))
    state, new, before = read_table(spark, base, "roster_state"), snaps, None
    if current_version(spark, f"{out}/roster"):
        applied = read_current(spark, f"{out}/roster_snapshots")
        unseen = snaps.join(applied.select("capture_id"), "capture_id", "left_anti")
        last = applied.agg(F.max(F.struct("fetched_at", "capture_id")).alias("l")).first()["l"]
        late = last and not unseen.filter(F.struct("fetched_at", "capture_id") < F.struct(*map(F.lit, last))).isEmpty()
        if not late:
            state, new, before = read_current(spark, f"{out}/roster"), unseen, applied
    version = publish(D.roster_sync(state, new, details), f"{out}/roster")
    publish(D.roster_charges(snaps, details), f"{out}/roster_charges")
    changes = D.roster_changes(state, new)
    if before is not None:
        done = before.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
        changes = before.unionByName(changes.withColumn("version", F.col("version") + done))
    publish(changes, f"{out}/roster_snapshots")
    return version


def load_supervision(spark: SparkSession, base: str, out: str, run_id: str) -> None:
    """Write summary rows for unseen numbers, detail rows from the latest accepted page and their
    charge rows; fail the run when records were listed but none loaded."""
    pages = read_table(spark, base, "feed_pages")
    details = read_table(spark, base, "detail_pages")
    summary = D.supervision_load(pages, details)
    if summary.isEmpty() and not page_items(pages.filter(F.col("feed") == "supervision")).isEmpty():
        raise LoadFailed("supervision records were listed but none loaded")
    seen = read_parts(spark, f"{out}/supervision_summary")
    new = summary if seen is None else summary.join(seen.select("OffenderNumber"), "OffenderNumber", "left_anti")
    append_once(new, f"{out}/supervision_summary", run_id)
    latest = keep_latest(D.supervision_details(details), ["OffenderNumber"], ["fetched_at"])
    publish(latest.drop("charges"), f"{out}/supervision_detail")
    publish(D.supervision_charges(pages, details), f"{out}/supervision_charges")


def update_calls(spark: SparkSession, base: str, out: str) -> str:
    """Publish the stored calls with close times from later polls and with ``geog``, the position of their projected coordinates.

    Calls that have a close time keep it, and a call without usable coordinates keeps its position.
    """
    calls = read_table(spark, base, "dispatch_calls")
    closed = patch_columns(calls, C.close_times(read_table(spark, base, "feed_pages"), calls), ["id"], ["closetime"], skip_nulls=True)
    placed = C.call_positions(closed)
    return publish(placed.withColumn("geog", F.coalesce("_ll", "geog")).select(*calls.columns), f"{out}/dispatch_calls_updated")


def rekey_arrests(spark: SparkSession, base: str, out: str) -> str:
    """Publish the arrest log under content ids, and the map from each to the former ids that it replaces."""
    arrests = read_table(spark, base, "arrest_log")
    publish(U.rekey_map(arrests), f"{out}/arrest_log_ids")
    return publish(U.rekey(arrests), f"{out}/arrest_log_rekeyed")


def backfill_event_times(spark: SparkSession, base: str, out: str) -> str:
    """Publish the arrest log with every missing event time filled (or marked failed)."""
    return publish(U.patch_event_times(read_table(spark, base, "arrest_log")), f"{out}/arrest_log_patched")


def clean_duplicates(spark: SparkSession, base: str, out: str) -> str:
    """Publish the arrest log without the rows semantic de-duplication drops, and the drop list."""
    kept, dropped = semantic_dedup(read_table(spark, base, "arrest_log"))
    publish(dropped, f"{out}/arrest_log_dropped")
    return publish(kept, f"{out}/arrest_log_deduped")


def delete_arrest_keys(spark: SparkSession, base: str, out: str, doomed: list[tuple[str, str]]) -> str:
    """Publish the arrest log without the given (id, key) pairs."""
    d = spark.createDataFrame(doomed, "id string, key string")
    return publish(delete_keys(read_table(spark, base, "arrest_log"), d, ["id", "key"]), f"{out}/arrest_log_deleted")


def trim_history(spark: SparkSession, base: str, out: str, n: int = 5) -> str:
    """Publish the run table trimmed to the newest ``n`` runs per job and the log without their lines."""
    kept, doomed = R.retain_last_runs(read_table(spark, base, "job_runs"), read_table(spark, base, "run_log_lines"), n)
    logs = read_table(spark, base, "run_log_lines").join(doomed.select("log_id"), "log_id", "left_anti")
    publish(logs, f"{out}/run_log_lines")
    return publish(kept, f"{out}/job_runs")
