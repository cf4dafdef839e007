"""Runnable loads write each output once and a replay changes nothing."""

import shutil
import tempfile

from pyspark.sql import functions as F

from civicfeed.operators.store import read_current
from civicfeed.plans import jobs


def _base(spark, data_dir):
    base = tempfile.mkdtemp(prefix="civicfeed-jobs-")
    for t in ("feed_pages", "detail_pages", "arrest_log", "dispatch_calls", "roster_state", "gazetteer", "gazetteer_towns", "address_rules",
              "place_aliases", "job_runs", "run_log_lines"):
        shutil.copy(f"{data_dir}/sf0.001/{t}.parquet", f"{base}/{t}.parquet")
    return base


def test_bulletin_and_calls_loads_are_idempotent(spark, data_dir):
    base = _base(spark, data_dir)
    out = tempfile.mkdtemp(prefix="civicfeed-out-")
    first = jobs.load_bulletin(spark, base, out, "run-1")
    assert first["written"]
    n = spark.read.parquet(f"{out}/arrest_log").count()
    assert n > 0
    assert not jobs.load_bulletin(spark, base, out, "run-1")["written"]
    jobs.load_bulletin(spark, base, out, "run-2")
    assert spark.read.parquet(f"{out}/arrest_log").count() == n
    jobs.load_calls(spark, base, out, "run-1")
    c = spark.read.parquet(f"{out}/dispatch_calls").count()
    jobs.load_calls(spark, base, out, "run-2")
    assert spark.read.parquet(f"{out}/dispatch_calls").count() == c


def test_published_versions(spark, data_dir):
    base = _base(spark, data_dir)
    out = tempfile.mkdtemp(prefix="civicfeed-out-")
    jobs.sync_roster(spark, base, out)
    r = read_current(spark, f"{out}/roster")
    assert r.count() == r.select("book_id").distinct().count()
    jobs.backfill_event_times(spark, base, out)
    patched = read_current(spark, f"{out}/arrest_log_patched")
    assert patched.filter("event_time IS NULL").count() == 0
    assert patched.count() == spark.read.parquet(f"{base}/arrest_log.parquet").count()
    jobs.trim_history(spark, base, out)
    runs = read_current(spark, f"{out}/job_runs")
    assert runs.groupBy("job_id").count().filter("count > 5").count() == 0


def test_roster_changes_per_snapshot(spark):
    """Inmates and snapshots made up for the test."""
    import datetime as dt

    from civicfeed.plans import details

    day = dt.datetime(2025, 1, 1)
    state = spark.createDataFrame([("A", None), ("B", day), ("C", None)], "book_id string, released_date timestamp_ntz")
    listed = {"s1": "AD", "s2": "DEBB", "s3": "E"}
    items = spark.createDataFrame([(c, day + dt.timedelta(days=int(c[1])), b) for c, ids in listed.items() for b in ids],
                                  "capture_id string, fetched_at timestamp, book_id string")
    got = {r.capture_id: (r.listed, r.inserted, r.updated, r.released)
           for r in details.roster_changes(state, items).collect()}
    assert got == {"s1": (2, 1, 1, 1), "s2": (3, 1, 2, 1), "s3": (1, 0, 1, 2)}


def test_all_loads_report_although_one_fails(spark, data_dir):
    """The calls feed is left out, so its load fails; the others still load."""
    import pytest

    from civicfeed.operators.buckets import read_rows
    from civicfeed.plans import calls, details, report

    base = _base(spark, data_dir)
    whole = {r.feed: r for r in report.load_report_query(spark, base).collect()}
    assert whole["calls"].loaded == calls.calls_load_query(spark, base).count()
    assert whole["supervision"].loaded == details.supervision_load_query(spark, base).count()
    assert all(r.found == r.loaded + r.skipped + r.rejected > 0 for r in whole.values())
    others, out = tempfile.mkdtemp(prefix="civicfeed-jobs-"), tempfile.mkdtemp(prefix="civicfeed-out-")
    shutil.copytree(base, others, dirs_exist_ok=True, ignore=shutil.ignore_patterns("feed_pages.parquet"))
    spark.read.parquet(f"{base}/feed_pages.parquet").filter("feed != 'calls'").write.parquet(f"{others}/feed_pages.parquet")
    with pytest.raises(jobs.LoadFailed, match="calls: LoadFailed: no calls page"):
        report.load_all(spark, others, out, "run-1")
    got = {r.feed: r for r in spark.read.parquet(f"{out}/load_report").collect()}
    assert got["calls"][:6] == ("calls", 0, 0, 0, 0, True)
    assert {f: r.found for f, r in got.items() if f != "calls"} == {f: r.found for f, r in whole.items() if f != "calls"}
    assert read_rows(spark, f"{out}/registrants").columns and read_current(spark, f"{out}/supervision_charges").columns


def test_supervision_gate_fires(spark, data_dir):
    """Listed records without any offender number stop the load."""
    import datetime as dt
    import json

    import pytest

    base, out = tempfile.mkdtemp(prefix="civicfeed-jobs-"), tempfile.mkdtemp(prefix="civicfeed-out-")
    shutil.copy(f"{data_dir}/sf0.001/detail_pages.parquet", f"{base}/detail_pages.parquet")
    at = dt.datetime(2025, 1, 1)
    spark.createDataFrame([("supervision", "c", at, at.date(), 1, 200, json.dumps({"data": [{"OffenderNumber": " "}]}))],
                          "feed string, capture_id string, fetched_at timestamp, feed_day date, page int, status int, body string"
                          ).write.parquet(f"{base}/feed_pages.parquet")
    with pytest.raises(jobs.LoadFailed, match="none loaded"):
        jobs.load_supervision(spark, base, out, "run-1")


def test_upkeep_jobs(spark, data_dir):
    base, out = _base(spark, data_dir), tempfile.mkdtemp(prefix="civicfeed-out-")
    jobs.update_calls(spark, base, out)
    before, after = spark.read.parquet(f"{base}/dispatch_calls.parquet"), read_current(spark, f"{out}/dispatch_calls_updated")
    assert after.schema.names == before.schema.names and after.count() == before.count()
    open_calls = lambda df: df.filter("closetime IS NULL").count()
    assert open_calls(after) <= open_calls(before)
    jobs.rekey_arrests(spark, base, out)
    assert read_current(spark, f"{out}/arrest_log_rekeyed").count() == read_current(spark, f"{out}/arrest_log_ids").count()
    jobs.clean_duplicates(spark, base, out)
    kept, dropped = (read_current(spark, f"{out}/arrest_log_{t}") for t in ("deduped", "dropped"))
    assert kept.join(dropped, ["id", "key"], "left_semi").isEmpty()
    gone = tuple(spark.read.parquet(f"{base}/arrest_log.parquet").select("id", "key").first())
    jobs.delete_arrest_keys(spark, base, out, [gone])
    assert read_current(spark, f"{out}/arrest_log_deleted").filter((F.col("id") == gone[0]) & (F.col("key") == gone[1])).isEmpty()
