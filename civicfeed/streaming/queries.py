"""Stream jobs over a folder of landed tables, run to completion, returning their final output.

Each call works in a new folder below the session's checkpoint root, so runs never share state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicfeed.operators.store import append_once, read_parts
from civicfeed.plans import calls as C
from civicfeed.plans.bulletin import BULLETIN_RECORDS_SQL
from civicfeed.plans.sql_parts import strip_sql
from civicfeed.plans.geocode import geocoder_for
from civicfeed.session import scratch_path
from civicfeed.sources.tables import table_path
from civicfeed.streaming.common import run_available, stream_table
from civicfeed.streaming.loads import (BulletinStream, CallsStream, HealthStream, RosterStream, append_log_lines,
                                       calls_stream_dedup)


def bulletin_stream_load_query(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    job = BulletinStream(spark, base, scratch_path(spark, "bulletin-stream"), geocoder_for(spark, base))
    job.run(max_files)
    return job.inserted().select("id", "key", "site_id", "invid", "name", "time", "charge", "location", "event_time",
                                 "lat", "lon")


def bulletin_late_rows_query(spark: SparkSession, base: str, days: int = 7, max_files: int | None = None) -> DataFrame:
    job = BulletinStream(spark, base, scratch_path(spark, "bulletin-lookback"), geocoder_for(spark, base), late_days=days)
    job.run(max_files)
    late = job.late()
    if late is None:
        return spark.createDataFrame([], "capture_id string, page int, pos int, id string, key string, feed_day date, lag int")
    return late.select("capture_id", "page", "pos", "id", "key", "feed_day", "lag")


def calls_stream_load_query(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    job = CallsStream(spark, base, scratch_path(spark, "calls-stream"), geocoder_for(spark, base))
    job.run(max_files)
    return job.inserted().select("id", "invid", "starttime", "agency", "address", "lat", "lon")


def calls_stream_dedup_query(spark: SparkSession, base: str, horizon_days: int = 7,
                             max_files: int | None = None) -> DataFrame:
    work = scratch_path(spark, "calls-dedup")
    src = stream_table(spark, table_path(base, "feed_pages"), max_files).filter(F.col("feed") == "calls")
    out = calls_stream_dedup(C.call_items(src).select("id", "capture_id", "page", "pos", "fetched_at"),
                             dt.timedelta(days=horizon_days))
    run_available(out, lambda df, bid: append_once(df, f"{work}/out", str(bid)), f"{work}/checkpoint")
    parts = read_parts(spark, f"{work}/out")
    return parts.select("id", "capture_id", "page", "pos", "fetched_at")


def endpoint_health_stream_query(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    job = HealthStream(spark, table_path(base, "proxy_checks"), scratch_path(spark, "endpoint-health"))
    job.run(max_files)
    return job.health()


def roster_snapshot_stream_query(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    job = RosterStream(spark, base, scratch_path(spark, "roster-stream"))
    job.run(max_files)
    return job.roster().select("book_id", "released_date", "arrest_date", "total_bond_amount")


def roster_stream_versions_query(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """What each snapshot changed as the stream applied it: inmates listed, inserted, updated, reopened and released."""
    job = RosterStream(spark, base, scratch_path(spark, "roster-stream"))
    job.run(max_files)
    return job.versions().drop("path")


def run_log_stream_query(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    work = scratch_path(spark, "run-log-stream")
    append_log_lines(spark, table_path(base, "run_log_lines"), f"{work}/logs", f"{work}/checkpoint", max_files)
    return spark.read.parquet(f"{work}/logs").select("log_id", "run_id", "line", "created_at")


# ---- statements of the final results in DuckDB SQL, used to test the streams above ---------------

RUN_LOG_STREAM_SQL = f"""
SELECT log_id, run_id, {strip_sql('log_text')} AS line, created_at
FROM run_log_lines WHERE length({strip_sql('log_text')}) > 0
"""

# Late records with the default lookback of seven days.
BULLETIN_LATE_ROWS_SQL = f"""
WITH recs AS ({BULLETIN_RECORDS_SQL}),
days AS (SELECT DISTINCT capture_id, feed_day, CAST(timezone('UTC', fetched_at) AS DATE) AS fetched_day
         FROM feed_pages WHERE feed = 'bulletin')
SELECT r.capture_id, r.page, r.pos, r.id, r.key, d.feed_day, CAST(date_diff('day', d.feed_day, d.fetched_day) AS INT) AS lag
FROM recs r JOIN days d USING (capture_id)
WHERE date_diff('day', d.feed_day, d.fetched_day) >= 7
"""
