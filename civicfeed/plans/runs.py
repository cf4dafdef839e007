"""Loader run history, schedules, captured logs and endpoint health checks as table jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from civicfeed.functions.values import parse_json
from civicfeed.operators.joins import bounded_broadcast
from civicfeed.operators.ordering import positions, top_n
from civicfeed.sources.tables import read_table

# Failures in a row that evict an endpoint.
EVICT_AFTER = 3
# Checks are folded in blocks of so many consecutive numbers.
BLOCK_CHECKS = 20_000


def derive_run_status(runs: DataFrame, restart_at: dt.datetime) -> DataFrame:
    """Settle run status: exit code 0 is SUCCESS, others FAILURE; runs still RUNNING that began
    before a restart become CANCELLED with exit code -1 and end time ``restart_at``."""
    at = F.lit(restart_at).cast("timestamp_ntz")
    cancelled = (F.col("status") == "RUNNING") & (F.col("start_time") < at)
    status = (F.when(cancelled, "CANCELLED")
              .when(F.col("exit_code").isNotNull(), F.when(F.col("exit_code") == 0, "SUCCESS").otherwise("FAILURE"))
              .otherwise(F.col("status")))
    return runs.select("run_id", status.alias("status"),
                       F.when(cancelled, F.lit(-1)).otherwise(F.col("exit_code")).alias("exit_code"),
                       F.when(cancelled, at).otherwise(F.col("end_time")).alias("end_time"))


def retain_last_runs(runs: DataFrame, logs: DataFrame | None = None, n: int = 5) -> tuple[DataFrame, DataFrame | None]:
    """Keep the ``n`` newest runs per job (ties by run id, newest first) and list trimmed runs' log lines.

    The rank filter becomes a per-partition top-n before the shuffle (window group limit), so a
    job with very many runs ships only ``n`` rows per partition.
    """
    w = Window.partitionBy("job_id").orderBy(F.desc("start_time"), F.desc("run_id"))
    ranked = runs.withColumn("_rn", F.row_number().over(w))
    kept = ranked.filter(F.col("_rn") <= n).drop("_rn")
    doomed_logs = None
    if logs is not None:
        doomed_logs = logs.join(kept.select("run_id"), "run_id", "left_anti")
    return kept, doomed_logs


def recent_runs(runs: DataFrame, jobs: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest runs (ties by run id, newest first) with job names and rank."""
    j = runs.join(bounded_broadcast(jobs.select("job_id", F.col("name").alias("job_name"))), "job_id")
    ranked = top_n(j, n, [F.desc("start_time"), F.desc("run_id")])
    return ranked.select("run_id", "job_name", "start_time", "end_time", "status", "exit_code",
                         F.col("rank").cast("int"))


def run_log(logs: DataFrame, run_id: int) -> DataFrame:
    """One run's lines in write order with their 1-based position."""
    one = logs.filter(F.col("run_id") == run_id).select("run_id", "log_id", "log_text", "created_at")
    return positions(one, ["run_id"], "log_id", "seq").select(
        "log_id", "log_text", "created_at", F.col("seq").cast("int"))


def tasks_with_jobs(tasks: DataFrame, jobs: DataFrame) -> DataFrame:
    j = tasks.join(bounded_broadcast(jobs.select("job_id", F.col("name").alias("job_name"))), "job_id")
    return j.select("task_id", "job_id", F.col("name").alias("task_name"), "job_name", "interval_minutes",
                    "enabled", "last_run", "next_run").orderBy("task_id")


def overdue_tasks(tasks: DataFrame, jobs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Enabled tasks of enabled jobs due at ``as_of`` and when each would next run."""
    at = F.lit(as_of).cast("timestamp_ntz")
    j = tasks.alias("t").join(bounded_broadcast(jobs.select("job_id", F.col("name").alias("job_name"),
                                                            F.col("enabled").alias("job_enabled"))), "job_id")
    due = j.filter(F.col("enabled") & F.col("job_enabled") & (F.col("next_run").isNull() | (F.col("next_run") <= at)))
    return due.select("task_id", "job_name", "next_run",
                      (at + F.make_dt_interval(F.lit(0), F.lit(0), F.col("interval_minutes"))).alias("due_next"))


def check_block(seq: str = "seq") -> Column:
    """Block of consecutive check numbers that ``seq`` falls into."""
    return F.floor(F.col(seq) / BLOCK_CHECKS)


def _streak(failures, evictions, last) -> Column:
    return F.struct(failures.cast("int").alias("failures"), evictions.cast("long").alias("evictions"),
                    last.cast("long").alias("last"))


def fold_blocks(blocks: DataFrame, key: str = "endpoint", evict_after: int = EVICT_AFTER) -> DataFrame:
    """Summaries of blocks of checks (key, block, ``checks``: array of seq and ok in order).

    ``ends`` holds, for each failure count that a block may start from, the count it ends with, its evictions and the
    last one. So blocks are folded on their own and joined later, and a late check only changes its own block.
    """
    def step(s: Column, c: Column) -> Column:
        evicted = ~c["ok"] & (s["failures"] == evict_after - 1)
        return _streak(F.when(c["ok"] | evicted, 0).otherwise(s["failures"] + 1),
                       s["evictions"] + evicted.cast("long"), F.when(evicted, c["seq"]).otherwise(s["last"]))

    ends = [F.aggregate("checks", _streak(F.lit(n), F.lit(0), F.lit(None)), step) for n in range(evict_after)]
    return blocks.select(key, "block", F.size("checks").cast("long").alias("n"),
                         F.element_at("checks", -1)["ok"].alias("healthy"), F.array(*ends).alias("ends"))


def join_blocks(folded: DataFrame, key: str = "endpoint") -> DataFrame:
    """Each key's final health, failure count, evictions and last eviction from the summaries of its blocks."""
    def step(s: Column, b: Column) -> Column:
        end = F.get(b["ends"], s["failures"])
        return _streak(end["failures"], s["evictions"] + end["evictions"], F.coalesce(end["last"], s["last"]))

    joined = folded.groupBy(key).agg(F.sum("n").alias("checks"), F.max_by("healthy", "block").alias("healthy"),
                                     F.sort_array(F.collect_list(F.struct("block", "ends"))).alias("blocks"))
    end = F.aggregate("blocks", _streak(F.lit(0), F.lit(0), F.lit(None)), step)
    return joined.select(key, "checks", "healthy", end.alias("end")).select(
        key, "checks", "healthy", "end.failures", "end.evictions", F.col("end.last").alias("last_evicted_seq"))


def failure_streaks(checks: DataFrame, key: str = "endpoint", order: str = "seq", evict_after: int = EVICT_AFTER) -> DataFrame:
    """Replay each key's checks in order: final health, failure count, evictions and last eviction.

    A success marks the key healthy and resets its count; a failure (or a check without outcome) marks it unhealthy
    and adds one; reaching ``evict_after`` evicts it and resets the count. ``order`` numbers are unique, so no task
    holds more than one block of a key, however many checks the key has.
    """
    check = F.struct(F.col(order).cast("long").alias("seq"), F.coalesce(F.col("ok").cast("boolean"), F.lit(False)).alias("ok"))
    blocks = checks.groupBy(key, check_block(order).alias("block")).agg(F.sort_array(F.collect_set(check)).alias("checks"))
    return join_blocks(fold_blocks(blocks, key, evict_after), key)


def success_rate(checks: DataFrame, key: str = "endpoint") -> DataFrame:
    """Checks, successes and whole-number success percentage per key and overall (key null)."""
    per = checks.groupBy(key).agg(F.count("*").alias("checks"), F.count_if("ok").alias("successes"))
    overall = per.agg(F.sum("checks").alias("checks"), F.sum("successes").alias("successes")).select(
        F.lit(None).cast("string").alias(key), F.coalesce("checks", F.lit(0)).cast("bigint").alias("checks"),
        F.coalesce("successes", F.lit(0)).cast("bigint").alias("successes"))
    both = per.unionByName(overall)
    rate = F.when(F.col("checks") > 0, F.floor(F.col("successes") * 100 / F.col("checks") + 0.5)).otherwise(0)
    return both.withColumn("rate", rate.cast("int"))


def run_outcomes_by_job(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per job: runs by status, whole-number failure percentage and the latest successful start."""
    per = runs.groupBy("job_id").agg(
        F.count("*").alias("runs"), F.count_if(F.col("status") == "SUCCESS").alias("successes"),
        F.count_if(F.col("status") == "FAILURE").alias("failures"),
        F.count_if(F.col("status") == "RUNNING").alias("running"),
        F.count_if(F.col("status") == "CANCELLED").alias("cancelled"),
        F.max(F.when(F.col("status") == "SUCCESS", F.col("start_time"))).alias("last_success"))
    j = jobs.select("job_id", "name").join(per, "job_id", "left")
    counts = ["runs", "successes", "failures", "running", "cancelled"]
    j = j.withColumns({c: F.coalesce(c, F.lit(0)).cast("bigint") for c in counts})
    pct = F.when(F.col("runs") > 0, F.floor(F.col("failures") * 100 / F.col("runs") + 0.5)).otherwise(0)
    return j.select("job_id", "name", *counts, pct.cast("int").alias("fail_pct"), "last_success")


def classify_log_lines(logs: DataFrame) -> DataFrame:
    """Display class by case-sensitive keyword: SUCCESS, then WARN, then ERROR, else info."""
    t = F.col("log_text")
    cls = (F.when(t.contains("SUCCESS"), "success").when(t.contains("WARN"), "warn")
           .when(t.contains("ERROR"), "error").otherwise("info"))
    return logs.select("log_id", "run_id", cls.alias("class"))


_ENDPOINT = r"(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}:\d+)"


def extract_endpoints(logs: DataFrame) -> DataFrame:
    """Distinct first ``ip:port`` per kept line, with the number of lines naming it.

    Lines are trimmed; empty lines, lines starting with ``#`` or ``Warning`` and lines
    containing ``IP`` are skipped.
    """
    from civicfeed.functions.text import strip_ws
    t = strip_ws(F.col("log_text"))
    kept = logs.select(t.alias("t")).filter(
        (F.length("t") > 0) & ~F.col("t").startswith("#") & ~F.col("t").startswith("Warning") & ~F.col("t").contains("IP"))
    found = kept.select(F.regexp_extract("t", _ENDPOINT, 1).alias("endpoint")).filter(F.col("endpoint") != "")
    return found.groupBy("endpoint").agg(F.count("*").alias("lines"))


def scan_line_list(lines: DataFrame, text: str = "log_text", key: str = "log_id") -> DataFrame:
    """Kept list lines: non-blank, not ``#`` comments; the trimmed text after the last ``://``."""
    from civicfeed.functions.text import strip_ws
    t = strip_ws(F.col(text))
    kept = lines.select(key, t.alias("t")).filter((F.length("t") > 0) & ~F.col("t").startswith("#"))
    return kept.select(key, strip_ws(F.substring_index("t", "://", -1)).alias("value"))


def task_config_values(tasks: DataFrame) -> DataFrame:
    """Each task's settings text decoded as JSON, or the raw text where it is not valid JSON."""
    v = parse_json("config_json")
    parsed = tasks.select("task_id", "config_json", v.alias("_v"))
    valid = F.col("_v").isNotNull()
    return parsed.select("task_id", F.coalesce(valid, F.lit(False)).alias("valid"),
                         F.when(valid, F.to_json("_v")).otherwise(F.col("config_json")).alias("config"))


def _json_object(c: str):
    """A JSON text column as a map of its top-level fields; anything but an object is empty."""
    m = F.try_variant_get(parse_json(c), "$", "map<string,variant>")
    return F.coalesce(m, F.create_map().cast("map<string,variant>"))


def merge_task_config(tasks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Effective settings: the job's defaults shallow-merged with the task's override (override wins).

    Null, empty, invalid or non-object JSON counts as the empty object; values keep their JSON type.
    """
    j = tasks.select("task_id", "job_id", "config_json").join(
        bounded_broadcast(jobs.select("job_id", "default_config")), "job_id")
    j = j.select("task_id", _json_object("default_config").alias("_b"), _json_object("config_json").alias("_o"))
    merged = F.map_concat(F.map_filter("_b", lambda k, v: ~F.map_contains_key(F.col("_o"), k)), F.col("_o"))
    return j.select("task_id", F.to_json(merged).alias("config"))


# ---- jobs over a folder of tables -------------------------------------------------------------

def _default_restart(runs: DataFrame) -> dt.datetime:
    """Default restart time: the latest run start (a restart after the last run began)."""
    return runs.agg(F.max("start_time")).first()[0]


def derive_run_status_query(spark: SparkSession, base: str, restart_at: dt.datetime | None = None) -> DataFrame:
    runs = read_table(spark, base, "job_runs")
    return derive_run_status(runs, restart_at or _default_restart(runs))


def retain_last_runs_query(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    return retain_last_runs(read_table(spark, base, "job_runs"), None, n)[0]


def recent_runs_query(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    return recent_runs(read_table(spark, base, "job_runs"), read_table(spark, base, "job_defs"), n)


def _busiest_run(logs: DataFrame) -> int:
    """Default run to show: the one with the most captured lines (ties by lowest id)."""
    return logs.groupBy("run_id").count().orderBy(F.desc("count"), "run_id").first()["run_id"]


def run_log_query(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    logs = read_table(spark, base, "run_log_lines")
    return run_log(logs, run_id if run_id is not None else _busiest_run(logs))


def tasks_with_jobs_query(spark: SparkSession, base: str) -> DataFrame:
    return tasks_with_jobs(read_table(spark, base, "job_tasks"), read_table(spark, base, "job_defs"))


def _default_as_of(tasks: DataFrame) -> dt.datetime:
    """Default check time: the latest scheduled next run."""
    return tasks.agg(F.max("next_run")).first()[0]


def overdue_tasks_query(spark: SparkSession, base: str, as_of: dt.datetime | None = None) -> DataFrame:
    tasks = read_table(spark, base, "job_tasks")
    return overdue_tasks(tasks, read_table(spark, base, "job_defs"), as_of or _default_as_of(tasks))


def endpoint_failure_streaks_query(spark: SparkSession, base: str) -> DataFrame:
    return failure_streaks(read_table(spark, base, "proxy_checks", "endpoint", "seq", "ok"))


def endpoint_success_rate_query(spark: SparkSession, base: str) -> DataFrame:
    return success_rate(read_table(spark, base, "proxy_checks", "endpoint", "ok"))


def run_outcomes_by_job_query(spark: SparkSession, base: str) -> DataFrame:
    return run_outcomes_by_job(read_table(spark, base, "job_runs"), read_table(spark, base, "job_defs"))


def classify_log_lines_query(spark: SparkSession, base: str) -> DataFrame:
    return classify_log_lines(read_table(spark, base, "run_log_lines"))


def extract_endpoints_query(spark: SparkSession, base: str) -> DataFrame:
    return extract_endpoints(read_table(spark, base, "run_log_lines", "log_text"))


def scan_line_list_query(spark: SparkSession, base: str) -> DataFrame:
    return scan_line_list(read_table(spark, base, "run_log_lines", "log_id", "log_text"))


def task_config_values_query(spark: SparkSession, base: str) -> DataFrame:
    return task_config_values(read_table(spark, base, "job_tasks"))


def merge_task_config_query(spark: SparkSession, base: str) -> DataFrame:
    return merge_task_config(read_table(spark, base, "job_tasks"), read_table(spark, base, "job_defs"))


# ---- reference SQL (DuckDB) for checking these jobs over the same tables ----------------------

DERIVE_RUN_STATUS_SQL = """
WITH p AS (SELECT max(start_time) AS restart_at FROM job_runs)
SELECT run_id,
  CASE WHEN status = 'RUNNING' AND start_time < p.restart_at THEN 'CANCELLED'
       WHEN exit_code IS NOT NULL THEN CASE WHEN exit_code = 0 THEN 'SUCCESS' ELSE 'FAILURE' END
       ELSE status END AS status,
  CASE WHEN status = 'RUNNING' AND start_time < p.restart_at THEN -1 ELSE exit_code END AS exit_code,
  CASE WHEN status = 'RUNNING' AND start_time < p.restart_at THEN p.restart_at ELSE end_time END AS end_time
FROM job_runs, p
"""

RETAIN_LAST_RUNS_SQL = """
SELECT run_id, job_id, start_time, end_time, status, exit_code FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY start_time DESC, run_id DESC) AS rn FROM job_runs)
WHERE rn <= 5
"""

RECENT_RUNS_SQL = """
SELECT r.run_id, j.name AS job_name, r.start_time, r.end_time, r.status, r.exit_code,
       CAST(row_number() OVER (ORDER BY r.start_time DESC, r.run_id DESC) AS INTEGER) AS rank
FROM job_runs r JOIN job_defs j USING (job_id)
ORDER BY r.start_time DESC, r.run_id DESC LIMIT 50
"""

RUN_LOG_SQL = """
WITH r AS (SELECT run_id FROM run_log_lines GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1)
SELECT log_id, log_text, created_at, CAST(row_number() OVER (ORDER BY log_id) AS INTEGER) AS seq
FROM run_log_lines WHERE run_id = (SELECT run_id FROM r)
"""

TASKS_WITH_JOBS_SQL = """
SELECT t.task_id, t.job_id, t.name AS task_name, j.name AS job_name, t.interval_minutes, t.enabled,
       t.last_run, t.next_run
FROM job_tasks t JOIN job_defs j USING (job_id) ORDER BY t.task_id
"""

OVERDUE_TASKS_SQL = """
WITH p AS (SELECT max(next_run) AS as_of FROM job_tasks)
SELECT t.task_id, j.name AS job_name, t.next_run, p.as_of + t.interval_minutes * INTERVAL 1 MINUTE AS due_next
FROM job_tasks t JOIN job_defs j USING (job_id), p
WHERE t.enabled AND j.enabled AND (t.next_run IS NULL OR t.next_run <= p.as_of)
"""

ENDPOINT_SUCCESS_RATE_SQL = """
WITH c AS (SELECT DISTINCT * FROM proxy_checks),
per AS (SELECT endpoint, count(*) AS checks, count(*) FILTER (WHERE ok) AS successes FROM c GROUP BY endpoint),
total AS (SELECT NULL::VARCHAR AS endpoint, coalesce(sum(checks), 0)::BIGINT AS checks,
                 coalesce(sum(successes), 0)::BIGINT AS successes FROM per),
u AS (SELECT * FROM per UNION ALL SELECT * FROM total)
SELECT endpoint, checks, successes,
       CAST(CASE WHEN checks > 0 THEN floor(successes * 100.0 / checks + 0.5) ELSE 0 END AS INTEGER) AS rate
FROM u
"""

ENDPOINT_FAILURE_STREAKS_SQL = """
WITH c AS (SELECT DISTINCT endpoint, seq, ok FROM proxy_checks),
p AS (SELECT *, row_number() OVER w AS pos, sum(ok::INT) OVER w AS seg FROM c
      WINDOW w AS (PARTITION BY endpoint ORDER BY seq ROWS UNBOUNDED PRECEDING)),
s AS (SELECT *, min(pos) OVER (PARTITION BY endpoint, seg) AS start FROM p),
k AS (SELECT *, CASE WHEN ok THEN 0 WHEN seg = 0 THEN pos ELSE pos - start END AS k FROM s),
e AS (SELECT *, (NOT ok AND k % 3 = 0) AS ev FROM k)
SELECT endpoint, count(*)::BIGINT AS checks, arg_max(ok, pos) AS healthy,
       CAST(arg_max(k, pos) % 3 AS INTEGER) AS failures, (count(*) FILTER (WHERE ev))::BIGINT AS evictions,
       (max(seq) FILTER (WHERE ev))::BIGINT AS last_evicted_seq
FROM e GROUP BY endpoint
"""

RUN_OUTCOMES_BY_JOB_SQL = """
WITH per AS (
  SELECT job_id, count(*) AS runs, count(*) FILTER (WHERE status = 'SUCCESS') AS successes,
         count(*) FILTER (WHERE status = 'FAILURE') AS failures, count(*) FILTER (WHERE status = 'RUNNING') AS running,
         count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
         max(start_time) FILTER (WHERE status = 'SUCCESS') AS last_success
  FROM job_runs GROUP BY job_id)
SELECT j.job_id, j.name, coalesce(runs, 0)::BIGINT AS runs, coalesce(successes, 0)::BIGINT AS successes,
       coalesce(failures, 0)::BIGINT AS failures, coalesce(running, 0)::BIGINT AS running,
       coalesce(cancelled, 0)::BIGINT AS cancelled,
       CAST(CASE WHEN coalesce(runs, 0) > 0 THEN floor(failures * 100.0 / runs + 0.5) ELSE 0 END AS INTEGER) AS fail_pct,
       last_success
FROM job_defs j LEFT JOIN per USING (job_id)
"""

CLASSIFY_LOG_LINES_SQL = """
SELECT log_id, run_id,
       CASE WHEN contains(log_text, 'SUCCESS') THEN 'success' WHEN contains(log_text, 'WARN') THEN 'warn'
            WHEN contains(log_text, 'ERROR') THEN 'error' ELSE 'info' END AS class
FROM run_log_lines
"""

# Leading/trailing whitespace as the loaders strip it (Unicode spaces and 0x1C-0x1F).
_SQL_EDGE_WS = r"'^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\pZ]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\pZ]+$'"

EXTRACT_ENDPOINTS_SQL = f"""
WITH t AS (SELECT regexp_replace(log_text, {_SQL_EDGE_WS}, '', 'g') AS t FROM run_log_lines),
k AS (SELECT t FROM t WHERE length(t) > 0 AND NOT starts_with(t, '#') AND NOT starts_with(t, 'Warning')
      AND NOT contains(t, 'IP')),
e AS (SELECT regexp_extract(t, '(\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}:\\d+)', 1) AS endpoint FROM k)
SELECT endpoint, count(*) AS lines FROM e WHERE endpoint <> '' GROUP BY endpoint
"""

SCAN_LINE_LIST_SQL = f"""
WITH t AS (SELECT log_id, regexp_replace(log_text, {_SQL_EDGE_WS}, '', 'g') AS t FROM run_log_lines)
SELECT log_id,
       regexp_replace(CASE WHEN contains(t, '://') THEN regexp_extract(t, '(?s)^.*://(.*)$', 1) ELSE t END,
                      {_SQL_EDGE_WS}, '', 'g') AS value
FROM t WHERE length(t) > 0 AND NOT starts_with(t, '#')
"""

TASK_CONFIG_VALUES_SQL = """
SELECT task_id, coalesce(json_valid(config_json), false) AS valid,
       CASE WHEN json_valid(config_json) THEN CAST(json(config_json) AS VARCHAR) ELSE config_json END AS config
FROM job_tasks
"""

# Settings text as a map of its top-level fields; null, empty, invalid or non-object JSON is empty.
_SETTINGS_MAP_SQL = ("CASE WHEN json_valid({c}) AND json_type({c}::JSON) = 'OBJECT' "
                     "THEN CAST({c}::JSON AS MAP(VARCHAR, JSON)) ELSE MAP {{}}::MAP(VARCHAR, JSON) END")

MERGE_TASK_CONFIG_SQL = f"""
SELECT t.task_id,
       CAST(to_json(map_concat({_SETTINGS_MAP_SQL.format(c='j.default_config')},
                               {_SETTINGS_MAP_SQL.format(c='t.config_json')})) AS VARCHAR) AS config
FROM job_tasks t JOIN job_defs j USING (job_id)
"""
