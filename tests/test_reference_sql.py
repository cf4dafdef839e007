"""Each job with a SQL statement of its result is compared with that SQL run by DuckDB."""

import pytest

from civicfeed.plans import bulletin, calls, details, feeds, geocode, runs, upkeep
from civicfeed.streaming import queries as streams
from tests.compare import assert_same, duck

CASES = {
    "derive_run_status": (runs.derive_run_status_query, runs.DERIVE_RUN_STATUS_SQL),
    "retain_last_runs": (runs.retain_last_runs_query, runs.RETAIN_LAST_RUNS_SQL),
    "recent_runs": (runs.recent_runs_query, runs.RECENT_RUNS_SQL),
    "run_log": (runs.run_log_query, runs.RUN_LOG_SQL),
    "tasks_with_jobs": (runs.tasks_with_jobs_query, runs.TASKS_WITH_JOBS_SQL),
    "overdue_tasks": (runs.overdue_tasks_query, runs.OVERDUE_TASKS_SQL),
    "endpoint_success_rate": (runs.endpoint_success_rate_query, runs.ENDPOINT_SUCCESS_RATE_SQL),
    "endpoint_failure_streaks": (runs.endpoint_failure_streaks_query, runs.ENDPOINT_FAILURE_STREAKS_SQL),
    "run_outcomes_by_job": (runs.run_outcomes_by_job_query, runs.RUN_OUTCOMES_BY_JOB_SQL),
    "classify_log_lines": (runs.classify_log_lines_query, runs.CLASSIFY_LOG_LINES_SQL),
    "extract_endpoints": (runs.extract_endpoints_query, runs.EXTRACT_ENDPOINTS_SQL),
    "scan_line_list": (runs.scan_line_list_query, runs.SCAN_LINE_LIST_SQL),
    "check_primary_key": (upkeep.check_primary_key_query, upkeep.CHECK_PRIMARY_KEY_SQL),
    "duplicate_groups": (upkeep.duplicate_groups_query, upkeep.DUPLICATE_GROUPS_SQL),
    "semantic_dedup": (upkeep.semantic_dedup_query, upkeep.SEMANTIC_DEDUP_SQL),
    "enrichment_backlog": (upkeep.enrichment_backlog_query, upkeep.ENRICHMENT_BACKLOG_SQL),
    "latest_calls": (upkeep.latest_calls_query, upkeep.LATEST_CALLS_SQL),
    "delete_keys": (upkeep.delete_keys_query, upkeep.DELETE_KEYS_SQL),
    "extract_coordinates": (geocode.extract_coordinates_query, geocode.EXTRACT_COORDINATES_SQL),
    "flag_bad_addresses": (geocode.flag_bad_addresses_query, geocode.FLAG_BAD_ADDRESSES_SQL),
    "capture_pages_until_empty": (feeds.capture_pages_until_empty_query, feeds.CAPTURE_PAGES_UNTIL_EMPTY_SQL),
    "capture_gate": (feeds.capture_gate_query, feeds.CAPTURE_GATE_SQL),
    "page_manifest": (feeds.page_manifest_query, feeds.PAGE_MANIFEST_SQL),
    "registry_changed_since": (feeds.registry_changed_since_query, feeds.REGISTRY_CHANGED_SINCE_SQL),
    "narrative_time": (upkeep.narrative_time_query, upkeep.NARRATIVE_TIME_SQL),
    "event_time_backfill": (upkeep.event_time_backfill_query, upkeep.EVENT_TIME_BACKFILL_SQL),
    "patch_event_times": (upkeep.patch_event_times_query, upkeep.PATCH_EVENT_TIMES_SQL),
    "normalize_text": (upkeep.normalize_text_query, upkeep.NORMALIZE_TEXT_SQL),
    "parse_date_values": (upkeep.parse_date_values_query, upkeep.PARSE_DATE_VALUES_SQL),
    "bulletin_records": (bulletin.bulletin_records_query, bulletin.BULLETIN_RECORDS_SQL),
    "bulletin_load_summary": (bulletin.bulletin_load_summary_query, bulletin.BULLETIN_LOAD_SUMMARY_SQL),
    "bulletin_reconcile": (bulletin.bulletin_reconcile_query, bulletin.BULLETIN_RECONCILE_SQL),
    "load_with_rejects": (calls.load_with_rejects_query, calls.LOAD_WITH_REJECTS_SQL),
    "key_counts": (upkeep.key_counts_query, upkeep.KEY_COUNTS_SQL),
    "supervision_list_page": (details.supervision_list_page_query, details.SUPERVISION_LIST_PAGE_SQL),
    "run_log_stream": (streams.run_log_stream_query, streams.RUN_LOG_STREAM_SQL),
    "bulletin_late_rows": (streams.bulletin_late_rows_query, streams.BULLETIN_LATE_ROWS_SQL),
    "feed_freshness": (feeds.feed_freshness_query, feeds.FEED_FRESHNESS_SQL),
    "lookup_keys": (upkeep.lookup_keys_query, upkeep.LOOKUP_KEYS_SQL),
    "arrest_log_rekey": (upkeep.arrest_log_rekey_query, upkeep.ARREST_LOG_REKEY_SQL),
    "calls_close_times": (calls.calls_close_times_query, calls.CALLS_CLOSE_TIMES_SQL),
}

# Jobs whose SQL leaves some columns open or states JSON text that compares by parsed value:
# name -> (job, SQL, columns left open, JSON columns).
PARTIAL_CASES = {
    "page_records": (feeds.page_records_query, feeds.PAGE_RECORDS_SQL, (), ("record",)),
    "payload_triage": (feeds.payload_triage_query, feeds.PAYLOAD_TRIAGE_SQL, (), ("record",)),
    "bulletin_load": (bulletin.bulletin_load_query, bulletin.BULLETIN_LOAD_SQL, ("lat", "lon"), ()),
    "calls_load": (calls.calls_load_query, calls.CALLS_LOAD_SQL, ("lat", "lon"), ()),
    "supervision_load": (details.supervision_load_query, details.SUPERVISION_LIST_SQL, ("has_detail", "n_charges"), ()),
    "task_config_values": (runs.task_config_values_query, runs.TASK_CONFIG_VALUES_SQL, (), ("config",)),
    "merge_task_config": (runs.merge_task_config_query, runs.MERGE_TASK_CONFIG_SQL, (), ("config",)),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}"
    fn, sql = CASES[name]
    assert_same(fn(spark, base), duck(base), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PARTIAL_CASES))
def test_matches_reference_sql_where_fixed(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}"
    fn, sql, skip, json_cols = PARTIAL_CASES[name]
    assert_same(fn(spark, base), duck(base), sql, skip=skip, json_cols=json_cols)
