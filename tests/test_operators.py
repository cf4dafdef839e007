"""Loading, de-duplication, ordering and run-history operators on small rows built here."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from civicfeed.operators.ordering import positions, prefix_sums
from civicfeed.plans import bulletin, calls, details, feeds, runs, upkeep
from civicfeed.sources.pages import page_manifest, pages_until_empty

PAGE_SCHEMA = "feed string, capture_id string, fetched_at timestamp, feed_day date, page int, status int, body string"
T0 = dt.datetime(2025, 11, 1, 8, 0)


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def _bulletin_row(rid, key, invid, desc="Taken into custody."):
    return {"id": rid, "key": key, "invid": invid, "name": "DOE, PAT", "time": "On 11/15/2025 at 11:00",
            "charge": "THEFT", "location": "100-BLK MAIN ST", "description": desc}


def test_insert_if_absent_composite_key(spark):
    recs = [_bulletin_row("555", "AR", 1001), _bulletin_row("555", "TC", 1002),
            _bulletin_row("555", "AR", 1001, desc="changed")]
    pages = _pages(spark, [("bulletin", "c1", T0, T0.date(), 1, 200, json.dumps({"rows": recs})),
                           ("bulletin", "c1", T0, T0.date(), 2, 200, '{"rows": []}')])
    target = spark.createDataFrame([], "id string, key string")
    classified = bulletin.classify_records(bulletin.bulletin_items(pages), target)
    counts = {r["outcome"]: r["count"] for r in classified.groupBy("outcome").count().collect()}
    assert counts == {"inserted": 2, "repeat": 1}
    inserted = bulletin.bulletin_inserts(pages, target)
    assert inserted.count() == 2
    assert inserted.filter(F.col("key") == "AR").first()["description"] == "Taken into custody."
    again = bulletin.bulletin_inserts(pages, target.unionByName(inserted.select("id", "key")))
    assert again.count() == 0


def test_rejects_and_summary_balance(spark):
    recs = [_bulletin_row("1", "AR", 1), _bulletin_row("2", None, 2), _bulletin_row("3", "AR", None),
            _bulletin_row("1", "AR", 1), _bulletin_row("4", "LW", 4)]
    pages = _pages(spark, [("bulletin", "c1", T0, T0.date(), 1, 200, json.dumps({"rows": recs}))])
    target = bulletin.bulletin_items(pages).filter(F.col("site_id") == "4").select("id", "key")
    s = bulletin.load_summary(bulletin.classify_records(bulletin.bulletin_items(pages), target)).first()
    assert (s["seen"], s["inserted"], s["stored"], s["repeats"], s["rejected"]) == (5, 1, 1, 1, 2)


def test_pages_until_empty_and_manifest(spark):
    rows = [("bulletin", "c1", T0, T0.date(), 1, 200, '{"rows": [{"id": 1}]}'),
            ("bulletin", "c1", T0, T0.date(), 2, 200, '{"rows": []}'),
            ("bulletin", "c1", T0, T0.date(), 3, 200, '{"rows": [{"id": 2}]}'),
            ("bulletin", "c2", T0, T0.date(), 1, 500, "<html>Server Error</html>"),
            ("bulletin", "c3", T0, T0.date(), 1, 200, '[{"id": 3}, {"id": 4}]'),
            ("supervision", "s1", T0, T0.date(), 1, 200, '{"recordsFiltered": 51, "data": [{"OffenderNumber": "1"}]}'),
            ("supervision", "s1", T0, T0.date(), 3, 200, '{"recordsFiltered": 51, "data": []}')]
    kept = pages_until_empty(_pages(spark, rows)).filter(F.col("feed") == "bulletin")
    assert sorted((r["capture_id"], r["page"], r["n_records"]) for r in kept.collect()) == [("c1", 1, 1), ("c3", 1, 2)]
    m = page_manifest(_pages(spark, rows), 25).orderBy("offset").collect()
    assert [(r["offset"], r["page"], r["present"]) for r in m] == [(0, 1, True), (25, 2, False), (50, 3, True)]


def test_payload_triage(spark):
    rows = [("registry", "a", T0, 404, ""), ("registry", "b", T0, 200, "[]"), ("registry", "c", T0, 200, '["x"]'),
            ("registry", "d", T0, 200, "7"), ("registry", "e", T0, 200, '[{"registrant": 1}, {"x": 2}]'),
            ("registry", "f", T0, 200, '{"registrant_id": "R1"}'), ("registry", "g", T0, 200, "not json"),
            ("registry", "h", T0, 503, '{"registrant_id": "R1"}')]
    d = spark.createDataFrame(rows, "feed string, entity_key string, fetched_at timestamp, status int, body string")
    got = {r["entity_key"]: (r["outcome"], r["record"])
           for r in feeds.triage_payloads(d).select("entity_key", "outcome", F.to_json("record_v").alias("record")).collect()}
    assert got == {"a": ("skipped", None), "b": ("skipped", None), "c": ("error", None), "d": ("error", None),
                   "e": ("ok", '{"registrant":1}'), "f": ("ok", '{"registrant_id":"R1"}'), "g": ("error", None),
                   "h": ("error", None)}


def _replay(seq_ok, evict_after=3):
    healthy, fails, evictions, last = False, 0, 0, None
    for s, ok in seq_ok:
        if ok:
            healthy, fails = True, 0
        else:
            healthy, fails = False, fails + 1
            if fails == evict_after:
                evictions, last, fails = evictions + 1, s, 0
    return healthy, fails, evictions, last


def test_failure_streaks_match_replay(spark):
    rnd = random.Random(7)
    rows, seq = [], 0
    plan = {"hot": 3000, "a": 40, "b": 7, "c": 1}
    for ep, n in plan.items():
        for _ in range(n):
            seq += rnd.randint(1, 3)
            rows.append((ep, seq, rnd.random() < 0.45))
    rows.append(("x", 10_000_001, False))
    rows.append(("x", 10_000_002, False))
    rows += [("y", 20_000_000 + i, ok) for i, ok in enumerate([False, False, True, False, False, False])]
    df = spark.createDataFrame(rows, "endpoint string, seq long, ok boolean")
    import civicfeed.operators.ordering as ordering
    old = ordering.BUCKET_ROWS
    try:
        ordering.BUCKET_ROWS = 64
        got = {r["endpoint"]: (r["healthy"], r["failures"], r["evictions"], r["last_evicted_seq"], r["checks"])
               for r in runs.failure_streaks(df).collect()}
    finally:
        ordering.BUCKET_ROWS = old
    by = {}
    for ep, s, ok in sorted(rows, key=lambda r: (r[0], r[1])):
        by.setdefault(ep, []).append((s, ok))
    exp = {ep: (*_replay(v), len(v)) for ep, v in by.items()}
    assert got == exp
    assert got["y"][2:4] == (1, 20_000_005)


def test_prefix_sums_across_buckets(spark):
    rows = [("g", i * 3, i % 5) for i in range(1000)] + [("h", 5, 2)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = sorted((r["g"], r["o"], r["run_v"]) for r in prefix_sums(df, ["g"], "o", ["v"], bucket_rows=37).collect())
    exp, acc = [], {}
    for g, o, v in sorted(rows):
        acc[g] = acc.get(g, 0) + v
        exp.append((g, o, acc[g]))
    assert got == exp
    pos = positions(df, ["g"], "o").filter(F.col("g") == "g").orderBy("o").select("pos").collect()
    assert [r["pos"] for r in pos] == list(range(1, 1001))


def test_retain_last_runs_and_status(spark):
    rows = [(i, 1, T0 + dt.timedelta(hours=i), None, "SUCCESS", 0) for i in range(1, 8)]
    rows += [(8, 2, T0, None, "RUNNING", None), (9, 2, T0 + dt.timedelta(days=2), None, "RUNNING", None),
             (10, 2, T0, T0, "RUNNING", 3)]
    r = spark.createDataFrame(rows, "run_id long, job_id long, start_time timestamp_ntz, end_time timestamp_ntz, "
                                    "status string, exit_code int")
    kept, _ = runs.retain_last_runs(r.filter("job_id = 1"), None, 5)
    assert sorted(x["run_id"] for x in kept.collect()) == [3, 4, 5, 6, 7]
    restart = T0 + dt.timedelta(days=1)
    st = {x["run_id"]: (x["status"], x["exit_code"], x["end_time"]) for x in runs.derive_run_status(r, restart).collect()}
    assert st[8] == ("CANCELLED", -1, restart)
    assert st[9] == ("RUNNING", None, None)
    assert st[10] == ("CANCELLED", -1, restart)
    assert st[1] == ("SUCCESS", 0, None)


def test_log_classes_and_settings(spark):
    logs = spark.createDataFrame([(1, 1, "ERROR then SUCCESS"), (2, 1, "Warning: slow"), (3, 1, "WARN x ERROR")],
                                 "log_id long, run_id long, log_text string")
    assert {r["log_id"]: r["class"] for r in runs.classify_log_lines(logs).collect()} == {1: "success", 2: "info", 3: "warn"}
    tasks = spark.createDataFrame([(1, 1, '{"concurrency": 25}'), (2, 1, "not json"), (3, 1, None), (4, 1, "[1]")],
                                  "task_id long, job_id long, config_json string")
    jobs = spark.createDataFrame([(1, '{"concurrency": 10, "days": 3, "opts": {"a": [1, "x"]}}')],
                                 "job_id long, default_config string")
    merged = {r["task_id"]: json.loads(r["config"]) for r in runs.merge_task_config(tasks, jobs).collect()}
    base = {"days": 3, "opts": {"a": [1, "x"]}}
    assert merged[1] == {"concurrency": 25, **base}
    assert merged[2] == merged[3] == merged[4] == {"concurrency": 10, **base}
    vals = {r["task_id"]: (r["valid"], r["config"]) for r in runs.task_config_values(tasks).collect()}
    assert vals[2] == (False, "not json") and vals[3] == (False, None) and vals[4] == (True, "[1]")


def test_call_batches_round_trip(spark, data_dir):
    calls = spark.read.parquet(f"{data_dir}/sf0.001/dispatch_calls.parquet")
    out = upkeep.call_batches(calls, size=7).collect()
    ids = []
    for r in out:
        arr = json.loads(r["payload"])
        assert 1 <= len(arr) == r["n"] <= 7
        assert set(arr[0]) == set(calls.columns)
        ids += [o["id"] for o in arr]
    assert sorted(ids) == sorted(x["id"] for x in calls.select("id").collect())
    assert len({r["batch_no"] for r in out}) == len(out)
    env = upkeep.call_batches(calls, size=500, envelope="records").first()
    assert "records" in json.loads(env["payload"])


# Page markup below is made up for the test.
SUPERVISION_PAGE = """<div class="label">Location:</div><div class="d-inline-flex"> North <b>Unit</b></div>
<table id="charges"><tbody>
<tr><td></td><td>Parole</td><td></td><td>Alder</td><td data-sort="20270301">soon</td></tr>
<tr><td>too short</td></tr>
</tbody></table>"""

ROSTER_PAGE = """<span id="mainContent_CenterColumnContent_lblTotalBoundAmount">No Bond</span>
<img id="x_imgPhoto" src="photos/1.jpg"/>
<table>
<tr><th>Charge</th><th>Status</th><th>Docket</th><th>Bond Amount</th></tr>
<tr><td>THEFT</td><td>PENDING</td><td>D1</td><td>$500.00</td></tr>
<tr><td>ILLEGAL DISCHARGE</td><td>PENDING</td><td>D2</td><td>N/A</td></tr>
<tr><td>Charge</td><td>Status</td><td>Docket</td><td>Bond Amount</td></tr>
</table>"""


def test_detail_pages(spark):
    schema = "feed string, entity_key string, fetched_at timestamp, status int, body string, content binary"
    d = spark.createDataFrame([("supervision", "0001", T0, 200, SUPERVISION_PAGE, None),
                               ("supervision", "0002", T0, 200, "<html><body>Record not found</body></html>", None),
                               ("roster", "B1", T0, 200, ROSTER_PAGE, bytearray(b"x" * 1981)),
                               ("roster", "B2", T0, 200, ROSTER_PAGE, bytearray(b"jpg"))], schema)
    sup = details.supervision_details(d).collect()
    assert len(sup) == 1
    s = sup[0]
    assert s["Location"] == "NorthUnit" and s["Offense"] is None
    assert [tuple(c) for c in s["charges"]] == [("Parole", None, "Alder", dt.date(2027, 3, 1))]
    ros = {r["entity_key"]: r for r in details.roster_details(d).collect()}
    assert ros["B1"]["total_bond"] == "0.00" and ros["B1"]["photo"] is None and ros["B2"]["photo"] == bytearray(b"jpg")
    assert ros["B1"]["photo_url"] == "photos/1.jpg" and ros["B1"]["name"] is None
    assert [c["charge"] for c in ros["B1"]["charges"]] == ["THEFT", "ILLEGAL DISCHARGE"]


def test_roster_sync_snapshot_rules(spark):
    state = spark.createDataFrame(
        [("A", "ANN", None), ("B", "BOB", None), ("C", "CY", dt.datetime(2025, 1, 1))],
        "book_id string, firstname string, released_date timestamp_ntz")
    for c, t in [("invid", "string"), ("lastname", "string"), ("middlename", "string"), ("disp_name", "string"),
                 ("age", "int"), ("dob", "timestamp_ntz"), ("sex", "string"), ("race", "string"),
                 ("arrest_date", "timestamp_ntz"), ("agency", "string"), ("disp_agency", "string"),
                 ("photo_data", "binary"), ("total_bond_amount", "string"), ("next_court_date", "timestamp_ntz"),
                 ("last_updated", "timestamp_ntz")]:
        state = state.withColumn(c, F.lit(None).cast(t))
    snap = json.dumps({"rows": [{"book_id": "B", "firstname": "ROBERT", "age": "40", "date_arr": "9/20/2025"},
                                {"book_id": "D", "firstname": "DEE"}, {"book_id": "D", "firstname": "DUP"}]})
    pages = _pages(spark, [("roster", "r1", T0, T0.date(), 1, 200, snap),
                           ("roster", "r0", T0 - dt.timedelta(days=1), T0.date(), 1, 503, "")])
    det = spark.createDataFrame([], "feed string, entity_key string, fetched_at timestamp, status int, body string, "
                                    "content binary")
    out = {r["book_id"]: r for r in details.roster_sync(state, details.roster_snapshots(pages), details.latest_roster_details(det)).collect()}
    assert out["A"]["released_date"] == T0
    assert out["B"]["firstname"] == "ROBERT" and out["B"]["released_date"] is None and out["B"]["age"] == 40
    assert out["B"]["arrest_date"] == dt.datetime(2025, 9, 20)
    assert out["C"]["released_date"] == dt.datetime(2025, 1, 1)
    assert out["D"]["firstname"] == "DEE" and out["D"]["released_date"] is None


def test_registry_changes_end_where_the_listing_ends(spark):
    """Registrants made up for the test."""
    page = lambda no, rows: ("registry", "c", T0, T0.date(), no, 200, json.dumps({"records": rows}))
    changed = T0.date().strftime("%Y-%m-%d")
    pages = _pages(spark, [page(1, [{"registrant_id": " A ", "last_changed": changed}]), page(2, []),
                           page(3, [{"registrant_id": "B", "last_changed": changed}])])
    got = feeds.registry_changed_since(pages, T0.date() + dt.timedelta(days=1)).collect()
    assert [(r.registrant_id, r.last_changed) for r in got] == [("A", T0.date())]


def test_every_call_gets_a_position_or_null(spark):
    rows = [(1, 5700000.0, 1100000.0), (2, 5700000.0, 3650000.0), (3, 0.0, 1.0), (4, None, 1.0), (5, float("nan"), 1.0),
            (6, 1.0, float("inf"))]
    got = {r.id: (r._ll.lat, r._ll.lon) if r._ll else None
           for r in calls.call_positions(spark.createDataFrame(rows, "id long, geox double, geoy double")).collect()}
    assert got[1] == pytest.approx((35.4968208, -90.9030371), abs=1e-7)
    assert got[2] == pytest.approx((42.4765240, -90.6127083), abs=1e-7)
    assert [got[i] for i in (3, 4, 5, 6)] == [None] * 4


def test_delete_given_keys(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    stored = spark.read.parquet(f"{base}/arrest_log.parquet").select("id", "key").collect()
    doomed = [tuple(r) for r in stored[:3]] + [("no such id", "AR")]
    left = upkeep.delete_keys_query(spark, base, doomed).select("id", "key").collect()
    assert sorted(map(tuple, left)) == sorted(tuple(r) for r in stored if tuple(r) not in doomed)


def test_stored_rows_move_to_content_ids(spark, data_dir):
    arrests = spark.read.parquet(f"{data_dir}/odd/arrest_log.parquet")
    mapped = {(r.id, r.key): r for r in upkeep.rekey_map(arrests).collect()}
    assert sum(r.rows for r in mapped.values()) == arrests.count()
    moved = upkeep.rekey(arrests)
    assert moved.columns == arrests.columns and moved.count() == len(mapped)
    assert all(r.old_ids == [r.id] and r.rows == 1 for r in upkeep.rekey_map(moved).collect())
    marker = dt.datetime(1900, 1, 1)
    best = {}
    for r in upkeep.with_content_ids(arrests).collect():
        time, at = best.get((r.new_id, r.key), (None, None))
        if r.event_time is not None and (time is None or time == marker):
            time = r.event_time
        if r.lat is not None and r.lon is not None and (at is None or at == (0, 0)):
            at = (r.lat, r.lon)
        best[r.new_id, r.key] = (time, at)
    for r in moved.collect():
        time, at = best[r.id, r.key]
        assert (r.event_time is None, r.event_time == marker) == (time is None, time == marker)
        assert (r.lat is None, (r.lat, r.lon) == (0, 0)) == (at is None, at == (0, 0))


def test_address_rules_resolve_towns_replacements_and_arterials(spark):
    """Places and rules made up for the test."""
    from civicfeed.plans.geocode import Geocoder, rules_from_table

    rules = rules_from_table(spark.createDataFrame(
        [(1, "city", "MAINTOWN", None), (2, "state", "IA", None), (3, "town", "SMALLTOWN", None), (4, "replace", "OLD WAY", "NEW WAY"),
         (5, "arterial", "WEST ARTERIAL", "W ART"), (6, "suffix", "ST", None)], "rule_id long, kind string, find string, value string"))
    gazetteer = spark.createDataFrame([("ELM ST SMALLTOWN", 1.0, 2.0), ("5 NEW WAY, MAINTOWN, IA", 3.0, 4.0), ("W ART", 5.0, 6.0)],
                                      "query string, lat double, lon double")
    rows = spark.createDataFrame([("12 Elm St Smalltown",), ("5 old way",), ("900 WEST ARTERIAL",), ("NOWHERE",), (None,)], "a string")
    got = {r.a: (r.lat, r.geo_tier) for r in Geocoder(gazetteer, None, rules)(rows, "a", keep_tier=True).collect()}
    assert got == {"12 Elm St Smalltown": (1.0, 4), "5 old way": (3.0, 1), "900 WEST ARTERIAL": (5.0, 5), "NOWHERE": (0.0, 99), None: (None, None)}


def test_enrich_summary_adds_up(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    seen = {r.feed_day: r.inserted for r in bulletin.bulletin_load_summary_query(spark, base).collect() if r.inserted}
    rows = bulletin.bulletin_enrich_summary_query(spark, base).collect()
    assert {r.feed_day: r.inserted for r in rows} == seen
    assert all(r.inserted == r.time_parsed + r.time_failed == sum(r[4:]) for r in rows)
