"""Streams split over several landed files, stopped and resumed, end where the batch jobs end."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from civicfeed.plans import bulletin, calls
from civicfeed.plans.geocode import geocoder_for
from civicfeed.streaming import loads


def _stage(spark, data_dir, tables, split: dict[str, int]):
    """A new base folder with copies of ``tables``; tables in ``split`` are cut into that many files
    by fetch order, returned as lists of file groups so a test can land them step by step."""
    base = tempfile.mkdtemp(prefix="civicfeed-test-")
    held = {}
    for t in tables:
        df = spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet")
        if t in split:
            n = split[t]
            order = "fetched_at" if "fetched_at" in df.columns else df.columns[0]
            parts = df.withColumn("_part", F.ntile(n).over(Window.orderBy(order, *df.columns[:3])))
            held[t] = [parts.filter(F.col("_part") == i + 1).drop("_part") for i in range(n)]
        else:
            df.write.parquet(f"{base}/{t}.parquet")
    return base, held


def _land(held_part, base, table, i):
    held_part.coalesce(1).write.parquet(f"{base}/{table}.parquet/part={i}")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_bulletin_stream_equals_batch_across_restart(spark, data_dir):
    base, held = _stage(spark, data_dir, ["feed_pages", "arrest_log", "gazetteer", "gazetteer_towns", "address_rules", "place_aliases"], {"feed_pages": 3})
    work = tempfile.mkdtemp(prefix="civicfeed-work-")
    geo = geocoder_for(spark, base)
    _land(held["feed_pages"][0], base, "feed_pages", 0)
    _land(held["feed_pages"][1], base, "feed_pages", 1)
    loads.BulletinStream(spark, base, work, geo).run(max_files=1)
    _land(held["feed_pages"][2], base, "feed_pages", 2)
    job = loads.BulletinStream(spark, base, work, geo)
    job.run(max_files=1)
    streamed = job.inserted()
    batch = bulletin.bulletin_inserts(spark.read.parquet(f"{base}/feed_pages.parquet"),
                                      spark.read.parquet(f"{base}/arrest_log.parquet"), geo)
    cols = ["id", "key", "site_id", "invid", "name", "event_time", "lat", "lon"]
    assert streamed.count() == batch.count() > 0
    assert _rows(streamed, cols) == _rows(batch, cols)
    again = loads.BulletinStream(spark, base, work, geo)
    again.run(max_files=1)
    assert again.inserted().count() == streamed.count()


def test_calls_stream_equals_batch(spark, data_dir):
    base, held = _stage(spark, data_dir, ["feed_pages", "dispatch_calls", "gazetteer", "gazetteer_towns", "address_rules", "place_aliases"], {"feed_pages": 2})
    for i, part in enumerate(held["feed_pages"]):
        _land(part, base, "feed_pages", i)
    work = tempfile.mkdtemp(prefix="civicfeed-work-")
    job = loads.CallsStream(spark, base, work, None)
    job.run(max_files=1)
    batch = calls.call_inserts(spark.read.parquet(f"{base}/feed_pages.parquet"),
                               spark.read.parquet(f"{base}/dispatch_calls.parquet"), None)
    cols = ["id", "invid", "starttime", "agency", "address"]
    assert _rows(job.inserted(), cols) == _rows(batch, cols)


def test_log_stream_trims_and_drops_blank(spark, data_dir):
    base, held = _stage(spark, data_dir, [], {})
    src = f"{base}/lines"
    # Lines made up for the test.
    spark.createDataFrame([(1, 1, "  a  ", None), (2, 1, " \t ", None), (3, 2, "b", None), (4, 2, "b", None)],
                          "log_id long, run_id long, log_text string, created_at timestamp_ntz").write.parquet(src)
    out = f"{base}/out"
    loads.append_log_lines(spark, src, out, f"{base}/ckpt")
    got = sorted((r["log_id"], r["line"]) for r in spark.read.parquet(out).collect())
    assert got == [(1, "a"), (3, "b"), (4, "b")]
    loads.append_log_lines(spark, src, out, f"{base}/ckpt")
    assert spark.read.parquet(out).count() == 3


def test_calls_dedup_horizon(spark):
    import datetime as dt
    base = tempfile.mkdtemp(prefix="civicfeed-test-")
    t0 = dt.datetime(2025, 10, 1)
    rows = [(1, "a", 1, 0, t0), (1, "b", 1, 0, t0 + dt.timedelta(days=3)), (1, "c", 1, 0, t0 + dt.timedelta(days=9)),
            (2, "a", 1, 1, t0), (2, "c", 1, 1, t0 + dt.timedelta(days=9))]
    schema = "id long, capture_id string, page int, pos int, fetched_at timestamp"
    # Polls land in fetch order, but for one that comes a month late.
    rows.sort(key=lambda r: (r[4], r[0]))
    rows.append((3, "z", 1, 0, t0 - dt.timedelta(days=30)))
    for i, r in enumerate(rows):
        spark.createDataFrame([r], schema).write.parquet(f"{base}/items/part={i:02d}")
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/items")
    out = loads.calls_stream_dedup(src, dt.timedelta(days=7))
    from civicfeed.operators.store import append_once
    from civicfeed.streaming.common import run_available
    run_available(out, lambda df, b: append_once(df, f"{base}/out", str(b)), f"{base}/ckpt")
    got = sorted((r["id"], r["capture_id"]) for r in spark.read.parquet(f"{base}/out").collect())
    assert got == [(1, "a"), (1, "c"), (2, "a"), (2, "c"), (3, "z")]
    assert os.path.isdir(f"{base}/ckpt")


def test_calls_dedup_shares_state_among_ids(spark):
    """Many ids take a bounded number of states, and each id still comes out once."""
    base = tempfile.mkdtemp(prefix="civicfeed-test-")
    polls = spark.range(6000).selectExpr("id % 3000 AS id", "concat('c', id div 3000) AS capture_id", "1 AS page", "CAST(id % 3000 AS INT) AS pos",
                                         "timestamp'2025-10-01' + make_dt_interval(CAST(id div 3000 AS INT)) AS fetched_at")
    polls.coalesce(1).write.parquet(f"{base}/items")
    out = loads.calls_stream_dedup(spark.readStream.schema(polls.schema).parquet(f"{base}/items"))
    q = out.writeStream.format("parquet").option("checkpointLocation", f"{base}/ckpt").trigger(availableNow=True).start(f"{base}/out")
    q.awaitTermination()
    assert max(o["numRowsTotal"] for p in q.recentProgress for o in p["stateOperators"]) <= loads.ID_GROUPS
    assert sorted((r.id, r.capture_id) for r in spark.read.parquet(f"{base}/out").collect()) == [(i, "c0") for i in range(3000)]


def test_roster_stream_out_of_order_equals_sync(spark, data_dir):
    """Snapshots landing out of fetch order end in the roster the one-plan sync gives."""
    from civicfeed.plans import details

    base, held = _stage(spark, data_dir, ["feed_pages", "detail_pages", "roster_state"], {"feed_pages": 3})
    work = tempfile.mkdtemp(prefix="civicfeed-work-")
    for i in (1, 0, 2):
        _land(held["feed_pages"][i], base, "feed_pages", i)
        loads.RosterStream(spark, base, work).run(max_files=1)
    streamed = loads.RosterStream(spark, base, work).roster()
    pages = spark.read.parquet(f"{base}/feed_pages.parquet")
    batch = details.roster_sync(spark.read.parquet(f"{base}/roster_state.parquet"), details.roster_snapshots(pages),
                                details.latest_roster_details(spark.read.parquet(f"{base}/detail_pages.parquet")))
    cols = ["book_id", "firstname", "age", "dob", "arrest_date", "released_date", "total_bond_amount", "next_court_date"]
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_bulletin_stream_out_of_order_equals_batch(spark, data_dir):
    """Pages landing against fetch order still load each key's earliest-fetched record."""
    base, held = _stage(spark, data_dir, ["feed_pages", "arrest_log", "gazetteer", "gazetteer_towns", "address_rules", "place_aliases"], {"feed_pages": 3})
    work = tempfile.mkdtemp(prefix="civicfeed-work-")
    geo = geocoder_for(spark, base)
    for i in (2, 0, 1):
        _land(held["feed_pages"][i], base, "feed_pages", i)
        loads.BulletinStream(spark, base, work, geo).run(max_files=1)
    streamed = loads.BulletinStream(spark, base, work, geo).inserted()
    batch = bulletin.bulletin_inserts(spark.read.parquet(f"{base}/feed_pages.parquet"),
                                      spark.read.parquet(f"{base}/arrest_log.parquet"), geo)
    cols = list(bulletin.ARREST_COLUMNS)
    assert streamed.count() == batch.count() > 0
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_bulletin_stream_earlier_repeat_landing_late_takes_its_place(spark, data_dir):
    """A key first written from a later fetch is replaced by the earlier fetch that lands after it."""
    import datetime as dt
    import json

    base = tempfile.mkdtemp(prefix="civicfeed-test-")
    spark.read.parquet(f"{data_dir}/sf0.001/arrest_log.parquet").write.parquet(f"{base}/arrest_log.parquet")

    # Made-up bulletin record, seen in two captures that differ only in an unhashed field.
    def page(capture, fetched, crime):
        rec = {"id": "9000001", "key": "AR", "invid": 7, "name": "TEST, PERSON", "time": "On 1/2/2025 at 10:00",
               "charge": "THEFT", "location": "100 MAIN ST", "crime": crime}
        return (("bulletin", capture, fetched, fetched.date(), 1, 200, json.dumps({"rows": [rec]})),
                ("bulletin", capture, fetched, fetched.date(), 2, 200, json.dumps({"rows": []})))

    schema = "feed string, capture_id string, fetched_at timestamp, feed_day date, page int, status int, body string"
    early = page("cap-early", dt.datetime(2025, 1, 3, 8, 0), "FIRST SEEN")
    late = page("cap-late", dt.datetime(2025, 1, 4, 8, 0), "SEEN AGAIN")
    work = tempfile.mkdtemp(prefix="civicfeed-work-")
    for i, rows in enumerate((late, early)):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{base}/feed_pages.parquet/part={i}")
        loads.BulletinStream(spark, base, work, None).run(max_files=1)
    got = loads.BulletinStream(spark, base, work, None).inserted().select("id", "crime").collect()
    assert [r["crime"] for r in got] == ["FIRST SEEN"]


def test_health_stream_takes_late_checks(spark, monkeypatch):
    """Checks made up for the test land in any order, some days late and some twice; the stream ends as the replay does."""
    import random

    from civicfeed.plans import runs

    monkeypatch.setattr(runs, "BLOCK_CHECKS", 7)
    rng = random.Random(5)
    checks = [(rng.choice(["a", "a", "b", None]), n, rng.random() < 0.3) for n in range(60)]
    landed = rng.sample(checks, len(checks)) + checks[10:15]
    base = tempfile.mkdtemp(prefix="civicfeed-test-")
    job = loads.HealthStream(spark, f"{base}/checks", f"{base}/work")
    for i in range(3):
        spark.createDataFrame(landed[i::3], "endpoint string, seq long, ok boolean").coalesce(1).write.parquet(
            f"{base}/checks/part={i}")
        job.run()
    want = runs.failure_streaks(spark.createDataFrame(checks, "endpoint string, seq long, ok boolean"))
    replay = {}
    for endpoint, n, ok in checks:
        count, failures, evictions, last = replay.get(endpoint, (0, 0, 0, None))
        failures = 0 if ok else failures + 1
        if failures == 3:
            failures, evictions, last = 0, evictions + 1, n
        replay[endpoint] = (count + 1, failures, evictions, last)
    for got in (job.health(), want):
        assert {r.endpoint: (r.checks, r.failures, r.evictions, r.last_evicted_seq) for r in got.collect()} == replay


def _feed_page(feed, capture, at, page, rows):
    import json
    return (feed, capture, at, at.date(), page, 200, json.dumps({"rows": rows}))


def _land_rows(spark, base, i, *rows):
    schema = "feed string, capture_id string, fetched_at timestamp, feed_day date, page int, status int, body string"
    spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{base}/feed_pages.parquet/part={i}")


def test_page_behind_an_end_that_lands_later_never_loads(spark, data_dir):
    """Records made up for the test: page 3 of a capture waits, and turns out to lie behind the empty page 2."""
    import datetime as dt

    base, work = tempfile.mkdtemp(prefix="civicfeed-test-"), tempfile.mkdtemp(prefix="civicfeed-work-")
    spark.read.parquet(f"{data_dir}/sf0.001/arrest_log.parquet").write.parquet(f"{base}/arrest_log.parquet")
    record = lambda n, crime: {"id": n, "key": "AR", "invid": 7, "name": f"TEST {n}", "crime": crime}
    at = dt.datetime(2025, 1, 3, 8)

    def loaded():
        job = loads.BulletinStream(spark, base, work)
        job.run(max_files=1)
        return sorted((r.name, r.crime) for r in job.inserted().collect())

    _land_rows(spark, base, 0, _feed_page("bulletin", "a", at, 1, [record(1, "a")]), _feed_page("bulletin", "a", at, 3, [record(2, "a"), record(3, "a")]))
    assert loaded() == [("TEST 1", "a"), ("TEST 2", "a"), ("TEST 3", "a")]
    # A later capture holds one of them as well; it counts once page 3 of the first is out.
    later = at + dt.timedelta(days=1)
    _land_rows(spark, base, 1, _feed_page("bulletin", "b", later, 1, [record(2, "b")]))
    assert loaded() == [("TEST 1", "a"), ("TEST 2", "a"), ("TEST 3", "a")]
    _land_rows(spark, base, 2, _feed_page("bulletin", "a", at, 2, []))
    assert loaded() == [("TEST 1", "a"), ("TEST 2", "b")]
    batch = bulletin.bulletin_inserts(spark.read.parquet(f"{base}/feed_pages.parquet"), spark.read.parquet(f"{base}/arrest_log.parquet"))
    assert loaded() == sorted((r.name, r.crime) for r in batch.collect())


def test_later_call_poll_landing_first_gives_way(spark, data_dir):
    """Calls made up for the test."""
    import datetime as dt

    base, work = tempfile.mkdtemp(prefix="civicfeed-test-"), tempfile.mkdtemp(prefix="civicfeed-work-")
    spark.read.parquet(f"{data_dir}/sf0.001/dispatch_calls.parquet").write.parquet(f"{base}/dispatch_calls.parquet")
    at = dt.datetime(2025, 1, 3, 8)
    call = lambda nature: {"id": "900000001", "invid": 1, "agency": "PD", "starttime": "1/3/2025", "nature": nature}
    for i, (capture, hours, nature) in enumerate([("b", 2, "second"), ("a", 0, "first"), ("c", 3, "third")]):
        _land_rows(spark, base, i, _feed_page("calls", capture, at + dt.timedelta(hours=hours), 1, [call(nature)]))
        loads.CallsStream(spark, base, work).run(max_files=1)
    job = loads.CallsStream(spark, base, work)
    assert [r.nature for r in job.inserted().collect()] == ["first"]
