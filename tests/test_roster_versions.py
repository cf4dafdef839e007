"""Roster versions and custody stays against a plain replay. Inmates and snapshots are made up for the tests."""

import datetime as dt
import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from civicfeed.operators.store import read_current
from civicfeed.plans import details, jobs
from civicfeed.streaming import loads

PAGES = "feed string, capture_id string, fetched_at timestamp, feed_day date, page int, status int, body string"
DAY = dt.datetime(2025, 3, 1, 6)


def snapshot(no, ids, status=200):
    at = DAY + dt.timedelta(hours=17 * no)
    return ("roster", f"c{no:02d}", at, at.date(), 1, status, json.dumps({"rows": [{"book_id": i, "firstname": f"N{no}"} for i in ids]}))


@pytest.fixture(scope="module")
def landed():
    rng = random.Random(8)
    found = [snapshot(no, rng.choices("ABCDEFGH", k=rng.randint(1, 6))) for no in range(9)]
    # An incomplete capture, an empty one, and one whose items name nobody.
    return found + [snapshot(9, "", 503), snapshot(10, ""), snapshot(11, ["", None]), snapshot(12, "AB")]


@pytest.fixture(scope="module")
def base(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="civicfeed-test-")
    held = spark.createDataFrame([("A", None), ("X", None), ("B", DAY), ("Y", DAY)], "book_id string, released_date timestamp_ntz")
    for c in spark.read.parquet(f"{data_dir}/sf0.001/roster_state.parquet").schema:
        if c.name not in held.columns:
            held = held.withColumn(c.name, F.lit(None).cast(c.dataType))
    held.write.parquet(f"{folder}/roster_state.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/detail_pages.parquet").limit(0).write.parquet(f"{folder}/detail_pages.parquet")
    return folder


def replay(landed):
    """Counts per snapshot, stays per inmate and the final release times."""
    released, counts, stays = {"A": None, "X": None, "B": DAY, "Y": DAY}, [], {}
    complete = [(c, at, {i["book_id"] for i in json.loads(body)["rows"]} - {"", None}) for _, c, at, _, _, status, body in sorted(
        landed, key=lambda r: r[2]) if status == 200 and json.loads(body)["rows"]]
    before = set()
    for n, (capture, at, ids) in enumerate(complete, 1):
        new, back = ids - released.keys(), {i for i in ids if released.get(i)}
        gone = {i for i, r in released.items() if r is None} - ids
        released |= dict.fromkeys(ids) | dict.fromkeys(gone, at)
        counts.append((n, capture, at, len(ids), len(new), len(ids) - len(new), len(back), len(gone)))
        for i in before - ids:
            stays[i][-1][3] = at
        for i in ids:
            if i not in before:
                stays.setdefault(i, []).append([at, at, 0, None])
            stays[i][-1][1:3] = [at, stays[i][-1][2] + 1]
        before = ids
    return counts, stays, released


def test_stays(spark, landed):
    _, want, _ = replay(landed)
    rows = details.roster_stays(details.roster_snapshots(spark.createDataFrame(landed, PAGES))).collect()
    assert sorted(map(tuple, rows)) == sorted(
        (i, n, a, b, k, out, (out - a).days if out else None) for i, runs in want.items() for n, (a, b, k, out) in enumerate(runs, 1))


def test_stream_gives_one_version_per_snapshot_in_any_order(spark, landed, base):
    counts, _, released = replay(landed)
    order = [landed[4:7], landed[0:2], landed[8:], landed[2:4] + landed[7:8]]
    folder, work = tempfile.mkdtemp(prefix="civicfeed-test-"), tempfile.mkdtemp(prefix="civicfeed-work-")
    for t in ("roster_state", "detail_pages"):
        spark.read.parquet(f"{base}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    for i, part in enumerate(order):
        spark.createDataFrame(part, PAGES).coalesce(1).write.parquet(f"{folder}/feed_pages.parquet/part={i}")
        loads.RosterStream(spark, folder, work).run()
    job = loads.RosterStream(spark, folder, work)
    versions = job.versions().orderBy("version").collect()
    assert [tuple(r)[:8] for r in versions] == [(n, c, at, *rest) for n, c, at, *rest in counts]
    for v in versions:
        held = spark.read.parquet(v.path).filter("released_date IS NULL")
        assert held.count() == v.listed
        # A version holds what its snapshot changed; the roster can be read as of each.
        assert spark.read.parquet(v.path).count() == v.listed + v.released
    for n in (1, 4):
        want = replay([r for r in landed if r[2] <= versions[n - 1].fetched_at])[2]
        assert {r.book_id: r.released_date for r in job.roster(versions[n - 1].capture_id).collect()} == want
    assert {r.book_id: r.released_date for r in job.roster().collect()} == released


def test_job_continues_from_its_last_version(spark, landed, base):
    counts, _, released = replay(landed)
    out, folder = tempfile.mkdtemp(prefix="civicfeed-out-"), tempfile.mkdtemp(prefix="civicfeed-test-")
    for t in ("roster_state", "detail_pages"):
        spark.read.parquet(f"{base}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    # Old pages are gone by the second run; the last run gets one that is older than those applied, and all pages again.
    for i, part in enumerate((landed[:5], landed[6:9], landed)):
        pages = f"{folder}/{i}"
        for t in ("roster_state", "detail_pages"):
            spark.read.parquet(f"{folder}/{t}.parquet").write.parquet(f"{pages}/{t}.parquet")
        spark.createDataFrame(part, PAGES).write.parquet(f"{pages}/feed_pages.parquet")
        jobs.sync_roster(spark, pages, out)
        if i == 1:
            want = replay(landed[:5] + landed[6:9])
            assert {r.book_id: r.released_date for r in read_current(spark, f"{out}/roster").collect()} == want[2]
            got = read_current(spark, f"{out}/roster_snapshots").orderBy("version").collect()
            assert [tuple(r) for r in got] == want[0]
    assert {r.book_id: r.released_date for r in read_current(spark, f"{out}/roster").collect()} == released
    assert [tuple(r) for r in read_current(spark, f"{out}/roster_snapshots").orderBy("version").collect()] == counts
