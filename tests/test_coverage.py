"""Ranges still to fetch, against a day-by-day check. Captures are made up for the tests."""

import datetime as dt
import json
import random

from civicfeed.plans.coverage import FEEDS, fetch_gaps

PAGES = "feed string, capture_id string, fetched_at timestamp, feed_day date, page int, status int, body string"
DAY = dt.date(2025, 6, 1)


def test_gaps_equal_a_day_by_day_check(spark):
    rng = random.Random(11)
    pages, complete, lacking = [], set(), set()
    for n in range(60):
        feed, day = rng.choice(FEEDS), DAY + dt.timedelta(days=rng.randrange(20))
        kept = [p for p in range(1, 6) if rng.random() < 0.9] or [1]
        good = True
        for p in kept:
            status = 200 if rng.random() < 0.93 else 500
            rows = [] if p == 5 or rng.random() < 0.05 else [{"registrant_id": p}]
            body = {"rows": rows} | ({"recordsFiltered": 110} if feed == "supervision" else {})
            good = good and status == 200
            pages.append((feed, f"c{n}", dt.datetime(2025, 7, 1), day, p, status, json.dumps(body)))
        mine = {r[4]: (r[5], json.loads(r[6])["rows"]) for r in pages if r[1] == f"c{n}"}
        if feed == "bulletin":
            empty = [p for p, (s, rows) in mine.items() if s == 200 and not rows]
            done = any(all(mine.get(q, (0, []))[0] == 200 and mine[q][1] for q in range(1, p)) for p in empty)
        else:
            done = good and any(rows for _, rows in mine.values())
        if done:
            complete.add((feed, day))
        if feed == "supervision" and any(s == 200 for s, _ in mine.values()):
            lacking |= {(f"c{n}", p) for p in range(1, 6) if mine.get(p, (0,))[0] != 200}
    start, end = DAY - dt.timedelta(days=2), DAY + dt.timedelta(days=21)
    got = fetch_gaps(spark.createDataFrame(pages, PAGES), start, end).collect()
    days = [(r.feed, r.first_day + dt.timedelta(days=k)) for r in got if r.first_day for k in range((r.last_day - r.first_day).days + 1)]
    every = {(f, start + dt.timedelta(days=k)) for f in FEEDS for k in range((end - start).days + 1)}
    assert len(days) == len(set(days)) and set(days) == every - complete
    holes = [(r.capture_id, p) for r in got if r.capture_id for p in range(r.first_page, r.last_page + 1)]
    assert len(holes) == len(set(holes)) and set(holes) == lacking
    assert sum(r.missing for r in got) == len(days) + len(holes)
    # Ranges that touch would be one.
    ends = {(r.feed, r.last_day + dt.timedelta(days=1)) for r in got if r.last_day}
    assert not ends & {(r.feed, r.first_day) for r in got if r.first_day}


def test_withdrawn_records(spark):
    """A later complete capture changes one record, drops another and keeps the third."""
    from civicfeed.plans.coverage import withdrawn_records

    at = lambda h: dt.datetime(2025, 6, 1, h)
    page = lambda capture, h, no, rows: ("bulletin", capture, at(h), DAY, no, 200, json.dumps({"rows": rows}))
    record = lambda n, name: {"id": n, "key": "AR", "invid": 1, "name": name}
    pages = [page("a", 1, 1, [record(1, "X"), record(2, "Y"), record(3, "Z"), record("", "W")]),
             page("b", 2, 1, [record(2, "Y")]), page("b", 2, 3, []),  # incomplete
             page("c", 3, 1, [record(1, "X JR"), record(3, "Z"), record("", "V")]), page("c", 3, 2, []),
             page("d", 4, 1, [record(9, "LATE")])]  # incomplete
    got = withdrawn_records(spark.createDataFrame(pages, PAGES)).collect()
    assert sorted((r.state, r.last_seen, r.new_id is None) for r in got) == [
        ("changed", at(1), False), ("withdrawn", at(1), True), ("withdrawn", at(2), True)]
