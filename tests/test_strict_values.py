"""Loosely typed input is read strictly: JSON texts, whole numbers, dates, deep pages, and published versions (made-up values)."""

import json

import pytest
from pyspark.sql import functions as F

from civicfeed.functions.dates import with_record_date
from civicfeed.functions.markup import parse_html
from civicfeed.functions.values import as_long, parse_json, raw_id_text
from civicfeed.operators import store
from civicfeed.sources.pages import page_records


def test_only_whole_json_texts_parse(spark):
    texts = {'{"a":1}': True, ' [1, 2] ': True, "7": True, '"x"': True, '{"a":1} trailing': False, '[{"a":1}] x': False,
             '{"a":1} {"b":2}': False, "1,2": False, "1] [2": False, '1} {"y":2': False, "": False, "x": False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in df.select("t", F.to_json(parse_json("t")).alias("v")).collect()}
    assert {t: v is not None for t, v in got.items()} == texts
    assert json.loads(got[" [1, 2] "]) == [1, 2]


def test_integers(spark):
    values = {"12": 12, "12.7": None, "true": None, '"12"': 12, '" 12 "': 12, '"12.7"': None, "12.0": 12, "null": None, '"x"': None}
    df = spark.createDataFrame([(t,) for t in values], "t string").withColumn("v", parse_json("t"))
    assert {r.t: r.n for r in df.select("t", as_long("v").alias("n")).collect()} == values
    assert df.filter("t = '12.7'").select(raw_id_text("v")).first()[0] == "12"


def test_dates_match_to_the_end(spark):
    texts = {"9/20/2025": True, "9/20/2025\n": False, "9/20/2025 2:57:60 PM": False, "9/20/2025 2:57:59 PM": True,
             "9/20/2025  2:57:59 PM": False, "9/ 2/2025": False}
    df = with_record_date(spark.createDataFrame([(t,) for t in texts], "t string"), "t", "d")
    assert {r.t: r.d is not None for r in df.collect()} == texts


def test_repeated_field_names_keep_the_page(spark):
    page = spark.createDataFrame([("bulletin", "c", 1, 200, '{"rows":[{"a":1,"a":2},{"b":3}]}')],
                                 "feed string, capture_id string, page int, status int, body string")
    assert [json.loads(r.record) for r in page_records(page).orderBy("pos").collect()] == [{"a": 2}, {"b": 3}]


def test_deep_pages_parse():
    root = parse_html("<div>" * 10_000 + "end")
    assert sum(1 for _ in root.iter()) == 10_000 and root.text() == "end"


def test_a_stopped_publish_leaves_the_old_version(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "table")
    store.publish(spark.range(3), root)

    def stop(*args):
        raise OSError("stopped")

    monkeypatch.setattr(store, "_rename", stop)
    with pytest.raises(OSError):
        store.publish(spark.range(5), root)
    assert store.read_current(spark, root).count() == 3
    monkeypatch.undo()
    for n in (7, 9):
        store.publish(spark.range(n), root)
    assert store.read_current(spark, root).count() == 9
