"""Loading the registry's tables. Registrants are made up for the tests."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from civicfeed.operators.buckets import read_rows, replace_rows
from civicfeed.plans import registry
from tests.compare import assert_same, duck

DETAILS = "feed string, entity_key string, fetched_at timestamp, status int, body string, content binary"
DAY = dt.datetime(2025, 5, 1)


def details(spark, *fetches):
    return spark.createDataFrame([("registry", str(k), DAY + dt.timedelta(days=day), status, body if isinstance(body, str) else json.dumps(body), None)
                                  for k, (day, status, body) in enumerate(fetches)], DETAILS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_child_rows_equal_their_sql(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    assert_same(registry.registry_child_tables_query(spark, base), duck(base), registry.REGISTRY_CHILD_TABLES_SQL)


def test_a_second_load_replaces_only_fetched_registrants(spark):
    out = tempfile.mkdtemp(prefix="civicfeed-out-")

    def load(run_id, *fetches):
        base = tempfile.mkdtemp(prefix="civicfeed-test-")
        details(spark, *fetches).write.parquet(f"{base}/detail_pages.parquet")
        return registry.load_registry(spark, base, out, run_id)

    def rows(table, *columns):
        return sorted(tuple(r) for r in read_rows(spark, f"{out}/{table}").select(*columns).collect())

    ann = {"registrant": 0, "registrant_id": "A", "last_name": "ANN", "aliases": [{"last_name": "X"}, {"last_name": "X"}], "skin_markings": ["scar"]}
    bob = {"id": 7, "last_name": "BOB", "aliases": [{"last_name": "Y"}], "convictions": [{"conviction": "c", "victims": [{"age": 9}, {}]}]}
    assert load("1", (0, 200, ann), (0, 200, bob), (0, 200, {"last_name": "NOBODY"}), (0, 404, ""))
    assert rows("registry_alias", "registrant_id", "pos", "last_name") == [("7", 0, "Y"), ("A", 0, "X"), ("A", 1, "X")]
    assert rows("registry_victim", "registrant_id", "parent_pos", "pos", "age") == [("7", 0, 0, "9"), ("7", 0, 1, None)]
    assert spark.read.parquet(f"{out}/registry_rejects").count() == 1
    # One registrant again, without aliases; an error for the other changes nothing.
    assert load("2", (1, 200, ann | {"last_name": "ANNA", "aliases": []}), (1, 500, bob | {"aliases": []}))
    assert rows("registry_alias", "registrant_id", "pos", "last_name") == [("7", 0, "Y")]
    assert rows("registry_marking", "registrant_id", "text") == [("A", "scar")]
    assert rows("registrants", "registrant_id", "last_name") == [("7", "BOB"), ("A", "ANNA")]
    assert not load("2", (2, 200, ann))
    assert rows("registry_alias", "registrant_id") == [("7",)]


def test_replace_reads_only_what_it_touches(spark):
    root = tempfile.mkdtemp(prefix="civicfeed-out-")
    numbers = spark.range(1000).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    replace_rows(numbers, numbers, "k", root, "a")
    one = spark.sql("select 5L as k, 'new' as v")
    replace_rows(one, one.union(spark.sql("select 6L, ''")), "k", root, "b")
    got = {r.k: r.v for r in read_rows(spark, root).collect()}
    assert got == {k: "new" if k == 5 else "old" for k in range(1000) if k != 6}
    second = spark.read.parquet(f"{root}/rows").groupBy("name").count().orderBy("count").first()
    assert second["count"] < 100


def test_export_batches(spark, data_dir):
    """Payloads keep their size and hold every child row once."""
    base = f"{data_dir}/sf0.01"
    want = [tuple(r) for r in registry.registry_child_tables_query(spark, base).drop("child", "last_name").collect()]
    limit = 3000
    payloads = registry.registry_export_query(spark, base, limit).collect()
    got, people = [], 0
    for p in payloads:
        found = json.loads(p.payload)["registrants"]
        assert p.n == len(found) and p.bytes == len(p.payload.encode()) and (p.bytes <= limit or p.n == 1)
        people += p.n
        for r in found:
            i = r["registrant_id"]
            got += [(i, 0, k, c["conviction_text"], c["registrant_age"], None, None, None) for k, c in enumerate(r["conviction_list"])]
            got += [(i, k, j, None, v["age_group"], v["gender"], None, None) for k, c in enumerate(r["conviction_list"]) for j, v in enumerate(c["victims"])]
            got += [(i, 0, k, None, None, None, a["first_name"], a["middle_name"]) for k, a in enumerate(r["alias_list"])]
            got += [(i, 0, k, m, None, None, None, None) for k, m in enumerate(r["markings"])]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert len(payloads) == len({p.batch_no for p in payloads}) <= 1 + 3 * sum(p.bytes for p in payloads) / limit
    assert people == registry.latest_records(registry.registry_fetches(spark.read.parquet(f"{base}/detail_pages.parquet"))).count()


def test_history(spark):
    """Versions begin where a value changes, not where only its spelling does."""
    a = {"id": "A", "n": 1, "o": {"x": 1, "y": [1.5, 100]}, "t": 'a "1.0, b'}
    same = '[{"t": "a \\"1.0, b", "o": {"y": [1.50, 1e2], "x": 1.0}, "gone": null, "n": 1.0, "id": "A"}]'
    table = details(spark, (3, 200, a | {"n": "1"}), (0, 200, a), (1, 200, same), (2, 200, a | {"n": 2, "o": None}), (2, 404, ""), (5, 200, {"id": "B"}))
    day = lambda n: DAY + dt.timedelta(days=n)
    got = sorted(map(tuple, registry.registry_history(registry.registry_fetches(table)).collect()))
    assert got == [("A", 1, day(0), day(2), 2, []), ("A", 2, day(2), day(3), 1, ["n", "o"]), ("A", 3, day(3), None, 1, ["n", "o"]), ("B", 1, day(5), None, 1, [])]
