"""The registry's tables: registrants and the lists that each record carries, replaced whenever a registrant is fetched again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicfeed.functions.text import encode_blob
from civicfeed.functions.values import as_text, is_text
from civicfeed.operators.buckets import replace_rows
from civicfeed.operators.ordering import prefix_sums
from civicfeed.operators.store import append_once, materialize
from civicfeed.plans.feeds import REGISTRANT_COLUMNS, _num_text, map_registrants, registrant_id, triage_payloads
from civicfeed.sources.pages import jget
from civicfeed.sources.tables import read_table

# Child tables and the columns that each fills, besides registrant_id, parent_pos and pos.
CHILDREN = {"conviction": ("text", "age"), "victim": ("gender", "age"), "alias": ("last_name", "first_name", "middle_name"),
            "marking": ("text",)}
VALUES = ("text", "age", "gender", "last_name", "first_name", "middle_name")


def registry_fetches(details: DataFrame) -> DataFrame:
    """Ok detail responses with their record ``r`` and its id; null without one.

    Written once: otherwise every later use of a field would parse the response again.
    """
    ok = triage_payloads(details.filter(F.col("feed") == "registry")).filter("outcome = 'ok'")
    return materialize(ok.select("entity_key", "fetched_at", "content", F.col("record_v").alias("r"))).withColumn("registrant_id", registrant_id("r"))


def latest_records(fetches: DataFrame) -> DataFrame:
    """One fetch for each registrant: the latest, of several at that time the one with the smallest entity_key.

    Only keys pass through the aggregate; records follow by a join on them.
    """
    named = fetches.filter("registrant_id IS NOT NULL")
    last = named.groupBy("registrant_id").agg(F.max("fetched_at").alias("fetched_at"))
    key = named.select("registrant_id", "fetched_at", "entity_key").join(last, ["registrant_id", "fetched_at"]).groupBy(
        "registrant_id", "fetched_at").agg(F.min("entity_key").alias("entity_key"))
    return named.join(key, ["registrant_id", "fetched_at", "entity_key"]).dropDuplicates(["registrant_id"])


def _list(item, field: str) -> Column:
    return F.coalesce(jget(item, f"$.{field}", "array<variant>"), F.array().cast("array<variant>"))


def _row(child: str, parent_pos, pos, **values: Column) -> Column:
    return F.struct(F.lit(child).alias("child"), parent_pos.cast("int").alias("parent_pos"), pos.cast("int").alias("pos"),
                    *[values.get(v, F.lit(None)).cast("string").alias(v) for v in VALUES])


def child_rows(records: DataFrame) -> DataFrame:
    """One row for each item of the lists in ``records`` (registrant_id, r), with its place in the list."""
    top = F.lit(0)
    text = lambda item, field: jget(item, f"$.{field}")
    convictions = F.transform(_list("r", "convictions"), lambda c, i: _row(
        "conviction", top, i, text=text(c, "conviction"), age=F.coalesce(_num_text(jget(c, "$.registrant_age", "variant")), F.lit("0"))))
    victims = F.flatten(F.transform(_list("r", "convictions"), lambda c, i: F.transform(_list(c, "victims"), lambda v, j: _row(
        "victim", i, j, gender=text(v, "gender"), age=text(v, "age")))))
    aliases = F.transform(_list("r", "aliases"), lambda a, i: _row(
        "alias", top, i, **{f: text(a, f) for f in CHILDREN["alias"]}))
    markings = F.transform(_list("r", "skin_markings"), lambda m, i: _row(
        "marking", top, i, text=F.when(is_text(m), as_text(m)).otherwise(text(m, "marking_value"))))
    return records.select("registrant_id", F.inline(F.concat(convictions, victims, aliases, markings)))


def load_registry(spark: SparkSession, base: str, out: str, run_id: str) -> bool:
    """Load every registrant that was fetched, and replace all of their child rows; others stay as they are.

    Writes the tables ``registrants``, ``registry_conviction``, ``registry_victim``, ``registry_alias`` and
    ``registry_marking`` below ``out`` (:mod:`civicfeed.operators.buckets`), and records without an id to
    ``registry_rejects``. Returns False when ``run_id`` has been loaded before.
    """
    fetches = registry_fetches(read_table(spark, base, "detail_pages"))
    append_once(fetches.filter("registrant_id IS NULL").select("entity_key", "fetched_at", F.lit("no registrant id").alias("reason")),
                f"{out}/registry_rejects", run_id)
    latest = materialize(latest_records(fetches))
    keys, rows = latest.select("registrant_id"), materialize(child_rows(latest))
    for child, columns in CHILDREN.items():
        replace_rows(rows.filter(F.col("child") == child).select("registrant_id", "parent_pos", "pos", *columns), keys,
                     "registrant_id", f"{out}/registry_{child}", run_id)
    parents = map_registrants(latest.withColumnRenamed("r", "record_v").withColumn("outcome", F.lit("ok"))).withColumn(
        "updated_at", F.col("fetched_at").cast("timestamp_ntz")).select(*REGISTRANT_COLUMNS)
    return replace_rows(parents, parents, "registrant_id", f"{out}/registrants", run_id)


def export_batches(records: DataFrame, max_bytes: int = 100_000) -> DataFrame:
    """``records`` (registrant_id, r, content) as JSON payloads of at most ``max_bytes``, unless one registrant needs more.

    A registrant of more than half that size is a payload of its own. All others are laid end to end, and a payload holds those
    that begin in the same half of ``max_bytes``.
    """
    text = lambda item, field: jget(item, f"$.{field}")
    convictions = F.transform(_list("r", "convictions"), lambda c: F.struct(
        text(c, "conviction").alias("conviction_text"),
        F.coalesce(_num_text(jget(c, "$.registrant_age", "variant")), F.lit("0")).alias("registrant_age"),
        F.transform(_list(c, "victims"), lambda v: F.struct(text(v, "gender").alias("gender"), text(v, "age").alias("age_group"))).alias("victims")))
    aliases = F.transform(_list("r", "aliases"), lambda a: F.struct(*[text(a, f).alias(f) for f in CHILDREN["alias"]]))
    markings = F.transform(_list("r", "skin_markings"), lambda m: F.when(is_text(m), as_text(m)).otherwise(text(m, "marking_value")))
    whole = F.struct("registrant_id", convictions.alias("conviction_list"), aliases.alias("alias_list"), markings.alias("markings"),
                     F.coalesce(encode_blob("content"), F.lit("")).alias("photo_data"))
    head, tail = '{"registrants":[', "]}"
    half = (max_bytes - len(head) - len(tail)) // 2
    sized = records.select(F.to_json(whole, {"ignoreNullFields": "false"}).alias("json"),
                           F.shiftrightunsigned(F.xxhash64("registrant_id"), 8).alias("place"), F.lit(0).alias("all"))
    sized = materialize(sized.withColumn("size", (F.octet_length("json") + 1).cast("long")))
    small = prefix_sums(sized.filter(F.col("size") <= half), ["all"], "place", ["size"])
    batches = small.select(F.lit(None).cast("long").alias("alone"), F.floor((F.col("run_size") - F.col("size")) / half).alias("half"), "json").union(
        sized.filter(F.col("size") > half).select("place", F.lit(None).cast("long"), "json"))
    payloads = batches.groupBy("alone", "half").agg(F.sort_array(F.collect_list("json")).alias("found")).select(
        F.when(F.col("alone").isNull(), 2 * F.col("half")).otherwise(2 * F.col("alone") + 1).alias("batch_no"),
        F.size("found").cast("long").alias("n"), F.concat(F.lit(head), F.array_join("found", ","), F.lit(tail)).alias("payload"))
    return payloads.select("batch_no", "n", F.octet_length("payload").cast("long").alias("bytes"), "payload")


def field_values(record: str) -> Column:
    """Top-level fields of a JSON record that aren't null, as text that is equal when the values are.

    VARIANT writes fields in the order of their names and decimals without trailing zeros, but a number given with an
    exponent with a final ``.0``, which goes here.
    """
    plain = lambda v: F.regexp_replace(F.to_json(v), r'("(?:[^"\\]++|\\.)*+")|(-?\d+)\.0(?=[,\]}]|$)', "$1$2")
    return F.map_filter(F.transform_values(jget(record, "$", "map<string,variant>"), lambda _, v: plain(v)), lambda _, v: v != "null")


def registry_history(fetches: DataFrame) -> DataFrame:
    """Versions of each registrant's record, with their period, number of fetches and the fields that changed.

    Fetches are in the order of their time, of several at one time the one with the smallest entity_key comes last, as it is the
    one that the load takes.
    """
    named = fetches.filter("registrant_id IS NOT NULL").select("registrant_id", "fetched_at", "entity_key", field_values("r").alias("now"))
    in_order = Window.partitionBy("registrant_id").orderBy("fetched_at", F.desc("entity_key"))
    before = named.withColumn("before", F.lag("now").over(in_order)).withColumn("nth", F.row_number().over(in_order))
    names = F.array_union(F.map_keys("now"), F.map_keys("before"))
    differ = F.sort_array(F.filter(names, lambda n: ~F.try_element_at("now", n).eqNullSafe(F.try_element_at("before", n))))
    told = before.withColumn("changed", F.when(F.col("nth") == 1, F.array().cast("array<string>")).otherwise(differ))
    begins = (F.col("nth") == 1) | (F.size("changed") > 0)
    numbered = told.withColumn("version", F.sum(begins.cast("int")).over(in_order).cast("int"))
    versions = numbered.groupBy("registrant_id", "version").agg(
        F.min("fetched_at").alias("valid_from"), F.count("*").alias("fetches"), F.min_by("changed", "nth").alias("changed"))
    following = F.lead("valid_from").over(Window.partitionBy("registrant_id").orderBy("version"))
    return versions.select("registrant_id", "version", "valid_from", following.alias("valid_to"), "fetches", "changed")


def registry_history_query(spark: SparkSession, base: str) -> DataFrame:
    """Every registrant's history, which the load overwrites."""
    return registry_history(registry_fetches(read_table(spark, base, "detail_pages")))


def registry_export_query(spark: SparkSession, base: str, max_bytes: int = 100_000) -> DataFrame:
    """All registrants with their lists and photo, as payloads for the write service."""
    return export_batches(materialize(latest_records(registry_fetches(read_table(spark, base, "detail_pages")))), max_bytes)


def registry_child_tables_query(spark: SparkSession, base: str) -> DataFrame:
    """Rows of all four child tables, named by ``child``."""
    return child_rows(latest_records(registry_fetches(read_table(spark, base, "detail_pages"))))


# The same rows, stated in DuckDB SQL.
_TRUTHY = ("CASE WHEN json_type({0}) = 'VARCHAR' THEN nullif(json_extract_string({0}, '$'), '') "
           "WHEN json_type({0}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST({0} AS DOUBLE) <> 0 THEN json_extract_string({0}, '$') END")


def _items(path: str, source: str) -> str:
    """Items of a list with their place; none where the field holds no list."""
    return (f"SELECT unnest(json_extract({path}, '$[*]')) AS item, "
            f"generate_subscripts(json_extract({path}, '$[*]'), 1) - 1 AS pos, {source}")


REGISTRY_CHILD_TABLES_SQL = f"""
WITH d AS (
  SELECT entity_key, fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS doc
  FROM detail_pages WHERE feed = 'registry' AND status = 200),
o AS (
  SELECT entity_key, fetched_at, CASE WHEN json_type(doc) = 'OBJECT' THEN doc
         WHEN json_type(doc) = 'ARRAY' AND json_type(doc, '$[0]') = 'OBJECT' THEN json_extract(doc, '$[0]') END AS r FROM d),
n AS (
  SELECT *, coalesce({", ".join(_TRUTHY.format(f"json_extract(r, '$.{f}')") for f in ("registrant", "registrant_id", "id"))}) AS registrant_id
  FROM o WHERE r IS NOT NULL),
l AS (SELECT registrant_id, r FROM n WHERE registrant_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY registrant_id ORDER BY fetched_at DESC, entity_key) = 1),
c AS ({_items("r->'$.convictions'", "registrant_id FROM l")}),
v AS ({_items("item->'$.victims'", "registrant_id, pos AS parent_pos FROM c")}),
a AS ({_items("r->'$.aliases'", "registrant_id FROM l")}),
m AS ({_items("r->'$.skin_markings'", "registrant_id FROM l")})
SELECT registrant_id, 'conviction' AS child, 0 AS parent_pos, pos, item->>'$.conviction' AS text,
       coalesce({_TRUTHY.format("json_extract(item, '$.registrant_age')")}, '0') AS age, NULL AS gender, NULL AS last_name,
       NULL AS first_name, NULL AS middle_name FROM c
UNION ALL SELECT registrant_id, 'victim', parent_pos, pos, NULL, item->>'$.age', item->>'$.gender', NULL, NULL, NULL FROM v
UNION ALL SELECT registrant_id, 'alias', 0, pos, NULL, NULL, NULL, item->>'$.last_name', item->>'$.first_name',
                 item->>'$.middle_name' FROM a
UNION ALL SELECT registrant_id, 'marking', 0, pos,
                 CASE WHEN json_type(item) = 'VARCHAR' THEN item->>'$' ELSE item->>'$.marking_value' END, NULL, NULL, NULL, NULL, NULL FROM m
"""
