"""Dispatch calls: typing landed polls, rejects with reasons, insert-if-absent with geocoding,
and conversion of projected coordinates."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicfeed.functions.dates import with_record_date
from civicfeed.functions.values import as_int, as_long, as_text, is_text, nonzero_number
from civicfeed.operators.merge import insert_if_absent
from civicfeed.operators.store import materialize
from civicfeed.sources.pages import jget, page_items
from civicfeed.sources.tables import read_table
from civicfeed.plans.sql_parts import PAGE_LISTS_SQL, record_date_sql

TEXT_FIELDS = ("agency", "service", "nature", "address", "marker_details_xml", "rec_key", "icon_url", "icon")
CALL_COLUMNS = ("id", "invid", "starttime", "closetime", "agency", "service", "nature", "address", "geox", "geoy",
                "marker_details_xml", "rec_key", "icon_url", "icon", "lat", "lon")
ORDER = ["fetched_at", "page", "pos", "capture_id"]
# Constraint rules of the stored calls table, in report order.
RULES = ("id_not_integer", "invid_null", "starttime_null", "agency_null")


def call_items(pages: DataFrame) -> DataFrame:
    """Typed call records of every landed calls page, with their page position."""
    items = page_items(pages.filter(F.col("feed") == "calls"))
    typed = items.select(
        "capture_id", "fetched_at", "page", "pos",
        as_long(jget("item", "$.id", "variant")).alias("id"),
        as_int(jget("item", "$.invid", "variant")).alias("invid"),
        *[F.when(is_text(jget("item", f"$.{f}", "variant")), as_text(jget("item", f"$.{f}", "variant"))).alias(f"_{f}")
          for f in ("starttime", "closetime")],
        *[jget("item", f"$.{f}").alias(f) for f in TEXT_FIELDS],
        nonzero_number(jget("item", "$.geox", "variant")).alias("geox"),
        nonzero_number(jget("item", "$.geoy", "variant")).alias("geoy"),
    )
    typed = with_record_date(typed, "_starttime", "starttime")
    typed = with_record_date(typed, "_closetime", "closetime")
    return typed.drop("_starttime", "_closetime")


def with_reasons(items: DataFrame) -> DataFrame:
    """Add ``reasons`` (broken rule names in rule order) and ``ok``."""
    checks = [F.when(F.col("id").isNull(), F.lit(RULES[0])), F.when(F.col("invid").isNull(), F.lit(RULES[1])),
              F.when(F.col("starttime").isNull(), F.lit(RULES[2])), F.when(F.col("agency").isNull(), F.lit(RULES[3]))]
    r = items.withColumn("reasons", F.array_compact(F.array(*checks)))
    return r.withColumn("ok", F.size("reasons") == 0)


def split_rejects(items: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(valid rows, rejected rows with reasons, reject counts per rule)."""
    r = with_reasons(items)
    valid = r.filter("ok").drop("reasons", "ok")
    rejected = r.filter(~F.col("ok"))
    counts = rejected.select(F.explode("reasons").alias("rule")).groupBy("rule").count()
    return valid, rejected, counts


def call_inserts(pages: DataFrame, target: DataFrame, geocoder=None) -> DataFrame:
    """Calls to append: valid records whose id is not stored, first per id, geocoded."""
    valid, _, _ = split_rejects(call_items(pages))
    new = insert_if_absent(target, valid, ["id"], ORDER)
    placed = geocoder(materialize(new), "address") if geocoder else new.withColumns(
        {"lat": F.lit(None).cast("double"), "lon": F.lit(None).cast("double")})
    return placed.select(*CALL_COLUMNS)


def close_times(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Close times that later polls give for calls that are stored, or now inserted, without one: id, closetime, capture_id.

    Of several polls with a close time the latest counts. Calls that have one keep it.
    """
    valid = materialize(split_rejects(call_items(pages))[0].select("id", *ORDER, "closetime"))
    stored = stored.select("id", "closetime")
    new = insert_if_absent(stored, valid, ["id"], ORDER).select("id", "closetime")
    still_open = stored.union(new).filter("closetime IS NULL").select("id").distinct()
    told = valid.filter("closetime IS NOT NULL").groupBy("id").agg(F.max(F.struct(*ORDER, "closetime")).alias("last"))
    return told.join(still_open, "id", "left_semi").select("id", "last.closetime", "last.capture_id")


def load_gate(pages: DataFrame, feed: str = "calls") -> DataFrame:
    """One row: whether a run over these pages must fail (no page fetched with status 200)."""
    p = pages.filter(F.col("feed") == feed)
    return p.agg(F.count_if(F.col("status") == 200).alias("fetched")).withColumn("failed", F.col("fetched") == 0)


@dataclass(frozen=True)
class LambertConformal:
    """Lambert conformal conic (two standard parallels) on an ellipsoid; defaults: Iowa North
    state plane (NAD83, GRS80) with coordinates in US survey feet."""

    lat1: float = 43 + 16 / 60
    lat2: float = 42 + 4 / 60
    lat0: float = 41.5
    lon0: float = -93.5
    false_easting: float = 1_500_000.0
    false_northing: float = 1_000_000.0
    a: float = 6_378_137.0
    inv_f: float = 298.257222101
    unit: float = 1200 / 3937


def _lcc_constants(p: LambertConformal):
    f = 1 / p.inv_f
    e = math.sqrt(2 * f - f * f)

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def t(phi):
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2)

    p1, p2, p0 = (math.radians(x) for x in (p.lat1, p.lat2, p.lat0))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho0 = p.a * big_f * t(p0) ** n
    return e, n, big_f, rho0


def reproject(x: Column, y: Column, p: LambertConformal = LambertConformal(), iterations: int = 5) -> Column:
    """Projected (x, y) to a (lat, lon) struct by the inverse conic projection (Snyder 1987, ch. 15).

    Latitude is found by a fixed number of iterations of the isometric-latitude series, all as
    column arithmetic.
    """
    e, n, big_f, rho0 = _lcc_constants(p)
    dx = x * p.unit - p.false_easting
    dy = rho0 - (y * p.unit - p.false_northing)
    rho = F.sqrt(dx * dx + dy * dy) * (1 if n > 0 else -1)
    theta = F.atan2(dx * (1 if n > 0 else -1), dy * (1 if n > 0 else -1))
    t = F.pow(rho / (p.a * big_f), 1 / n)
    phi = F.lit(math.pi / 2) - 2 * F.atan(t)
    for _ in range(iterations):
        es = F.lit(e) * F.sin(phi)
        phi = F.lit(math.pi / 2) - 2 * F.atan(t * F.pow((1 - es) / (1 + es), e / 2))
    lon = theta / n + math.radians(p.lon0)
    return F.struct(F.degrees(phi).alias("lat"), F.degrees(lon).alias("lon"))


# ---- jobs over a folder of tables -------------------------------------------------------------

def calls_load_query(spark: SparkSession, base: str) -> DataFrame:
    from civicfeed.plans.geocode import geocoder_for
    return call_inserts(read_table(spark, base, "feed_pages"), read_table(spark, base, "dispatch_calls", "id"),
                        geocoder_for(spark, base))


def calls_close_times_query(spark: SparkSession, base: str) -> DataFrame:
    """Close times to fill in, from all landed polls."""
    return close_times(read_table(spark, base, "feed_pages"), read_table(spark, base, "dispatch_calls", "id", "closetime"))


def load_with_rejects_query(spark: SparkSession, base: str) -> DataFrame:
    r = with_reasons(call_items(read_table(spark, base, "feed_pages")))
    return r.select("capture_id", "page", "pos", "ok", "reasons")


def call_positions(calls: DataFrame) -> DataFrame:
    """``calls`` with ``_ll``, the (lat, lon) of their projected coordinates; null where one is null, 0 or not finite."""
    usable = [F.coalesce((F.abs(c) > 0) & (F.abs(c) < float("inf")), F.lit(False)) for c in ("geox", "geoy")]
    # A projection of its own, so that the iterative latitude is computed once per row.
    return calls.withColumn("_ll", F.when(usable[0] & usable[1], reproject(F.col("geox"), F.col("geoy"))))


def reproject_calls_query(spark: SparkSession, base: str) -> DataFrame:
    """Latitude and longitude of every stored call's projected coordinates."""
    calls = call_positions(read_table(spark, base, "dispatch_calls", "id", "geox", "geoy"))
    return calls.select("id", F.col("_ll.lat").alias("lat"), F.col("_ll.lon").alias("lon"))


# ---- statements of the results in DuckDB SQL, used to test the jobs above ------------------------

def _num_sql(field: str) -> str:
    """A JSON number other than 0, or numeric text, as double (missing, empty or 0 give null)."""
    v = f"json_extract(item, '$.{field}')"
    return (f"CASE WHEN json_type({v}) = 'VARCHAR' THEN TRY_CAST(nullif(trim(json_extract_string({v}, '$')), '') AS DOUBLE) "
            f"WHEN json_type({v}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST({v} AS DOUBLE) <> 0 THEN CAST({v} AS DOUBLE) END")


def _int_sql(field: str, typ: str) -> str:
    """A whole number, or text spelling one, as ``typ``; anything else null."""
    t = f"json_extract_string(item, '$.{field}')"
    return f"CASE WHEN regexp_full_match({t}, '\\s*[+-]?\\d+\\s*') THEN TRY_CAST(trim({t}) AS {typ}) END"


def _date_text_sql(field: str) -> str:
    return f"CASE WHEN json_type(item, '$.{field}') = 'VARCHAR' THEN json_extract_string(item, '$.{field}') END"


_CALL_ITEMS_SQL = f"""
WITH lists AS ({PAGE_LISTS_SQL}),
items AS (
  SELECT capture_id, fetched_at, page, CAST(generate_subscripts(arr, 1) - 1 AS INT) AS pos, unnest(arr) AS item
  FROM (SELECT *, json_extract(items, '$[*]') AS arr FROM lists WHERE feed = 'calls' AND items IS NOT NULL)),
raw AS (
  SELECT capture_id, fetched_at, page, pos, {_int_sql('id', 'BIGINT')} AS id, {_int_sql('invid', 'INTEGER')} AS invid,
         {_date_text_sql('starttime')} AS start_raw, {_date_text_sql('closetime')} AS close_raw,
         {", ".join(f"json_extract_string(item, '$.{f}') AS {f}" for f in TEXT_FIELDS)},
         {_num_sql('geox')} AS geox, {_num_sql('geoy')} AS geoy
  FROM items)
SELECT * EXCLUDE (start_raw, close_raw), {record_date_sql('start_raw')} AS starttime,
       {record_date_sql('close_raw')} AS closetime
FROM raw
"""

LOAD_WITH_REJECTS_SQL = f"""
WITH typed AS ({_CALL_ITEMS_SQL}),
r AS (SELECT capture_id, page, pos,
             list_filter([CASE WHEN id IS NULL THEN 'id_not_integer' END, CASE WHEN invid IS NULL THEN 'invid_null' END,
                          CASE WHEN starttime IS NULL THEN 'starttime_null' END,
                          CASE WHEN agency IS NULL THEN 'agency_null' END], lambda x: x IS NOT NULL) AS reasons
      FROM typed)
SELECT capture_id, page, pos, len(reasons) = 0 AS ok, reasons FROM r
"""

# The inserted calls without the geocoded columns, whose values depend on the gazetteer fallbacks.
CALLS_LOAD_SQL = f"""
WITH typed AS ({_CALL_ITEMS_SQL}),
valid AS (SELECT * FROM typed WHERE id IS NOT NULL AND invid IS NOT NULL AND starttime IS NOT NULL AND agency IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, page, pos, capture_id) AS rn FROM valid)
SELECT {", ".join(c for c in CALL_COLUMNS if c not in ("lat", "lon"))}
FROM ranked r WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM dispatch_calls d WHERE d.id = r.id)
"""

CALLS_CLOSE_TIMES_SQL = f"""
WITH typed AS ({_CALL_ITEMS_SQL}),
valid AS (SELECT * FROM typed WHERE id IS NOT NULL AND invid IS NOT NULL AND starttime IS NOT NULL AND agency IS NOT NULL),
new AS (SELECT id, closetime FROM valid WHERE id NOT IN (SELECT id FROM dispatch_calls)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, page, pos, capture_id) = 1),
still_open AS (SELECT id FROM dispatch_calls WHERE closetime IS NULL UNION SELECT id FROM new WHERE closetime IS NULL)
SELECT id, closetime, capture_id FROM valid WHERE closetime IS NOT NULL AND id IN (SELECT id FROM still_open)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page DESC, pos DESC, capture_id DESC) = 1
"""
