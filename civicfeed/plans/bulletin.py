"""Arrest bulletin: typed records with a content identity, loading, load reports and reconciliation.

Flow: landed pages -> pages before each capture's ending page -> one row per record ->
content id -> reject rows without key or invid -> first record per (id, key) -> skip keys
already stored -> parse event time and geocode -> append.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicfeed.functions.dates import sentinel_time, with_narrative_time, SENTINEL_TIME
from civicfeed.functions.text import content_id, strip_ws
from civicfeed.functions.values import as_int, nonzero_number, raw_id_text
from civicfeed.operators.dedup import keep_first
from civicfeed.operators.merge import insert_if_absent, stored_keys
from civicfeed.operators.store import materialize
from civicfeed.sources.pages import jget, pages_until_empty
from civicfeed.sources.tables import read_table
from civicfeed.plans.sql_parts import narrative_time_sql, norm_sql, strip_sql

KEY = ["id", "key"]
ORDER = ["fetched_at", "page", "pos", "capture_id"]
# Fields of a bulletin record kept as raw text.
TEXT_FIELDS = ("name", "time", "charge", "location", "crime", "property", "officer", "case",
               "description", "race", "sex", "lastname", "firstname", "middlename")
# Stored arrest_log column order.
ARREST_COLUMNS = ("id", "key", "site_id", "invid", "charge", "name", "crime", "location", "time",
                  "event_time", "property", "officer", "case", "description", "race", "sex",
                  "lastname", "firstname", "middlename", "geox", "geoy", "lat", "lon")
RECORD_COLUMNS = ("id", "key", "site_id", "invid", "name", "time", "charge", "location", "capture_id", "page", "pos")


def bulletin_items(pages: DataFrame) -> DataFrame:
    """Typed bulletin records of every page kept before its capture's ending page.

    Columns: capture_id, fetched_at, feed_day, page, pos, id, key, site_id, invid, the raw text
    fields, geox, geoy (numbers; missing, empty or 0 give null).
    """
    kept = pages_until_empty(pages.filter(F.col("feed") == "bulletin"))
    items = kept.select("capture_id", "fetched_at", "feed_day", "page", F.posexplode("items").alias("pos", "item"))
    items = items.withColumn("_idv", jget("item", "$.id", "variant"))
    typed = items.select(
        "capture_id", "fetched_at", "feed_day", "page", "pos",
        strip_ws(raw_id_text("_idv")).alias("site_id"),
        strip_ws(jget("item", "$.key")).alias("key"),
        as_int(jget("item", "$.invid", "variant")).alias("invid"),
        *[jget("item", f"$['{f}']").alias(f) for f in TEXT_FIELDS],
        nonzero_number(jget("item", "$.geox", "variant")).alias("geox"),
        nonzero_number(jget("item", "$.geoy", "variant")).alias("geoy"),
    )
    return typed.withColumn("id", content_id("site_id", "name", "time", "charge", "location"))


def bulletin_records(pages: DataFrame) -> DataFrame:
    """Bulletin records with their content identity, one row per item, repeats kept."""
    return bulletin_items(pages).select(*RECORD_COLUMNS)


def _flag_stored(items: DataFrame, target: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rejected records, valid records with ``_stored``), the stored-key lookup done once.

    Records without key or invid are split off before the join, so null keys never meet in
    one join partition. The valid side is written once with its flag, so the stored table's
    keys are read and joined a single time however many outcomes are derived from it.
    """
    ok = F.col("key").isNotNull() & F.col("invid").isNotNull()
    items = materialize(items)
    rejected = items.filter(~ok)
    known = stored_keys(target, KEY).withColumn("_stored", F.lit(True))
    flagged = materialize(items.filter(ok).join(known, KEY, "left")
                          .withColumn("_stored", F.coalesce("_stored", F.lit(False))))
    return rejected, flagged


def classify_records(items: DataFrame, target: DataFrame) -> DataFrame:
    """Every record with ``outcome``: rejected, stored, repeat or inserted.

    The winner per new key is a partial aggregate, so a hot key does not gather in one task.
    """
    rejected, flagged = _flag_stored(items, target)
    stored = flagged.filter("_stored").drop("_stored").withColumn("outcome", F.lit("stored"))
    new = flagged.filter(~F.col("_stored")).drop("_stored")
    winners = keep_first(new.select(*KEY, *ORDER), KEY, ORDER).withColumn("_win", F.lit(True))
    ranked = (new.join(winners, KEY + ORDER, "left")
              .withColumn("outcome", F.when(F.col("_win"), "inserted").otherwise("repeat")).drop("_win"))
    return rejected.withColumn("outcome", F.lit("rejected")).unionByName(stored).unionByName(ranked)


def load_summary_counts(items: DataFrame, target: DataFrame) -> DataFrame:
    """Per feed day: seen, inserted, stored, repeats and rejected, without labelling each record.

    Inserted records are the winners of new keys, counted on their own feed day; repeats are
    the other new records. Every step is a partial aggregate or the one stored-key join, and
    the per-day tallies are combined at the end.
    """
    rejected, flagged = _flag_stored(items, target)
    rej = rejected.groupBy("feed_day").agg(F.count("*").alias("rejected"))
    per_day = flagged.groupBy("feed_day").agg(F.count("*").alias("valid"),
                                              F.count_if("_stored").alias("stored"))
    new = flagged.filter(~F.col("_stored")).select(*KEY, *ORDER, "feed_day")
    inserted = (keep_first(new, KEY, ORDER).groupBy("feed_day").agg(F.count("*").alias("inserted")))
    days = per_day.join(rej, "feed_day", "full_outer").join(inserted, "feed_day", "left")
    z = F.lit(0).cast("bigint")
    valid, stored, ins, rj = (F.coalesce(F.col(c), z) for c in ("valid", "stored", "inserted", "rejected"))
    return days.select("feed_day", (valid + rj).alias("seen"), ins.alias("inserted"), stored.alias("stored"),
                       (valid - stored - ins).alias("repeats"), rj.alias("rejected"))


def enrich_event_time(df: DataFrame, src: str = "time", out: str = "event_time") -> DataFrame:
    """Parsed narrative time, or the 1900 sentinel when nothing parses."""
    parsed = with_narrative_time(df, src, "_parsed")
    return parsed.withColumn(out, F.coalesce("_parsed", sentinel_time())).drop("_parsed")


def new_records(pages: DataFrame, target: DataFrame) -> DataFrame:
    """The first record of each (id, key) that the arrest log doesn't hold, with its capture's feed day."""
    items = bulletin_items(pages)
    ok = items.filter(F.col("key").isNotNull() & F.col("invid").isNotNull())
    return insert_if_absent(target, ok, KEY, ORDER)


def enrich_summary(pages: DataFrame, target: DataFrame, geocoder) -> DataFrame:
    """Per feed day: inserted rows, those whose time parsed or failed, and those that each way of geocoding resolved.

    The address columns share the inserted rows: no_address, tier0 (coordinates in the text), flagged (never looked up),
    tier1 to tier6 (:func:`civicfeed.functions.address.address_candidates`) and not_found.
    """
    new = materialize(new_records(pages, target).select("feed_day", "time", "location"))
    timed = materialize(with_narrative_time(new, "time", "parsed").select("feed_day", "location", F.col("parsed").isNotNull().alias("parsed")))
    tier = F.col("geo_tier")
    kinds = {"no_address": tier.isNull(), "tier0": tier == 0, "flagged": tier == -1, **{f"tier{k}": tier == k for k in range(1, 7)},
             "not_found": tier == 99}
    return geocoder(timed, "location", keep_tier=True).groupBy("feed_day").agg(
        F.count("*").alias("inserted"), F.count_if("parsed").alias("time_parsed"), F.count_if(~F.col("parsed")).alias("time_failed"),
        *[F.count_if(F.coalesce(rows, F.lit(False))).alias(name) for name, rows in kinds.items()])


def bulletin_inserts(pages: DataFrame, target: DataFrame, geocoder=None) -> DataFrame:
    """Rows to append to the arrest log: first record of each unseen (id, key), enriched.

    ``geocoder`` maps a DataFrame with an address column ``location`` to one with ``lat`` and
    ``lon`` added; without one the coordinates stay null.
    """
    new = new_records(pages, target)
    timed = materialize(enrich_event_time(new)) if geocoder else enrich_event_time(new)
    placed = geocoder(timed, "location") if geocoder else timed.withColumns(
        {"lat": F.lit(None).cast("double"), "lon": F.lit(None).cast("double")})
    return placed.select(*ARREST_COLUMNS)


def load_summary(classified: DataFrame) -> DataFrame:
    """Per feed day: seen, inserted, stored, repeats and rejected record counts."""
    return (classified.groupBy("feed_day").agg(
        F.count("*").alias("seen"),
        F.count_if(F.col("outcome") == "inserted").alias("inserted"),
        F.count_if(F.col("outcome") == "stored").alias("stored"),
        F.count_if(F.col("outcome") == "repeat").alias("repeats"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected")))


def reconcile(seen: DataFrame, stored: DataFrame, keys=KEY) -> DataFrame:
    """Label each key matched (in both), missing (seen only) or unexpected (stored only)."""
    s = seen.select(*keys).distinct().withColumn("_seen", F.lit(True))
    t = stored.select(*keys).distinct().withColumn("_stored", F.lit(True))
    j = s.join(t, list(keys), "full_outer")
    state = (F.when(F.col("_seen") & F.col("_stored"), "matched")
             .when(F.col("_seen"), "missing").otherwise("unexpected"))
    return j.select(*keys, state.alias("state"))


def missing_sample(reconciled: DataFrame, n: int = 50) -> tuple[DataFrame, DataFrame]:
    """Up to ``n`` missing keys (in key order) and the count of the rest."""
    missing = reconciled.filter(F.col("state") == "missing")
    sample = missing.orderBy(*KEY).limit(n)
    rest = missing.agg(F.greatest(F.count("*") - n, F.lit(0)).alias("more"))
    return sample, rest


def reconcile_range(items: DataFrame, target: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Reconcile seen bulletin keys of feed days in [start, end] with stored keys of that range.

    Stored rows count when their event time lies from ``start`` 00:00 to before ``end`` + 1 day;
    null and sentinel times fall outside.
    """
    seen = items.filter(F.col("key").isNotNull() & F.col("invid").isNotNull()
                        & F.col("feed_day").between(F.lit(start), F.lit(end)))
    lo = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    stored = target.filter((F.col("event_time") >= lo) & (F.col("event_time") < hi)
                           & (F.col("event_time") != F.lit(SENTINEL_TIME).cast("timestamp_ntz")))
    return reconcile(seen, stored)


# ---- jobs over a folder of tables -------------------------------------------------------------

def bulletin_records_query(spark: SparkSession, base: str) -> DataFrame:
    return bulletin_records(read_table(spark, base, "feed_pages"))


def bulletin_load_query(spark: SparkSession, base: str) -> DataFrame:
    from civicfeed.plans.geocode import geocoder_for
    target = read_table(spark, base, "arrest_log")
    return bulletin_inserts(read_table(spark, base, "feed_pages"), target, geocoder_for(spark, base))


def bulletin_enrich_summary_query(spark: SparkSession, base: str) -> DataFrame:
    """How the inserted rows of each feed day got their time and position."""
    from civicfeed.plans.geocode import geocoder_for
    return enrich_summary(read_table(spark, base, "feed_pages"), read_table(spark, base, "arrest_log", *KEY), geocoder_for(spark, base))


def bulletin_load_summary_query(spark: SparkSession, base: str) -> DataFrame:
    items = bulletin_items(read_table(spark, base, "feed_pages"))
    return load_summary_counts(items, read_table(spark, base, "arrest_log", *KEY))


def bulletin_reconcile_query(spark: SparkSession, base: str, start: dt.date | None = None,
                           end: dt.date | None = None) -> DataFrame:
    """Reconcile over [start, end]; by default the span of landed bulletin feed days."""
    pages = read_table(spark, base, "feed_pages")
    items = bulletin_items(pages)
    if start is None or end is None:
        lo, hi = (pages.filter(F.col("feed") == "bulletin")
                  .agg(F.min("feed_day"), F.max("feed_day")).first())
        start, end = start or lo, end or hi
    return reconcile_range(items, read_table(spark, base, "arrest_log", "id", "key", "event_time"), start, end)


# ---- statements of the results in DuckDB SQL, used to test the jobs above ------------------------

def _bulletin_items_sql() -> str:
    text = ", ".join(f"json_extract_string(item, '$.\"{f}\"') AS \"{f}\"" for f in TEXT_FIELDS)
    id_v = "json_extract(item, '$.id')"
    raw_id = (f"CASE WHEN json_type({id_v}) = 'VARCHAR' THEN json_extract_string({id_v}, '$') "
              f"WHEN json_type({id_v}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST({id_v} AS DOUBLE) <> 0 "
              f"THEN CAST(CAST(trunc(CAST({id_v} AS DOUBLE)) AS HUGEINT) AS VARCHAR) ELSE '' END")
    return f"""
WITH parsed AS (
  SELECT capture_id, fetched_at, feed_day, page, status,
         CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS doc
  FROM feed_pages WHERE feed = 'bulletin'),
lists AS (
  SELECT *, CASE WHEN json_type(doc) = 'ARRAY' THEN doc
                 WHEN json_type(doc, '$.rows') = 'ARRAY' THEN json_extract(doc, '$.rows')
                 WHEN json_type(doc, '$.data') = 'ARRAY' THEN json_extract(doc, '$.data')
                 WHEN json_type(doc, '$.records') = 'ARRAY' THEN json_extract(doc, '$.records') END AS items
  FROM parsed),
first_end AS (
  SELECT capture_id, min(page) AS first_end FROM lists
  WHERE status <> 200 OR items IS NULL OR json_array_length(items) = 0 GROUP BY capture_id),
kept AS (
  SELECT l.* FROM lists l LEFT JOIN first_end f USING (capture_id) WHERE f.first_end IS NULL OR l.page < f.first_end),
items AS (
  SELECT capture_id, fetched_at, feed_day, page, CAST(generate_subscripts(arr, 1) - 1 AS INT) AS pos,
         unnest(arr) AS item
  FROM (SELECT *, json_extract(items, '$[*]') AS arr FROM kept)),
typed AS (
  SELECT capture_id, fetched_at, feed_day, page, pos, {strip_sql(raw_id)} AS site_id,
         {strip_sql("json_extract_string(item, '$.key')")} AS key,
         TRY_CAST(json_extract_string(item, '$.invid') AS INTEGER) AS invid, {text},
         CASE WHEN json_type(item, '$.geox') = 'VARCHAR' THEN TRY_CAST(nullif(trim(json_extract_string(item, '$.geox')), '') AS DOUBLE)
              WHEN CAST(json_extract(item, '$.geox') AS DOUBLE) <> 0 THEN CAST(json_extract(item, '$.geox') AS DOUBLE) END AS geox,
         CASE WHEN json_type(item, '$.geoy') = 'VARCHAR' THEN TRY_CAST(nullif(trim(json_extract_string(item, '$.geoy')), '') AS DOUBLE)
              WHEN CAST(json_extract(item, '$.geoy') AS DOUBLE) <> 0 THEN CAST(json_extract(item, '$.geoy') AS DOUBLE) END AS geoy
  FROM items)
SELECT md5(site_id || '_' || {norm_sql('name')} || '_' || {norm_sql('time')} || '_' || {norm_sql('charge')}
           || '_' || {norm_sql('location')}) AS id, *,
       {narrative_time_sql('time')} AS parsed_time
FROM typed
"""


def _classified_sql() -> str:
    return f"""
WITH recs AS ({_bulletin_items_sql()}),
known AS (SELECT DISTINCT id, key FROM arrest_log),
valid AS (SELECT r.*, EXISTS (SELECT 1 FROM known k WHERE k.id = r.id AND k.key = r.key) AS is_stored
          FROM recs r WHERE key IS NOT NULL AND invid IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id, key ORDER BY fetched_at, page, pos, capture_id) AS rn
           FROM valid WHERE NOT is_stored)
SELECT *, 'inserted' AS outcome FROM ranked WHERE rn = 1
UNION ALL BY NAME SELECT *, 'repeat' AS outcome FROM ranked WHERE rn > 1
UNION ALL BY NAME SELECT *, 'stored' AS outcome FROM valid WHERE is_stored
UNION ALL BY NAME SELECT *, 'rejected' AS outcome FROM recs WHERE key IS NULL OR invid IS NULL
"""


BULLETIN_RECORDS_SQL = f"""
SELECT id, key, site_id, invid, name, time, charge, location, capture_id, page, pos FROM ({_bulletin_items_sql()})
"""

BULLETIN_LOAD_SUMMARY_SQL = f"""
SELECT feed_day, count(*) AS seen, count(*) FILTER (WHERE outcome = 'inserted') AS inserted,
       count(*) FILTER (WHERE outcome = 'stored') AS stored, count(*) FILTER (WHERE outcome = 'repeat') AS repeats,
       count(*) FILTER (WHERE outcome = 'rejected') AS rejected
FROM ({_classified_sql()}) GROUP BY feed_day
"""

# The inserted rows without the geocoded columns, whose values depend on the gazetteer fallbacks.
BULLETIN_LOAD_SQL = f"""
SELECT id, key, site_id, invid, charge, name, crime, location, time,
       coalesce(parsed_time, TIMESTAMP '1900-01-01 00:00:00') AS event_time, property, officer, "case",
       description, race, sex, lastname, firstname, middlename, geox, geoy
FROM ({_classified_sql()}) WHERE outcome = 'inserted'
"""

# Reconciliation over the whole span of landed bulletin feed days.
BULLETIN_RECONCILE_SQL = f"""
WITH recs AS ({_bulletin_items_sql()}),
span AS (SELECT min(feed_day) AS lo, max(feed_day) AS hi FROM feed_pages WHERE feed = 'bulletin'),
seen AS (SELECT DISTINCT id, key FROM recs, span
         WHERE key IS NOT NULL AND invid IS NOT NULL AND feed_day BETWEEN lo AND hi),
stored AS (SELECT DISTINCT id, key FROM arrest_log, span
           WHERE event_time >= CAST(lo AS TIMESTAMP) AND event_time < CAST(hi AS TIMESTAMP) + INTERVAL 1 DAY
             AND event_time <> TIMESTAMP '1900-01-01 00:00:00')
SELECT coalesce(s.id, t.id) AS id, coalesce(s.key, t.key) AS key,
       CASE WHEN s.id IS NOT NULL AND t.id IS NOT NULL THEN 'matched' WHEN s.id IS NOT NULL THEN 'missing'
            ELSE 'unexpected' END AS state
FROM seen s FULL OUTER JOIN stored t ON s.id = t.id AND s.key = t.key
"""
