"""Landed captures: record unwrapping, capture completeness, gates and freshness, and the
registry feed (list filtering, detail triage, mapping and sync)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicfeed.functions.dates import with_record_date
from civicfeed.functions.text import strip_ws
from civicfeed.functions.values import as_text, is_text, is_number, parse_json
from civicfeed.operators.dedup import keep_latest
from civicfeed.operators.merge import upsert
from civicfeed.operators.store import materialize
from civicfeed.sources.pages import (capture_pages_until_empty, jget, page_manifest, page_records,
                                     pages_until_empty, with_record_list)
from civicfeed.sources.tables import read_table
from civicfeed.plans.sql_parts import PAGE_LISTS_SQL, record_date_sql, strip_sql


def capture_gate(pages: DataFrame) -> DataFrame:
    """Per capture: pages, error pages (not 200 or no record list), records, and whether it failed."""
    listed = with_record_list(pages.select("capture_id", "feed", "status", "body"))
    err = (F.col("status") != 200) | F.col("items").isNull()
    per = listed.groupBy("capture_id").agg(
        F.first("feed").alias("feed"), F.count("*").alias("pages"), F.count_if(err).alias("error_pages"),
        F.coalesce(F.sum(F.size("items")), F.lit(0)).cast("bigint").alias("records"))
    per = per.withColumn("records", F.when(F.col("records") < 0, 0).otherwise(F.col("records")))
    return per.withColumn("failed", (F.col("error_pages") > 0) | (F.col("records") == 0))


def feed_freshness(pages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per feed: captures, latest fetch, latest fetch of a capture that did not fail, hours since."""
    gate = capture_gate(pages).select("capture_id", "failed")
    per_capture = pages.groupBy("feed", "capture_id").agg(F.max("fetched_at").alias("fetched_at"))
    j = per_capture.join(gate, "capture_id")
    per = j.groupBy("feed").agg(F.count("*").alias("captures"), F.max("fetched_at").alias("last_fetch"),
                                F.max(F.when(~F.col("failed"), F.col("fetched_at"))).alias("last_good"))
    at = F.lit(as_of).cast("timestamp")
    hours = F.floor((F.unix_micros(at) - F.unix_micros(F.col("last_good"))) / F.lit(3_600_000_000))
    return per.withColumn("hours_since_good", F.when(F.col("last_good").isNotNull(), hours).cast("bigint"))


def registry_list(pages: DataFrame) -> DataFrame:
    """Registry list items with a non-blank trimmed id, from pages before each capture's end."""
    kept = pages_until_empty(pages.filter(F.col("feed") == "registry"))
    items = kept.select("capture_id", "fetched_at", "feed_day", "page", F.posexplode("items").alias("pos", "item"))
    rid = strip_ws(jget("item", "$.registrant_id"))
    last = jget("item", "$.last_changed", "variant")
    return items.select("capture_id", "fetched_at", "feed_day", "page", "pos", rid.alias("registrant_id"),
                        F.when(is_text(last), as_text(last)).alias("last_changed_raw")).filter(
        F.length("registrant_id") > 0)


def registry_changed_since(pages: DataFrame, as_of: dt.date) -> DataFrame:
    """Registry entries whose last change was the day before ``as_of``, on the pages that a registry load walks."""
    items = with_record_date(registry_list(pages), "last_changed_raw", "_lc")
    day = F.to_date("_lc")
    return (items.filter(day == F.date_sub(F.lit(as_of), 1))
            .select("registrant_id", day.alias("last_changed")).distinct())


def _is_object(v):
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def triage_payloads(details: DataFrame) -> DataFrame:
    """Label each registry detail response skipped, error or ok and pick its record object.

    404 or an empty JSON list: skipped. A JSON object, or a list whose first item is an
    object: ok. Anything else (a list starting with text, a scalar, an unparsable body, another
    non-200 status): error.
    """
    d = details.withColumn("_v", parse_json("body"))
    as_list = F.try_variant_get("_v", "$", "array<variant>")
    first = F.try_variant_get("_v", "$[0]", "variant")
    chosen = F.when(_is_object(F.col("_v")), F.col("_v")).when(as_list.isNotNull() & _is_object(first), first)
    outcome = (F.when(F.col("status") == 404, "skipped").when(F.col("status") != 200, "error")
               .when(as_list.isNotNull() & (F.size(as_list) == 0), "skipped")
               .when(chosen.isNotNull(), "ok").otherwise("error"))
    return d.withColumn("outcome", outcome).withColumn("record_v", F.when(F.col("outcome") == "ok", chosen)).drop("_v")


def _num_text(v):
    """A JSON value as text only when truthy (non-empty text or non-zero number)."""
    t = as_text(v)
    return F.when(is_text(v) & (t != ""), t).when(is_number(v) & (F.try_variant_get(v, "$", "double") != 0), t)


def _field(name: str, typ: str = "string"):
    return jget("r", f"$['{name}']", typ)


def registrant_id(record: str):
    """The first of a record's id fields that holds a non-empty text or a number other than 0."""
    return F.coalesce(*[_num_text(jget(record, f"$.{f}", "variant")) for f in ("registrant", "registrant_id", "id")])


def map_registrants(triaged: DataFrame) -> DataFrame:
    """Registrant rows with nested convictions (with victims), aliases and markings.

    A record without an id (:func:`registrant_id`) is dropped. Dates parse with the loader formats; a record whose birth date or
    change date is present but unparsable is dropped, so a bad date never half-loads a record.
    """
    # Written once, as each of about forty fields would otherwise parse its response again.
    r = materialize(triaged.filter(F.col("outcome") == "ok").select(
        "entity_key", "fetched_at", "content", F.col("record_v").alias("r")))
    conv = F.transform(F.coalesce(_field("convictions", "array<variant>"), F.array().cast("array<variant>")), lambda c: F.struct(
        F.try_variant_get(c, "$.conviction", "string").alias("conviction_text"),
        F.coalesce(F.nullif(F.try_variant_get(c, "$.registrant_age", "string"), F.lit("")), F.lit("0")).alias("registrant_age"),
        F.transform(F.coalesce(F.try_variant_get(c, "$.victims", "array<variant>"), F.array().cast("array<variant>")),
                    lambda v: F.struct(F.try_variant_get(v, "$.gender", "string").alias("gender"),
                                       F.try_variant_get(v, "$.age", "string").alias("age_group"))).alias("victims")))
    aliases = F.transform(F.coalesce(_field("aliases", "array<variant>"), F.array().cast("array<variant>")), lambda a: F.struct(
        *[F.try_variant_get(a, f"$.{f}", "string").alias(f) for f in ("last_name", "first_name", "middle_name")]))
    marks = F.transform(F.coalesce(_field("skin_markings", "array<variant>"), F.array().cast("array<variant>")),
                        lambda m: F.coalesce(F.when(F.schema_of_variant(m) == "STRING", F.try_variant_get(m, "$", "string")),
                                             F.try_variant_get(m, "$.marking_value", "string"),
                                             F.try_variant_get(m, "$.skin_marking", "string")))
    dist_raw = _field("distance", "variant")
    dist_txt = as_text(dist_raw)
    distance = F.when(F.lower(F.coalesce(dist_txt, F.lit(""))) != "not available",
                      F.when(is_number(dist_raw) & (F.try_variant_get(dist_raw, "$", "double") != 0),
                             F.try_variant_get(dist_raw, "$", "double"))
                      .when(is_text(dist_raw) & (dist_txt != ""), dist_txt.try_cast("double")))
    m = r.select(
        registrant_id("r").alias("registrant_id"),
        _num_text(_field("oci", "variant")).try_cast("int").alias("oci"),
        *[_field(f).alias(f) for f in ("last_name", "first_name", "middle_name", "gender", "tier", "race",
                                  "hair_color", "eye_color")],
        _num_text(_field("height_inches", "variant")).try_cast("int").alias("height_inches"),
        _num_text(_field("weight_pounds", "variant")).try_cast("int").alias("weight_pounds"),
        _field("line_1").alias("address_line_1"), _field("line_2").alias("address_line_2"),
        *[_field(f).alias(f) for f in ("city", "state", "postal_code", "county", "lat", "lon")],
        _field("birthdate").alias("_birth"),
        *[_field(f).try_cast("int").alias(f) for f in ("victim_minors", "victim_adults", "victim_unknown")],
        _field("registrant_cluster").alias("registrant_cluster"), _field("photo").alias("photo_url"),
        distance.alias("distance"), _field("last_changed").alias("_changed"),
        F.col("fetched_at"), F.col("content").alias("photo_data"),
        conv.alias("convictions"), aliases.alias("aliases"), marks.alias("markings"))
    m = with_record_date(m, "_birth", "_birth_ts")
    m = with_record_date(m, "_changed", "_changed_ts")
    bad_date = ((F.coalesce(F.col("_birth"), F.lit("")) != "") & F.col("_birth_ts").isNull()) | (
        (F.coalesce(F.col("_changed"), F.lit("")) != "") & F.col("_changed_ts").isNull())
    m = m.filter(F.col("registrant_id").isNotNull() & ~bad_date)
    return m.withColumn("birthdate", F.to_date("_birth_ts")).withColumn("last_changed", F.to_date("_changed_ts")).drop(
        "_birth", "_birth_ts", "_changed", "_changed_ts")


REGISTRANT_COLUMNS = ("registrant_id", "oci", "last_name", "first_name", "middle_name", "gender", "tier", "race",
                      "hair_color", "eye_color", "height_inches", "weight_pounds", "address_line_1", "address_line_2",
                      "city", "state", "postal_code", "county", "lat", "lon", "birthdate", "victim_minors",
                      "victim_adults", "victim_unknown", "registrant_cluster", "photo_url", "distance", "last_changed",
                      "updated_at", "photo_data")


def registry_sync(pages: DataFrame, details: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Upsert listed registrants from their latest ok detail record; returns the new state with ``action``.

    Only registrants present in the list pages are synced (list and detail meet in an inner
    join); a registrant fetched more than once takes its latest record.
    """
    listed = registry_list(pages).select("registrant_id").distinct()
    mapped = map_registrants(triage_payloads(details.filter(F.col("feed") == "registry")))
    latest = keep_latest(mapped, ["registrant_id"], ["fetched_at"])
    batch = latest.join(listed, "registrant_id").withColumn("updated_at", F.col("fetched_at").cast("timestamp_ntz"))
    batch = batch.select(*REGISTRANT_COLUMNS, "convictions", "aliases", "markings")
    if state is None:
        state = batch.limit(0)
    return upsert(state, batch, ["registrant_id"])


# ---- jobs over a folder of tables -------------------------------------------------------------

def page_records_query(spark: SparkSession, base: str) -> DataFrame:
    return page_records(read_table(spark, base, "feed_pages"))


def capture_pages_until_empty_query(spark: SparkSession, base: str) -> DataFrame:
    return capture_pages_until_empty(read_table(spark, base, "feed_pages"))


def page_manifest_query(spark: SparkSession, base: str, size: int = 25) -> DataFrame:
    return page_manifest(read_table(spark, base, "feed_pages"), size)


def capture_gate_query(spark: SparkSession, base: str) -> DataFrame:
    return capture_gate(read_table(spark, base, "feed_pages"))


def feed_freshness_query(spark: SparkSession, base: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Freshness at ``as_of``; by default at the latest landed fetch."""
    pages = read_table(spark, base, "feed_pages", "feed", "capture_id", "fetched_at", "status", "body")
    if as_of is None:
        as_of = pages.agg(F.max("fetched_at")).first()[0]
    return feed_freshness(pages, as_of)


def registry_changed_since_query(spark: SparkSession, base: str, as_of: dt.date | None = None) -> DataFrame:
    """Changes of the day before ``as_of``; by default the latest registry poll day."""
    pages = read_table(spark, base, "feed_pages")
    if as_of is None:
        as_of = pages.filter(F.col("feed") == "registry").agg(F.max("feed_day")).first()[0]
    return registry_changed_since(pages, as_of)


def payload_triage_query(spark: SparkSession, base: str) -> DataFrame:
    details = read_table(spark, base, "detail_pages", "feed", "entity_key", "fetched_at", "status", "body")
    t = triage_payloads(details.filter(F.col("feed") == "registry"))
    return t.select("entity_key", "fetched_at", "outcome", F.to_json("record_v").alias("record"))


def registry_records_query(spark: SparkSession, base: str) -> DataFrame:
    """Mapped registrant rows (one per ok detail response) with nested child lists."""
    details = read_table(spark, base, "detail_pages").filter(F.col("feed") == "registry")
    return map_registrants(triage_payloads(details))


def registry_sync_query(spark: SparkSession, base: str) -> DataFrame:
    return registry_sync(read_table(spark, base, "feed_pages"), read_table(spark, base, "detail_pages"))


# ---- statements of the results in DuckDB SQL, used to test the jobs above ------------------------

PAGE_RECORDS_SQL = f"""
WITH lists AS ({PAGE_LISTS_SQL}),
arrays AS (SELECT feed, capture_id, page, json_extract(items, '$[*]') AS arr FROM lists WHERE items IS NOT NULL)
SELECT feed, capture_id, page, CAST(generate_subscripts(arr, 1) - 1 AS INT) AS pos, CAST(unnest(arr) AS VARCHAR) AS record
FROM arrays
"""

CAPTURE_PAGES_UNTIL_EMPTY_SQL = f"""
WITH lists AS ({PAGE_LISTS_SQL}),
marked AS (
  SELECT feed, capture_id, page, CAST(json_array_length(items) AS INT) AS n_records,
         status <> 200 OR items IS NULL OR json_array_length(items) = 0
         OR (feed = 'registry' AND NOT EXISTS (
               SELECT 1 FROM unnest(json_extract(items, '$[*]')) AS t(item)
               WHERE length(trim(json_extract_string(t.item, '$.registrant_id'))) > 0)) AS ends
  FROM lists WHERE feed IN ('bulletin', 'registry')),
first_end AS (SELECT capture_id, min(page) AS first_end FROM marked WHERE ends GROUP BY capture_id)
SELECT m.feed, m.capture_id, m.page, m.n_records
FROM marked m LEFT JOIN first_end f USING (capture_id)
WHERE f.first_end IS NULL OR m.page < f.first_end
"""

CAPTURE_GATE_SQL = f"""
WITH lists AS ({PAGE_LISTS_SQL})
SELECT capture_id, any_value(feed) AS feed, count(*) AS pages,
       count(*) FILTER (WHERE status <> 200 OR items IS NULL) AS error_pages,
       CAST(coalesce(sum(json_array_length(items)), 0) AS BIGINT) AS records,
       count(*) FILTER (WHERE status <> 200 OR items IS NULL) > 0
         OR coalesce(sum(json_array_length(items)), 0) = 0 AS failed
FROM lists GROUP BY capture_id
"""

PAGE_MANIFEST_SQL = """
WITH sup AS (SELECT capture_id, page, status, body FROM feed_pages WHERE feed = 'supervision'),
totals AS (
  SELECT capture_id, arg_min(total, page) AS total FROM (
    SELECT capture_id, page, TRY_CAST(json_extract(body::JSON, '$.recordsFiltered') AS BIGINT) AS total
    FROM sup WHERE status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT')
  WHERE total IS NOT NULL GROUP BY capture_id),
offsets AS (SELECT capture_id, total, unnest(range(0, total, 25)) AS "offset" FROM totals WHERE total > 0)
SELECT o.capture_id, o.total, o."offset", CAST(o."offset" // 25 + 1 AS INT) AS page,
       EXISTS (SELECT 1 FROM sup s WHERE s.capture_id = o.capture_id AND s.status = 200
               AND s.page = o."offset" // 25 + 1) AS present
FROM offsets o
"""

PAYLOAD_TRIAGE_SQL = """
WITH d AS (
  SELECT entity_key, fetched_at, status, CASE WHEN json_valid(body) THEN body::JSON END AS doc
  FROM detail_pages WHERE feed = 'registry'),
o AS (
  SELECT entity_key, fetched_at,
         CASE WHEN status = 404 THEN 'skipped'
              WHEN status <> 200 THEN 'error'
              WHEN json_type(doc) = 'ARRAY' AND json_array_length(doc) = 0 THEN 'skipped'
              WHEN json_type(doc) = 'OBJECT' THEN 'ok'
              WHEN json_type(doc) = 'ARRAY' AND json_type(doc, '$[0]') = 'OBJECT' THEN 'ok'
              ELSE 'error' END AS outcome,
         CASE WHEN json_type(doc) = 'OBJECT' THEN doc ELSE json_extract(doc, '$[0]') END AS chosen
  FROM d)
SELECT entity_key, fetched_at, outcome, CASE WHEN outcome = 'ok' THEN CAST(chosen AS VARCHAR) END AS record FROM o
"""

REGISTRY_CHANGED_SINCE_SQL = f"""
WITH lists AS ({PAGE_LISTS_SQL}),
walked AS ({CAPTURE_PAGES_UNTIL_EMPTY_SQL}),
items AS (SELECT unnest(json_extract(items, '$[*]')) AS item FROM lists SEMI JOIN walked USING (feed, capture_id, page)
          WHERE feed = 'registry'),
typed AS (
  SELECT {strip_sql("json_extract_string(item, '$.registrant_id')")} AS registrant_id,
         CASE WHEN json_type(item, '$.last_changed') = 'VARCHAR' THEN json_extract_string(item, '$.last_changed') END AS raw
  FROM items),
day AS (SELECT max(feed_day) - INTERVAL 1 DAY AS d FROM feed_pages WHERE feed = 'registry')
SELECT DISTINCT registrant_id, CAST({record_date_sql('raw')} AS DATE) AS last_changed
FROM typed, day WHERE length(registrant_id) > 0 AND CAST({record_date_sql('raw')} AS DATE) = CAST(day.d AS DATE)
"""

# Freshness as of the latest landed fetch.
FEED_FRESHNESS_SQL = f"""
WITH gate AS ({CAPTURE_GATE_SQL}),
caps AS (SELECT feed, capture_id, max(fetched_at) AS fetched_at FROM feed_pages GROUP BY feed, capture_id),
per AS (SELECT c.feed, count(*) AS captures, max(c.fetched_at) AS last_fetch,
               max(c.fetched_at) FILTER (WHERE NOT g.failed) AS last_good
        FROM caps c JOIN gate g USING (capture_id) GROUP BY c.feed),
as_of AS (SELECT max(fetched_at) AS at FROM feed_pages)
SELECT feed, captures, last_fetch, last_good,
       CAST(floor((epoch_us(as_of.at) - epoch_us(last_good)) / 3600000000) AS BIGINT) AS hours_since_good
FROM per, as_of
"""
