"""Upkeep of the stored arrest and call tables: backfills, patches, deletes, key checks and tallies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicfeed.functions.dates import SENTINEL_TIME, sentinel_time, with_narrative_time, with_record_date
from civicfeed.functions.text import content_id, normalize_text, strip_ws
from civicfeed.functions.values import as_long, as_text, raw_id_text
from civicfeed.operators.dedup import check_primary_key, duplicate_groups, semantic_dedup
from civicfeed.operators.merge import delete_keys
from civicfeed.operators.ordering import prefix_sums, top_n
from civicfeed.plans.bulletin import BULLETIN_RECORDS_SQL, bulletin_items
from civicfeed.sources.pages import jget, page_items
from civicfeed.sources.tables import read_table
from civicfeed.plans.sql_parts import PAGE_LISTS_SQL, narrative_time_sql, norm_sql, record_date_sql, strip_sql


def backfill_event_time(arrests: DataFrame) -> DataFrame:
    """Pending rows (null event_time) with the parsed narrative time, or the sentinel and parsed false."""
    pending = arrests.filter(F.col("event_time").isNull()).drop("event_time")
    parsed = with_narrative_time(pending, "time", "_t")
    return parsed.withColumn("parsed", F.col("_t").isNotNull()).withColumn(
        "event_time", F.coalesce("_t", sentinel_time())).drop("_t")


def patch_event_times(arrests: DataFrame) -> DataFrame:
    """The whole table with every null event_time filled from its narrative (or the sentinel).

    The fill depends only on the row itself, so it is a row-local projection: no join, no
    shuffle, and applying it twice changes nothing.
    """
    pending = arrests.withColumn("_text", F.when(F.col("event_time").isNull(), F.col("time")))
    parsed = with_narrative_time(pending, "_text", "_t")
    fill = F.coalesce("event_time", "_t", sentinel_time())
    return parsed.withColumn("event_time", fill).select(*arrests.columns)


def enrichment_backlog(arrests: DataFrame, calls: DataFrame) -> DataFrame:
    """Pending, failed and done counts per (source, task)."""
    sentinel = F.lit(SENTINEL_TIME).cast("timestamp_ntz")

    def tally(df, source, task, pending, failed):
        return df.agg(F.count_if(pending).alias("pending"), F.count_if(~pending & failed).alias("failed"),
                      F.count_if(~pending & ~failed).alias("done")).select(
            F.lit(source).alias("source"), F.lit(task).alias("task"), "pending", "failed", "done")

    geo_pending = F.col("lat").isNull() | F.col("lon").isNull()
    geo_failed = (F.col("lat") == 0) & (F.col("lon") == 0)
    return (tally(arrests, "arrest_log", "event_time", F.col("event_time").isNull(),
                  F.coalesce(F.col("event_time") == sentinel, F.lit(False)))
            .unionByName(tally(arrests, "arrest_log", "geocode", geo_pending, F.coalesce(geo_failed, F.lit(False))))
            .unionByName(tally(calls, "dispatch_calls", "geocode", geo_pending, F.coalesce(geo_failed, F.lit(False)))))


def lookup_keys(arrests: DataFrame, ids: DataFrame) -> DataFrame:
    """Every stored row for each requested id (exact match), or one not-found row per missing id."""
    req = ids.select(F.col("id")).filter(F.col("id").isNotNull()).distinct()
    hits = arrests.select("id", "key", "name", "event_time").withColumn("found", F.lit(True))
    j = req.join(hits, "id", "left")
    return j.select("id", "key", "name", "event_time", F.coalesce("found", F.lit(False)).alias("found"))


def with_content_ids(arrests: DataFrame) -> DataFrame:
    """``arrests`` with ``new_id``, the id that the bulletin load gives to their content."""
    return arrests.withColumn("new_id", content_id(strip_ws("site_id"), "name", "time", "charge", "location"))


def rekey_map(arrests: DataFrame) -> DataFrame:
    """One row for each content id and key: the stored rows that it stands for and their former ids."""
    return with_content_ids(arrests).groupBy(F.col("new_id").alias("id"), "key").agg(
        F.count("*").alias("rows"), F.sort_array(F.collect_set("id")).alias("old_ids"))


def rekey(arrests: DataFrame) -> DataFrame:
    """The arrest log under content ids, one row for each id and key.

    The fields that make the id come from one row. Every other column takes the first filled value by former id, where a
    parsed time and resolved coordinates come before failure marks.
    """
    identity, points = ["site_id", "name", "time", "charge", "location"], ["lat", "lon"]
    rest = [c for c in arrests.columns if c not in ("id", "key", *identity, *points)]
    first = lambda filled, value, *before: F.min(F.when(filled, F.struct(*[b.alias(f"b{i}") for i, b in enumerate(before)], F.col("id").alias("at"), value.alias("v"))))["v"]
    failed = F.col("event_time") == sentinel_time()
    types = dict(arrests.dtypes)
    picked = [first(F.col(c).isNotNull() & (F.col(c) != "" if types[c] == "string" else F.lit(True)), F.col(c), *([failed] if c == "event_time" else [])).alias(c)
              for c in rest]
    merged = with_content_ids(arrests).groupBy("new_id", "key").agg(
        F.min(F.struct("id", *identity)).alias("_same"), *picked,
        first(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct(*points), (F.col("lat") == 0) & (F.col("lon") == 0)).alias("_at"))
    columns = {"id": "new_id", **{c: f"_same.{c}" for c in identity}, **{c: f"_at.{c}" for c in points}}
    return merged.select(*[F.col(columns.get(c, c)).alias(c) for c in arrests.columns])


# ---- jobs over a folder of tables -------------------------------------------------------------

def event_time_backfill_query(spark: SparkSession, base: str) -> DataFrame:
    arrests = read_table(spark, base, "arrest_log", "id", "key", "time", "event_time")
    return backfill_event_time(arrests).select("id", "key", "time", "event_time", "parsed")


def patch_event_times_query(spark: SparkSession, base: str) -> DataFrame:
    arrests = read_table(spark, base, "arrest_log", "id", "key", "time", "event_time", "location", "lat", "lon")
    return patch_event_times(arrests)


def delete_keys_query(spark: SparkSession, base: str, doomed: list[tuple[str, str]] | None = None) -> DataFrame:
    """Arrest rows without the ``doomed`` (id, key) pairs; by default those that duplicate clean-up drops."""
    arrests = read_table(spark, base, "arrest_log")
    if doomed is None:
        _, pairs = semantic_dedup(arrests)
    else:
        pairs = spark.createDataFrame(doomed, "id string, key string")
    return delete_keys(arrests, pairs, ["id", "key"]).select("id", "key", "name", "event_time")


def arrest_log_rekey_query(spark: SparkSession, base: str) -> DataFrame:
    """The content ids of the stored arrest log, each with the ids that it replaces."""
    return rekey_map(read_table(spark, base, "arrest_log", "id", "key", "site_id", "name", "time", "charge", "location"))


def duplicate_groups_query(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_groups(read_table(spark, base, "arrest_log", "id", "key", "event_time", "name"))


def semantic_dedup_query(spark: SparkSession, base: str) -> DataFrame:
    _, dropped = semantic_dedup(read_table(spark, base, "arrest_log"))
    return dropped


def check_primary_key_query(spark: SparkSession, base: str) -> DataFrame:
    return check_primary_key(read_table(spark, base, "arrest_log", "id", "key"))


def lookup_keys_query(spark: SparkSession, base: str, ids: list[str] | None = None) -> DataFrame:
    """Look up ``ids``; by default every content id seen in the landed bulletin pages."""
    arrests = read_table(spark, base, "arrest_log", "id", "key", "name", "event_time")
    if ids is not None:
        req = spark.createDataFrame([(i,) for i in ids], "id string")
    else:
        req = bulletin_items(read_table(spark, base, "feed_pages")).select("id")
    return lookup_keys(arrests, req)


def enrichment_backlog_query(spark: SparkSession, base: str) -> DataFrame:
    return enrichment_backlog(read_table(spark, base, "arrest_log", "event_time", "lat", "lon"),
                              read_table(spark, base, "dispatch_calls", "lat", "lon"))


def narrative_time_query(spark: SparkSession, base: str) -> DataFrame:
    times = read_table(spark, base, "arrest_log", "time").filter(F.col("time").isNotNull()).distinct()
    return with_narrative_time(times, "time", "event_time")


def normalize_text_query(spark: SparkSession, base: str) -> DataFrame:
    a = read_table(spark, base, "arrest_log", "name", "charge", "location")
    vals = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw"))
                               for f in ("name", "charge", "location")]))
    d = a.select(vals.alias("v")).select("v.field", "v.raw").distinct()
    return d.withColumn("norm", normalize_text("raw"))


def parse_date_values_query(spark: SparkSession, base: str) -> DataFrame:
    """dob and date_arr of every roster list item parsed by the loader format list."""
    items = page_items(read_table(spark, base, "feed_pages").filter(F.col("feed") == "roster"),
                       keep=("capture_id", "page"))
    fields = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), jget("item", f"$.{f}", "variant").alias("v"))
                                 for f in ("dob", "date_arr")]))
    vals = items.select("capture_id", "pos", fields.alias("x")).select(
        "capture_id", "pos", "x.field", F.when(F.schema_of_variant("x.v") == "STRING", as_text("x.v")).alias("raw"))
    return with_record_date(vals, "raw", "value")


def latest_calls_query(spark: SparkSession, base: str, n: int = 200) -> DataFrame:
    calls = read_table(spark, base, "dispatch_calls", "id", "starttime", "nature", "address")
    return top_n(calls, n, [F.desc("starttime"), F.asc("id")]).withColumn("rank", F.col("rank").cast("int"))


def call_batches(calls: DataFrame, size: int = 200, envelope: str | None = None, order: str = "id") -> DataFrame:
    """Bounded JSON batches of call objects: batch_no, n, payload.

    Batches are cut by position in ``order`` (running counts bucketed over the id range), so
    every batch holds 1 to ``size`` rows and no batch or task ever holds more than that.
    Nulls are written as null, timestamps as ISO 8601 text without zone, structs as objects.
    """
    cols = calls.columns
    g = calls.withColumn("_g", F.lit(0)).withColumn("_one", F.lit(1))
    pos = prefix_sums(g, ["_g"], order, ["_one"])
    b = pos.withColumn("batch_no", ((F.col("run__one") - 1) / size).cast("int"))
    opts = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    grouped = b.groupBy("batch_no").agg(F.count("*").alias("n"),
                                        F.sort_array(F.collect_list(F.struct(F.col(order).alias("_k"),
                                                                             F.struct(*cols).alias("r")))).alias("rs"))
    arr = F.transform("rs", lambda x: x["r"])
    payload = F.to_json(F.struct(arr.alias(envelope)), opts) if envelope else F.to_json(arr, opts)
    return grouped.select("batch_no", F.col("n").cast("int"), payload.alias("payload"))


def calls_json_batches_query(spark: SparkSession, base: str, size: int = 200, envelope: str | None = None) -> DataFrame:
    return call_batches(read_table(spark, base, "dispatch_calls"), size, envelope)


def _nonblank(c):
    t = strip_ws(c)
    return F.when(F.length(t) > 0, t)


def key_counts_query(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct non-null keys of each stored table and of each landed feed's records."""
    arrests = read_table(spark, base, "arrest_log", "id", "key").agg(
        F.count("*").alias("rows"), F.count_distinct("id", "key").alias("keys")).select(F.lit("arrest_log").alias("source"), "*")
    calls = read_table(spark, base, "dispatch_calls", "id").agg(
        F.count("*").alias("rows"), F.count_distinct("id").alias("keys")).select(F.lit("dispatch_calls").alias("source"), "*")
    roster = read_table(spark, base, "roster_state", "book_id").agg(
        F.count("*").alias("rows"), F.count_distinct("book_id").alias("keys")).select(F.lit("roster_state").alias("source"), "*")
    pages = read_table(spark, base, "feed_pages")
    items = page_items(pages, keep=("feed",))
    site = strip_ws(raw_id_text(jget("item", "$.id", "variant")))
    key_of = (F.when(F.col("feed") == "bulletin",
                     F.when(strip_ws(jget("item", "$.key")).isNotNull(),
                            F.concat_ws("\u0001", content_id(site, jget("item", "$.name"), jget("item", "$.time"),
                                                             jget("item", "$.charge"), jget("item", "$.location")),
                                        strip_ws(jget("item", "$.key")))))
              .when(F.col("feed") == "calls", as_long(jget("item", "$.id", "variant")).cast("string"))
              .when(F.col("feed") == "roster", jget("item", "$.book_id"))
              .when(F.col("feed") == "supervision", _nonblank(jget("item", "$.OffenderNumber")))
              .when(F.col("feed") == "registry", _nonblank(jget("item", "$.registrant_id"))))
    feeds = items.select("feed", key_of.alias("k")).groupBy(F.col("feed").alias("source")).agg(
        F.count("*").alias("rows"), F.count_distinct("k").alias("keys"))
    return arrests.unionByName(calls).unionByName(roster).unionByName(feeds)


# ---- reference SQL (DuckDB) for checking these jobs over the same tables ----------------------

CHECK_PRIMARY_KEY_SQL = """
SELECT id, key, CASE WHEN id IS NULL OR key IS NULL THEN 'null_key' ELSE 'duplicate' END AS problem,
       count(*) AS rows
FROM arrest_log GROUP BY id, key HAVING id IS NULL OR key IS NULL OR count(*) > 1
"""

DUPLICATE_GROUPS_SQL = """
SELECT key, event_time, lower(rtrim(name)) AS name_norm, count(*) AS rows, list_sort(list(DISTINCT id)) AS ids
FROM arrest_log GROUP BY key, event_time, lower(rtrim(name)) HAVING count(*) > 1
"""

SEMANTIC_DEDUP_SQL = """
WITH g AS (SELECT DISTINCT id, key, event_time, lower(rtrim(name)) AS nn FROM arrest_log
           WHERE key IS NOT NULL AND event_time IS NOT NULL AND name IS NOT NULL
             AND event_time <> TIMESTAMP '1900-01-01 00:00:00'),
s AS (SELECT key, event_time, nn, first(id ORDER BY length(id), id) AS survivor FROM g
      GROUP BY key, event_time, nn HAVING count(*) > 1)
SELECT DISTINCT g.id, g.key, s.survivor FROM g JOIN s USING (key, event_time, nn) WHERE g.id <> s.survivor
"""

ENRICHMENT_BACKLOG_SQL = """
SELECT 'arrest_log' AS source, 'event_time' AS task,
       count(*) FILTER (WHERE event_time IS NULL) AS pending,
       count(*) FILTER (WHERE event_time = TIMESTAMP '1900-01-01 00:00:00') AS failed,
       count(*) FILTER (WHERE event_time <> TIMESTAMP '1900-01-01 00:00:00') AS done
FROM arrest_log
UNION ALL
SELECT 'arrest_log', 'geocode', count(*) FILTER (WHERE lat IS NULL OR lon IS NULL),
       count(*) FILTER (WHERE lat = 0 AND lon = 0),
       count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0))
FROM arrest_log
UNION ALL
SELECT 'dispatch_calls', 'geocode', count(*) FILTER (WHERE lat IS NULL OR lon IS NULL),
       count(*) FILTER (WHERE lat = 0 AND lon = 0),
       count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0))
FROM dispatch_calls
"""

LATEST_CALLS_SQL = """
SELECT id, starttime, nature, address,
       CAST(row_number() OVER (ORDER BY starttime DESC, id ASC) AS INTEGER) AS rank
FROM dispatch_calls ORDER BY starttime DESC, id ASC LIMIT 200
"""

DELETE_KEYS_SQL = """
WITH g AS (SELECT DISTINCT id, key, event_time, lower(rtrim(name)) AS nn FROM arrest_log
           WHERE key IS NOT NULL AND event_time IS NOT NULL AND name IS NOT NULL
             AND event_time <> TIMESTAMP '1900-01-01 00:00:00'),
s AS (SELECT key, event_time, nn, first(id ORDER BY length(id), id) AS survivor FROM g
      GROUP BY key, event_time, nn HAVING count(*) > 1),
d AS (SELECT DISTINCT g.id, g.key FROM g JOIN s USING (key, event_time, nn) WHERE g.id <> s.survivor)
SELECT a.id, a.key, a.name, a.event_time FROM arrest_log a
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.id = a.id AND d.key = a.key)
"""

NARRATIVE_TIME_SQL = f"""
SELECT time, {narrative_time_sql('time')} AS event_time FROM (SELECT DISTINCT time FROM arrest_log WHERE time IS NOT NULL)
"""

EVENT_TIME_BACKFILL_SQL = f"""
SELECT id, key, time, coalesce({narrative_time_sql('time')}, TIMESTAMP '1900-01-01 00:00:00') AS event_time,
       {narrative_time_sql('time')} IS NOT NULL AS parsed
FROM arrest_log WHERE event_time IS NULL
"""

PATCH_EVENT_TIMES_SQL = f"""
SELECT id, key, time,
       coalesce(event_time, {narrative_time_sql('time')}, TIMESTAMP '1900-01-01 00:00:00') AS event_time,
       location, lat, lon
FROM arrest_log
"""

NORMALIZE_TEXT_SQL = f"""
SELECT DISTINCT field, raw, {norm_sql('raw')} AS norm FROM (
  SELECT 'name' AS field, name AS raw FROM arrest_log UNION ALL
  SELECT 'charge', charge FROM arrest_log UNION ALL
  SELECT 'location', location FROM arrest_log)
"""

PARSE_DATE_VALUES_SQL = f"""
WITH parsed AS (
  SELECT capture_id, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS doc
  FROM feed_pages WHERE feed = 'roster'),
lists AS (
  SELECT capture_id,
         CASE WHEN json_type(doc) = 'ARRAY' THEN doc
              WHEN json_type(doc, '$.rows') = 'ARRAY' THEN json_extract(doc, '$.rows')
              WHEN json_type(doc, '$.data') = 'ARRAY' THEN json_extract(doc, '$.data')
              WHEN json_type(doc, '$.records') = 'ARRAY' THEN json_extract(doc, '$.records') END AS items
  FROM parsed),
items AS (
  SELECT capture_id, CAST(generate_subscripts(arr, 1) - 1 AS INT) AS pos, unnest(arr) AS item
  FROM (SELECT capture_id, json_extract(items, '$[*]') AS arr FROM lists WHERE items IS NOT NULL)),
vals AS (
  SELECT capture_id, pos, f.field,
         CASE WHEN json_type(item, '$.' || f.field) = 'VARCHAR' THEN json_extract_string(item, '$.' || f.field) END AS raw
  FROM items, (VALUES ('dob'), ('date_arr')) AS f(field))
SELECT capture_id, pos, field, raw, {record_date_sql('raw')} AS value FROM vals
"""

# A bulletin source id as text: a string as given, a non-zero number as its integer digits, else empty.
_RAW_ID_SQL = ("CASE WHEN json_type(item, '$.id') = 'VARCHAR' THEN json_extract_string(item, '$.id') "
               "WHEN json_type(item, '$.id') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(json_extract(item, '$.id') AS DOUBLE) <> 0 "
               "THEN CAST(CAST(trunc(CAST(json_extract(item, '$.id') AS DOUBLE)) AS HUGEINT) AS VARCHAR) ELSE '' END")

KEY_COUNTS_SQL = f"""
WITH lists AS ({PAGE_LISTS_SQL}),
items AS (SELECT feed, unnest(json_extract(items, '$[*]')) AS item FROM lists WHERE items IS NOT NULL),
keyed AS (
  SELECT feed, CASE
    WHEN feed = 'bulletin' THEN CASE WHEN json_extract_string(item, '$.key') IS NOT NULL THEN
      md5({strip_sql(_RAW_ID_SQL)} || '_' || {norm_sql("json_extract_string(item, '$.name')")} || '_'
          || {norm_sql("json_extract_string(item, '$.time')")} || '_' || {norm_sql("json_extract_string(item, '$.charge')")}
          || '_' || {norm_sql("json_extract_string(item, '$.location')")})
      || chr(1) || {strip_sql("json_extract_string(item, '$.key')")} END
    WHEN feed = 'calls' THEN CASE WHEN regexp_full_match(json_extract_string(item, '$.id'), '\\s*[+-]?\\d+\\s*')
                             THEN CAST(TRY_CAST(trim(json_extract_string(item, '$.id')) AS BIGINT) AS VARCHAR) END
    WHEN feed = 'roster' THEN json_extract_string(item, '$.book_id')
    WHEN feed = 'supervision' THEN nullif({strip_sql("json_extract_string(item, '$.OffenderNumber')")}, '')
    WHEN feed = 'registry' THEN nullif({strip_sql("json_extract_string(item, '$.registrant_id')")}, '') END AS k
  FROM items)
SELECT 'arrest_log' AS source, count(*) AS rows, count(DISTINCT (id, key)) FILTER (WHERE id IS NOT NULL AND key IS NOT NULL) AS keys
FROM arrest_log
UNION ALL SELECT 'dispatch_calls', count(*), count(DISTINCT id) FROM dispatch_calls
UNION ALL SELECT 'roster_state', count(*), count(DISTINCT book_id) FROM roster_state
UNION ALL SELECT feed, count(*), count(DISTINCT k) FROM keyed GROUP BY feed
"""

# Lookup of every content id seen in the landed bulletin pages.
LOOKUP_KEYS_SQL = """
WITH req AS (SELECT DISTINCT id FROM ({records}))
SELECT r.id, a.key, a.name, a.event_time, a.id IS NOT NULL AS found
FROM req r LEFT JOIN arrest_log a ON a.id = r.id
""".format(records=BULLETIN_RECORDS_SQL)

ARREST_LOG_REKEY_SQL = f"""
SELECT md5(concat_ws('_', coalesce({strip_sql('site_id')}, ''), {norm_sql('name')}, {norm_sql('time')}, {norm_sql('charge')},
                     {norm_sql('location')})) AS id,
       key, count(*) AS rows, list_sort(list(DISTINCT id)) AS old_ids
FROM arrest_log a GROUP BY ALL
"""
