"""Address clean-up and geocoding of stored arrest and call rows.

Geocoding works on distinct addresses only: each is cleaned once, expanded into ranked
lookup strings, matched to the gazetteer with one equi join, and the best tier per address
is joined back to the rows. Hot addresses (blank, or one place holding a large share of rows)
are reduced to one row by the distinct before any Python-free lookup happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicfeed.functions.address import (AddressRules, address_candidates, clean_address,
                                          extract_coordinates, flag_bad_address)
from civicfeed.operators.joins import bounded_broadcast
from civicfeed.operators.merge import pending_rows
from civicfeed.sources.tables import read_table

# Tier codes beyond the lookup tiers.
TIER_COORDS = 0
TIER_BAD = -1
TIER_NOT_FOUND = 99


def rules_from_table(rules: DataFrame) -> AddressRules:
    """Local address data from a table of rules (rule_id, kind, find, value), applied in the order of rule_id.

    Kinds: ``replace`` (text and its replacement), ``town``, ``suffix`` (of streets), ``arterial`` (road and the text to look up
    for it), ``city`` and ``state`` (the defaults).
    """
    found = {}
    # Each rule becomes a step of the plan, so there are few of them.
    for r in rules.orderBy("rule_id").collect():
        found.setdefault(r.kind, []).append((r.find, r.value))
    names = lambda kind: tuple(find for find, _ in found.get(kind, []))
    plain = AddressRules()
    return AddressRules(default_city=(names("city") or (plain.default_city,))[0], state=(names("state") or (plain.state,))[0],
                        towns=names("town"), replacements=tuple(found.get("replace", [])), arterials=tuple(found.get("arterial", [])),
                        suffixes=tuple(f" {s}" for s in names("suffix")) or plain.suffixes)


def geocode_addresses(addresses: DataFrame, gazetteer: DataFrame, rules: AddressRules,
                      places: DataFrame | None = None) -> DataFrame:
    """Resolve distinct raw ``address`` values to (address, cleaned, lat, lon, tier).

    Tier 0: coordinates written in the raw text. Flagged texts and addresses found nowhere
    get (0, 0) -- the stored failure marker -- with tier -1 or 99.
    """
    a = addresses.select("address").filter(F.col("address").isNotNull() & (F.col("address") != "")).distinct()
    a = a.withColumn("_xy", extract_coordinates("address", rules))
    a = clean_address(a, "address", "cleaned", rules, places)
    a = a.withColumn("_bad", flag_bad_address("cleaned", rules))
    # Gate the lookup inside the projection: a filter on a cleaned-derived column would be
    # pushed below the clean-up steps and re-expand every step into one huge expression.
    lookup = a.select("address", F.when(F.col("_xy").isNull() & ~F.col("_bad"), F.col("cleaned")).alias("_q"))
    cands = address_candidates(lookup, "_q", rules)
    gaz = gazetteer.select("query", "lat", "lon")
    hits = cands.join(gaz, "query")
    per_tier = hits.groupBy("address", "tier").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    best = per_tier.groupBy("address").agg(F.min(F.struct("tier", "lat", "lon")).alias("_b"))
    j = a.join(best, "address", "left")
    zero = F.lit(0.0)
    lat = F.when(F.col("_xy").isNotNull(), F.col("_xy.lat")).when(F.col("_bad"), zero).otherwise(
        F.coalesce(F.col("_b.lat"), zero))
    lon = F.when(F.col("_xy").isNotNull(), F.col("_xy.lon")).when(F.col("_bad"), zero).otherwise(
        F.coalesce(F.col("_b.lon"), zero))
    tier = (F.when(F.col("_xy").isNotNull(), F.lit(TIER_COORDS)).when(F.col("_bad"), F.lit(TIER_BAD))
            .otherwise(F.coalesce(F.col("_b.tier"), F.lit(TIER_NOT_FOUND))))
    return j.select("address", "cleaned", lat.alias("lat"), lon.alias("lon"), tier.alias("tier"))


def geocode(df: DataFrame, col: str, gazetteer: DataFrame, rules: AddressRules,
            places: DataFrame | None = None, keep_tier: bool = False) -> DataFrame:
    """Add ``lat``, ``lon`` to every row from its address column; null or empty stays null."""
    resolved = geocode_addresses(df.select(F.col(col).alias("address")), gazetteer, rules, places)
    resolved = resolved.select(F.col("address").alias("_addr"), "lat", "lon", F.col("tier").alias("geo_tier"))
    base = df.drop("lat", "lon") if "lat" in df.columns else df
    out = base.join(resolved, base[col] == resolved["_addr"], "left").drop("_addr")
    return out if keep_tier else out.drop("geo_tier")


class Geocoder:
    """Geocoding bound to one gazetteer, place list and rule set."""

    def __init__(self, gazetteer: DataFrame, places: DataFrame | None, rules: AddressRules):
        self.gazetteer, self.places, self.rules = gazetteer, places, rules

    def __call__(self, df: DataFrame, col: str, keep_tier: bool = False) -> DataFrame:
        return geocode(df, col, self.gazetteer, self.rules, self.places, keep_tier)


def geocoder_for(spark: SparkSession, base: str, rules: AddressRules | None = None) -> Geocoder:
    """Geocoder over both gazetteers, the place aliases and the address rules stored below ``base``."""
    city, towns = (read_table(spark, base, t, "query", "lat", "lon") for t in ("gazetteer", "gazetteer_towns"))
    places = read_table(spark, base, "place_aliases", "name", "address")
    return Geocoder(bounded_broadcast(city.union(towns)), places, rules or rules_from_table(read_table(spark, base, "address_rules")))


def stored_addresses(spark: SparkSession, base: str) -> DataFrame:
    """(source, address) for every stored arrest and call row."""
    a = read_table(spark, base, "arrest_log", "location").select(F.lit("arrest_log").alias("source"),
                                                                  F.col("location").alias("address"))
    c = read_table(spark, base, "dispatch_calls", "address").select(F.lit("dispatch_calls").alias("source"),
                                                                    "address")
    return a.unionByName(c)


# ---- jobs over a folder of tables -------------------------------------------------------------

def clean_address_query(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stored addresses with their canonical lookup form."""
    g = geocoder_for(spark, base)
    addrs = stored_addresses(spark, base).select("address").filter(F.col("address").isNotNull()).distinct()
    return clean_address(addrs, "address", "cleaned", g.rules, g.places).select("address", "cleaned")


def extract_coordinates_query(spark: SparkSession, base: str) -> DataFrame:
    addrs = stored_addresses(spark, base).select("address").filter(F.col("address").isNotNull()).distinct()
    xy = addrs.withColumn("_xy", extract_coordinates("address")).filter(F.col("_xy").isNotNull())
    return xy.select("address", F.col("_xy.lat").alias("lat"), F.col("_xy.lon").alias("lon"))


def address_candidates_query(spark: SparkSession, base: str) -> DataFrame:
    """Ranked gazetteer lookup strings of every distinct cleaned stored address."""
    cleaned = clean_address_query(spark, base)
    g = geocoder_for(spark, base)
    return address_candidates(cleaned, "cleaned", g.rules).select("address", "cleaned", "tier", "part", "query")


def flag_bad_addresses_query(spark: SparkSession, base: str) -> DataFrame:
    rows = stored_addresses(spark, base).withColumn("_bad", flag_bad_address(strip_upper("address")))
    return rows.groupBy("source").agg(
        F.count("*").alias("rows"), F.count_if("_bad").alias("flagged"),
        F.count_distinct(F.when(F.col("_bad"), F.col("address"))).alias("distinct_flagged"))


def strip_upper(c: str):
    from civicfeed.functions.text import strip_ws
    return strip_ws(F.upper(F.col(c)))


def geocode_backfill_query(spark: SparkSession, base: str) -> DataFrame:
    """Coordinates for stored rows still waiting for them (lat or lon null).

    One row per pending row: source, id (text), key (report type for arrests), address,
    lat, lon and the tier that resolved it; null or empty addresses stay null.
    """
    g = geocoder_for(spark, base)
    arrests = (pending_rows(read_table(spark, base, "arrest_log", "id", "key", "location", "lat", "lon"), ["lat", "lon"])
               .select(F.lit("arrest_log").alias("source"), "id", "key", F.col("location").alias("address")))
    calls = (pending_rows(read_table(spark, base, "dispatch_calls", "id", "address", "lat", "lon"), ["lat", "lon"])
             .select(F.lit("dispatch_calls").alias("source"), F.col("id").cast("string").alias("id"),
                     F.lit(None).cast("string").alias("key"), "address"))
    pending = arrests.unionByName(calls)
    return g(pending, "address", keep_tier=True).select("source", "id", "key", "address", "lat", "lon", "geo_tier")


def geocode_tiers_query(spark: SparkSession, base: str) -> DataFrame:
    """How many pending stored rows each geocoding tier resolves, per source."""
    g = geocode_backfill_query(spark, base)
    return g.groupBy("source", "geo_tier").agg(F.count("*").alias("rows"))


# ---- reference SQL (DuckDB) for checking these jobs over the same tables ----------------------

EXTRACT_COORDINATES_SQL = r"""
WITH a AS (SELECT DISTINCT address FROM (SELECT location AS address FROM arrest_log
                                         UNION ALL SELECT address FROM dispatch_calls) WHERE address IS NOT NULL),
n AS (SELECT address, regexp_extract_all(address, '-?\d+\.\d+') AS m FROM a),
v AS (SELECT address, TRY_CAST(m[1] AS DOUBLE) AS x, TRY_CAST(m[2] AS DOUBLE) AS y FROM n WHERE len(m) >= 2)
SELECT address,
       CASE WHEN x > 40 AND x < 44 AND y > -97 AND y < -89 THEN x ELSE y END AS lat,
       CASE WHEN x > 40 AND x < 44 AND y > -97 AND y < -89 THEN y ELSE x END AS lon
FROM v WHERE (x > 40 AND x < 44 AND y > -97 AND y < -89) OR (y > 40 AND y < 44 AND x > -97 AND x < -89)
"""

FLAG_BAD_ADDRESSES_SQL = """
WITH a AS (SELECT 'arrest_log' AS source, location AS address FROM arrest_log
           UNION ALL SELECT 'dispatch_calls', address FROM dispatch_calls),
f AS (SELECT source, address,
             coalesce(address <> '' AND (contains(upper(address), 'PBX') OR contains(upper(address), 'UNKNOWN')),
                      false) AS bad FROM a)
SELECT source, count(*) AS rows, count(*) FILTER (WHERE bad) AS flagged,
       count(DISTINCT address) FILTER (WHERE bad) AS distinct_flagged
FROM f GROUP BY source
"""
