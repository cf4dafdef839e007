"""Incidents near watched addresses."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicfeed.operators.joins import bounded_broadcast
from civicfeed.sources.tables import read_table

EARTH_METRES = 6_371_008.8
FOOT_METRES = 0.3048


def _cells(df: DataFrame, side: float) -> DataFrame:
    """Rows with a usable position, with the cube (cx, cy, cz) of the unit sphere's space that it lies in."""
    lat, lon = F.radians("lat"), F.radians("lon")
    usable = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180) & ~((F.col("lat") == 0) & (F.col("lon") == 0))
    point = {"cx": F.cos(lat) * F.cos(lon), "cy": F.cos(lat) * F.sin(lon), "cz": F.sin(lat)}
    return df.filter(usable).withColumns({c: F.floor(v / side).cast("int") for c, v in point.items()})


def within_radius(alerts: DataFrame, incidents: DataFrame, radius_ft: float) -> DataFrame:
    """Every pair of an alert (query, lat, lon) and an incident (source, id, key, lat, lon) at most ``radius_ft`` apart.

    Distances are great circles. Points are sorted into cubes as wide as the radius, so neighbours lie in the same or the next
    cube, at the 180th meridian and the poles as well. Alerts are few and go to all cubes around them. Of several rows
    with the same source, id and key the nearest counts.
    """
    angle = min(radius_ft * FOOT_METRES / EARTH_METRES, math.pi)
    side = max(2 * math.sin(angle / 2), 1e-6) * 1.000001
    near = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    spread = _cells(alerts.select("query", "lat", "lon"), side).select("query", F.col("lat").alias("alat"), F.col("lon").alias("alon"), "cx", "cy", "cz")
    for c in ("cx", "cy", "cz"):
        spread = spread.withColumn("step", F.explode(near)).withColumn(c, F.col(c) + F.col("step")).drop("step")
    pairs = _cells(incidents, side).join(bounded_broadcast(spread), ["cx", "cy", "cz"])
    up, over = F.radians(F.col("lat") - F.col("alat")) / 2, F.radians(F.col("lon") - F.col("alon")) / 2
    half = F.sqrt(F.sin(up) ** 2 + F.cos(F.radians("lat")) * F.cos(F.radians("alat")) * F.sin(over) ** 2)
    feet = F.lit(2 * EARTH_METRES / FOOT_METRES) * F.asin(F.least(half, F.lit(1.0)))
    return pairs.withColumn("distance_ft", feet).filter(F.col("distance_ft") <= radius_ft).groupBy("query", "source", "id", "key").agg(
        F.min("distance_ft").alias("distance_ft"))


def radius_alerts_query(spark: SparkSession, base: str, radius_ft: float = 1000, since: dt.datetime | None = None) -> DataFrame:
    """Stored calls and arrests near each address of the gazetteer, optionally only those after ``since``."""
    calls = read_table(spark, base, "dispatch_calls", "id", "starttime", "lat", "lon").select(
        F.lit("dispatch_calls").alias("source"), F.col("id").cast("string").alias("id"), F.lit("").alias("key"), F.col("starttime").alias("at"), "lat", "lon")
    arrests = read_table(spark, base, "arrest_log", "id", "key", "event_time", "lat", "lon").select(
        F.lit("arrest_log").alias("source"), "id", "key", F.col("event_time").alias("at"), "lat", "lon")
    incidents = calls.union(arrests)
    if since is not None:
        incidents = incidents.filter(F.col("at") > F.lit(since).cast("timestamp_ntz"))
    return within_radius(read_table(spark, base, "gazetteer", "query", "lat", "lon"), incidents, radius_ft)
