"""Keep-first / keep-latest per key, duplicate reports and key checks.

Winners are chosen with an aggregate of ``min(struct(order..., payload...))`` rather than a
ranked window: the aggregate combines partially before the shuffle, so a key that holds a
large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicfeed.functions.dates import SENTINEL_TIME


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(agg(packed).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.o{i}").alias(c) for i, c in enumerate(order)],
                       *[F.col(f"_w.{c}") for c in rest]).select(*df.columns)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the first by ``order`` (ascending, nulls first, ties by the other columns)."""
    return _pick(df, keys, order, F.min)


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the last by ``order``."""
    return _pick(df, keys, order, F.max)


def name_norm(c) -> Column:
    """Lower-cased, right-trimmed name used to group duplicates."""
    return F.lower(F.rtrim(F.col(c) if isinstance(c, str) else c))


def duplicate_groups(df: DataFrame, key: str = "key", time: str = "event_time", name: str = "name",
                     id_col: str = "id") -> DataFrame:
    """Groups sharing report type, event time and normalised name with more than one row.

    Nulls group together, and so does the 1900 sentinel. ``ids`` lists the distinct ids, sorted.
    """
    g = df.select(key, time, name_norm(name).alias("name_norm"), id_col)
    return (g.groupBy(key, time, "name_norm")
            .agg(F.count("*").alias("rows"), F.sort_array(F.collect_set(id_col)).alias("ids"))
            .filter("rows > 1"))


def semantic_dedup(df: DataFrame, key: str = "key", time: str = "event_time", name: str = "name",
                   id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """Collapse duplicate groups to the id of least length (ties by id); returns (kept, dropped).

    Groups with a null key, time or name, or holding the 1900 sentinel, are left alone. The
    survivor of each group is found with a partial aggregate; ``dropped`` lists one row per
    removed (id, key) with its survivor, and ``kept`` is the table without the removed rows.
    """
    cleanable = (F.col(key).isNotNull() & F.col(time).isNotNull() & F.col(name).isNotNull()
                 & (F.col(time) != F.lit(SENTINEL_TIME).cast("timestamp_ntz")))
    g = df.filter(cleanable).select(key, time, name_norm(name).alias("name_norm"), id_col)
    ids = g.distinct()
    survivors = (ids.groupBy(key, time, "name_norm")
                 .agg(F.min(F.struct(F.length(id_col).alias("n"), F.col(id_col).alias("v"))).alias("s"),
                      F.count("*").alias("n_ids"))
                 .filter("n_ids > 1").select(key, time, "name_norm", F.col("s.v").alias("survivor")))
    losers = (ids.join(survivors, [key, time, "name_norm"])
              .filter(F.col(id_col) != F.col("survivor")))
    dropped = losers.select(id_col, key, "survivor").distinct()
    doomed = losers.select(id_col, key, time, "name_norm").distinct()
    marked = df.withColumn("name_norm", name_norm(name))
    kept = marked.join(doomed, [id_col, key, time, "name_norm"], "left_anti").drop("name_norm")
    return kept.select(*df.columns), dropped


def check_primary_key(df: DataFrame, keys: Sequence[str] = ("id", "key")) -> DataFrame:
    """Rows breaking NOT NULL or uniqueness on a composite key: keys..., problem, rows."""
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count("*").alias("rows"))
    problem = F.when(any_null, F.lit("null_key")).when(F.col("rows") > 1, F.lit("duplicate"))
    return (counted.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select(*keys, "problem", "rows"))
