"""Ordered positions and running sums within groups, without gathering a group in one task.

A plain ``Window.partitionBy(group).orderBy(...)`` sends each whole group to one task; when
one group holds a large share of all rows that task does all the work. Here each group is
cut into buckets of a numeric order column (bucket width chosen per group from its count and
range), running sums are computed within buckets, and every bucket gets the sum of the buckets
before it from a small per-bucket table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Target rows per bucket.
BUCKET_ROWS = 500_000


def prefix_sums(df: DataFrame, group: Sequence[str], order: str, values: Sequence[str],
                bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``run_<v>``: the inclusive running sum of each value column within ``group`` by ``order``.

    ``order`` must be numeric and unique within a group (ties are broken arbitrarily otherwise).
    """
    group = list(group)
    stats = df.groupBy(*group).agg(F.min(order).alias("_lo"), F.max(order).alias("_hi"), F.count("*").alias("_n"))
    stats = stats.withColumn(
        "_width", F.greatest(F.lit(1), F.ceil((F.col("_hi") - F.col("_lo") + 1)
                                               / F.ceil(F.col("_n") / F.lit(bucket_rows)))))
    b = df.join(stats.select(*group, "_lo", "_width"), group).withColumn(
        "_bucket", F.floor((F.col(order) - F.col("_lo")) / F.col("_width"))).drop("_lo", "_width")
    w = Window.partitionBy(*group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = b.select("*", *[F.sum(v).over(w).alias(f"_loc_{v}") for v in values])
    totals = b.groupBy(*group, "_bucket").agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    wc = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*group, "_bucket", *[F.coalesce(F.sum(f"_tot_{v}").over(wc), F.lit(0)).alias(f"_car_{v}")
                                               for v in values])
    out = local.join(carry, [*group, "_bucket"])
    return out.select(*df.columns, *[(F.col(f"_car_{v}") + F.col(f"_loc_{v}")).alias(f"run_{v}") for v in values])


def positions(df: DataFrame, group: Sequence[str], order: str, name: str = "pos") -> DataFrame:
    """Add ``name``: 1-based position of each row within its group in ``order`` (numeric, unique)."""
    one = df.withColumn("_one", F.lit(1))
    return prefix_sums(one, group, order, ["_one"]).withColumnRenamed("run__one", name).drop("_one")


def top_n(df: DataFrame, n: int, order, name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based rank (a bounded top-k, then ranked)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))
