"""Idempotent table maintenance: insert-if-absent, upsert, patches and deletes.

Each operator computes the next state (or the rows to add) as a DataFrame; writing it is
left to :mod:`civicfeed.operators.store`, which publishes complete versions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicfeed.operators.dedup import keep_first


def stored_keys(target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys of a stored table (partially aggregated before the shuffle)."""
    return target.select(*keys).distinct()


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` to insert: unseen keys only, the first per key by ``order``.

    Keys already stored and repeats within the batch are skipped. The batch is reduced to one
    row per key before it meets the target, so the anti join sees unique keys on that side.
    """
    first = keep_first(batch, keys, order)
    return first.join(stored_keys(target, keys), list(keys), "left_anti")


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Next state: batch rows replace matching target rows; the rest of both is kept.

    Adds ``action`` (``inserted``, ``updated`` or ``kept``). ``batch`` must hold one row per key.
    """
    keys = list(keys)
    cols = [c for c in target.columns]
    b = batch.select(*cols).withColumn("_in_batch", F.lit(True))
    t = target.select(*cols).withColumn("_in_target", F.lit(True))
    kept = t.join(b.select(*keys), keys, "left_anti").withColumn("action", F.lit("kept"))
    seen = t.select(*keys).distinct().withColumn("_was", F.lit(True))
    changed = (b.join(seen, keys, "left")
               .withColumn("action", F.when(F.col("_was"), "updated").otherwise("inserted")))
    return kept.select(*cols, "action").unionByName(changed.select(*cols, "action"))


def patch_columns(target: DataFrame, updates: DataFrame, keys: Sequence[str], cols: Sequence[str],
                  skip_nulls: bool = False) -> DataFrame:
    """Write ``cols`` of ``updates`` back into ``target`` by key; other rows and columns stay.

    ``updates`` must hold one row per key. With ``skip_nulls`` a null update keeps the old value.
    """
    keys = list(keys)
    u = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols]).withColumn("_hit", F.lit(True))
    joined = target.join(u, keys, "left")
    out = []
    for c in target.columns:
        if c in cols:
            new = F.col(f"_new_{c}")
            v = F.coalesce(new, F.col(c)) if skip_nulls else F.when(F.col("_hit"), new).otherwise(F.col(c))
            out.append(v.alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def delete_keys(target: DataFrame, doomed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target without the rows whose key is in ``doomed`` (exact match)."""
    return target.join(doomed.select(*keys).distinct(), list(keys), "left_anti")


def pending_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows still waiting for enrichment: any of ``cols`` null (failure markers are not pending)."""
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.filter(cond)
