"""Tables whose rows are replaced key by key, without rewriting the rest.

Rows lie in folders by a hash of their key. A load writes the folders that hold its keys anew, below a name of its own, and
then adds one small list that says which folders it replaced. Readers take each folder from the last load that lists it. So a
load reads and writes only what it touches, an unfinished one is never seen, and no file is ever changed or removed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicfeed.operators.store import append_once, read_parts

BUCKETS = 64


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_rows(spark: SparkSession, root: str) -> DataFrame | None:
    """The table's rows as the last finished load left them; None before the first."""
    loads = read_parts(spark, f"{root}/loads")
    if loads is None:
        return None
    # At most one row for each bucket.
    newest = loads.groupBy("bucket").agg(F.max_by("name", "number").alias("name"))
    # Spark can't tell the columns of a table without rows.
    columns = StructType.fromJson(json.loads(loads.agg(F.max_by("columns", "number")).first()[0]))
    rows = spark.read.schema(columns).parquet(f"{root}/rows")
    return rows.join(F.broadcast(newest), ["name", "bucket"]).drop("name", "bucket")


def replace_rows(rows: DataFrame, keys: DataFrame, key: str, root: str, run_id: str, buckets: int = BUCKETS) -> bool:
    """Make ``rows`` the only rows of all ``keys`` in the table at ``root``; a key without rows loses those it had.

    Returns False and changes nothing when ``run_id`` has been loaded before. One load runs at a time.
    """
    spark = rows.sparkSession
    loads = read_parts(spark, f"{root}/loads")
    if loads is not None and not loads.filter(F.col("batch").cast("string") == run_id).isEmpty():
        return False
    number = 1 if loads is None else loads.agg(F.max("number")).first()[0] + 1
    keys = keys.select(key).distinct()
    touched = sorted(r.bucket for r in keys.select(bucket_of(key, buckets).alias("bucket")).distinct().collect())
    new = rows.withColumn("bucket", bucket_of(key, buckets))
    stored = read_rows(spark, root)
    if stored is not None:
        kept = stored.withColumn("bucket", bucket_of(key, buckets)).filter(F.col("bucket").isin(touched))
        new = new.unionByName(kept.join(keys, key, "left_anti"))
    name = uuid.uuid4().hex
    stored_columns = new.withColumn("name", F.lit(name)).schema.json()
    new.repartition("bucket").write.partitionBy("bucket").parquet(f"{root}/rows/name={name}")
    # The first entry belongs to no bucket and also tells the columns of a load that touched none.
    replaced = spark.createDataFrame([(b, name, number, stored_columns) for b in [-1, *touched]],
                                     "bucket int, name string, number long, columns string")
    return append_once(replaced, f"{root}/loads", run_id)
