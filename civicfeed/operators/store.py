"""Versioned Parquet tables: compute the next state, write it whole, then publish it.

Parquet tables cannot be updated in place, so every change writes a complete new version
folder and only then adds a pointer to it, numbered one higher than the last. Readers follow the highest
pointer and no pointer is ever replaced, so at every moment there is a whole version to read, and a failed or
retried job leaves the published one untouched. Paths go through Hadoop's file system API, so any shared store works.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _pointers(spark: SparkSession, root: str) -> list[str]:
    """Names of the published pointers of table ``root``, oldest first."""
    fs, p, _ = _fs(spark, root)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith(POINTER))


def _rename(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"could not rename {source} to {target}")


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published version of table ``root``, or None when nothing is published."""
    found = _pointers(spark, root)
    if not found:
        return None
    fs, _, jvm = _fs(spark, root)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{found[-1]}"))
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        name = reader.readLine()
    finally:
        stream.close()
    return f"{root.rstrip('/')}/{name.strip()}"


def read_current(spark: SparkSession, root: str) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(version)


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``root`` and publish it once complete."""
    spark = df.sparkSession
    name = f"v-{uuid.uuid4().hex}"
    target = f"{root.rstrip('/')}/{name}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    fs, _, jvm = _fs(spark, root)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/.{POINTER}-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(name.encode("utf-8")))
    finally:
        out.close()
    last = _pointers(spark, root)
    number = int(last[-1].removeprefix(f"{POINTER}-")) + 1 if last else 1
    _rename(fs, tmp, jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{POINTER}-{number:012d}"))
    return target


def append_once(df: DataFrame, root: str, batch_id: str, partition_by: list[str] | None = None) -> bool:
    """Append ``df`` to table folder ``root`` as part ``batch_id`` unless that part exists.

    A replayed batch finds its part already written and writes nothing, so appends are
    idempotent per batch id.
    """
    spark = df.sparkSession
    part = f"{root.rstrip('/')}/batch={batch_id}"
    fs, p, _ = _fs(spark, part)
    if fs.exists(p):
        return False
    staging = f"{root.rstrip('/')}/_staging/batch={batch_id}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(partition_by or []).parquet(staging)
    fs2, sp, jvm = _fs(spark, staging)
    fs2.mkdirs(jvm.org.apache.hadoop.fs.Path(root))
    _rename(fs2, sp, p)
    return True


def read_parts(spark: SparkSession, root: str) -> DataFrame | None:
    """All parts appended under ``root`` (None when nothing was written yet)."""
    fs, p, _ = _fs(spark, root)
    if not fs.exists(p):
        return None
    return spark.read.parquet(root)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint folder and read it back with a cut lineage.

    Used where one intermediate feeds several branches of a plan (so its upstream parse and
    joins run once) and before appends (so an anti join is never re-evaluated against its own
    output). The folder is the shared ``spark.checkpoint.dir``; tasks lost afterwards re-read
    the written files instead of recomputing the lineage.
    """
    from civicfeed.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
