"""Stream sources over landed tables and the exactly-once batch sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from civicfeed.operators.store import _fs


def stream_table(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a Parquet table, given as a folder of files or as one file.

    New files appearing in the folder become new micro-batches; ``max_files`` bounds how many
    files one batch takes.
    """
    schema = spark.read.parquet(path).schema
    fs, p, _ = _fs(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(str(p.getParent()))


def run_available(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None, output_mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop.

    Progress is kept in ``checkpoint``; a restart resumes after the last finished batch, and a
    batch replayed after a failure is handed to ``batch_fn`` with the same id.
    """
    w = (stream.writeStream.foreachBatch(batch_fn).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        w = w.queryName(name)
    q: StreamingQuery = w.start()
    q.awaitTermination()
