"""Stored and landed tables, read by name below a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED = ("feed_pages", "detail_pages")
STORED = ("arrest_log", "dispatch_calls", "roster_state")
LOOKUPS = ("gazetteer", "place_aliases")
RUN_TABLES = ("job_defs", "job_tasks", "job_runs", "run_log_lines", "proxy_checks")


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` below ``base`` (a ``name.parquet`` file or folder)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """Read a table, keeping only ``columns`` when given so the scan prunes the rest."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df
