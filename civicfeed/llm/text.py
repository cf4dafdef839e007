"""Text expressions shared by the corpus operators. All of them run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicfeed.sources.tables import read_table

# Words are runs of anything but ASCII white space.
SEPARATORS = r"[ \t-\r]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def documents(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return read_table(spark, base, "documents", *columns)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    ``lower`` does the same for ASCII-only texts and is much faster there.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words(text: Column) -> Column:
    """Words of ``text`` in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def others(docs: DataFrame, *names: str) -> list[str]:
    """Columns of ``docs`` that are called none of ``names``, in any case."""
    return [c for c in docs.columns if c.lower() not in names]


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it.

    Inside a higher-order function the optimizer would otherwise repeat ``value`` for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
