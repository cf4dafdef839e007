"""Helpers comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os

import duckdb
import pandas as pd


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "replace"):
        return v.replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def _json_value(s):
    """JSON text in one spelling: keys sorted, numbers as floats (``1`` and ``1.0`` are one value).
    Text that is not JSON is kept as it is."""
    if s is None:
        return None
    try:
        return json.dumps(json.loads(s, parse_int=float), sort_keys=True)
    except ValueError:
        return s


def assert_same(spark_df, con, sql: str, skip=(), json_cols=()):
    """Same rows (as multisets) in the Spark result and the SQL result; ``skip`` names columns
    whose values are left open, ``json_cols`` columns of JSON text compared by parsed value."""
    cols = [c for c in spark_df.columns if c not in skip]
    got_df, exp_df = spark_df.toPandas(), con.execute(sql).df()
    for c in json_cols:
        got_df[c] = got_df[c].map(_json_value)
        exp_df[c] = exp_df[c].map(_json_value)
    got = rows(got_df, cols)
    exp = rows(exp_df, cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    mism = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not mism, f"{len(mism)} rows differ, first: {mism[:3]}"
