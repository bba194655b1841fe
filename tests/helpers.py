"""Comparison helpers: Spark results against DuckDB reference SQL, order-insensitive."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return v


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def rows(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.itertuples(index=False)), key=_key)


def same(a, b, rel: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_frames_match(spark_df: pd.DataFrame, sql_df: pd.DataFrame) -> None:
    assert list(spark_df.columns) == list(sql_df.columns)
    a, b = rows(spark_df), rows(sql_df)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(same(p, q) for p, q in zip(x, y)), (x, y)
