"""Snapshots: result tables written to folders of their own."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder on any file system that Spark reads; none if there is no such folder."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table whose write completed lies at path."""
    return "_SUCCESS" in _names(spark, path)


def newest(spark: SparkSession, path: str) -> str | None:
    """The newest complete one of the numbered snapshots under path."""
    done = [int(n) for n in _names(spark, path) if n.isdigit() and exists(spark, f"{path}/{n}")]
    return f"{path}/{max(done)}" if done else None


def following(spark: SparkSession, path: str) -> str:
    """A new number under path, above any that a finished or broken-off write has used."""
    return f"{path}/{max([int(n) for n in _names(spark, path) if n.isdigit()], default=0) + 1}"


def snapshot_name(name: str) -> str:
    """A safe table name: letters, digits and '_' only, not starting with a digit, at most 60 characters."""
    s = re.sub(r"[^A-Za-z0-9_]", "_", name.strip())
    if not s or s[0].isdigit():
        s = "t_" + s
    return s[:60]


def write_snapshot(df: DataFrame, path: str, partition_by: str | None = None) -> dict:
    """Write a snapshot table to a new folder; returns its row and column counts.

    With partition_by, rows are first brought together by that column, so a value's
    rows lie in few files; Spark splits a value that is too large for one task.
    The row count comes from an observation made during the write itself.
    """
    from pyspark.sql import Observation

    obs = Observation("snapshot")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed
    if partition_by:
        writer = observed.hint("rebalance", partition_by)
    w = writer.write
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    cols = len([c for c in df.columns if c != partition_by])
    return {"rows": int(obs.get["rows"]), "columns": cols}
