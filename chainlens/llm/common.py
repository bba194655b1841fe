"""Shared steps of the corpus operators: table access, written intermediates, size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.session import work_dir
from chainlens.sources.tables import read_table

#: A side of a join with at most this many short rows (a few longs each) is broadcast; a larger one is shuffled.
BROADCAST_ROWS = 1_000_000


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def written(df: DataFrame, job: str) -> DataFrame:
    """Write df as Parquet to the shared work folder and continue from the files.

    Later readers prune columns and survive lost executors without running df again.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table of short rows for broadcast if its counted size allows it; else leave the join to Spark."""
    return F.broadcast(df) if df.count() <= rows else df
