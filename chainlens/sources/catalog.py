"""Named snapshots of tables in Spark's catalog.

A snapshot is an ordinary Parquet table in a database of its own, with the name it was given as its description, so
any Spark session on that catalog can read it.  Saving under a known name writes the new rows first and then points the
name to them; the files of the replaced table stay for readers that still use them.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.session import work_dir


def stored_name(name: str) -> str:
    """The table name of a snapshot: runs of characters other than letters, digits and _ as one _, none at the ends."""
    stored = re.sub(r"[^A-Za-z0-9_]+", "_", name).strip("_")
    if not stored:
        raise ValueError(f"no letter or digit in the name {name!r}")
    return stored


def save(df: DataFrame, database: str, name: str) -> None:
    """Save df as a named snapshot, in place of an earlier one of that name."""
    spark = df.sparkSession
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE `{database}` LOCATION '{work_dir(spark, database)}'")
    folder = work_dir(spark, f"{database}-{stored_name(name)}")
    df.write.parquet(folder)
    table = f"`{database}`.`{stored_name(name)}`"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=folder, source="parquet", schema=df.schema, description=name)


def load(spark: SparkSession, database: str, name: str) -> DataFrame:
    """The rows last saved under a name."""
    return spark.table(f"`{database}`.`{stored_name(name)}`")


def names(spark: SparkSession, database: str) -> list[str]:
    """The names of all snapshots, as they were given."""
    return sorted(t.description for t in spark.catalog.listTables(f"`{database}`") if t.description and not t.isTemporary)


def listing(spark: SparkSession, database: str) -> DataFrame:
    """Every snapshot with its table name, given name, rows and columns."""
    parts = []
    for name in names(spark, database):
        table = load(spark, database, name)
        parts.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(stored_name(name)).alias("table_name"), F.lit(name).alias("display_name"), "row_count",
            F.lit(len(table.columns)).cast("long").alias("column_count")))
    if not parts:
        return spark.createDataFrame([], "table_name string, display_name string, row_count long, column_count long")
    return reduce(DataFrame.unionByName, parts)
