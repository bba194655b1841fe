"""Writing a set of result tables to a folder, with a manifest of what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.sources.snapshot import snapshot_name, write_snapshot


def write_bundle(spark: SparkSession, out_dir: str, tables: dict[str, DataFrame],
                 partition_by: dict[str, str] | None = None) -> DataFrame:
    """Write each table to out_dir/<name> (one distributed write each) and return the
    manifest (table_name, row_count); counts are observed during the writes.

    Two names that become the same folder name are an error, raised before anything is written.
    """
    partition_by = partition_by or {}
    folders: dict[str, str] = {}
    for name in tables:
        other = folders.setdefault(snapshot_name(name), name)
        if other != name:
            raise ValueError(f"tables {other!r} and {name!r} would share the folder {snapshot_name(name)!r}")
    rows = []
    for name, df in tables.items():
        meta = write_snapshot(df, f"{out_dir}/{snapshot_name(name)}", partition_by.get(name))
        rows.append((name, meta["rows"]))
    manifest = spark.createDataFrame(rows, "table_name string, row_count bigint")
    manifest.coalesce(1).write.parquet(f"{out_dir}/_manifest")
    return spark.read.parquet(f"{out_dir}/_manifest")
