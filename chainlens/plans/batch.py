"""The batch analysis run: read, clean, conform, filter, then write the standard outputs.

read feed lines -> keep current lines -> parse and conform (clean feed) ->
optional date and dimension filters -> write the cleaned export, quality
summary, KPI snapshot, validation report, quarantined lines and a month-
partitioned snapshot to an output folder, and return the manifest.
An empty result after cleaning or filtering is an error, as nothing
downstream would be meaningful.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.exprs import month_start
from chainlens.functions.ordered import materialize
from chainlens.operators import filters, quality
from chainlens.plans.bundle import write_bundle
from chainlens.sources import feed as feed_src


def analyze(spark: SparkSession, base_dir: str, out_dir: str, kpis: Callable[[DataFrame], DataFrame] | None = None,
            start: str | None = None, end: str | None = None,
            dimensions: dict[str, list[str]] | None = None) -> DataFrame:
    """Run the analysis; kpis computes the KPI snapshot from the clean feed before any filter."""
    landed = feed_src.read_landed(spark, base_dir)
    current = feed_src.current_lines(landed)
    clean = materialize(feed_src.parse_lines(current))
    if clean.limit(1).count() == 0:
        raise ValueError("no rows left after cleaning")
    filtered = filters.filter_dimensions(filters.filter_date_range(clean, start, end), dimensions or {})
    if (start or end or dimensions) and filtered.limit(1).count() == 0:
        raise ValueError("no rows left after filtering")
    tables = {
        "cleaned_export": filtered,
        "quality_summary": quality.quality_summary(filtered, feed_src.BUSINESS_COLUMNS),
        "validation_report": quality.validation_report(current),
        "quarantined_lines": quality.quarantined(quality.judged_lines(landed)),
        "snapshot": filtered.withColumn("month", month_start("date")),
    }
    if kpis is not None:
        tables["kpi_snapshot"] = kpis(clean)
    return write_bundle(spark, out_dir, tables, partition_by={"snapshot": "month"}).orderBy(F.col("table_name"))
