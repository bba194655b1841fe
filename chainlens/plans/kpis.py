"""The KPI snapshot: every module's headline row as one long table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def long_kpis(module: str, row: DataFrame) -> DataFrame:
    """(module, metric, value_num, value_text) rows from a one-row KPI DataFrame."""
    items = []
    for f in row.schema.fields:
        numeric = f.dataType.typeName() in ("double", "long", "integer", "float", "decimal", "short")
        items.append(F.struct(
            F.lit(module).alias("module"), F.lit(f.name).alias("metric"),
            (F.col(f.name).cast("double") if numeric else F.lit(None).cast("double")).alias("value_num"),
            (F.lit(None).cast("string") if numeric else F.col(f.name).cast("string")).alias("value_text")))
    return row.select(F.explode(F.array(*items)).alias("k")).select("k.*")


def kpi_snapshot(modules: list[tuple[str, DataFrame]]) -> DataFrame:
    """Union of the long forms of each (module name, one-row KPI frame)."""
    return reduce(DataFrame.unionByName, [long_kpis(m, r) for m, r in modules])
