"""Missing-value treatments and de-duplication of a typed table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.ordered import forward_fill, materialize
from chainlens.functions.quantiles import grouped_quantiles
from chainlens.operators.quality import infer_column_types
from chainlens.sources.feed import parse_columns


def _kinds(df: DataFrame) -> dict[str, str]:
    return {f.name: f.dataType.typeName() for f in df.schema.fields}


def fill_zero(df: DataFrame) -> DataFrame:
    """Nulls become 0 in number columns and '0' in text columns; timestamps stay null."""
    out = []
    for name, kind in _kinds(df).items():
        if kind in ("double", "float", "long", "integer", "short", "decimal"):
            out.append(F.coalesce(F.col(name), F.lit(0).cast(df.schema[name].dataType)).alias(name))
        elif kind == "string":
            out.append(F.coalesce(F.col(name), F.lit("0")).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def fill_forward(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Each null takes the nearest earlier value in order_by order over the whole table;
    leading nulls take the column's first value.  Computed block by block (never in one task)."""
    cols = [c for c in df.columns if c not in order_by]
    return forward_fill(df, order_by, cols)


def _long(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, v) rows for the given same-typed columns."""
    return df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("v"))
                                         for c in cols])).alias("x")).select("x.*")


def _wide(per_column: DataFrame, cols: list[str], value: str) -> DataFrame:
    """One row with a _f_<column> field per column, from (column, value) rows."""
    return per_column.agg(*[F.max(F.when(F.col("column") == c, F.col(value))).alias(f"_f_{c}") for c in cols],
                          F.lit(1).alias("_one"))


def fill_median_mode(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Nulls take the column median (numbers) or most frequent value (dates and text,
    smallest on a tie); a text column with no values gives 'Unknown'.

    Medians are exact (mean of the two middle values for an even count) and come
    from value counts; modes from per-(column, value) counts, so no column is
    held in one task.  The fill values form one small row broadcast to every row.
    """
    keep = keep or []
    kinds = _kinds(df)
    nums = [c for c, k in kinds.items() if k == "double" and c not in keep]
    stamps = [c for c, k in kinds.items() if k.startswith("timestamp") and c not in keep]
    texts = [c for c, k in kinds.items() if k == "string" and c not in keep]
    rows = []
    if nums:
        rows.append(_wide(grouped_quantiles(_long(df, nums), ["column"], "v", {"median": 0.5}), nums, "median"))
    for cols in (stamps, texts):
        if cols:
            counts = _long(df, cols).filter(F.col("v").isNotNull()).groupBy("column", "v") \
                .agg(F.count(F.lit(1)).alias("n"))
            mode = counts.groupBy("column").agg(F.min_by("v", F.struct(-F.col("n"), F.col("v"))).alias("mode"))
            rows.append(_wide(mode, cols, "mode"))
    if not rows:
        return df
    fill_row = rows[0]
    for r in rows[1:]:
        fill_row = fill_row.join(r, "_one")
    joined = df.withColumn("_one", F.lit(1)).join(F.broadcast(fill_row), "_one")
    out = []
    for c in df.columns:
        if c in nums or c in stamps:
            out.append(F.coalesce(F.col(c), F.col(f"_f_{c}").cast(df.schema[c].dataType)).alias(c))
        elif c in texts:
            out.append(F.coalesce(F.col(c), F.col(f"_f_{c}"), F.lit("Unknown")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def dedupe_rows(df: DataFrame, business: list[str], order_by: list[str]) -> DataFrame:
    """One row per group of rows equal in every business column (nulls equal): the first in
    order_by order.  Spark limits each group to one row before the shuffle, so a group of
    many copies is reduced on the map side."""
    w = Window.partitionBy(*business).orderBy(*[F.col(c).asc() for c in order_by])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows with a value in every column."""
    return df.na.drop(how="any")


#: What clean_table can do about missing values.
MISSING = ("keep", "zero", "median_mode", "forward", "drop")


@dataclass(frozen=True)
class CleanOptions:
    """Steps of clean_table, applied in this order: convert texts, drop repeated rows, treat missing values.

    convert parses text columns that hold dates or numbers, and leaves those in keep_text alone.  missing is one of
    MISSING; forward needs order_by, the columns of a total order.
    """

    convert: bool = False
    drop_duplicates: bool = False
    missing: str = "keep"
    order_by: tuple[str, ...] = ()
    keep_text: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.missing not in MISSING:
            raise ValueError(f"unknown treatment {self.missing!r} of missing values; use one of {MISSING}")
        if self.missing == "forward" and not self.order_by:
            raise ValueError("filling forward needs order_by")


def convert_types(df: DataFrame, keep_text: tuple[str, ...] = ()) -> DataFrame:
    """Null tokens become null, and text columns are parsed if their names and values say that they hold dates or numbers."""
    kinds = {r.column_name: {"numeric": "number"}.get(r.kind, r.kind)
             for r in infer_column_types(df, skip=list(keep_text)).select("column_name", "kind").collect()}
    others = [c for c in df.columns if c not in kinds]
    return parse_columns(df, [(c, c, kind) for c, kind in kinds.items()], others).select(*df.columns)


def clean_table(df: DataFrame, options: CleanOptions) -> DataFrame:
    """Clean one table by its options.  A step that needs a look at all rows first reads what the step before wrote."""
    if options.convert:
        df = convert_types(df, options.keep_text)
    if options.drop_duplicates:
        df = df.dropDuplicates()
    if options.missing == "median_mode":
        return fill_median_mode(materialize(df))
    if options.missing == "forward":
        return fill_forward(df, list(options.order_by))
    return {"zero": fill_zero, "drop": drop_incomplete_rows}.get(options.missing, lambda same: same)(df)


def cleaning_report(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Per column: rows and missing values before and after cleaning, and the sum of the cleaned values of type double."""
    counts = lambda df, tag: [F.count(F.lit(1)).alias(f"_rows_{tag}"), *[F.count(c).alias(f"_{tag}_{c}") for c in df.columns]]
    totals = [F.coalesce(F.sum(c), F.lit(0.0)).alias(f"_total_{c}") for c, kind in after.dtypes if kind == "double"]
    both = before.agg(*counts(before, "before")).crossJoin(after.agg(*counts(after, "after"), *totals))
    missing = lambda c, tag: (F.col(f"_rows_{tag}") - F.col(f"_{tag}_{c}")).alias(f"missing_{tag}")
    return both.select(F.inline(F.array(*[F.struct(
        F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col("_rows_before").alias("rows_before"),
        F.col("_rows_after").alias("rows_after"), missing(c, "before"), missing(c, "after"),
        (F.col(f"_total_{c}") if kind == "double" else F.lit(None).cast("double")).alias("total")) for c, kind in after.dtypes])))
