"""Small column helpers used across the domain operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0 or NULL (KPI convention)."""
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den, or NULL when den is 0 or NULL (trend and per-group convention)."""
    return F.when(den != 0, num / den)


def sum0(c: str | Column) -> Column:
    """Sum that skips nulls and is 0 over nothing."""
    return F.coalesce(F.sum(col_or(c)), F.lit(0.0))


def mean0(c: str | Column) -> Column:
    """Mean of non-null values, 0 over nothing."""
    return F.coalesce(F.avg(col_or(c)), F.lit(0.0))


def sd0(c: str | Column) -> Column:
    """Sample standard deviation, 0 when undefined (fewer than two values)."""
    return F.coalesce(F.stddev_samp(col_or(c)), F.lit(0.0))


def on_time(delivered: str | Column, promised: str | Column) -> Column:
    """Delivered no later than promised; false when either is missing."""
    return F.coalesce(col_or(delivered) <= col_or(promised), F.lit(False))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month, as a DATE (no time zone involved)."""
    return F.trunc(F.to_date(col_or(ts)), "month")


def week_start(ts: str | Column) -> Column:
    """The Monday that starts the week, as a DATE."""
    d = F.to_date(col_or(ts))
    return F.date_sub(d, F.weekday(d))


def whole_days_between(earlier: str | Column, later: str | Column) -> Column:
    """Whole days from earlier to later, rounded down (elapsed time, time of day kept)."""
    micros = _micros(later) - _micros(earlier)
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in fractional hours; negative when end precedes start."""
    return (_micros(end) - _micros(start)) / F.lit(3_600_000_000.0)


def _micros(ts: str | Column) -> Column:
    # Microseconds since the epoch of a wall-clock timestamp, independent of the session zone.
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col_or(ts))


def null_last_asc(c: str | Column) -> Column:
    return col_or(c).asc_nulls_last()


def one_row(total: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """The single row of an overall aggregate, also where grouping sets gave none because the input was empty.

    Columns with a default take it then; others are null.
    """
    only = total.agg(*[F.first(c).alias(c) for c in total.columns])
    return only.select(*[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else c for c in total.columns])
