"""Global order without a single-task window.

A window with an ORDER BY but no PARTITION BY runs in one task.  These helpers
compute running sums, global row numbers, moving averages and forward fills
over a total order in a distributed way:

1. range-partition the rows on the order into blocks (sorted, contiguous);
2. compute the running value inside each block with a partitioned window;
3. aggregate one row per block (its total, count or last value) -- at most
   `blocks` rows, so that table has a proven size bound and is broadcast;
4. add each block's carry from the blocks before it.

The order must be total (ties broken by a key), so results do not depend on
partitioning.  The rows are written with a reliable checkpoint once they carry
their block number: range boundaries are sampled, so rows and block totals must
come from the same partitioning, not from two that sampled separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.session import checkpoint_root

DEFAULT_BLOCKS = 64

_BLK = "_blk"


def materialize(df: DataFrame) -> DataFrame:
    """Write df once to the shared checkpoint folder and continue from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _ranged(df: DataFrame, order: list[Column], blocks: int | None) -> DataFrame:
    """Rows with their block number; to be written before they are used twice."""
    n = blocks or max(DEFAULT_BLOCKS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.repartitionByRange(n, *order).withColumn(_BLK, F.spark_partition_id())


def _blocks(df: DataFrame, order: list[Column], blocks: int | None) -> DataFrame:
    return materialize(_ranged(df, order, blocks))


def number_few(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """A 1-based position in a table that a limit has already cut to a few rows."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def running_sums(df: DataFrame, order: list[Column], values: dict[str, str], row_number: str | None = None,
                 blocks: int | None = None, grand: dict[str, str] | None = None) -> DataFrame:
    """Add running sums (row frame: all earlier rows and the row itself) in a total order.

    values maps output column -> input column.  row_number, if given, names a
    1-based global position column (a running count).  grand maps a further output
    column -> one of the running sums, and holds its total over all rows.
    """
    b = _blocks(df, order, blocks)
    w = Window.partitionBy(_BLK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = b
    for out, src in values.items():
        local = local.withColumn(out, F.sum(F.coalesce(F.col(src), F.lit(0.0))).over(w))
    if row_number:
        local = local.withColumn(row_number, F.count(F.lit(1)).over(w))
    aggs = [F.sum(F.coalesce(F.col(src), F.lit(0.0))).alias(f"_t_{out}") for out, src in values.items()]
    aggs.append(F.count(F.lit(1)).alias("_t_count"))
    totals = b.groupBy(_BLK).agg(*aggs)
    before = Window.orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(_BLK).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        _BLK,
        *[F.sum(f"_t_{out}").over(everything).alias(total) for total, out in (grand or {}).items()],
        *[F.coalesce(F.sum(f"_t_{out}").over(before), F.lit(0.0)).alias(f"_o_{out}") for out in values],
        F.coalesce(F.sum("_t_count").over(before), F.lit(0)).alias("_o_count"),
    )
    joined = local.join(F.broadcast(offsets), _BLK)
    for out in values:
        joined = joined.withColumn(out, F.col(out) + F.col(f"_o_{out}"))
    if row_number:
        joined = joined.withColumn(row_number, (F.col(row_number) + F.col("_o_count")).cast("bigint"))
    return joined.drop(_BLK, "_o_count", *[f"_o_{out}" for out in values])


def global_row_number(df: DataFrame, order: list[Column], name: str, blocks: int | None = None) -> DataFrame:
    """A 1-based position in a total order, computed block by block."""
    return running_sums(df, order, {}, row_number=name, blocks=blocks)


def trailing_mean(df: DataFrame, order: list[Column], value: str, out: str, rows: int,
                  blocks: int | None = None) -> DataFrame:
    """Mean of value over the row and up to rows-1 rows before it in a total order.

    Each block takes its own means; only the last rows-1 values before a block are
    carried into it, for the rows at its start.
    """
    b = _blocks(df, order, blocks)
    w = Window.partitionBy(_BLK).orderBy(*order)
    recent = w.rowsBetween(1 - rows, Window.currentRow)
    local = b.select("*", F.sum(value).over(recent).alias("_sum"), F.count(value).over(recent).alias("_n"),
                     F.row_number().over(w).alias("_i"))
    sizes = b.groupBy(_BLK).agg(F.count(F.lit(1)).alias("_size"))
    ends = local.join(F.broadcast(sizes), _BLK).where(F.col("_i") > F.col("_size") - (rows - 1)).groupBy(_BLK) \
        .agg(F.sort_array(F.collect_list(F.struct("_i", F.col(value).cast("double").alias("_v")))).alias("_end"))
    before = Window.orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.flatten(F.collect_list(F.col("_end")["_v"]).over(before))
    carried = ends.select(_BLK, F.reverse(earlier).alias("_earlier"))
    # The carried values run backward from the start of the block.
    needed = F.filter(F.slice("_earlier", 1, F.greatest(F.lit(rows) - F.col("_i"), F.lit(0))), lambda v: v.isNotNull())
    total = F.coalesce("_sum", F.lit(0.0)) + F.aggregate("_needed", F.lit(0.0), lambda s, v: s + v)
    count = F.col("_n") + F.size("_needed")
    return local.join(F.broadcast(carried), _BLK).withColumn("_needed", needed) \
        .select(*df.columns, F.when(count > 0, total / count).alias(out))


def forward_fill(df: DataFrame, order_cols: list[str], columns: list[str], blocks: int | None = None) -> DataFrame:
    """Fill nulls from the nearest earlier row with a value, over the whole table in
    ascending order_cols order (a total order).

    Nulls before a column's first value take that first value; a column with no
    value stays null.
    """
    order = [F.col(c).asc() for c in order_cols]
    w = Window.partitionBy(_BLK).orderBy(*order)
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The last row of a block holds its last values once it is filled, and keeps the block's first values beside them.
    firsts = F.struct(*[F.first(c, ignorenulls=True).over(so_far).alias(c) for c in columns])
    local = materialize(_ranged(df, order, blocks).select(
        _BLK, *[F.last(c, ignorenulls=True).over(so_far).alias(c) if c in columns else F.col(c) for c in df.columns],
        F.when(F.lead(F.lit(1)).over(w).isNull(), firsts).alias("_firsts")))
    before = Window.orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(_BLK).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carries = local.where(F.col("_firsts").isNotNull()).select(
        _BLK,
        *[F.last(c, ignorenulls=True).over(before).alias(f"_carry_{c}") for c in columns],
        *[F.first(F.col("_firsts")[c], ignorenulls=True).over(everything).alias(f"_first_{c}") for c in columns],
    )
    return local.join(F.broadcast(carries), _BLK).select(*[
        F.coalesce(F.col(c), F.col(f"_carry_{c}"), F.col(f"_first_{c}")).alias(c) if c in columns else F.col(c)
        for c in df.columns])
