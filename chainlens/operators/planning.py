"""Monthly planning: the table planners start from, and material planning through the bill of materials.

The material plan explodes forecasts through the bill of materials and nets them at every level.

An item can only be planned once all items that use it are.  Items are therefore taken by level, the longest way
down from a finished product.  Within an item, stock left over from one month serves the next; this runs over a
short array of months inside the JVM.  Each level takes one join with the links and one aggregate, so the number
of rounds is the depth of the bill of materials and does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.exprs import month_start, sum0, whole_days_between
from chainlens.functions.parsing import trim_ws
from chainlens.functions.sqltext import sql_trim
from chainlens.operators.bom import BomCycleError, bom_links, cycle_member, where_used
from chainlens.operators.procurement import open_lines
from chainlens.session import checkpoint_root
from chainlens.sources.feed import feed_sql


def live_lines(po: DataFrame) -> DataFrame:
    """Open purchase-order lines that are not cancelled."""
    return open_lines(po).where(~F.coalesce(F.lower("po_status") == "cancelled", F.lit(False)))


def open_receipts(po: DataFrame) -> DataFrame:
    """(sku, month, quantity) still to come on live purchase-order lines; month may be null."""
    left = F.greatest(F.col("order_qty") - F.coalesce("received_qty", F.lit(0.0)), F.lit(0.0))
    return live_lines(po).groupBy("sku", month_start("due_date").alias("month")).agg(F.sum(left).alias("quantity"))


def supply_delays(po: DataFrame, links: DataFrame, feed: DataFrame, as_of: str, revenue_year: int) -> DataFrame:
    """Every item held up by late purchase orders of a part, through all levels, with the part's late quantity.

    revenue is the item's own in revenue_year.  Cancelled lines and those already received in full hold nothing up.
    """
    checkpoint_root(links.sparkSession)
    left = F.greatest(F.col("order_qty") - F.coalesce("received_qty", F.lit(0.0)), F.lit(0.0))
    days_late = whole_days_between("due_date", F.lit(as_of).cast("timestamp_ntz"))
    late = live_lines(po).where(days_late > 0).groupBy(F.col("sku").alias("late_sku")).agg(F.sum(left).alias("late_qty")) \
        .where("late_qty > 0").checkpoint(eager=True)
    sold = feed.groupBy(F.col("sku").alias("item_sku")).agg(
        sum0(F.when(F.year("date") == revenue_year, F.col("revenue"))).alias("revenue"))
    used = where_used(late.select(F.col("late_sku").alias("sku")), links).withColumnRenamed("part_sku", "late_sku")
    return used.join(late, "late_sku").join(sold, "item_sku", "left").select(
        "late_sku", "item_sku", "late_qty", "levels", "units_per_item", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def item_levels(edges: DataFrame) -> DataFrame:
    """(sku, level) of every item on a link: the longest way from an item that nothing uses.  There must be no cycle."""
    wave = edges.select(F.explode(F.array("parent_sku", "component_sku")).alias("sku")).where("sku is not null") \
        .distinct().withColumn("level", F.lit(0)).checkpoint(eager=True)
    levels, depth = wave, 0
    while True:
        depth += 1
        wave = wave.join(edges, wave["sku"] == edges["parent_sku"]).where("component_sku is not null") \
            .select(F.col("component_sku").alias("sku")).distinct().withColumn("level", F.lit(depth)).checkpoint(eager=True)
        if wave.isEmpty():
            return levels.groupBy("sku").agg(F.max("level").alias("level"))
        levels = levels.unionByName(wave)


def _by_month(rows: DataFrame, value: str, out: str, months: int, place: Column) -> DataFrame:
    """Per sku the sums of value in each planned month, as an array; rows outside the months add nothing."""
    sums = [F.coalesce(F.sum(F.when(place == i, F.col(value))), F.lit(0.0)) for i in range(months)]
    return rows.where("sku is not null").groupBy("sku").agg(F.array(*sums).alias(out))


def _planned(months: int) -> Column:
    """Structs of planned quantity and closing stock for every month, from the arrays gross and receipts and on_hand."""
    def month(done: Column, i: Column) -> Column:
        stock = F.coalesce(F.try_element_at(done, F.lit(-1))["closing_stock"], F.col("on_hand")) + F.get("receipts", i)
        gross = F.get("gross", i)
        return F.concat(done, F.array(F.struct(F.greatest(gross - stock, F.lit(0.0)).alias("planned"),
                                               F.greatest(stock - gross, F.lit(0.0)).alias("closing_stock"))))

    none = F.array().cast("array<struct<planned: double, closing_stock: double>>")
    return F.aggregate(F.sequence(F.lit(0), F.lit(months - 1)), none, month)


def monthly_plan(forecasts: DataFrame, links: DataFrame, on_hand: DataFrame, receipts: DataFrame, first_month: str,
                 months: int = 6) -> DataFrame:
    """What to make or buy of every item in each month, and the stock that is left.

    forecasts: (sku, period, forecast); links: rows of the bill of materials; on_hand: (sku, on_hand); receipts:
    (sku, month, quantity).  Items are those of the links and those with a forecast in the planned months.  Receipts
    due earlier count in the first month; later ones and those without a month do not count.  A cycle among the links
    is an error that names an item on it.
    """
    checkpoint_root(links.sparkSession)
    edges = bom_links(links).checkpoint(eager=True)
    if (member := cycle_member(edges)) is not None:
        raise BomCycleError(f"bill of materials has a cycle through {member}")
    first = F.lit(first_month).cast("date")
    place = lambda c: F.months_between(F.trunc(c, "month"), first).cast("int")
    inside = forecasts.where(place("period").between(0, months - 1))
    # Earlier months count in the first; greatest() alone would also put missing months there.
    due = F.when(F.col("month").isNotNull(), F.greatest(place("month"), F.lit(0)))
    items = item_levels(edges) \
        .join(_by_month(inside, "forecast", "own", months, place("period")), "sku", "full") \
        .join(_by_month(receipts, "quantity", "receipts", months, due), "sku", "left") \
        .join(on_hand, "sku", "left")
    zeros = F.array_repeat(F.lit(0.0), months)
    items = items.select("sku", F.coalesce("level", F.lit(0)).alias("level"), F.coalesce("own", zeros).alias("own"),
                         F.coalesce("receipts", zeros).alias("receipts"), F.coalesce("on_hand", F.lit(0.0)).alias("on_hand")) \
        .checkpoint(eager=True)
    depth = items.agg(F.max("level")).first()[0] or 0
    needs = items.limit(0).select("sku", F.col("own").alias("need"))
    plans = None
    for level in range(depth + 1):
        used = needs.groupBy("sku").agg(F.array(*[F.sum(F.get("need", F.lit(i))) for i in range(months)]).alias("need"))
        gross = F.zip_with("own", F.coalesce("need", zeros), lambda a, b: a + b)
        plan = items.where(F.col("level") == level).join(used, "sku", "left").withColumn("gross", gross) \
            .select("sku", "gross", "receipts", _planned(months).alias("plan")).checkpoint(eager=True)
        plans = plan if plans is None else plans.unionByName(plan)
        below = plan.join(edges, plan["sku"] == edges["parent_sku"]) \
            .select(F.col("component_sku").alias("sku"), F.transform("plan.planned", lambda q: q * F.col("factor")).alias("need"))
        needs = needs.unionByName(below)
    rows = plans.select("sku", F.posexplode(F.arrays_zip("gross", "receipts", "plan")).alias("place", "row"))
    return rows.select("sku", F.add_months(first, F.col("place")).alias("month"), "row.gross", "row.receipts",
                       "row.plan.planned", "row.plan.closing_stock")


def integrated_table(feed: DataFrame, po: DataFrame, runs: DataFrame, tasks: DataFrame, positions: DataFrame) -> DataFrame:
    """Demand, purchasing, production, picking and stock per item and month of any record.

    Sources are stacked, not joined, so none multiplies another's figures, and one aggregate serves them all.  Items
    compare trimmed and in upper case.  closing_stock adds up each warehouse's last snapshot of the month and is null
    without one; other figures are 0 over nothing.
    """
    def part(rows: DataFrame, date: str, **figures: str) -> DataFrame:
        return rows.select(F.upper(trim_ws(F.col("sku"))).alias("sku"), month_start(date).alias("month"),
                           *[F.col(c).alias(name) for name, c in figures.items()])

    stock = part(positions, "snapshot_date", warehouse_id="warehouse_id", snapshot_date="snapshot_date", on_hand_qty="on_hand_qty") \
        .groupBy("sku", "month", "warehouse_id") \
        .agg(F.max_by(F.coalesce("on_hand_qty", F.lit(0.0)), "snapshot_date").alias("closing_stock")).drop("warehouse_id")
    parts = [part(feed, "date", demand="demand", revenue="revenue"), part(po, "order_date", ordered_qty="order_qty"),
             part(po, "received_date", received_qty="received_qty"), part(runs, "production_date", good_qty="good_qty"),
             part(tasks, "end_time", outbound_qty="outbound_qty"), stock]
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    sums = [sum0(c).alias(c) for c in ("demand", "revenue", "ordered_qty", "received_qty", "good_qty", "outbound_qty")]
    # Keys are tested after the aggregate: a filter before it would be merged into the code that parses the feed.
    return rows.groupBy("sku", "month").agg(*sums, F.sum("closing_stock").alias("closing_stock")) \
        .where("sku is not null and month is not null")


# Reference SQL: each source summed per item and month, then brought together.
INTEGRATED_PLANNING_TABLE_SQL = feed_sql(f"""
WITH po AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY po_id, po_line ORDER BY updated_at DESC) AS rn
                                        FROM po_lines) WHERE rn = 1),
s AS (SELECT sku, snapshot_date, coalesce(on_hand_qty, 0) AS q, row_number() OVER (
        PARTITION BY warehouse_id, upper({sql_trim("sku")}), date_trunc('month', snapshot_date) ORDER BY snapshot_date DESC) AS rn
      FROM stock_positions),
r AS (
  SELECT sku, date AS placed, demand, revenue, NULL AS o, NULL AS r, NULL AS g, NULL AS u, NULL AS c FROM clean_feed
  UNION ALL SELECT sku, order_date, NULL, NULL, order_qty, NULL, NULL, NULL, NULL FROM po
  UNION ALL SELECT sku, received_date, NULL, NULL, NULL, received_qty, NULL, NULL, NULL FROM po
  UNION ALL SELECT sku, production_date, NULL, NULL, NULL, NULL, good_qty, NULL, NULL FROM production_runs
  UNION ALL SELECT sku, end_time, NULL, NULL, NULL, NULL, NULL, outbound_qty, NULL FROM warehouse_tasks
  UNION ALL SELECT sku, snapshot_date, NULL, NULL, NULL, NULL, NULL, NULL, q FROM s WHERE rn = 1)
SELECT upper({sql_trim("sku")}) AS sku, CAST(date_trunc('month', placed) AS DATE) AS month, coalesce(sum(demand), 0) AS demand,
  coalesce(sum(revenue), 0) AS revenue, coalesce(sum(o), 0) AS ordered_qty, coalesce(sum(r), 0) AS received_qty,
  coalesce(sum(g), 0) AS good_qty, coalesce(sum(u), 0) AS outbound_qty, sum(c) AS closing_stock
FROM r WHERE sku IS NOT NULL AND placed IS NOT NULL GROUP BY 1, 2
""")
