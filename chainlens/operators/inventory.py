"""Inventory analytics: KPIs, trends, ABC/XYZ, stockout risk, aging and replenishment.

Grain: feed `inventory` is the on-hand level of a line and is summed over an
item's lines; `cost` is used as a unit cost where a value per unit is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.sources.feed import feed_sql
from chainlens.functions.exprs import (
    mean0,
    month_start,
    one_row,
    ratio_or_null,
    ratio_or_zero,
    sd0,
    sum0,
    whole_days_between,
)
from chainlens.functions.ordered import materialize, running_sums
from chainlens.functions.quantiles import grouped_quantiles


def _ts(value: str | dt.datetime) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def inventory_kpis(feed: DataFrame) -> DataFrame:
    """Inventory value, average stock, turnover, stockout %, overstock rows and days remaining.

    overstock_rows counts rows above the exact 0.9 quantile of inventory
    (linear interpolation), found without holding the column in one task.
    """
    q = grouped_quantiles(feed.withColumn("_all", F.lit(1)), ["_all"], "inventory", {"p90": 0.9}) \
        .select("_all", "p90")
    a = feed.withColumn("_all", F.lit(1)).join(F.broadcast(q), "_all", "left").agg(
        sum0("inventory").alias("inv"), mean0("cost").alias("mc"), mean0("inventory").alias("avg_stock"),
        sum0("cogs").alias("cogs"), mean0("average_inventory").alias("mai"), sum0("stockout_event").alias("so"),
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("inventory") > F.col("p90")).alias("over"))
    d = F.when(F.col("mai") == 0, F.col("avg_stock")).otherwise(F.col("mai"))
    turnover = ratio_or_zero(F.col("cogs"), d)
    return a.select(
        (F.col("inv") * F.col("mc")).alias("inventory_value"), "avg_stock", turnover.alias("turnover"),
        (100 * F.col("so") / F.greatest(F.lit(1), F.col("n"))).alias("stockout_pct"),
        F.col("over").cast("bigint").alias("overstock_rows"),
        ratio_or_zero(F.lit(365.0), turnover).alias("days_remaining"))


def turnover_trend(feed: DataFrame) -> DataFrame:
    """Monthly COGS over mean average inventory (NULL when that mean is 0 or undefined)."""
    g = feed.filter(F.col("date").isNotNull()).groupBy(month_start("date").alias("period")) \
        .agg(sum0("cogs").alias("c"), F.avg("average_inventory").alias("m"))
    return g.select("period", ratio_or_null(F.col("c"), F.col("m")).alias("turnover"))


def stockout_trend(feed: DataFrame) -> DataFrame:
    """Monthly count of stockout events."""
    return feed.filter(F.col("date").isNotNull()).groupBy(month_start("date").alias("period")) \
        .agg(sum0("stockout_event").alias("stockouts"))


def dead_stock(stock_positions: DataFrame, as_of: str = "2026-01-01 00:00:00", days: int = 90) -> DataFrame:
    """Positions holding units that have not moved for `days` days before as_of (time of day kept)."""
    cutoff = _ts(as_of) - F.make_interval(days=F.lit(days))
    return (stock_positions.filter((F.col("on_hand_qty") > 0) & (F.col("last_movement_at") < cutoff))
            .select("snapshot_date", "warehouse_id", "sku", "on_hand_qty", "last_movement_at")
            .dropDuplicates())


def abc_xyz(feed: DataFrame) -> DataFrame:
    """ABC by cumulative value share (A <= 80%, B <= 95%) and XYZ by demand cv
    (X <= 0.5, Y <= 1, else Z; Z when mean demand is 0), per sku (null dropped).

    d = demand (null as 0), c = cost (null as 1), value = sum of d * c.  The
    running share follows value descending, ties by sku, block by block.
    """
    d = F.coalesce(F.col("demand"), F.lit(0.0))
    c = F.coalesce(F.col("cost"), F.lit(1.0))
    items = feed.filter(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.sum(d).alias("total_demand"), F.sum(d * c).alias("value"), F.avg(d).alias("mean_demand"),
        sd0(d).alias("sd_demand"))
    j = running_sums(items, [F.col("value").desc(), F.col("sku").asc()], {"_run": "value"}, grand={"_grand": "_run"})
    cum = ratio_or_zero(100 * F.col("_run"), F.col("_grand"))
    cv = ratio_or_zero(F.col("sd_demand"), F.col("mean_demand"))
    out = j.select("sku", "total_demand", "value", "mean_demand", "sd_demand", cum.alias("cum_value_pct"),
                   cv.alias("cv"))
    abc = F.when(F.col("cum_value_pct") <= 80, "A").when(F.col("cum_value_pct") <= 95, "B").otherwise("C")
    xyz = (F.when(F.col("mean_demand") == 0, "Z").when(F.col("cv") <= 0.5, "X").when(F.col("cv") <= 1, "Y")
           .otherwise("Z"))
    return out.select("sku", "total_demand", "value", "mean_demand", "sd_demand", "cum_value_pct",
                      abc.alias("abc"), "cv", xyz.alias("xyz")).withColumn("abc_xyz", F.concat("abc", "xyz"))


def abc_xyz_matrix(classes: DataFrame) -> DataFrame:
    """Items per ABC and XYZ class pair, all nine pairs, 0 when empty."""
    grid = classes.sparkSession.createDataFrame(
        [(a, x) for a in "ABC" for x in "XYZ"], "abc string, xyz string")
    counts = classes.groupBy("abc", "xyz").agg(F.count(F.lit(1)).alias("items"))
    return grid.join(counts, ["abc", "xyz"], "left") \
        .select("abc", "xyz", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"))


def _item_stats(feed: DataFrame) -> DataFrame:
    """Per sku (null kept): demand mean, sd and sum (nulls as 0), stock, lead time and unit cost."""
    d = F.coalesce(F.col("demand"), F.lit(0.0))
    return feed.groupBy("sku").agg(
        F.avg(d).alias("_avg"), sd0(d).alias("_sd"), F.sum(d).alias("_sum"),
        sum0("inventory").alias("inventory"), F.avg(F.coalesce(F.col("lead_time"), F.lit(1.0))).alias("_lt"),
        F.avg(F.coalesce(F.col("cost"), F.lit(1.0))).alias("unit_cost"))


def _risk_columns(z: float, uplift: float, lead_factor: float) -> list[Column]:
    k = 1 + uplift / 100.0
    avg_d, sd_d, tot = F.col("_avg") * k, F.col("_sd") * k, F.col("_sum") * k
    lt = F.col("_lt") * lead_factor
    safety = F.lit(z) * sd_d * F.sqrt(F.greatest(lt, F.lit(1.0)))
    rop = avg_d * lt + safety
    net = F.col("inventory") + F.lit(0.0)
    excess = F.greatest(net - 2 * rop, F.lit(0.0))
    return [avg_d.alias("avg_demand"), sd_d.alias("sd_demand"), tot.alias("total_demand"), F.col("inventory"),
            lt.alias("lead_time"), F.col("unit_cost"), F.lit(0.0).alias("open_supply"),
            safety.alias("safety_stock"), rop.alias("reorder_point"), net.alias("net_stock"),
            ratio_or_zero(net, avg_d).alias("days_to_stockout"), (net < rop).alias("at_risk"),
            excess.alias("excess_units"), (excess * F.col("unit_cost")).alias("excess_value")]


SERVICE_LEVEL_Z = {0.80: 0.84, 0.85: 1.04, 0.90: 1.28, 0.95: 1.65, 0.98: 2.05, 0.99: 2.33}


def z_for_service_level(level: float) -> float:
    """The safety factor for one of the supported service levels; other levels are an error."""
    if level not in SERVICE_LEVEL_Z:
        raise ValueError(f"unsupported service level {level}; pass z directly or use {sorted(SERVICE_LEVEL_Z)}")
    return SERVICE_LEVEL_Z[level]


def inventory_risk(feed: DataFrame, z: float = 1.65, uplift: float = 0.0, lead_factor: float = 1.0) -> DataFrame:
    """Per sku: safety stock, reorder point, days to stockout, risk flag and excess value.

    d = demand (null as 0) * (1 + uplift/100); lead time (null as 1) * lead_factor;
    unit cost = mean cost (null as 1); the feed has no open supply.
    """
    return _item_stats(feed).select("sku", *_risk_columns(z, uplift, lead_factor))


def scenario_compare(feed: DataFrame, z: float = 1.65, uplift: float = 10.0, lead_factor: float = 1.2,
                     cost_uplift: float = 5.0) -> DataFrame:
    """Base plan against a what-if: items at risk, excess value and margin.

    Item statistics are aggregated once and both scenarios derived from them
    (demand scales the mean and deviation; lead factor scales lead time).
    """
    d = F.coalesce(F.col("demand"), F.lit(0.0))
    g = feed.groupingSets([["sku"], []], "sku").agg(
        F.grouping_id().alias("gid"), F.avg(d).alias("_avg"), sd0(d).alias("_sd"), F.sum(d).alias("_sum"),
        sum0("inventory").alias("inventory"), F.avg(F.coalesce(F.col("lead_time"), F.lit(1.0))).alias("_lt"),
        F.avg(F.coalesce(F.col("cost"), F.lit(1.0))).alias("unit_cost"),
        sum0("revenue").alias("_rev"), sum0("cost").alias("_cost"))
    g = materialize(g)  # both scenarios and their totals come from one pass
    items = g.filter(F.col("gid") == 0)
    rows = []
    for name, zz, up, lf, cu in [("Base", z, 0.0, 1.0, 0.0), ("What-if", z, uplift, lead_factor, cost_uplift)]:
        r = items.select(*_risk_columns(zz, up, lf)).agg(
            F.count_if(F.col("at_risk")).cast("bigint").alias("risk_items"),
            sum0("excess_value").alias("excess_value"), F.lit(1).alias("_one"))
        m = one_row(g.filter(F.col("gid") == 1).select("_rev", "_cost"), {"_rev": 0.0, "_cost": 0.0}).select(
            (F.col("_rev") - F.lit(1 + cu / 100.0) * F.col("_cost")).alias("margin"), F.lit(1).alias("_one"))
        rows.append(r.join(m, "_one").select(F.lit(name).alias("scenario"), "risk_items", "excess_value", "margin"))
    return rows[0].unionByName(rows[1])


AGING_BUCKETS = [("0-30", 1), ("31-60", 2), ("61-90", 3), ("91-180", 4), ("180+", 5)]


def inventory_aging(lots: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Age each lot row (copies included) with a last movement date: whole days to as_of
    (at least 0), value = qty (null 0) * unit cost (null 1), bucket and obsolete flag (>= 180 days)."""
    age = F.greatest(whole_days_between("last_movement_date", _ts(as_of)), F.lit(0)).cast("bigint")
    b = (F.when(F.col("age_days") <= 30, 1).when(F.col("age_days") <= 60, 2).when(F.col("age_days") <= 90, 3)
         .when(F.col("age_days") <= 180, 4).otherwise(5))
    names = F.element_at(F.array(*[F.lit(n) for n, _ in AGING_BUCKETS]), F.col("bucket_order"))
    return (lots.filter(F.col("last_movement_date").isNotNull())
            .select("lot_id", "sku", "last_movement_date", age.alias("age_days"),
                    (F.coalesce(F.col("lot_qty"), F.lit(0.0)) * F.coalesce(F.col("unit_cost"), F.lit(1.0)))
                    .alias("value"))
            .withColumn("bucket_order", b.cast("int"))
            .select("lot_id", "sku", "last_movement_date", "age_days", "value", names.alias("bucket"),
                    "bucket_order", (F.col("age_days") >= 180).alias("obsolete")))


def stock_flow(positions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each change between two stock snapshots of a warehouse and item, against the movements recorded in between.

    Snapshots and movements of an item are put in one order of time, where every movement belongs to the next snapshot.
    This takes one window and one aggregate instead of a join on time ranges.
    """
    key = ["warehouse_id", "sku"]
    taken = positions.where("on_hand_qty is not null").dropDuplicates([*key, "snapshot_date"]).select(
        *key, F.col("snapshot_date").alias("time"), F.col("snapshot_date").alias("taken"), "on_hand_qty", "unit_cost")
    moved = tasks.select(*key, F.coalesce("end_time", "start_time").alias("time"), "inbound_qty", "outbound_qty").where("time is not null")
    # Backward in time; a movement at the very time of a snapshot belongs to the next one.
    backward = Window.partitionBy(*key).orderBy(F.desc("time"), F.asc_nulls_first("taken")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flows = taken.unionByName(moved, allowMissingColumns=True).withColumn("snapshot_date", F.last("taken", ignorenulls=True).over(backward)) \
        .where("snapshot_date is not null").groupBy(*key, "snapshot_date").agg(
            sum0("inbound_qty").alias("inbound_qty"), sum0("outbound_qty").alias("outbound_qty"),
            F.max("on_hand_qty").alias("closing_qty"), F.max("unit_cost").alias("unit_cost"))
    forward = Window.partitionBy(*key).orderBy("snapshot_date")
    unexplained = F.col("closing_qty") - (F.col("opening_qty") + F.col("inbound_qty") - F.col("outbound_qty"))
    return flows.withColumn("previous_date", F.lag("snapshot_date").over(forward)) \
        .withColumn("opening_qty", F.lag("closing_qty").over(forward)).where("previous_date is not null").select(
            *key, "snapshot_date", "previous_date", "opening_qty", "inbound_qty", "outbound_qty", "closing_qty",
            unexplained.alias("unexplained_qty"), (unexplained * F.col("unit_cost")).alias("unexplained_value"))


def expiry_exposure(lots: DataFrame, feed: DataFrame, as_of: str = "2026-01-01", demand_year: int = 2025) -> DataFrame:
    """Per lot with stock and an expiry date, what will be used before it expires at current demand, and what will not.

    The lots of a warehouse and item are used in order of expiry.  Until a lot expires, demand can use no more than
    the daily demand times the days left.  So the use of all lots up to one is the least, over that lot and every
    earlier one, of what demand allows by the earlier one's expiry plus the lots after it: a running sum and a
    running minimum.  They run over one row per day first, then over the lots of each day, so the lots of one item
    are split by their day of expiry.
    """
    at = _ts(as_of)
    in_year = F.year("date") == demand_year
    daily = feed.groupBy(F.col("warehouse").alias("warehouse_id"), "sku") \
        .agg((F.greatest(F.sum(F.when(in_year, F.col("demand"))), F.lit(0.0)) / 365).alias("daily"))
    key = ["warehouse_id", "sku"]
    stock = lots.dropDuplicates().where("lot_qty > 0 and expiry_date is not null").withColumn(
        "days", F.greatest(whole_days_between(at, "expiry_date"), F.lit(0)))
    by_day = stock.groupBy(*key, "days").agg(F.sum("lot_qty").alias("day_qty")).join(daily, key, "left") \
        .withColumn("allowed", F.coalesce("daily", F.lit(0.0)) * F.col("days"))
    ordered = Window.partitionBy(*key).orderBy("days")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lots_so_far = F.sum("day_qty").over(so_far)
    by_day = by_day.withColumn("total", lots_so_far).withColumn("slack", F.min(F.col("allowed") - F.col("total")).over(so_far))
    used = F.col("total") + F.least(F.col("slack"), F.lit(0.0))
    by_day = by_day.withColumn("used", used).select(
        *[F.col(c).alias(f"_{c}") for c in [*key, "days"]], (F.col("allowed") - F.coalesce(F.lag("used").over(ordered), F.lit(0.0))).alias("still_allowed"))
    # Expired lots need no order among themselves: nothing of them can be used.
    apart = F.when(F.col("days") == 0, F.xxhash64("lot_id"))
    before = Window.partitionBy(*key, "days", apart).orderBy("expiry_date", "lot_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("lot_qty").over(before), F.lit(0.0))
    usable = F.least(F.col("lot_qty"), F.greatest(F.col("still_allowed") - F.col("earlier"), F.lit(0.0)))
    expiring = F.col("lot_qty") - F.col("usable_qty")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*key, "days"]]
    return stock.withColumn("earlier", earlier).join(by_day, same).withColumn("usable_qty", usable).select(
        "lot_id", *key, "expiry_date", "lot_qty", "usable_qty", expiring.alias("expiring_qty"),
        (expiring * F.coalesce("unit_cost", F.lit(1.0))).alias("expiring_value"))


def inventory_aging_buckets(aged: DataFrame) -> DataFrame:
    """Value per aging bucket, all five buckets, with obsolete rows and value."""
    grid = aged.sparkSession.createDataFrame(AGING_BUCKETS, "bucket string, bucket_order int")
    g = aged.groupBy("bucket_order").agg(
        F.count(F.lit(1)).alias("lots"), F.sum("value").alias("value"),
        F.count_if(F.col("obsolete")).alias("obsolete_rows"), F.sum(F.when(F.col("obsolete"), F.col("value")))
        .alias("obsolete_value"))
    return grid.join(g, "bucket_order", "left").select(
        "bucket", "bucket_order", F.coalesce("lots", F.lit(0)).cast("bigint").alias("lots"),
        F.coalesce("value", F.lit(0.0)).alias("value"),
        F.coalesce("obsolete_rows", F.lit(0)).cast("bigint").alias("obsolete_rows"),
        F.coalesce("obsolete_value", F.lit(0.0)).alias("obsolete_value"))


# Service levels accepted in stock snapshots and their safety factors.
SNAPSHOT_SERVICE_Z = {0.90: 1.28, 0.95: 1.65, 0.98: 2.05, 0.99: 2.33}


def latest_positions(stock_positions: DataFrame) -> DataFrame:
    """Per (warehouse_id, sku) the row of its latest snapshot_date (copies once)."""
    latest = stock_positions.groupBy("warehouse_id", "sku").agg(F.max("snapshot_date").alias("snapshot_date"))
    return stock_positions.join(latest, ["warehouse_id", "sku", "snapshot_date"], "left_semi") \
        .dropDuplicates(["warehouse_id", "sku", "snapshot_date"])


def replenishment_plan(feed: DataFrame, stock_positions: DataFrame) -> DataFrame:
    """Reorder point and stockout risk per warehouse and sku, from feed demand and the
    latest stock snapshot; pairs present in both."""
    d = F.coalesce(F.col("demand"), F.lit(0.0))
    dem = feed.filter(F.col("warehouse").isNotNull() & F.col("sku").isNotNull()).groupBy("warehouse", "sku") \
        .agg(F.avg(d).alias("avg_demand"), sd0(d).alias("sd_demand"))
    zmap = F.create_map(*[x for k, v in SNAPSHOT_SERVICE_Z.items() for x in (F.lit(k), F.lit(v))])
    pos = latest_positions(stock_positions).select(
        F.col("warehouse_id").alias("warehouse"), "sku",
        F.coalesce(F.col("on_hand_qty"), F.lit(0.0)).alias("on_hand"),
        (F.coalesce(F.col("open_po_qty"), F.lit(0.0)) + F.coalesce(F.col("in_transit_qty"), F.lit(0.0)))
        .alias("open_supply"),
        F.coalesce(F.col("lead_time_days"), F.lit(1.0)).alias("lead_time"),
        F.coalesce(F.try_element_at(zmap, F.col("service_level")), F.lit(1.65)).alias("_z"))
    j = dem.join(pos, ["warehouse", "sku"])
    safety = F.col("_z") * F.col("sd_demand") * F.sqrt(F.greatest(F.col("lead_time"), F.lit(1.0)))
    rop = F.col("avg_demand") * F.col("lead_time") + safety
    net = F.col("on_hand") + F.col("open_supply")
    return j.select("warehouse", "sku", "avg_demand", "sd_demand", "on_hand", "open_supply", "lead_time",
                    safety.alias("safety_stock"), rop.alias("reorder_point"), net.alias("net_stock"),
                    (net < rop).alias("at_risk"))


def approx_stock_quantiles(stock_positions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of on-hand per warehouse (exact n).

    percentile_approx keeps a bounded sketch per group (rank error n/accuracy),
    so a hot warehouse costs no more memory than a small one.
    """
    q = F.percentile_approx("on_hand_qty", [0.5, 0.9, 0.99], accuracy)
    g = stock_positions.filter(F.col("on_hand_qty").isNotNull()).groupBy("warehouse_id") \
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("warehouse_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

# Reference SQL: headline inventory figures.
INVENTORY_KPIS_SQL = feed_sql("""
WITH a AS (SELECT coalesce(sum(inventory), 0) AS inv, coalesce(avg(cost), 0) AS mc,
                  coalesce(avg(inventory), 0) AS avg_stock, coalesce(sum(cogs), 0) AS cogs,
                  coalesce(avg(average_inventory), 0) AS mai, coalesce(sum(stockout_event), 0) AS so,
                  count(*) AS n, quantile_cont(inventory, 0.9) AS p90 FROM clean_feed),
b AS (SELECT *, CASE WHEN (CASE WHEN mai = 0 THEN avg_stock ELSE mai END) <> 0
                     THEN cogs / (CASE WHEN mai = 0 THEN avg_stock ELSE mai END) ELSE 0 END AS turnover FROM a)
SELECT inv * mc AS inventory_value, avg_stock, turnover, 100 * so / greatest(1, n) AS stockout_pct,
       (SELECT count(*) FROM clean_feed WHERE inventory > b.p90) AS overstock_rows,
       CASE WHEN turnover <> 0 THEN 365 / turnover ELSE 0 END AS days_remaining
FROM b
""")

# Reference SQL: monthly turnover.
TURNOVER_TREND_SQL = feed_sql("""
SELECT CAST(date_trunc('month', date) AS DATE) AS period,
       CASE WHEN avg(average_inventory) <> 0 THEN coalesce(sum(cogs), 0) / avg(average_inventory) END AS turnover
FROM clean_feed WHERE date IS NOT NULL GROUP BY 1
""")

# Reference SQL: monthly stockout events.
STOCKOUT_TREND_SQL = feed_sql("""
SELECT CAST(date_trunc('month', date) AS DATE) AS period, coalesce(sum(stockout_event), 0) AS stockouts
FROM clean_feed WHERE date IS NOT NULL GROUP BY 1
""")

# Reference SQL: dead stock positions.
DEAD_STOCK_SQL = """
SELECT DISTINCT snapshot_date, warehouse_id, sku, on_hand_qty, last_movement_at FROM stock_positions
WHERE on_hand_qty > 0 AND last_movement_at < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 90 DAY
"""

_ABC = """
WITH i AS (SELECT sku, sum(coalesce(demand, 0)) AS total_demand,
                  sum(coalesce(demand, 0) * coalesce(cost, 1)) AS value, avg(coalesce(demand, 0)) AS mean_demand,
                  coalesce(stddev_samp(coalesce(demand, 0)), 0) AS sd_demand
           FROM clean_feed WHERE sku IS NOT NULL GROUP BY sku),
r AS (SELECT *, sum(value) OVER (ORDER BY value DESC, sku ROWS UNBOUNDED PRECEDING) AS run,
             sum(value) OVER () AS grand FROM i),
c AS (SELECT sku, total_demand, value, mean_demand, sd_demand,
             CASE WHEN grand <> 0 THEN 100 * run / grand ELSE 0 END AS cum_value_pct,
             CASE WHEN mean_demand <> 0 THEN sd_demand / mean_demand ELSE 0 END AS cv FROM r),
abc AS (SELECT sku, total_demand, value, mean_demand, sd_demand, cum_value_pct,
               CASE WHEN cum_value_pct <= 80 THEN 'A' WHEN cum_value_pct <= 95 THEN 'B' ELSE 'C' END AS abc, cv,
               CASE WHEN mean_demand = 0 THEN 'Z' WHEN cv <= 0.5 THEN 'X' WHEN cv <= 1 THEN 'Y' ELSE 'Z' END AS xyz
        FROM c)
"""

# Reference SQL: ABC/XYZ classes.
ABC_XYZ_SQL = feed_sql(_ABC + "SELECT *, abc || xyz AS abc_xyz FROM abc")

# Reference SQL: ABC/XYZ matrix.
ABC_XYZ_MATRIX_SQL = feed_sql(_ABC + """
SELECT a.abc, x.xyz, (SELECT count(*) FROM abc WHERE abc.abc = a.abc AND abc.xyz = x.xyz) AS items
FROM (VALUES ('A'), ('B'), ('C')) a(abc), (VALUES ('X'), ('Y'), ('Z')) x(xyz)
""")

_RISK = """
WITH i AS (SELECT sku, avg(coalesce(demand, 0)) AS avg_demand, coalesce(stddev_samp(coalesce(demand, 0)), 0) AS sd_demand,
                  sum(coalesce(demand, 0)) AS total_demand, coalesce(sum(inventory), 0) AS inventory,
                  avg(coalesce(lead_time, 1)) AS lead_time, avg(coalesce(cost, 1)) AS unit_cost
           FROM clean_feed GROUP BY sku),
s AS (SELECT *, 0.0 AS open_supply, 1.65 * sd_demand * sqrt(greatest(lead_time, 1)) AS safety_stock FROM i),
r AS (SELECT *, avg_demand * lead_time + safety_stock AS reorder_point, inventory + open_supply AS net_stock FROM s)
"""

# Reference SQL: inventory risk per item.
INVENTORY_RISK_SQL = feed_sql(_RISK + """
SELECT sku, avg_demand, sd_demand, total_demand, inventory, lead_time, unit_cost, open_supply, safety_stock,
       reorder_point, net_stock, CASE WHEN avg_demand <> 0 THEN net_stock / avg_demand ELSE 0 END AS days_to_stockout,
       net_stock < reorder_point AS at_risk, greatest(net_stock - 2 * reorder_point, 0) AS excess_units,
       greatest(net_stock - 2 * reorder_point, 0) * unit_cost AS excess_value
FROM r
""")

_AGING = """
WITH a AS (SELECT lot_id, sku, last_movement_date,
                  greatest(CAST(floor((epoch_us(TIMESTAMP '2026-01-01') - epoch_us(last_movement_date)) / 86400000000) AS BIGINT), 0)
                    AS age_days,
                  coalesce(lot_qty, 0) * coalesce(unit_cost, 1) AS value
           FROM stock_lots WHERE last_movement_date IS NOT NULL),
b AS (SELECT *, CAST(CASE WHEN age_days <= 30 THEN 1 WHEN age_days <= 60 THEN 2 WHEN age_days <= 90 THEN 3
                          WHEN age_days <= 180 THEN 4 ELSE 5 END AS INTEGER) AS bucket_order,
             age_days >= 180 AS obsolete FROM a)
"""

# Reference SQL: lot aging.
INVENTORY_AGING_SQL = _AGING + """
SELECT lot_id, sku, last_movement_date, age_days, value,
       ['0-30', '31-60', '61-90', '91-180', '180+'][bucket_order] AS bucket, bucket_order, obsolete FROM b
"""

# Reference SQL: value per aging bucket.
INVENTORY_AGING_BUCKETS_SQL = _AGING + """
SELECT k.bucket, k.bucket_order, count(b.bucket_order) AS lots, coalesce(sum(b.value), 0) AS value,
       count(*) FILTER (WHERE b.obsolete) AS obsolete_rows, coalesce(sum(b.value) FILTER (WHERE b.obsolete), 0)
         AS obsolete_value
FROM (VALUES ('0-30', 1), ('31-60', 2), ('61-90', 3), ('91-180', 4), ('180+', 5)) k(bucket, bucket_order)
LEFT JOIN b ON b.bucket_order = k.bucket_order GROUP BY k.bucket, k.bucket_order
"""

# Reference SQL: approximate stock quantiles cannot be stated exactly; n is checked instead.
STOCK_COUNTS_SQL = """
SELECT warehouse_id, count(*) AS n FROM stock_positions WHERE on_hand_qty IS NOT NULL GROUP BY warehouse_id
"""

# Reference SQL: changes between snapshots against the movements whose time lies between them.
STOCK_FLOW_RECONCILIATION_SQL = """
WITH s AS (SELECT DISTINCT warehouse_id, sku, snapshot_date, on_hand_qty, unit_cost FROM stock_positions WHERE on_hand_qty IS NOT NULL),
p AS (SELECT *, lag(snapshot_date) OVER w AS previous_date, lag(on_hand_qty) OVER w AS opening_qty
      FROM s WINDOW w AS (PARTITION BY warehouse_id, sku ORDER BY snapshot_date)),
m AS (SELECT warehouse_id, sku, coalesce(end_time, start_time) AS moved, inbound_qty, outbound_qty FROM warehouse_tasks),
f AS (SELECT p.warehouse_id, p.sku, snapshot_date, previous_date, opening_qty, coalesce(sum(inbound_qty), 0) AS inbound_qty,
        coalesce(sum(outbound_qty), 0) AS outbound_qty, on_hand_qty AS closing_qty, unit_cost
      FROM p LEFT JOIN m ON m.warehouse_id = p.warehouse_id AND m.sku = p.sku AND moved >= previous_date AND moved < snapshot_date
      WHERE previous_date IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (unit_cost), closing_qty - (opening_qty + inbound_qty - outbound_qty) AS unexplained_qty,
  (closing_qty - (opening_qty + inbound_qty - outbound_qty)) * unit_cost AS unexplained_value
FROM f
"""
