"""Warehouse analytics over labour tasks: space, picking, flow and process times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.exprs import hours_between, month_start, one_row, ratio_or_null, ratio_or_zero, sum0
from chainlens.functions.ordered import materialize


def warehouse_kpis(tasks: DataFrame) -> DataFrame:
    """Space use %, picking accuracy %, inbound, outbound and net flow."""
    a = tasks.agg(sum0("space_used_cbm").alias("u"), sum0("space_capacity_cbm").alias("c"),
                  sum0("accurate_picks").alias("ap"), sum0("picks").alias("p"),
                  sum0("inbound_qty").alias("inbound"), sum0("outbound_qty").alias("outbound"))
    return a.select(ratio_or_zero(100 * F.col("u"), F.col("c")).alias("space_pct"),
                    ratio_or_zero(100 * F.col("ap"), F.col("p")).alias("accuracy_pct"),
                    "inbound", "outbound", (F.col("inbound") - F.col("outbound")).alias("net_flow"))


def warehouse_flow(tasks: DataFrame) -> DataFrame:
    """Monthly inbound and outbound quantities (month of start_time)."""
    return tasks.filter(F.col("start_time").isNotNull()).groupBy(month_start("start_time").alias("period")).agg(
        sum0("inbound_qty").alias("inbound"), sum0("outbound_qty").alias("outbound"))


def picking_accuracy(tasks: DataFrame) -> DataFrame:
    """Per warehouse: picks, accurate picks and accuracy % (NULL without picks)."""
    g = tasks.groupBy("warehouse_id").agg(sum0("picks").alias("picks"), sum0("accurate_picks").alias("accurate_picks"))
    return g.withColumn("accuracy_pct", ratio_or_null(100 * F.col("accurate_picks"), F.col("picks")))


def storage_utilization(tasks: DataFrame) -> DataFrame:
    """Per warehouse: space used, capacity and utilisation % (NULL without capacity)."""
    g = tasks.groupBy("warehouse_id").agg(sum0("space_used_cbm").alias("space_used"),
                                          sum0("space_capacity_cbm").alias("space_capacity"))
    return g.withColumn("utilization_pct", ratio_or_null(100 * F.col("space_used"), F.col("space_capacity")))


def warehouse_productivity(tasks: DataFrame) -> DataFrame:
    """Per warehouse: picks, accurate picks, working hours, picks per hour and accuracy %."""
    g = tasks.groupBy("warehouse_id").agg(
        sum0("picks").alias("picks"), sum0("accurate_picks").alias("accurate_picks"),
        sum0(hours_between("start_time", "end_time")).alias("hours"))
    return g.select("warehouse_id", "picks", "accurate_picks", "hours",
                    ratio_or_zero(F.col("picks"), F.col("hours")).alias("picks_per_hour"),
                    ratio_or_zero(100 * F.col("accurate_picks"), F.col("picks")).alias("accuracy_pct"))


def warehouse_process(tasks: DataFrame, sla_hours: float = 24.0) -> DataFrame:
    """Per task: dock-to-stock hours, pick hours, picks per hour and SLA breach.

    Undefined results become 0; the breach is decided before that filling.
    """
    dts = hours_between("dock_time", "putaway_time")
    pick = hours_between("start_time", "end_time")
    rate = F.when(pick != 0, F.coalesce(F.col("picks"), F.lit(1.0)) / pick)
    return tasks.select(
        "task_id", "warehouse_id", F.coalesce(F.col("worker_id"), F.lit("Unspecified")).alias("worker"),
        F.coalesce(dts, F.lit(0.0)).alias("dock_to_stock_hours"), F.coalesce(pick, F.lit(0.0)).alias("pick_hours"),
        F.coalesce(rate, F.lit(0.0)).alias("picks_per_hour"),
        F.coalesce(dts > F.lit(sla_hours), F.lit(False)).alias("sla_breach"))


def warehouse_process_summary(process: DataFrame) -> DataFrame:
    """Per warehouse and overall (one rollup pass): mean process times, breaches and pick rate."""
    g = process.groupingSets([["warehouse_id"], []], "warehouse_id").agg(
        F.grouping_id().alias("gid"), F.avg("dock_to_stock_hours").alias("avg_dock_to_stock_hours"),
        F.avg("pick_hours").alias("avg_pick_hours"), F.avg("picks_per_hour").alias("avg_picks_per_hour"),
        F.count_if(F.col("sla_breach")).cast("bigint").alias("breaches"))
    g = materialize(g)  # both levels come from one pass
    overall = one_row(g.filter(F.col("gid") == 1).drop("gid"), {"breaches": 0})
    figures = ["warehouse_id", "avg_dock_to_stock_hours", "avg_pick_hours", "avg_picks_per_hour", "breaches"]
    return g.filter(F.col("gid") == 0).select(F.lit("warehouse").alias("level"), *figures) \
        .unionByName(overall.select(F.lit("all").alias("level"), *figures))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

_HOURS = "(epoch_us(end_time) - epoch_us(start_time)) / 3600000000.0"

# Reference SQL: warehouse headline figures.
WAREHOUSE_KPIS_SQL = """
SELECT CASE WHEN coalesce(sum(space_capacity_cbm), 0) <> 0 THEN 100 * coalesce(sum(space_used_cbm), 0) / sum(space_capacity_cbm)
            ELSE 0 END AS space_pct,
       CASE WHEN coalesce(sum(picks), 0) <> 0 THEN 100 * coalesce(sum(accurate_picks), 0) / sum(picks) ELSE 0 END AS accuracy_pct,
       coalesce(sum(inbound_qty), 0) AS inbound, coalesce(sum(outbound_qty), 0) AS outbound,
       coalesce(sum(inbound_qty), 0) - coalesce(sum(outbound_qty), 0) AS net_flow
FROM warehouse_tasks
"""

# Reference SQL: monthly flow.
WAREHOUSE_FLOW_SQL = """
SELECT CAST(date_trunc('month', start_time) AS DATE) AS period, coalesce(sum(inbound_qty), 0) AS inbound,
       coalesce(sum(outbound_qty), 0) AS outbound FROM warehouse_tasks WHERE start_time IS NOT NULL GROUP BY 1
"""

# Reference SQL: picking accuracy per warehouse.
PICKING_ACCURACY_SQL = """
SELECT warehouse_id, coalesce(sum(picks), 0) AS picks, coalesce(sum(accurate_picks), 0) AS accurate_picks,
       CASE WHEN coalesce(sum(picks), 0) <> 0 THEN 100 * coalesce(sum(accurate_picks), 0) / sum(picks) END AS accuracy_pct
FROM warehouse_tasks GROUP BY warehouse_id
"""

# Reference SQL: storage utilisation per warehouse.
STORAGE_UTILIZATION_SQL = """
SELECT warehouse_id, coalesce(sum(space_used_cbm), 0) AS space_used, coalesce(sum(space_capacity_cbm), 0) AS space_capacity,
       CASE WHEN coalesce(sum(space_capacity_cbm), 0) <> 0
            THEN 100 * coalesce(sum(space_used_cbm), 0) / sum(space_capacity_cbm) END AS utilization_pct
FROM warehouse_tasks GROUP BY warehouse_id
"""

# Reference SQL: productivity per warehouse.
WAREHOUSE_PRODUCTIVITY_SQL = f"""
WITH g AS (SELECT warehouse_id, coalesce(sum(picks), 0) AS picks, coalesce(sum(accurate_picks), 0) AS accurate_picks,
                  coalesce(sum({_HOURS}), 0) AS hours FROM warehouse_tasks GROUP BY warehouse_id)
SELECT *, CASE WHEN hours <> 0 THEN picks / hours ELSE 0 END AS picks_per_hour,
       CASE WHEN picks <> 0 THEN 100 * accurate_picks / picks ELSE 0 END AS accuracy_pct FROM g
"""

_PROCESS = f"""
WITH p AS (SELECT task_id, warehouse_id, coalesce(worker_id, 'Unspecified') AS worker,
                  (epoch_us(putaway_time) - epoch_us(dock_time)) / 3600000000.0 AS d, {_HOURS} AS h,
                  coalesce(picks, 1) AS pk FROM warehouse_tasks),
q AS (SELECT task_id, warehouse_id, worker, coalesce(d, 0) AS dock_to_stock_hours, coalesce(h, 0) AS pick_hours,
             coalesce(CASE WHEN h <> 0 THEN pk / h END, 0) AS picks_per_hour, coalesce(d > 24, false) AS sla_breach FROM p)
"""

# Reference SQL: per-task process times.
WAREHOUSE_PROCESS_SQL = _PROCESS + "SELECT * FROM q"

# Reference SQL: process summary per warehouse and overall.
WAREHOUSE_PROCESS_SUMMARY_SQL = _PROCESS + """
SELECT 'warehouse' AS level, warehouse_id, avg(dock_to_stock_hours) AS avg_dock_to_stock_hours,
       avg(pick_hours) AS avg_pick_hours, avg(picks_per_hour) AS avg_picks_per_hour,
       count(*) FILTER (WHERE sla_breach) AS breaches FROM q GROUP BY warehouse_id
UNION ALL
SELECT 'all', NULL, avg(dock_to_stock_hours), avg(pick_hours), avg(picks_per_hour), count(*) FILTER (WHERE sla_breach)
FROM q
"""
