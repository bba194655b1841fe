"""Production analytics over production runs, and material requirements from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.sources.feed import feed_sql
from chainlens.functions.exprs import mean0, month_start, ratio_or_null, ratio_or_zero, sum0
from chainlens.functions.ordered import number_few


def production_kpis(runs: DataFrame) -> DataFrame:
    """Output, mean output, capacity efficiency %, defect %, downtime hours."""
    a = runs.agg(sum0("produced_qty").alias("total_output"), mean0("produced_qty").alias("avg_output"),
                 sum0("capacity_hours").alias("_cap"), sum0("defective_units").alias("_def"),
                 sum0("downtime_hours").alias("downtime_hours"))
    return a.select("total_output", "avg_output",
                    ratio_or_zero(100 * F.col("total_output"), F.col("_cap")).alias("efficiency_pct"),
                    ratio_or_zero(100 * F.col("_def"), F.col("total_output")).alias("defect_pct"), "downtime_hours")


def capacity_utilization(runs: DataFrame) -> DataFrame:
    """Per sku: output, capacity hours and output per capacity hour in %."""
    g = runs.groupBy("sku").agg(sum0("produced_qty").alias("output"), sum0("capacity_hours").alias("capacity_hours"))
    return g.withColumn("utilization_pct", ratio_or_null(100 * F.col("output"), F.col("capacity_hours")))


def defect_trend(runs: DataFrame) -> DataFrame:
    """Monthly defect % of output (NULL without output)."""
    g = runs.filter(F.col("production_date").isNotNull()).groupBy(month_start("production_date").alias("period")) \
        .agg(sum0("defective_units").alias("d"), sum0("produced_qty").alias("p"))
    return g.select("period", ratio_or_null(100 * F.col("d"), F.col("p")).alias("defect_pct"))


def plan_vs_actual(runs: DataFrame) -> DataFrame:
    """Per sku: planned and actual production."""
    return runs.groupBy("sku").agg(sum0("planned_qty").alias("planned"), sum0("produced_qty").alias("actual"))


def production_performance(runs: DataFrame) -> DataFrame:
    """Per sku: availability, yield, scrap rate, schedule adherence and OEE (each factor clipped to 0-100)."""
    g = runs.groupBy("sku").agg(
        sum0("produced_qty").alias("output"), sum0("good_qty").alias("good"), sum0("scrap_qty").alias("scrap"),
        sum0("planned_time_hours").alias("planned_time"), sum0("run_time_hours").alias("run_time"),
        sum0("scheduled_qty").alias("scheduled"))
    av = ratio_or_zero(100 * F.col("run_time"), F.col("planned_time"))
    yl = ratio_or_zero(100 * F.col("good"), F.col("output"))
    sc = ratio_or_zero(100 * F.col("scrap"), F.col("output") + F.col("scrap"))
    ad = ratio_or_zero(100 * F.col("output"), F.col("scheduled"))

    def clip(c):
        return F.least(F.lit(100.0), F.greatest(F.lit(0.0), c))

    return g.select("sku", "output", "good", "scrap", "planned_time", "run_time", "scheduled",
                    av.alias("availability_pct"), yl.alias("yield_pct"), sc.alias("scrap_pct"),
                    ad.alias("adherence_pct"), (clip(av) * clip(ad) * clip(yl) / 10000).alias("oee_pct"))


def mrp_net_requirements(feed: DataFrame) -> DataFrame:
    """Per (product, sku), null keys kept: required demand, available stock, net requirement
    and shortage flag; no bill-of-materials explosion (see bom.bom_explosion for that)."""
    g = feed.groupBy("product", "sku").agg(
        F.sum(F.coalesce(F.col("demand"), F.lit(0.0))).alias("required"),
        F.sum(F.coalesce(F.col("inventory"), F.lit(0.0))).alias("available"),
        F.avg(F.coalesce(F.col("lead_time"), F.lit(0.0))).alias("lead_time"))
    net = F.greatest(F.col("required") - F.col("available") - F.lit(0.0), F.lit(0.0))
    return g.select("product", "sku", "required", "available", F.lit(0.0).alias("open_supply"), "lead_time",
                    net.alias("net_requirement"), (net > 0).alias("shortage"))


def mrp_top_shortages(mrp: DataFrame, k: int = 30) -> DataFrame:
    """The k largest shortages; rank 1 is the largest."""
    order = [F.col("net_requirement").desc(), F.col("product").asc_nulls_last(), F.col("sku").asc_nulls_last()]
    top = mrp.filter(F.col("shortage")).orderBy(*order).limit(k)
    ranked = number_few(top, order)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "product", "sku", "required", "available",
                         "net_requirement")


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

# Reference SQL: production headline figures.
PRODUCTION_KPIS_SQL = """
SELECT coalesce(sum(produced_qty), 0) AS total_output, coalesce(avg(produced_qty), 0) AS avg_output,
       CASE WHEN coalesce(sum(capacity_hours), 0) <> 0 THEN 100 * coalesce(sum(produced_qty), 0) / sum(capacity_hours)
            ELSE 0 END AS efficiency_pct,
       CASE WHEN coalesce(sum(produced_qty), 0) <> 0 THEN 100 * coalesce(sum(defective_units), 0) / sum(produced_qty)
            ELSE 0 END AS defect_pct,
       coalesce(sum(downtime_hours), 0) AS downtime_hours
FROM production_runs
"""

# Reference SQL: output per capacity hour.
CAPACITY_UTILIZATION_SQL = """
SELECT sku, coalesce(sum(produced_qty), 0) AS output, coalesce(sum(capacity_hours), 0) AS capacity_hours,
       CASE WHEN coalesce(sum(capacity_hours), 0) <> 0 THEN 100 * coalesce(sum(produced_qty), 0) / sum(capacity_hours) END
         AS utilization_pct
FROM production_runs GROUP BY sku
"""

# Reference SQL: monthly defect rate.
DEFECT_TREND_SQL = """
SELECT CAST(date_trunc('month', production_date) AS DATE) AS period,
       CASE WHEN coalesce(sum(produced_qty), 0) <> 0 THEN 100 * coalesce(sum(defective_units), 0) / sum(produced_qty) END
         AS defect_pct
FROM production_runs WHERE production_date IS NOT NULL GROUP BY 1
"""

# Reference SQL: plan against actual.
PLAN_VS_ACTUAL_SQL = """
SELECT sku, coalesce(sum(planned_qty), 0) AS planned, coalesce(sum(produced_qty), 0) AS actual
FROM production_runs GROUP BY sku
"""

# Reference SQL: OEE components per item.
PRODUCTION_PERFORMANCE_SQL = """
WITH g AS (SELECT sku, coalesce(sum(produced_qty), 0) AS output, coalesce(sum(good_qty), 0) AS good,
                  coalesce(sum(scrap_qty), 0) AS scrap, coalesce(sum(planned_time_hours), 0) AS planned_time,
                  coalesce(sum(run_time_hours), 0) AS run_time, coalesce(sum(scheduled_qty), 0) AS scheduled
           FROM production_runs GROUP BY sku),
p AS (SELECT *, CASE WHEN planned_time <> 0 THEN 100 * run_time / planned_time ELSE 0 END AS availability_pct,
             CASE WHEN output <> 0 THEN 100 * good / output ELSE 0 END AS yield_pct,
             CASE WHEN output + scrap <> 0 THEN 100 * scrap / (output + scrap) ELSE 0 END AS scrap_pct,
             CASE WHEN scheduled <> 0 THEN 100 * output / scheduled ELSE 0 END AS adherence_pct FROM g)
SELECT *, least(100, greatest(0, availability_pct)) * least(100, greatest(0, adherence_pct))
          * least(100, greatest(0, yield_pct)) / 10000 AS oee_pct FROM p
"""

_MRP = """
WITH m AS (SELECT product, sku, sum(coalesce(demand, 0)) AS required, sum(coalesce(inventory, 0)) AS available,
                  0.0 AS open_supply, avg(coalesce(lead_time, 0)) AS lead_time FROM clean_feed GROUP BY product, sku),
n AS (SELECT *, greatest(required - available - open_supply, 0) AS net_requirement FROM m)
"""

# Reference SQL: net requirements per product and sku.
MRP_NET_REQUIREMENTS_SQL = feed_sql(_MRP + "SELECT *, net_requirement > 0 AS shortage FROM n")

# Reference SQL: the 30 largest shortages.
MRP_TOP_SHORTAGES_SQL = feed_sql(_MRP + """
SELECT CAST(row_number() OVER (ORDER BY net_requirement DESC, product ASC NULLS LAST, sku ASC NULLS LAST) AS INTEGER)
         AS rank, product, sku, required, available, net_requirement
FROM n WHERE net_requirement > 0 ORDER BY rank LIMIT 30
""")
