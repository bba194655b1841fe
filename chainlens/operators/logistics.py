"""Logistics analytics over outbound shipments (exact copies counted once).

A shipment is on time when delivered no later than promised; false when either
date is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.exprs import month_start, on_time, ratio_or_zero, sum0
from chainlens.functions.ordered import number_few
from chainlens.sources.feed import feed_sql


def distinct_shipments(shipments: DataFrame) -> DataFrame:
    """Shipments with exact copies once; different rows without an id, or of one id, all stay."""
    return shipments.dropDuplicates()


def _on_time():
    return on_time("delivery_date", "promised_date")


def logistics_kpis(ships: DataFrame) -> DataFrame:
    """Freight spend, on-time %, late shipments (null dates included) and cost per shipment."""
    a = ships.agg(sum0("freight_cost").alias("total_freight"), F.count(F.lit(1)).alias("n"),
                  F.count_if(_on_time()).alias("ot"), F.count_distinct("shipment_id").alias("ids"))
    return a.select("total_freight", ratio_or_zero(100.0 * F.col("ot"), F.col("n")).alias("on_time_pct"),
                    (F.col("n") - F.col("ot")).cast("bigint").alias("late_shipments"),
                    (F.col("total_freight") / F.greatest(F.lit(1), F.col("ids"))).alias("cost_per_shipment"))


def late_delivery_trend(ships: DataFrame) -> DataFrame:
    """Per month of ship date: shipments delivered after their promised date (null dates not late)."""
    return ships.filter(F.col("ship_date").isNotNull()).groupBy(month_start("ship_date").alias("period")).agg(
        F.count_if(F.col("delivery_date") > F.col("promised_date")).cast("bigint").alias("late"))


def shipment_matrix(ships: DataFrame) -> DataFrame:
    """Freight by warehouse and region in long form: every warehouse-region pair of values
    present (rows with a region), empty pairs as 0."""
    from chainlens.operators.explore import pivot_table

    base = ships.filter(F.col("region").isNotNull()).withColumn(
        "_freight", F.coalesce(F.col("freight_cost"), F.lit(0.0)))
    return pivot_table(base, "warehouse_id", "region", "_freight").withColumnRenamed("value", "freight")


def carrier_lane(ships: DataFrame) -> DataFrame:
    """Per (carrier, route): shipments, on-time %, freight, weight, distance and unit costs."""
    g = ships.filter(F.col("carrier").isNotNull() & F.col("route").isNotNull()).groupBy("carrier", "route").agg(
        F.count(F.lit(1)).alias("shipments"), F.count_if(_on_time()).alias("_ot"),
        sum0("freight_cost").alias("freight"), sum0("weight_kg").alias("weight"),
        sum0("distance_miles").alias("distance"))
    return g.select("carrier", "route", "shipments", (100.0 * F.col("_ot") / F.col("shipments")).alias("on_time_pct"),
                    "freight", "weight", "distance", ratio_or_zero(F.col("freight"), F.col("weight")).alias("cost_per_kg"),
                    ratio_or_zero(F.col("freight"), F.col("distance")).alias("cost_per_mile"))


def carrier_lane_top_cost(lanes: DataFrame, k: int = 20) -> DataFrame:
    """The k lanes with the highest freight; rank 1 is the largest."""
    order = [F.col("freight").desc(), F.col("carrier").asc(), F.col("route").asc()]
    top = lanes.orderBy(*order).limit(k)
    ranked = number_few(top, order)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "carrier", "route", "shipments", "freight",
                         "cost_per_kg", "cost_per_mile")


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

_SHIPS = "WITH s AS (SELECT DISTINCT * FROM shipments)\n"


def order_delivery_trace(feed: DataFrame, ships: DataFrame, events: DataFrame) -> DataFrame:
    """Every order of the feed with its lines, shipments, deliveries, freight and status.

    Lines, shipments and scans have different grains, so each is reduced to one row per order or shipment before it
    is joined: nothing multiplies, and repeated scans change nothing.
    """
    orders = feed.where("order_id is not null").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), sum0("demand").alias("units"), sum0("revenue").alias("revenue"))
    arrivals = events.where(F.upper("event_type") == "DELIVERED").groupBy("shipment_id") \
        .agg(F.min("event_time").alias("delivered_at"))
    sent = ships.dropDuplicates().where("order_id is not null").join(arrivals, "shipment_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments"), F.count("delivered_at").alias("delivered"),
        F.count_if(F.col("delivered_at") > F.col("promised_date")).alias("late"), sum0("freight_cost").alias("freight"),
        F.min("ship_date").alias("first_shipped"), F.max("delivered_at").alias("last_delivery"))
    all_there = F.col("delivered") == F.col("shipments")
    status = F.when(F.col("shipments").isNull(), "not shipped").when(all_there, "delivered") \
        .when(F.col("delivered") > 0, "partly delivered").otherwise("in transit")
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return orders.join(sent, "order_id", "left").select(
        "order_id", "lines", "units", "revenue", count("shipments"), count("delivered"), count("late"),
        F.coalesce("freight", F.lit(0.0)).alias("freight"), "first_shipped",
        F.when(all_there, F.col("last_delivery")).alias("completed_at"), status.alias("status"))


# Reference SQL: logistics headline figures.
LOGISTICS_KPIS_SQL = _SHIPS + """
SELECT coalesce(sum(freight_cost), 0) AS total_freight,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE delivery_date <= promised_date) / count(*) ELSE 0 END
         AS on_time_pct,
       count(*) - count(*) FILTER (WHERE delivery_date <= promised_date) AS late_shipments,
       coalesce(sum(freight_cost), 0) / greatest(1, count(DISTINCT shipment_id)) AS cost_per_shipment
FROM s
"""

# Reference SQL: monthly late deliveries.
LATE_DELIVERY_TREND_SQL = _SHIPS + """
SELECT CAST(date_trunc('month', ship_date) AS DATE) AS period, count(*) FILTER (WHERE delivery_date > promised_date) AS late
FROM s WHERE ship_date IS NOT NULL GROUP BY 1
"""

# Reference SQL: freight by warehouse and region, empty pairs as 0.
SHIPMENT_MATRIX_SQL = _SHIPS + """,
b AS (SELECT * FROM s WHERE region IS NOT NULL),
w AS (SELECT DISTINCT warehouse_id FROM b), r AS (SELECT DISTINCT region FROM b),
g AS (SELECT warehouse_id, region, coalesce(sum(freight_cost), 0) AS f FROM b GROUP BY 1, 2)
SELECT w.warehouse_id, r.region, coalesce(g.f, 0) AS freight FROM w CROSS JOIN r
LEFT JOIN g ON g.warehouse_id = w.warehouse_id AND g.region = r.region
"""

_LANES = _SHIPS + """,
l AS (SELECT carrier, route, count(*) AS shipments,
             100.0 * count(*) FILTER (WHERE delivery_date <= promised_date) / count(*) AS on_time_pct,
             coalesce(sum(freight_cost), 0) AS freight, coalesce(sum(weight_kg), 0) AS weight,
             coalesce(sum(distance_miles), 0) AS distance FROM s
      WHERE carrier IS NOT NULL AND route IS NOT NULL GROUP BY carrier, route)
"""

# Reference SQL: carrier lanes.
CARRIER_LANE_SQL = _LANES + """
SELECT *, CASE WHEN weight <> 0 THEN freight / weight ELSE 0 END AS cost_per_kg,
       CASE WHEN distance <> 0 THEN freight / distance ELSE 0 END AS cost_per_mile FROM l
"""

# Reference SQL: the 20 costliest lanes.
CARRIER_LANE_TOP_COST_SQL = _LANES + """
SELECT CAST(row_number() OVER (ORDER BY freight DESC, carrier, route) AS INTEGER) AS rank, carrier, route, shipments,
       freight, CASE WHEN weight <> 0 THEN freight / weight ELSE 0 END AS cost_per_kg,
       CASE WHEN distance <> 0 THEN freight / distance ELSE 0 END AS cost_per_mile
FROM l ORDER BY rank LIMIT 20
"""

# Reference SQL: every order of the feed with its shipments and deliveries.
ORDER_DELIVERY_TRACE_SQL = feed_sql("""
WITH o AS (SELECT order_id, count(*) AS lines, coalesce(sum(demand), 0) AS units, coalesce(sum(revenue), 0) AS revenue
           FROM clean_feed WHERE order_id IS NOT NULL GROUP BY order_id),
e AS (SELECT shipment_id, min(event_time) AS arrived FROM shipment_events WHERE upper(event_type) = 'DELIVERED' GROUP BY shipment_id),
s AS (SELECT order_id, count(*) AS n, count(arrived) AS d, count(*) FILTER (arrived > promised_date) AS late,
             coalesce(sum(freight_cost), 0) AS freight, min(ship_date) AS first_shipped, max(arrived) AS last_at
      FROM (SELECT DISTINCT * FROM shipments) LEFT JOIN e USING (shipment_id) GROUP BY order_id)
SELECT o.order_id, lines, units, revenue, coalesce(n, 0) AS shipments, coalesce(d, 0) AS delivered, coalesce(late, 0) AS late,
  coalesce(freight, 0) AS freight, first_shipped, CASE WHEN n = d THEN last_at END AS completed_at,
  CASE WHEN n IS NULL THEN 'not shipped' WHEN n = d THEN 'delivered' WHEN d > 0 THEN 'partly delivered' ELSE 'in transit' END AS status
FROM o LEFT JOIN s ON o.order_id = s.order_id
""")
