"""Cost, margin, landed cost and cross-domain service figures over the clean feed.

Grain: `cost` and `revenue` are line amounts; `shipment_cost` is the freight
of the line; `demand` and `sales` are ordered and shipped units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.sources.feed import feed_sql
from chainlens.functions.exprs import month_start, on_time, one_row, ratio_or_zero, sum0
from chainlens.functions.ordered import materialize, number_few
from chainlens.functions.parsing import trim_ws
from chainlens.functions.sqltext import sql_trim
from chainlens.operators.explore import top_category


def cost_kpis(feed: DataFrame) -> DataFrame:
    """Total cost, cost per unit, costliest and cheapest product, margin and margin %."""
    totals = feed.agg(sum0("cost").alias("total_cost"), sum0("total_units").alias("_units"),
                      sum0("revenue").alias("_rev"), F.lit(1).alias("_one"))
    tops = top_category(feed, "product", "cost").withColumn("_one", F.lit(1))
    both = totals.join(tops, "_one")
    margin = F.col("_rev") - F.col("total_cost")
    return both.select(
        "total_cost",
        (F.col("total_cost") / F.greatest(F.lit(1.0), F.col("_units"))).alias("cost_per_unit"),
        F.col("top_product").alias("highest_cost_product"),
        F.col("bottom_product").alias("lowest_cost_product"),
        margin.alias("margin"),
        ratio_or_zero(100 * margin, F.col("_rev")).alias("margin_pct"),
    )


def cost_breakdown(feed: DataFrame, category: str = "category") -> DataFrame:
    """Total cost per category (rows with a null category dropped)."""
    return feed.filter(F.col(category).isNotNull()).groupBy(category).agg(sum0("cost").alias("cost"))


def cost_split_trend(po_current: DataFrame, shipments: DataFrame) -> DataFrame:
    """Monthly procurement spend (order_qty * actual_price by order month) against
    logistics cost (freight by ship month); months present in either."""
    proc = po_current.select(month_start("order_date").alias("period"),
                             (F.col("order_qty") * F.col("actual_price")).alias("p"), F.lit(None).cast("double")
                             .alias("l"))
    logi = shipments.dropDuplicates().select(month_start("ship_date").alias("period"),
                                             F.lit(None).cast("double").alias("p"), F.col("freight_cost").alias("l"))
    both = proc.unionByName(logi).filter(F.col("period").isNotNull())
    return both.groupBy("period").agg(sum0("p").alias("procurement_cost"), sum0("l").alias("logistics_cost"))


def margin_trend(feed: DataFrame) -> DataFrame:
    """Monthly revenue, cost and margin."""
    g = feed.filter(F.col("date").isNotNull()).groupBy(month_start("date").alias("period")) \
        .agg(sum0("revenue").alias("revenue"), sum0("cost").alias("cost"))
    return g.withColumn("margin", F.col("revenue") - F.col("cost"))


def finance_bridge(feed: DataFrame, dso: float = 30.0, dpo: float = 30.0) -> DataFrame:
    """Margin bridge from revenue to margin after freight, with working capital, GMROI,
    turnover and cash-to-cash days (fixed DSO and DPO)."""
    a = feed.agg(sum0("revenue").alias("R"), sum0("cost").alias("K"), sum0("shipment_cost").alias("Fr"),
                 sum0("inventory").alias("I"), F.avg("cost").alias("m"), sum0("cogs").alias("C"))
    m = F.when(F.col("m").isNull() | (F.col("m") == 0), F.lit(1.0)).otherwise(F.col("m"))
    w = F.col("I") * m
    g = F.when(F.col("C") == 0, F.col("K")).otherwise(F.col("C"))
    turnover = ratio_or_zero(g, w)
    rows = [
        ("revenue", F.col("R")), ("product_cost", -F.col("K")), ("freight", -F.col("Fr")),
        ("margin_after_freight", F.col("R") - F.col("K") - F.col("Fr")), ("gross_margin", F.col("R") - F.col("K")),
        ("working_capital", w), ("gmroi", ratio_or_zero(F.col("R") - F.col("K"), w)), ("turnover", turnover),
        ("cash_to_cash_days", ratio_or_zero(F.lit(365.0), turnover) + F.lit(dso) - F.lit(dpo)),
    ]
    return a.select(F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), v.cast("double").alias("value"))
                                        for k, v in rows])).alias("r")).select("r.*")


def allocation_basis(basis: str):
    """The per-line share weight for a basis name; unknown names mean Units."""
    if basis == "Weight" or basis == "Volume":
        return F.lit(0.0)
    if basis == "Revenue":
        return F.coalesce(F.col("revenue"), F.lit(0.0))
    return F.coalesce(F.col("demand"), F.lit(1.0))


def landed_cost(feed: DataFrame, basis: str = "Units") -> DataFrame:
    """Spread the whole table's freight pool over lines in proportion to the basis.

    Units: demand (null as 1); Weight and Volume: the feed carries neither, so
    nothing is spread; Revenue: revenue (null as 0); unknown names mean Units.
    landed_cost = cost (null as 0) + allocated freight (not multiplied by units);
    landed_margin = revenue (null as 0) - landed_cost.  The pool and the basis
    total are one aggregate row broadcast to every line.
    """
    units = allocation_basis(basis)
    lines = feed.select("source_file", "sheet", "line_no", "sku",
                        F.coalesce(F.col("customer"), F.lit("Unspecified")).alias("customer"),
                        "order_id", F.col("revenue").alias("_rev"), F.col("cost").alias("_cost"),
                        "shipment_cost", units.alias("_u"))
    totals = lines.agg(sum0("shipment_cost").alias("_pool"), sum0("_u").alias("_units"), F.lit(1).alias("_one"))
    alloc = ratio_or_zero(F.col("_pool") * F.col("_u"), F.col("_units"))
    landed = F.coalesce(F.col("_cost"), F.lit(0.0)) + F.col("allocated_freight")
    return (lines.withColumn("_one", F.lit(1)).join(F.broadcast(totals), "_one")
            .withColumn("allocated_freight", alloc)
            .select("source_file", "sheet", "line_no", "sku", "customer", "order_id",
                    F.coalesce(F.col("_rev"), F.lit(0.0)).alias("revenue"), "allocated_freight",
                    landed.alias("landed_cost"),
                    (F.coalesce(F.col("_rev"), F.lit(0.0)) - landed).alias("landed_margin")))


def cost_to_serve(landed: DataFrame) -> DataFrame:
    """Landed figures per (sku, customer) and overall, from landed_cost rows, in one pass."""
    g = landed.groupingSets([["sku", "customer"], []], "sku", "customer").agg(
        F.grouping_id().alias("gid"), sum0("revenue").alias("revenue"), sum0("landed_cost").alias("landed_cost"),
        sum0("landed_margin").alias("landed_margin"), sum0("allocated_freight").alias("allocated_freight"))
    g = materialize(g)  # both levels come from one pass
    figures = ["revenue", "landed_cost", "landed_margin", "allocated_freight"]
    overall = one_row(g.filter(F.col("gid") != 0).select("sku", "customer", *figures), dict.fromkeys(figures, 0.0))
    return g.filter(F.col("gid") == 0).select(F.lit("item_customer").alias("level"), "sku", "customer", *figures) \
        .unionByName(overall.withColumn("level", F.lit("all")))


def cost_to_serve_lowest_margin(serve: DataFrame, k: int = 25) -> DataFrame:
    """The k item-customer pairs with the lowest landed margin; rank 1 is the lowest."""
    pairs = serve.filter(F.col("level") == "item_customer").drop("level")
    order = [F.col("landed_margin").asc(), F.col("sku").asc_nulls_last(), F.col("customer").asc_nulls_last()]
    top = pairs.orderBy(*order).limit(k)
    ranked = number_few(top, order)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "sku", "customer", "revenue", "landed_cost",
                         "landed_margin", "allocated_freight")


def control_tower(feed: DataFrame) -> DataFrame:
    """End-to-end service and margin: OTIF, fill rate, perfect orders, backorders, defects.

    ordered = demand and shipped = sales (nulls as 0); the feed carries no
    backorders, so backorder_pct is 0.  Ratios with a 0 divisor are 0.
    """
    ordered = F.coalesce(F.col("demand"), F.lit(0.0))
    shipped = F.coalesce(F.col("sales"), F.lit(0.0))
    otif = on_time("delivery_date", "promised_delivery_date") & (shipped >= ordered)
    perfect = otif & (F.coalesce(F.col("defective_units"), F.lit(0.0)) <= 0)
    a = feed.agg(sum0("revenue").alias("revenue"), sum0("cost").alias("cost"),
                 F.count(F.lit(1)).alias("n"), F.count_if(otif).alias("otif"), F.count_if(perfect).alias("perfect"),
                 F.sum(shipped).alias("shipped"), F.sum(ordered).alias("ordered"),
                 sum0("defective_units").alias("defects"), sum0("total_units").alias("units"))
    return a.select(
        "revenue", "cost",
        ratio_or_zero(100 * (F.col("revenue") - F.col("cost")), F.col("revenue")).alias("margin_pct"),
        ratio_or_zero(100 * F.col("otif"), F.col("n")).alias("otif_pct"),
        ratio_or_zero(100 * F.col("shipped"), F.col("ordered")).alias("fill_rate_pct"),
        ratio_or_zero(100 * F.col("perfect"), F.col("n")).alias("perfect_order_pct"),
        F.lit(0.0).alias("backorder_pct"),
        ratio_or_zero(100 * F.col("defects"), F.col("units")).alias("defect_pct"),
    )


def core_ratios(feed: DataFrame) -> DataFrame:
    """Five service ratios (not percentages), nulls as 0, rounded half away from zero to 6 places."""
    def z(c):
        return F.coalesce(F.col(c), F.lit(0.0))

    a = feed.agg(
        F.sum(z("sales")).alias("s"), F.sum(z("demand")).alias("d"), F.count(F.lit(1)).alias("n"),
        F.count_if(on_time("delivery_date", "promised_delivery_date")).alias("ot"),
        F.sum(F.abs(z("demand") - z("forecast"))).alias("ae"), F.sum(z("cogs")).alias("c"),
        F.avg(z("inventory") * z("cost")).alias("iv"), F.sum(z("defective_units")).alias("df"),
        F.sum(z("total_units")).alias("tu"))
    r = [("fill_rate", ratio_or_zero(F.col("s"), F.col("d"))), ("on_time_rate", ratio_or_zero(F.col("ot"), F.col("n"))),
         ("forecast_wape", ratio_or_zero(F.col("ae"), F.col("d"))),
         ("inventory_turnover", ratio_or_zero(F.col("c"), F.col("iv"))),
         ("defect_rate", ratio_or_zero(F.col("df"), F.col("tu")))]
    return a.select(*[F.round(v.cast("double"), 6).alias(k) for k, v in r])


def single_currency(feed: DataFrame, ships: DataFrame, rates: dict[str, float]) -> tuple[DataFrame, DataFrame]:
    """Revenue, cost of goods, freight and margin per month in one currency, and the rows that have no rate.

    rates gives the value of one unit of each currency, whose codes compare trimmed and in upper case.  Amounts without
    a rate are counted, not added.
    """
    amounts = ["revenue", "cogs", "freight_cost"]
    lines = feed.select(month_start("date").alias("month"), "currency", "revenue", "cogs", F.lit("feed").alias("source"),
                        F.concat_ws(" ", "source_file", "sheet", "line_no").alias("row"))
    sent = ships.dropDuplicates().select(month_start("ship_date").alias("month"), "currency", "freight_cost",
                                         F.lit("shipments").alias("source"), F.col("shipment_id").alias("row"))
    rows = materialize(lines.unionByName(sent, allowMissingColumns=True))  # for the statement and the list of what it lacks
    rate = F.try_element_at(F.create_map(*[F.lit(x) for pair in rates.items() for x in pair]), F.upper(trim_ws(F.col("currency"))))
    # Sums per currency come first, so that rates are looked up for a few rows only.
    sums = rows.groupBy("month", "source", "currency").agg(
        *[sum0(c).alias(c) for c in amounts], F.count(F.coalesce(*amounts)).alias("valued")).withColumn("rate", rate)
    total = lambda c: sum0(F.col(c) * F.col("rate"))
    lost = lambda source: F.coalesce(F.sum(F.when(F.col("rate").isNull() & (F.col("source") == source), F.col("valued"))), F.lit(0))
    statement = sums.groupBy("month").agg(
        total("revenue").alias("revenue"), total("cogs").alias("cogs"), total("freight_cost").alias("freight"),
        lost("feed").alias("unconverted_lines"), lost("shipments").alias("unconverted_shipments")).where("month is not null")
    margin = F.col("revenue") - F.col("cogs") - F.col("freight")
    return statement.select("month", "revenue", "cogs", "freight", margin.alias("margin"), "unconverted_lines", "unconverted_shipments"), \
        rows.where(F.coalesce(*amounts).isNotNull() & rate.isNull()).select("source", "row", "month", "currency", *amounts)


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

# Reference SQL: headline cost figures.
COST_KPIS_SQL = feed_sql("""
WITH t AS (SELECT product, sum(cost) AS total FROM clean_feed WHERE cost IS NOT NULL GROUP BY product),
a AS (SELECT coalesce(sum(cost), 0) AS total_cost, coalesce(sum(total_units), 0) AS units,
             coalesce(sum(revenue), 0) AS rev FROM clean_feed)
SELECT total_cost, total_cost / greatest(1, units) AS cost_per_unit,
  CASE WHEN (SELECT count(*) FROM t) > 0
       THEN (SELECT product FROM t ORDER BY total DESC, product ASC NULLS LAST LIMIT 1) ELSE 'N/A' END
    AS highest_cost_product,
  CASE WHEN (SELECT count(*) FROM t) > 0
       THEN (SELECT product FROM t ORDER BY total ASC, product ASC NULLS LAST LIMIT 1) ELSE 'N/A' END
    AS lowest_cost_product,
  rev - total_cost AS margin, CASE WHEN rev <> 0 THEN 100 * (rev - total_cost) / rev ELSE 0 END AS margin_pct
FROM a
""")

# Reference SQL: cost per category.
COST_BREAKDOWN_SQL = feed_sql("""
SELECT category, coalesce(sum(cost), 0) AS cost FROM clean_feed WHERE category IS NOT NULL GROUP BY category
""")

# Reference SQL: monthly revenue, cost and margin.
MARGIN_TREND_SQL = feed_sql("""
SELECT CAST(date_trunc('month', date) AS DATE) AS period, coalesce(sum(revenue), 0) AS revenue,
       coalesce(sum(cost), 0) AS cost, coalesce(sum(revenue), 0) - coalesce(sum(cost), 0) AS margin
FROM clean_feed WHERE date IS NOT NULL GROUP BY 1
""")

# Reference SQL: margin bridge.
FINANCE_BRIDGE_SQL = feed_sql("""
WITH a AS (SELECT coalesce(sum(revenue), 0) AS r, coalesce(sum(cost), 0) AS k, coalesce(sum(shipment_cost), 0) AS f,
                  coalesce(sum(inventory), 0) * (CASE WHEN avg(cost) IS NULL OR avg(cost) = 0 THEN 1 ELSE avg(cost) END)
                    AS w, coalesce(sum(cogs), 0) AS c FROM clean_feed),
b AS (SELECT *, CASE WHEN w <> 0 THEN (CASE WHEN c = 0 THEN k ELSE c END) / w ELSE 0 END AS t FROM a)
SELECT 'revenue' AS metric, r AS value FROM b UNION ALL SELECT 'product_cost', -k FROM b
UNION ALL SELECT 'freight', -f FROM b UNION ALL SELECT 'margin_after_freight', r - k - f FROM b
UNION ALL SELECT 'gross_margin', r - k FROM b UNION ALL SELECT 'working_capital', w FROM b
UNION ALL SELECT 'gmroi', CASE WHEN w <> 0 THEN (r - k) / w ELSE 0 END FROM b
UNION ALL SELECT 'turnover', t FROM b
UNION ALL SELECT 'cash_to_cash_days', (CASE WHEN t <> 0 THEN 365 / t ELSE 0 END) + 30 - 30 FROM b
""")

_LANDED = """
landed AS (
  SELECT source_file, sheet, line_no, sku, coalesce(customer, 'Unspecified') AS customer, order_id,
         coalesce(revenue, 0) AS revenue,
         CASE WHEN (SELECT sum(coalesce(demand, 1)) FROM clean_feed) <> 0
              THEN (SELECT coalesce(sum(shipment_cost), 0) FROM clean_feed) * coalesce(demand, 1)
                   / (SELECT sum(coalesce(demand, 1)) FROM clean_feed) ELSE 0 END AS allocated_freight,
         coalesce(cost, 0) AS c0
  FROM clean_feed)"""

# Reference SQL: landed cost per line.
LANDED_COST_SQL = feed_sql(f"""
WITH {_LANDED}
SELECT source_file, sheet, line_no, sku, customer, order_id, revenue, allocated_freight,
       c0 + allocated_freight AS landed_cost, revenue - (c0 + allocated_freight) AS landed_margin FROM landed
""")

_SERVE = f"""
WITH {_LANDED},
l AS (SELECT sku, customer, revenue, allocated_freight, c0 + allocated_freight AS landed_cost,
             revenue - (c0 + allocated_freight) AS landed_margin FROM landed),
s AS (SELECT 'item_customer' AS level, sku, customer, sum(revenue) AS revenue, sum(landed_cost) AS landed_cost,
             sum(landed_margin) AS landed_margin, sum(allocated_freight) AS allocated_freight
      FROM l GROUP BY sku, customer
      UNION ALL
      SELECT 'all', NULL, NULL, coalesce(sum(revenue), 0), coalesce(sum(landed_cost), 0),
             coalesce(sum(landed_margin), 0), coalesce(sum(allocated_freight), 0) FROM l)
"""

# Reference SQL: cost to serve per item and customer, and overall.
COST_TO_SERVE_SQL = feed_sql(_SERVE + "SELECT * FROM s")

# Reference SQL: the 25 lowest landed margins.
COST_TO_SERVE_LOWEST_MARGIN_SQL = feed_sql(_SERVE + """
SELECT CAST(row_number() OVER (ORDER BY landed_margin, sku ASC NULLS LAST, customer ASC NULLS LAST) AS INTEGER) AS rank,
       sku, customer, revenue, landed_cost, landed_margin, allocated_freight
FROM s WHERE level = 'item_customer' ORDER BY rank LIMIT 25
""")

# Reference SQL: control tower figures.
CONTROL_TOWER_SQL = feed_sql("""
WITH a AS (
  SELECT coalesce(sum(revenue), 0) AS revenue, coalesce(sum(cost), 0) AS cost, count(*) AS n,
    count(*) FILTER (WHERE coalesce(delivery_date <= promised_delivery_date, false)
                     AND coalesce(sales, 0) >= coalesce(demand, 0)) AS otif,
    count(*) FILTER (WHERE coalesce(delivery_date <= promised_delivery_date, false)
                     AND coalesce(sales, 0) >= coalesce(demand, 0) AND coalesce(defective_units, 0) <= 0) AS perfect,
    sum(coalesce(sales, 0)) AS shipped, sum(coalesce(demand, 0)) AS ordered,
    coalesce(sum(defective_units), 0) AS defects, coalesce(sum(total_units), 0) AS units
  FROM clean_feed)
SELECT revenue, cost, CASE WHEN revenue <> 0 THEN 100 * (revenue - cost) / revenue ELSE 0 END AS margin_pct,
  CASE WHEN n <> 0 THEN 100.0 * otif / n ELSE 0 END AS otif_pct,
  CASE WHEN ordered <> 0 THEN 100 * shipped / ordered ELSE 0 END AS fill_rate_pct,
  CASE WHEN n <> 0 THEN 100.0 * perfect / n ELSE 0 END AS perfect_order_pct, 0.0 AS backorder_pct,
  CASE WHEN units <> 0 THEN 100 * defects / units ELSE 0 END AS defect_pct
FROM a
""")

# Reference SQL: five service ratios.
CORE_RATIOS_SQL = feed_sql("""
WITH a AS (
  SELECT sum(coalesce(sales, 0)) AS s, sum(coalesce(demand, 0)) AS d, count(*) AS n,
    count(*) FILTER (WHERE coalesce(delivery_date <= promised_delivery_date, false)) AS ot,
    sum(abs(coalesce(demand, 0) - coalesce(forecast, 0))) AS ae, sum(coalesce(cogs, 0)) AS c,
    avg(coalesce(inventory, 0) * coalesce(cost, 0)) AS iv, sum(coalesce(defective_units, 0)) AS df,
    sum(coalesce(total_units, 0)) AS tu FROM clean_feed)
SELECT round(CASE WHEN d <> 0 THEN s / d ELSE 0 END, 6) AS fill_rate,
       round(CASE WHEN n <> 0 THEN ot / n ELSE 0 END, 6) AS on_time_rate,
       round(CASE WHEN d <> 0 THEN ae / d ELSE 0 END, 6) AS forecast_wape,
       round(CASE WHEN iv <> 0 THEN c / iv ELSE 0 END, 6) AS inventory_turnover,
       round(CASE WHEN tu <> 0 THEN df / tu ELSE 0 END, 6) AS defect_rate
FROM a
""")

# Reference SQL: monthly statement in taka at fixed rates.
SINGLE_CURRENCY_STATEMENT_SQL = feed_sql(f"""
WITH rates AS (SELECT * FROM (VALUES ('BDT', 1.0), ('USD', 117.5), ('EUR', 128.2)) AS t(code, rate)),
r AS (
  SELECT date_trunc('month', date) AS month, rate, revenue, cogs, NULL AS freight, 1 AS line
  FROM clean_feed LEFT JOIN rates ON upper({sql_trim("currency")}) = code
  UNION ALL
  SELECT date_trunc('month', ship_date), rate, NULL, NULL, freight_cost, 0
  FROM (SELECT DISTINCT * FROM shipments) LEFT JOIN rates ON upper({sql_trim("currency")}) = code)
SELECT CAST(month AS DATE) AS month, coalesce(sum(revenue * rate), 0) AS revenue, coalesce(sum(cogs * rate), 0) AS cogs,
  coalesce(sum(freight * rate), 0) AS freight,
  coalesce(sum(revenue * rate), 0) - coalesce(sum(cogs * rate), 0) - coalesce(sum(freight * rate), 0) AS margin,
  count(*) FILTER (rate IS NULL AND line = 1 AND coalesce(revenue, cogs) IS NOT NULL) AS unconverted_lines,
  count(*) FILTER (rate IS NULL AND line = 0 AND freight IS NOT NULL) AS unconverted_shipments
FROM r WHERE month IS NOT NULL GROUP BY month
""")
