"""Demand analytics and forecasts over the clean feed.

Conventions: sums skip nulls and are 0 over nothing; a month is the first day
of the calendar month of `date`; a null product or sku is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.sources.feed import feed_sql
from chainlens.functions.exprs import month_start, ratio_or_zero, sd0, sum0
from chainlens.functions.ordered import trailing_mean


def _extreme(name_col: str, total: str, valid, largest: bool):
    """The name with the largest (or smallest) total among valid groups; ties to the
    smallest name in code-point order, a null name last."""
    t = F.col(total)
    key = F.struct(-t if largest else t, F.col(name_col).isNull(), F.col(name_col))
    return F.min_by(F.col(name_col), F.when(valid, key))


def demand_kpis(feed: DataFrame) -> DataFrame:
    """Headline demand figures in one row.

    total_demand and avg_demand; the products with the largest and smallest
    demand total; month-over-horizon growth (last month against first);
    forecast accuracy as the mean of clip(1 - |demand - forecast| / demand, 0, 1).

    One pass: grouping sets (product), (month) and () are aggregated together,
    then a small final aggregate picks the figures.
    """
    d = F.col("demand")
    f = F.col("forecast")
    acc = F.when(d.isNotNull() & f.isNotNull() & (d != 0),
                 F.least(F.lit(1.0), F.greatest(F.lit(0.0), 1 - F.abs(d - f) / d)))
    g = (feed.withColumn("_month", month_start("date")).withColumn("_acc", acc)
         .groupingSets([["product"], ["_month"], []], "product", "_month")
         .agg(sum0("demand").alias("s"), F.count("demand").alias("n_d"), F.avg("demand").alias("avg_d"),
              F.sum("_acc").alias("acc_sum"), F.count("_acc").alias("acc_n"), F.grouping_id().alias("gid")))
    is_product = (F.col("gid") == 1) & (F.col("n_d") > 0)
    is_month = (F.col("gid") == 2) & F.col("_month").isNotNull()
    is_all = F.col("gid") == 3
    r = g.agg(
        F.max(F.when(is_all, F.col("s"))).alias("total_demand"),
        F.max(F.when(is_all, F.coalesce(F.col("avg_d"), F.lit(0.0)))).alias("avg_demand"),
        F.max(F.when(is_all, F.col("n_d"))).alias("_n"),
        _extreme("product", "s", is_product, True).alias("_hi"),
        _extreme("product", "s", is_product, False).alias("_lo"),
        F.count(F.when(is_month, 1)).alias("_months"),
        F.min_by(F.col("s"), F.when(is_month, F.col("_month"))).alias("_first"),
        F.max_by(F.col("s"), F.when(is_month, F.col("_month"))).alias("_last"),
        F.max(F.when(is_all, F.col("acc_sum"))).alias("_acc_sum"),
        F.max(F.when(is_all, F.col("acc_n"))).alias("_acc_n"),
    )
    has = F.col("_n") > 0
    return r.select(
        F.coalesce("total_demand", F.lit(0.0)).alias("total_demand"),
        F.coalesce("avg_demand", F.lit(0.0)).alias("avg_demand"),
        F.when(has, F.col("_hi")).otherwise(F.lit("N/A")).alias("highest_product"),
        F.when(has, F.col("_lo")).otherwise(F.lit("N/A")).alias("lowest_product"),
        F.when((F.col("_months") >= 2) & (F.col("_first") != 0),
               100 * (F.col("_last") - F.col("_first")) / F.col("_first")).otherwise(F.lit(0.0)).alias("growth_pct"),
        F.when(F.col("_acc_n") > 0, 100 * F.col("_acc_sum") / F.col("_acc_n")).otherwise(F.lit(0.0))
        .alias("forecast_accuracy_pct"),
    )


def _dated(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("date").isNotNull()).withColumn("period", month_start("date"))


def demand_volatility(feed: DataFrame) -> DataFrame:
    """Per month with rows: sample deviation of row-level demand (0 below two values)."""
    return _dated(feed).groupBy("period").agg(sd0("demand").alias("volatility"))


def actual_vs_forecast(feed: DataFrame) -> DataFrame:
    """Per month with rows: total demand and total forecast."""
    return _dated(feed).groupBy("period").agg(sum0("demand").alias("demand"), sum0("forecast").alias("forecast"))


def demand_moving_average(feed: DataFrame, window: int = 7) -> DataFrame:
    """Demand per distinct timestamp and the mean over it and up to window-1 earlier
    distinct timestamps (calendar gaps ignored)."""
    totals = feed.filter(F.col("date").isNotNull()).groupBy("date").agg(sum0("demand").alias("total"))
    return trailing_mean(totals, [F.col("date").asc()], "total", "moving_avg", window).select(
        "date", "total", "moving_avg")


def _error_aggs():
    d, f = F.col("demand"), F.col("forecast")
    e = f - d
    return [
        F.sum(d).alias("actual"), F.sum(f).alias("forecast"), F.sum(e).alias("error"),
        F.sum(F.abs(e)).alias("abs_error"),
        F.avg(F.when(d != 0, F.abs(e) / d)).alias("_mape"),
        F.count(F.lit(1)).alias("rows"),
    ]


def _error_figures(g: DataFrame, keys: list[str]) -> DataFrame:
    a = F.col("actual")
    return g.select(
        *keys,
        F.coalesce(a, F.lit(0.0)).alias("actual"),
        F.coalesce(F.col("forecast"), F.lit(0.0)).alias("forecast"),
        F.coalesce(F.col("error"), F.lit(0.0)).alias("error"),
        F.coalesce(F.col("abs_error"), F.lit(0.0)).alias("abs_error"),
        ratio_or_zero(100 * F.col("abs_error"), a).alias("wape_pct"),
        ratio_or_zero(100 * F.col("error"), a).alias("bias_pct"),
        F.coalesce(100 * F.col("_mape"), F.lit(0.0)).alias("mape_pct"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def _both(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("demand").isNotNull() & F.col("forecast").isNotNull())


def forecast_metrics(feed: DataFrame) -> DataFrame:
    """Overall forecast error: WAPE, bias and MAPE over rows with demand and forecast."""
    return _error_figures(_both(feed).agg(*_error_aggs()), [])


def forecast_metrics_by_product(feed: DataFrame) -> DataFrame:
    """Forecast error per product (a null product is its own group)."""
    return _error_figures(_both(feed).groupBy("product").agg(*_error_aggs()), ["product"])


def forecast_worst_products(feed: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the highest WAPE, ties by product with null last; rank 1 is worst."""
    top = forecast_metrics_by_product(feed).orderBy(F.col("wape_pct").desc(), F.col("product").asc_nulls_last()) \
        .limit(k)
    w = Window.orderBy(F.col("wape_pct").desc(), F.col("product").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *top.columns)


# ---------------------------------------------------------------- forecasts

METHOD_NAMES = {"moving_average": "Moving average", "seasonal_naive": "Seasonal naive",
                "exp_smoothing": "Exponential smoothing"}


def monthly_history(feed: DataFrame) -> DataFrame:
    """Per sku: its observed months in order and their demand totals (arrays).

    Rows with a date and demand only.  Partial aggregation collapses rows to
    (sku, month) before the shuffle, so an item's history is at most one
    value per calendar month however many rows it has.  Rows without a date or
    demand add nothing to a total and groups without a total are dropped after the
    aggregate: a filter before it would be merged into the code that parses the feed.
    """
    dated = F.when(F.col("date").isNotNull(), F.col("demand"))
    monthly = feed.groupBy("sku", month_start("date").alias("month")).agg(F.sum(dated).alias("total")) \
        .filter(F.col("total").isNotNull())
    return monthly.groupBy("sku").agg(F.sort_array(F.collect_list(F.struct("month", "total"))).alias("h")) \
        .select("sku", F.col("h.total").alias("values"), F.element_at(F.col("h.month"), -1).alias("last_month"))


def _mean_last(acc, window: int):
    k = F.least(F.lit(window), F.size(acc))
    return F.aggregate(F.slice(acc, -k, k), F.lit(0.0), lambda s, x: s + x) / k


def _continued(values: Column, method: str, periods: int, window: int, alpha: float) -> Column:
    """The next `periods` values of an array by a forecast method; see forecast()."""
    if method not in METHOD_NAMES:
        raise ValueError(f"unknown forecast method {method!r}; use one of {sorted(METHOD_NAMES)}")
    n = F.size(values)
    if method == "exp_smoothing":
        level = F.aggregate(F.slice(values, 2, F.greatest(n - 1, F.lit(0))), F.element_at(values, 1),
                            lambda lv, v: F.lit(alpha) * v + F.lit(1 - alpha) * lv)
        return F.array_repeat(level, periods)

    def following(acc: Column, _: Column) -> Column:
        mean = _mean_last(acc, window)
        if method == "seasonal_naive":
            mean = F.when(F.size(acc) >= 12, F.element_at(acc, -12)).otherwise(mean)
        return F.concat(acc, F.array(mean))

    return F.slice(F.aggregate(F.sequence(F.lit(1), F.lit(periods)), values, following), n + 1, periods)


def forecast(feed: DataFrame, method: str = "moving_average", periods: int = 6, window: int = 3,
             alpha: float = 0.3) -> DataFrame:
    """Recursive per-item forecast for `periods` months after each item's last month.

    moving_average: mean of the last min(window, length) values, each forecast
    appended to the history before the next.  seasonal_naive: the value 12
    positions back when the history (forecasts included) has 12 values, else the
    moving average.  exp_smoothing: the final level of simple exponential
    smoothing, flat over the horizon.  The recursion runs as a higher-order
    `aggregate` over each item's short array, inside the JVM.
    """
    fc = _continued(F.col("values"), method, periods, window, alpha)
    return (monthly_history(feed).select("sku", "last_month", F.posexplode(fc).alias("i", "forecast"))
            .select("sku", F.add_months("last_month", F.col("i") + 1).alias("period"),
                    F.col("forecast").cast("double").alias("forecast"),
                    F.lit(METHOD_NAMES[method]).alias("method")))


def compare_forecast_methods(feed: DataFrame, held_out: int = 6, window: int = 3, alpha: float = 0.3,
                             tie: float = 1e-6) -> DataFrame:
    """Per item and method, its error on the item's last held_out months, forecast from the months before.

    Items with no earlier month are left out.  The lowest absolute error is best; of errors less than tie apart, the
    method named first in METHOD_NAMES.
    """
    values = F.col("values")
    known = F.slice(values, 1, F.size(values) - held_out)
    items = monthly_history(feed).where(F.size(values) > held_out).select(
        "sku", F.slice(values, -held_out, held_out).alias("actual"),
        *[_continued(known, method, held_out, window, alpha).alias(method) for method in METHOD_NAMES])
    total = lambda c: F.aggregate(c, F.lit(0.0), lambda s, x: s + x)
    error = lambda method: total(F.zip_with(method, "actual", lambda f, a: F.abs(f - a)))
    items = items.select("sku", total(F.col("actual")).alias("actual"), F.array(*[
        F.struct(F.lit(name).alias("method"), total(F.col(method)).alias("forecast"), error(method).alias("abs_error"))
        for method, name in METHOD_NAMES.items()]).alias("results"))
    least = F.array_min("results.abs_error")
    best = F.filter("results", lambda r: r["abs_error"] < least + tie)[0]["method"]
    return items.select("sku", "actual", best.alias("best"), F.inline("results")).select(
        "sku", "method", "actual", "forecast", "abs_error",
        ratio_or_zero(100 * F.col("abs_error"), F.col("actual")).alias("wape_pct"), (F.col("method") == F.col("best")).alias("best"))


def forecast_moving_average(feed: DataFrame) -> DataFrame:
    return forecast(feed, "moving_average")


def forecast_seasonal_naive(feed: DataFrame) -> DataFrame:
    return forecast(feed, "seasonal_naive")


def forecast_exp_smoothing(feed: DataFrame) -> DataFrame:
    return forecast(feed, "exp_smoothing")


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests


# Reference SQL: headline demand figures.
DEMAND_KPIS_SQL = feed_sql("""
WITH p AS (SELECT product, sum(demand) AS s FROM clean_feed WHERE demand IS NOT NULL GROUP BY product),
m AS (SELECT date_trunc('month', date) AS mo, coalesce(sum(demand), 0) AS s FROM clean_feed
      WHERE date IS NOT NULL GROUP BY 1),
a AS (SELECT coalesce(sum(demand), 0) AS total_demand, coalesce(avg(demand), 0) AS avg_demand,
             count(demand) AS n,
             avg(CASE WHEN demand IS NOT NULL AND forecast IS NOT NULL AND demand <> 0
                 THEN least(1, greatest(0, 1 - abs(demand - forecast) / demand)) END) AS acc
      FROM clean_feed)
SELECT total_demand, avg_demand,
  CASE WHEN n > 0 THEN (SELECT product FROM p ORDER BY s DESC, product ASC NULLS LAST LIMIT 1) ELSE 'N/A' END
    AS highest_product,
  CASE WHEN n > 0 THEN (SELECT product FROM p ORDER BY s ASC, product ASC NULLS LAST LIMIT 1) ELSE 'N/A' END
    AS lowest_product,
  CASE WHEN (SELECT count(*) FROM m) >= 2 AND (SELECT s FROM m ORDER BY mo LIMIT 1) <> 0
    THEN 100 * ((SELECT s FROM m ORDER BY mo DESC LIMIT 1) - (SELECT s FROM m ORDER BY mo LIMIT 1))
         / (SELECT s FROM m ORDER BY mo LIMIT 1) ELSE 0 END AS growth_pct,
  coalesce(100 * acc, 0) AS forecast_accuracy_pct
FROM a
""")

# Reference SQL: monthly volatility of demand.
DEMAND_VOLATILITY_SQL = feed_sql("""
SELECT CAST(date_trunc('month', date) AS DATE) AS period, coalesce(stddev_samp(demand), 0) AS volatility
FROM clean_feed WHERE date IS NOT NULL GROUP BY 1
""")

# Reference SQL: monthly demand against forecast.
ACTUAL_VS_FORECAST_SQL = feed_sql("""
SELECT CAST(date_trunc('month', date) AS DATE) AS period, coalesce(sum(demand), 0) AS demand,
       coalesce(sum(forecast), 0) AS forecast
FROM clean_feed WHERE date IS NOT NULL GROUP BY 1
""")

# Reference SQL: seven-point moving average per distinct timestamp.
DEMAND_MOVING_AVERAGE_SQL = feed_sql("""
WITH t AS (SELECT date, coalesce(sum(demand), 0) AS total FROM clean_feed WHERE date IS NOT NULL GROUP BY date)
SELECT date, total, avg(total) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg FROM t
""")

_ERRORS = """
  coalesce(sum(demand), 0) AS actual, coalesce(sum(forecast), 0) AS forecast,
  coalesce(sum(forecast - demand), 0) AS error, coalesce(sum(abs(forecast - demand)), 0) AS abs_error,
  CASE WHEN sum(demand) <> 0 THEN 100 * sum(abs(forecast - demand)) / sum(demand) ELSE 0 END AS wape_pct,
  CASE WHEN sum(demand) <> 0 THEN 100 * sum(forecast - demand) / sum(demand) ELSE 0 END AS bias_pct,
  coalesce(100 * avg(CASE WHEN demand <> 0 THEN abs(forecast - demand) / demand END), 0) AS mape_pct,
  count(*) AS rows
"""

# Reference SQL: overall forecast error.
FORECAST_METRICS_SQL = feed_sql(
    f"SELECT {_ERRORS} FROM clean_feed WHERE demand IS NOT NULL AND forecast IS NOT NULL")

# Reference SQL: forecast error per product.
FORECAST_METRICS_BY_PRODUCT_SQL = feed_sql(
    f"SELECT product, {_ERRORS} FROM clean_feed WHERE demand IS NOT NULL AND forecast IS NOT NULL GROUP BY product")

# Reference SQL: the 20 products with the highest WAPE.
FORECAST_WORST_PRODUCTS_SQL = feed_sql(f"""
WITH m AS (SELECT product, {_ERRORS} FROM clean_feed WHERE demand IS NOT NULL AND forecast IS NOT NULL
           GROUP BY product)
SELECT CAST(row_number() OVER (ORDER BY wape_pct DESC, product ASC NULLS LAST) AS INTEGER) AS rank, *
FROM m ORDER BY wape_pct DESC, product ASC NULLS LAST LIMIT 20
""")
