"""Tables behind charts and exploration: grouped measures, series, rankings,
pivots, correlations, histograms, box statistics and the business calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.sources.feed import feed_sql
from chainlens.functions.exprs import month_start, week_start
from chainlens.functions.ordered import running_sums
from chainlens.functions.quantiles import grouped_quantiles, join_on_keys, value_counts

AGGREGATES = {"sum": F.sum, "mean": F.avg, "average": F.avg, "min": F.min, "max": F.max}


def grouped_measure(df: DataFrame, x: str, y: str, color: str | None = None, agg: str = "sum") -> DataFrame:
    """Aggregate y by x (and color): sum, mean, count, min or max; unknown names mean sum.

    Except for count, rows with a null y are dropped first.  Null keys are groups.
    """
    keys = [x] + ([color] if color else [])
    if agg == "count":
        return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("value"))
    fn = AGGREGATES.get(agg, F.sum)
    return df.filter(F.col(y).isNotNull()).groupBy(*keys).agg(fn(F.col(y)).cast("double").alias("value"))


def period_series(df: DataFrame, date: str, value: str, freq: str = "month") -> DataFrame:
    """Total of value per calendar month (or Monday-start week), rows with date and value only."""
    period = month_start(date) if freq == "month" else week_start(date)
    return (df.filter(F.col(date).isNotNull() & F.col(value).isNotNull())
            .groupBy(period.alias("period")).agg(F.sum(value).alias("total")))


def ranked_totals(df: DataFrame, category: str, value: str, limit: int | None = None) -> DataFrame:
    """Total of value per category (null kept), rank 1 for the largest, ties by category."""
    totals = df.filter(F.col(value).isNotNull()).groupBy(category).agg(F.sum(value).alias("total"))
    ranked = running_sums(totals, [F.col("total").desc(), F.col(category).asc_nulls_last()], {}, row_number="rank")
    ranked = ranked.select(category, "total", "rank")
    return ranked.filter(F.col("rank") <= limit) if limit else ranked


def top_category(df: DataFrame, category: str, value: str) -> DataFrame:
    """The categories with the highest and lowest total of value ('N/A' if none).

    Ties go to the smallest category in code-point order, null last.
    """
    totals = df.filter(F.col(value).isNotNull()).groupBy(category).agg(F.sum(value).alias("t"))
    c, t = F.col(category), F.col("t")
    r = totals.agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.struct(c.alias("k"), t.alias("t")), F.struct(-t, c.isNull(), c)).alias("_top"),
        F.min_by(F.struct(c.alias("k"), t.alias("t")), F.struct(t, c.isNull(), c)).alias("_bottom"),
    )
    has = F.col("_n") > 0
    return r.select(
        F.when(has, F.col("_top.k")).otherwise(F.lit("N/A")).alias(f"top_{category}"),
        F.when(has, F.col("_top.t")).alias("top_total"),
        F.when(has, F.col("_bottom.k")).otherwise(F.lit("N/A")).alias(f"bottom_{category}"),
        F.when(has, F.col("_bottom.t")).alias("bottom_total"),
    )


def pareto(df: DataFrame, category: str, value: str) -> DataFrame:
    """Totals per category in descending order with the running share of the grand total.

    Empty when the grand total is 0.  The running sum is computed block by
    block over a range partitioning, never in a single task.
    """
    totals = df.filter(F.col(value).isNotNull()).groupBy(category).agg(F.sum(value).alias("total"))
    order = [F.col("total").desc(), F.col(category).asc_nulls_last()]
    ran = running_sums(totals, order, {"_run": "total"}, row_number="rank", grand={"_grand": "_run"})
    return (ran.filter(F.col("_grand") != 0)
            .select(category, "total", "rank", (100 * F.col("_run") / F.col("_grand")).alias("cumulative_pct")))


def pivot_table(df: DataFrame, row: str, column: str, value: str, agg: str = "sum") -> DataFrame:
    """Cross-tabulation in long form: every (row, column) pair of values that occur
    among rows with all three present, empty pairs as 0.

    The values of each key are paired after aggregation, so the pairs are the
    result's own rows and no limit applies to the number of values.
    """
    fn = AGGREGATES.get(agg, F.sum)
    base = df.filter(F.col(row).isNotNull() & F.col(column).isNotNull() & F.col(value).isNotNull())
    cells = base.groupBy(row, column).agg(fn(value).cast("double").alias("value"))
    grid = cells.select(row).distinct().crossJoin(cells.select(column).distinct())
    return grid.join(cells, [row, column], "left").select(row, column, F.coalesce("value", F.lit(0.0)).alias("value"))


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, diagonal included.

    Over rows where both are present; NULL with fewer than two such rows or a
    constant column among them.  One aggregate pass computes the co-moments of
    every unordered pair; the matrix is then unfolded into rows.
    """
    cols = columns or [f.name for f in df.schema.fields if f.dataType.typeName() == "double"]
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            j = len(pairs)
            pairs.append((a, b))
            aggs += [
                F.regr_count(F.col(a), F.col(b)).alias(f"n{j}"),
                F.regr_sxy(F.col(a), F.col(b)).alias(f"sxy{j}"),
                F.regr_sxx(F.col(a), F.col(b)).alias(f"sxx{j}"),
                F.regr_syy(F.col(a), F.col(b)).alias(f"syy{j}"),
            ]
    moments = df.agg(*aggs)
    cells = []
    for j, (a, b) in enumerate(pairs):
        n = F.coalesce(F.col(f"n{j}"), F.lit(0)).cast("bigint")
        den = F.col(f"sxx{j}") * F.col(f"syy{j}")
        corr = F.when((n >= 2) & (F.col(f"sxx{j}") > 0) & (F.col(f"syy{j}") > 0),
                      F.col(f"sxy{j}") / F.sqrt(den))
        corr = F.when(corr.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), corr)))
        cells.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), corr.alias("corr"),
                              n.alias("pairs")))
        if a != b:
            cells.append(F.struct(F.lit(b).alias("column_a"), F.lit(a).alias("column_b"), corr.alias("corr"),
                                  n.alias("pairs")))
    return moments.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def histogram_bins(df: DataFrame, value: str, bins: int = 25) -> DataFrame:
    """Counts in equal-width bins between the least and greatest value, empty bins included.

    A value v is in bin b when lower_b <= v < upper_b, the last bin also taking
    the greatest value; with a single distinct value there is one bin.
    """
    v = df.select(F.col(value).alias("v")).filter(F.col("v").isNotNull())
    stats = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.lit(1).alias("_one"))
    w = (F.col("hi") - F.col("lo")) / bins

    def lower(b):
        return F.col("lo") + (b - 1) * w

    guess = F.least(F.greatest(F.floor((F.col("v") - F.col("lo")) / w) + 1, F.lit(1)), F.lit(bins)).cast("int")
    adj = (F.when((guess > 1) & (F.col("v") < lower(guess)), guess - 1)
           .when((guess < bins) & (F.col("v") >= lower(guess + 1)), guess + 1)
           .otherwise(guess))
    assigned = v.withColumn("_one", F.lit(1)).join(F.broadcast(stats), "_one").select(
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(adj).alias("bin"))
    counts = assigned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(
        "lo", "hi",
        F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1)))
                  .otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"))
    ww = (F.col("hi") - F.col("lo")) / bins
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"),
                    F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * ww)
                    .alias("lower"),
                    F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("bin") * ww)
                    .alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Per group: n, quartiles (linear interpolation), whiskers at the furthest values
    within 1.5 IQR of the quartiles, and the count of values outside the whiskers.

    Exact quantiles come from value counts and block-wise running counts, so a
    hot group is spread over many tasks.
    """
    vc = value_counts(df, [by], value)
    q = grouped_quantiles(df, [by], value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, counts=vc)
    fenced = join_on_keys(vc, q.select(by, "q1", "q3"), [by])
    iqr = F.col("q3") - F.col("q1")
    lo_f, hi_f = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    whiskers = fenced.groupBy(by).agg(
        F.min(F.when(F.col(value) >= lo_f, F.col(value))).alias("lower_whisker"),
        F.max(F.when(F.col(value) <= hi_f, F.col(value))).alias("upper_whisker"),
        F.sum(F.when((F.col(value) < lo_f) | (F.col(value) > hi_f), F.col("cnt")).otherwise(0))
        .cast("bigint").alias("outliers"),
    )
    return join_on_keys(q, whiskers, [by]).select(by, "n", "q1", "median", "q3", "lower_whisker",
                                                  "upper_whisker", "outliers")


def business_calendar(df: DataFrame, date: str = "date") -> DataFrame:
    """One row per day from the least to the greatest date: weekday (1 Monday .. 7 Sunday),
    weekend, fiscal period yyyy-MM and working day (no holidays)."""
    bounds = df.agg(F.min(F.to_date(date)).alias("a"), F.max(F.to_date(date)).alias("b")) \
        .filter(F.col("a").isNotNull())
    days = bounds.select(F.explode(F.sequence("a", "b")).alias("day"))
    wd = (F.weekday("day") + 1).cast("int")
    return days.select(
        "day", wd.alias("weekday"), (wd >= 6).alias("weekend"),
        F.date_format("day", "yyyy-MM").alias("fiscal_period"), (wd < 6).alias("working_day"))


def filter_options(df: DataFrame, roles: list[str], date: str = "date") -> DataFrame:
    """Distinct non-null values of each filter role with their code-point rank, plus date bounds."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("value"))
                                         for r in roles])).alias("o")).select("o.*")
    distinct = long.filter(F.col("value").isNotNull()).distinct()
    # Positions come from a block-wise global row number minus each role's start,
    # so one role with many values is not ranked in a single task.
    numbered = running_sums(distinct, [F.col("role").asc(), F.col("value").asc()], {}, row_number="_pos")
    starts = numbered.groupBy("role").agg(F.min("_pos").alias("_start"))
    ranked = numbered.join(F.broadcast(starts), "role").withColumn("position", F.col("_pos") - F.col("_start") + 1)
    bounds = df.agg(F.min(date).alias("lo"), F.max(date).alias("hi")).filter(F.col("lo").isNotNull())
    fmt = "yyyy-MM-dd HH:mm:ss"
    b = bounds.select(F.explode(F.array(
        F.struct(F.lit("date_min").alias("role"), F.date_format("lo", fmt).alias("value")),
        F.struct(F.lit("date_max").alias("role"), F.date_format("hi", fmt).alias("value")))).alias("o")) \
        .select("o.*", F.lit(1).alias("position"))
    return ranked.select("role", "value", F.col("position").cast("bigint")).unionByName(
        b.select("role", "value", F.col("position").cast("bigint")))


def scatter_points(df: DataFrame, keys: list[str], x: str, y: str, color: str | None = None) -> DataFrame:
    """The rows with a non-null y, as (keys, color, x, y) points."""
    cols = keys + ([color] if color and color not in keys else []) + [x, y]
    return df.filter(F.col(y).isNotNull()).select(*cols)


def approx_distinct(df: DataFrame, keys: list[str], value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per group (relative standard deviation rsd)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).cast("double").alias("estimate"))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests


# Reference SQL: revenue by region and carrier.
GROUPED_MEASURE_SQL = feed_sql("""
SELECT region, carrier, sum(revenue) AS value FROM clean_feed WHERE revenue IS NOT NULL GROUP BY region, carrier
""")

# Reference SQL: monthly demand total.
MONTHLY_SERIES_SQL = feed_sql("""
SELECT CAST(date_trunc('month', date) AS DATE) AS period, sum(demand) AS total FROM clean_feed
WHERE date IS NOT NULL AND demand IS NOT NULL GROUP BY 1
""")

# Reference SQL: weekly (Monday) demand total.
WEEKLY_SERIES_SQL = feed_sql("""
SELECT CAST(date_trunc('week', date) AS DATE) AS period, sum(demand) AS total FROM clean_feed
WHERE date IS NOT NULL AND demand IS NOT NULL GROUP BY 1
""")

# Reference SQL: suppliers ranked by total cost.
RANKED_TOTALS_SQL = feed_sql("""
WITH t AS (SELECT supplier, sum(cost) AS total FROM clean_feed WHERE cost IS NOT NULL GROUP BY supplier)
SELECT supplier, total, row_number() OVER (ORDER BY total DESC, supplier ASC NULLS LAST) AS rank FROM t
""")

# Reference SQL: costliest and cheapest product.
TOP_CATEGORY_SQL = feed_sql("""
WITH t AS (SELECT product, sum(cost) AS total FROM clean_feed WHERE cost IS NOT NULL GROUP BY product),
hi AS (SELECT product, total FROM t ORDER BY total DESC, product ASC NULLS LAST LIMIT 1),
lo AS (SELECT product, total FROM t ORDER BY total ASC, product ASC NULLS LAST LIMIT 1)
SELECT CASE WHEN (SELECT count(*) FROM t) > 0 THEN (SELECT product FROM hi) ELSE 'N/A' END AS top_product,
       (SELECT total FROM hi) AS top_total,
       CASE WHEN (SELECT count(*) FROM t) > 0 THEN (SELECT product FROM lo) ELSE 'N/A' END AS bottom_product,
       (SELECT total FROM lo) AS bottom_total
""")

# Reference SQL: Pareto table of inventory by sku.
INVENTORY_PARETO_SQL = feed_sql("""
WITH t AS (SELECT sku, sum(inventory) AS total FROM clean_feed WHERE inventory IS NOT NULL GROUP BY sku),
r AS (SELECT sku, total, row_number() OVER (ORDER BY total DESC, sku ASC NULLS LAST) AS rank,
             sum(total) OVER (ORDER BY total DESC, sku ASC NULLS LAST ROWS UNBOUNDED PRECEDING) AS run,
             sum(total) OVER () AS grand FROM t)
SELECT sku, total, rank, 100 * run / grand AS cumulative_pct FROM r WHERE grand <> 0
""")

# Reference SQL: revenue by warehouse and category, empty pairs as 0.
PIVOT_TABLE_SQL = feed_sql("""
WITH b AS (SELECT warehouse, category, revenue FROM clean_feed
           WHERE warehouse IS NOT NULL AND category IS NOT NULL AND revenue IS NOT NULL),
w AS (SELECT DISTINCT warehouse FROM b), c AS (SELECT DISTINCT category FROM b),
s AS (SELECT warehouse, category, sum(revenue) AS v FROM b GROUP BY 1, 2)
SELECT w.warehouse, c.category, coalesce(s.v, 0) AS value FROM w CROSS JOIN c
LEFT JOIN s ON s.warehouse = w.warehouse AND s.category = c.category
""")

# Reference SQL: histogram of freight over 25 bins.
HISTOGRAM_BINS_SQL = feed_sql("""
WITH v AS (SELECT shipment_cost AS v FROM clean_feed WHERE shipment_cost IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi FROM v HAVING count(*) > 0),
b AS (SELECT CAST(i AS INTEGER) AS bin, lo, hi, (hi - lo) / 25 AS w FROM s, range(1, 26) r(i) WHERE hi > lo
      UNION ALL SELECT 1, lo, hi, 0 FROM s WHERE hi = lo)
SELECT bin, CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * w END AS lower,
       CASE WHEN hi = lo THEN lo ELSE lo + bin * w END AS upper,
       (SELECT count(*) FROM v WHERE hi = lo OR (v >= lo + (bin - 1) * w AND (v < lo + bin * w OR (bin = 25 AND v = hi))))
         AS count
FROM b
""")

# Reference SQL: box statistics of lead time per carrier.
BOX_STATS_SQL = feed_sql("""
WITH v AS (SELECT carrier, lead_time AS v FROM clean_feed WHERE lead_time IS NOT NULL),
q AS (SELECT carrier, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY carrier)
SELECT q.carrier, n, q1, median, q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v ON q.carrier IS NOT DISTINCT FROM v.carrier
GROUP BY q.carrier, n, q1, median, q3
""")

# Reference SQL: day-by-day business calendar.
BUSINESS_CALENDAR_SQL = feed_sql("""
WITH b AS (SELECT CAST(min(date) AS DATE) AS a, CAST(max(date) AS DATE) AS z FROM clean_feed HAVING min(date) IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT day, CAST(isodow(day) AS INTEGER) AS weekday, isodow(day) >= 6 AS weekend,
       strftime(day, '%Y-%m') AS fiscal_period, isodow(day) < 6 AS working_day FROM d
""")

# Reference SQL: scatter points of inventory against demand.
SLOW_MOVING_POINTS_SQL = feed_sql("""
SELECT source_file, sheet, line_no, sku, inventory, demand FROM clean_feed WHERE demand IS NOT NULL
""")

# Reference SQL: filter values and date bounds.
FILTER_OPTIONS_SQL = feed_sql("""
WITH l AS (
  SELECT DISTINCT role, value FROM (
    SELECT unnest(['product','sku','category','supplier','customer','region','warehouse','carrier','route',
                   'currency','uom','order_status']) AS role,
           unnest([product, sku, category, supplier, customer, region, warehouse, carrier, route, currency, uom,
                   order_status]) AS value FROM clean_feed) WHERE value IS NOT NULL)
SELECT role, value, row_number() OVER (PARTITION BY role ORDER BY value COLLATE "C") AS position FROM l
UNION ALL SELECT 'date_min', strftime(min(date), '%Y-%m-%d %H:%M:%S'), 1 FROM clean_feed HAVING min(date) IS NOT NULL
UNION ALL SELECT 'date_max', strftime(max(date), '%Y-%m-%d %H:%M:%S'), 1 FROM clean_feed HAVING min(date) IS NOT NULL
""")
