"""Procurement analytics over purchase-order lines.

Extracts hold every version of a line; the current state of a line is its
version with the latest updated_at (exact copies once).  spend =
order_qty * actual_price; suppliers are supplier_id; a line is on time when
received by its due date (false when either is missing).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.exprs import month_start, on_time, one_row, ratio_or_null, ratio_or_zero, sum0, whole_days_between
from chainlens.functions.ordered import materialize, number_few
from chainlens.functions.parsing import trim_ws
from chainlens.functions.quantiles import grouped_quantiles

PO_KEY = ["po_id", "po_line"]
CLOSED_STATUSES = ["closed", "complete", "completed", "received"]


def current_po_lines(po_lines: DataFrame) -> DataFrame:
    """Per (po_id, po_line) the version with the latest updated_at.

    Order-independent: an older version never replaces a newer one, and
    applying an extract twice changes nothing.
    """
    w = Window.partitionBy(*PO_KEY).orderBy(F.col("updated_at").desc())
    return po_lines.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _spend() -> Column:
    return F.col("order_qty") * F.col("actual_price")


def _on_time() -> Column:
    return on_time("received_date", "due_date")


def supplier_on_time(po: DataFrame) -> DataFrame:
    """Per supplier: lines, on-time lines and on-time %."""
    g = po.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("lines"), F.count_if(_on_time()).alias("on_time_lines"))
    return g.select("supplier_id", "lines", "on_time_lines",
                    (100.0 * F.col("on_time_lines") / F.col("lines")).alias("on_time_pct"))


def procurement_kpis(po: DataFrame) -> DataFrame:
    """Spend, lead time, defect rate, on-time rate, best and worst supplier (by on-time %)."""
    g = po.withColumn("_spend", _spend()).withColumn("_ot", _on_time()) \
        .groupingSets([["supplier_id"], []], "supplier_id").agg(
            F.grouping_id().alias("gid"), sum0("_spend").alias("spend"), F.avg("_spend").alias("avg_spend"),
            F.avg("quoted_lead_days").alias("lead"), sum0("defect_qty").alias("defects"),
            sum0("received_qty").alias("received"), F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("_ot")).alias("ot"))
    is_sup = F.col("gid") == 0
    pct = 100.0 * F.col("ot") / F.col("lines")
    sid = F.col("supplier_id")
    r = g.agg(
        F.max(F.when(~is_sup, F.col("spend"))).alias("total_spend"),
        F.max(F.when(~is_sup, F.col("avg_spend"))).alias("avg_spend"),
        F.max(F.when(~is_sup, F.col("lead"))).alias("avg_lead_time"),
        F.max(F.when(~is_sup, F.col("defects"))).alias("_def"),
        F.max(F.when(~is_sup, F.col("received"))).alias("_rec"),
        F.max(F.when(~is_sup, F.col("ot") / F.col("lines"))).alias("_ot"),
        F.min_by(sid, F.when(is_sup, F.struct(-pct, sid.isNull(), sid))).alias("best_supplier"),
        F.min_by(sid, F.when(is_sup, F.struct(pct, sid.isNull(), sid))).alias("worst_supplier"))
    return r.select(
        F.coalesce("total_spend", F.lit(0.0)).alias("total_spend"),
        F.coalesce("avg_spend", F.lit(0.0)).alias("avg_spend"),
        F.coalesce("avg_lead_time", F.lit(0.0)).alias("avg_lead_time"),
        ratio_or_zero(100 * F.col("_def"), F.col("_rec")).alias("defect_pct"),
        F.coalesce(100 * F.col("_ot"), F.lit(0.0)).alias("on_time_pct"),
        "best_supplier", "worst_supplier")


def supplier_defect_rate(po: DataFrame) -> DataFrame:
    """Per supplier: defective and received units, defect % (NULL when nothing received)."""
    g = po.groupBy("supplier_id").agg(sum0("defect_qty").alias("defect_qty"), sum0("received_qty").alias("received_qty"))
    return g.withColumn("defect_pct", ratio_or_null(100 * F.col("defect_qty"), F.col("received_qty")))


def supplier_lead_cost(po: DataFrame) -> DataFrame:
    """Per supplier: mean quoted lead time and total spend."""
    return po.groupBy("supplier_id").agg(F.avg("quoted_lead_days").alias("avg_lead_time"),
                                         sum0(_spend()).alias("spend"))


def _average_rank(value: str) -> Column:
    """Ascending rank with ties sharing their average rank (1-based)."""
    w = Window.orderBy(F.col(value).asc())
    wt = Window.partitionBy(value)
    return F.rank().over(w) + (F.count(F.lit(1)).over(wt) - 1) / 2.0


def supplier_scorecard(po: DataFrame) -> DataFrame:
    """Score suppliers on on-time %, lead time and spend; best first.

    lead_score and cost_score = 100 - 100 * r / n, r the ascending average rank
    among n suppliers.  Supplier counts are small (one row per supplier), so
    the ranking windows run over the aggregated table only.
    """
    g = po.groupBy("supplier_id").agg(
        (100.0 * F.count_if(_on_time()) / F.count(F.lit(1))).alias("on_time_pct"),
        F.coalesce(F.avg("quoted_lead_days"), F.lit(0.0)).alias("avg_lead_time"), sum0(_spend()).alias("spend"))
    n = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    s = g.withColumn("_n", n).withColumn("lead_score", 100 - 100 * _average_rank("avg_lead_time") / F.col("_n")) \
        .withColumn("cost_score", 100 - 100 * _average_rank("spend") / F.col("_n"))
    return s.select("supplier_id", "on_time_pct", "avg_lead_time", "spend", "lead_score", "cost_score",
                    ((F.col("on_time_pct") + F.col("lead_score") + F.col("cost_score")) / 3).alias("score"))


def open_lines(po: DataFrame) -> DataFrame:
    """Lines whose lower-cased status is not closed, complete, completed or received."""
    return po.filter(~F.coalesce(F.lower(F.col("po_status")).isin(CLOSED_STATUSES), F.lit(False)))


AGING = ["Not due", "1-7", "8-30", "31-60", "60+"]


def po_aging(po: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Open lines aged in whole days past due (negative if not yet due) and bucketed."""
    age = whole_days_between("due_date", F.lit(as_of).cast("timestamp_ntz"))
    bucket = (F.when(F.col("age_days") <= 0, "Not due").when(F.col("age_days") <= 7, "1-7")
              .when(F.col("age_days") <= 30, "8-30").when(F.col("age_days") <= 60, "31-60").otherwise("60+"))
    return (open_lines(po).select("po_id", "po_line", "supplier_id", "sku", "due_date", age.alias("age_days"),
                                  _spend().alias("spend"))
            .select("po_id", "po_line", "supplier_id", "sku", "due_date", "age_days",
                    F.when(F.col("age_days").isNotNull(), bucket).alias("bucket"), "spend"))


def po_aging_buckets(aged: DataFrame) -> DataFrame:
    """Open lines and spend per aging bucket (all five), plus a Total row with open POs and late lines."""
    grid = aged.sparkSession.createDataFrame([(b, i) for i, b in enumerate(AGING)], "bucket string, _o int")
    g = aged.groupingSets([["bucket"], []], "bucket").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("lines"), sum0("spend").alias("spend"),
        F.count_distinct("po_id").alias("open_pos"), F.count_if(F.col("age_days") > 0).alias("late_lines"))
    g = materialize(g)  # buckets and total come from one pass
    per = grid.join(g.filter((F.col("gid") == 0) & F.col("bucket").isNotNull()), "bucket", "left").select(
        "bucket", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"), F.lit(None).cast("bigint").alias("open_pos"),
        F.lit(None).cast("bigint").alias("late_lines"))
    total = one_row(g.filter(F.col("gid") == 1).drop("bucket"), {"lines": 0, "spend": 0.0, "open_pos": 0, "late_lines": 0})
    total = total.select(
        F.lit("Total").alias("bucket"), F.col("lines").cast("bigint"), "spend", F.col("open_pos").cast("bigint"),
        F.col("late_lines").cast("bigint"))
    return per.unionByName(total)


def backlog_at_month_ends(po_lines: DataFrame) -> DataFrame:
    """Open lines, quantity and value per supplier as they stood at each month's end, from all versions of each line.

    A version stands at the month ends from its own month up to the month before the next version's; the latest one
    stands to the end.  Standing versions become counted starts and ends per supplier and month, and running sums
    over these few rows give every month, so no line is repeated for the months it stays open.
    """
    versions = po_lines.dropDuplicates(PO_KEY + ["updated_at"]).withColumn("start", month_start("updated_at"))
    later = F.lead("start").over(Window.partitionBy(*PO_KEY).orderBy("updated_at"))
    left = F.greatest(F.col("order_qty") - F.coalesce("received_qty", F.lit(0.0)), F.lit(0.0))
    last = po_lines.agg(month_start(F.max("updated_at")).alias("last"))
    standing = open_lines(versions.withColumn("stop", later)).where("stop is null or stop > start").select(
        "supplier_id", "start", "stop", left.alias("quantity"), (left * F.coalesce("actual_price", F.lit(0.0))).alias("value"),
        F.greatest("start", month_start("due_date")).alias("overdue"), F.col("due_date").isNotNull().alias("due"))
    event = lambda month, lines, late: F.struct(
        F.col(month).alias("month"), F.lit(lines).alias("open_lines"), (F.col("quantity") * lines).alias("open_qty"),
        (F.col("value") * lines).alias("open_value"), F.lit(late).alias("overdue_lines"))
    # A line is overdue from the month of its due date, if it still stands then.
    overdue = F.col("due") & (F.col("stop").isNull() | (F.col("overdue") < F.col("stop")))
    events = F.array(event("start", 1, 0), event("stop", -1, 0), F.when(overdue, event("overdue", 0, 1)),
                     F.when(overdue, event("stop", 0, -1)))
    figures = ["open_lines", "open_qty", "open_value", "overdue_lines"]
    changes = standing.select("supplier_id", F.inline(events)).where("month is not null") \
        .groupBy("supplier_id", "month").agg(*[F.sum(c).alias(c) for c in figures])
    so_far = Window.partitionBy("supplier_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.lead("month").over(Window.partitionBy("supplier_id").orderBy("month"))
    levels = changes.select("supplier_id", "month", following.alias("next"), *[F.sum(c).over(so_far).alias(c) for c in figures])
    until = F.coalesce(F.add_months("next", -1), "last")
    return levels.where("open_lines > 0").crossJoin(F.broadcast(last)).where(F.col("month") <= until).select(
        F.explode(F.sequence("month", until, F.expr("interval 1 month"))).alias("month"), "supplier_id", *figures)


#: How far beyond the quartiles, in interquartile ranges, an item's price is an outlier, and the least difference that counts.
OUTLIER_RANGES, LEAST_DIFFERENCE = 1.5, 1e-6


def checked_lines(po: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Current purchase-order lines with broken, the rules that each breaks as (rule_id, field).

    A null value breaks no rule but that of the missing currency.  Usual prices are exact quartiles per item.
    """
    usual = grouped_quantiles(po.where("actual_price is not null"), ["sku"], "actual_price", {"q1": 0.25, "q3": 0.75}) \
        .withColumnRenamed("sku", "_priced_sku")
    known = catalogue.select(F.col("sku").alias("_known_sku")).distinct()
    price, margin = F.col("actual_price"), OUTLIER_RANGES * (F.col("q3") - F.col("q1")) + LEAST_DIFFERENCE
    rules = [("NEGATIVE_QUANTITY", "order_qty", F.col("order_qty") < 0), ("ZERO_QUANTITY", "order_qty", F.col("order_qty") == 0),
             ("RECEIPT_BEFORE_ORDER", "received_date", F.col("received_date") < F.col("order_date")),
             ("INVALID_SKU", "sku", F.col("sku").isNotNull() & F.col("_known_sku").isNull()),
             ("MISSING_CURRENCY", "currency", F.coalesce(trim_ws(F.col("currency")), F.lit("")) == ""),
             ("UNIT_PRICE_OUTLIER", "actual_price", (price <= F.col("q1") - margin) | (price >= F.col("q3") + margin))]
    broken = F.array_compact(F.array(*[F.when(test, F.struct(F.lit(rule).alias("rule_id"), F.lit(field).alias("field")))
                                       for rule, field, test in rules]))
    return po.join(usual, po["sku"] == F.col("_priced_sku"), "left").join(known, po["sku"] == F.col("_known_sku"), "left") \
        .select(*[po[c] for c in po.columns], broken.alias("broken"))


def contract_compliance(po: DataFrame) -> DataFrame:
    """Per (supplier_id, sku) over lines with actual and contract price: quantity, PPV,
    off-contract spend and price compliance %."""
    price, target, q = F.col("actual_price"), F.col("contract_price"), F.col("order_qty")
    ppv = (price - target) * q
    g = po.filter(price.isNotNull() & target.isNotNull()).groupBy("supplier_id", "sku").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(q).alias("quantity"), F.sum(ppv).alias("ppv"),
        sum0(F.when(price > target, ppv)).alias("off_contract_spend"),
        F.count_if(price <= target).alias("_ok"))
    return g.select("supplier_id", "sku", "lines", "quantity", "ppv", "off_contract_spend",
                    (100.0 * F.col("_ok") / F.col("lines")).alias("compliance_pct"))


def contract_top_ppv(compliance: DataFrame, k: int = 20) -> DataFrame:
    """The k supplier-item pairs with the largest PPV; rank 1 is the largest."""
    order = [F.col("ppv").desc(), F.col("supplier_id").asc(), F.col("sku").asc()]
    top = compliance.orderBy(*order).limit(k)
    ranked = number_few(top, order)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "supplier_id", "sku", "quantity", "ppv",
                         "off_contract_spend", "compliance_pct")


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

_CURRENT = """
WITH po AS (SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY po_id, po_line ORDER BY updated_at DESC) AS _rn FROM po_lines)
  WHERE _rn = 1)
"""

# Reference SQL: current purchase-order lines.
PO_LINE_CURRENT_SQL = _CURRENT + "SELECT * FROM po"

# Reference SQL: supplier on-time share.
SUPPLIER_ON_TIME_SQL = _CURRENT + """
SELECT supplier_id, count(*) AS lines, count(*) FILTER (WHERE received_date <= due_date) AS on_time_lines,
       100.0 * count(*) FILTER (WHERE received_date <= due_date) / count(*) AS on_time_pct
FROM po GROUP BY supplier_id
"""

# Reference SQL: procurement headline figures.
PROCUREMENT_KPIS_SQL = _CURRENT + """,
s AS (SELECT supplier_id, 100.0 * count(*) FILTER (WHERE received_date <= due_date) / count(*) AS pct
      FROM po GROUP BY supplier_id)
SELECT coalesce(sum(order_qty * actual_price), 0) AS total_spend, coalesce(avg(order_qty * actual_price), 0) AS avg_spend,
       coalesce(avg(quoted_lead_days), 0) AS avg_lead_time,
       CASE WHEN coalesce(sum(received_qty), 0) <> 0 THEN 100 * coalesce(sum(defect_qty), 0) / sum(received_qty)
            ELSE 0 END AS defect_pct,
       coalesce(100.0 * count(*) FILTER (WHERE received_date <= due_date) / count(*), 0) AS on_time_pct,
       (SELECT supplier_id FROM s ORDER BY pct DESC, supplier_id ASC NULLS LAST LIMIT 1) AS best_supplier,
       (SELECT supplier_id FROM s ORDER BY pct ASC, supplier_id ASC NULLS LAST LIMIT 1) AS worst_supplier
FROM po
"""

# Reference SQL: supplier defect rate.
SUPPLIER_DEFECT_RATE_SQL = _CURRENT + """
SELECT supplier_id, coalesce(sum(defect_qty), 0) AS defect_qty, coalesce(sum(received_qty), 0) AS received_qty,
       CASE WHEN coalesce(sum(received_qty), 0) <> 0 THEN 100 * coalesce(sum(defect_qty), 0) / sum(received_qty) END
         AS defect_pct
FROM po GROUP BY supplier_id
"""

# Reference SQL: supplier lead time and spend.
SUPPLIER_LEAD_COST_SQL = _CURRENT + """
SELECT supplier_id, avg(quoted_lead_days) AS avg_lead_time, coalesce(sum(order_qty * actual_price), 0) AS spend
FROM po GROUP BY supplier_id
"""

# Reference SQL: supplier scorecard with average ranks.
SUPPLIER_SCORECARD_SQL = _CURRENT + """,
g AS (SELECT supplier_id, 100.0 * count(*) FILTER (WHERE received_date <= due_date) / count(*) AS on_time_pct,
             coalesce(avg(quoted_lead_days), 0) AS avg_lead_time, coalesce(sum(order_qty * actual_price), 0) AS spend
      FROM po GROUP BY supplier_id),
r AS (SELECT *, count(*) OVER () AS n,
             rank() OVER (ORDER BY avg_lead_time) + (count(*) OVER (PARTITION BY avg_lead_time) - 1) / 2.0 AS lr,
             rank() OVER (ORDER BY spend) + (count(*) OVER (PARTITION BY spend) - 1) / 2.0 AS cr FROM g)
SELECT supplier_id, on_time_pct, avg_lead_time, spend, 100 - 100 * lr / n AS lead_score, 100 - 100 * cr / n AS cost_score,
       (on_time_pct + 100 - 100 * lr / n + 100 - 100 * cr / n) / 3 AS score
FROM r
"""

_AGED = _CURRENT + """,
o AS (SELECT po_id, po_line, supplier_id, sku, due_date,
             CAST(floor((epoch_us(TIMESTAMP '2026-01-01') - epoch_us(due_date)) / 86400000000) AS BIGINT) AS age_days,
             order_qty * actual_price AS spend
      FROM po WHERE NOT coalesce(lower(po_status) IN ('closed', 'complete', 'completed', 'received'), false)),
a AS (SELECT *, CASE WHEN age_days IS NULL THEN NULL WHEN age_days <= 0 THEN 'Not due' WHEN age_days <= 7 THEN '1-7'
                     WHEN age_days <= 30 THEN '8-30' WHEN age_days <= 60 THEN '31-60' ELSE '60+' END AS bucket FROM o)
"""

# Reference SQL: open purchase-order aging.
PO_AGING_SQL = _AGED + "SELECT po_id, po_line, supplier_id, sku, due_date, age_days, bucket, spend FROM a"

# Reference SQL: open value per aging bucket, with a total row.
PO_AGING_BUCKETS_SQL = _AGED + """
SELECT k.bucket, count(a.po_id) AS lines, coalesce(sum(a.spend), 0) AS spend, CAST(NULL AS BIGINT) AS open_pos,
       CAST(NULL AS BIGINT) AS late_lines
FROM (VALUES ('Not due'), ('1-7'), ('8-30'), ('31-60'), ('60+')) k(bucket) LEFT JOIN a ON a.bucket = k.bucket
GROUP BY k.bucket
UNION ALL
SELECT 'Total', count(*), coalesce(sum(spend), 0), count(DISTINCT po_id), count(*) FILTER (WHERE age_days > 0) FROM a
"""

_CONTRACTS = _CURRENT + """,
c AS (SELECT supplier_id, sku, count(*) AS lines, sum(order_qty) AS quantity,
             sum((actual_price - contract_price) * order_qty) AS ppv,
             coalesce(sum((actual_price - contract_price) * order_qty) FILTER (WHERE actual_price > contract_price), 0)
               AS off_contract_spend,
             100.0 * count(*) FILTER (WHERE actual_price <= contract_price) / count(*) AS compliance_pct
      FROM po WHERE actual_price IS NOT NULL AND contract_price IS NOT NULL GROUP BY supplier_id, sku)
"""

# Reference SQL: contract compliance per supplier and item.
CONTRACT_COMPLIANCE_SQL = _CONTRACTS + "SELECT * FROM c"

# Reference SQL: the 20 largest purchase price variances.
CONTRACT_TOP_PPV_SQL = _CONTRACTS + """
SELECT CAST(row_number() OVER (ORDER BY ppv DESC, supplier_id, sku) AS INTEGER) AS rank, supplier_id, sku, quantity,
       ppv, off_contract_spend, compliance_pct FROM c ORDER BY rank LIMIT 20
"""

# Reference SQL: monthly procurement spend against logistics cost.
COST_SPLIT_TREND_SQL = _CURRENT + """,
x AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS period, order_qty * actual_price AS p, NULL AS l FROM po
      UNION ALL
      SELECT CAST(date_trunc('month', ship_date) AS DATE), NULL, freight_cost FROM (SELECT DISTINCT * FROM shipments))
SELECT period, coalesce(sum(p), 0) AS procurement_cost, coalesce(sum(l), 0) AS logistics_cost FROM x
WHERE period IS NOT NULL GROUP BY period
"""

# Reference SQL: the open backlog per supplier at the end of every month, each version looked up month by month.
PO_BACKLOG_MONTH_END_SQL = """
WITH v AS (SELECT DISTINCT * FROM po_lines),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(updated_at)), date_trunc('month', max(updated_at)),
                                              INTERVAL 1 MONTH)) AS DATE) AS month FROM v),
standing AS (
  SELECT month, v.*, row_number() OVER (PARTITION BY month, po_id, po_line ORDER BY updated_at DESC) AS rn
  FROM months JOIN v ON v.updated_at < month + INTERVAL 1 MONTH)
SELECT month, supplier_id, count(*) AS open_lines, sum(greatest(order_qty - coalesce(received_qty, 0), 0)) AS open_qty,
  sum(greatest(order_qty - coalesce(received_qty, 0), 0) * coalesce(actual_price, 0)) AS open_value,
  count(*) FILTER (due_date < month + INTERVAL 1 MONTH) AS overdue_lines
FROM standing
WHERE rn = 1 AND coalesce(lower(po_status), '') NOT IN ('closed', 'complete', 'completed', 'received')
GROUP BY month, supplier_id
"""

# Reference SQL: the rules that current purchase-order lines break.
PURCHASE_LINE_RULE_CHECK_SQL = """
WITH c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY po_id, po_line ORDER BY updated_at DESC) AS rn
                                       FROM po_lines) WHERE rn = 1),
q AS (SELECT sku, quantile_cont(actual_price, 0.25) AS q1, quantile_cont(actual_price, 0.75) AS q3 FROM c GROUP BY sku),
l AS (SELECT c.*, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM c LEFT JOIN q USING (sku))
SELECT po_id, po_line, 'NEGATIVE_QUANTITY' AS rule_id, 'order_qty' AS field FROM l WHERE order_qty < 0
UNION ALL SELECT po_id, po_line, 'ZERO_QUANTITY', 'order_qty' FROM l WHERE order_qty = 0
UNION ALL SELECT po_id, po_line, 'RECEIPT_BEFORE_ORDER', 'received_date' FROM l WHERE received_date < order_date
UNION ALL SELECT po_id, po_line, 'INVALID_SKU', 'sku' FROM l WHERE sku NOT IN (SELECT sku FROM sku_master)
UNION ALL SELECT po_id, po_line, 'MISSING_CURRENCY', 'currency' FROM l WHERE coalesce(trim(currency), '') = ''
UNION ALL SELECT po_id, po_line, 'UNIT_PRICE_OUTLIER', 'actual_price' FROM l WHERE actual_price <= low - 1e-6 OR actual_price >= high + 1e-6
"""
