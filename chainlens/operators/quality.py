"""Data quality: profiles, summaries, parsing dictionaries, type inference,
validation rules, quarantine and key relationships.

Rules that check raw text (validation, quarantine, coverage) read the current
landed lines and apply the clean feed's parsing rules themselves, so bad tokens
are reported instead of silently becoming null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.ordered import materialize
from chainlens.functions.parsing import null_text, parse_date, parse_number, trim_ws, value_kind
from chainlens.functions.quantiles import grouped_quantiles
from chainlens.functions.sqltext import sql_trim
from chainlens.sources.feed import (
    FEED_FIELDS,
    LANDING_COLUMNS,
    LINE_KEY,
    RAW_DATE_COLUMNS,
    RAW_NUMBER_COLUMNS,
    current_lines,
    feed_sql,
    parse_columns,
)
from chainlens.sources.tables import FEED_TEXT_COLUMNS

_TYPE_NAMES = {"long": "bigint", "integer": "int", "timestamp_ntz": "timestamp", "string": "string",
               "double": "double", "boolean": "boolean", "timestamp": "timestamp"}


def column_profile(landed: DataFrame, order_by: list[str]) -> DataFrame:
    """Per column: stored type, missing count and %, distinct non-null values and the first
    non-null value in order_by order (as text, first 80 characters).

    Missing values and examples come from one aggregate row; only the distinct values
    themselves are shuffled, with the number of their column.
    """
    cols = landed.columns
    order = F.struct(*[F.col(c) for c in order_by])

    def text(c: str) -> Column:
        stamp = landed.schema[c].dataType.typeName().startswith("timestamp")
        return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss") if stamp else F.col(c).cast("string")

    found = _counts_by_column(landed, {c: {
        "rows": F.count(F.lit(1)), "missing": F.count_if(F.col(c).isNull()),
        "_ex": F.min_by(F.substring(text(c), 1, 80), F.when(F.col(c).isNotNull(), order))} for c in cols})
    values = landed.select(F.posexplode(F.array(*[text(c) for c in cols])).alias("_i", "value")) \
        .filter(F.col("value").isNotNull()).distinct().groupBy("_i").agg(F.count(F.lit(1)).alias("distinct_values"))
    types = landed.sparkSession.createDataFrame(
        [(c, _TYPE_NAMES.get(landed.schema[c].dataType.typeName(), landed.schema[c].dataType.simpleString()), i)
         for i, c in enumerate(cols)], "column string, data_type string, _i int")
    j = types.join(found, types["column"] == found["column_name"]).drop("column_name").join(values, "_i", "left")
    pct = F.round(F.try_divide(100.0 * F.col("missing"), F.col("rows")), 2)
    return j.select(F.col("column").alias("column_name"), "data_type",
                    F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
                    F.coalesce(pct, F.lit(0.0)).alias("missing_pct"),
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                    F.col("_ex").alias("example"))


def quality_summary(feed: DataFrame, business: list[str]) -> DataFrame:
    """Per business column: kind, missing count, date range; plus one table row with total
    missing cells, rows, columns and duplicate rows (rows minus distinct rows, nulls equal).

    The feed is read once: equal rows are counted, and everything else is taken from those counts.
    """
    kinds = {c: feed.schema[c].dataType.typeName() for c in business}
    kind_of = {c: ("date" if k.startswith("timestamp") else "numeric" if k == "double" else "text")
               for c, k in kinds.items()}
    distinct = feed.groupBy(*business).agg(F.count(F.lit(1)).alias("_copies"))
    copies = lambda where: F.coalesce(F.sum(F.when(where, F.col("_copies"))), F.lit(0))
    aggs = [copies(F.col(c).isNull()).alias(f"m_{c}") for c in business]
    aggs += [F.min(c).alias(f"lo_{c}") for c in business if kind_of[c] == "date"]
    aggs += [F.max(c).alias(f"hi_{c}") for c in business if kind_of[c] == "date"]
    j = distinct.agg(*aggs, copies(F.lit(True)).alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    nts = F.lit(None).cast("timestamp_ntz")
    nb = F.lit(None).cast("bigint")
    rows = []
    for c in business:
        isdate = kind_of[c] == "date"
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(kind_of[c]).alias("kind"),
                             F.col(f"m_{c}").cast("bigint").alias("missing"),
                             (F.col(f"lo_{c}") if isdate else nts).alias("min_date"),
                             (F.col(f"hi_{c}") if isdate else nts).alias("max_date"),
                             nb.alias("rows"), nb.alias("columns"), nb.alias("duplicate_rows")))
    total_missing = reduce(lambda x, y: x + y, [F.col(f"m_{c}") for c in business])
    rows.append(F.struct(F.lit(None).cast("string").alias("column_name"), F.lit("table").alias("kind"),
                         total_missing.cast("bigint").alias("missing"), nts.alias("min_date"), nts.alias("max_date"),
                         F.col("_rows").cast("bigint").alias("rows"), F.lit(len(business)).cast("bigint").alias("columns"),
                         (F.col("_rows") - F.col("_distinct")).cast("bigint").alias("duplicate_rows")))
    return j.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per numeric column: count, mean, sd (NULL below 2 values), min, exact quartiles, max.

    Columns are unpivoted to (column, v); quartiles use value counts so no
    column is sorted in one task.
    """
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v"))
                                         for c in columns])).alias("x")).select("x.*")
    basic = long.groupBy("column").agg(F.count("v").alias("count"), F.avg("v").alias("mean"),
                                       F.stddev_samp("v").alias("sd"), F.min("v").alias("min"), F.max("v").alias("max"))
    q = grouped_quantiles(long, ["column"], "v", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("n")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    j = names.join(basic, "column", "left").join(q, "column", "left")
    return j.select(F.col("column").alias("column_name"), F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    "mean", "sd", "min", "q25", "q50", "q75", "max")


def categorical_summary(df: DataFrame, columns: list[str], max_columns: int = 20) -> DataFrame:
    """For the first max_columns text columns: distinct values, mode (smallest on a tie, '' if
    none) and its count."""
    cols = columns[:max_columns]
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("v"))
                                         for c in cols])).alias("x")).select("x.*").filter(F.col("v").isNotNull())
    counts = long.groupBy("column", "v").agg(F.count(F.lit(1)).alias("n"))
    g = counts.groupBy("column").agg(F.count(F.lit(1)).alias("distinct_values"),
                                     F.min_by(F.struct("v", "n"), F.struct(-F.col("n"), F.col("v"))).alias("_m"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(g, "column", "left").select(
        F.col("column").alias("column_name"), F.coalesce("distinct_values", F.lit(0)).cast("bigint")
        .alias("distinct_values"), F.coalesce(F.col("_m.v"), F.lit("")).alias("mode"),
        F.coalesce(F.col("_m.n"), F.lit(0)).cast("bigint").alias("mode_count"))


def _counts_by_column(df: DataFrame, counts: dict[str, dict[str, Column]]) -> DataFrame:
    """(column_name, one column per count) from an aggregate per column and count, all taken in one pass over df."""
    row = df.agg(*[agg.alias(f"_{name}_{i}") for i, aggs in enumerate(counts.values()) for name, agg in aggs.items()])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(column).alias("column_name"), *[F.col(f"_{name}_{i}").alias(name) for name in aggs])
        for i, (column, aggs) in enumerate(counts.items())])))


def mapping_coverage(current: DataFrame) -> DataFrame:
    """Per raw column: its role (clean name), confidence (High when one name contains the
    other), values present after the null-token rule and values that parse for the role.

    Every line is parsed once as for the clean feed, and one aggregate row counts all columns.
    """
    typed = parse_columns(current, FEED_FIELDS, [], presence=True)
    g = _counts_by_column(typed, {raw: {"non_null": F.count_if(f"_has_{clean}"), "usable": F.count(clean)}
                                  for raw, clean, _ in FEED_FIELDS})
    roles = current.sparkSession.createDataFrame(
        [(raw, clean, "High" if (raw in clean or clean in raw) else "Medium", i)
         for i, (raw, clean, _) in enumerate(FEED_FIELDS)], "column_name string, role string, confidence string, _i int")
    return roles.join(g, "column_name").orderBy("_i").select("column_name", "role", "confidence", "non_null", "usable")


def _distinct_raw(landed: DataFrame, cols: list[str]) -> DataFrame:
    long = landed.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("raw_text"))
    return long.filter(F.col("raw_text").isNotNull()).distinct()


def parse_numeric_text(landed: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Every distinct raw numeric token and its parsed value; valid when it parses."""
    d = _distinct_raw(landed, cols or RAW_NUMBER_COLUMNS).withColumn("value", parse_number(F.col("raw_text")))
    return d.withColumn("valid", F.col("value").isNotNull())


def parse_date_text(landed: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Every distinct raw date text and its parsed timestamp; valid when it parses."""
    d = _distinct_raw(landed, cols or RAW_DATE_COLUMNS).withColumn("value", parse_date(F.col("raw_text")))
    return d.withColumn("valid", F.col("value").isNotNull())


# Name hints for type inference.
DATE_NAME_HINTS = ["date", "day", "month", "year", "received", "ordered", "promised"]
NUMERIC_NAME_HINTS = ["qty", "quantity", "demand", "sales", "revenue", "cost", "price", "inventory", "stock", "lead",
                      "time", "defect", "unit", "capacity", "downtime", "orders", "shipment", "space", "picks", "cogs",
                      "margin", "forecast", "fulfilled"]
ID_TOKENS = ["id", "sku", "code"]


def infer_column_types(landed: DataFrame, skip: list[str] | None = None) -> DataFrame:
    """Decide per text column whether it holds dates, numbers or text, from its name and
    the share of values that parse.

    Columns are unpivoted to (column number, value) so each parsing rule appears once
    in the plan; the counts are one keyed aggregate with map-side combine.
    """
    skip = skip or []
    cols = [f.name for f in landed.schema.fields if f.dataType.typeName() == "string" and f.name not in skip]
    long = landed.select(F.posexplode(F.array(*cols)).alias("_i", "v")).filter(F.col("v").isNotNull())
    g = long.select("_i", value_kind(F.col("v")).alias("holds")).groupBy("_i").agg(
        F.count(F.lit(1)).alias("nn"), F.count_if(F.col("holds") == "date").alias("dp"),
        F.count_if(F.col("holds") == "number").alias("np"))
    rules = landed.sparkSession.createDataFrame(
        [(c, any(h in c for h in DATE_NAME_HINTS), any(h in c for h in NUMERIC_NAME_HINTS),
          any(t in ID_TOKENS for t in c.split("_")), i) for i, c in enumerate(cols)],
        "column_name string, date_name boolean, num_name boolean, id_like boolean, _i int")
    j = rules.join(g, "_i", "left").orderBy("_i")
    nn, dp, np_ = (F.coalesce(F.col(c), F.lit(0)) for c in ("nn", "dp", "np"))
    is_date = (F.col("date_name") | (dp >= 0.7 * nn)) & (dp >= F.greatest(F.lit(1), F.floor(0.5 * nn)))
    is_num = ~F.col("id_like") & ((np_ >= 0.75 * nn) | (F.col("num_name") & (np_ >= 0.5 * nn)))
    kind = F.when(is_date, "date").when(is_num, "numeric").otherwise("text")
    return j.select("column_name", kind.alias("kind"), nn.cast("bigint").alias("non_null"),
                    dp.cast("bigint").alias("date_parsed"), np_.cast("bigint").alias("number_parsed"))


# Raw columns checked by validation and quarantine, with the labels used in reports.
CHECKED_NUMBERS = [("demand_units", "Demand"), ("sales", "Sales"), ("on_hand", "Inventory"),
                   ("total_cost", "Cost"), ("freight_cost", "Shipment Cost")]
CHECKED_DATES = [("txn_date", "Date"), ("order_date", "Order Date"), ("delivery_date", "Delivery Date"),
                 ("received_date", "Received Date")]
QUARANTINE_COLUMNS = ["source_file", "sheet", "line_no", "loaded_at", "txn_date", "order_id", "sku_code",
                      "demand_units", "sales", "on_hand", "total_cost", "freight_cost", "order_date",
                      "delivery_date", "received_date"]


def _present(raw: str) -> Column:
    return null_text(F.col(raw)).isNotNull()


def quarantine_reasons(current: DataFrame) -> DataFrame:
    """Current lines with a quarantine_reason: failing labels joined by '; ' (NULL if none).

    A number fails when present and unparseable or negative; a date when present
    and unparseable.  Null and null-token values pass.  The checked columns are
    parsed once, with the clean feed's two-step projection, beside the raw text.
    """
    specs = [(raw, f"_q_{raw}", "number") for raw, _ in CHECKED_NUMBERS] + \
            [(raw, f"_q_{raw}", "date") for raw, _ in CHECKED_DATES]
    typed = parse_columns(current, specs, current.columns, presence=True)
    fails = []
    # Each parsed value appears once, so a filter pushed through these projections
    # does not repeat the parsing code.
    for raw, label in CHECKED_NUMBERS:
        ok = F.coalesce(F.col(f"_q_{raw}") >= 0, F.lit(False))
        fails.append(F.when(F.col(f"_has__q_{raw}") & ~ok, F.lit(label)))
    for raw, label in CHECKED_DATES:
        fails.append(F.when(F.col(f"_has__q_{raw}") & F.col(f"_q_{raw}").isNull(), F.lit(label)))
    reason = F.concat_ws("; ", *fails)
    return typed.select(*current.columns, F.when(reason != "", reason).alias("quarantine_reason"))


def judged_lines(landed: DataFrame) -> DataFrame:
    """The current lines with their quarantine_reason.

    Reasons are found on every landed line before the latest load of each line
    is picked, so a filter on them stays above that window and is not folded
    into the parsing (which would repeat its code).
    """
    return current_lines(quarantine_reasons(landed))


def quarantined(judged: DataFrame) -> DataFrame:
    """The failing ones of the judged lines, with reasons and raw values."""
    return judged.filter(F.col("quarantine_reason").isNotNull()).select("quarantine_reason", *QUARANTINE_COLUMNS)


def quarantine_split(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing lines, quarantined lines with reasons and raw values) of the current lines;
    together they are the current lines.

    The lines are judged and written once, and both parts are read from there.
    """
    judged = materialize(judged_lines(landed))
    return judged.filter(F.col("quarantine_reason").isNull()).drop("quarantine_reason"), quarantined(judged)


def validation_report(current: DataFrame) -> DataFrame:
    """Rule violations of the current lines as (severity, issue, rows), issues with rows > 0.

    The checked columns are parsed once (two-step projection); one aggregate
    pass counts every row rule; the per-sku product rule is a second, keyed
    aggregate.
    """
    specs = [(raw, f"_v_{raw}", "number") for raw, _ in CHECKED_NUMBERS] + [
        ("lead_time_days", "_lead", "number"), ("order_date", "_order", "date"), ("delivery_date", "_delivery", "date"),
        ("received_date", "_received", "date"), ("promised_date", "_promised", "date"),
        ("currency", "_currency", "text"), ("uom", "_uom", "text"), ("sku_code", "_sku", "text"),
        ("product_name", "_product", "text")]
    typed = parse_columns(current, specs, ["order_id"], presence=True)
    order, delivery = F.col("_order"), F.col("_delivery")
    received, promised, lead = F.col("_received"), F.col("_promised"), F.col("_lead")
    checks: list[tuple[str, str, Column]] = []
    for raw, label in CHECKED_NUMBERS:
        v = F.col(f"_v_{raw}")
        checks.append(("High", f"Invalid numeric token in {label}", F.col(f"_has__v_{raw}") & v.isNull()))
        checks.append(("High", f"Negative {label}", v < 0))
    checks += [
        ("High", "Receipt before order date", received < order),
        ("High", "Ship/delivery before order date", delivery < order),
        ("Medium", "Late delivery", delivery > promised),
        ("High", "Impossible lead time", (lead < 0) | (lead > 365)),
        ("Medium", "Actual before planned date", delivery < promised),
        ("Medium", "Missing currency on cost rows", F.col("_currency").isNull()),
    ]
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)]
    aggs += [F.count(F.lit(1)).alias("_rows"), F.count_distinct(F.col("order_id")).alias("_ids"),
             F.max(F.col("order_id").isNull().cast("int")).alias("_null_id"),
             F.count_distinct("_currency").alias("_cur"), F.count_distinct("_uom").alias("_uom")]
    a = typed.agg(*aggs)
    multi = typed.select(F.col("_sku").alias("sku"), F.col("_product").alias("product")) \
        .filter(F.col("sku").isNotNull()).groupBy("sku").agg(F.count_distinct("product").alias("p")).agg(
            F.count_if(F.col("p") > 1).alias("_multi"), F.lit(1).alias("_one"))
    j = a.withColumn("_one", F.lit(1)).join(multi, "_one")
    rows = [F.struct(F.lit("High").alias("severity"), F.lit("Duplicate business key").alias("issue"),
                     (F.col("_rows") - F.col("_ids") - F.coalesce(F.col("_null_id"), F.lit(0))).cast("bigint")
                     .alias("rows"))]
    rows += [F.struct(F.lit(sev).alias("severity"), F.lit(issue).alias("issue"), F.col(f"c{i}").cast("bigint")
                      .alias("rows")) for i, (sev, issue, _) in enumerate(checks)]
    rows += [F.struct(F.lit("Medium").alias("severity"), F.lit("Mixed currency").alias("issue"),
                      (F.col("_cur") > 1).cast("bigint").alias("rows")),
             F.struct(F.lit("Medium").alias("severity"), F.lit("Mixed UOM").alias("issue"),
                      (F.col("_uom") > 1).cast("bigint").alias("rows")),
             F.struct(F.lit("Medium").alias("severity"), F.lit("SKU mapped to multiple product names").alias("issue"),
                      F.col("_multi").cast("bigint").alias("rows"))]
    return j.select(F.explode(F.array(*rows)).alias("r")).select("r.*").filter(F.col("rows") > 0)


def relationship_health(sources: list[tuple[str, str, DataFrame]], references: dict[str, DataFrame]) -> DataFrame:
    """Per source column: distinct non-null keys, how many exist in the key table, and orphans.

    sources: (key_name, 'table.column', one-column DataFrame of values);
    references: key_name -> one-column DataFrame of reference values.  All
    sources and references are unioned into two long tables and matched with
    one equi-join on (key_name, value).
    """
    src = reduce(DataFrame.unionByName, [
        df.select(F.lit(k).alias("key_name"), F.lit(s).alias("source"), F.col(df.columns[0]).alias("value"))
        for k, s, df in sources]).filter(F.col("value").isNotNull()).distinct()
    ref = reduce(DataFrame.unionByName, [
        df.select(F.lit(k).alias("key_name"), F.col(df.columns[0]).alias("value"), F.lit(True).alias("_hit"))
        for k, df in references.items()]).filter(F.col("value").isNotNull()).distinct()
    j = src.join(ref, ["key_name", "value"], "left")
    g = j.groupBy("key_name", "source").agg(F.count(F.lit(1)).alias("distinct_keys"),
                                            F.count("_hit").alias("matched_keys"))
    listed = src.sparkSession.createDataFrame([(k, s) for k, s, _ in sources], "key_name string, source string")
    return listed.join(g, ["key_name", "source"], "left").select(
        "key_name", "source", F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
        F.coalesce("matched_keys", F.lit(0)).cast("bigint").alias("matched_keys"),
        (F.coalesce("distinct_keys", F.lit(0)) - F.coalesce("matched_keys", F.lit(0))).cast("bigint")
        .alias("orphan_keys"))


def correction_log(landed: DataFrame) -> DataFrame:
    """Every value that a later landing of a line changed: the line, when, the column, and both raw texts.

    Each landing is compared with the one before it, so exact copies add nothing.
    """
    values = [c for c in landed.columns if c not in LANDING_COLUMNS]
    w = Window.partitionBy(*LINE_KEY).orderBy("loaded_at")
    changes = [F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.struct(
        F.lit(c).alias("column_name"), F.col("before")[c].alias("old_value"), F.col(c).alias("new_value"))) for c in values]
    return landed.withColumn("before", F.lag(F.struct(*values)).over(w)).where("before is not null") \
        .select(*LANDING_COLUMNS, F.inline(F.array_compact(F.array(*changes))))


def resolve_skus(feed: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every feed line with its catalogue sku, found by code or else by a product name that only one sku has.

    Codes and names compare trimmed and regardless of case.  name_conflict marks lines whose code belongs to another
    product than the one they name.  The lookup by name runs only for lines without a known code; the others get keys
    that match nothing but differ, so they do not meet in one task.
    """
    plain = lambda c: F.lower(trim_ws(F.col(c)))
    codes = catalogue.groupBy(plain("sku").alias("code")).agg(
        F.min("sku").alias("by_code"), F.min_by(plain("product_name"), "sku").alias("known_name"))
    names = catalogue.where("product_name is not null").groupBy(plain("product_name").alias("name")) \
        .agg(F.min("sku").alias("by_name"), F.max("sku").alias("_last")).where("by_name = _last").drop("_last")
    lines = feed.select(*LINE_KEY, "sku", "product", plain("sku").alias("code"), plain("product").alias("own_name")) \
        .join(codes, "code", "left")
    unmatched = F.when(F.col("by_code").isNull(), F.col("own_name"))
    lines = lines.withColumn("name", F.coalesce(unmatched, F.concat(F.lit("\0"), F.col("line_no").cast("string")))) \
        .join(names, "name", "left")
    return lines.select(
        *LINE_KEY, "sku", "product", F.coalesce("by_code", "by_name").alias("catalogue_sku"),
        F.when(F.col("by_code").isNotNull(), "code").when(F.col("by_name").isNotNull(), "name").otherwise("none").alias("method"),
        F.coalesce(F.col("own_name") != F.col("known_name"), F.lit(False)).alias("name_conflict"))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests


def _reference_sql() -> dict[str, str]:
    from chainlens.functions.sqltext import sql_date, sql_null_text, sql_number
    from chainlens.sources.feed import BUSINESS_COLUMNS, NUMBER_COLUMNS

    def num(c):
        return sql_number(sql_null_text(c))

    def date(c):
        return sql_date(sql_null_text(c))

    def present(c):
        return f"{sql_null_text(c)} IS NOT NULL"

    fails = [f"CASE WHEN {present(c)} AND ({num(c)} IS NULL OR {num(c)} < 0) THEN '{label}' END"
             for c, label in CHECKED_NUMBERS]
    fails += [f"CASE WHEN {present(c)} AND {date(c)} IS NULL THEN '{label}' END" for c, label in CHECKED_DATES]
    reason = f"concat_ws('; ', {', '.join(fails)})"
    quarantine = feed_sql(f"""
SELECT * FROM (SELECT nullif({reason}, '') AS quarantine_reason, {", ".join(QUARANTINE_COLUMNS)} FROM current_lines)
WHERE quarantine_reason IS NOT NULL
""")
    checks = []
    for c, label in CHECKED_NUMBERS:
        checks.append(("High", f"Invalid numeric token in {label}", f"{present(c)} AND {num(c)} IS NULL"))
        checks.append(("High", f"Negative {label}", f"{num(c)} < 0"))
    o, d, r, p = date("order_date"), date("delivery_date"), date("received_date"), date("promised_date")
    lead = num("lead_time_days")
    checks += [("High", "Receipt before order date", f"{r} < {o}"), ("High", "Ship/delivery before order date", f"{d} < {o}"),
               ("Medium", "Late delivery", f"{d} > {p}"), ("High", "Impossible lead time", f"{lead} < 0 OR {lead} > 365"),
               ("Medium", "Actual before planned date", f"{d} < {p}"),
               ("Medium", "Missing currency on cost rows", f"{sql_null_text('currency')} IS NULL")]
    parts = ["SELECT 'High' AS severity, 'Duplicate business key' AS issue, "
             "count(*) - count(DISTINCT order_id) - max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS rows "
             "FROM current_lines"]
    parts += [f"SELECT '{s}', '{i}', count(*) FILTER (WHERE coalesce({cond}, false)) FROM current_lines"
              for s, i, cond in checks]
    parts += [f"SELECT 'Medium', 'Mixed currency', CAST(count(DISTINCT {sql_null_text('currency')}) > 1 AS BIGINT) "
              "FROM current_lines",
              f"SELECT 'Medium', 'Mixed UOM', CAST(count(DISTINCT {sql_null_text('uom')}) > 1 AS BIGINT) FROM current_lines",
              f"SELECT 'Medium', 'SKU mapped to multiple product names', count(*) FROM (SELECT {sql_null_text('sku_code')} AS s "
              f"FROM current_lines WHERE {sql_null_text('sku_code')} IS NOT NULL GROUP BY 1 "
              f"HAVING count(DISTINCT {sql_null_text('product_name')}) > 1)"]
    validation = feed_sql("SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE rows > 0")
    numeric = feed_sql("\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS sd, min({c}) AS min, "
        f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
        f"max({c}) AS max FROM clean_feed" for c in NUMBER_COLUMNS))
    texts = ["source_file", "sheet"] + [c for c in BUSINESS_COLUMNS if c in TEXT_FIELDS]
    categorical = feed_sql("\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, (SELECT count(DISTINCT {c}) FROM clean_feed) AS distinct_values, "
        f"coalesce((SELECT {c} FROM clean_feed WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} COLLATE \"C\" LIMIT 1), '') AS mode, "
        f"coalesce((SELECT count(*) FROM clean_feed WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} COLLATE \"C\" LIMIT 1), 0) AS mode_count"
        for c in texts[:20]))
    return {"feed_quarantine_split": quarantine, "feed_validation_report": validation, "numeric_summary": numeric,
            "categorical_summary": categorical}


TEXT_FIELDS = [clean for _, clean, kind in FEED_FIELDS if kind == "text"]
REFERENCE_SQL = _reference_sql()

# Reference SQL: quarantined current lines with their reasons.
FEED_QUARANTINE_SPLIT_SQL = REFERENCE_SQL["feed_quarantine_split"]

# Reference SQL: validation issue counts.
FEED_VALIDATION_REPORT_SQL = REFERENCE_SQL["feed_validation_report"]

# Reference SQL: numeric column summary.
NUMERIC_SUMMARY_SQL = REFERENCE_SQL["numeric_summary"]

# Reference SQL: text column summary.
CATEGORICAL_SUMMARY_SQL = REFERENCE_SQL["categorical_summary"]

_REL_SOURCES = [("sku", "feed_rows", "sku_code"), ("sku", "po_lines", "sku"), ("sku", "stock_positions", "sku"),
                ("sku", "stock_lots", "sku"), ("sku", "warehouse_tasks", "sku"), ("sku", "production_runs", "sku"),
                ("sku", "bom_links", "parent_sku"), ("sku", "bom_links", "component_sku"),
                ("shipment_id", "feed_rows", "shipment_id"), ("shipment_id", "shipment_events", "shipment_id"),
                ("order_id", "shipments", "order_id")]
_REL_REFS = {"sku": ("sku_master", "sku"), "shipment_id": ("shipments", "shipment_id"), "order_id": ("feed_rows", "order_id")}

# Reference SQL: matched and orphan keys per source column.
RELATIONSHIP_HEALTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{k}' AS key_name, '{t}.{c}' AS source, count(*) AS distinct_keys, count(r.v) AS matched_keys, "
    f"count(*) - count(r.v) AS orphan_keys FROM (SELECT DISTINCT {c} AS v FROM {t} WHERE {c} IS NOT NULL) s "
    f"LEFT JOIN (SELECT DISTINCT {_REL_REFS[k][1]} AS v FROM {_REL_REFS[k][0]}) r ON s.v = r.v"
    for k, t, c in _REL_SOURCES)

# Reference SQL: values changed by a later landing of a line.
FEED_CORRECTION_LOG_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM feed_rows),
long AS (SELECT * FROM v UNPIVOT INCLUDE NULLS (new_value FOR column_name IN ({", ".join(FEED_TEXT_COLUMNS)}))),
pairs AS (SELECT source_file, sheet, line_no, loaded_at, column_name, lag(new_value) OVER w AS old_value, new_value,
                 row_number() OVER w AS version
          FROM long WINDOW w AS (PARTITION BY source_file, sheet, line_no, column_name ORDER BY loaded_at))
SELECT * EXCLUDE (version) FROM pairs WHERE version > 1 AND old_value IS DISTINCT FROM new_value
"""

# Reference SQL: feed lines tied to the catalogue by code, else by a name that is unique there.
FEED_SKU_RESOLUTION_SQL = feed_sql(f"""
WITH m AS (SELECT sku, lower({sql_trim("sku")}) AS code, lower({sql_trim("product_name")}) AS name FROM sku_master),
c AS (SELECT code, min(sku) AS sku, min_by(name, sku) AS name FROM m GROUP BY code),
n AS (SELECT name, min(sku) AS sku FROM m GROUP BY name HAVING count(DISTINCT sku) = 1)
SELECT source_file, sheet, line_no, f.sku, f.product, coalesce(c.sku, n.sku) AS catalogue_sku,
  CASE WHEN c.sku IS NOT NULL THEN 'code' WHEN n.sku IS NOT NULL THEN 'name' ELSE 'none' END AS method,
  coalesce(lower({sql_trim("f.product")}) <> c.name, false) AS name_conflict
FROM clean_feed f LEFT JOIN c ON lower({sql_trim("f.sku")}) = c.code LEFT JOIN n ON lower({sql_trim("f.product")}) = n.name
""")
