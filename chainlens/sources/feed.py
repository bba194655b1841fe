"""The clean feed: landed export lines made into one typed, canonical table.

Landed lines arrive as text, file by file; a file can land again with
corrections, and lines can land twice.  The clean feed keeps, for each
(source_file, sheet, line_no), the load with the latest loaded_at, nulls the
blank and null-token text, parses numbers, dates and flags, and renames the
columns to their business roles.

Plan shape: one Parquet scan, one shuffle on the line key, and one projection
that parses every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.functions.parsing import null_text, parse_date, parse_flag, parse_number
from chainlens.sources.snapshot import following, newest, write_snapshot
from chainlens.sources.tables import read_table, table_path

LINE_KEY = ["source_file", "sheet", "line_no"]
LANDING_COLUMNS = LINE_KEY + ["loaded_at"]

# (raw column, clean column, kind) in the clean feed's column order.
FEED_FIELDS: list[tuple[str, str, str]] = [
    ("txn_date", "date", "date"),
    ("order_id", "order_id", "text"),
    ("product_name", "product", "text"),
    ("sku_code", "sku", "text"),
    ("category", "category", "text"),
    ("supplier", "supplier", "text"),
    ("customer", "customer", "text"),
    ("region", "region", "text"),
    ("warehouse", "warehouse", "text"),
    ("demand_units", "demand", "number"),
    ("forecast", "forecast", "number"),
    ("sales", "sales", "number"),
    ("revenue", "revenue", "number"),
    ("total_cost", "cost", "number"),
    ("cogs", "cogs", "number"),
    ("avg_inventory", "average_inventory", "number"),
    ("on_hand", "inventory", "number"),
    ("order_date", "order_date", "date"),
    ("received_date", "received_date", "date"),
    ("lead_time_days", "lead_time", "number"),
    ("promised_date", "promised_delivery_date", "date"),
    ("delivery_date", "delivery_date", "date"),
    ("defect_units", "defective_units", "number"),
    ("total_units", "total_units", "number"),
    ("freight_cost", "shipment_cost", "number"),
    ("carrier", "carrier", "text"),
    ("route", "route", "text"),
    ("shipment_id", "shipment_id", "text"),
    ("stockout_flag", "stockout_event", "flag"),
    ("currency", "currency", "text"),
    ("uom", "uom", "text"),
    ("status", "order_status", "text"),
    ("notes", "notes", "text"),
]

RENAMES = {raw: clean for raw, clean, _ in FEED_FIELDS}
CLEAN_COLUMNS = LANDING_COLUMNS + [clean for _, clean, _ in FEED_FIELDS]
BUSINESS_COLUMNS = [clean for _, clean, _ in FEED_FIELDS]
CLEAN_TYPES = {"date": "timestamp_ntz", "text": "string", "number": "double", "flag": "double"}
CLEAN_SCHEMA = "source_file string, sheet string, line_no bigint, loaded_at timestamp_ntz, " + ", ".join(
    f"{clean} {CLEAN_TYPES[kind]}" for _, clean, kind in FEED_FIELDS)
#: Name of the table that prepare() writes.
SNAPSHOT_TABLE = "clean_feed"
NUMBER_COLUMNS = [clean for _, clean, kind in FEED_FIELDS if kind in ("number", "flag")]
DATE_COLUMNS = [clean for _, clean, kind in FEED_FIELDS if kind == "date"]
TEXT_COLUMNS = [clean for _, clean, kind in FEED_FIELDS if kind == "text"]
RAW_NUMBER_COLUMNS = [raw for raw, _, kind in FEED_FIELDS if kind == "number"]
RAW_DATE_COLUMNS = [raw for raw, _, kind in FEED_FIELDS if kind == "date"]


def read_landed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed export lines (every load, copies included) with the declared schema."""
    return read_table(spark, base_dir, "feed_rows")


def current_lines(landed: DataFrame) -> DataFrame:
    """Per (source_file, sheet, line_no) the load with the latest loaded_at; exact copies once.

    Lines are shuffled and sorted once; a rank would have Spark sort the wide rows before the shuffle too.  The hash of
    the key comes first, so that the sort compares numbers and not file names that begin alike.
    """
    w = Window.partitionBy(F.xxhash64(*LINE_KEY), *LINE_KEY).orderBy(F.col("loaded_at").desc())
    return landed.withColumn("_later", F.lag(F.lit(1)).over(w)).filter(F.col("_later").isNull()).drop("_later")


def parse_columns(df: DataFrame, specs: list[tuple[str, str, str]], keep: list[str],
                  presence: bool = False) -> DataFrame:
    """Parse raw text columns (raw, out, kind) with the clean-feed rules, keeping `keep` columns.

    With presence, a boolean _has_<out> tells whether the raw value was present after
    the null-token rule.  Null tokens never parse as numbers, dates or flags.
    """
    parse = {"text": null_text, "number": parse_number, "date": parse_date, "flag": parse_flag}
    out_columns = []
    for raw, out, kind in specs:
        if presence:
            out_columns.append(null_text(F.col(raw)).isNotNull().alias(f"_has_{out}"))
        out_columns.append(parse[kind](F.col(raw)).alias(out))
    return df.select(*[F.col(c) for c in keep], *out_columns)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and rename landed text lines into the clean-feed schema (row for row)."""
    return parse_columns(lines, FEED_FIELDS, LANDING_COLUMNS)


def clean_feed_from(landed: DataFrame) -> DataFrame:
    """The clean feed from a DataFrame of landed lines."""
    return parse_lines(current_lines(landed))


def clean_feed(spark: SparkSession, base_dir: str, current: DataFrame | None = None) -> DataFrame:
    """The clean feed of base_dir: its clean_feed table if prepare() wrote one, else parsed from feed_rows.

    Reading the table lets filters and column selections reach the files.  current is the current raw lines, if the
    caller has them already.
    """
    path = newest(spark, table_path(base_dir, SNAPSHOT_TABLE))
    if path:
        return spark.read.schema(CLEAN_SCHEMA).parquet(path)
    return parse_lines(current_raw_lines(spark, base_dir) if current is None else current)


def prepare(spark: SparkSession, base_dir: str) -> None:
    """Parse the landed lines of base_dir once and write them beside feed_rows as its clean_feed table.

    Run it again after new lines land; every job over base_dir reads the newest table from then on.
    """
    write_snapshot(clean_feed_from(read_landed(spark, base_dir)), following(spark, table_path(base_dir, SNAPSHOT_TABLE)))


def current_raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current lines with their raw text (for validation and quarantine on raw values)."""
    return current_lines(read_landed(spark, base_dir))


def _sql_value(raw: str, kind: str) -> str:
    from chainlens.functions import sqltext as s

    c = s.sql_null_text(raw)
    if kind == "text":
        return c
    if kind == "number":
        return s.sql_number(c)
    if kind == "date":
        return s.sql_date(c)
    return s.sql_flag(c)


# Reference SQL: the current landed lines (latest load per line), raw text kept.
CURRENT_LINES_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, sheet, line_no ORDER BY loaded_at DESC) AS _rn
  FROM feed_rows
) WHERE _rn = 1
"""

# Reference SQL: the clean feed, parsed from the current lines.
CLEAN_FEED_SQL = (
    "SELECT source_file, sheet, line_no, loaded_at,\n  "
    + ",\n  ".join(f"{_sql_value(raw, kind)} AS {clean}" for raw, clean, kind in FEED_FIELDS)
    + "\nFROM current_lines"
)

FEED_VIEWS = [("current_lines", CURRENT_LINES_SQL), ("clean_feed", CLEAN_FEED_SQL)]


def feed_sql(sql: str) -> str:
    """A statement over clean_feed / current_lines, made self-contained over feed_rows."""
    from chainlens.functions.sqltext import with_views

    return with_views(sql, FEED_VIEWS)


_ALL = ", ".join(CLEAN_COLUMNS)

# Reference SQL: the clean feed (snapshot and incremental ingest give the same rows).
CLEAN_FEED_QUERY_SQL = feed_sql(f"SELECT {_ALL} FROM clean_feed")

# Reference SQL: nulls filled with zero (text '0'), timestamps kept.
FILL_NULLS_ZERO_SQL = feed_sql("SELECT " + ", ".join(
    [c for c in LANDING_COLUMNS]
    + [(f"coalesce({c}, 0.0) AS {c}" if k in ("number", "flag") else f"coalesce({c}, '0') AS {c}" if k == "text" else c)
       for _, c, k in FEED_FIELDS]) + " FROM clean_feed")

# Reference SQL: rows with a value in every column.
DROP_INCOMPLETE_ROWS_SQL = feed_sql(f"SELECT {_ALL} FROM clean_feed WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in CLEAN_COLUMNS))

# Reference SQL: first row of each group of equal business rows.
DEDUPE_ROWS_SQL = feed_sql(f"""
SELECT {_ALL} FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(BUSINESS_COLUMNS)}
                                                  ORDER BY source_file, sheet, line_no) AS _rn FROM clean_feed)
WHERE _rn = 1
""")

# Reference SQL: rows of the first half of 2024.
FILTER_DATE_RANGE_SQL = feed_sql(f"""
SELECT {_ALL} FROM clean_feed WHERE date >= TIMESTAMP '2024-01-01' AND date < TIMESTAMP '2024-07-01'
""")

# Reference SQL: rows in the chosen regions, carriers and currencies.
FILTER_DIMENSIONS_SQL = feed_sql(f"""
SELECT {_ALL} FROM clean_feed WHERE region IN ('Northvale', 'Eastmere') AND carrier IN ('SwiftLane', 'RouteMax')
AND currency IN ('BDT', 'USD')
""")

# Reference SQL: rows in the chosen fiscal periods.
FILTER_FISCAL_PERIODS_SQL = feed_sql(f"""
SELECT {_ALL} FROM clean_feed WHERE strftime(date, '%Y-%m') IN ('2024-03', '2025-11')
""")

_TOKENS = ", ".join(RAW_NUMBER_COLUMNS)
_DATES = ", ".join(RAW_DATE_COLUMNS)


def _dictionary_sql(cols: str, parse) -> str:
    return f"""
WITH t AS (SELECT DISTINCT raw_text FROM (SELECT unnest([{cols}]) AS raw_text FROM feed_rows) WHERE raw_text IS NOT NULL)
SELECT raw_text, {parse('raw_text')} AS value, {parse('raw_text')} IS NOT NULL AS valid FROM t
"""


def _number(x: str) -> str:
    from chainlens.functions.sqltext import sql_number

    return sql_number(x)


def _date(x: str) -> str:
    from chainlens.functions.sqltext import sql_date

    return sql_date(x)


# Reference SQL: numeric token dictionary.
PARSE_NUMERIC_TEXT_SQL = _dictionary_sql(_TOKENS, _number)

# Reference SQL: date text dictionary.
PARSE_DATE_TEXT_SQL = _dictionary_sql(_DATES, _date)

# Reference SQL: monthly demand per item over the clean feed.
DEMAND_BY_MONTH_SQL = feed_sql("""
SELECT sku, CAST(date_trunc('month', date) AS DATE) AS period, sum(demand) AS demand, count(*) AS lines
FROM clean_feed WHERE date IS NOT NULL AND demand IS NOT NULL GROUP BY 1, 2
""")
