"""Worked examples: small inputs with results computed by hand."""

import datetime as dt
import io
import math
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens import jobs
from chainlens.functions.parsing import parse_date, parse_number, value_kind
from chainlens.operators import cleaning, explore, inventory, quality
from chainlens.plans import packs
from chainlens.sources.tables import schema_of
from test_operators import feed_of

DAY = dt.datetime(2024, 3, 5)


def test_fill_median_and_mode(spark):
    f = feed_of(spark, [{"demand": 1.0, "region": "N", "date": DAY}, {"demand": 4.0, "region": "S"}, {"demand": 2.0, "region": "S"},
                        {"demand": 9.0}, {}])
    got = cleaning.fill_median_mode(f, keep=["source_file", "sheet", "line_no", "loaded_at"]).orderBy("line_no").collect()
    assert [r.demand for r in got] == [1, 4, 2, 9, 3] and [r.region for r in got] == ["N", "S", "S", "S", "S"]
    assert all(r.date == DAY for r in got)


def test_correlation_matrix(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (4.0, 1.0, 5.0), (None, 9.0, 5.0)], "a double, b double, c double")
    got = {(r.column_a, r.column_b): (r.corr, r.pairs) for r in explore.correlation_matrix(df).collect()}
    assert len(got) == 9 and got["a", "c"] == (None, 3) and got["a", "a"][0] == pytest.approx(1)
    assert got["a", "b"] == got["b", "a"] == (pytest.approx(np.corrcoef([1, 2, 4], [2, 4, 1])[0, 1]), 3)


def test_scenario_compare(spark):
    f = feed_of(spark, [{"sku": "a", "demand": 10.0, "inventory": 105.0, "lead_time": 10.0, "cost": 2.0, "revenue": 50.0}])
    got = {r.scenario: (r.risk_items, r.excess_value, r.margin) for r in inventory.scenario_compare(f).collect()}
    # One row has no spread, so the reorder point is demand times lead time: 100, and 11 * 12 = 132 in the what-if.
    assert got == {"Base": (0, 0, 48), "What-if": (1, 0, pytest.approx(50 - 2 * 1.05))}


def test_profiles_and_summary(spark):
    f = feed_of(spark, [{"sku": "a", "demand": 1.0}, {"sku": "a"}, {"sku": None, "demand": 3.0}]) \
        .select("sku", "demand", "line_no")
    profile = {r.column_name: (r.missing, r.missing_pct, r.distinct_values) for r in quality.column_profile(f, ["line_no"]).collect()}
    assert profile == {"sku": (1, 33.33, 1), "demand": (1, 33.33, 2), "line_no": (0, 0, 3)}
    summary = {r.column_name: r for r in quality.quality_summary(f, ["sku", "demand"]).collect()}
    assert {c: (r.kind, r.missing) for c, r in summary.items()} == {"sku": ("text", 1), "demand": ("numeric", 1), None: ("table", 2)}
    assert (summary[None].rows, summary[None].columns, summary[None].duplicate_rows) == (3, 2, 0)


def test_pack_figures(spark):
    table = spark.createDataFrame([(True, 2.0), (False, 3.0), (None, None)], "late boolean, cost double")
    rows = packs.run_pack([("t", table, {"late": packs.count_true("late"), "cost": packs.total("cost"),
                                         "mean": packs.mean_or_zero("cost")})]).collect()
    figures = {r.figure: r.value for r in rows if r.rows == 3}
    assert figures == {"late": 1, "cost": 5, "mean": 2.5}


@pytest.mark.parametrize("name", ["pack_data_quality", "pack_inventory_planning", "pack_demand", "pack_procurement",
                                  "pack_operations", "pack_inventory_exceptions", "kpi_snapshot"])
def test_packs_cover_the_smallest_tables(spark, data_root, name):
    rows = getattr(jobs, name)(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) >= 3 and len({tuple(r)[:3] for r in rows}) == len(rows)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_approximate_figures_are_close(spark, data_root, table):
    base = f"{data_root}/{table}"
    seen = {}
    for r in jobs.clean_feed(spark, base).where("region is not null and customer is not null and date is not null").collect():
        seen.setdefault((r.region, r.date.date().replace(day=1)), set()).add(r.customer)
    near = {(r.region, r.period): r.customers for r in jobs.approx_distinct_customers(spark, base).collect()}
    assert near.keys() == seen.keys()
    assert all(abs(near[k] - len(v)) <= 0.05 * len(v) for k, v in seen.items())
    stock = {}
    for r in spark.read.parquet(f"{base}/stock_positions.parquet").where("on_hand_qty is not null").collect():
        stock.setdefault(r.warehouse_id, []).append(r.on_hand_qty)
    got = {r.warehouse_id: r for r in jobs.approx_stock_quantiles(spark, base).collect()}
    assert got.keys() == stock.keys()
    for key, values in stock.items():
        assert got[key].n == len(values)
        for p, value in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            low, high = sum(v < value for v in values), sum(v <= value for v in values)
            assert value in values and low - 0.01 * len(values) <= p * len(values) <= high + 0.01 * len(values) + 1


def test_columns_are_told_by_name_and_values(spark):
    # Made-up columns: dates and numbers by value, by name, an id of digits, and text.
    rows = [("2024-01-05", "12", "1,000", "77", "x", "soon"), ("01/06/2024", "3", "abc", "78", "7", "2024-01-01"),
            ("n/a", None, "5", "79", None, "2024/02/02"), ("2024.02.03", "", "6", "80", "y", None)]
    df = spark.createDataFrame(rows, "shipped string, pieces string, unit_cost string, lot_id string, note string, received string")
    got = {r.column_name: (r.kind, r.non_null, r.date_parsed, r.number_parsed) for r in quality.infer_column_types(df, ["lot"]).collect()}
    assert got == {"shipped": ("date", 4, 3, 0), "pieces": ("text", 3, 0, 2), "unit_cost": ("numeric", 4, 0, 3),
                   "lot_id": ("text", 4, 0, 4), "note": ("text", 3, 0, 1), "received": ("date", 3, 2, 0)}


def test_kind_of_a_text_agrees_with_the_parsers(spark):
    # Made-up texts: usual and odd forms of dates and numbers, impossible dates, and text that only resembles them.
    kinds = {"date": ["2024-01-05", "2024-02-29", "2024-12-31 23:59:59", " 2024-01-05", "\u00a02024-01-05", "1/31/2024 7:05", "5-Mar-2025", "2024.1.5"],
             "number": ["12", "-3.5", "3,400", "(7.25)", "EUR 9", "\u09f3462.92", "12.5%", "4 500", "1.5e-3", "\u00a07", "9 tk"],
             None: ["2025-02-30", "2025-02-29", "0000-01-05", "2024-01-05 24:00:00", "2024-13-01", "12\n3x", "7x", "1e400", "SKU-00013", "Tin", "", ":", None]}
    df = spark.createDataFrame([(text, kind) for kind, texts in kinds.items() for text in texts], "v string, kind string")
    v = F.col("v")
    for r in df.select("v", "kind", value_kind(v).alias("found"), parse_date(v).isNotNull().alias("d"), parse_number(v).isNotNull().alias("n")).collect():
        assert (r.found, r.d, r.n) == (r.kind, r.kind == "date", r.kind == "number"), r.v


def test_mapping_coverage_counts_usable_values(spark, data_root):
    base = f"{data_root}/odd"
    clean = jobs.clean_feed(spark, base)
    usable = clean.agg(*[F.count(c).alias(c) for c in clean.columns]).first()
    rows = jobs.mapping_coverage(spark, base).collect()
    assert len(rows) == 33 and all(r.usable == usable[r.role] and r.non_null >= r.usable for r in rows)
    assert {r.column_name: r.confidence for r in rows if r.column_name in ("txn_date", "on_hand")} == {"txn_date": "High", "on_hand": "Medium"}


def test_replenishment_of_each_warehouse(spark):
    feed = spark.createDataFrame([("W", "S", 10.0), ("W", "S", 20.0), ("W", "S", 30.0), ("W", "T", 5.0), (None, "S", 9.0)],
                                 "warehouse string, sku string, demand double")
    day = lambda d: dt.datetime(2025, 1, d)
    columns = "warehouse_id string, sku string, snapshot_date timestamp_ntz, on_hand_qty double, open_po_qty double, " \
              "in_transit_qty double, lead_time_days double, service_level double"
    stock = spark.createDataFrame([("W", "S", day(6), 999.0, 0.0, 0.0, 1.0, 0.9), ("W", "S", day(13), 60.0, 30.0, None, 4.0, 0.98),
                                   ("W", "S", day(13), 60.0, 30.0, None, 4.0, 0.98), ("V", "S", day(13), 1.0, 1.0, 1.0, 1.0, 0.9)], columns)
    row, = inventory.replenishment_plan(feed, stock).collect()
    # 2.05 deviations of 10 over the root of 4 days.
    assert (row.warehouse, row.sku, row.avg_demand, row.net_stock, row.at_risk) == ("W", "S", 20, 90, True)
    assert (row.safety_stock, row.reorder_point) == pytest.approx((41, 121))


def test_bundles_hold_what_their_manifest_says(spark, data_root):
    base = f"{data_root}/sf0.001"
    bundle = {r.table_name: r.row_count for r in jobs.report_bundle_export(spark, base).collect()}
    batch = {r.table_name: r.row_count for r in jobs.batch_analyze_run(spark, base).collect()}
    lines = jobs.clean_feed(spark, base).count()
    assert bundle["feed_clean_snapshot"] == batch["cleaned_export"] == batch["snapshot"] == lines
    assert bundle["inventory_aging"] == jobs.inventory_aging(spark, base).count() and bundle["kpi_snapshot"] == batch["kpi_snapshot"] > 20
    assert bundle["feed_quarantine_split"] == batch["quarantined_lines"] == jobs.feed_quarantine_split(spark, base).count()


def _workbook(rows, styles, properties=""):
    """A made-up workbook of one sheet; rows are lists of cell elements."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{rel}">{properties}<sheets><sheet name="S" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="r1" Target="worksheets/s.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f"<styleSheet {main}>{styles}</styleSheet>")
        body = "".join(f'<row r="{i}">{"".join(cells)}</row>' for i, cells in enumerate(rows, 1))
        z.writestr("xl/worksheets/s.xml", f"<worksheet {main}><sheetData>{body}</sheetData></worksheet>")
    return out.getvalue()


def _landed(spark, rows):
    """Landed export lines made up for the test; columns that a row leaves out are null."""
    schema = schema_of("feed_rows")
    return spark.createDataFrame([tuple({"source_file": "a.csv", "sheet": "s", "line_no": i, "loaded_at": DAY, **r}.get(c)
                                        for c in schema.names) for i, r in enumerate(rows)], schema)


def test_coverage_counts_each_line_once(spark):
    lines = _landed(spark, [{"sales": "(7.25)", "txn_date": "5-Mar-2024", "notes": "n/a"}, {"sales": " N/A "},
                            {"sales": "7x", "txn_date": "2024-02-30", "notes": "late"}, {"sales": "EUR 1,200"}])
    got = quality.mapping_coverage(lines)
    assert {r.column_name: (r.non_null, r.usable) for r in got.collect() if r.non_null} == {
        "sales": (3, 2), "txn_date": (2, 1), "notes": (1, 1)}
    # A line is never multiplied into a row per column before it is counted.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate ") < plan.index("Aggregate ")


def test_profile_shuffles_values_alone(spark):
    lines = _landed(spark, [{"sku_code": None}, {"sku_code": "b"}, {"sku_code": "a"}, {"sku_code": "b"}])
    got = quality.column_profile(lines, ["loaded_at", "source_file", "sheet", "line_no"])
    row = got.where("column_name = 'sku_code'").first()
    assert (row.missing, row.missing_pct, row.distinct_values, row.example) == (1, 25, 2, "b")
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [_i#" in plan and "min(_ord" not in plan


def test_quality_summary_reads_the_feed_once(spark):
    f = feed_of(spark, [{"sku": "a"}, {"sku": "a"}, {"demand": 1.0, "date": DAY}])
    got = quality.quality_summary(f, ["sku", "demand", "date"])
    assert {r.column_name: (r.missing, r.min_date, r.rows, r.duplicate_rows) for r in got.collect()} == {
        "sku": (1, None, None, None), "demand": (2, None, None, None), "date": (2, DAY, None, None), None: (5, None, 3, 1)}
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_kpis_take_a_feed_that_is_written_already(spark, data_root, monkeypatch):
    feed = jobs.clean_feed(spark, f"{data_root}/sf0.001")
    monkeypatch.setattr(jobs, "_shared_feed", lambda *_: pytest.fail("the feed was parsed again"))
    assert jobs.kpi_snapshot(spark, f"{data_root}/sf0.001", feed).columns == ["module", "metric", "value_num", "value_text"]


def test_marks_and_layouts_beside_the_usual_ones(spark):
    from chainlens.functions.parsing import parse_date, parse_number

    numbers = {"$9.5": 9.5, "9 usd": 9.0, " BDT 7": 7.0, "৳-3": -3.0, "12%": 12.0, "BDT7": None, "9%usd": None, "9usd": None, "$ 4 USD": 4.0}
    dates = {"3/5/2025": "2025-03-05 00:00:00", "3/5/2025 9:07": "2025-03-05 09:07:00", "3/5/2025 24:00": None, "5-mar-2025": "2025-03-05 00:00:00",
             "2025.3.5": "2025-03-05 00:00:00", "2025/2/30": None, "2025/3.5": None, "3/5/0000": None, " 2025/3/5 ": "2025-03-05 00:00:00"}
    df = spark.createDataFrame([(x,) for x in [*numbers, *dates]], "x string")
    got = {r.x: (r.n, r.d) for r in df.select("x", parse_number(F.col("x")).alias("n"), parse_date(F.col("x")).cast("string").alias("d")).collect()}
    assert {x: got[x][0] for x in numbers} == numbers and {x: got[x][1] for x in dates} == dates
