"""Rules that only show at size or at the edges: global order over many blocks, many categories, empty input."""

import csv
import glob

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chainlens import cli, jobs
from chainlens.functions.ordered import forward_fill, running_sums, trailing_mean
from chainlens.operators import bom, demand, explore, finance, inventory, procurement, warehouse
from chainlens.plans.bundle import write_bundle
from test_operators import feed_of

ROWS = 400_000


@pytest.fixture(scope="module")
def shuffled(spark):
    """Rows 0 .. ROWS-1 in scattered order over several partitions, with a column that no helper needs."""
    place = (F.col("id") * 7919 + 13) % ROWS
    value = F.when(F.pmod(F.xxhash64("id"), F.lit(50)) == 0, (F.col("id") % 97).cast("double"))
    return spark.range(0, ROWS, 1, 6).select(place.alias("place"), value.alias("v"), F.col("id").cast("string").alias("extra"))


def test_running_sums_and_positions(shuffled):
    got = running_sums(shuffled, [F.col("place").asc()], {"run": "v"}, row_number="n", grand={"all": "run"}).toPandas() \
        .sort_values("place")
    assert np.array_equal(got["n"], np.arange(1, ROWS + 1))
    assert np.allclose(got["run"], got["v"].fillna(0).cumsum()) and np.allclose(got["all"], got["v"].sum())


def test_forward_fill(shuffled):
    want = shuffled.toPandas().sort_values("place")["v"].ffill().bfill()
    got = forward_fill(shuffled, ["place"], ["v"]).toPandas().sort_values("place")["v"]
    assert np.array_equal(got, want)


def test_trailing_mean(shuffled):
    filled = shuffled.withColumn("v", F.coalesce("v", F.lit(1.0)))
    got = trailing_mean(filled, [F.col("place").asc()], "v", "m", 7).toPandas().sort_values("place")
    assert np.allclose(got["m"], got["v"].rolling(7, min_periods=1).mean())


def _many_items(spark, n=50_000):
    base = feed_of(spark, [{}]).drop("sku", "demand", "cost", "date")
    item = F.col("id")
    made = spark.range(0, n, 1, 6).select(
        F.concat(F.lit("S"), F.lpad(item.cast("string"), 6, "0")).alias("sku"), ((item * 31) % 1009 + 1).cast("double").alias("demand"),
        ((item * 17) % 83 + 1).cast("double").alias("cost"),
        F.timestamp_add("SECOND", item.cast("int"), F.lit("2024-01-01").cast("timestamp_ntz")).alias("date"))
    return base.crossJoin(made)


def test_classes_of_many_items(spark):
    got = inventory.abc_xyz(_many_items(spark)).toPandas().sort_values(["value", "sku"], ascending=[False, True])
    share = 100 * got["value"].cumsum() / got["value"].sum()
    assert np.allclose(got["cum_value_pct"], share)
    clear = (abs(share - 80) > 1e-6) & (abs(share - 95) > 1e-6)
    want = np.where(share <= 80, "A", np.where(share <= 95, "B", "C"))
    assert (got["abc"] == want)[clear].all()


def test_moving_average_of_many_dates(spark):
    got = demand.demand_moving_average(_many_items(spark)).toPandas().sort_values("date")
    assert len(got) == 50_000 and np.allclose(got["moving_avg"], got["total"].rolling(7, min_periods=1).mean())


def test_pivot_of_values_that_differ_in_case(spark):
    df = spark.createDataFrame([("r1", "Tools", 1.0), ("r1", "TOOLS", 2.0), ("r2", "a.b`c", 3.0), ("r2", None, 9.0)],
                               "r string, c string, v double")
    got = {(x.r, x.c): x.value for x in explore.pivot_table(df, "r", "c", "v").collect()}
    assert got == {("r1", "Tools"): 1, ("r1", "TOOLS"): 2, ("r1", "a.b`c"): 0, ("r2", "Tools"): 0, ("r2", "TOOLS"): 0,
                   ("r2", "a.b`c"): 3}
    assert explore.pivot_table(df.limit(0), "r", "c", "v").count() == 0


def test_pivot_of_many_categories(spark):
    df = spark.range(10_001).select((F.col("id") % 2).alias("r"), F.col("id").cast("string").alias("c"), F.lit(1.0).alias("v"))
    got = explore.pivot_table(df, "r", "c", "v")
    assert got.agg(F.count("value"), F.sum("value")).first()[:] == (20_002, 10_001)


def _links(spark, pairs):
    return spark.createDataFrame([(p, c, 1.0, 0.0) for p, c in pairs],
                                 "parent_sku string, component_sku string, quantity_per double, scrap_pct double")


def test_cycle_without_demand_is_an_error(spark):
    ring = [("a", "b"), ("b", "a"), ("b", "m"), ("m", "x"), ("x", "y"), ("y", "z"), ("z", "x"), ("top", "a"), ("z", "leaf")]
    assert bom.cycle_member(_links(spark, ring)) in {"a", "b", "x", "y", "z"}
    assert bom.cycle_member(_links(spark, [("a", "b"), ("a", "c"), ("b", "c")])) is None
    none = spark.createDataFrame([("other", 1.0)], "sku string, independent double")
    stock = spark.createDataFrame([], "sku string, on_hand double")
    with pytest.raises(bom.BomCycleError):
        bom.bom_explosion(none, _links(spark, ring), stock)


def test_overall_rows_of_empty_input(spark):
    feed = feed_of(spark, [{}]).limit(0)
    assert [tuple(r) for r in finance.cost_to_serve(finance.landed_cost(feed)).collect()] == [("all", None, None, 0, 0, 0, 0)]
    assert [(r.scenario, r.risk_items, r.excess_value, r.margin) for r in inventory.scenario_compare(feed).collect()] == \
        [("Base", 0, 0, 0), ("What-if", 0, 0, 0)]
    aged = spark.createDataFrame([], "po_id string, age_days int, bucket string, spend double")
    buckets = {r.bucket: (r.lines, r.spend, r.open_pos, r.late_lines) for r in procurement.po_aging_buckets(aged).collect()}
    assert len(buckets) == 6 and buckets["Total"] == (0, 0, 0, 0)
    done = spark.createDataFrame([], "warehouse_id string, dock_to_stock_hours double, pick_hours double, "
                                     "picks_per_hour double, sla_breach boolean")
    assert [tuple(r) for r in warehouse.warehouse_process_summary(done).collect()] == [("all", None, None, None, None, 0)]


def test_csv_export_keeps_quotes_and_spaces(spark, tmp_path):
    rows = [("  padded ", 'say "hi", all'), ("a,b", 'back\\slash"')]
    cli.export(spark.createDataFrame(rows, "a string, b string").coalesce(1), str(tmp_path / "out"), "csv")
    file = glob.glob(str(tmp_path / "out" / "*.csv"))[0]
    with open(file, newline="") as f:
        assert [tuple(r) for r in csv.reader(f)] == [("a", "b"), *rows]
    assert list(pd.read_csv(file).itertuples(index=False, name=None)) == rows


def test_bundle_refuses_names_that_collide(spark, tmp_path):
    t = spark.range(1)
    with pytest.raises(ValueError, match="share the folder"):
        write_bundle(spark, str(tmp_path / "b"), {"x" * 70: t, "x" * 65: t})


@pytest.mark.parametrize("name", ["cost_to_serve", "scenario_compare", "po_aging_buckets", "warehouse_process_summary"])
def test_levels_of_one_aggregate_read_their_source_once(spark, data_root, name):
    # The aggregate is written once and both levels are taken from it, so no scan of a table is left in the plan.
    plan = getattr(jobs, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" not in plan and "LogicalRDD" in plan
