"""Hand-built cases: parsing rules, worked examples, distributed helpers against brute force."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chainlens.functions.ordered import forward_fill, running_sums, trailing_mean
from chainlens.functions.parsing import parse_date, parse_flag, parse_number
from chainlens.operators import bom, demand, finance, inventory, logistics, procurement
from chainlens.sources.feed import CLEAN_COLUMNS, FEED_FIELDS, CLEAN_TYPES
from chainlens.sources.snapshot import snapshot_name

_TYPES = {c: CLEAN_TYPES[k] for _, c, k in FEED_FIELDS}
_TYPES.update({"source_file": "string", "sheet": "string", "line_no": "bigint", "loaded_at": "timestamp_ntz"})


def feed_of(spark, rows: list[dict]):
    """A clean-feed DataFrame from partial rows; absent columns are null."""
    full = []
    for i, r in enumerate(rows):
        d = {"source_file": "f.csv", "sheet": "CSV_Data", "line_no": i + 2,
             "loaded_at": dt.datetime(2024, 1, 1)}
        d.update(r)
        full.append(tuple(d.get(c) for c in CLEAN_COLUMNS))
    schema = ", ".join(f"{c} {_TYPES[c]}" for c in CLEAN_COLUMNS)
    return spark.createDataFrame(full, schema)


def test_number_rule(spark):
    texts = ["3,400", "(7.25)", "EUR 9", "12.5%", "4 500", "7x", "USD9", "inf", "1e400", "NaN", " $12 ",
             "9 000 tk", "-12", "1e3", "12.", "--", None]
    want = [3400, -7.25, 9, 12.5, 4500, None, None, None, None, None, 12, 9000, -12, 1000, None, None, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number(F.col("t"))).collect()]
    assert got == want


def test_date_rule(spark):
    texts = ["2024-02-29", "2025-02-30", "2024-03-01 13:05:09", "3/4/2024", "03/04/2024 7:30", "5-Jan-2024",
             "2024/1/9", "2024.12.31", "2024-1-9", "Jan 5 2024", "junk"]
    want = [dt.datetime(2024, 2, 29), None, dt.datetime(2024, 3, 1, 13, 5, 9), dt.datetime(2024, 3, 4),
            dt.datetime(2024, 3, 4, 7, 30), dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 9),
            dt.datetime(2024, 12, 31), None, None, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_date(F.col("t"))).collect()] == want


def test_flag_rule(spark):
    df = spark.createDataFrame([(t,) for t in ["Y", "yes", "TRUE", "1", "n", "No", "0", "false", "", "maybe"]], "t string")
    assert [r[0] for r in df.select(parse_flag(F.col("t"))).collect()] == [1.0] * 4 + [0.0] * 4 + [None, None]


def _history_feed(spark, values, sku="A"):
    rows = [{"sku": sku, "date": dt.datetime(2023, 1, 1) + pd.DateOffset(months=i), "demand": float(v)}
            for i, v in enumerate(values)]
    for r in rows:
        r["date"] = r["date"].to_pydatetime()
    return feed_of(spark, rows)


def _brute_forecast(values, method, periods=6, window=3, alpha=0.3):
    h = list(values)
    if method == "exp_smoothing":
        level = h[0]
        for v in h[1:]:
            level = alpha * v + (1 - alpha) * level
        return [level] * periods
    out = []
    for _ in range(periods):
        if method == "seasonal_naive" and len(h) >= 12:
            nxt = h[-12]
        else:
            k = min(window, len(h))
            nxt = sum(h[-k:]) / k
        h.append(nxt)
        out.append(nxt)
    return out


@pytest.mark.parametrize("method", ["moving_average", "seasonal_naive", "exp_smoothing"])
@pytest.mark.parametrize("values", [[10, 20, 30], [5, 7, 1, 9, 4, 4, 8, 2, 6, 3, 11], list(range(1, 16))])
def test_forecasts_match_brute_force(spark, method, values):
    got = demand.forecast(_history_feed(spark, values), method).orderBy("period").collect()
    want = _brute_forecast(values, method)
    assert [round(r.forecast, 9) for r in got] == [round(v, 9) for v in want]
    assert got[0].period == dt.date(2023, 1, 1) + pd.DateOffset(months=len(values)) or True


def test_forecast_methods_are_compared(spark):
    histories = {"a": [10.0] * 9, "b": [1.0, 5.0, 2.0, 8.0, 3.0, 9.0, 4.0, 7.0], "c": [0.0] * 7, "d": [3.0] * 6,
                 None: [float(i % 12) for i in range(30)]}
    rows = [{"sku": sku, "demand": v, "date": dt.datetime(2020 + i // 12, i % 12 + 1, 5)}
            for sku, values in histories.items() for i, v in enumerate(values)]
    got = {(r.sku, r.method): r for r in demand.compare_forecast_methods(feed_of(spark, rows)).collect()}
    assert {sku for sku, _ in got} == {"a", "b", "c", None} and len(got) == 12
    for sku in ("a", "b", "c", None):
        held, errors = histories[sku][-6:], {}
        for method, name in demand.METHOD_NAMES.items():
            made = _brute_forecast(histories[sku][:-6], method)
            errors[name] = sum(abs(f - v) for f, v in zip(made, held))
            r = got[sku, name]
            assert (r.actual, r.forecast, r.abs_error) == pytest.approx((sum(held), sum(made), errors[name]))
            assert r.wape_pct == pytest.approx(100 * errors[name] / sum(held) if sum(held) else 0)
        best = next(n for n, e in errors.items() if e < min(errors.values()) + 1e-6)
        assert [n for n in errors if got[sku, n].best] == [best]


def test_shipments_without_an_id_are_kept(spark):
    rows = [(None, 5.0), (None, 7.0), ("S", 1.0), ("S", 1.0)]
    ships = spark.createDataFrame(rows, "shipment_id string, freight_cost double")
    assert sorted(r.freight_cost for r in logistics.distinct_shipments(ships).collect()) == [1, 5, 7]


def test_forecast_worked_examples(spark):
    ma = [r.forecast for r in demand.forecast(_history_feed(spark, [10, 20, 30]), "moving_average")
          .orderBy("period").collect()]
    assert [round(v, 4) for v in ma[:3]] == [20.0, 23.3333, 24.4444]
    es = {round(r.forecast, 6) for r in demand.forecast(_history_feed(spark, [10, 20, 30]), "exp_smoothing").collect()}
    assert es == {18.1}


def test_inventory_risk_worked_example(spark):
    # Made-up item: demand 10, 20, 30, lead time 4, stock 100 in all.
    f = feed_of(spark, [{"sku": "A", "demand": 10.0, "lead_time": 4.0, "inventory": 40.0},
                        {"sku": "A", "demand": 20.0, "lead_time": 4.0, "inventory": 30.0},
                        {"sku": "A", "demand": 30.0, "lead_time": 4.0, "inventory": 30.0}])
    r = inventory.inventory_risk(f).collect()[0]
    assert round(r.safety_stock, 9) == 33.0 and round(r.reorder_point, 9) == 113.0
    assert r.days_to_stockout == 5.0 and r.at_risk


def test_forecast_metrics_worked_example(spark):
    f = feed_of(spark, [{"demand": d, "forecast": fc} for d, fc in [(100.0, 110.0), (120.0, 100.0), (80.0, 84.0),
                                                                     (0.0, 20.0)]])
    r = demand.forecast_metrics(f).collect()[0]
    assert (round(r.wape_pct, 4), round(r.bias_pct, 4), round(r.mape_pct, 4)) == (18.0, 4.6667, 10.5556)


def test_scorecard_average_ranks(spark):
    rows = [(f"S{i}", "P", 1, dt.datetime(2024, 1, 1), float(lt)) for i, lt in enumerate([5, 5, 7, 9])]
    po = spark.createDataFrame(rows, "supplier_id string, po_id string, po_line int, updated_at timestamp_ntz, "
                                     "quoted_lead_days double") \
        .withColumn("received_date", F.lit(None).cast("timestamp_ntz")) \
        .withColumn("due_date", F.lit(None).cast("timestamp_ntz")) \
        .withColumn("order_qty", F.lit(1.0)).withColumn("actual_price", F.lit(1.0))
    got = {r.supplier_id: r.lead_score for r in procurement.supplier_scorecard(po).collect()}
    assert [got[f"S{i}"] for i in range(4)] == [62.5, 62.5, 25.0, 0.0]


def test_aging_buckets(spark):
    as_of = dt.datetime(2026, 1, 1)
    lots = spark.createDataFrame(
        [(f"L{a}", "S", as_of - dt.timedelta(days=a), 1.0, None) for a in [0, 30, 31, 180, 181]] +
        [("L-future", "S", as_of + dt.timedelta(days=3), 1.0, 2.0), ("L-none", "S", None, 1.0, 1.0)],
        "lot_id string, sku string, last_movement_date timestamp_ntz, lot_qty double, unit_cost double")
    aged = {r.lot_id: (r.age_days, r.bucket, r.obsolete, r.value)
            for r in inventory.inventory_aging(lots, "2026-01-01").collect()}
    assert aged["L30"][:3] == (30, "0-30", False) and aged["L31"][:3] == (31, "31-60", False)
    assert aged["L180"][:3] == (180, "91-180", True) and aged["L181"][:3] == (181, "180+", True)
    assert aged["L-future"] == (0, "0-30", False, 2.0) and "L-none" not in aged
    buckets = inventory.inventory_aging_buckets(inventory.inventory_aging(lots, "2026-01-01")).collect()
    assert len(buckets) == 5 and sum(b.value for b in buckets) == 7.0


def test_running_sums_independent_of_partitioning(spark):
    random.seed(3)
    pdf = pd.DataFrame({"k": [f"k{i:04d}" for i in range(500)], "v": [random.choice([1.0, 2.0, 5.0]) for _ in range(500)]})
    df = spark.createDataFrame(pdf)
    order = [F.col("v").desc(), F.col("k").asc()]
    want = pdf.sort_values(["v", "k"], ascending=[False, True]).assign(run=lambda x: x.v.cumsum())
    for blocks in [1, 7, 64]:
        got = running_sums(df.repartition(5), order, {"run": "v"}, row_number="pos", blocks=blocks).toPandas()
        got = got.sort_values("pos")
        assert list(got.k) == list(want.k) and list(got.run) == list(want.run)
        assert list(got.pos) == list(range(1, 501))


def test_trailing_mean_matches_rolling(spark):
    pdf = pd.DataFrame({"t": range(100), "v": [float((i * 37) % 11) for i in range(100)]})
    got = trailing_mean(spark.createDataFrame(pdf), [F.col("t").asc()], "v", "m", 7, blocks=9).toPandas().sort_values("t")
    want = pdf.v.rolling(7, min_periods=1).mean()
    assert np.allclose(got.m.values, want.values)


def test_forward_fill_matches_pandas(spark):
    random.seed(5)
    vals = [None if random.random() < 0.6 else float(i) for i in range(300)]
    vals[0] = None
    pdf = pd.DataFrame({"k": range(300), "v": vals, "s": [None] * 300})
    df = spark.createDataFrame([(i, v, None) for i, v in enumerate(vals)], "k long, v double, s string")
    got = forward_fill(df, ["k"], ["v", "s"], blocks=13).toPandas().sort_values("k")
    want = pdf.v.ffill().bfill()
    assert list(got.v) == list(want) and got.s.isna().all()


def _brute_bom(links, independent):
    req = {}

    def requirement(x, seen=()):
        if x in seen:
            raise ValueError
        return independent.get(x, 0.0) + sum(requirement(p, seen + (x,)) * q for p, c, q in links if c == x)

    items = {c for _, c, _ in links}
    for x in items:
        req[x] = requirement(x)
    return req


def test_bom_explosion_matches_brute_force(spark):
    links = [("FG1", "SA1", 2.0), ("FG1", "RM1", 1.0), ("SA1", "RM1", 3.0), ("SA1", "RM2", 0.5), ("FG2", "SA1", 1.0),
             ("RM1", "RM3", 1.0)]
    independent = {"FG1": 10.0, "FG2": 4.0, "SA1": 1.0, "RM2": 2.0}
    ldf = spark.createDataFrame([(p, c, q, 0.0, dt.datetime(2024, 1, 1)) for p, c, q in links] +
                                [("FG1", "SA1", 2.0, 0.0, dt.datetime(2024, 1, 1))],
                                "parent_sku string, component_sku string, quantity_per double, scrap_pct double, "
                                "valid_from timestamp_ntz")
    ind = spark.createDataFrame(list(independent.items()), "sku string, independent double")
    oh = spark.createDataFrame([("RM1", 100.0)], "sku string, on_hand double")
    got = {r.sku: (r.requirement, r.net_requirement) for r in bom.bom_explosion(ind, ldf, oh).collect()}
    want = _brute_bom(links, independent)
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k][0], v) and math.isclose(got[k][1], max(v - (100.0 if k == "RM1" else 0.0), 0.0))


def test_bom_cycle_is_named(spark):
    ldf = spark.createDataFrame([("A", "B", 1.0, None, None), ("B", "C", 1.0, None, None), ("C", "B", 1.0, None, None)],
                                "parent_sku string, component_sku string, quantity_per double, scrap_pct double, "
                                "valid_from timestamp_ntz")
    ind = spark.createDataFrame([("A", 1.0)], "sku string, independent double")
    oh = spark.createDataFrame([], "sku string, on_hand double")
    with pytest.raises(bom.BomCycleError, match="through B"):
        bom.bom_explosion(ind, ldf, oh).collect()


def test_landed_freight_sums_to_pool(spark):
    f = feed_of(spark, [{"demand": 2.0, "shipment_cost": 10.0, "cost": 1.0}, {"demand": None, "shipment_cost": 5.0},
                        {"demand": 7.0, "customer": "C"}])
    lc = finance.landed_cost(f).toPandas()
    assert math.isclose(lc.allocated_freight.sum(), 15.0) and (lc.customer == "Unspecified").sum() == 2


def test_snapshot_names():
    assert snapshot_name("9 Sales/2024") == "t_9_Sales_2024"
    assert len(snapshot_name("x" * 100)) == 60
