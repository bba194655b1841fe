"""Plans over time against plain loops: material planning by month, and stock that expires unused."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from chainlens import jobs
from chainlens.operators import demand, inventory, planning
from chainlens.operators.bom import BomCycleError
from chainlens.sources.tables import read_table

MONTHS = [dt.date(2026, m, 1) for m in range(1, 7)]


def _plan(forecasts, links, on_hand, receipts):
    """(sku, month) -> (gross, receipts, planned, closing stock), every item planned by recursion over its parents."""
    links = set(links)
    items = {s for link in links for s in link[:2] if s is not None} | {s for s, m in forecasts if s is not None and m in MONTHS}
    done = {}

    def plan(item):
        if item in done:
            return done[item]
        stock, rows = on_hand.get(item) or 0.0, []
        parents = [(plan(parent), per * (1 + (scrap or 0))) for parent, part, per, scrap, _ in links if part == item and parent]
        for i, month in enumerate(MONTHS):
            gross = forecasts.get((item, month), 0.0) + sum(rows_of[i][2] * factor for rows_of, factor in parents)
            come = sum(q for (s, m), q in receipts.items()
                       if s == item and m is not None and (m == month or (i == 0 and m < month)))
            planned, stock = max(gross - stock - come, 0.0), max(stock + come - gross, 0.0)
            rows.append((gross, come, planned, stock))
        done[item] = rows
        return rows

    return {(item, month): row for item in items for month, row in zip(MONTHS, plan(item))}


def _check_plan(got, expected):
    got = {(r.sku, r.month): (r.gross, r.receipts, r.planned, r.closing_stock) for r in got}
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key] == pytest.approx(row, rel=1e-9, abs=1e-6), key


def test_stock_is_carried_through_all_levels(spark):
    # C is used by A directly and through B, so it must wait for both.
    day = dt.datetime(2024, 1, 1)
    links = [("A", "B", 2.0, None, day), ("A", "B", 2.0, None, day), ("A", "C", 1.0, 0.5, day), ("B", "C", 3.0, None, day),
             ("B", None, 1.0, None, day), (None, "D", 1.0, None, day)]
    forecasts = {("A", MONTHS[0]): 10.0, ("A", MONTHS[2]): 5.0, ("C", MONTHS[1]): 4.0, ("E", MONTHS[5]): 1.0,
                 ("F", dt.date(2026, 7, 1)): 9.0, (None, MONTHS[0]): 3.0}
    on_hand = {"A": 4.0, "B": 100.0, "C": -2.0}
    receipts = {("C", dt.date(2025, 3, 1)): 7.0, ("C", MONTHS[2]): 30.0, ("A", None): 9.0, ("A", dt.date(2026, 9, 1)): 9.0}
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    got = planning.monthly_plan(
        frame([(*k, v) for k, v in forecasts.items()], "sku string, period date, forecast double"),
        frame(links, "parent_sku string, component_sku string, quantity_per double, scrap_pct double, valid_from timestamp_ntz"),
        frame(list(on_hand.items()), "sku string, on_hand double"),
        frame([(*k, v) for k, v in receipts.items()], "sku string, month date, quantity double"), "2026-01-01").collect()
    _check_plan(got, _plan(forecasts, links, on_hand, receipts))
    with pytest.raises(BomCycleError, match="through"):
        ring = frame([("A", "B", 1.0, None, day), ("B", "A", 1.0, None, day)],
                     "parent_sku string, component_sku string, quantity_per double, scrap_pct double, valid_from timestamp_ntz")
        planning.monthly_plan(frame([], "sku string, period date, forecast double"), ring,
                              frame([], "sku string, on_hand double"), frame([], "sku string, month date, quantity double"),
                              "2026-01-01")


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_plan_of_given_tables(spark, data_root, table):
    base = f"{data_root}/{table}"
    forecasts = {(r.sku, r.period): r.forecast for r in demand.forecast_moving_average(jobs.clean_feed(spark, base)).collect()}
    links = [tuple(r) for r in read_table(spark, base, "bom_links").collect()]
    stock, latest = defaultdict(float), {}
    for r in read_table(spark, base, "stock_positions").collect():
        key = (r.warehouse_id, r.sku)
        if key not in latest or r.snapshot_date > latest[key].snapshot_date:
            latest[key] = r
    for r in latest.values():
        stock[r.sku] += r.on_hand_qty or 0
    receipts, lines = defaultdict(float), {}
    for r in read_table(spark, base, "po_lines").collect():
        key = (r.po_id, r.po_line)
        if key not in lines or r.updated_at > lines[key].updated_at:
            lines[key] = r
    for r in lines.values():
        if (r.po_status or "").lower() not in ("closed", "complete", "completed", "received", "cancelled"):
            month = r.due_date and r.due_date.date().replace(day=1)
            receipts[r.sku, month] += max(r.order_qty - (r.received_qty or 0), 0)
    _check_plan(jobs.mrp_monthly_plan(spark, base).collect(), _plan(forecasts, links, stock, receipts))


def _exposure(lots, daily, as_of):
    """lot_id -> usable quantity, lot by lot."""
    used, usable = defaultdict(float), {}
    for lot_id, place, quantity, expiry in sorted(lots, key=lambda x: (x[3], x[0])):
        days = max((expiry - as_of).days, 0)
        usable[lot_id] = min(quantity, max(daily.get(place, 0) * days - used[place], 0))
        used[place] += usable[lot_id]
    return usable


LOTS = "lot_id string, warehouse_id string, sku string, lot_qty double, unit_cost double, expiry_date timestamp_ntz"


def test_lots_expire_unused(spark):
    rng, at = random.Random(4), dt.datetime(2026, 1, 1)
    rows = [("a", "W", "S", 50.0, 2.0, dt.datetime(2026, 1, 11)), ("b", "W", "S", 30.0, None, dt.datetime(2026, 2, 10)),
            ("b", "W", "S", 30.0, None, dt.datetime(2026, 2, 10)), ("c", "W", "S", -1.0, 1.0, dt.datetime(2026, 2, 10)),
            ("d", "W", "S", 5.0, 1.0, None), ("e", "V", None, 5.0, 1.0, dt.datetime(2027, 2, 10))]
    sold = [("W", "S", 365.0, dt.datetime(2025, 5, 1)), ("W", "S", 999.0, dt.datetime(2024, 5, 1))]
    for i in range(400):
        rows.append((f"r{i}", "W", f"R{i % 3}", float(rng.randrange(1, 60)), 1.0,
                     at + dt.timedelta(days=rng.randrange(-20, 60), hours=rng.choice([0, 7, 23]))))
    sold += [("W", "R0", 365 * 20.0, dt.datetime(2025, 1, 1)), ("W", "R1", 365 * 200.0, dt.datetime(2025, 12, 31)),
             ("W", "R2", -5.0, dt.datetime(2025, 1, 1))]
    feed = spark.createDataFrame(sold, "warehouse string, sku string, demand double, date timestamp_ntz")
    got = {r.lot_id: r for r in inventory.expiry_exposure(spark.createDataFrame(rows, LOTS), feed).collect()}
    assert (got["a"].usable_qty, got["a"].expiring_qty, got["a"].expiring_value) == (10, 40, 80)
    assert (got["b"].usable_qty, got["b"].expiring_qty) == (30, 0) and got["e"].expiring_value == 5
    expected = _exposure({(i, (w, s), q, e) for i, w, s, q, _, e in rows if q > 0 and e}, {
        ("W", "S"): 1, ("W", "R0"): 20, ("W", "R1"): 200}, at)
    assert {k: r.usable_qty for k, r in got.items()} == pytest.approx(expected)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_exposure_of_given_lots(spark, data_root, table):
    base = f"{data_root}/{table}"
    sold = defaultdict(float)
    for r in jobs.clean_feed(spark, base).select("warehouse", "sku", "demand", "date").collect():
        if r.date and r.date.year == 2025 and r.sku is not None:
            sold[r.warehouse, r.sku] += r.demand or 0
    lots = {(r.lot_id, (r.warehouse_id, r.sku), r.lot_qty, r.expiry_date) for r in read_table(spark, base, "stock_lots").collect()
            if r.lot_qty is not None and r.lot_qty > 0 and r.expiry_date}
    got = jobs.expiry_exposure(spark, base).collect()
    assert len(got) == len(lots)
    expected = _exposure(lots, {k: max(v, 0) / 365 for k, v in sold.items()}, dt.datetime(2026, 1, 1))
    assert {r.lot_id: r.usable_qty for r in got} == pytest.approx(expected, abs=1e-6)


def test_movements_explain_stock_changes(spark):
    at = lambda d, h=0: dt.datetime(2025, 3, d, h)
    stock = spark.createDataFrame([("W", "S", at(3), 50.0, 2.0), ("W", "S", at(10), 35.0, 3.0), ("W", "S", at(10), 35.0, 3.0),
                                   ("W", "S", at(17), None, 3.0), ("W", "S", at(24), 40.0, None), ("V", "S", at(3), 9.0, 1.0)],
                                  "warehouse_id string, sku string, snapshot_date timestamp_ntz, on_hand_qty double, unit_cost double")
    moves = [("W", "S", None, at(3), 20.0, None), ("W", "S", at(3), at(9, 5), None, 30.0), ("W", "S", None, at(10), 4.0, 0.0),
             ("W", "S", at(1), at(2), 7.0, 0.0), ("W", "S", None, None, 99.0, 0.0), ("W", "S", at(23), None, 1.0, 0.0)]
    tasks = spark.createDataFrame(moves, "warehouse_id string, sku string, start_time timestamp_ntz, end_time timestamp_ntz, "
                                         "inbound_qty double, outbound_qty double")
    got = [tuple(r)[2:] for r in inventory.stock_flow(stock, tasks).orderBy("snapshot_date").collect()]
    assert got == [(at(10), at(3), 50, 20, 30, 35, -5, -15), (at(24), at(10), 35, 5, 0, 40, 0, None)]


def test_late_parts_hold_up_products(spark):
    day = dt.datetime(2025, 1, 1)
    links = [("A", "B", 2.0, None, day), ("A", "C", 1.0, None, day), ("B", "C", 3.0, 0.0, day), ("B", "C", 3.0, 0.0, day), ("Z", "Y", 1.0, None, day)]
    links = spark.createDataFrame(links, "parent_sku string, component_sku string, quantity_per double, scrap_pct double, valid_from timestamp_ntz")
    due = dt.datetime(2025, 12, 30)
    po = spark.createDataFrame([("C", 10.0, 4.0, due, None), ("C", 5.0, None, due, "Open"), ("B", 9.0, None, due, "CANCELLED"),
                                ("B", 9.0, 9.0, due, "Partial"), ("Y", 1.0, None, dt.datetime(2026, 1, 1), None), ("A", 1.0, None, due, "Open")],
                               "sku string, order_qty double, received_qty double, due_date timestamp_ntz, po_status string")
    feed = spark.createDataFrame([("A", 100.0, day), ("A", 50.0, dt.datetime(2024, 1, 1)), ("A", None, day)], "sku string, revenue double, date timestamp_ntz")
    got = {tuple(r) for r in planning.supply_delays(po, links, feed, "2026-01-01", 2025).collect()}
    assert got == {("C", "A", 11.0, 1, 7.0, 100.0), ("C", "B", 11.0, 1, 3.0, 0.0)}
