"""Ready-to-run jobs over a folder of the operational Parquet tables.

Each function takes (spark, base_dir), reads the tables it needs from
base_dir and returns the result DataFrame.  Most of the work runs when the caller
acts on it; jobs that write tables, run streams or cut a long plan do so at once.
Parameters are the business defaults; the operators in
chainlens.operators take them as arguments for other values.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators import (
    bom,
    cleaning,
    demand,
    explore,
    filters,
    finance,
    inventory,
    logistics,
    planning,
    procurement,
    production,
    quality,
    warehouse,
)
from chainlens.plans import batch, bundle, kpis, packs
from chainlens.functions.ordered import materialize
from chainlens.session import work_dir
from chainlens.sources import feed as feed_src
from chainlens.sources import catalog, conform, orders, sheets, snapshot, state, workbooks
from chainlens.sources.tables import read_table, table_path
from chainlens.streaming import feed_stream, tracking

AS_OF = "2026-01-01"
FILTER_ROLES = ["product", "sku", "category", "supplier", "customer", "region", "warehouse", "carrier", "route",
                "currency", "uom", "order_status"]


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return feed_src.clean_feed(spark, base)


def _po(spark: SparkSession, base: str) -> DataFrame:
    return procurement.current_po_lines(read_table(spark, base, "po_lines"))


def _ships(spark: SparkSession, base: str) -> DataFrame:
    return logistics.distinct_shipments(read_table(spark, base, "shipments"))


# ------------------------------------------------------------------ cleaning


def clean_feed(spark: SparkSession, base: str) -> DataFrame:
    return _feed(spark, base)


def fill_nulls_zero(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.fill_zero(_feed(spark, base))


def fill_forward(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.fill_forward(_shared_feed(spark, base), feed_src.LINE_KEY)


def fill_median_mode(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.fill_median_mode(_shared_feed(spark, base), keep=feed_src.LANDING_COLUMNS)


def dedupe_rows(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.dedupe_rows(_feed(spark, base), feed_src.BUSINESS_COLUMNS, feed_src.LINE_KEY)


def drop_incomplete_rows(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.drop_incomplete_rows(_feed(spark, base))


# ------------------------------------------------------------------ filters


def filter_date_range(spark: SparkSession, base: str) -> DataFrame:
    return filters.filter_date_range(_feed(spark, base), "2024-01-01", "2024-06-30")


def filter_dimensions(spark: SparkSession, base: str) -> DataFrame:
    return filters.filter_dimensions(_feed(spark, base), {
        "region": ["Northvale", "Eastmere"], "carrier": ["SwiftLane", "RouteMax"], "currency": ["BDT", "USD"]})


def filter_fiscal_periods(spark: SparkSession, base: str) -> DataFrame:
    return filters.filter_fiscal_periods(_feed(spark, base), ["2024-03", "2025-11"])


def filter_stockout_risk_rows(spark: SparkSession, base: str) -> DataFrame:
    f = _feed(spark, base)
    return filters.filter_stockout_risk_rows(f, inventory.inventory_risk(f))


def filter_abc_xyz_rows(spark: SparkSession, base: str) -> DataFrame:
    f = _feed(spark, base)
    return filters.filter_abc_xyz_rows(f, inventory.abc_xyz(f), ["AX", "AY", "AZ"])


def filter_options(spark: SparkSession, base: str) -> DataFrame:
    return explore.filter_options(_feed(spark, base), FILTER_ROLES)


def business_calendar(spark: SparkSession, base: str) -> DataFrame:
    return explore.business_calendar(_feed(spark, base))


# ------------------------------------------------------------------ demand


def demand_kpis(spark: SparkSession, base: str) -> DataFrame:
    return demand.demand_kpis(_feed(spark, base))


def demand_volatility(spark: SparkSession, base: str) -> DataFrame:
    return demand.demand_volatility(_feed(spark, base))


def actual_vs_forecast(spark: SparkSession, base: str) -> DataFrame:
    return demand.actual_vs_forecast(_feed(spark, base))


def demand_moving_average(spark: SparkSession, base: str) -> DataFrame:
    return demand.demand_moving_average(_feed(spark, base))


def forecast_metrics(spark: SparkSession, base: str) -> DataFrame:
    return demand.forecast_metrics(_feed(spark, base))


def forecast_metrics_by_product(spark: SparkSession, base: str) -> DataFrame:
    return demand.forecast_metrics_by_product(_feed(spark, base))


def forecast_worst_products(spark: SparkSession, base: str) -> DataFrame:
    return demand.forecast_worst_products(_feed(spark, base))


def forecast_moving_average(spark: SparkSession, base: str) -> DataFrame:
    return demand.forecast_moving_average(_feed(spark, base))


def forecast_seasonal_naive(spark: SparkSession, base: str) -> DataFrame:
    return demand.forecast_seasonal_naive(_feed(spark, base))


def forecast_exp_smoothing(spark: SparkSession, base: str) -> DataFrame:
    return demand.forecast_exp_smoothing(_feed(spark, base))


def forecast_method_comparison(spark: SparkSession, base: str) -> DataFrame:
    return demand.compare_forecast_methods(_feed(spark, base))


# ------------------------------------------------------------------ exploration


def grouped_measure(spark: SparkSession, base: str) -> DataFrame:
    return explore.grouped_measure(_feed(spark, base), x="region", color="carrier", y="revenue", agg="sum")


def monthly_series(spark: SparkSession, base: str) -> DataFrame:
    return explore.period_series(_feed(spark, base), "date", "demand", "month")


def weekly_series(spark: SparkSession, base: str) -> DataFrame:
    return explore.period_series(_feed(spark, base), "date", "demand", "week")


def ranked_totals(spark: SparkSession, base: str) -> DataFrame:
    return explore.ranked_totals(_feed(spark, base), "supplier", "cost")


def top_category(spark: SparkSession, base: str) -> DataFrame:
    return explore.top_category(_feed(spark, base), "product", "cost")


def inventory_pareto(spark: SparkSession, base: str) -> DataFrame:
    return explore.pareto(_feed(spark, base), "sku", "inventory")


def pivot_table(spark: SparkSession, base: str) -> DataFrame:
    return explore.pivot_table(_feed(spark, base), "warehouse", "category", "revenue", "sum")


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    return explore.correlation_matrix(_feed(spark, base))


def histogram_bins(spark: SparkSession, base: str) -> DataFrame:
    return explore.histogram_bins(_feed(spark, base), "shipment_cost", 25)


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    return explore.box_stats(_feed(spark, base), "lead_time", "carrier")


def slow_moving_points(spark: SparkSession, base: str) -> DataFrame:
    return explore.scatter_points(_feed(spark, base), ["source_file", "sheet", "line_no", "sku"], "inventory", "demand")


def approx_distinct_customers(spark: SparkSession, base: str) -> DataFrame:
    f = _feed(spark, base)
    f = f.filter(F.col("region").isNotNull() & F.col("customer").isNotNull() & F.col("date").isNotNull()) \
        .withColumn("period", F.trunc(F.to_date("date"), "month"))
    return explore.approx_distinct(f, ["region", "period"], "customer").withColumnRenamed("estimate", "customers")


# ------------------------------------------------------------------ cost and finance


def cost_kpis(spark: SparkSession, base: str) -> DataFrame:
    return finance.cost_kpis(_feed(spark, base))


def cost_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return finance.cost_breakdown(_feed(spark, base))


def cost_split_trend(spark: SparkSession, base: str) -> DataFrame:
    return finance.cost_split_trend(_po(spark, base), read_table(spark, base, "shipments"))


def margin_trend(spark: SparkSession, base: str) -> DataFrame:
    return finance.margin_trend(_feed(spark, base))


def finance_bridge(spark: SparkSession, base: str) -> DataFrame:
    return finance.finance_bridge(_feed(spark, base))


def landed_cost(spark: SparkSession, base: str) -> DataFrame:
    return finance.landed_cost(_feed(spark, base), "Units")


def cost_to_serve(spark: SparkSession, base: str) -> DataFrame:
    return finance.cost_to_serve(finance.landed_cost(_feed(spark, base)))


def cost_to_serve_lowest_margin(spark: SparkSession, base: str) -> DataFrame:
    return finance.cost_to_serve_lowest_margin(finance.cost_to_serve(finance.landed_cost(_feed(spark, base))))


def control_tower(spark: SparkSession, base: str) -> DataFrame:
    return finance.control_tower(_feed(spark, base))


def core_ratios(spark: SparkSession, base: str) -> DataFrame:
    return finance.core_ratios(_feed(spark, base))


#: Taka for one unit of each currency.
TAKA_RATES = {"BDT": 1.0, "USD": 117.5, "EUR": 128.2}


def single_currency_statement(spark: SparkSession, base: str, rates: dict[str, float] | None = None) -> DataFrame:
    """Write the rows that have no rate; return the monthly statement."""
    statement, unconverted = finance.single_currency(_feed(spark, base), read_table(spark, base, "shipments"), rates or TAKA_RATES)
    unconverted.write.parquet(f"{work_dir(spark, 'single_currency_statement')}/unconverted")
    return statement


# ------------------------------------------------------------------ inventory


def inventory_kpis(spark: SparkSession, base: str) -> DataFrame:
    return inventory.inventory_kpis(_feed(spark, base))


def turnover_trend(spark: SparkSession, base: str) -> DataFrame:
    return inventory.turnover_trend(_feed(spark, base))


def stockout_trend(spark: SparkSession, base: str) -> DataFrame:
    return inventory.stockout_trend(_feed(spark, base))


def dead_stock(spark: SparkSession, base: str) -> DataFrame:
    return inventory.dead_stock(read_table(spark, base, "stock_positions"), f"{AS_OF} 00:00:00", 90)


def abc_xyz(spark: SparkSession, base: str) -> DataFrame:
    return inventory.abc_xyz(_feed(spark, base))


def abc_xyz_matrix(spark: SparkSession, base: str) -> DataFrame:
    return inventory.abc_xyz_matrix(inventory.abc_xyz(_feed(spark, base)))


def inventory_risk(spark: SparkSession, base: str) -> DataFrame:
    return inventory.inventory_risk(_feed(spark, base))


def inventory_aging(spark: SparkSession, base: str) -> DataFrame:
    return inventory.inventory_aging(read_table(spark, base, "stock_lots"), AS_OF)


def stock_flow_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return inventory.stock_flow(read_table(spark, base, "stock_positions"), _tasks(spark, base))


def expiry_exposure(spark: SparkSession, base: str) -> DataFrame:
    return inventory.expiry_exposure(read_table(spark, base, "stock_lots"), _feed(spark, base), AS_OF)


def inventory_aging_buckets(spark: SparkSession, base: str) -> DataFrame:
    return inventory.inventory_aging_buckets(inventory.inventory_aging(read_table(spark, base, "stock_lots"), AS_OF))


def scenario_compare(spark: SparkSession, base: str) -> DataFrame:
    return inventory.scenario_compare(_feed(spark, base))


def replenishment_plan(spark: SparkSession, base: str) -> DataFrame:
    return inventory.replenishment_plan(_feed(spark, base), read_table(spark, base, "stock_positions"))


def approx_stock_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return inventory.approx_stock_quantiles(read_table(spark, base, "stock_positions"))


# ------------------------------------------------------------------ procurement


def po_line_current(spark: SparkSession, base: str) -> DataFrame:
    return _po(spark, base)


def procurement_kpis(spark: SparkSession, base: str) -> DataFrame:
    return procurement.procurement_kpis(_po(spark, base))


def supplier_on_time(spark: SparkSession, base: str) -> DataFrame:
    return procurement.supplier_on_time(_po(spark, base))


def supplier_defect_rate(spark: SparkSession, base: str) -> DataFrame:
    return procurement.supplier_defect_rate(_po(spark, base))


def supplier_lead_cost(spark: SparkSession, base: str) -> DataFrame:
    return procurement.supplier_lead_cost(_po(spark, base))


def supplier_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return procurement.supplier_scorecard(_po(spark, base))


def po_aging(spark: SparkSession, base: str) -> DataFrame:
    return procurement.po_aging(_po(spark, base), AS_OF)


def po_aging_buckets(spark: SparkSession, base: str) -> DataFrame:
    return procurement.po_aging_buckets(procurement.po_aging(_po(spark, base), AS_OF))


def po_backlog_month_end(spark: SparkSession, base: str) -> DataFrame:
    return procurement.backlog_at_month_ends(read_table(spark, base, "po_lines"))


def purchase_line_rule_check(spark: SparkSession, base: str) -> DataFrame:
    """Write the lines that break no rule; return every broken rule by line."""
    out = work_dir(spark, "purchase_line_rule_check")
    lines = materialize(procurement.checked_lines(_po(spark, base), read_table(spark, base, "sku_master")))
    lines.where(F.size("broken") == 0).drop("broken").write.parquet(f"{out}/sound_lines")
    return lines.select(*procurement.PO_KEY, F.inline("broken"))


def contract_compliance(spark: SparkSession, base: str) -> DataFrame:
    return procurement.contract_compliance(_po(spark, base))


def contract_top_ppv(spark: SparkSession, base: str) -> DataFrame:
    return procurement.contract_top_ppv(procurement.contract_compliance(_po(spark, base)))


# ------------------------------------------------------------------ logistics


def logistics_kpis(spark: SparkSession, base: str) -> DataFrame:
    return logistics.logistics_kpis(_ships(spark, base))


def late_delivery_trend(spark: SparkSession, base: str) -> DataFrame:
    return logistics.late_delivery_trend(_ships(spark, base))


def shipment_matrix(spark: SparkSession, base: str) -> DataFrame:
    return logistics.shipment_matrix(_ships(spark, base))


def carrier_lane(spark: SparkSession, base: str) -> DataFrame:
    return logistics.carrier_lane(_ships(spark, base))


def carrier_lane_top_cost(spark: SparkSession, base: str) -> DataFrame:
    return logistics.carrier_lane_top_cost(logistics.carrier_lane(_ships(spark, base)))


def order_delivery_trace(spark: SparkSession, base: str) -> DataFrame:
    return logistics.order_delivery_trace(_feed(spark, base), read_table(spark, base, "shipments"),
                                          read_table(spark, base, "shipment_events"))


# ------------------------------------------------------------------ warehouse


def _tasks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "warehouse_tasks")


def warehouse_kpis(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.warehouse_kpis(_tasks(spark, base))


def warehouse_flow(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.warehouse_flow(_tasks(spark, base))


def picking_accuracy(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.picking_accuracy(_tasks(spark, base))


def storage_utilization(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.storage_utilization(_tasks(spark, base))


def warehouse_productivity(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.warehouse_productivity(_tasks(spark, base))


def warehouse_process(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.warehouse_process(_tasks(spark, base), 24.0)


def warehouse_process_summary(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.warehouse_process_summary(warehouse.warehouse_process(_tasks(spark, base), 24.0))


# ------------------------------------------------------------------ production


def _runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "production_runs")


def production_kpis(spark: SparkSession, base: str) -> DataFrame:
    return production.production_kpis(_runs(spark, base))


def capacity_utilization(spark: SparkSession, base: str) -> DataFrame:
    return production.capacity_utilization(_runs(spark, base))


def defect_trend(spark: SparkSession, base: str) -> DataFrame:
    return production.defect_trend(_runs(spark, base))


def plan_vs_actual(spark: SparkSession, base: str) -> DataFrame:
    return production.plan_vs_actual(_runs(spark, base))


def production_performance(spark: SparkSession, base: str) -> DataFrame:
    return production.production_performance(_runs(spark, base))


def mrp_net_requirements(spark: SparkSession, base: str) -> DataFrame:
    return production.mrp_net_requirements(_feed(spark, base))


def mrp_top_shortages(spark: SparkSession, base: str) -> DataFrame:
    return production.mrp_top_shortages(production.mrp_net_requirements(_feed(spark, base)))


# ------------------------------------------------------------------ quality


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    return quality.column_profile(feed_src.read_landed(spark, base), ["loaded_at", "source_file", "sheet", "line_no"])


def quality_summary(spark: SparkSession, base: str) -> DataFrame:
    return quality.quality_summary(_feed(spark, base), feed_src.BUSINESS_COLUMNS)


def numeric_summary(spark: SparkSession, base: str) -> DataFrame:
    return quality.numeric_summary(_feed(spark, base), feed_src.NUMBER_COLUMNS)


def categorical_summary(spark: SparkSession, base: str) -> DataFrame:
    f = _feed(spark, base)
    texts = [x.name for x in f.schema.fields if x.dataType.typeName() == "string"]
    return quality.categorical_summary(f, texts, 20)


def mapping_coverage(spark: SparkSession, base: str) -> DataFrame:
    return quality.mapping_coverage(feed_src.current_raw_lines(spark, base))


def parse_numeric_text(spark: SparkSession, base: str) -> DataFrame:
    return quality.parse_numeric_text(feed_src.read_landed(spark, base))


def parse_date_text(spark: SparkSession, base: str) -> DataFrame:
    return quality.parse_date_text(feed_src.read_landed(spark, base))


def infer_column_types(spark: SparkSession, base: str) -> DataFrame:
    return quality.infer_column_types(feed_src.read_landed(spark, base), skip=["source_file", "sheet"])


def feed_correction_log(spark: SparkSession, base: str) -> DataFrame:
    return quality.correction_log(feed_src.read_landed(spark, base))


def feed_sku_resolution(spark: SparkSession, base: str) -> DataFrame:
    return quality.resolve_skus(_feed(spark, base), read_table(spark, base, "sku_master"))


def relationship_health(spark: SparkSession, base: str) -> DataFrame:
    t = {n: read_table(spark, base, n) for n in ["feed_rows", "sku_master", "po_lines", "stock_positions",
                                                  "stock_lots", "warehouse_tasks", "production_runs", "bom_links",
                                                  "shipments", "shipment_events"]}
    sources = [
        ("sku", "feed_rows.sku_code", t["feed_rows"].select("sku_code")),
        ("sku", "po_lines.sku", t["po_lines"].select("sku")),
        ("sku", "stock_positions.sku", t["stock_positions"].select("sku")),
        ("sku", "stock_lots.sku", t["stock_lots"].select("sku")),
        ("sku", "warehouse_tasks.sku", t["warehouse_tasks"].select("sku")),
        ("sku", "production_runs.sku", t["production_runs"].select("sku")),
        ("sku", "bom_links.parent_sku", t["bom_links"].select("parent_sku")),
        ("sku", "bom_links.component_sku", t["bom_links"].select("component_sku")),
        ("shipment_id", "feed_rows.shipment_id", t["feed_rows"].select("shipment_id")),
        ("shipment_id", "shipment_events.shipment_id", t["shipment_events"].select("shipment_id")),
        ("order_id", "shipments.order_id", t["shipments"].select("order_id")),
    ]
    refs = {"sku": t["sku_master"].select("sku"), "shipment_id": t["shipments"].select("shipment_id"),
            "order_id": t["feed_rows"].select("order_id")}
    return quality.relationship_health(sources, refs)


# ------------------------------------------------------------------ KPI snapshot and packs


def _shared_feed(spark: SparkSession, base: str) -> DataFrame:
    """The clean feed written once to the checkpoint folder, for jobs that read it several times."""
    return materialize(_feed(spark, base))


def _kpi_modules(spark: SparkSession, base: str, f: DataFrame) -> list[tuple[str, DataFrame]]:
    return [("Demand", demand.demand_kpis(f)), ("Inventory", inventory.inventory_kpis(f)),
            ("Procurement", procurement.procurement_kpis(_po(spark, base))),
            ("Logistics", logistics.logistics_kpis(_ships(spark, base))),
            ("Warehouse", warehouse.warehouse_kpis(_tasks(spark, base))),
            ("Production", production.production_kpis(_runs(spark, base))), ("Cost", finance.cost_kpis(f))]


def kpi_snapshot(spark: SparkSession, base: str, feed: DataFrame | None = None) -> DataFrame:
    """All KPI sets; feed is the clean feed if the caller has written it already."""
    return kpis.kpi_snapshot(_kpi_modules(spark, base, _shared_feed(spark, base) if feed is None else feed))


def pack_data_quality(spark: SparkSession, base: str) -> DataFrame:
    cur = materialize(feed_src.current_raw_lines(spark, base))
    f = feed_src.clean_feed(spark, base, cur)
    return packs.run_pack([
        ("quality_summary", quality.quality_summary(f, feed_src.BUSINESS_COLUMNS),
         {"duplicate_rows": F.max("duplicate_rows")}),
        ("feed_validation_report", quality.validation_report(cur), {"issue_rows": packs.total("rows")}),
        ("feed_quarantine_split", quality.quarantined(quality.quarantine_reasons(cur)), {"failed_rows": F.count(F.lit(1))}),
        ("business_calendar", explore.business_calendar(f), {"working_days": packs.count_true("working_day")}),
    ])


def _risk_figures(full: bool) -> dict:
    figs = {"items_at_risk": packs.count_true("at_risk"), "excess_value": packs.total("excess_value")}
    if full:
        figs["avg_days_to_stockout"] = packs.mean_or_zero("days_to_stockout")
        figs["safety_stock"] = packs.total("safety_stock")
    return figs


def pack_inventory_planning(spark: SparkSession, base: str) -> DataFrame:
    f = _shared_feed(spark, base)
    aged = inventory.inventory_aging(read_table(spark, base, "stock_lots"), AS_OF)
    return packs.run_pack([
        ("inventory_risk", inventory.inventory_risk(f), _risk_figures(True)),
        ("abc_xyz", inventory.abc_xyz(f), {"classes": F.count_distinct("abc_xyz")}),
        ("inventory_aging", aged, {"obsolete_value": F.coalesce(F.sum(F.when(F.col("obsolete"), F.col("value"))),
                                                                F.lit(0.0))}),
    ])


def pack_demand(spark: SparkSession, base: str) -> DataFrame:
    return packs.run_pack([
        ("forecast_moving_average", demand.forecast_moving_average(_feed(spark, base)),
         {"items": packs.distinct_with_null("sku"), "periods": F.count_distinct("period"),
          "forecast": packs.total("forecast")}),
        ("kpi_snapshot", kpi_snapshot(spark, base), {"metrics": F.count(F.lit(1))}),
    ])


def pack_procurement(spark: SparkSession, base: str) -> DataFrame:
    return packs.run_pack([
        ("contract_compliance", procurement.contract_compliance(_po(spark, base)),
         {"ppv": packs.total("ppv"), "off_contract_spend": packs.total("off_contract_spend"),
          "compliance_pct": packs.mean_or_zero("compliance_pct")}),
        ("kpi_snapshot", kpi_snapshot(spark, base), {"metrics": F.count(F.lit(1))}),
    ])


def pack_operations(spark: SparkSession, base: str) -> DataFrame:
    f = _shared_feed(spark, base)
    return packs.run_pack([
        ("kpi_snapshot", kpi_snapshot(spark, base, f), {"metrics": F.count(F.lit(1))}),
        ("warehouse_process", warehouse.warehouse_process(_tasks(spark, base)),
         {"sla_breaches": packs.count_true("sla_breach")}),
        ("landed_cost", finance.landed_cost(f), {"allocated_freight": packs.total("allocated_freight")}),
        ("mrp_net_requirements", production.mrp_net_requirements(f),
         {"components_short": packs.count_true("shortage"), "net_requirement": packs.total("net_requirement"),
          "avg_lead_time": packs.mean_or_zero("lead_time")}),
    ])


def pack_inventory_exceptions(spark: SparkSession, base: str) -> DataFrame:
    f = _shared_feed(spark, base)
    return packs.run_pack([
        ("inventory_risk", inventory.inventory_risk(f), _risk_figures(False)),
        ("abc_xyz", inventory.abc_xyz(f), {"classes": F.count_distinct("abc_xyz")}),
        ("feed_quarantine_split", quality.quarantined(quality.judged_lines(feed_src.read_landed(spark, base))),
         {"failed_rows": F.count(F.lit(1))}),
    ])


#: A planner's pack: operators with the parameters that differ from their defaults.
PLANNER_PACK = {
    "inventory_risk": {"z": 2.05, "lead_factor": 1.2},
    "forecast_moving_average": {"periods": 6, "window": 4},
    "inventory_aging": {"as_of": "2025-07-01"},
    "warehouse_process": {"sla_hours": 48.0},
}
#: What the caller changes in it unless told otherwise.
PLANNER_CHOICES = {"inventory_risk": {"z": 2.33}, "forecast_moving_average": {"periods": 12}}


def pack_operators(spark: SparkSession, base: str) -> packs.Operators:
    """The operators that packs can be made of, over the tables of base."""
    def inventory_risk(z: float = 1.65, uplift: float = 0.0, lead_factor: float = 1.0) -> DataFrame:
        return inventory.inventory_risk(_feed(spark, base), z, uplift, lead_factor)

    def forecast_moving_average(periods: int = 6, window: int = 3) -> DataFrame:
        return demand.forecast(_feed(spark, base), "moving_average", periods, window)

    def inventory_aging(as_of: str = AS_OF) -> DataFrame:
        return inventory.inventory_aging(read_table(spark, base, "stock_lots"), as_of)

    def warehouse_process(sla_hours: float = 24.0) -> DataFrame:
        return warehouse.warehouse_process(_tasks(spark, base), sla_hours)

    return {
        "inventory_risk": (inventory_risk, {"items_at_risk": packs.count_true("at_risk"), "safety_stock": packs.total("safety_stock")}),
        "forecast_moving_average": (forecast_moving_average, {"periods": F.count_distinct("period"),
                                                              "forecast": packs.total("forecast")}),
        "inventory_aging": (inventory_aging, {"obsolete_value": F.coalesce(F.sum(F.when(F.col("obsolete"), F.col("value"))),
                                                                           F.lit(0.0))}),
        "warehouse_process": (warehouse_process, {"sla_breaches": packs.count_true("sla_breach")}),
    }


def custom_pack_run(spark: SparkSession, base: str, pack: dict | None = None, choices: dict | None = None) -> DataFrame:
    """A pack of the caller's own; without one, the planner's pack."""
    if pack is None:
        pack, choices = PLANNER_PACK, PLANNER_CHOICES if choices is None else choices
    return packs.run_custom_pack(pack_operators(spark, base), pack, choices or {})


# ------------------------------------------------------------------ materials


def _on_hand(spark: SparkSession, base: str) -> DataFrame:
    return inventory.latest_positions(read_table(spark, base, "stock_positions")).groupBy("sku").agg(
        F.sum(F.coalesce(F.col("on_hand_qty"), F.lit(0.0))).alias("on_hand"))


def bom_explosion(spark: SparkSession, base: str) -> DataFrame:
    f = _feed(spark, base)
    independent = f.filter(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.coalesce(F.sum("demand"), F.lit(0.0)).alias("independent"))
    return bom.bom_explosion(independent, read_table(spark, base, "bom_links"), _on_hand(spark, base))


def integrated_planning_table(spark: SparkSession, base: str) -> DataFrame:
    """Write the wide table that planners start from; return it."""
    out = work_dir(spark, "integrated_planning_table")
    planning.integrated_table(_feed(spark, base), _po(spark, base), _runs(spark, base), _tasks(spark, base),
                              read_table(spark, base, "stock_positions")).write.parquet(out)
    return spark.read.parquet(out)


def supply_delay_impact(spark: SparkSession, base: str) -> DataFrame:
    return planning.supply_delays(_po(spark, base), read_table(spark, base, "bom_links"), _feed(spark, base), AS_OF, 2025)


def mrp_monthly_plan(spark: SparkSession, base: str) -> DataFrame:
    """The production and purchasing plan for the first half of 2026."""
    return planning.monthly_plan(
        demand.forecast_moving_average(_feed(spark, base)), read_table(spark, base, "bom_links"), _on_hand(spark, base),
        planning.open_receipts(_po(spark, base)), first_month=AS_OF, months=6)


# ------------------------------------------------------------------ sheets, snapshots and writes


def stack_sheets(spark: SparkSession, base: str) -> DataFrame:
    return sheets.stack_sheets({"po_lines": read_table(spark, base, "po_lines"),
                                "shipments": read_table(spark, base, "shipments")})


def feed_clean_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean feed as a snapshot partitioned by month of date; return the snapshot."""
    out = work_dir(spark, "feed_clean_snapshot")
    clean = _feed(spark, base).withColumn("snapshot_month", F.date_format("date", "yyyy-MM"))
    meta = snapshot.write_snapshot(clean, f"{out}/table", partition_by="snapshot_month")
    spark.createDataFrame([(meta["rows"], meta["columns"])], "rows bigint, columns bigint") \
        .write.parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/table").select(*feed_src.CLEAN_COLUMNS)


def feed_quarantine_split(spark: SparkSession, base: str) -> DataFrame:
    """Write passing lines to the clean table and quarantined lines to their own table."""
    out = work_dir(spark, "feed_quarantine_split")
    passing, quarantined = quality.quarantine_split(feed_src.read_landed(spark, base))
    feed_src.parse_lines(passing).write.parquet(f"{out}/clean")
    quarantined.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def feed_validation_report(spark: SparkSession, base: str) -> DataFrame:
    """Write the validation report; return it."""
    out = work_dir(spark, "feed_validation_report")
    quality.validation_report(feed_src.current_raw_lines(spark, base)).write.parquet(out)
    return spark.read.parquet(out)


def po_line_current_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the extract into the current-state table keyed by (po_id, po_line)."""
    path = work_dir(spark, "po_line_current")
    extract = read_table(spark, base, "po_lines")
    return state.upsert_latest(spark, path, extract, procurement.PO_KEY, "updated_at")


def feed_incremental_ingest(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "feed_incremental_ingest")
    feed_stream.ingest_feed(spark, table_path(base, "feed_rows"), f"{root}/state", f"{root}/checkpoint")
    return feed_stream.read_lines(spark, f"{root}/state").select(*feed_src.CLEAN_COLUMNS)


def demand_by_month_stream(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "demand_by_month_stream")
    feed_stream.ingest_feed(spark, table_path(base, "feed_rows"), f"{root}/state", f"{root}/checkpoint",
                            with_monthly=True)
    return feed_stream.read_monthly(spark, f"{root}/state").select("sku", "period", "demand",
                                                                   F.col("lines").cast("bigint"))


def shipment_tracking_stream(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "shipment_tracking_stream")
    tracking.track_shipments(spark, table_path(base, "shipment_events"), f"{root}/state", f"{root}/checkpoint")
    return tracking.read_shipments(spark, f"{root}/state")


def scan_counts_daily_stream(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "scan_counts_daily_stream")
    tracking.track_shipments(spark, table_path(base, "shipment_events"), f"{root}/state", f"{root}/checkpoint")
    return tracking.read_daily(spark, f"{root}/state")


#: How each table is cleaned by clean_tables_run.
CLEANING = {
    "feed_rows": cleaning.CleanOptions(convert=True, drop_duplicates=True, keep_text=("source_file", "sheet")),
    "po_lines": cleaning.CleanOptions(drop_duplicates=True, missing="median_mode"),
    "shipments": cleaning.CleanOptions(drop_duplicates=True, missing="zero"),
    "stock_lots": cleaning.CleanOptions(drop_duplicates=True, missing="drop"),
    "warehouse_tasks": cleaning.CleanOptions(missing="forward", order_by=("task_id",)),
    "production_runs": cleaning.CleanOptions(),
}


def clean_tables_run(spark: SparkSession, base: str) -> DataFrame:
    """Write every table cleaned by its options; return what each column was missing before and after."""
    out, reports = work_dir(spark, "clean_tables"), []
    for name, options in CLEANING.items():
        table = read_table(spark, base, name)
        cleaning.clean_table(table, options).write.parquet(f"{out}/{name}")
        reports.append(cleaning.cleaning_report(name, table, spark.read.parquet(f"{out}/{name}")))
    return reduce(DataFrame.unionByName, reports)


def snapshot_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Save cleaned tables as named snapshots, replacing one by its current state; return the catalogue."""
    database = f"snapshots_{uuid.uuid4().hex}"
    catalog.save(_feed(spark, base), database, "Clean feed")
    catalog.save(read_table(spark, base, "shipments"), database, " Shipments (all) ")
    catalog.save(read_table(spark, base, "po_lines"), database, "PO lines / current")
    catalog.save(_po(spark, base), database, "PO lines / current")
    return catalog.listing(spark, database)


def workbook_order_load(spark: SparkSession, base: str) -> DataFrame:
    """Write the order lines of all landed workbooks, the headings taken and what was skipped; return the lines."""
    out = work_dir(spark, "workbook_orders")
    loaded = orders.load_orders(workbooks.latest_files(read_table(spark, base, "workbook_files")))
    for name, table in loaded._asdict().items():
        table.write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/lines")


def mapped_source_union(spark: SparkSession, base: str) -> DataFrame:
    """Stack four tables under shared roles; the report on their columns is written beside the rows."""
    out = work_dir(spark, "mapped_sources")
    rows, report = conform.union_by_role(
        {name: read_table(spark, base, name) for name in ["po_lines", "stock_lots", "production_runs", "shipments"]},
        template={"date": "order_date", "lot_quantity": "good_qty"},
        choices={"po_lines": {"date": "due_date", "cost": "actual_price"}})
    rows.write.parquet(f"{out}/rows")
    report.write.parquet(f"{out}/columns")
    return spark.read.parquet(f"{out}/rows")


def report_bundle_export(spark: SparkSession, base: str) -> DataFrame:
    """Write the standard analysis bundle and return its manifest."""
    f = _shared_feed(spark, base)
    cur = feed_src.current_raw_lines(spark, base)
    po = _po(spark, base)
    tables = {
        "feed_clean_snapshot": f,
        "column_profile": column_profile(spark, base),
        "quality_summary": quality.quality_summary(f, feed_src.BUSINESS_COLUMNS),
        "feed_validation_report": quality.validation_report(cur),
        "feed_quarantine_split": quality.quarantined(quality.judged_lines(feed_src.read_landed(spark, base))),
        "forecast_moving_average": demand.forecast_moving_average(f),
        "inventory_aging": inventory.inventory_aging(read_table(spark, base, "stock_lots"), AS_OF),
        "contract_compliance": procurement.contract_compliance(po),
        "landed_cost": finance.landed_cost(f),
        "mrp_net_requirements": production.mrp_net_requirements(f),
        "kpi_snapshot": kpi_snapshot(spark, base, f),
    }
    return bundle.write_bundle(spark, work_dir(spark, "report_bundle"), tables)


def batch_analyze_run(spark: SparkSession, base: str) -> DataFrame:
    """The batch analysis run with no filters; returns the manifest of written tables."""
    return batch.analyze(spark, base, work_dir(spark, "batch_analyze"), kpis=lambda clean: kpi_snapshot(spark, base, clean))
