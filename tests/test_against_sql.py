"""Every job that SQL can state is compared with its reference SQL in DuckDB,
on the smallest table set and on the odd tables (nulls, copies, repeated keys)."""

import pytest

from chainlens import jobs
from chainlens.operators import demand, explore, finance, inventory, logistics, planning, procurement, production, quality
from chainlens.operators import warehouse
from chainlens.sources import feed, sheets
from chainlens.streaming import tracking
from tests.helpers import assert_frames_match, duck

CASES = {
    "feed_clean_snapshot": (jobs.feed_clean_snapshot, feed.CLEAN_FEED_QUERY_SQL),
    "feed_incremental_ingest": (jobs.feed_incremental_ingest, feed.CLEAN_FEED_QUERY_SQL),
    "fill_nulls_zero": (jobs.fill_nulls_zero, feed.FILL_NULLS_ZERO_SQL),
    "drop_incomplete_rows": (jobs.drop_incomplete_rows, feed.DROP_INCOMPLETE_ROWS_SQL),
    "dedupe_rows": (jobs.dedupe_rows, feed.DEDUPE_ROWS_SQL),
    "filter_date_range": (jobs.filter_date_range, feed.FILTER_DATE_RANGE_SQL),
    "filter_dimensions": (jobs.filter_dimensions, feed.FILTER_DIMENSIONS_SQL),
    "filter_fiscal_periods": (jobs.filter_fiscal_periods, feed.FILTER_FISCAL_PERIODS_SQL),
    "parse_numeric_text": (jobs.parse_numeric_text, feed.PARSE_NUMERIC_TEXT_SQL),
    "parse_date_text": (jobs.parse_date_text, feed.PARSE_DATE_TEXT_SQL),
    "demand_by_month_stream": (jobs.demand_by_month_stream, feed.DEMAND_BY_MONTH_SQL),
    "demand_kpis": (jobs.demand_kpis, demand.DEMAND_KPIS_SQL),
    "demand_volatility": (jobs.demand_volatility, demand.DEMAND_VOLATILITY_SQL),
    "actual_vs_forecast": (jobs.actual_vs_forecast, demand.ACTUAL_VS_FORECAST_SQL),
    "demand_moving_average": (jobs.demand_moving_average, demand.DEMAND_MOVING_AVERAGE_SQL),
    "forecast_metrics": (jobs.forecast_metrics, demand.FORECAST_METRICS_SQL),
    "forecast_metrics_by_product": (jobs.forecast_metrics_by_product, demand.FORECAST_METRICS_BY_PRODUCT_SQL),
    "forecast_worst_products": (jobs.forecast_worst_products, demand.FORECAST_WORST_PRODUCTS_SQL),
    "grouped_measure": (jobs.grouped_measure, explore.GROUPED_MEASURE_SQL),
    "monthly_series": (jobs.monthly_series, explore.MONTHLY_SERIES_SQL),
    "weekly_series": (jobs.weekly_series, explore.WEEKLY_SERIES_SQL),
    "ranked_totals": (jobs.ranked_totals, explore.RANKED_TOTALS_SQL),
    "top_category": (jobs.top_category, explore.TOP_CATEGORY_SQL),
    "inventory_pareto": (jobs.inventory_pareto, explore.INVENTORY_PARETO_SQL),
    "pivot_table": (jobs.pivot_table, explore.PIVOT_TABLE_SQL),
    "histogram_bins": (jobs.histogram_bins, explore.HISTOGRAM_BINS_SQL),
    "box_stats": (jobs.box_stats, explore.BOX_STATS_SQL),
    "business_calendar": (jobs.business_calendar, explore.BUSINESS_CALENDAR_SQL),
    "slow_moving_points": (jobs.slow_moving_points, explore.SLOW_MOVING_POINTS_SQL),
    "filter_options": (jobs.filter_options, explore.FILTER_OPTIONS_SQL),
    "cost_kpis": (jobs.cost_kpis, finance.COST_KPIS_SQL),
    "cost_breakdown": (jobs.cost_breakdown, finance.COST_BREAKDOWN_SQL),
    "margin_trend": (jobs.margin_trend, finance.MARGIN_TREND_SQL),
    "finance_bridge": (jobs.finance_bridge, finance.FINANCE_BRIDGE_SQL),
    "landed_cost": (jobs.landed_cost, finance.LANDED_COST_SQL),
    "cost_to_serve": (jobs.cost_to_serve, finance.COST_TO_SERVE_SQL),
    "cost_to_serve_lowest_margin": (jobs.cost_to_serve_lowest_margin, finance.COST_TO_SERVE_LOWEST_MARGIN_SQL),
    "control_tower": (jobs.control_tower, finance.CONTROL_TOWER_SQL),
    "core_ratios": (jobs.core_ratios, finance.CORE_RATIOS_SQL),
    "inventory_kpis": (jobs.inventory_kpis, inventory.INVENTORY_KPIS_SQL),
    "turnover_trend": (jobs.turnover_trend, inventory.TURNOVER_TREND_SQL),
    "stockout_trend": (jobs.stockout_trend, inventory.STOCKOUT_TREND_SQL),
    "dead_stock": (jobs.dead_stock, inventory.DEAD_STOCK_SQL),
    "abc_xyz": (jobs.abc_xyz, inventory.ABC_XYZ_SQL),
    "abc_xyz_matrix": (jobs.abc_xyz_matrix, inventory.ABC_XYZ_MATRIX_SQL),
    "inventory_risk": (jobs.inventory_risk, inventory.INVENTORY_RISK_SQL),
    "inventory_aging": (jobs.inventory_aging, inventory.INVENTORY_AGING_SQL),
    "inventory_aging_buckets": (jobs.inventory_aging_buckets, inventory.INVENTORY_AGING_BUCKETS_SQL),
    "po_line_current_upsert": (jobs.po_line_current_upsert, procurement.PO_LINE_CURRENT_SQL),
    "procurement_kpis": (jobs.procurement_kpis, procurement.PROCUREMENT_KPIS_SQL),
    "supplier_on_time": (jobs.supplier_on_time, procurement.SUPPLIER_ON_TIME_SQL),
    "supplier_defect_rate": (jobs.supplier_defect_rate, procurement.SUPPLIER_DEFECT_RATE_SQL),
    "supplier_lead_cost": (jobs.supplier_lead_cost, procurement.SUPPLIER_LEAD_COST_SQL),
    "supplier_scorecard": (jobs.supplier_scorecard, procurement.SUPPLIER_SCORECARD_SQL),
    "po_aging": (jobs.po_aging, procurement.PO_AGING_SQL),
    "po_aging_buckets": (jobs.po_aging_buckets, procurement.PO_AGING_BUCKETS_SQL),
    "po_backlog_month_end": (jobs.po_backlog_month_end, procurement.PO_BACKLOG_MONTH_END_SQL),
    "feed_correction_log": (jobs.feed_correction_log, quality.FEED_CORRECTION_LOG_SQL),
    "feed_sku_resolution": (jobs.feed_sku_resolution, quality.FEED_SKU_RESOLUTION_SQL),
    "order_delivery_trace": (jobs.order_delivery_trace, logistics.ORDER_DELIVERY_TRACE_SQL),
    "purchase_line_rule_check": (jobs.purchase_line_rule_check, procurement.PURCHASE_LINE_RULE_CHECK_SQL),
    "integrated_planning_table": (jobs.integrated_planning_table, planning.INTEGRATED_PLANNING_TABLE_SQL),
    "single_currency_statement": (jobs.single_currency_statement, finance.SINGLE_CURRENCY_STATEMENT_SQL),
    "stock_flow_reconciliation": (jobs.stock_flow_reconciliation, inventory.STOCK_FLOW_RECONCILIATION_SQL),
    "contract_compliance": (jobs.contract_compliance, procurement.CONTRACT_COMPLIANCE_SQL),
    "contract_top_ppv": (jobs.contract_top_ppv, procurement.CONTRACT_TOP_PPV_SQL),
    "cost_split_trend": (jobs.cost_split_trend, procurement.COST_SPLIT_TREND_SQL),
    "logistics_kpis": (jobs.logistics_kpis, logistics.LOGISTICS_KPIS_SQL),
    "late_delivery_trend": (jobs.late_delivery_trend, logistics.LATE_DELIVERY_TREND_SQL),
    "shipment_matrix": (jobs.shipment_matrix, logistics.SHIPMENT_MATRIX_SQL),
    "carrier_lane": (jobs.carrier_lane, logistics.CARRIER_LANE_SQL),
    "carrier_lane_top_cost": (jobs.carrier_lane_top_cost, logistics.CARRIER_LANE_TOP_COST_SQL),
    "warehouse_kpis": (jobs.warehouse_kpis, warehouse.WAREHOUSE_KPIS_SQL),
    "warehouse_flow": (jobs.warehouse_flow, warehouse.WAREHOUSE_FLOW_SQL),
    "picking_accuracy": (jobs.picking_accuracy, warehouse.PICKING_ACCURACY_SQL),
    "storage_utilization": (jobs.storage_utilization, warehouse.STORAGE_UTILIZATION_SQL),
    "warehouse_productivity": (jobs.warehouse_productivity, warehouse.WAREHOUSE_PRODUCTIVITY_SQL),
    "warehouse_process": (jobs.warehouse_process, warehouse.WAREHOUSE_PROCESS_SQL),
    "warehouse_process_summary": (jobs.warehouse_process_summary, warehouse.WAREHOUSE_PROCESS_SUMMARY_SQL),
    "production_kpis": (jobs.production_kpis, production.PRODUCTION_KPIS_SQL),
    "capacity_utilization": (jobs.capacity_utilization, production.CAPACITY_UTILIZATION_SQL),
    "defect_trend": (jobs.defect_trend, production.DEFECT_TREND_SQL),
    "plan_vs_actual": (jobs.plan_vs_actual, production.PLAN_VS_ACTUAL_SQL),
    "production_performance": (jobs.production_performance, production.PRODUCTION_PERFORMANCE_SQL),
    "mrp_net_requirements": (jobs.mrp_net_requirements, production.MRP_NET_REQUIREMENTS_SQL),
    "mrp_top_shortages": (jobs.mrp_top_shortages, production.MRP_TOP_SHORTAGES_SQL),
    "feed_quarantine_split": (jobs.feed_quarantine_split, quality.FEED_QUARANTINE_SPLIT_SQL),
    "feed_validation_report": (jobs.feed_validation_report, quality.FEED_VALIDATION_REPORT_SQL),
    "numeric_summary": (jobs.numeric_summary, quality.NUMERIC_SUMMARY_SQL),
    "categorical_summary": (jobs.categorical_summary, quality.CATEGORICAL_SUMMARY_SQL),
    "relationship_health": (jobs.relationship_health, quality.RELATIONSHIP_HEALTH_SQL),
    "shipment_tracking_stream": (jobs.shipment_tracking_stream, tracking.SHIPMENT_TRACKING_SQL),
    "scan_counts_daily_stream": (jobs.scan_counts_daily_stream, tracking.SCAN_COUNTS_DAILY_SQL),
    "stack_sheets": (jobs.stack_sheets, sheets.STACK_SHEETS_SQL),
}

_CONS = {}


def _con(folder):
    if folder not in _CONS:
        _CONS[folder] = duck(folder)
    return _CONS[folder]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    base = f"{data_root}/{folder}"
    assert_frames_match(job(spark, base).toPandas(), _con(base).execute(sql).fetchdf())
