"""Declared schemas of the operational tables and a reader for a folder of them.

Reading with a declared schema keeps jobs stable when a landing file drifts
(an all-null column would otherwise be inferred with another type) and lets the
Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_S = "string"
_T = "timestamp_ntz"
_D = "double"

FEED_TEXT_COLUMNS = [
    "txn_date", "order_id", "product_name", "sku_code", "category", "supplier", "customer", "region",
    "warehouse", "demand_units", "forecast", "sales", "revenue", "total_cost", "cogs", "avg_inventory",
    "on_hand", "order_date", "received_date", "lead_time_days", "promised_date", "delivery_date",
    "defect_units", "total_units", "freight_cost", "carrier", "route", "shipment_id", "stockout_flag",
    "currency", "uom", "status", "notes",
]

SCHEMAS: dict[str, str] = {
    "feed_rows": "source_file string, sheet string, line_no bigint, loaded_at timestamp_ntz, "
    + ", ".join(f"{c} string" for c in FEED_TEXT_COLUMNS),
    "sku_master": "sku string, product_name string, category string, uom string, standard_cost double, "
    "list_price double, primary_supplier_id string, launch_date timestamp_ntz, active boolean",
    "bom_links": "parent_sku string, component_sku string, quantity_per double, scrap_pct double, "
    "valid_from timestamp_ntz",
    "stock_positions": "snapshot_date timestamp_ntz, warehouse_id string, sku string, on_hand_qty double, "
    "allocated_qty double, open_po_qty double, in_transit_qty double, unit_cost double, "
    "lead_time_days double, service_level double, system_qty double, counted_qty double, "
    "last_movement_at timestamp_ntz",
    "stock_lots": "lot_id string, sku string, warehouse_id string, batch_code string, lot_qty double, "
    "unit_cost double, receipt_date timestamp_ntz, last_movement_date timestamp_ntz, "
    "expiry_date timestamp_ntz, lot_status string",
    "po_lines": "po_id string, po_line int, updated_at timestamp_ntz, supplier_id string, "
    "supplier_name string, sku string, buyer string, order_date timestamp_ntz, due_date timestamp_ntz, "
    "received_date timestamp_ntz, po_status string, order_qty double, received_qty double, "
    "contract_price double, standard_price double, actual_price double, defect_qty double, "
    "quoted_lead_days double, currency string, uom string",
    "shipments": "shipment_id string, order_id string, warehouse_id string, carrier string, origin string, "
    "destination string, route string, region string, incoterm string, ship_date timestamp_ntz, "
    "promised_date timestamp_ntz, delivery_date timestamp_ntz, shipment_status string, "
    "freight_cost double, currency string, weight_kg double, volume_cbm double, distance_miles double",
    "shipment_events": "event_id bigint, shipment_id string, event_type string, event_time timestamp_ntz, "
    "location string, ingested_at timestamp_ntz",
    "warehouse_tasks": "task_id bigint, warehouse_id string, sku string, activity string, worker_id string, "
    "team string, dock_time timestamp_ntz, putaway_time timestamp_ntz, start_time timestamp_ntz, "
    "end_time timestamp_ntz, picks double, accurate_picks double, inbound_qty double, "
    "outbound_qty double, space_used_cbm double, space_capacity_cbm double, system_qty double, "
    "cycle_count_qty double",
    "production_runs": "run_id bigint, production_order string, plant string, line string, sku string, "
    "production_date timestamp_ntz, planned_qty double, produced_qty double, good_qty double, "
    "scrap_qty double, defective_units double, capacity_hours double, max_capacity_hours double, "
    "downtime_hours double, planned_time_hours double, run_time_hours double, scheduled_qty double",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one operational table from a folder of Parquet tables with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(base_dir, name))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact copies once (nulls equal), as a hash aggregate with map-side combine."""
    return df.dropDuplicates()
