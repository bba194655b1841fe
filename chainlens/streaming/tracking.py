"""Shipment tracking state and daily scan counts from the tracking-scan stream.

Scans arrive in ingestion order, some late and some twice.  Each micro-batch is
compared with the earlier scans of its shipments (keyed by event_id, first arrival
kept; a repeated scan names the same shipment).  It appends the new state of these
shipments, and what they change in the counts per day and event type.  A late scan
therefore lands in its own day and never overrides a newer scan of its shipment, and
a repeated scan changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.functions.ordered import materialize
from chainlens.sources import state
from chainlens.sources.tables import schema_of
from chainlens.streaming.runner import landing_stream, run_available


SHIP_KEY, DAY_KEY, DAY_COUNTS = ["shipment_id"], ["day", "event_type"], ["scans", "shipments"]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id (its first arrival)."""
    w = Window.partitionBy("event_id").orderBy(F.col("ingested_at").asc())
    return events.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def shipment_state(events: DataFrame) -> DataFrame:
    """Per shipment: distinct events, first and last event time, the latest event's type
    (upper-cased; ties by larger event_id) and location, delivered and exception flags."""
    t = F.upper(F.col("event_type"))
    latest = F.struct(F.col("event_time"), F.col("event_id"))
    return events.groupBy("shipment_id").agg(
        F.count_distinct("event_id").alias("events"), F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"), F.max_by(t, latest).alias("last_event_type"),
        F.max_by(F.col("location"), latest).alias("last_location"),
        F.max(t == "DELIVERED").alias("delivered"), F.max(t == "EXCEPTION").alias("exception"))


def daily_scan_counts(events: DataFrame) -> DataFrame:
    """Per (day of event_time, upper-cased event type): distinct scans and shipments."""
    return events.groupBy(F.to_date("event_time").alias("day"), F.upper("event_type").alias("event_type")).agg(
        F.count_distinct("event_id").alias("scans"), F.count_distinct("shipment_id").alias("shipments"))


def track_batch(spark: SparkSession, state_path: str, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of scans.  Scans are laid out by shipment, so only parts with its shipments are read."""
    incoming = materialize(distinct_events(batch))
    before = incoming.limit(0)
    earlier = state.stored(spark, f"{state_path}/events", batch_id, incoming, SHIP_KEY)
    if earlier is not None:
        before = distinct_events(earlier.join(incoming.select(*SHIP_KEY), SHIP_KEY, "left_semi").select(*incoming.columns))
    before = materialize(before)
    after = materialize(distinct_events(before.unionByName(incoming)))
    removed = daily_scan_counts(before).withColumns({c: -F.col(c) for c in DAY_COUNTS})
    changes = daily_scan_counts(after).unionByName(removed).groupBy(*DAY_KEY).agg(*[F.sum(c).alias(c) for c in DAY_COUNTS])
    state.append(shipment_state(after), f"{state_path}/shipments", SHIP_KEY, batch_id)
    state.append(changes, f"{state_path}/daily", DAY_KEY, batch_id)
    # The scans come last: until they are there, the batch can run again from the same state.
    state.append(incoming, f"{state_path}/events", SHIP_KEY, batch_id)


def track_shipments(spark: SparkSession, landing: str, state_path: str, checkpoint: str,
                    files_per_batch: int | None = None) -> None:
    """Run tracking over everything landed so far (resumable from checkpoint)."""
    stream = landing_stream(spark, landing, schema_of("shipment_events"), files_per_batch)
    run_available(stream, checkpoint, lambda df, batch_id: track_batch(spark, state_path, df, batch_id))


def read_shipments(spark: SparkSession, state_path: str) -> DataFrame:
    """The current state of every shipment."""
    return state.latest(spark, f"{state_path}/shipments", SHIP_KEY)


def read_daily(spark: SparkSession, state_path: str) -> DataFrame:
    """Scans and shipments per day and event type."""
    return state.summed(spark, f"{state_path}/daily", DAY_KEY, DAY_COUNTS).where("scans > 0")


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

_EVENTS = """
WITH e AS (SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS _rn FROM shipment_events) WHERE _rn = 1)
"""

# Reference SQL: tracking state per shipment.
SHIPMENT_TRACKING_SQL = _EVENTS + """
SELECT shipment_id, count(DISTINCT event_id) AS events, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time, upper(arg_max_null(event_type, (event_time, event_id))) AS last_event_type,
       arg_max_null(location, (event_time, event_id)) AS last_location, bool_or(upper(event_type) = 'DELIVERED') AS delivered,
       bool_or(upper(event_type) = 'EXCEPTION') AS exception
FROM e GROUP BY shipment_id
"""

# Reference SQL: daily scan counts.
SCAN_COUNTS_DAILY_SQL = _EVENTS + """
SELECT CAST(event_time AS DATE) AS day, upper(event_type) AS event_type, count(DISTINCT event_id) AS scans,
       count(DISTINCT shipment_id) AS shipments FROM e GROUP BY 1, 2
"""
