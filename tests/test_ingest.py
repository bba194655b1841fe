"""Landing, restart and merge behaviour of the incremental jobs, on the smallest tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chainlens.operators.procurement import current_po_lines
from chainlens.sources import feed
from chainlens.sources.tables import read_table
from chainlens.streaming import tracking
from tests.helpers import assert_frames_match


def _land_in_parts(df, folder, key, parts):
    """Write a table as several landing files in arrival (key) order."""
    k = df.withColumn("_k", F.unix_micros(F.col(key).cast("timestamp")).cast("double"))
    bounds = k.approxQuantile("_k", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("_k") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("_k") <= edges[i + 1])
        k.filter(cond).drop("_k").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part={i:03d}"))


def test_tracking_is_independent_of_arrival_grouping(spark, data_root):
    base = f"{data_root}/sf0.001"
    events = read_table(spark, base, "shipment_events")
    root = tempfile.mkdtemp(prefix="track-")
    _land_in_parts(events, f"{root}/landing", "ingested_at", 3)
    tracking.track_shipments(spark, f"{root}/landing/*", f"{root}/state", f"{root}/ckpt", files_per_batch=1)
    distinct = tracking.distinct_events(events)
    assert_frames_match(tracking.read_shipments(spark, f"{root}/state").toPandas(), tracking.shipment_state(distinct).toPandas())
    assert_frames_match(tracking.read_daily(spark, f"{root}/state").toPandas(), tracking.daily_scan_counts(distinct).toPandas())


def test_quarantine_partitions_current_lines(spark, data_root):
    from chainlens.operators.quality import quarantine_split

    cur = feed.current_raw_lines(spark, f"{data_root}/odd")
    passing, quarantined = quarantine_split(feed.read_landed(spark, f"{data_root}/odd"))
    assert passing.count() + quarantined.count() == cur.count()


def test_prepared_feed_gives_the_same_rows_and_takes_filters(spark, data_root):
    folder = tempfile.mkdtemp(prefix="prepared-")
    read_table(spark, f"{data_root}/sf0.001", "feed_rows").write.parquet(f"{folder}/feed_rows.parquet")
    want = feed.clean_feed(spark, folder).toPandas()
    feed.prepare(spark, folder)
    feed.prepare(spark, folder)
    clean = feed.clean_feed(spark, folder)
    assert_frames_match(clean.toPandas(), want)
    plan = clean.filter(F.col("demand") > 5).select("sku")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(demand,5.0)" in plan and "ReadSchema: struct<sku:string,demand:double>" in plan
