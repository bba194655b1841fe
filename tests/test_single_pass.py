"""Jobs that need the feed several times parse it once and go on from what they have written."""

import pytest
from pyspark.sql import functions as F

from chainlens import jobs
from chainlens.operators import quality
from chainlens.sources import feed
from chainlens.sources.tables import schema_of

LINES = 30


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """A folder with a made-up feed; every third line lacks its carrier and every tenth has no readable demand."""
    folder = str(tmp_path_factory.mktemp("feed"))
    given = {"source_file": F.lit("a.csv"), "sheet": F.lit("s"), "line_no": F.col("id"), "loaded_at": F.lit("2025-01-01").cast("timestamp_ntz"),
             "txn_date": F.lit("3/5/2025"), "order_id": F.col("id").cast("string"), "demand_units": F.when(F.col("id") % 10 == 0, "x").otherwise("$5"),
             "carrier": F.when(F.col("id") % 3 > 0, F.col("id").cast("string"))}
    spark.range(LINES).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema_of("feed_rows")]) \
        .write.parquet(f"{folder}/feed_rows.parquet")
    return folder


def counted(spark, monkeypatch, function, column):
    """Count the rows that a function of the feed module computes for its callers."""
    seen, original = spark.sparkContext.accumulator(0), getattr(feed, function)

    def look(value):
        seen.add(1)
        return value

    watched = F.udf(look, "string").asNondeterministic()
    monkeypatch.setattr(feed, function, lambda *given: original(*given).withColumn(column, watched(column)))
    return seen


@pytest.mark.parametrize("job", [jobs.fill_forward, jobs.fill_median_mode])
def test_fills_parse_each_line_once(spark, base, monkeypatch, job):
    seen = counted(spark, monkeypatch, "parse_lines", "carrier")
    rows = {r.line_no: r.carrier for r in job(spark, base).collect()}
    assert len(rows) == LINES and None not in rows.values()
    assert rows[3] == ("2" if job is jobs.fill_forward else "1") and rows[0] == "1"
    assert seen.value == LINES


def test_data_quality_pack_picks_the_current_lines_once(spark, base, monkeypatch):
    seen = counted(spark, monkeypatch, "current_raw_lines", "order_id")
    values = {r.figure: r.value for r in jobs.pack_data_quality(spark, base).collect()}
    assert values["failed_rows"] == 3 and values["duplicate_rows"] == 0
    assert seen.value == LINES


def test_quarantine_parts_share_the_judged_lines(spark, base):
    parts = quality.quarantine_split(feed.read_landed(spark, base))
    assert [p.count() for p in parts] == [27, 3]
    assert not any(p.inputFiles() for p in parts)
