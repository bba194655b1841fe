"""Sheets: reading CSV exports and stacking differently shaped sheets."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.ordered import materialize
from chainlens.functions.parsing import NULL_TOKENS


def stack_sheets(sheets: dict[str, DataFrame], source_column: str = "source_sheet") -> DataFrame:
    """Stack tables by column name: duplicates kept, absent columns null, each row tagged
    with its sheet name.  A column whose type differs between sheets is cast to text."""
    types: dict[str, set[str]] = {}
    for df in sheets.values():
        for f in df.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    conflicting = {c for c, t in types.items() if len(t) > 1}
    parts = []
    for name, df in sheets.items():
        cols = [F.col(c).cast("string").alias(c) if c in conflicting else F.col(c) for c in df.columns]
        parts.append(df.select(F.lit(name).alias(source_column), *cols))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


#: Endings of files that read_csv reads.
CSV_ENDINGS = (".csv", ".txt")
_RECORDS_AT_ONCE = 5_000


def read_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the CSV files in a folder, as csv_records() gives them."""
    return csv_records(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder))


def csv_records(files: DataFrame) -> DataFrame:
    """Every record of CSV files held as (path, content) rows: _path and one text column for each heading.

    Columns are matched by heading, so files may order them differently; a heading that a file repeats gets the suffix
    .1, .2 and so on, and a column without one is column_<n>.  Cells come back exactly, with line breaks, quotes and
    outer spaces; only empty cells and those that are a null token are null.  Files with other endings than CSV_ENDINGS
    are an error.  One file is read by one task, a few thousand records at a time.
    """
    known = F.lit(False)
    for ending in CSV_ENDINGS:
        known = known | F.lower("path").endswith(ending)
    unknown = [r.path for r in files.select("path").where(~known).limit(5).collect()]
    if unknown:
        raise ValueError(f"files of unknown type: {unknown}")

    def records(content: bytes) -> Iterator[list[tuple[str, str]]]:
        csv.field_size_limit(2**31 - 1)
        rows = csv.reader(io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", errors="replace", newline=""))
        headings = unique_names([h.strip() or f"column_{i}" for i, h in enumerate(next(rows, []), 1)])
        for row in rows:
            if row:
                beyond = [f"column_{i}" for i in range(len(headings) + 1, len(row) + 1)]
                yield [(h, c) for h, c in zip(headings + beyond, row) if c and c not in NULL_TOKENS] or [(headings[0], None)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.map_(pa.string(), pa.string())
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = records(content.as_py() or b"")
                while part := list(islice(found, _RECORDS_AT_ONCE)):
                    yield pa.record_batch({"_path": pa.array([path] * len(part)), "cells": pa.array(part, kind)})

    cells = materialize(files.select("path", "content").mapInArrow(read, "_path string, cells map<string, string>"))
    places = cells.select(F.posexplode(F.map_keys("cells")).alias("place", "heading")).groupBy("heading").agg(F.max("place").alias("place"))
    headings = [r.heading for r in places.orderBy("place", "heading").collect()]
    return cells.select("_path", *[F.try_element_at("cells", F.lit(h)).alias(h) for h in headings])


def unique_names(names: list[str]) -> list[str]:
    """Names with the suffix .1, .2 and so on where they repeat an earlier one."""
    seen: dict[str, int] = {}
    out = []
    for name in names:
        seen[name] = seen.get(name, -1) + 1
        out.append(f"{name}.{seen[name]}" if seen[name] else name)
    return out


# Reference SQL: purchase-order lines stacked with shipments by column name.
STACK_SHEETS_SQL = """
SELECT 'po_lines' AS source_sheet, * FROM po_lines
UNION ALL BY NAME
SELECT 'shipments' AS source_sheet, * FROM shipments
"""
