"""Exact duplicates through counting quotient filters and byte verification.

Each task builds counting quotient filters over the 64-bit fingerprints of its
texts: the high 16 bits are the quotient, the low 48 bits the remainder.  Two
bit vectors (occupied quotients, ends of runs) place the sorted remainders, so
every fingerprint can be read back in full.  Filters of all tasks therefore
merge without loss: their sorted remainders are merged and counts added.
Fingerprints counted more than once only nominate texts; those texts are then
compared byte for byte by grouping on the text itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.common import small_side, text_or_empty, written

QUOTIENT_BITS = 16
REMAINDER_BITS = 64 - QUOTIENT_BITS
#: Fingerprints that one task holds before it emits a filter, and that a merged block is sized for.
FILTER_SIZE = 1 << 18

FILTER_SCHEMA = "block int, occupied binary, run_ends binary, remainders binary, counts binary"
_FILTER_ARROW = pa.schema([("block", pa.int32()), ("occupied", pa.binary()), ("run_ends", pa.binary()),
                           ("remainders", pa.binary()), ("counts", pa.binary())])
_LOW = np.uint64((1 << REMAINDER_BITS) - 1)


def counted(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in ascending order with the sums of their counts."""
    order = np.argsort(fingerprints, kind="stable")
    f, c = fingerprints[order], counts[order]
    if not len(f):
        return f, c
    first = np.flatnonzero(np.r_[True, f[1:] != f[:-1]])
    return f[first], np.add.reduceat(c, first)


def encode_filter(fingerprints: np.ndarray, counts: np.ndarray, block_bits: int) -> Iterator[dict]:
    """Sorted distinct fingerprints as one quotient-filter row per block of quotients."""
    width = 1 << (QUOTIENT_BITS - block_bits)
    quotient = (fingerprints >> np.uint64(REMAINDER_BITS)).astype(np.int64)
    edges = np.searchsorted(quotient, np.arange(0, (1 << QUOTIENT_BITS) + 1, width))
    for block in np.flatnonzero(np.diff(edges)):
        a, b = edges[block], edges[block + 1]
        q = quotient[a:b] - block * width
        occupied = np.zeros(width, bool)
        occupied[q] = True
        remainders = (fingerprints[a:b] & _LOW).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
        yield {"block": int(block), "occupied": np.packbits(occupied).tobytes(),
               "run_ends": np.packbits(np.r_[q[1:] != q[:-1], True]).tobytes(),
               "remainders": remainders.tobytes(), "counts": counts[a:b].astype("<u4").tobytes()}


def decode_filter(row: dict, block_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints and counts that encode_filter stored in a row."""
    width = 1 << (QUOTIENT_BITS - block_bits)
    counts = np.frombuffer(row["counts"], "<u4").astype(np.int64)
    n = len(counts)
    ends = np.unpackbits(np.frombuffer(row["run_ends"], np.uint8), count=n)
    run = np.r_[0, np.cumsum(ends)[:-1]].astype(np.int64)
    occupied = np.flatnonzero(np.unpackbits(np.frombuffer(row["occupied"], np.uint8), count=width))
    wide = np.zeros((n, 8), np.uint8)
    wide[:, :6] = np.frombuffer(row["remainders"], np.uint8).reshape(n, 6)
    quotient = (occupied[run] + row["block"] * width).astype(np.uint64)
    return (quotient << np.uint64(REMAINDER_BITS)) | wide.view("<u8").ravel(), counts


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """Fingerprints (column fp, long) that occur more than once, with their counts.

    rows sizes the blocks: a merged block expects at most about FILTER_SIZE fingerprints.
    """
    bits = min(QUOTIENT_BITS - 3, max(8, math.ceil(math.log2(max(1, rows) / FILTER_SIZE))))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            f = np.concatenate(held)
            held.clear()
            return pa.RecordBatch.from_pylist(list(encode_filter(*counted(f, np.ones(len(f), np.int64)), bits)),
                                              schema=_FILTER_ARROW)

        for batch in batches:
            held.append(batch.column(0).to_numpy().view(np.uint64))
            if sum(map(len, held)) >= FILTER_SIZE:
                yield flush()
        if sum(map(len, held)):
            yield flush()

    def merge(table: pa.Table) -> pa.Table:
        parts = [decode_filter(row, bits) for row in table.to_pylist()]
        f, c = counted(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
        return pa.table({"fp": f[c > 1].view(np.int64), "n": c[c > 1]})

    return (fingerprints.select("fp").mapInArrow(build, FILTER_SCHEMA)
            .groupBy("block").applyInArrow(merge, "fp long, n long"))


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per text that more than one row of docs holds: text_sha256, keep_id (largest doc_id), group_size."""
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("fp", F.xxhash64("text"))
    repeated = written(repeated_fingerprints(texts, docs.count()), "repeated_fingerprints")
    nominated = texts.join(small_side(repeated.select("fp")), "fp", "left_semi")
    # Grouping on the text compares bytes.  Copies within a task collapse before the shuffle.
    groups = nominated.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return written(groups.where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id",
                                                         "group_size"), "copy_groups")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Decide for every row of docs (doc_id, text) which of its exact copies stays.

    Texts are compared unchanged; a null text counts as empty.  Of equal texts the row with the
    largest doc_id stays (a null doc_id is smaller than any other).  Rows that repeat both doc_id
    and text get the same decision.  Returns doc_id, keep_id, group_size, kept, text_sha256.
    Other columns are ignored, whatever their names; an empty table gives an empty result.
    """
    own = docs.select("doc_id", F.sha2(text_or_empty(), 256).alias("text_sha256"))
    joined = own.join(small_side(copy_groups(docs)), "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of docs that exact_duplicates keeps, with all their columns; wholly repeated ids leave one row."""
    groups = copy_groups(docs).select(F.struct("text_sha256", "keep_id").alias("_copy_group"),
                                      F.col("text_sha256").alias("_copy_key"))
    joined = docs.join(small_side(groups), F.sha2(text_or_empty(), 256) == F.col("_copy_key"), "left")
    single = joined.where(F.col("_copy_key").isNull())
    copies = joined.where(F.col("_copy_key").isNotNull() & F.col("doc_id").eqNullSafe(F.col("_copy_group.keep_id")))
    return single.unionByName(copies.dropDuplicates(["_copy_key"])).drop("_copy_key", "_copy_group")
