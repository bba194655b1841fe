"""Near-duplicate documents by SimHash with deletion-variant signatures.

Two 64-bit fingerprints that differ in at most d bits, cut into d // 2 + 1
segments, have a segment in which they differ in at most one bit.  Every
fingerprint is therefore indexed under each of its segments with each single
bit blanked out, and equal index keys give the candidates for verification.

An index key keeps only the smallest fingerprint, the largest and a count, so
no group is ever gathered: one distinct fingerprint needs nothing, two are
verified.  Fingerprints under a key shared by three or more (a large group of
near copies) go to an exact second index instead: all points within half the
distance.  Fingerprints that share such a point are all linked to each other,
so a chain through the point's smallest one carries every link, and a point
can be shared by 65 fingerprints at most (for two bits).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.common import small_side, text_or_empty, written
from chainlens.llm.components import connected_components

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once; bounds the memory for a very long text.
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of UTF-8 text: words split at ASCII white space, A-Z lower-cased, majority bit over shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-1]]
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist())), "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, _CHUNK):
        part = hashes[i:i + _CHUNK]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fp (the 64 bits as a signed long) for every row; a null text counts as empty."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py().encode(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.record_batch({"doc_id": batch.column(0), "fp": prints.view(np.int64)})

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return ids.mapInArrow(compute, "doc_id long, fp long")


def _long(bits: int) -> Column:
    """A 64-bit pattern as a signed long."""
    bits &= (1 << BITS) - 1
    return F.lit(bits - (1 << BITS) if bits >> (BITS - 1) else bits).cast("long")


def _bit(position: Column) -> Column:
    """A long with one bit set, or none for a negative position."""
    return F.when(position < 0, _long(0)).otherwise(F.call_function("shiftleft", _long(1), position))


def _each(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _segment_variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """fp under one key for each segment and blanked bit: (variant, segment without that bit)."""
    segments = max_bits // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    segment = _long(0)
    for low, high in zip(edges, edges[1:]):
        segment = F.when(F.col("variant") >= low, _long((1 << high) - (1 << low))).otherwise(segment)
    blanked = F.col("fp").bitwiseAND(segment).bitwiseAND(F.bitwise_not(_bit(F.col("variant"))))
    return prints.select("fp", _each(0, BITS - 1).alias("variant")).withColumn("rest", blanked)


def _shared_points(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints within max_bits that share a point half-way; exact for any group size.

    An even distance uses the points reached by flipping up to half as many bits; an odd one
    also blanks one more bit.  All fingerprints at one point are within max_bits of each other.
    """
    flipped = F.col("fp").bitwiseXOR(_bit(F.col("flip")))
    points = prints.select("fp", _each(-1, BITS - 1 if max_bits >= 2 else -1).alias("flip")) \
        .select("fp", flipped.alias("point"))
    blanks = _each(0, BITS - 1) if max_bits % 2 else F.lit(-1)
    points = points.select("fp", "point", blanks.alias("variant")) \
        .withColumn("rest", F.col("point").bitwiseAND(F.bitwise_not(_bit(F.col("variant")))))
    met = points.groupBy("variant", "rest").agg(F.min("fp").alias("a"), F.collect_set("fp").alias("members"))
    return met.where(F.size("members") > 1).select("a", F.explode("members").alias("b")).where("a <> b")


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of prints (fp) within max_bits (0 to 3) of each other."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    # Each row becomes 64, so the few partitions that fingerprints fill are spread out first.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = _segment_variants(prints.repartition(tasks, "fp"), max_bits)
    keys = written(variants.groupBy("variant", "rest").agg(F.min("fp").alias("a"), F.max("fp").alias("b"),
                                                           F.count(F.lit(1)).alias("n")).where("n > 1"), "simhash_keys")
    pairs = keys.where("n = 2").select("a", "b").where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    crowded = small_side(keys.where("n > 2").select("variant", "rest"))
    members = written(variants.join(crowded, ["variant", "rest"], "left_semi").select("fp").distinct(), "simhash_crowded")
    return pairs.union(_shared_points(members, max_bits)).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group the rows of docs (doc_id, text) whose fingerprints link, directly or through others.

    Texts lose A-Z case; words are runs of characters other than ASCII white space; a text with
    fewer words than a shingle is one shingle, and one without words has fingerprint zero and links
    like any other.  Null text counts as empty.  Returns one row per input row: doc_id, fingerprint
    (16 hex digits), component_id (smallest doc_id of the group; null ids are ignored in it).
    """
    prints = written(fingerprints(docs, shingle), "simhash_fingerprints")
    distinct = written(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash_distinct")
    links = written(close_pairs(distinct.select("fp"), max_bits), "simhash_links")
    component = connected_components(links).withColumnRenamed("node", "fp")
    grouped = distinct.join(small_side(written(component, "simhash_components")), "fp", "left") \
        .withColumn("component", F.coalesce("component", "fp"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = written(grouped.join(first, "component").select("fp", "component_id"), "simhash_labels")
    hexed = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return prints.join(small_side(labels), "fp").select("doc_id", hexed.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of docs that stand for their group: the one with the smallest doc_id, with all its columns."""
    kept = near_duplicates(docs, shingle, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id"))) \
        .select(F.col("doc_id").alias("_kept_id")).distinct()
    kept = small_side(written(kept, "simhash_kept"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(F.col("_kept_id")), "left_semi")
