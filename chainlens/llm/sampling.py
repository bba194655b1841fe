"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(modulus: int, column: str = "doc_id") -> Column:
    """crc32 of the id written as text, modulo a number: a stable way to hold rows out."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(modulus))


def bounded_sample(labels: DataFrame, per_label: int) -> DataFrame:
    """Of labels (doc_id, label), up to per_label rows of each label, chosen by a hash of the id.

    Labels must be few; the result is small enough to broadcast.
    """
    kinds = [r[0] for r in labels.select("label").distinct().orderBy("label").collect()]
    picked = [labels.where(F.col("label") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
              for kind in kinds]
    sample = labels.limit(0)
    for part in picked:
        sample = sample.unionByName(part)
    return sample
