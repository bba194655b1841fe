"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base_dir) and returns a DataFrame that is written
as Parquet and read again as the next stage's docs.  All but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.llm import decontaminate, exact_dedup, packing, simhash, toxicity
from chainlens.llm.common import documents, written
from chainlens.llm.sampling import id_remainder
from chainlens.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not; a fifth of the labels stays unseen for evaluation."""
    labels = read_table(spark, base_dir, "labels").where(id_remainder(5) != 0)
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the largest doc_id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest doc_id."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=2)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2,048."""
    return packing.pack(docs, packing.default_tokenizer(), end_id=1)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, base_dir), name)
    return STAGES[-1][1](spark, docs, base_dir)
