"""Corpus jobs with production parameters: each reads its whole table from base_dir and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import (
    decontaminate,
    exact_dedup,
    language,
    packing,
    page_text,
    passages,
    simhash,
    toxicity,
    urls,
    whitening,
)
from chainlens.llm.common import documents
from chainlens.llm.sampling import id_remainder
from chainlens.sources.tables import read_table


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.exact_duplicates(documents(spark, base_dir))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, its SimHash fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(documents(spark, base_dir), shingle=3, max_bits=2)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2,048."""
    return packing.pack(documents(spark, base_dir), packing.default_tokenizer(), end_id=1)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edits between them."""
    return decontaminate.contaminated(documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned without a fifth of the labels, which is marked as held out."""
    docs = documents(spark, base_dir)
    labels = read_table(spark, base_dir, "labels").where(id_remainder(5) != 0)
    scores = toxicity.toxicity_scores(docs, toxicity.fit(docs, labels))
    return scores.select("doc_id", F.coalesce(id_remainder(5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many words lie in passages of 20 words that occur earlier, and a digest of the rest."""
    return passages.drop_repeated_passages(documents(spark, base_dir), window=20).drop("kept_text")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned without a third of the documents, which is marked as held out."""
    docs = documents(spark, base_dir)
    model = language.fit(docs.where(F.coalesce(id_remainder(3) != 1, F.lit(False))))
    return language.predict_language(docs, model).select(
        "doc_id", F.coalesce(id_remainder(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous")


#: Hosts and paths with a standing decision.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
             ("com/de/", "block")]


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge_urls(read_table(spark, base_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page."""
    return page_text.main_text(read_table(spark, base_dir, "pages"), page_text.train(spark))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the four axes of largest variance; a deviation that no long can hold is null."""
    result = whitening.whitened_vectors(read_table(spark, base_dir, "embeddings"), components=4)
    return result.withColumn("deviation", F.col("deviation").try_cast("long"))
