"""Corpus jobs over a folder of tables, each with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm import (chat_format, decontamination, jaccard_join, language_model, license_scan, line_dedup,
                         nearest_vectors, quality_classifier, source_mixing, url_filter)

MIN_QUALITY = 0.3
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]
# Weights among siblings of the tree domain / language / source; nodes not named weigh 1.
MIX_WEIGHTS = {"web": 0.5, "reference": 0.3, "other": 0.2, "web/en": 4.0, "reference/en": 2.0}
MIX_SHARE = 0.6


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(fold: int) -> Column:
    """Whether a document belongs to one of five fixed folds."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == fold, F.lit(False))


def mix_levels() -> dict[str, Column]:
    """Domain (from the number of the source), language and source."""
    number = F.try_to_number(F.regexp_extract("source", r"^src(\d{1,9})$", 1), F.lit("999999999"))
    domain = F.when(number < 10, "web").when(number < 15, "reference").otherwise("other")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn to the target weights."""
    docs = _table(spark, folder, "documents")
    return source_mixing.mix_sources(docs, mix_levels(), MIX_WEIGHTS, MIX_SHARE)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside passages of benchmark items, and which items."""
    found = decontamination.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", F.col("n_hit").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES).drop("url")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 percent or more."""
    groups = jaccard_join.similar_groups(_table(spark, folder, "documents"), width=4, percent=85)
    return groups.select("doc_id", F.col("n_ngrams").alias("n_shingles"), F.col("component").alias("component_id"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every text under models learned from four of five folds."""
    docs = _table(spark, folder, "documents")
    return language_model.score_texts(docs, ~_fold(1), F.col("lang")).withColumn("held_out", _fold(1))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def unique_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages that an earlier one holds."""
    return line_dedup.drop_repeated_passages(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four of five folds of the labels."""
    docs = _table(spark, folder, "documents")
    model = quality_classifier.train_quality(docs, _table(spark, folder, "labels").where(~_fold(0)))
    return (docs.select("doc_id", _fold(0).alias("held_out"), quality_classifier.quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int")))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from each participant's perspective."""
    return chat_format.rotate_perspectives(_table(spark, folder, "conversations"))
