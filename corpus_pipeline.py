"""From raw documents to a training corpus, one stored table for each stage.

Every stage is a function of (session, documents, folder of the other tables)
and works on what the stage before it kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm import decontamination, jaccard_join, line_dedup, quality_classifier, source_mixing
from tapline.llm.queries import MIN_QUALITY, MIX_SHARE, MIX_WEIGHTS, mix_levels
from tapline.llm.shared_tables import store


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, learned from the labelled ones, rejects."""
    model = quality_classifier.train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_classifier.quality_score(model) >= MIN_QUALITY)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents left without text go."""
    return line_dedup.drop_repeated_passages(docs).where((F.length("text") > 0) | F.col("text").isNull())


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; rows without id stay."""
    groups = jaccard_join.similar_groups(docs, width=5, percent=80)
    later = groups.where("component != doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words, or the whole, of a benchmark item."""
    found = decontamination.find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = found.where("n_hit > 0").select(F.struct("doc_id", "text_hash").alias("place"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    own = F.struct(F.col("doc.doc_id").alias("doc_id"), F.xxhash64("doc.text").alias("text_hash"))
    return whole.join(hit, own.eqNullSafe(F.col("place")), "left_anti").select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that domains, languages and sources reach their target weights."""
    return source_mixing.mix_sources(docs, mix_levels(), MIX_WEIGHTS, MIX_SHARE)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("passages", drop_repeated_passages),
    ("near_copies", keep_one_of_similar),
    ("benchmark", drop_benchmark_passages),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` of the folder; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
