"""Jobs over a folder of tables: each reads whole tables, applies one operator with its production
parameters and returns the full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusforge.llm import (bpe, decontamination, jaccard, language, pii, quality, repeats, topk, toxicity,
                            url_filter)
from locusforge.llm.tables import read, unlabelled_share

POSITIVE_FROM = 0.3  # score from which a text counts as labelled 1


def labels_of(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """doc_id and one of the labels, as ``label``."""
    return read(spark, data_dir, "labels").select("doc_id", F.col(label).alias("label"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or edited, with the alignment score."""
    return decontamination.contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return topk.top_k(read(spark, data_dir, "embeddings"), k=5, every=50)


def tokenise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document encoded and decoded again."""
    return bpe.roundtrip_digests(read(spark, data_dir, "documents"), bpe.load_codec())


def cut_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the strings of 200 bytes and more that occur twice."""
    return repeats.removal_digests(read(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out of the training."""
    docs = read(spark, data_dir, "documents")
    held = unlabelled_share("doc_id", 5, 0)
    model = quality.fit(docs, labels_of(spark, data_dir, "quality").where(~held))
    return quality.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= POSITIVE_FROM).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out of the training."""
    docs = read(spark, data_dir, "documents")
    held = unlabelled_share("doc_id", 4, 2)
    model = toxicity.fit(docs, labels_of(spark, data_dir, "toxic").where(~held))
    return toxicity.score(docs, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= POSITIVE_FROM).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return jaccard.near_duplicates(read(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of the training."""
    docs = read(spark, data_dir, "documents")
    held = unlabelled_share("doc_id", 4, 2)
    found = language.identify(docs, language.fit(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read(spark, data_dir, "documents")
    return pii.find(docs, pii.fit(docs))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge(read(spark, data_dir, "pages"))
