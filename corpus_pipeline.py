"""From raw documents to token ids: quality filter, near-duplicate removal, benchmark
decontamination, redaction of personal data, tokenisation.

Each stage takes (spark, docs, data_dir) and returns the rows it keeps; all but the last return the
columns of documents. ``run`` writes every stage as Parquet in the shared folder before the next
reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusforge import session
from locusforge.llm import bpe, decontamination, jaccard, pii, quality
from locusforge.llm.queries import POSITIVE_FROM, labels_of
from locusforge.llm.tables import read


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, trained on all labelled ones."""
    model = quality.fit(docs, labels_of(spark, data_dir, "quality"))
    return quality.score(docs, model).where(F.col("quality_score") >= POSITIVE_FROM).select(docs.columns)


def with_row_key(docs: DataFrame) -> DataFrame:
    """The documents with a row_key that tells texts apart even where ids are missing or repeated. It
    sorts by id, missing ones last."""
    return docs.withColumn("row_key", F.struct(
        F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("content")))


def by_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("row_key").alias("doc_id"), "text")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id. Rows with the same id
    and text count as one."""
    keyed = with_row_key(docs)
    groups = jaccard.near_duplicates(by_row_key(keyed))
    others = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("row_key")).distinct()
    return keyed.join(others, "row_key", "left_anti").dropDuplicates(["row_key"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark item in them."""
    keyed = with_row_key(docs)
    leaks = decontamination.contaminated(by_row_key(keyed), read(spark, data_dir, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias("row_key")).distinct(), "row_key", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.redact(docs, pii.fit(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, bpe.load_codec())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("tokenisation", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns doc_id and ids."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = session.checkpoint(stage(spark, docs, data_dir), "corpus")
    return docs
