"""Upsert newly delivered summary statistics into a stored canonical table, append-only.

Deliveries land as Parquet files (raw harmonised layout) in an incoming folder. A Structured
Streaming query picks up new files, and each micro-batch is merged by :func:`merge_batch`.

The table is a folder of deliveries, ``part=<delivery>/study_id=<study>/*.parquet``, each
holding the per-key winners of one delivery together with ``release`` and ``loaded_at``.
Reading the table (:func:`read_table`) takes, for every (study_id, variant_id), the winner over
all deliveries by the same rule as a full ingest (greatest release, then loaded_at; exact copies
are one row), so any split of the rows, merged in any order, reads back as the full ingest's
table: late corrections replace older rows of the same key.

Nothing is rewritten or deleted, which makes the merge safe to replay:

* a batch whose delivery folder is complete (``_SUCCESS``) is skipped when replayed;
* if a stop left an incomplete folder, the replay writes a fresh attempt folder; the rows of the
  incomplete one are copies of delivered rows and collapse when read;
* merging the same rows again under another batch changes nothing for the same reason.

A table with many deliveries can be folded into one with :func:`compact`, written to a new
folder. Rows without a chromosome never enter the table; they go to the quarantine folder.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusforge.operators import sumstats as ss_ops
from locusforge.session import path_exists
from locusforge.sources.tables import GWAS_SUMSTATS

LINEAGE = ["release", "loaded_at"]
TABLE_COLUMNS = ss_ops.SUMSTATS_COLUMNS + LINEAGE
TABLE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["study_id", "variant_id", "rsid", "chrom"]]
    + [T.StructField("pos", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ["ref", "alt"]]
    + [T.StructField(c, T.DoubleType()) for c in ["maf", "p", "beta", "se", "z"]]
    + [T.StructField("release", T.IntegerType()), T.StructField("loaded_at", T.TimestampType()),
       T.StructField("part", T.StringType())])


ATTEMPT = ".attempt-"  # between a delivery's name and the mark of a repeated attempt


def _finished(spark: SparkSession, folders: str) -> list[str]:
    """The folders matching a pattern that hold a completion marker."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folders}/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getParent().toString() for f in fs.globStatus(pattern) or []]


def _complete(spark: SparkSession, folder: str) -> bool:
    """Whether this delivery, under its own name or as a repeated attempt, is complete."""
    return bool(_finished(spark, folder) or _finished(spark, f"{folder}{ATTEMPT}*"))


def _write_once(spark: SparkSession, df: DataFrame, prefix: str,
                partition_by: str | None = None) -> None:
    """Write ``df`` under ``prefix`` unless a complete attempt exists; an incomplete one is left
    as it is and a fresh attempt folder is written beside it."""
    if _complete(spark, prefix):
        return
    target = prefix if not path_exists(spark, prefix) else f"{prefix}{ATTEMPT}{uuid.uuid4().hex[:8]}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(target)


def _winners(good: DataFrame) -> DataFrame:
    return ss_ops.latest_per_key(ss_ops.key_sumstats(good)).withColumn(
        "z", ss_ops.z_score(F.col("beta"), F.col("se"))).select(*TABLE_COLUMNS)


def _sorted(df: DataFrame) -> DataFrame:
    """Spread rows over writer tasks by (study, chrom, 1 Mb bin) and sort each task by position,
    so files are position-sorted within a study and a hot study uses many tasks."""
    n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return df.repartition(n, "study_id", "chrom", F.floor(F.col("pos") / 1_000_000)
                          ).sortWithinPartitions("study_id", "chrom", "pos")


def write_table(spark: SparkSession, raw: DataFrame, table_path: str,
                quarantine_path: str | None = None) -> None:
    """First load of a table: the winners of ``raw`` as its initial delivery."""
    good, bad = ss_ops.split_quarantine(raw)
    _write_once(spark, _sorted(_winners(good)), f"{table_path}/part=initial", "study_id")
    if quarantine_path:
        _write_once(spark, bad, f"{quarantine_path}/initial")


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The canonical table: per key, the winner over every complete delivery (with lineage
    columns). A delivery that is still being written, or was left half-written, is not read."""
    done = _finished(spark, f"{table_path}/part=*")
    if not done:
        return spark.createDataFrame([], T.StructType([f for f in TABLE_SCHEMA if f.name != "part"]))
    rows = spark.read.schema(TABLE_SCHEMA).option("basePath", table_path).parquet(*done).drop("part")
    return ss_ops.latest_per_key(rows).withColumn(
        "z", ss_ops.z_score(F.col("beta"), F.col("se"))).select(*TABLE_COLUMNS)


def merge_batch(spark: SparkSession, batch: DataFrame, delivery: str, table_path: str,
                quarantine_path: str | None = None) -> None:
    """Merge one delivery of raw rows into the table at ``table_path``: its per-key winners
    are added as delivery ``delivery`` (a name unique to this delivery); replays are skipped."""
    good, bad = ss_ops.split_quarantine(batch)
    if quarantine_path:
        _write_once(spark, bad, f"{quarantine_path}/{delivery}")
    _write_once(spark, _sorted(_winners(good)), f"{table_path}/part={delivery}", "study_id")


def compact(spark: SparkSession, table_path: str, out_path: str) -> None:
    """Fold every delivery of a table into one, written as a new table at ``out_path``."""
    _write_once(spark, _sorted(read_table(spark, table_path)), f"{out_path}/part=initial",
                "study_id")


def run_upsert_stream(spark: SparkSession, incoming_path: str, table_path: str,
                      checkpoint_path: str, quarantine_path: str | None = None,
                      files_per_batch: int | None = None) -> None:
    """Merge every delivery file not yet merged, then stop (``availableNow``).

    ``checkpoint_path`` must be on the shared file system; it records which files each batch
    holds, so a restart replays an unfinished batch with the same files and id. Deliveries are
    named by the stream (a hash of its checkpoint folder) and the batch id.
    """
    stream_key = f"s{zlib.crc32(checkpoint_path.rstrip('/').encode()):08x}"
    reader = spark.readStream.schema(GWAS_SUMSTATS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(incoming_path)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: merge_batch(
                 spark, df, f"{stream_key}-b{batch_id:010d}", table_path, quarantine_path))
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
