"""Upserting late deliveries gives the table a full ingest gives, for any split of the rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_frames_match
from locusforge.operators import sumstats as ss_ops
from locusforge.sources.tables import read_table
from locusforge.streaming import upsert

KEY = ["study_id", "variant_id"]


def _full(spark, data_dir):
    return ss_ops.ingest_sumstats(read_table(spark, data_dir, "gwas_sumstats")).toPandas()


def _stage(spark, data_dir, cutoff):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_table(spark, data_dir, "gwas_sumstats")
    before = F.col("loaded_at") < F.lit(cutoff).cast("timestamp")
    upsert.write_table(spark, raw.where(before), f"{base}/table")
    later = raw.where(~before)
    for rel in (2, 1):
        later.where(F.col("release") == rel).coalesce(1).write.mode("append").parquet(
            f"{base}/incoming")
    return base


def _table(spark, base):
    return upsert.read_table(spark, f"{base}/table").select(*ss_ops.SUMSTATS_COLUMNS).toPandas()


@pytest.mark.parametrize("cutoff", ["2025-01-01 00:00:00", "2025-06-01 00:00:00",
                                    "2026-01-15 00:00:00"])
def test_merged_table_equals_full_ingest(spark, sf001, cutoff):
    base = _stage(spark, sf001, cutoff)
    upsert.run_upsert_stream(spark, f"{base}/incoming", f"{base}/table", f"{base}/ckpt",
                             files_per_batch=1)
    assert_frames_match(_table(spark, base), _full(spark, sf001), KEY)


def test_replay_and_repeated_batches_change_nothing(spark, sf001):
    base = _stage(spark, sf001, "2025-06-01 00:00:00")
    upsert.run_upsert_stream(spark, f"{base}/incoming", f"{base}/table", f"{base}/ckpt")
    once = _table(spark, base)
    # The same files again under a new stream, and the same stream restarted.
    upsert.run_upsert_stream(spark, f"{base}/incoming", f"{base}/table", f"{base}/ckpt2")
    upsert.run_upsert_stream(spark, f"{base}/incoming", f"{base}/table", f"{base}/ckpt")
    assert_frames_match(_table(spark, base), once, KEY)
    assert_frames_match(once, _full(spark, sf001), KEY)


def test_replayed_repeated_and_half_written_deliveries_change_nothing(spark, sf001):
    base = _stage(spark, sf001, "2025-06-01 00:00:00")
    table = f"{base}/table"
    batch = spark.read.schema(read_table(spark, sf001, "gwas_sumstats").schema).parquet(
        f"{base}/incoming")
    upsert.merge_batch(spark, batch, "d1", table)
    once = _table(spark, base)
    assert_frames_match(once, _full(spark, sf001), KEY)
    # A replay of d1 is skipped, whatever it is handed; the same rows as another delivery
    # collapse with the first copy.
    upsert.merge_batch(spark, batch.where(F.lit(False)), "d1", table)
    upsert.merge_batch(spark, batch, "d2", table)
    # A stop that left part of delivery d3 without its completion marker: the replay writes a
    # fresh attempt beside it.
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        upsert._winners(upsert.ss_ops.split_quarantine(batch)[0]).where(
            F.col("study_id") < "STDY1005").write.partitionBy("study_id").parquet(f"{table}/part=d3")
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    upsert.merge_batch(spark, batch, "d3", table)
    assert_frames_match(_table(spark, base), once, KEY)
    upsert.compact(spark, table, f"{base}/compact")
    compacted = upsert.read_table(spark, f"{base}/compact").select(
        *ss_ops.SUMSTATS_COLUMNS).toPandas()
    assert_frames_match(compacted, once, KEY)


def test_a_delivery_whose_name_starts_another_is_merged_and_half_written_ones_are_not_read(spark, sf001):
    raw = read_table(spark, sf001, "gwas_sumstats").where("hm_chrom is not null").limit(60).persist()
    parts = [raw.where(F.pmod(F.xxhash64("hm_variant_id", "study_id"), F.lit(3)) == i) for i in range(3)]
    base = tempfile.mkdtemp()
    for name, rows in zip(["d10", "d1", "d"], parts):
        upsert.merge_batch(spark, rows, name, f"{base}/table")
    merged = upsert.read_table(spark, f"{base}/table")
    assert merged.count() == upsert._winners(ss_ops.split_quarantine(raw)[0]).count()
    merged.limit(5).drop("study_id").write.parquet(f"{base}/other")
    unfinished = f"{base}/table/part=d2/study_id=made-up"
    spark.read.parquet(f"{base}/other").write.parquet(unfinished)
    assert upsert.read_table(spark, f"{base}/table").where("study_id = 'made-up'").count() == 0
