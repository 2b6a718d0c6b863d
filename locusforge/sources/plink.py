"""Distributed scan of binary genotype panels (PLINK 1 ``.bed`` / ``.bim`` / ``.fam``).

A ``.bed`` file is variant-major: three magic bytes, then for each variant (in ``.bim`` line
order) ceil(people / 4) bytes holding one two-bit code per person (``.fam`` line order), low
bits first: 00 two copies of A1, 01 missing, 10 one copy, 11 none.

The ``.bim`` and ``.fam`` text files are read whole per file (their line numbers are the variant
and person positions). The ``.bed`` bytes are never loaded whole: the variants of each file are
cut into chunks of ``chunk_variants``, one row per chunk, and a ``mapInArrow`` task reads only
its chunk's byte range and decodes it with NumPy. The panel comes out one row per variant with
an ``array<tinyint>`` of A1 counts, as the rest of the package expects.
"""

from __future__ import annotations

import urllib.parse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BED_MAGIC = bytes([0x6C, 0x1B, 0x01])
# Two-bit code -> copies of A1; -1 marks a missing call.
CODE_TO_COUNT = np.array([2, -1, 1, 0], dtype=np.int8)

CHUNK_SCHEMA = T.StructType([
    T.StructField("bed_path", T.StringType()),
    T.StructField("variant_index", T.LongType()),
    T.StructField("dosages", T.ArrayType(T.ByteType())),
])


def _lines(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.text(path, wholetext=True).select(
        "value", F.col("_metadata.file_path").alias("file_path"))
    lines = files.select("file_path", F.posexplode(F.split("value", "\r?\n")).alias("n", "line"))
    return lines.where(F.trim("line") != "").select(
        "file_path", F.col("n").cast("long").alias("n"),
        F.split(F.trim("line"), r"\s+").alias("t"))


def read_bim(spark: SparkSession, path: str) -> DataFrame:
    """(bed_path, variant_index, chrom, id, cm, pos, a1, a2) of every ``.bim`` line."""
    t = F.col("t")
    return _lines(spark, path).select(
        F.regexp_replace("file_path", r"\.bim$", ".bed").alias("bed_path"),
        F.col("n").alias("variant_index"), F.get(t, 0).alias("chrom"), F.get(t, 1).alias("id"),
        F.get(t, 2).try_cast("double").alias("cm"), F.get(t, 3).try_cast("bigint").alias("pos"),
        F.get(t, 4).alias("a1"), F.get(t, 5).alias("a2"))


def read_fam(spark: SparkSession, path: str) -> DataFrame:
    """(bed_path, person_index, fid, iid, pat, mat, sex, phenotype) of every ``.fam`` line."""
    t = F.col("t")
    return _lines(spark, path).select(
        F.regexp_replace("file_path", r"\.fam$", ".bed").alias("bed_path"),
        F.col("n").alias("person_index"), F.get(t, 0).alias("fid"), F.get(t, 1).alias("iid"),
        F.get(t, 2).alias("pat"), F.get(t, 3).alias("mat"),
        F.get(t, 4).try_cast("int").alias("sex"), F.get(t, 5).try_cast("double").alias("phenotype"))


def _open(uri: str):
    """Open a file URI for random reads through Arrow's file systems (local, HDFS, S3, GCS)."""
    from pyarrow import fs

    if uri.startswith("file:"):
        local = urllib.parse.unquote(urllib.parse.urlparse(uri).path)
        return fs.LocalFileSystem().open_input_file(local)
    filesystem, inner = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(inner)


def decode_chunks(batches):
    """mapInArrow body: each input row (bed_path, first, count, people) -> ``count`` variants."""
    for batch in batches:
        for row in batch.to_pylist():
            people = int(row["people"])
            width = (people + 3) // 4
            with _open(row["bed_path"]) as f:
                if f.read_at(3, 0) != BED_MAGIC:
                    raise ValueError(f"{row['bed_path']} is not a variant-major .bed file")
                raw = f.read_at(width * row["count"], 3 + width * row["first"])
            codes = np.frombuffer(raw, dtype=np.uint8).reshape(row["count"], width)
            bits = (codes[:, :, None] >> np.array([0, 2, 4, 6], dtype=np.uint8)) & 3
            counts = CODE_TO_COUNT[bits.reshape(row["count"], width * 4)[:, :people]]
            offsets = np.arange(0, (row["count"] + 1) * people, people, dtype=np.int32)
            values = pa.array(counts.ravel(), type=pa.int8(), mask=(counts.ravel() < 0))
            yield pa.RecordBatch.from_arrays([
                pa.array([row["bed_path"]] * row["count"], type=pa.string()),
                pa.array(np.arange(row["first"], row["first"] + row["count"]), type=pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets), values),
            ], schema=pa.schema([("bed_path", pa.string()), ("variant_index", pa.int64()),
                                 ("dosages", pa.list_(pa.int8()))]))


def read_plink_panel(spark: SparkSession, prefix: str, fam_path: str | None = None,
                     chunk_variants: int = 4096) -> DataFrame:
    """Panel rows from ``<prefix>.bed/.bim/.fam`` (``prefix`` may be a glob over chromosomes).

    ``fam_path`` names one ``.fam`` shared by every ``.bed`` (the usual split of one panel by
    chromosome); without it each ``.bed`` has its own ``.fam`` beside it.
    Returns (variant_id, chrom, pos, ref, alt, counted_allele, dosages) with dosages counting A1
    in ``.fam`` order. A ``.bim`` ID of the form chrom:pos:ref:alt gives ref and alt; otherwise
    ref is A2 and alt is A1.
    """
    from locusforge.session import ship_package

    ship_package(spark)
    bim = read_bim(spark, f"{prefix}.bim")
    sizes = bim.groupBy("bed_path").agg(F.count("*").alias("n"))
    if fam_path:
        sizes = sizes.withColumn("people", F.lit(read_fam(spark, fam_path).count()))
    else:
        people = read_fam(spark, f"{prefix}.fam").groupBy("bed_path").agg(
            F.count("*").alias("people"))
        sizes = sizes.join(people, "bed_path")
    chunks = sizes.select(
        "bed_path", "n", "people",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1,
                             F.lit(chunk_variants).cast("long"))).alias("first"))
    chunks = chunks.select("bed_path", "first", "people",
                           F.least(F.lit(chunk_variants).cast("long"),
                                   F.col("n") - F.col("first")).alias("count"))
    n_chunks = max(int(spark.sparkContext.defaultParallelism), 1) * 4
    decoded = chunks.repartition(n_chunks).mapInArrow(decode_chunks, CHUNK_SCHEMA)
    parts = F.split(F.col("id"), "[:_]")
    keyed = F.size(parts) == 4
    out = bim.join(decoded, ["bed_path", "variant_index"])
    return out.select(
        F.col("id").alias("variant_id"), "chrom", "pos",
        F.when(keyed, F.get(parts, 2)).otherwise(F.col("a2")).alias("ref"),
        F.when(keyed, F.get(parts, 3)).otherwise(F.col("a1")).alias("alt"),
        F.col("a1").alias("counted_allele"), "dosages")
