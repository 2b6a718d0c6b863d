"""Declared schemas of the input tables and their Parquet scans.

Every table is read with an explicit ``StructType`` so that a file with a drifting or inferred
schema fails at the scan instead of deep inside a job. Column pruning and filter pushdown reach
these scans because every operator selects narrowly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GWAS_SUMSTATS = T.StructType([
    T.StructField("study_id", T.StringType()),
    T.StructField("hm_variant_id", T.StringType()),
    T.StructField("hm_rsid", T.StringType()),
    T.StructField("hm_chrom", T.StringType()),
    T.StructField("hm_pos", T.LongType()),
    T.StructField("hm_other_allele", T.StringType()),
    T.StructField("hm_effect_allele", T.StringType()),
    T.StructField("hm_effect_allele_frequency", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("standard_error", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("chromosome", T.StringType()),
    T.StructField("base_pair_location", T.LongType()),
    T.StructField("release", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

STUDY_LOCI = T.StructType([
    T.StructField("study_id", T.StringType()),
    T.StructField("variant_id", T.StringType()),
    T.StructField("chrom", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("ref", T.StringType()),
    T.StructField("alt", T.StringType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("se", T.DoubleType()),
    T.StructField("pval", T.DoubleType()),
    T.StructField("clump_method", T.StringType()),
    T.StructField("type", T.StringType()),
])

STUDIES = T.StructType([
    T.StructField("study_id", T.StringType()),
    T.StructField("trait", T.StringType()),
    T.StructField("n_samples", T.LongType()),
    T.StructField("n_cases", T.LongType()),
    T.StructField("ancestry", T.StringType()),
    T.StructField("genome_build", T.StringType()),
    T.StructField("released_at", T.TimestampType()),
])

PANEL_VARIANTS = T.StructType([
    T.StructField("variant_id", T.StringType()),
    T.StructField("rsid", T.StringType()),
    T.StructField("chrom", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("ref", T.StringType()),
    T.StructField("alt", T.StringType()),
    T.StructField("counted_allele", T.StringType()),
    T.StructField("dosages", T.ArrayType(T.ByteType())),
])

PANEL_SAMPLES = T.StructType([
    T.StructField("sample_idx", T.IntegerType()),
    T.StructField("fid", T.StringType()),
    T.StructField("iid", T.StringType()),
    T.StructField("sex", T.IntegerType()),
    T.StructField("phenotype", T.DoubleType()),
])

LD_INDEX = T.StructType([
    T.StructField("idx", T.LongType()),
    T.StructField("contig", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("alleles", T.ArrayType(T.StringType())),
])

LD_STORE = T.StructType([
    T.StructField("i", T.LongType()),
    T.StructField("j", T.LongType()),
    T.StructField("r", T.DoubleType()),
])

LIFTOVER_CHAIN = T.StructType([
    T.StructField("chain_id", T.LongType()),
    T.StructField("src_chrom", T.StringType()),
    T.StructField("src_start", T.LongType()),
    T.StructField("src_end", T.LongType()),
    T.StructField("dst_chrom", T.StringType()),
    T.StructField("dst_start", T.LongType()),
    T.StructField("strand", T.StringType()),
])

SCHEMAS = {
    "gwas_sumstats": GWAS_SUMSTATS,
    "study_loci": STUDY_LOCI,
    "studies": STUDIES,
    "panel_variants": PANEL_VARIANTS,
    "panel_samples": PANEL_SAMPLES,
    "ld_index": LD_INDEX,
    "ld_store": LD_STORE,
    "liftover_chain": LIFTOVER_CHAIN,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
