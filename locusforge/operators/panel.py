"""Genotype-panel operators: alt-allele recoding and per-variant call statistics.

A panel row holds one variant and an ``array<tinyint>`` of dosages in person order, so a
variant never spans rows and every statistic is a higher-order array function evaluated in
the JVM. Dosages are recoded on ingest to count the ``alt`` allele, which makes the sign of
every LD value follow the alt alleles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusforge.functions.variants import clean_allele, make_variant_id, strip_chr

PANEL_COLUMNS = ["variant_id", "chrom", "pos", "ref", "alt", "dosages",
                 "n_called", "call_rate", "alt_freq", "maf"]


def count_people(samples: DataFrame) -> int:
    """Number of panel people (a small, fixed table)."""
    return samples.count()


def recode_to_alt(panel_variants: DataFrame) -> DataFrame:
    """Key each variant as chrom_pos_REF_ALT and make dosages count the alt allele."""
    ref = clean_allele(F.col("ref"))
    alt = clean_allele(F.col("alt"))
    counts_ref = clean_allele(F.col("counted_allele")) == ref
    recoded = F.when(
        counts_ref,
        F.transform("dosages", lambda x: F.when(x.isNotNull(), (F.lit(2) - x).cast("tinyint"))),
    ).otherwise(F.col("dosages"))
    chrom = strip_chr(F.col("chrom"))
    return panel_variants.select(
        make_variant_id(chrom, F.col("pos"), ref, alt).alias("variant_id"),
        chrom.alias("chrom"), "pos", ref.alias("ref"), alt.alias("alt"),
        recoded.alias("dosages"),
    )


def with_call_stats(panel: DataFrame, n_people: int) -> DataFrame:
    """Add n_called, call_rate, alt_freq and maf computed over the called people."""
    called = F.filter("dosages", lambda x: x.isNotNull())
    n_called = F.size(called)
    total = F.aggregate(called, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))
    df = panel.withColumn("n_called", n_called.cast("int")).withColumn("_sum", total)
    alt_freq = F.when(F.col("n_called") > 0, F.col("_sum") / (2.0 * F.col("n_called")))
    return (df.withColumn("call_rate", F.col("n_called") / float(max(n_people, 1)))
            .withColumn("alt_freq", alt_freq)
            .withColumn("maf", F.least(F.col("alt_freq"), 1.0 - F.col("alt_freq")))
            .drop("_sum"))


def ingest_panel(panel_variants: DataFrame, n_people: int) -> tuple[DataFrame, DataFrame]:
    """(recoded panel with call statistics, quarantined variants with a wrong array length)."""
    df = recode_to_alt(panel_variants)
    ok = F.size("dosages") == n_people
    good = with_call_stats(df.where(ok), n_people).select(*PANEL_COLUMNS)
    bad = df.where(~ok | F.col("dosages").isNull()).withColumn(
        "reason", F.lit(f"dosage array length differs from {n_people} people"))
    return good, bad


def filter_maf(panel: DataFrame, min_maf: float = 0.001) -> DataFrame:
    """Variants whose minor-allele frequency is at least ``min_maf`` (NULL maf is dropped)."""
    return panel.where(F.col("maf") >= min_maf)
