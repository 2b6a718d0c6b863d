"""Allele matching between summary statistics and the panel.

Two forms exist. The literal form matches on the exact key (so a variant reported with its
alleles swapped is lost) and then checks the alleles, which can never differ. The harmonising
form matches on (chrom, pos, unordered allele pair) and orients the effect to the panel's alt
allele, negating beta and z when the alleles are swapped; an exact-order match wins over a
swapped one at multi-allelic sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusforge.operators.loci import range_join


def _pair_key(df: DataFrame, ref: str, alt: str) -> DataFrame:
    return df.withColumns({"_lo": F.least(F.upper(ref), F.upper(alt)),
                           "_hi": F.greatest(F.upper(ref), F.upper(alt))})


def match_either_order(cut: DataFrame, panel: DataFrame, min_maf: float = 0.001) -> DataFrame:
    """Join window-cut sumstats rows (with locus_id) to panel variants at the same chrom and pos
    whose unordered allele pair is equal; one row per (locus, sumstats row, panel variant)."""
    s = _pair_key(cut, "ref", "alt")
    p = _pair_key(panel.where(F.col("maf") >= min_maf).select(
        F.col("variant_id").alias("panel_id"), F.col("chrom").alias("p_chrom"),
        F.col("pos").alias("p_pos"), F.col("ref").alias("p_ref"), F.col("alt").alias("p_alt")),
        "p_ref", "p_alt")
    p = p.withColumnsRenamed({"_lo": "p_lo", "_hi": "p_hi"})
    j = s.join(p, (s["chrom"] == p["p_chrom"]) & (s["pos"] == p["p_pos"])
               & (s["_lo"] == p["p_lo"]) & (s["_hi"] == p["p_hi"]), "inner")
    swapped = ~((F.upper(F.col("ref")) == F.col("p_ref")) & (F.upper(F.col("alt")) == F.col("p_alt")))
    return j.withColumn("swapped", swapped).drop("_lo", "_hi", "p_lo", "p_hi", "p_chrom", "p_pos")


def harmonize_alleles(loci: DataFrame, sumstats: DataFrame, panel: DataFrame,
                      min_maf: float = 0.001) -> DataFrame:
    """One row per (locus, panel variant): effect oriented to the panel's alt allele.

    When swapped: beta and z are negated, maf becomes 1 - maf and variant_id becomes the
    panel's. Where both an exact and a swapped sumstats row reach one panel variant, the exact
    one wins.
    """
    cut = range_join(sumstats, loci, keys=["study_id"])
    j = match_either_order(cut, panel, min_maf)
    sign = F.when(F.col("swapped"), -1.0).otherwise(1.0)
    j = j.withColumns({
        "beta": F.col("beta") * sign,
        "z": F.col("z") * sign,
        "maf": F.when(F.col("swapped"), 1.0 - F.col("maf")).otherwise(F.col("maf")),
        "variant_id": F.col("panel_id"),
    })
    w = Window.partitionBy("locus_id", "variant_id").orderBy(F.col("swapped").asc())
    j = j.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return j.select("locus_id", "variant_id", "swapped", "beta", "z", "maf",
                    "pos", "p", "se", "rsid")


def flip_alleles(lv: DataFrame, panel: DataFrame) -> DataFrame:
    """The allele check after matching: join each locus variant to the panel variant at the
    same chrom and pos with the same alleles in either order; negate z when they differ."""
    s = _pair_key(lv, "ref", "alt")
    p = _pair_key(panel.select(F.col("chrom").alias("p_chrom"), F.col("pos").alias("p_pos"),
                               F.col("ref").alias("p_ref"), F.col("alt").alias("p_alt")),
                  "p_ref", "p_alt").withColumnsRenamed({"_lo": "p_lo", "_hi": "p_hi"})
    j = s.join(p, (s["chrom"] == p["p_chrom"]) & (s["pos"] == p["p_pos"])
               & (s["_lo"] == p["p_lo"]) & (s["_hi"] == p["p_hi"]), "inner")
    flipped = (F.col("ref") != F.col("p_ref")) | (F.col("alt") != F.col("p_alt"))
    return j.select("locus_id", "variant_id", flipped.alias("flipped"),
                    F.when(flipped, -F.col("z")).otherwise(F.col("z")).alias("z_flipped"))
