"""Fixed-effect meta-analysis of the studies of a trait."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusforge.functions.stats import chi2_nlog10p
from locusforge.functions.variants import make_variant_id
from locusforge.session import maybe_broadcast

# Rows are shuffled once, by trait and region; every later step groups by these columns and more.
REGION = 1_000_000
NO_HETEROGENEITY = 1e-6


def with_trait(sumstats: DataFrame, studies: DataFrame) -> DataFrame:
    """``sumstats`` rows of known studies, with trait (trimmed, lower case) and n_samples."""
    named = studies.select("study_id", F.lower(F.trim("trait")).alias("trait"), "n_samples")
    return sumstats.join(maybe_broadcast(named, row_bytes=128), "study_id")


def combine_studies(effects: DataFrame) -> DataFrame:
    """Inverse-variance weighted effect of every variant of a trait, with Cochran's q.

    Reads trait, study_id, n_samples, chrom, pos, ref, alt, beta and se; rows without a finite beta and a
    finite se above 0 take no part. The two alleles are put in text order, and beta follows the second.
    Where a study reports both orders, the row that was in text order counts.
    """
    variant = ["trait", "chrom", "region", "pos", "lo", "hi"]
    finite = effects.where("abs(beta) < double('infinity') and se > 0 and se < double('infinity')")
    oriented = finite.select(
        "trait", "study_id", "n_samples", "chrom", F.floor(F.col("pos") / REGION).alias("region"), "pos",
        F.least("ref", "alt").alias("lo"), F.greatest("ref", "alt").alias("hi"), (F.col("ref") > F.col("alt")).alias("swapped"),
        F.when(F.col("ref") > F.col("alt"), -F.col("beta")).otherwise(F.col("beta")).alias("b"),
        (1 / (F.col("se") * F.col("se"))).alias("w")).repartition("trait", "chrom", "region")
    one_each = (oriented.groupBy(*variant, "study_id").agg(F.min(F.struct("swapped", "b", "w", "n_samples")).alias("row"))
                .select(*variant, "row.*"))
    # The mean comes first, as squared differences from it are exact where sums of squares would cancel.
    together = Window.partitionBy(*variant)
    mean = F.sum(F.col("w") * F.col("b")).over(together) / F.sum("w").over(together)
    combined = one_each.withColumn("mean", mean).groupBy(*variant).agg(
        F.count("*").alias("n_studies"), F.sum("n_samples").alias("n_samples"), F.first("mean").alias("beta"),
        (1 / F.sqrt(F.sum("w"))).alias("se"), F.sum(F.expr("w * (b - mean) * (b - mean)")).alias("q"))
    scored = combined.withColumn("z", F.col("beta") / F.col("se")).withColumn("chi2", F.col("z") * F.col("z"))
    return scored.select(
        "trait", make_variant_id(F.col("chrom"), F.col("pos"), F.col("lo"), F.col("hi")).alias("variant_id"), "chrom", "pos",
        F.col("lo").alias("ref"), F.col("hi").alias("alt"), "n_studies", "n_samples", "beta", "se", "z",
        chi2_nlog10p(F.col("chi2")).alias("nlog10p"), F.when(F.col("q") < NO_HETEROGENEITY, 0.0).otherwise(F.col("q")).alias("q"))
