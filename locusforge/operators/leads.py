"""Independent leads of a study: greedy thinning of its significant variants by distance, in parallel.

The definition is sequential: the strongest row becomes a lead, its neighbours within ``distance`` are
out, and this repeats with the rows left. But whether a row becomes a lead depends on its neighbours
only, so every row that is the strongest undecided one within its distance can be taken at once. With
position bins as wide as the distance there is at most one such row in a bin, the bin's strongest, and
it has to beat rows of the two bins beside it only. A round is therefore one aggregation and two joins
on (study, chromosome, bin), whose groups do not grow with a study, and the undecided rows shrink
quickly. Each round is written, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusforge.session import checkpoint

GENOME_WIDE = 5e-8
DISTANCE = 500_000
BIN = ["study_id", "chrom", "bin"]


def _around(rows: DataFrame) -> DataFrame:
    """Each row once for its own bin and for both beside it."""
    return rows.withColumn("bin", F.explode(F.array(F.col("bin") - 1, F.col("bin"), F.col("bin") + 1)))


def thin_by_distance(rows: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Leads among ``rows`` (canonical sumstats columns): strongest first, none within ``distance`` bases
    (ends included) of another of its study and chromosome. Strongest means smallest p, then largest |z|,
    then smallest variant_id; rows with a NULL in these or in pos, ref or alt take no part. Repeated
    rows count once."""
    undecided = checkpoint(
        rows.dropna(subset=["study_id", "chrom", "pos", "ref", "alt", "z", "p"]).select(
            "study_id", "chrom", F.floor(F.col("pos") / distance).alias("bin"), "pos",
            F.struct("p", (-F.abs("z")).alias("weakness"), "variant_id").alias("strength"),
            F.struct("ref", "alt", "beta", "se").alias("effect")), "undecided")
    leads = None
    while not undecided.isEmpty():
        best = (undecided.groupBy(*BIN).agg(F.min(F.struct("strength", "pos", "effect")).alias("best"))
                .select(*BIN, F.col("best.*")))
        rivals = _around(best.select(*BIN, F.col("pos").alias("at"), F.col("strength").alias("of")))
        unbeaten = (undecided.join(rivals, BIN).where(F.abs(F.col("pos") - F.col("at")) <= distance)
                    .groupBy("study_id", "chrom", "of").agg(F.min("strength").alias("strongest"))
                    .where("of = strongest").select("study_id", "chrom", F.col("of").alias("strength")))
        found = checkpoint(best.join(unbeaten, ["study_id", "chrom", "strength"], "left_semi"), "leads")
        near = _around(found.select(*BIN, F.col("pos").alias("at"))).alias("lead")
        rest = undecided.alias("row").join(
            near, [F.col(f"row.{k}") == F.col(f"lead.{k}") for k in BIN]
            + [F.abs(F.col("row.pos") - F.col("lead.at")) <= distance], "left_anti")
        undecided = checkpoint(rest, "undecided")
        leads = found if leads is None else leads.unionByName(found)
    leads = undecided if leads is None else leads
    return leads.select("study_id", F.col("strength.variant_id").alias("variant_id"), "chrom", "pos", "effect.*",
                        F.col("strength.p").alias("p"), (-F.col("strength.weakness")).alias("abs_z"))


def lead_list(leads: DataFrame, method: str = "distance") -> DataFrame:
    """Leads in the layout of a lead-variant list, found by ``method``, keyed chrom:pos:ref:alt with alt the effect allele."""
    return leads.select(
        "study_id", F.concat_ws(":", "chrom", "pos", "ref", "alt").alias("variant_id"), "chrom", "pos", "ref",
        "alt", "beta", "se", F.col("p").alias("pval"), F.lit(method).alias("clump_method"),
        F.lit("gwas").alias("type"))
