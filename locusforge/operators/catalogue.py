"""A catalogue of association signals: credible sets that share variants, across loci and studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusforge.operators.components import connected_components


def signals_of_sets(members: DataFrame) -> DataFrame:
    """(locus_id, cs, signal_id) for every credible set in ``members`` (locus_id, cs, variant_id).

    Sets that share a variant, directly or through a chain of other sets, are one signal, named by the
    smallest variant_id in it. Each set links its variants to its smallest one only.
    """
    of_set = members.select("locus_id", "cs", "variant_id", F.min("variant_id").over(
        Window.partitionBy("locus_id", "cs")).alias("least"))
    signals = connected_components(of_set.select(F.col("variant_id").alias("a"), F.col("least").alias("b")))
    return of_set.select("locus_id", "cs", F.col("least").alias("node")).distinct().join(signals, "node").select(
        "locus_id", "cs", F.col("component").alias("signal_id"))


def signal_catalogue(members: DataFrame, signals: DataFrame) -> DataFrame:
    """One row per signal: its studies, sizes and most probable variant. ``members`` also needs study_id
    and prob."""
    return members.join(signals, ["locus_id", "cs"]).groupBy("signal_id").agg(
        F.sort_array(F.collect_set("study_id")).alias("studies"),
        F.count_distinct("locus_id").alias("n_loci"),
        F.count_distinct("locus_id", "cs").alias("n_sets"),
        F.count_distinct("variant_id").alias("n_variants"),
        F.max(F.struct("prob", "variant_id")).alias("top")).select(
        "signal_id", "studies", "n_loci", "n_sets", "n_variants", F.col("top.variant_id").alias("top_variant"),
        F.col("top.prob").alias("top_prob"))
