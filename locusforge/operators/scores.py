"""Polygenic scores of the people of a genotype panel."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusforge.operators.genotypes import from_bytes, unpack_slices, with_packed_calls

# Variants of a study that one call adds up. A study with more is split over several.
BLOCK = 1024
PARTS = "study_id string, first long, scores array<double>, missing array<long>"


def nearest_weights(effects: DataFrame, loci: DataFrame) -> DataFrame:
    """(study_id, variant_id, weight) from per-locus effects (locus_id, variant_id, pos, post_mean): where
    loci of a study overlap, the one whose lead is nearest counts, then the smallest locus_id."""
    of_locus = loci.select("locus_id", "study_id", F.col("pos").alias("lead_pos"))
    return (effects.where("post_mean is not null").select("locus_id", "variant_id", "pos", "post_mean").join(of_locus, "locus_id")
            .groupBy("study_id", "variant_id")
            .agg(F.min_by("post_mean", F.struct(F.abs(F.col("pos") - F.col("lead_pos")), "locus_id")).alias("weight")))


def _add_up(table: pa.Table) -> pa.Table:
    """Partial scores of one block of a study's variants, a row per slice of people."""
    calls = from_bytes(table.column("calls"))
    weight = table.column("weight").to_numpy()
    total, squares, n = np.zeros((3, len(calls)))
    for x, called in unpack_slices(calls):
        total += x.sum(axis=1, dtype=float)
        squares += (x * x).sum(axis=1, dtype=float)
        n += called.sum(axis=1, dtype=float)
    mean = total / np.maximum(n, 1)
    spread = np.sqrt(np.maximum(n * squares - total * total, 0)) / np.maximum(n, 1)
    per_unit = np.where(spread > 0, weight / np.where(spread > 0, spread, 1), 0.0)
    first, scores, missing = [], [], []
    at = 0
    for x, called in unpack_slices(calls, np.float64):
        first.append(at)
        scores.append(per_unit @ x - (per_unit * mean) @ called)
        missing.append((len(calls) - called.sum(axis=0)).astype(np.int64))
        at += x.shape[1]
    return pa.table({"study_id": pa.array([table.column("study_id")[0].as_py()] * len(first), pa.string()),
                     "first": pa.array(first, pa.int64()), "scores": pa.array(scores, pa.list_(pa.float64())),
                     "missing": pa.array(missing, pa.list_(pa.int64()))})


def score_people(weights: DataFrame, panel: DataFrame, people: DataFrame) -> DataFrame:
    """One row per study with weights and person: the sum of weight x standardised dosage, and how many
    calls are missing (each adds 0, as do variants without variance).

    Variants of a study are dealt into blocks that are summed on their own, so one study's work spreads
    over many tasks, and only sums per person leave them. Weights of variants that the panel lacks are
    not used.
    """
    sizes = weights.groupBy("study_id").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    calls = with_packed_calls(panel.select("variant_id", "dosages"))
    rows = (weights.join(sizes, "study_id").withColumn("block", F.expr("pmod(xxhash64(variant_id), blocks)"))
            .join(calls, "variant_id").select("study_id", "block", "weight", "calls"))
    parts = rows.groupBy("study_id", "block").applyInArrow(_add_up, PARTS)
    each = parts.select("study_id", "first", F.posexplode(F.arrays_zip("scores", "missing")).alias("at", "of"))
    sums = each.groupBy("study_id", (F.col("first") + F.col("at")).cast("int").alias("sample_idx")).agg(
        F.sum("of.scores").alias("score"), F.sum("of.missing").alias("n_missing"))
    # The join also drops the places that fill a panel up to whole bytes.
    return sums.join(people.select("sample_idx", "iid"), "sample_idx").select(
        "study_id", "sample_idx", "iid", "score", "n_missing")
