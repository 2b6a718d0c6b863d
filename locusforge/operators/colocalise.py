"""Colocalisation: do the signals of two loci of different studies come from one causal variant?

Under one causal variant per locus, the evidence for each hypothesis is a sum of single-effect Bayes
factors over the variants that both loci hold (Giambartolomei et al. 2014). Loci meet through an
inverted list: position blocks hold the Bayes factors of every locus with variants there, and only
loci that share a block are compared. Where a block is crowded its loci are dealt to tiles, and each
pair of tiles is one task, so memory depends on the tile and not on how many studies have a signal
there. Sums are kept as logarithms throughout, so large Bayes factors don't overflow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusforge.session import ship_package

BLOCK_BASES = 100_000
TILE_LOCI = 128
PRIORS = (1e-4, 1e-4, 1e-5)  # of a variant being causal in locus_a, in locus_b, in both
BLOCK_SUMS = "locus_a string, locus_b string, n_shared long, log_a double, log_b double, log_ab double"


def _log_sums(values: np.ndarray) -> np.ndarray:
    """log(sum(exp(row))) of every row; -inf entries count as nothing."""
    top = values.max(axis=1, keepdims=True)
    top[~np.isfinite(top)] = 0.0
    with np.errstate(divide="ignore"):
        return np.log(np.exp(values - top).sum(axis=1)) + top[:, 0]


def _compare_tiles(table: pa.Table) -> pa.Table:
    """Sums over one block of positions for all pairs of loci of two tiles."""
    names, place = np.unique(np.array(table["locus_id"].to_pylist(), dtype=object), return_inverse=True)
    variants, column = np.unique(np.array(table["variant_id"].to_pylist(), dtype=object), return_inverse=True)
    lbf = np.full((len(names), len(variants)), -np.inf)
    lbf[place, column] = table["lbf"].to_numpy()
    study, tile = np.empty(len(names), dtype=object), np.zeros(len(names), np.int64)
    study[place], tile[place] = table["study_id"].to_pylist(), table["tile"].to_numpy()
    first, second = table["tile_a"][0].as_py(), table["tile_b"][0].as_py()
    out = []
    for a in np.flatnonzero(tile == first):
        # Within one tile each pair comes up twice, so only later names are taken.
        others = np.flatnonzero((tile == second) & (study != study[a]) & ((first != second) | (np.arange(len(names)) > a)))
        own = np.flatnonzero(np.isfinite(lbf[a]))
        theirs = lbf[np.ix_(others, own)]
        shared = np.isfinite(theirs)
        some = shared.any(axis=1)
        others, theirs, shared = others[some], theirs[some], shared[some]
        if not len(others):
            continue
        mine = np.where(shared, lbf[a, own], -np.inf)
        sums = _log_sums(mine), _log_sums(theirs), _log_sums(mine + theirs)
        swap = names[others] < names[a]
        out.append(pa.table({
            "locus_a": np.where(swap, names[others], names[a]), "locus_b": np.where(swap, names[a], names[others]),
            "n_shared": shared.sum(axis=1), "log_a": np.where(swap, sums[1], sums[0]),
            "log_b": np.where(swap, sums[0], sums[1]), "log_ab": sums[2]}))
    if out:
        return pa.concat_tables(out)
    return pa.table({"locus_a": pa.array([], pa.string()), "locus_b": pa.array([], pa.string()),
                     "n_shared": pa.array([], pa.int64()), "log_a": pa.array([], pa.float64()),
                     "log_b": pa.array([], pa.float64()), "log_ab": pa.array([], pa.float64())})


def _log_sum(name: str) -> F.Column:
    """log(sum(exp(x))) over the blocks of a pair, of which a locus window touches only a few."""
    parts = F.col("parts")
    top = F.array_max(F.transform(parts, lambda b: b[name]))
    return top + F.log(F.aggregate(parts, F.lit(0.0), lambda total, b: total + F.exp(b[name] - top)))


def colocalise(effects: DataFrame, block_bases: int = BLOCK_BASES, tile_loci: int = TILE_LOCI,
               priors: tuple[float, float, float] = PRIORS) -> DataFrame:
    """One row per pair of loci of different studies that share a variant: their number, and the
    probabilities of no association (h0), one in locus_a or locus_b only (h1, h2), two causal variants
    (h3) and one shared causal variant (h4).

    ``effects`` has locus_id, study_id, chrom, pos, variant_id and lbf; rows with a NULL or infinite lbf
    take no part. locus_a is the smaller id.
    """
    ship_package(effects.sparkSession)
    rows = effects.where(F.abs("lbf") < float("inf")).select(
        "locus_id", "study_id", "variant_id", "lbf", "chrom", F.floor(F.col("pos") / block_bases).alias("block"))
    crowd = rows.groupBy("chrom", "block").agg(
        F.ceil(F.count_distinct("locus_id") / tile_loci).cast("int").alias("tiles"), F.count_distinct("study_id").alias("studies"))
    dealt = (rows.join(crowd.where("studies > 1"), ["chrom", "block"])
             .withColumn("tile", F.pmod(F.hash("locus_id"), F.col("tiles")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))))
    blocks = (dealt.select("chrom", "block", F.least("tile", "other").alias("tile_a"),
                           F.greatest("tile", "other").alias("tile_b"), "tile", "locus_id", "study_id", "variant_id", "lbf")
              .groupBy("chrom", "block", "tile_a", "tile_b").applyInArrow(_compare_tiles, BLOCK_SUMS))
    pairs = blocks.groupBy("locus_a", "locus_b").agg(
        F.sum("n_shared").alias("n_shared"), F.collect_list(F.struct("log_a", "log_b", "log_ab")).alias("parts"))
    pairs = pairs.select("locus_a", "locus_b", "n_shared", _log_sum("log_a").alias("a"), _log_sum("log_b").alias("b"),
                         _log_sum("log_ab").alias("ab"))
    in_a, in_b, in_both = (float(p) for p in priors)
    # Two different variants: every combination less those of a variant with itself.
    apart = F.col("a") + F.col("b") + F.log1p(-F.least(F.exp(F.col("ab") - F.col("a") - F.col("b")), F.lit(1.0)))
    weights = {
        "h0": F.lit(0.0),
        "h1": F.col("a") + F.log(F.lit(in_a)),
        "h2": F.col("b") + F.log(F.lit(in_b)),
        "h3": F.when(F.col("n_shared") > 1, apart + F.log(F.lit(in_a * in_b))),
        "h4": F.col("ab") + F.log(F.lit(in_both)),
    }
    pairs = pairs.withColumns(weights).withColumn("top", F.greatest(*weights))
    scaled = {h: F.coalesce(F.exp(F.col(h) - F.col("top")), F.lit(0.0)) for h in weights}
    total = sum(scaled.values())
    return pairs.select("locus_a", "locus_b", "n_shared", *((scaled[h] / total).alias(f"pp_{h}") for h in weights))
