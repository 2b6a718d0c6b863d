"""Associations of variants that a study didn't report, from its reported neighbours and panel LD."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusforge.operators.genotypes import from_bytes, unpack_slices, with_packed_calls
from locusforge.operators.loci import range_join

RIDGE = 0.1
LEAST_R2 = 1e-6
IMPUTED = "locus_id string, variant_id string, pos long, n_known long, r2 double, z_imputed double"


def ld_with_known(calls: np.ndarray, known: np.ndarray) -> np.ndarray:
    """r of the known variants with all, a missing call counting as its variant's mean; 0 without
    variance. People are taken in slices."""
    total, n = np.zeros(len(calls)), np.zeros(len(calls))
    for x, called in unpack_slices(calls):
        total += x.sum(axis=1, dtype=float)
        n += called.sum(axis=1, dtype=float)
    mean = (total / np.maximum(n, 1))[:, None]
    products, squares = np.zeros((len(known), len(calls))), np.zeros(len(calls))
    for x, called in unpack_slices(calls, np.float64):
        x -= mean
        x *= called
        products += x[known] @ x.T
        squares += (x * x).sum(axis=1)
    scale = np.where(squares > 1e-9, 1 / np.sqrt(np.maximum(squares, 1e-9)), 0.0)
    return products * scale[known][:, None] * scale


def impute(r: np.ndarray, known: np.ndarray, others: np.ndarray, z: np.ndarray, ridge: float) -> tuple[np.ndarray, np.ndarray]:
    """r2 and imputed z of the others; z is NaN where r2 is too small."""
    c = r[:, others]
    weights = np.linalg.solve(r[:, known] + ridge * np.eye(len(known)), c)
    r2 = np.maximum((c * weights).sum(axis=0), 0.0)
    enough = r2 >= LEAST_R2
    return r2, np.where(enough, z @ weights / np.sqrt(np.where(enough, r2, 1.0)), np.nan)


def impute_missing(loci: DataFrame, known: DataFrame, panel: DataFrame, ridge: float = RIDGE, min_maf: float = 0.001) -> DataFrame:
    """One row for every panel variant in a locus's window that is not among its ``known`` ones
    (locus_id, variant_id, z, oriented to the panel's alt allele; rows without a finite z don't count).

    A locus is one grouped Arrow call over packed genotypes; its size is bounded by its window. Loci
    without known variants give no rows.
    """
    ids = known.where("abs(z) < double('infinity')").select("locus_id", "variant_id", "z")
    usable = panel.where(F.col("maf") >= min_maf).select("variant_id", "chrom", "pos", "dosages")
    windows = loci.join(ids.select("locus_id").distinct(), "locus_id", "left_semi")
    rows = (range_join(with_packed_calls(usable), windows).drop("chrom")
            .join(ids, ["locus_id", "variant_id"], "left"))

    def run(table: pa.Table) -> pa.Table:
        z = table.column("z").to_numpy().astype(float)
        reported, others = np.flatnonzero(np.isfinite(z)), np.flatnonzero(~np.isfinite(z))
        r = ld_with_known(from_bytes(table.column("calls")), reported)
        r2, imputed = impute(r, reported, others, z[reported], ridge)
        out = table.select(["locus_id", "variant_id", "pos"]).take(pa.array(others))
        return (out.append_column("n_known", pa.array(np.full(len(others), len(reported)), pa.int64()))
                .append_column("r2", pa.array(r2)).append_column("z_imputed", pa.array(imputed, from_pandas=True)))

    # Small in bytes but heavy in work, so adaptive execution must not put loci together.
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism * 4, 1)
    return rows.repartition(tasks, "locus_id").groupBy("locus_id").applyInArrow(run, IMPUTED)
