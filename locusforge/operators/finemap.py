"""Fine-mapping as Spark jobs: one grouped Arrow UDF call per locus, then set logic in SQL.

A fit needs a whole locus (z and the p x p LD matrix) in one Python worker. Variants and what their LD
comes from are hash-partitioned by locus into a fixed number of tasks and meet there (adaptive execution
would otherwise coalesce these small-in-bytes, heavy-in-CPU groups into a few tasks). The matrix is built
in the task, once however many sets of z are fitted to it, so that it is never shuffled or stored. A
locus's size is bounded by its window, so a group never grows with the data; scale comes from the number
of loci.

The ``ld`` of a fit has one of these forms:

* packed genotypes (locus_id, idx, calls), from which r is computed;
* pairs (locus_id, idx, other_idx, r), in either order, with r = 0 for the others and 1 on the diagonal;
* rows (locus_id, idx, r) of the matrix, with r as an array in idx order.

Variants without a finite z are left out of a fit, and undefined LD (too few shared calls, or no
variance among them) is read as 0, on the diagonal as 1, so a few gaps don't cost a whole locus.

Everything after the fit - credible sets, purity, de-duplication, combined PIPs, the wide table
and reports - is ordinary windows, aggregations and joins on the long ``effects`` table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusforge.operators.genotypes import from_bytes
from locusforge.operators.kernels import conditional
from locusforge.operators.kernels import susie as K
from locusforge.operators.kernels import susie_inf as inf
from locusforge.operators.ld import locus_ld
from locusforge.operators.qc import lower_median_by
from locusforge.session import ship_package

EFFECTS_SCHEMA = T.StructType([
    T.StructField("locus_id", T.StringType()),
    T.StructField("effect", T.IntegerType()),
    T.StructField("variant_id", T.StringType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("pip", T.DoubleType()),
    T.StructField("mu", T.DoubleType()),
    T.StructField("omega", T.DoubleType()),
    T.StructField("lbf", T.DoubleType()),
    T.StructField("ssq", T.DoubleType()),
    T.StructField("alpha_inf", T.DoubleType()),
    T.StructField("sigmasq", T.DoubleType()),
    T.StructField("tausq", T.DoubleType()),
    T.StructField("n_iter", T.IntegerType()),
    T.StructField("converged", T.BooleanType()),
    T.StructField("status", T.StringType()),
    T.StructField("purity", T.DoubleType()),
])

RSS_SCHEMA = T.StructType([
    T.StructField("locus_id", T.StringType()),
    T.StructField("variant_id", T.StringType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("pip", T.DoubleType()),
    T.StructField("cs", T.IntegerType()),
    T.StructField("n_iter", T.IntegerType()),
    T.StructField("converged", T.BooleanType()),
    T.StructField("status", T.StringType()),
])

EIGEN_SCHEMA = T.StructType([
    T.StructField("locus_id", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("eigenvalue", T.DoubleType()),
    T.StructField("vector", T.ArrayType(T.DoubleType())),
    T.StructField("status", T.StringType()),
])

SHRINK_SCHEMA = T.StructType([
    T.StructField("locus_id", T.StringType()),
    T.StructField("x_hat", T.DoubleType()),
    T.StructField("lbf", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

SIGNALS_SCHEMA = T.StructType([
    T.StructField("locus_id", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("variant_id", T.StringType()),
    T.StructField("z", T.DoubleType()),
    T.StructField("cond_z", T.DoubleType()),
    T.StructField("joint_z", T.DoubleType()),
    T.StructField("status", T.StringType()),
])


# ---------------------------------------------------------------------------------------------
# Assembling one locus inside a task


def _ld_array(ld: pa.Table, size: int) -> np.ndarray:
    """The LD matrix of one locus of ``size`` variants; undefined entries are NaN."""
    if "other_idx" in ld.column_names:
        matrix = np.zeros((size, size))
        a, b = ld.column("row").to_numpy(), ld.column("other_idx").to_numpy()
        matrix[a, b] = matrix[b, a] = ld.column("r").to_numpy(zero_copy_only=False)
        np.fill_diagonal(matrix, 1.0)
        return matrix
    ld = ld.take(pa.array(np.argsort(ld.column("row").to_numpy(), kind="stable")))
    if "calls" in ld.column_names:
        return locus_ld(from_bytes(ld.column("calls")))
    r = ld.column("r").combine_chunks()
    if np.any(np.diff(r.offsets.to_numpy()) != len(r)):
        raise ValueError("LD rows do not form a square matrix")
    return r.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(r), len(r))


def _status_table(schema: T.StructType, locus: str, status: str) -> pa.Table:
    known = {"locus_id": locus, "status": status}
    return pa.table({f.name: pa.array([known.get(f.name)], type=_arrow_type(f.dataType)) for f in schema})


def _arrow_type(dt):
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    return pa.float64()


def _each_locus(schema: T.StructType, body: Callable, complete: bool, needs_n: bool, needs_z: bool):
    """Run ``body(locus, ids, idx, z, R, n)`` for one locus, once per scenario of its variants. A
    locus that can't be fitted gives a status row and never stops the job."""
    def fit(locus: str, variants: pa.Table, matrix: np.ndarray) -> pa.Table:
        variants = variants.take(pa.array(np.argsort(variants.column("idx").to_numpy(), kind="stable")))
        z = variants.column("z").to_numpy(zero_copy_only=False).astype(np.float64)
        n = variants.column("n_sample")[0].as_py()
        if needs_n and (n is None or n <= 1):
            return _status_table(schema, locus, "skipped: no sample size")
        if complete and needs_z and not np.isfinite(z).all():
            return _status_table(schema, locus, "failed: non-finite z")
        kept = np.arange(len(z)) if complete else np.flatnonzero(np.isfinite(z))
        if not len(kept):
            return _status_table(schema, locus, "skipped: no variants with a z")
        rows = variants.column("ld_row").to_numpy()[kept]
        R = matrix[np.ix_(rows, rows)]
        if complete and not np.isfinite(R).all():
            return _status_table(schema, locus, "failed: non-finite LD")
        undefined = ~np.isfinite(R)
        R[undefined] = 0.0
        R[np.diag_indices(len(R))] = np.where(undefined.diagonal(), 1.0, R.diagonal())
        ids = variants.column("variant_id").to_pylist()
        return body(locus, [ids[k] for k in kept], variants.column("idx").to_numpy()[kept].astype(np.int32),
                    z[kept], R, None if n is None else float(n))

    def run(variants: pa.Table, ld: pa.Table) -> pa.Table:
        if not variants.num_rows:
            return pa.table({f.name: pa.array([], type=_arrow_type(f.dataType)) for f in schema}
                            | {"scenario": pa.array([], type=pa.string())})
        locus = variants.column("locus_id")[0].as_py()
        of_rows = np.array(variants.column("scenario").to_pylist(), dtype=object)
        fitted = []
        matrix = None
        for scenario in sorted(set(of_rows)):
            try:
                if matrix is None:
                    matrix = _ld_array(ld, int(variants.column("ld_row").to_numpy().max()) + 1)
                out = fit(locus, variants.take(pa.array(np.flatnonzero(of_rows == scenario))), matrix)
            except Exception as problem:  # reported in the status of the locus, so that the others go on
                out = _status_table(schema, locus, f"failed: {type(problem).__name__}: {problem}"[:500])
            fitted.append(out.append_column("scenario", pa.array([scenario] * len(out), type=pa.string())))
        return pa.concat_tables(fitted)
    return run


# ---------------------------------------------------------------------------------------------
# Per-locus bodies


VARIANCES = {"moments": "moments", "MLE": "likelihood"}


def _least_ld(pip: np.ndarray, by_id: np.ndarray, strength: np.ndarray, coverage: float) -> float:
    """Least |r| between two members of the shortest set of variants, by falling PIP, that reaches
    ``coverage``; 1 for a single member. ``strength`` is |r| with infinity on the diagonal."""
    order = np.lexsort((by_id, -pip))
    size = min(len(pip), int(np.sum(np.cumsum(pip[order]) < coverage)) + 1)
    members = order[:size]
    if size == 1:
        return 1.0
    return float(min(strength[np.ix_(members[i:i + 512], members)].min() for i in range(0, size, 512)))


def _susie_inf_body(L, variances, maxiter, pip_tol, coverage):
    def body(locus, ids, idx, z, R, n):
        # R is the LD matrix, or its eigenpairs as (V, n * eigenvalues).
        ld = inf.Spectrum(R[0], np.maximum(R[1], 0.0), n) if isinstance(R, tuple) else inf.Spectrum.of(R, n)
        fit = inf.fit(ld, z, effects=L, variances=variances, most_rounds=maxiter, tolerance=pip_tol)
        p = len(ids)
        purity = np.full(L, np.nan)
        if not isinstance(R, tuple):
            strength, by_id = np.abs(R), np.argsort(np.argsort(np.array(ids, dtype=object)))
            np.fill_diagonal(strength, np.inf)
            purity = np.array([_least_ld(pip, by_id, strength, coverage) for pip in fit.pip])
        eff = np.repeat(np.arange(1, L + 1, dtype=np.int32), p)
        rows = len(eff)
        return pa.table({
            "locus_id": pa.array([locus] * rows, type=pa.string()),
            "effect": pa.array(eff, type=pa.int32()),
            "variant_id": pa.array(ids * L, type=pa.string()),
            "idx": pa.array(np.tile(idx, L), type=pa.int32()),
            "pip": pa.array(fit.pip.ravel(), type=pa.float64()),
            "mu": pa.array(fit.mean.ravel(), type=pa.float64()),
            "omega": pa.array(fit.precision.ravel(), type=pa.float64()),
            "lbf": pa.array(fit.log_bf.ravel(), type=pa.float64()),
            "ssq": pa.array(np.repeat(fit.prior_variance, p), type=pa.float64()),
            "alpha_inf": pa.array(np.tile(fit.background_mean, L), type=pa.float64()),
            "sigmasq": pa.array(np.full(rows, fit.noise), type=pa.float64()),
            "tausq": pa.array(np.full(rows, fit.background), type=pa.float64()),
            "n_iter": pa.array(np.full(rows, fit.rounds, dtype=np.int32), type=pa.int32()),
            "converged": pa.array(np.full(rows, fit.converged), type=pa.bool_()),
            "status": pa.array(["fitted"] * rows, type=pa.string()),
            "purity": pa.array(np.repeat(purity, p), type=pa.float64(), from_pandas=True),
        })
    return body


def _susie_rss_body(L, coverage, min_abs_corr):
    def body(locus, ids, idx, z, R, n):
        fit = K.susie_rss(z, R, n, L=L)
        sets = K.rss_credible_sets(fit["alpha"], fit["kept"], R, coverage, min_abs_corr)
        cs = np.full(len(ids), -1, dtype=np.int32)
        for number, members in enumerate(sets, start=1):
            cs[members] = number
        p = len(ids)
        return pa.table({
            "locus_id": pa.array([locus] * p, type=pa.string()),
            "variant_id": pa.array(ids, type=pa.string()),
            "idx": pa.array(idx, type=pa.int32()),
            "pip": pa.array(fit["pip"], type=pa.float64()),
            "cs": pa.array(cs, type=pa.int32(), mask=cs < 0),
            "n_iter": pa.array(np.full(p, fit["n_iter"], dtype=np.int32), type=pa.int32()),
            "converged": pa.array(np.full(p, fit["converged"]), type=pa.bool_()),
            "status": pa.array(["fitted"] * p, type=pa.string()),
        })
    return body


def _eigen_body(locus, ids, idx, z, R, n):
    lam, V = K.eigen(R)
    p = len(lam)
    vec = pa.ListArray.from_arrays(pa.array(np.arange(0, p * p + 1, p, dtype=np.int32)),
                                   pa.array(np.ascontiguousarray(V.T).ravel(), type=pa.float64()))
    return pa.table({
        "locus_id": pa.array([locus] * p, type=pa.string()),
        "k": pa.array(np.arange(p, dtype=np.int32), type=pa.int32()),
        "eigenvalue": pa.array(lam, type=pa.float64()),
        "vector": vec,
        "status": pa.array(["fitted"] * p, type=pa.string()),
    })


def _shrink_body(tau):
    def body(locus, ids, idx, z, R, n):
        x_hat, lbf = K.shrinkage_test(z, R, tau=tau)
        return pa.table({"locus_id": pa.array([locus], type=pa.string()),
                         "x_hat": pa.array([x_hat], type=pa.float64()),
                         "lbf": pa.array([lbf], type=pa.float64()),
                         "status": pa.array(["fitted"], type=pa.string())})
    return body


def _signals_body(p_limit, most_explained):
    def body(locus, ids, idx, z, R, n):
        found = conditional.select_signals(R, z, p_limit, most_explained)
        at = [k for k, _ in found]
        return pa.table({
            "locus_id": pa.array([locus] * len(at), type=pa.string()),
            "rank": pa.array(np.arange(1, len(at) + 1), type=pa.int32()),
            "variant_id": pa.array([ids[k] for k in at], type=pa.string()),
            "z": pa.array(z[at], type=pa.float64()),
            "cond_z": pa.array([c for _, c in found], type=pa.float64()),
            "joint_z": pa.array(conditional.joint_z(R, z, at) if at else [], type=pa.float64()),
            "status": pa.array(["fitted"] * len(at), type=pa.string()),
        })
    return body


# ---------------------------------------------------------------------------------------------
# Spark operators


def fit_variants(lv: DataFrame, loci: DataFrame) -> DataFrame:
    """What a fit reads of each locus variant beside its LD: (locus_id, scenario, idx, ld_row,
    variant_id, z, n_sample).

    ``ld_row`` is the variant's row in the LD of its locus (its ``idx`` unless ``lv`` says otherwise,
    so that a copied variant can share the row of its original). With a ``scenario`` column the
    variants of each scenario are fitted apart, all to the same LD.
    """
    scenario = F.col("scenario") if "scenario" in lv.columns else F.lit("")
    row = F.col("ld_row") if "ld_row" in lv.columns else F.col("idx")
    return (lv.select("locus_id", scenario.alias("scenario"), "idx", row.alias("ld_row"), "variant_id", "z")
            .join(loci.select("locus_id", "n_sample"), "locus_id", "left"))


def fit_tasks(spark: SparkSession) -> int:
    """Tasks that loci are dealt to: four per core."""
    return max(int(spark.sparkContext.defaultParallelism) * 4, 1)


def _per_locus(ld: DataFrame, variants: DataFrame, schema: T.StructType, body: Callable,
               complete: bool = False, needs_n: bool = True, needs_z: bool = True) -> DataFrame:
    """One Arrow call per locus over its LD and its variants, hash-partitioned over four tasks
    per core, so that large loci rarely share a task and the scheduler evens out the rest. With
    ``complete`` a locus with any gap is reported as failed. Adds ``scenario`` where ``variants``
    name any."""
    spark = variants.sparkSession
    ship_package(spark)
    tasks = fit_tasks(spark)
    # Both sides may come from the same frame, so the LD side is keyed by a column of its own.
    values = [c for c in ("other_idx", "calls", "r") if c in ld.columns]
    ld = ld.select(F.col("locus_id").alias("ld_locus"), F.col("idx").alias("row"), *values)
    out = T.StructType(schema.fields + [T.StructField("scenario", T.StringType())])
    return (variants.repartition(tasks, "locus_id").groupBy("locus_id")
            .cogroup(ld.repartition(tasks, "ld_locus").groupBy("ld_locus"))
            .applyInArrow(_each_locus(schema, body, complete, needs_n, needs_z), out))


def susie_inf_fits(ld: DataFrame, variants: DataFrame, L: int = 10, method: str = "moments",
                   maxiter: int = 100, pip_tol: float = 1e-3, coverage: float = 0.9) -> DataFrame:
    """Long per-effect fit rows (plus one status row for a locus that could not be fitted).
    ``method`` is "moments" or "MLE". ``purity`` is the least |r| within the credible set of each
    effect at ``coverage``, taken here, where the LD of the locus is at hand."""
    body = _susie_inf_body(L, VARIANCES[method], maxiter, pip_tol, coverage)
    return _per_locus(ld, variants, EFFECTS_SCHEMA, body)


def susie_rss_fits(ld: DataFrame, variants: DataFrame, L: int = 10, coverage: float = 0.95,
                   min_abs_corr: float = 0.5) -> DataFrame:
    """Per-variant PIPs and credible sets of the sum of single effects without a background."""
    return _per_locus(ld, variants, RSS_SCHEMA, _susie_rss_body(L, coverage, min_abs_corr))


def ld_eigen(ld: DataFrame, variants: DataFrame, complete: bool = True) -> DataFrame:
    """Eigenpairs of every locus's LD. With ``complete`` all variants take part and a locus with
    undefined LD has none; without it gaps are treated as in a fit."""
    return _per_locus(ld, variants, EIGEN_SCHEMA, _eigen_body, complete, needs_n=False, needs_z=False)


def ld_shrinkage_test(ld: DataFrame, variants: DataFrame, tau: float = 0.04) -> DataFrame:
    """Shrinkage weight and log Bayes factor of every locus with complete z and LD."""
    return _per_locus(ld, variants, SHRINK_SCHEMA, _shrink_body(tau), complete=True, needs_n=False)


def independent_signals(ld: DataFrame, variants: DataFrame, p_limit: float = 5e-8,
                        most_explained: float = 0.9) -> DataFrame:
    """Signals of every locus by stepwise conditioning: the strongest variant, then the strongest given
    those already chosen, while its p-value is at most ``p_limit``. Variants whose variance the chosen
    ones explain beyond ``most_explained`` are passed over. No sample size is needed."""
    return _per_locus(ld, variants, SIGNALS_SCHEMA, _signals_body(p_limit, most_explained), needs_n=False)


def fit_status(loci: DataFrame, fits: DataFrame) -> DataFrame:
    """One status per locus: fitted, failed or skipped with a reason."""
    st = fits.groupBy("locus_id").agg(F.first("status").alias("status"))
    return (loci.select("locus_id", "study_id").join(st, "locus_id", "left")
            .withColumn("status", F.coalesce("status", F.lit("skipped: no variants"))))


def single_effect_pip(lv: DataFrame, loci: DataFrame, ssq: float = 0.2,
                      prior: str | None = None) -> DataFrame:
    """PIPs of one effect with fixed prior variance and no LD, normalised within each locus.

    ``prior`` names a column of prior weights (normalised within the locus); without it every
    variant of a locus has prior 1/p.
    """
    df = lv.where(F.col("z").isNotNull()).join(loci.select("locus_id", "n_sample"), "locus_id")
    df = df.where(F.col("n_sample").isNotNull())
    omega = F.col("n_sample") + 1.0 / ssq
    lbf = (F.col("n_sample") * F.col("z") * F.col("z")) / (2.0 * omega) - 0.5 * F.log(omega * ssq)
    w = Window.partitionBy("locus_id")
    df = df.withColumn("lbf", lbf)
    if prior is None:
        df = df.withColumn("_p", F.count("*").over(w))
        df = df.withColumn("_lp", F.col("lbf") - F.log(F.col("_p").cast("double")))
    else:
        log_prior = F.log(F.col(prior)) - F.log(F.sum(prior).over(w))
        df = df.withColumn("_lp", F.col("lbf") + log_prior)
    df = df.withColumn("_m", F.max("_lp").over(w))
    df = df.withColumn("_e", F.exp(F.col("_lp") - F.col("_m")))
    return df.select("locus_id", "variant_id", "lbf",
                     (F.col("_e") / F.sum("_e").over(w)).alias("pip"))


def credible_sets(effects: DataFrame, coverage: float = 0.9) -> DataFrame:
    """Per (locus, effect): the shortest prefix by falling pip (ties by variant_id) whose pips
    reach ``coverage``."""
    w = Window.partitionBy("locus_id", "effect").orderBy(F.col("pip").desc(), "variant_id")
    before = F.sum("pip").over(w.rowsBetween(Window.unboundedPreceding, -1))
    df = (effects.where(F.col("effect").isNotNull())
          .withColumn("_before", before)
          .withColumn("rank", F.row_number().over(w).cast("int")))
    df = df.where(F.col("_before").isNull() | (F.col("_before") < coverage))
    return df.select("locus_id", "effect", "variant_id", "idx", "rank", "pip",
                     (F.coalesce("_before", F.lit(0.0)) + F.col("pip")).alias("cum_pip"), "purity")


def set_purity(sets: DataFrame, limit: float = 0.1) -> DataFrame:
    """Members, purity (least |r| between two of them, as the fit found it) and whether that is
    above ``limit``, for every credible set."""
    return (sets.groupBy("locus_id", "effect")
            .agg(F.count("*").cast("int").alias("n_members"), F.first("purity").alias("purity"))
            .withColumn("passed", F.col("purity") > limit))


def dedup_sets(sets: DataFrame, purity: DataFrame) -> DataFrame:
    """Sets of passing effects, repeats merged, numbered 1.. by their smallest effect."""
    ok = sets.join(purity.where("passed").select("locus_id", "effect"), ["locus_id", "effect"],
                   "left_semi")
    keys = ok.groupBy("locus_id", "effect").agg(
        F.array_sort(F.collect_list("variant_id")).alias("_members"))
    first = keys.groupBy("locus_id", "_members").agg(F.min("effect").alias("effect"))
    w = Window.partitionBy("locus_id").orderBy("effect")
    first = first.withColumn("cs", F.row_number().over(w).cast("int"))
    return (ok.join(first.select("locus_id", "effect", "cs"), ["locus_id", "effect"])
            .select("locus_id", "cs", "variant_id", "effect", "pip"))


def combine_effects(effects: DataFrame) -> DataFrame:
    """prob = 1 - prod(1 - pip) over effects; post_mean = sum(mu pip) + alpha_inf."""
    e = effects.where(F.col("effect").isNotNull())
    return e.groupBy("locus_id", "variant_id").agg(
        (1.0 - F.product(1.0 - F.col("pip"))).alias("prob"),
        (F.sum(F.col("mu") * F.col("pip")) + F.first("alpha_inf")).alias("post_mean"))


def wide_results(lv: DataFrame, effects: DataFrame, sets: DataFrame, L: int = 10,
                 fitted_only: bool = True) -> DataFrame:
    """The wide per-locus table: input columns, prob, per-effect columns, posterior mean,
    variances and the largest set number holding the variant (-1 if none)."""
    e = effects.where(F.col("effect").isNotNull())
    aggs = []
    for name, col in (("alpha", "pip"), ("mu", "mu"), ("omega", "omega"),
                      ("lbf_variable", "lbf")):
        for l in range(1, L + 1):
            aggs.append(F.max(F.when(F.col("effect") == l, F.col(col))).alias(f"{name}{l}"))
    per = e.groupBy("locus_id", "variant_id").agg(
        (1.0 - F.product(1.0 - F.col("pip"))).alias("prob"),
        F.first("alpha_inf").alias("alpha"),
        (F.sum(F.col("mu") * F.col("pip")) + F.first("alpha_inf")).alias("post_mean"),
        F.first("tausq").alias("tausq"), F.first("sigmasq").alias("sigmasq"),
        F.first("converged").alias("converged"),
        *aggs)
    cs = sets.groupBy("locus_id", "variant_id").agg(F.max("cs").alias("cs"))
    out = (lv.join(per, ["locus_id", "variant_id"], "inner" if fitted_only else "left")
           .join(cs, ["locus_id", "variant_id"], "left")
           .withColumn("cs", F.coalesce(F.col("cs"), F.lit(-1)).cast("int")))
    return out


def annotate_with_sets(lv: DataFrame, combined: DataFrame, sets: DataFrame) -> DataFrame:
    """Every locus variant with its combined PIP and the largest set holding it, by variant."""
    cs = sets.groupBy("locus_id", "variant_id").agg(F.max("cs").alias("cs"))
    return (lv.select("locus_id", "variant_id")
            .join(combined.select("locus_id", "variant_id", "prob"), ["locus_id", "variant_id"], "left")
            .join(cs, ["locus_id", "variant_id"], "left")
            .select("locus_id", "variant_id", "prob", F.col("cs").cast("int").alias("cs"),
                    F.col("cs").isNotNull().alias("in_set")))


def credible_set_report(rss: DataFrame, lv: DataFrame, dentist_flags: DataFrame) -> DataFrame:
    """One row per set member: position (idx + 1), z vector of the set in report order, overall
    PIP, p-value, z and outlier flag, ordered by falling signed z (ties by ID)."""
    m = (rss.where(F.col("cs").isNotNull())
         .join(lv.select("locus_id", "variant_id", "p", "z"), ["locus_id", "variant_id"])
         .join(dentist_flags.select("locus_id", "variant_id", "dentist_outlier"),
               ["locus_id", "variant_id"], "left"))
    w = Window.partitionBy("locus_id", "cs").orderBy(F.col("z").desc(), "variant_id")
    m = m.withColumn("report_rank", F.row_number().over(w).cast("int"))
    zs = m.groupBy("locus_id", "cs").agg(F.array_sort(F.collect_list(
        F.struct("report_rank", "z"))).alias("_zs"))
    zs = zs.select("locus_id", "cs", F.array_join(F.transform(
        "_zs", lambda s: s["z"].cast("string")), ",").alias("z_vector"))
    return (m.join(zs, ["locus_id", "cs"])
            .select("locus_id", F.col("cs").alias("CredibleSet"), F.col("variant_id").alias("ID"),
                    "report_rank", (F.col("idx") + 1).cast("int").alias("position"), "z_vector",
                    F.col("pip").alias("PIP"), F.col("p").alias("PValue"), F.col("z").alias("Z"),
                    F.coalesce("dentist_outlier", F.lit(0)).cast("int").alias("dentist_outlier")))


def finemap_study_summary(results: DataFrame, loci: DataFrame) -> DataFrame:
    """Per study with fitted loci: loci fitted, credible sets, lower median set size and the
    number of variants with prob >= 0.5."""
    r = results.join(loci.select("locus_id", "study_id"), "locus_id")
    per_locus = r.groupBy("study_id").agg(
        F.count_distinct("locus_id").alias("n_loci"),
        F.count_if(F.col("prob") >= 0.5).alias("n_high_pip"))
    sizes = (r.where(F.col("cs") >= 1).groupBy("study_id", "locus_id", "cs")
             .agg(F.count("*").alias("size")))
    sets = sizes.groupBy("study_id").agg(F.count("*").alias("n_sets")).join(
        lower_median_by(sizes, ["study_id"], "size", "median_set_size"), "study_id", "left")
    out = per_locus.join(sets, "study_id", "left")
    return out.select("study_id", F.col("n_loci").cast("bigint"),
                      F.coalesce("n_sets", F.lit(0)).cast("bigint").alias("n_sets"),
                      F.col("median_set_size").cast("bigint"),
                      F.col("n_high_pip").cast("bigint"))


# ---------------------------------------------------------------------------------------------
# CARMA model search

CARMA_SCHEMA = T.StructType([
    T.StructField("locus_id", T.StringType()),
    T.StructField("variant_id", T.StringType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("pip", T.DoubleType()),
    T.StructField("cs", T.IntegerType()),
    T.StructField("cm", T.BooleanType()),
    T.StructField("outlier", T.BooleanType()),
    T.StructField("n_models", T.IntegerType()),
    T.StructField("converged", T.BooleanType()),
    T.StructField("status", T.StringType()),
])


def _carma_body(outliers: bool, seed: int, lam: float):
    from locusforge.operators.kernels import carma as C

    def body(locus, ids, idx, z, R, n):
        fit = C.carma(z, R, seed_key=locus, seed=seed, lam=lam, outliers=outliers)
        p = len(ids)
        return pa.table({
            "locus_id": pa.array([locus] * p, type=pa.string()),
            "variant_id": pa.array(ids, type=pa.string()),
            "idx": pa.array(idx, type=pa.int32()),
            "pip": pa.array(fit["pip"], type=pa.float64()),
            "cs": pa.array(fit["cs"], type=pa.int32()),
            "cm": pa.array(fit["cm"], type=pa.bool_()),
            "outlier": pa.array(fit["outlier"], type=pa.bool_()),
            "n_models": pa.array(np.full(p, fit["n_models"], dtype=np.int32), type=pa.int32()),
            "converged": pa.array(np.full(p, fit["converged"]), type=pa.bool_()),
            "status": pa.array(["fitted"] * p, type=pa.string()),
        })
    return body


def carma_fits(ld: DataFrame, variants: DataFrame, outliers: bool = True, seed: int = 1,
               lam: float = 1.0) -> DataFrame:
    """Per-variant CARMA results of every locus (one status row for a locus it cannot fit).

    The search needs z and LD only, so a locus without a sample size is still fitted.
    """
    return _per_locus(ld, variants, CARMA_SCHEMA, _carma_body(outliers, seed, lam), needs_n=False)


def carma_results(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """Attach PIP, CS (0 when in no set), CM (in the best credible model) and CARMA_Outlier
    to summary rows, by locus and variant."""
    f = fits.where(F.col("variant_id").isNotNull()).select(
        "locus_id", "variant_id", F.col("pip").alias("PIP"), F.col("cs").alias("CS"),
        F.col("cm").cast("int").alias("CM"), F.col("outlier").cast("int").alias("CARMA_Outlier"))
    out = rows.join(f, ["locus_id", "variant_id"], "left")
    return out.withColumn("CS", F.coalesce(F.col("CS"), F.lit(0)))


# ---------------------------------------------------------------------------------------------
# Fits from stored eigenpairs


def _eigen_fit(L: int, method: str, maxiter: int, pip_tol: float):
    def run(eig: pa.Table, zs: pa.Table) -> pa.Table:
        locus = (zs.column("locus_id")[0].as_py() if zs.num_rows
                 else eig.column("locus_id")[0].as_py())
        try:
            if eig.num_rows == 0 or zs.num_rows == 0:
                return _status_table(EFFECTS_SCHEMA, locus, "skipped: no eigenpairs or no z")
            zs = zs.take(pa.array(np.argsort(zs.column("idx").to_numpy(), kind="stable")))
            eig = eig.take(pa.array(np.argsort(eig.column("k").to_numpy(), kind="stable")))
            z = zs.column("z").to_numpy(zero_copy_only=False).astype(np.float64)
            n = zs.column("n_sample")[0].as_py()
            if n is None or n <= 1:
                return _status_table(EFFECTS_SCHEMA, locus, "skipped: no sample size")
            p = len(z)
            vec = eig.column("vector").combine_chunks()
            V = vec.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, p).T
            lam = eig.column("eigenvalue").to_numpy(zero_copy_only=False).astype(np.float64)
            body = _susie_inf_body(L, VARIANCES[method], maxiter, pip_tol, coverage=1.0)
            ids = zs.column("variant_id").to_pylist()
            idx = zs.column("idx").to_numpy().astype(np.int32)
            return body(locus, ids, idx, z, (V, float(n) * lam), float(n))
        except Exception as exc:  # a failed locus is reported, the others go on
            return _status_table(EFFECTS_SCHEMA, locus, f"failed: {type(exc).__name__}: {exc}"[:500])
    return run


def susie_inf_from_eigen(eigen: DataFrame, lv: DataFrame, loci: DataFrame, L: int = 10,
                         method: str = "moments", maxiter: int = 100,
                         pip_tol: float = 1e-3) -> DataFrame:
    """SuSiE-inf per locus from a stored eigenpair table (locus_id, k, eigenvalue, vector in idx
    order, over the variants with a finite z) and the locus variants' z, without the LD matrix: the
    eigenpairs and z of a locus meet in one cogrouped Arrow call. A table in buckets by locus_id is
    read in place; another is shuffled first. Purity stays unknown."""
    ship_package(eigen.sparkSession)
    zs = lv.where(F.abs("z") < float("inf")).select("locus_id", "idx", "variant_id", "z").join(
        loci.select("locus_id", "n_sample"), "locus_id", "left")
    zs = zs.select(F.col("locus_id").alias("z_locus"), "locus_id", "idx", "variant_id", "z",
                   "n_sample")
    return (eigen.select("locus_id", "k", "eigenvalue", "vector").groupBy("locus_id")
            .cogroup(zs.groupBy("z_locus"))
            .applyInArrow(_eigen_fit(L, method, maxiter, pip_tol), EFFECTS_SCHEMA))
