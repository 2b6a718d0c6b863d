"""Fine-mapping jobs over a data folder (``(spark, data_dir)`` each).

A fit, whose output fans out to several consumers (sets, combined PIPs, wide table), is checkpointed to
the session's shared folder, which both avoids recomputing it and cuts lineage so that a lost executor
only costs the stage that was running. LD is never stored: each fit computes it from the genotypes of its
locus.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusforge.operators import finemap as fm
from locusforge.operators import ld as ld_ops
from locusforge.operators import qc as qc_ops
from locusforge.plans.workflow import Workflow
from locusforge.session import checkpoint, scratch_path
from locusforge.sources.result_store import ResultStore

L_EFFECTS = 10
COVERAGE = 0.9
PURITY = 0.1


class Finemap:
    """The fit half of the panel workflow, with checkpointed fan-out points. ``loci`` limits LD and
    fits to some of the workflow's loci."""

    def __init__(self, wf: Workflow, loci: DataFrame | None = None):
        self.wf = wf
        self.loci = wf.loci if loci is None else loci
        self.lv = wf.locus_variants if loci is None else wf.locus_variants.join(
            loci.select("locus_id"), "locus_id", "left_semi")
        self._fits = {}

    @cached_property
    def genotypes(self) -> DataFrame:
        """Packed genotypes of each locus's variants, from which fits compute its LD."""
        return ld_ops.locus_members(self.lv, self.wf.panel)

    @property
    def inputs(self) -> tuple[DataFrame, DataFrame]:
        return self.genotypes, fm.fit_variants(self.lv, self.wf.loci)

    def fits(self, method: str = "moments") -> DataFrame:
        if method not in self._fits:
            self._fits[method] = checkpoint(fm.susie_inf_fits(
                *self.inputs, L=L_EFFECTS, method=method, coverage=COVERAGE))
        return self._fits[method]

    def sets(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Credible sets, their purity, and the pure ones without repeats."""
        return credible_and_pure(_effects(self.fits()))


def credible_and_pure(effects: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    cs = fm.credible_sets(effects, COVERAGE)
    purity = fm.set_purity(cs, PURITY)
    return cs, purity, fm.dedup_sets(cs, purity)


def _effects(fits: DataFrame) -> DataFrame:
    return fits.where(F.col("effect").isNotNull())


def susie_inf(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _effects(Finemap(Workflow(spark, data_dir)).fits("moments"))
    return f.select("locus_id", "effect", "variant_id", "pip", "mu", "omega", "lbf", "ssq",
                    "alpha_inf", "sigmasq", "tausq", "n_iter")


def susie_inf_mle(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _effects(Finemap(Workflow(spark, data_dir)).fits("MLE"))
    return f.select("locus_id", "effect", "variant_id", "pip", "mu", "sigmasq", "tausq")


def single_effect_pip(spark: SparkSession, data_dir: str) -> DataFrame:
    wf = Workflow(spark, data_dir)
    return fm.single_effect_pip(wf.locus_variants, wf.loci)


def credible_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    cs, _, _ = Finemap(Workflow(spark, data_dir)).sets()
    return cs.select("locus_id", "effect", "variant_id", "rank", "pip", "cum_pip")


def set_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    _, purity, _ = Finemap(Workflow(spark, data_dir)).sets()
    return purity


def dedup_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, distinct = Finemap(Workflow(spark, data_dir)).sets()
    return distinct


def combine_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return fm.combine_effects(Finemap(Workflow(spark, data_dir)).fits())


def wide_results(spark: SparkSession, data_dir: str) -> DataFrame:
    fmp = Finemap(Workflow(spark, data_dir))
    _, _, distinct = fmp.sets()
    return fm.wide_results(fmp.lv, _effects(fmp.fits()), distinct, L_EFFECTS, fitted_only=False)


def annotate_with_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    fmp = Finemap(Workflow(spark, data_dir))
    _, _, distinct = fmp.sets()
    return fm.annotate_with_sets(fmp.lv, fm.combine_effects(fmp.fits()), distinct)


def ld_eigen(spark: SparkSession, data_dir: str) -> DataFrame:
    fmp = Finemap(Workflow(spark, data_dir))
    out = fm.ld_eigen(*fmp.inputs)
    return out.where(F.col("k").isNotNull()).select("locus_id", "k", "eigenvalue", "vector")


def ld_shrinkage_test(spark: SparkSession, data_dir: str) -> DataFrame:
    fmp = Finemap(Workflow(spark, data_dir))
    out = fm.ld_shrinkage_test(*fmp.inputs)
    return out.where(F.col("x_hat").isNotNull()).select("locus_id", "x_hat", "lbf")


# -- the whole panel job ----------------------------------------------------------------------

RESULT_COLUMNS = ["locus_id", "variant_id", "prob", "post_mean", "cs", "sigmasq", "tausq",
                  "converged"]


def fit_fingerprints(loci: DataFrame, lv: DataFrame) -> DataFrame:
    """(locus_id, study_id, fingerprint) of what is fitted in each locus: its variants with a finite
    z, their z, and the sample size. NULL where there is nothing to fit. Sums of two hashes, so that
    neither the order of rows nor their partitions matter."""
    def total(seed: int):
        return F.sum(F.xxhash64(F.lit(seed), "variant_id", F.col("z") + 0.0).cast("decimal(38,0)"))
    of_data = (lv.where(F.abs("z") < float("inf")).groupBy("locus_id")
               .agg(F.concat_ws(":", F.count("*"), total(1), total(2)).alias("_data")))
    return loci.join(of_data, "locus_id", "left").select("locus_id", "study_id", F.when(
        F.col("_data").isNotNull() & F.col("n_sample").isNotNull(),
        F.concat_ws(":", "n_sample", "_data")).alias("fingerprint"))


def update_results(wf: Workflow, store: ResultStore) -> str | None:
    """Bring stored SuSiE-inf results up to the workflow's data: fit the loci whose variants, z or
    sample size changed since they were stored, or that failed, and leave all others alone. The name of
    the run, or None if nothing changed. LD is computed for those loci only.

    A store belongs to one panel and one set of fit settings; start a new one when these change.
    """
    prints = checkpoint(fit_fingerprints(wf.loci, wf.locus_variants), "fingerprints")
    todo = checkpoint(store.unsettled(prints), "unsettled")
    gone = store.vanished(prints)
    if todo.isEmpty() and gone.isEmpty():
        return None
    fmp = Finemap(wf, todo.where("fingerprint is not null"))
    _, _, distinct = fmp.sets()
    wide = fm.wide_results(fmp.lv, _effects(fmp.fits()), distinct, L_EFFECTS)
    statuses = fm.fit_status(todo, fmp.fits()).join(todo.select("locus_id", "fingerprint"), "locus_id")
    return store.write(wide, statuses.unionByName(
        gone.withColumns({"status": F.lit("removed: not in the locus list"), "fingerprint": F.lit(None).cast("string")})))


def wide_schema(wf: Workflow):
    """Columns of the wide result table."""
    effects = wf.spark.createDataFrame([], fm.EFFECTS_SCHEMA)
    sets = wf.spark.createDataFrame([], "locus_id string, variant_id string, cs int")
    return fm.wide_results(wf.locus_variants, effects, sets, L_EFFECTS).schema


def refresh_results(wf: Workflow, store: ResultStore) -> DataFrame:
    """Update a store after a delivery of summary statistics; the results, with ``refitted`` true where
    the delivery changed what is fitted in the locus."""
    run = update_results(wf, store)
    return store.results(wide_schema(wf)).select(
        "locus_id", "variant_id", "prob", "post_mean", "cs", F.col("run").eqNullSafe(F.lit(run)).alias("refitted"))


def run_finemap_from_panel(spark: SparkSession, data_dir: str, out_path: str,
                           outlier_method: str | None = "DENTIST",
                           dentist_mode: str = "pipeline") -> dict:
    """Panel LD, outlier QC and SuSiE-inf for every locus, written under ``out_path``.

    Writes ``qc/run=<run>`` (partitioned by locus) and a result store with the wide table and one
    status per locus. On a rerun over the same folder only loci that are new, changed or failed are
    computed. ``outlier_method`` picks the QC: "DENTIST" (DENTIST-S in ``dentist_mode``: "pipeline" as
    the production job runs it, "per_variant" for the statistic as the method defines it),
    "CARMA" (outliers of the CARMA search), anything else skips it. Outliers are reported and
    kept in the fit either way.
    """
    wf = Workflow(spark, data_dir)
    method = (outlier_method or "").upper()
    qc = None
    if method == "DENTIST":
        qc = qc_ops.qc_table(wf.lead_context, dentist_mode)
    elif method == "CARMA":
        qc = fm.carma_fits(*Finemap(wf).inputs).where(F.col("variant_id").isNotNull()).select(
            "locus_id", "variant_id", "idx", F.col("outlier").cast("int").alias("carma_outlier"))
    if qc is not None:
        qc_path, schema = f"{out_path}/qc/run={uuid.uuid4().hex[:12]}", qc.schema
        qc.repartition("locus_id").write.mode("errorifexists").partitionBy("locus_id").parquet(qc_path)
        qc = spark.read.schema(schema).parquet(qc_path)
    store = ResultStore(spark, out_path)
    update_results(wf, store)
    return {"results": store.results(wide_schema(wf)), "status": store.manifest(), "qc": qc}


def finemap_from_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_finemap_from_panel(spark, data_dir, scratch_path(spark, "finemap-panel"))
    return out["results"].select(*RESULT_COLUMNS)


def run_finemap_from_eigen(spark: SparkSession, data_dir: str, out_path: str) -> dict:
    """Write every locus's LD eigenpairs once as a table under ``out_path``, then fit SuSiE-inf
    from that table: refits (other priors, other variance methods) read the eigenpairs instead
    of recomputing LD and decompositions."""
    fmp = Finemap(Workflow(spark, data_dir))
    eigen = fm.ld_eigen(*fmp.inputs, complete=False).where(F.col("k").isNotNull())
    # Eigenvectors grow with the square of a locus. In buckets by locus, fits read them in place.
    table = f"eigen_{uuid.uuid4().hex[:12]}"
    (eigen.write.mode("errorifexists").bucketBy(fm.fit_tasks(spark), "locus_id")
     .option("path", f"{out_path}/eigen").saveAsTable(table))
    stored = spark.table(table)
    fits = checkpoint(fm.susie_inf_from_eigen(stored, fmp.lv, fmp.wf.loci, L=L_EFFECTS),
                      "eigen-fits")
    return {"eigen": stored, "fits": fits}


def finemap_from_eigen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-variant combined results of SuSiE-inf fitted from the stored eigenpair table."""
    out = run_finemap_from_eigen(spark, data_dir, scratch_path(spark, "finemap-eigen"))
    eff = _effects(out["fits"])
    per = fm.combine_effects(eff)
    var = eff.groupBy("locus_id").agg(F.first("sigmasq").alias("sigmasq"),
                                      F.first("tausq").alias("tausq"),
                                      F.first("converged").alias("converged"))
    return per.join(var, "locus_id").select("locus_id", "variant_id", "prob", "post_mean",
                                            "sigmasq", "tausq", "converged")


def finemap_study_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    wf = Workflow(spark, data_dir)
    res = finemap_from_panel(spark, data_dir)
    return fm.finemap_study_summary(res, wf.loci)


# -- SuSiE-RSS batch --------------------------------------------------------------------------


def _rss(spark: SparkSession, data_dir: str):
    fmp = Finemap(Workflow(spark, data_dir))
    fits = checkpoint(fm.susie_rss_fits(*fmp.inputs, L=L_EFFECTS, coverage=0.95,
                                        min_abs_corr=0.5))
    return fmp, fits


def susie_rss(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fits = _rss(spark, data_dir)
    return fits.where(F.col("variant_id").isNotNull()).select("locus_id", "variant_id", "pip", "cs")


def credible_set_report(spark: SparkSession, data_dir: str) -> DataFrame:
    fmp, fits = _rss(spark, data_dir)
    flags = qc_ops.dentist(fmp.wf.lead_context, "r_batch")
    return fm.credible_set_report(fits.where(F.col("variant_id").isNotNull()),
                                  fmp.wf.locus_variants, flags)


REPORT_FILE_TYPES = {"CredibleSet": "int", "report_rank": "int", "position": "int",
                     "z_vector": "string", "PIP": "double", "ID": "string", "PValue": "double",
                     "Z": "double", "dentist_outlier": "int"}


def run_finemap_loci_susie_rss(spark: SparkSession, data_dir: str, out_path: str) -> dict:
    """SuSiE-RSS for every locus with the credible-set report written as one gzip TSV per
    locus (sets in order, members by falling z) and one status row per locus; a locus that
    fails gets its status and the others go on."""
    from locusforge.sources import sinks
    from locusforge.sources import text as tx

    fmp, fits = _rss(spark, data_dir)
    flags = qc_ops.dentist(fmp.wf.lead_context, "r_batch")
    report = fm.credible_set_report(fits.where(F.col("variant_id").isNotNull()),
                                    fmp.wf.locus_variants, flags)
    sinks.write_locus_tables(report, f"{out_path}/reports", order_by=["CredibleSet", "report_rank"],
                             columns=list(REPORT_FILE_TYPES))
    fm.fit_status(fmp.wf.loci, fits).write.mode("errorifexists").parquet(f"{out_path}/status")
    return {"reports": tx.read_locus_tables(spark, f"{out_path}/reports", REPORT_FILE_TYPES),
            "status": spark.read.parquet(f"{out_path}/status")}


def finemap_loci_susie_rss(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_finemap_loci_susie_rss(spark, data_dir, scratch_path(spark, "susie-rss-reports"))
    return out["reports"].select("locus_id", "CredibleSet", "position", "PIP", "ID", "PValue",
                                 "Z", "dentist_outlier")
