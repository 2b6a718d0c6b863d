"""Jobs on the signals of whole studies: finding them, comparing and combining them between studies, and
scoring people by them. Jobs named ``run_...`` write their tables under ``out_path``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusforge.operators import catalogue
from locusforge.operators import colocalise as coloc
from locusforge.operators import finemap as fm
from locusforge.operators import harmonize, imputation
from locusforge.operators import leads as lead_ops
from locusforge.operators import meta, scores
from locusforge.plans.finemap_jobs import Finemap, run_finemap_from_panel
from locusforge.plans.workflow import Workflow
from locusforge.session import checkpoint, scratch_path
from locusforge.sources.tables import STUDY_LOCI


def run_find_lead_variants(spark: SparkSession, data_dir: str, out_path: str, p_limit: float = lead_ops.GENOME_WIDE,
                           distance: int = lead_ops.DISTANCE) -> DataFrame:
    """Write the lead-variant list of all studies to ``out_path``, in the layout that the locus-list job
    reads, and return it."""
    significant = Workflow(spark, data_dir).sumstats.where(F.col("p") <= p_limit)
    lead_ops.lead_list(lead_ops.thin_by_distance(significant, distance)).write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(STUDY_LOCI).parquet(out_path)


def find_lead_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent association signals of every study, at genome-wide significance."""
    return run_find_lead_variants(spark, data_dir, scratch_path(spark, "lead-variants"))


def colocalise_loci(spark: SparkSession, data_dir: str) -> DataFrame:
    """For loci of different studies that share variants, whether one causal variant explains both."""
    wf = Workflow(spark, data_dir)
    effects = (fm.single_effect_pip(wf.locus_variants, wf.loci)
               .join(wf.locus_variants.select("locus_id", "variant_id", "chrom", "pos"), ["locus_id", "variant_id"])
               .join(wf.loci.select("locus_id", "study_id"), "locus_id"))
    return coloc.colocalise(effects)


def _stored(rows: DataFrame, path: str, *partitions: str) -> DataFrame:
    """``rows`` written as a new table and read back."""
    rows.write.mode("errorifexists").partitionBy(*partitions).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def run_select_independent_signals(spark: SparkSession, data_dir: str, out_path: str) -> dict:
    """Signals of every locus by conditioning, and the same variants as a lead list for further jobs."""
    wf = Workflow(spark, data_dir)
    found = fm.independent_signals(*Finemap(wf).inputs).where("rank is not null").drop("status", "scenario")
    signals = _stored(found, f"{out_path}/signals")
    leads = (wf.locus_variants.join(signals.select("locus_id", "variant_id"), ["locus_id", "variant_id"], "left_semi")
             .join(wf.loci.select("locus_id", "study_id"), "locus_id").dropDuplicates(["study_id", "variant_id"]))
    return {"signals": signals, "leads": _stored(lead_ops.lead_list(leads, "conditional"), f"{out_path}/leads")}


def select_independent_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every locus's signals in order of choice, with their conditional and joint z."""
    return run_select_independent_signals(spark, data_dir, scratch_path(spark, "signals"))["signals"]


def run_meta_analyse_traits(spark: SparkSession, data_dir: str, out_path: str) -> dict:
    """Combined statistics of every trait, partitioned by trait, and the studies left out because the
    list of studies lacks them."""
    wf = Workflow(spark, data_dir)
    studies = wf.tables.studies
    combined = meta.combine_studies(meta.with_trait(wf.sumstats, studies))
    unknown = wf.raw_sumstats.groupBy("study_id").agg(F.count("*").alias("n_rows")).join(studies, "study_id", "left_anti")
    return {"combined": _stored(combined, f"{out_path}/combined", "trait"),
            "unknown_studies": _stored(unknown, f"{out_path}/unknown_studies")}


def meta_analyse_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One set of summary statistics per trait, from all studies of it."""
    return run_meta_analyse_traits(spark, data_dir, scratch_path(spark, "traits"))["combined"]


def run_impute_missing_variants(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write imputed associations to a table of their own, marked as imputed."""
    wf = Workflow(spark, data_dir)
    known = harmonize.harmonize_alleles(wf.loci, wf.sumstats_near_loci, wf.panel)
    # Both the windows and the rows are taken from these, so they are matched once.
    known = checkpoint(known.select("locus_id", "variant_id", "z"), "known")
    imputed = imputation.impute_missing(wf.loci, known, wf.panel)
    return _stored(imputed.withColumn("imputed", F.lit(True)), out_path)


def impute_missing_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed z of the panel variants that each locus's study didn't report."""
    return run_impute_missing_variants(spark, data_dir, scratch_path(spark, "imputed")).drop("imputed")


def _finemapped(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Fine-mapping results without the outlier report, and the loci."""
    results = run_finemap_from_panel(spark, data_dir, scratch_path(spark, "finemap"), outlier_method=None)["results"]
    return results, Workflow(spark, data_dir).loci


def run_build_signal_catalogue(spark: SparkSession, data_dir: str, out_path: str) -> dict:
    """The signals behind all credible sets, and a table that names the signal of every set."""
    results, loci = _finemapped(spark, data_dir)
    members = checkpoint(results.where("cs >= 1").select("locus_id", "cs", "variant_id", "prob")
                         .join(loci.select("locus_id", "study_id"), "locus_id"), "members")
    sets = _stored(catalogue.signals_of_sets(members), f"{out_path}/sets")
    return {"sets": sets, "signals": _stored(catalogue.signal_catalogue(members, sets), f"{out_path}/signals")}


def build_signal_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per signal that credible sets of any locus or study point at."""
    return run_build_signal_catalogue(spark, data_dir, scratch_path(spark, "catalogue"))["signals"]


def score_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polygenic score of every panel person for every study with fine-mapped effects."""
    results, loci = _finemapped(spark, data_dir)
    wf = Workflow(spark, data_dir)
    weights = checkpoint(scores.nearest_weights(results, loci), "weights")
    return scores.score_people(weights, wf.panel, wf.tables.panel_samples)
