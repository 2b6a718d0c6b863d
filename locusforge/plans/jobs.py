"""Jobs over a data folder: one function per job, each ``(spark, data_dir)``.

Every job reads the whole input tables of ``data_dir`` and returns a DataFrame; jobs whose
purpose includes writing (ingest, per-locus files) write under the session's shared folder and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusforge.functions.variants import canonical_key, split_variant_key
from locusforge.operators import harmonize as hz_ops
from locusforge.operators import ld as ld_ops
from locusforge.operators import loci as loci_ops
from locusforge.operators import panel as panel_ops
from locusforge.operators import qc as qc_ops
from locusforge.operators import sumstats as ss_ops
from locusforge.plans.workflow import Workflow
from locusforge.session import scratch_path

# Default region of the region-filter job: chromosome 1 around the studied loci.
DEFAULT_REGION = ("chr1", 10_000_000, 10_250_000)


# -- sumstats ---------------------------------------------------------------------------------

def standardize_sumstats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss_ops.standardize_sumstats(Workflow(spark, data_dir).tables.gwas_sumstats)


def ingest_sumstats(spark: SparkSession, data_dir: str) -> DataFrame:
    from locusforge.sources.sinks import write_sumstats_table
    wf = Workflow(spark, data_dir)
    out = write_sumstats_table(spark, wf.tables.gwas_sumstats)
    return out["table"]


def filter_region(spark: SparkSession, data_dir: str, region: tuple = DEFAULT_REGION,
                  study_id: str | None = None) -> DataFrame:
    chrom, start, end = region
    raw = ss_ops.prefilter_region(Workflow(spark, data_dir).tables.gwas_sumstats, chrom, start,
                                  end, study_id)
    df = ss_ops.filter_region(ss_ops.ingest_sumstats(raw), chrom, start, end, study_id)
    return df.select("study_id", "variant_id", "pos", "z")


def with_nlog10p(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss_ops.with_nlog10p(Workflow(spark, data_dir).sumstats)


def lead_by_pvalue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss_ops.lead_by_pvalue(Workflow(spark, data_dir).sumstats, by="study")


def _all_keys(wf: Workflow) -> DataFrame:
    t = wf.tables
    keys = (t.gwas_sumstats.select(F.col("hm_variant_id").alias("key"))
            .unionByName(t.panel_variants.select(F.col("variant_id").alias("key")))
            .unionByName(t.study_loci.select(F.col("variant_id").alias("key"))))
    return keys.where(F.col("key").isNotNull()).distinct()


def split_variant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = _all_keys(Workflow(spark, data_dir))
    return keys.select("key", split_variant_key(F.col("key")).alias("s")).select(
        "key", "s.chrom", "s.pos", "s.ref", "s.alt", "s.counted")


def normalize_variant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = _all_keys(Workflow(spark, data_dir))
    return keys.select(
        "key",
        canonical_key(F.col("key")).alias("canonical"),
        canonical_key(F.col("key"), sep=":").alias("colon_style"),
        canonical_key(F.col("key"), chr_prefix=True).alias("chr_style"))


# -- loci and panel ---------------------------------------------------------------------------

def ingest_locus_list(spark: SparkSession, data_dir: str) -> DataFrame:
    from locusforge.sources.sinks import write_loci_table
    wf = Workflow(spark, data_dir)
    return write_loci_table(spark, wf.tables.study_loci, wf.tables.studies)["table"]


def ingest_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    from locusforge.sources.sinks import write_panel_table
    wf = Workflow(spark, data_dir)
    return write_panel_table(spark, wf.tables.panel_variants, wf.n_people)["table"]


def filter_maf(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_ops.filter_maf(Workflow(spark, data_dir).panel, 0.001).select("variant_id", "maf")


def extract_loci(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workflow(spark, data_dir).extracted


def match_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return loci_ops.match_variants(Workflow(spark, data_dir).extracted)


def keep_shared_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    wf = Workflow(spark, data_dir)
    ex = wf.extracted
    return loci_ops.keep_shared_variants(ex, loci_ops.match_variants(ex))


def locus_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workflow(spark, data_dir).locus_variants


def harmonize_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    wf = Workflow(spark, data_dir)
    out = hz_ops.harmonize_alleles(wf.loci, wf.sumstats_near_loci, wf.panel, wf.min_maf)
    return out.select("locus_id", "variant_id", "swapped", "beta", "z", "maf")


def flip_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    wf = Workflow(spark, data_dir)
    return hz_ops.flip_alleles(wf.locus_variants, wf.panel)


def top_by_abs_z(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    lv = Workflow(spark, data_dir).locus_variants.where(F.col("z").isNotNull())
    w = Window.partitionBy("locus_id").orderBy(F.abs(F.col("z")).desc(), "idx")
    return (lv.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("locus_id", "rank", "variant_id", "z"))


# -- LD ---------------------------------------------------------------------------------------

def ld_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workflow(spark, data_dir).ld_matrix()


def ld_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workflow(spark, data_dir).ld_rows()


def lead_ld(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workflow(spark, data_dir).lead_ld


def attach_lead_ld(spark: SparkSession, data_dir: str) -> DataFrame:
    wf = Workflow(spark, data_dir)
    return ld_ops.attach_lead_ld(wf.locus_variants, wf.lead_ld).select(
        "locus_id", "variant_id", "r_lead", "R2")


# -- QC ---------------------------------------------------------------------------------------

def run_qc_loci_from_panel(spark: SparkSession, data_dir: str, out_path: str,
                           mode: str = "pipeline") -> dict:
    """Lead LD from the panel and DENTIST-S for every locus, with the job's reports.

    Writes under ``out_path``: ``qc`` (the QC table, Parquet), ``files`` (one gzip TSV per locus
    in idx order), ``flags`` (per locus: NULL or infinite z, and NULL or infinite lead LD, the
    LD this job computes), ``status`` (per locus: 'qc' or 'skipped: lead not matched') and
    ``outliers`` (counts per locus). Returns them read back.
    """
    from locusforge.sources import sinks

    wf = Workflow(spark, data_dir)
    table = qc_ops.qc_table(wf.lead_context, mode)
    schema = table.schema
    table.write.mode("errorifexists").parquet(f"{out_path}/qc")
    qc = spark.read.schema(schema).parquet(f"{out_path}/qc")
    sinks.write_locus_tables(qc, f"{out_path}/files", order_by=["idx"])
    qc_ops.lead_ld_flags(qc).write.mode("errorifexists").parquet(f"{out_path}/flags")
    qc_ops.lead_status(wf.loci, wf.locus_variants).write.mode("errorifexists").parquet(
        f"{out_path}/status")
    qc_ops.outlier_counts(qc).write.mode("errorifexists").parquet(f"{out_path}/outliers")
    return {name: spark.read.parquet(f"{out_path}/{name}")
            for name in ("qc", "flags", "status", "outliers")}


def qc_loci_from_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_qc_loci_from_panel(spark, data_dir, scratch_path(spark, "qc-panel"))
    return out["qc"].select("locus_id", "variant_id", "idx", "z", "r_lead", "R2", "r",
                            "t_dentist_s", "nlog10p_dentist_s", "dentist_outlier")


def _dentist_mode(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    df = qc_ops.dentist(Workflow(spark, data_dir).lead_context, mode)
    return df.select("locus_id", "variant_id", "t_dentist_s", "score", "dentist_outlier")


def dentist_exp_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dentist_mode(spark, data_dir, "exp_score")


def dentist_r_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dentist_mode(spark, data_dir, "r_batch")


def dentist_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dentist_mode(spark, data_dir, "legacy")


def dentist_per_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dentist_mode(spark, data_dir, "per_variant")


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc_ops.outlier_counts(qc_ops.qc_table(Workflow(spark, data_dir).lead_context,
                                                 "pipeline"))


def finite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    wf = Workflow(spark, data_dir)
    return qc_ops.finite_report_from_rows(wf.locus_variants, wf.ld_rows())


def shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    wf = Workflow(spark, data_dir)
    ld_ids = wf.ld_rows().select("locus_id", F.col("variant_id").alias("id_a"))
    return qc_ops.shape_report(wf.loci, wf.extracted, wf.locus_variants, ld_ids)


def study_qc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    wf = Workflow(spark, data_dir)
    rows = wf.ld_rows()
    ld_ids = rows.select("locus_id", F.col("variant_id").alias("id_a"))
    shape = qc_ops.shape_report(wf.loci, wf.extracted, wf.locus_variants, ld_ids)
    finite = qc_ops.finite_report_from_rows(wf.locus_variants, rows)
    counts = qc_ops.outlier_counts(qc_ops.qc_table(wf.lead_context, "pipeline"))
    return qc_ops.study_qc_summary(wf.loci, shape, finite, counts)
