"""Locus QC: DENTIST-S outlier tests and per-locus reports.

DENTIST-S compares each variant's z with what its LD to the lead predicts:
``t = (z - r z_lead)^2 / (1 - r^2)``. Historical copies of the workflow disagree about ``r``,
the score and the rule, so each is a mode of :func:`dentist`:

================  =====================  ================================  =====================
mode              r                      score                             outlier when
================  =====================  ================================  =====================
``pipeline``      locus mean of R2       -log10 P(chi2_1 > t)              score > 1e-4, R2 > 0.6
``exp_score``     locus mean of R2       -log10(1 - exp(-t))               score > 1, R2 > 0.6
``r_batch``       locus mean of R2       -P(chi2_1 > t)                    score > 1e-4 (never)
``legacy``        locus mean of R2       none                              t < 1e-4, R2 > 0.6
``per_variant``   own signed r to lead   -log10 P(chi2_1 > t)              score > 4, R2 > 0.6
================  =====================  ================================  =====================

``pipeline`` reproduces the production job. Only ``per_variant`` is the statistic as the
method defines it, and it is the one to use for decisions: the locus-mean modes test every
variant against one shared r, and ``pipeline`` compares a p-value limit with -log10 p.

Every per-locus quantity (lead z, mean R2, lead matched) is a window over the locus, so the
QC is one pass over rows already partitioned by locus, with no collect and no cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusforge.functions.stats import chi2_nlog10p, chi2_sf, dentist_t
from locusforge.session import maybe_broadcast

MODES = ("pipeline", "exp_score", "r_batch", "legacy", "per_variant")
# Flag limit of each mode: on the score, except ``legacy``, which compares t itself.
DEFAULT_LIMITS = {"pipeline": 1e-4, "exp_score": 1.0, "r_batch": 1e-4, "legacy": 1e-4,
                  "per_variant": 4.0}
R2_THRESHOLD = 0.6


def with_lead_context(lv_ld: DataFrame, loci: DataFrame) -> DataFrame:
    """Add lead_id, lead_matched, z_lead and (locus mean of non-NULL R2) ``r_mean``.

    ``lv_ld`` is locus variants with r_lead/R2 attached. r_lead and R2 become NULL when the
    lead itself is not a locus variant.
    """
    w = Window.partitionBy("locus_id")
    df = lv_ld.join(maybe_broadcast(loci.select("locus_id", "lead_id"), row_bytes=96),
                    "locus_id", "left")
    is_lead = F.col("variant_id") == F.col("lead_id")
    df = df.withColumn("is_lead", F.coalesce(is_lead, F.lit(False)))
    df = df.withColumn("lead_matched", F.max("is_lead").over(w))
    df = df.withColumn("z_lead", F.max(F.when(F.col("is_lead"), F.col("z"))).over(w))
    df = df.withColumn("r_lead", F.when(F.col("lead_matched"), F.col("r_lead")))
    df = df.withColumn("R2", F.when(F.col("lead_matched"), F.col("R2")))
    return df.withColumn("r_mean", F.avg("R2").over(w))


def dentist(ctx: DataFrame, mode: str = "pipeline", r2_threshold: float = R2_THRESHOLD,
            threshold: float | None = None) -> DataFrame:
    """DENTIST-S columns for one mode over :func:`with_lead_context` output.

    Adds ``r`` (the r the mode uses), ``t_dentist_s``, ``score`` and ``dentist_outlier``.
    ``threshold`` replaces the mode's own limit (on the score, or on t in ``legacy``).
    """
    if mode not in MODES:
        raise ValueError(f"unknown DENTIST-S mode {mode!r}; expected one of {MODES}")
    r = F.col("r_lead") if mode == "per_variant" else F.col("r_mean")
    df = ctx.withColumn("r", r)
    t = dentist_t(F.col("z"), F.col("r"), F.col("z_lead"))
    if mode in ("pipeline", "per_variant"):
        t = F.when(~F.col("is_lead"), t)
    df = df.withColumn("t_dentist_s", t)
    tc = F.col("t_dentist_s")
    if mode in ("pipeline", "per_variant"):
        score = chi2_nlog10p(tc)
    elif mode == "exp_score":
        score = (F.when(tc.isNull(), F.lit(None).cast("double"))
                 .when(tc == 0, F.lit(float("inf")))
                 .when(tc == float("inf"), F.lit(0.0))
                 .otherwise(-F.log10(-F.expm1(-tc)) + 0.0))
    elif mode == "r_batch":
        score = -chi2_sf(tc)
    else:
        score = F.lit(None).cast("double")
    df = df.withColumn("score", score)
    r2_ok = F.col("R2") > r2_threshold
    limit = threshold if threshold is not None else DEFAULT_LIMITS[mode]
    if mode == "legacy":
        hit = (tc < limit) & r2_ok
    else:
        hit = (F.col("score") > limit) & r2_ok
    return df.withColumn("dentist_outlier", F.when(hit, 1).otherwise(0).cast("int"))


def qc_table(ctx: DataFrame, mode: str = "pipeline") -> DataFrame:
    """The QC table of the production job."""
    df = dentist(ctx, mode)
    return df.select("locus_id", "variant_id", "idx", "z", "r_lead", "R2", "r",
                     "t_dentist_s", F.col("score").alias("nlog10p_dentist_s"),
                     "dentist_outlier")


def lead_ld_flags(qc: DataFrame) -> DataFrame:
    """Per locus of a QC table: NULL or infinite z, and NULL or infinite lead LD."""
    def inf(c):
        return F.coalesce(F.abs(F.col(c)) == float("inf"), F.lit(False))
    return qc.groupBy("locus_id").agg(
        F.bool_or(F.col("z").isNull()).alias("z_has_null"), F.bool_or(inf("z")).alias("z_has_inf"),
        F.bool_or(F.col("r_lead").isNull()).alias("lead_ld_has_null"),
        F.bool_or(inf("r_lead")).alias("lead_ld_has_inf"))


def lead_status(loci: DataFrame, lv: DataFrame) -> DataFrame:
    """Per locus: 'qc' when its lead is one of its matched variants, else a skip reason."""
    matched = lv.join(loci.select("locus_id", F.col("lead_id").alias("variant_id")),
                      ["locus_id", "variant_id"], "left_semi").select("locus_id").distinct()
    has_rows = lv.select("locus_id").distinct()
    return (loci.select("locus_id", "study_id")
            .join(matched.withColumn("_lead", F.lit(True)), "locus_id", "left")
            .join(has_rows.withColumn("_rows", F.lit(True)), "locus_id", "left")
            .select("locus_id", "study_id",
                    F.when(F.col("_lead"), F.lit("qc"))
                    .when(F.col("_rows").isNull(), F.lit("skipped: no matched variants"))
                    .otherwise(F.lit("skipped: lead not matched")).alias("status")))


def outlier_counts(qc: DataFrame) -> DataFrame:
    """Per locus: variants, variants with a statistic, and outliers."""
    return qc.groupBy("locus_id").agg(
        F.count("*").alias("n_variants"),
        F.count("t_dentist_s").alias("n_tested"),
        F.count_if(F.col("dentist_outlier") == 1).alias("n_outliers"))


def finite_report(lv: DataFrame, ld_pairs: DataFrame) -> DataFrame:
    """Per locus: NULL or infinite z, and NULL or infinite LD. A report; rows are unchanged."""
    z = lv.groupBy("locus_id").agg(
        F.bool_or(F.col("z").isNull()).alias("z_has_null"),
        F.bool_or(F.coalesce(F.abs(F.col("z")) == float("inf"), F.lit(False))).alias("z_has_inf"))
    ld = ld_pairs.groupBy("locus_id").agg(
        F.bool_or(F.col("r").isNull()).alias("ld_has_null"),
        F.bool_or(F.coalesce(F.abs(F.col("r")) == float("inf"), F.lit(False))).alias("ld_has_inf"))
    return (z.join(ld, "locus_id", "left")
            .select("locus_id", "z_has_null", "z_has_inf",
                    F.coalesce("ld_has_null", F.lit(False)).alias("ld_has_null"),
                    F.coalesce("ld_has_inf", F.lit(False)).alias("ld_has_inf")))


def finite_report_from_rows(lv: DataFrame, rows: DataFrame) -> DataFrame:
    """:func:`finite_report` from LD row arrays (no long pair table needed)."""
    z = lv.groupBy("locus_id").agg(
        F.bool_or(F.col("z").isNull()).alias("z_has_null"),
        F.bool_or(F.coalesce(F.abs(F.col("z")) == float("inf"), F.lit(False))).alias("z_has_inf"))
    per_row = rows.select(
        "locus_id",
        F.exists("r", lambda x: x.isNull()).alias("n"),
        F.exists("r", lambda x: F.coalesce(F.abs(x) == float("inf"), F.lit(False))).alias("i"))
    ld = per_row.groupBy("locus_id").agg(F.bool_or("n").alias("ld_has_null"),
                                         F.bool_or("i").alias("ld_has_inf"))
    return (z.join(ld, "locus_id", "left")
            .select("locus_id", "z_has_null", "z_has_inf",
                    F.coalesce("ld_has_null", F.lit(False)).alias("ld_has_null"),
                    F.coalesce("ld_has_inf", F.lit(False)).alias("ld_has_inf")))


def shape_report(loci: DataFrame, extracted: DataFrame, lv: DataFrame, ld_ids: DataFrame) -> DataFrame:
    """Row counts per locus at each stage, and whether summary rows and LD size agree.

    ``ld_ids`` holds (locus_id, id_a) of the LD table (one row per matrix row is enough).
    """
    ex = extracted.groupBy("locus_id").agg(
        F.count_if(F.col("source") == "sumstats").alias("n_sumstats"),
        F.count_if(F.col("source") == "panel").alias("n_panel"))
    m = lv.join(loci.select("locus_id", "lead_id"), "locus_id").groupBy("locus_id").agg(
        F.count("*").alias("n_matched"),
        F.bool_or(F.col("variant_id") == F.col("lead_id")).alias("lead_matched"))
    ld = ld_ids.groupBy("locus_id").agg(F.count_distinct("id_a").alias("n_ld"))
    out = (loci.select("locus_id").join(ex, "locus_id", "left").join(m, "locus_id", "left")
           .join(ld, "locus_id", "left"))
    return out.select(
        "locus_id",
        F.coalesce("n_sumstats", F.lit(0)).cast("bigint").alias("n_sumstats"),
        F.coalesce("n_panel", F.lit(0)).cast("bigint").alias("n_panel"),
        F.coalesce("n_matched", F.lit(0)).cast("bigint").alias("n_matched"),
        F.coalesce("n_ld", F.lit(0)).cast("bigint").alias("n_ld"),
        (F.coalesce("n_ld", F.lit(0)) == F.coalesce("n_matched", F.lit(0))).alias("agree"),
        F.coalesce("lead_matched", F.lit(False)).alias("lead_matched"))


def lower_median_by(df: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    """Lower median of an integer column per group: the value at sorted position ceil(n/2).

    Values are first counted per (group, value), so the window that finds the median runs over
    a histogram whose size is the number of distinct values, not the number of rows.
    """
    hist = (df.where(F.col(value).isNotNull()).groupBy(*group, value)
            .agg(F.count("*").alias("_c")))
    w = Window.partitionBy(*group)
    hist = (hist.withColumn("_cum", F.sum("_c").over(
                w.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("_n", F.sum("_c").over(w)))
    return (hist.where(F.col("_cum") >= F.ceil(F.col("_n") / 2))
            .groupBy(*group).agg(F.min(value).alias(out)))


def study_qc_summary(loci: DataFrame, shape: DataFrame, finite: DataFrame,
                     counts: DataFrame) -> DataFrame:
    """Per study with loci: loci, loci without a matched lead, non-finite loci, outliers and
    the lower median of matched variants per locus."""
    df = (loci.select("locus_id", "study_id")
          .join(shape.select("locus_id", "n_matched", "lead_matched"), "locus_id", "left")
          .join(finite, "locus_id", "left")
          .join(counts.select("locus_id", "n_outliers"), "locus_id", "left"))
    nonfinite = F.coalesce(F.col("z_has_null") | F.col("z_has_inf") | F.col("ld_has_null")
                           | F.col("ld_has_inf"), F.lit(False))
    counts = df.groupBy("study_id").agg(
        F.count("*").alias("n_loci"),
        F.count_if(~F.coalesce(F.col("lead_matched"), F.lit(False))).alias("n_no_lead"),
        F.count_if(nonfinite).alias("n_nonfinite"),
        F.coalesce(F.sum("n_outliers"), F.lit(0)).cast("bigint").alias("n_outliers"))
    median = lower_median_by(df, ["study_id"], "n_matched", "median_matched")
    return counts.join(median, "study_id", "left").select(
        "study_id", "n_loci", "n_no_lead", "n_nonfinite", "n_outliers",
        F.col("median_matched").cast("bigint").alias("median_matched"))
