"""Loci: keying the lead list, windows, the binned range join and per-locus variant sets.

The range join replaces a per-locus filter loop. Windows are cut into fixed-size position bins
and exploded (a locus of width w touches at most w/bin + 2 bins); each data row falls into
exactly one bin, so an equi-join on (chrom, bin[, study]) followed by the exact ``between``
test returns every (row, window) pair exactly once. The exploded window table is small and is
broadcast only after its row count is checked; otherwise the join shuffles on the bin key,
which spreads even the hottest study over the whole genome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusforge.functions.variants import clean_allele, make_variant_id, strip_chr
from locusforge.session import maybe_broadcast

DEFAULT_WINDOW = 500_000
DEFAULT_BIN = 500_000
MIN_MAF = 0.001

LOCI_COLUMNS = ["locus_id", "study_id", "lead_id", "chrom", "pos", "start", "end", "n_sample"]


def locus_windows(df: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """start = pos - window, end = pos + window; both inclusive, not clamped at zero."""
    return df.withColumns({"start": F.col("pos") - window, "end": F.col("pos") + window})


def ingest_locus_list(study_loci: DataFrame, studies: DataFrame,
                      window: int = DEFAULT_WINDOW) -> DataFrame:
    """One row per locus: key, lead, window and sample size.

    ``lead_id`` is chrom_pos_REF_ALT and ``locus_id`` is study_id + '_' + lead_id; repeated rows
    collapse. ``n_sample`` is NULL when the study is missing from ``studies``.
    """
    chrom = strip_chr(F.col("chrom"))
    lead = make_variant_id(chrom, F.col("pos"), clean_allele(F.col("ref")),
                           clean_allele(F.col("alt")))
    keyed = study_loci.select(
        F.concat(F.col("study_id"), F.lit("_"), lead).alias("locus_id"),
        "study_id", lead.alias("lead_id"), chrom.alias("chrom"), "pos",
    ).where(F.col("locus_id").isNotNull()).dropDuplicates(["locus_id"])
    n = studies.select("study_id", F.col("n_samples").alias("n_sample"))
    out = locus_windows(keyed.join(n, "study_id", "left"), window)
    return out.select(*LOCI_COLUMNS)


def leads_without_study(study_loci: DataFrame, studies: DataFrame) -> DataFrame:
    """Lead rows whose study is not in ``studies`` (reported by the locus-list job)."""
    return study_loci.join(studies.select("study_id"), "study_id", "left_anti")


def window_bins(windows: DataFrame, bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Explode each window into the position bins it touches."""
    first = F.floor(F.col("start") / bin_size).cast("bigint")
    last = F.floor(F.col("end") / bin_size).cast("bigint")
    return windows.withColumn("_bin", F.explode(F.sequence(first, last)))


def range_join(points: DataFrame, windows: DataFrame, keys: list[str] | None = None,
               bin_size: int = DEFAULT_BIN, window_cols: list[str] | None = None,
               broadcast_rows: int = 2_000_000) -> DataFrame:
    """Every (point, window) pair with equal ``chrom`` (and ``keys``) and start <= pos <= end.

    ``points`` needs chrom and pos; ``windows`` needs chrom, start, end and the ``keys``.
    ``window_cols`` are carried from the window side (chrom and pos stay the point's).
    """
    keys = keys or []
    window_cols = window_cols or ["locus_id"]
    # Names of their own on the window side, as the points may come from a join with the same windows.
    w = window_bins(windows.select(*set(window_cols + keys + ["chrom", "start", "end"])), bin_size)
    w = w.select(*[F.col(c).alias(f"_w_{c}") for c in w.columns])
    w = maybe_broadcast(w, max_rows=broadcast_rows, row_bytes=96)
    p = points.withColumn("_bin", F.floor(F.col("pos") / bin_size).cast("bigint"))
    cond = [F.col(k) == F.col(f"_w_{k}") for k in ["chrom", "_bin"] + keys]
    joined = p.join(w, cond, "inner").where(F.col("pos").between(F.col("_w_start"), F.col("_w_end")))
    return joined.select(*points.columns, *[F.col(f"_w_{c}").alias(c) for c in window_cols if c not in keys])


def near_loci(raw: DataFrame, loci: DataFrame, bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Raw sumstats rows in a position bin that a locus window of their study touches.

    All raw rows of a variant share its chromosome and position, so the variants inside the windows
    keep every one of their rows, and the table can be cut before they are reduced to one.
    """
    bins = window_bins(loci.select("study_id", "chrom", "start", "end"), bin_size).select(
        "study_id", F.col("chrom").alias("_chrom"), "_bin").distinct()
    keyed = raw.withColumns({"_chrom": strip_chr(F.col("hm_chrom")),
                             "_bin": F.floor(F.col("hm_pos") / bin_size).cast("bigint")})
    return keyed.join(maybe_broadcast(bins), ["study_id", "_chrom", "_bin"], "left_semi").select(*raw.columns)


def extract_loci(loci: DataFrame, sumstats: DataFrame, panel: DataFrame) -> DataFrame:
    """(locus_id, source, variant_id, pos) for every sumstats row of the locus's study and
    every panel variant inside each window; a row in two windows appears twice."""
    s = range_join(sumstats.select("study_id", "variant_id", "chrom", "pos"), loci,
                   keys=["study_id"])
    pv = range_join(panel.select("variant_id", "chrom", "pos"), loci)
    return (s.select("locus_id", F.lit("sumstats").alias("source"), "variant_id", "pos")
            .unionByName(pv.select("locus_id", F.lit("panel").alias("source"),
                                   "variant_id", "pos")))


def match_variants(extracted: DataFrame) -> DataFrame:
    """Per locus, the variants present in both sources (exact key)."""
    s = extracted.where(F.col("source") == "sumstats").select("locus_id", "variant_id", "pos")
    p = extracted.where(F.col("source") == "panel").select("locus_id", "variant_id")
    return s.join(p, ["locus_id", "variant_id"], "left_semi").dropDuplicates(
        ["locus_id", "variant_id"])


def keep_shared_variants(extracted: DataFrame, matched: DataFrame) -> DataFrame:
    """Rows of ``extracted`` whose variant is shared by both sources of its locus."""
    return (extracted.join(matched.select("locus_id", "variant_id"),
                           ["locus_id", "variant_id"], "left_semi")
            .select("locus_id", "source", "variant_id"))


def index_variants(df: DataFrame) -> DataFrame:
    """idx: 0-based order of variants within a locus by (pos, variant_id)."""
    w = Window.partitionBy("locus_id").orderBy("pos", "variant_id")
    return df.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def locus_variants(loci: DataFrame, sumstats: DataFrame, panel: DataFrame,
                   min_maf: float = MIN_MAF) -> DataFrame:
    """Sumstats rows of each locus's study in its window whose key is a panel variant with
    maf >= ``min_maf``; ``idx`` orders them within the locus."""
    cut = range_join(sumstats, loci, keys=["study_id"])
    keys = panel.where(F.col("maf") >= min_maf).select("variant_id")
    matched = cut.join(keys, "variant_id", "left_semi")
    out = index_variants(matched)
    return out.select("locus_id", "variant_id", "idx", "rsid", "chrom", "pos", "ref", "alt",
                      "maf", "p", "beta", "se", "z")


def lead_rows(loci: DataFrame, lv: DataFrame) -> DataFrame:
    """(locus_id, lead_idx, z_lead, beta_lead, se_lead) for loci whose lead is a locus variant."""
    return (lv.join(loci.select("locus_id", F.col("lead_id").alias("variant_id")),
                    ["locus_id", "variant_id"], "inner")
            .select("locus_id", F.col("idx").alias("lead_idx"), F.col("z").alias("z_lead"),
                    F.col("beta").alias("beta_lead"), F.col("se").alias("se_lead")))
