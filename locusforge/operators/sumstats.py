"""Summary-statistics operators: cleaning, keying, de-duplication and per-row statistics.

The canonical ``sumstats`` table has one row per (study_id, variant_id) with
``variant_id = chrom_pos_REF_ALT``. De-duplication is one hash-partitioned aggregation on the
key (a max over an ordering struct), so the result does not depend on file order or on the
number of partitions, and a hot study is spread over many tasks because the key includes the
variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusforge.functions.stats import chi2_nlog10p, nan_to_null
from locusforge.functions.variants import clean_allele, make_variant_id, strip_chr

SUMSTATS_COLUMNS = ["study_id", "variant_id", "rsid", "chrom", "pos", "ref", "alt",
                    "maf", "p", "beta", "se", "z"]

# Reference projection of one harmonised file: source column -> output name.
STANDARD_MAPPING = {
    "hm_variant_id": "ID",
    "hm_rsid": "rsid",
    "hm_chrom": "chromosome",
    "hm_pos": "position",
    "hm_other_allele": "allele1",
    "hm_effect_allele": "allele2",
    "hm_effect_allele_frequency": "maf",
    "p_value": "p",
    "beta": "beta",
    "standard_error": "se",
}


def z_score(beta: Column, se: Column) -> Column:
    """beta / se; NULL when either is NULL or se = 0."""
    return F.when(se != 0, F.try_divide(beta, se))


def standardize_sumstats(raw: DataFrame) -> DataFrame:
    """The per-file projection: drop rows without hm_chrom, add z = beta/se, keep 11 columns.

    Values are not otherwise changed (no case change, no de-duplication); NaN becomes NULL.
    """
    cols = []
    for src, dst in STANDARD_MAPPING.items():
        c = F.col(src)
        if dict(raw.dtypes).get(src) == "double":
            c = nan_to_null(c)
        cols.append(c.alias(dst))
    out = raw.where(F.col("hm_chrom").isNotNull()).select(*cols)
    return out.withColumn("z", z_score(F.col("beta"), F.col("se"))).select(
        "ID", "rsid", "chromosome", "position", "allele1", "allele2", "maf", "p", "beta", "se", "z")


def key_sumstats(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    chrom = strip_chr(F.col("hm_chrom"))
    ref = clean_allele(F.col("hm_other_allele"))
    alt = clean_allele(F.col("hm_effect_allele"))
    return raw.select(
        "study_id",
        make_variant_id(chrom, F.col("hm_pos"), ref, alt).alias("variant_id"),
        F.col("hm_rsid").alias("rsid"),
        chrom.alias("chrom"),
        F.col("hm_pos").alias("pos"),
        ref.alias("ref"),
        alt.alias("alt"),
        nan_to_null(F.col("hm_effect_allele_frequency")).alias("maf"),
        nan_to_null(F.col("p_value")).alias("p"),
        nan_to_null(F.col("beta")).alias("beta"),
        nan_to_null(F.col("standard_error")).alias("se"),
        "release",
        "loaded_at",
        F.col("hm_chrom").isNull().alias("_no_chrom"),
        *(carry or []),
    )


def quarantine_reason() -> Column:
    """Why a raw row cannot enter the canonical table (NULL when it can)."""
    return (F.when(F.col("hm_chrom").isNull(), F.lit("missing hm_chrom"))
            .when(F.col("study_id").isNull(), F.lit("missing study_id"))
            .when(F.col("hm_pos").isNull() | F.col("hm_other_allele").isNull()
                  | F.col("hm_effect_allele").isNull(), F.lit("incomplete variant key")))


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that can be keyed, quarantined rows with a ``reason`` column)."""
    tagged = raw.withColumn("reason", quarantine_reason())
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))


def latest_per_key(keyed: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Keep one row per (study_id, variant_id).

    The winner has the greatest (release, loaded_at); exact copies collapse; remaining ties keep
    the smallest p, then the largest beta, then the largest remaining values, so the choice is
    total and independent of input order.
    """
    order = F.struct(
        F.col("release").alias("o_release"),
        F.col("loaded_at").alias("o_loaded_at"),
        (-F.col("p")).alias("o_neg_p"),
        F.col("beta").alias("o_beta"),
        F.col("se").alias("o_se"),
        F.col("maf").alias("o_maf"),
        F.col("rsid").alias("o_rsid"),
    )
    best = (keyed.groupBy("study_id", "variant_id")
            .agg(F.max(F.struct(order.alias("o"),
                                *[F.col(c) for c in ["rsid", "chrom", "pos", "ref", "alt",
                                                     "maf", "p", "beta", "se",
                                                     "release", "loaded_at",
                                                     *(carry or [])]])).alias("w")))
    return best.select("study_id", "variant_id", "w.*").drop("o")


def ingest_sumstats(raw: DataFrame, keep_lineage_columns: bool = False,
                    carry: list[str] | None = None) -> DataFrame:
    """Canonical sumstats from raw harmonised rows: clean, key, de-duplicate, add z.

    Rows that cannot be keyed (see :func:`split_quarantine`) are left out. ``carry`` names
    further raw columns kept from each key's winning row.
    """
    good, _ = split_quarantine(raw)
    dedup = latest_per_key(key_sumstats(good, carry), carry)
    out = dedup.withColumn("z", z_score(F.col("beta"), F.col("se")))
    cols = (SUMSTATS_COLUMNS + (["release", "loaded_at"] if keep_lineage_columns else [])
            + list(carry or []))
    return out.select(*cols)


def ingest_counts(raw: DataFrame, canonical: DataFrame) -> dict:
    """Rows read, kept, quarantined (by reason) and collapsed by de-duplication."""
    stats = raw.select(quarantine_reason().alias("reason")).groupBy("reason").count().collect()
    by_reason = {r["reason"]: r["count"] for r in stats}
    read = sum(by_reason.values())
    quarantined = {k: v for k, v in by_reason.items() if k is not None}
    kept = canonical.count()
    return {
        "read": read,
        "kept": kept,
        "quarantined": sum(quarantined.values()),
        "quarantined_by_reason": quarantined,
        "collapsed": read - sum(quarantined.values()) - kept,
    }


def z_from_variance(df: DataFrame) -> DataFrame:
    """z = beta / sqrt(varbeta) for inputs that carry a sampling variance ``varbeta`` instead
    of a standard error; NULL when beta or varbeta is NULL or varbeta <= 0."""
    z = F.when(F.col("varbeta") > 0, F.col("beta") / F.sqrt(F.col("varbeta")))
    return df.withColumn("z", z)


def filter_region(sumstats: DataFrame, chrom: str, start: int, end: int,
                  study_id: str | None = None) -> DataFrame:
    """Rows of one region (both ends inclusive), optionally of one study.

    ``chrom`` may carry a 'chr' prefix. The predicates are plain comparisons on scan columns,
    so they are pushed to the Parquet reader.
    """
    c = chrom[3:] if chrom.lower().startswith("chr") else chrom
    cond = (F.col("chrom") == c) & (F.col("pos") >= start) & (F.col("pos") <= end)
    if study_id is not None:
        cond = cond & (F.col("study_id") == study_id)
    return sumstats.where(cond)


def prefilter_region(raw: DataFrame, chrom: str, start: int, end: int,
                     study_id: str | None = None) -> DataFrame:
    """Raw harmonised rows that can only land in the region: ``hm_pos`` between the ends and
    the chromosome with or without 'chr'. Every raw row of a canonical key shares its chrom and
    pos, so ingesting only these rows gives exactly the region's canonical rows, and the
    position and study predicates reach the Parquet scan (row groups outside are skipped)."""
    c = chrom[3:] if chrom.lower().startswith("chr") else chrom
    cond = F.col("hm_pos").between(start, end) & (strip_chr(F.col("hm_chrom")) == c)
    if study_id is not None:
        cond = cond & (F.col("study_id") == study_id)
    return raw.where(cond)


def p_value_exponent(p: Column) -> Column:
    """floor(log10(p)) as int; the smallest int for p = 0; NULL for NULL or negative p."""
    return (F.when(p == 0, F.lit(-2147483648))
            .when(p > 0, F.floor(F.log10(p)).cast("int")))


def lead_by_pvalue(sumstats: DataFrame, by: str | None = "study") -> DataFrame:
    """Each study's lead: the row with the smallest p-value exponent (ties: smaller p, then id).

    ``min_by`` over an ordering struct is a partial aggregation per study, so no study's rows
    are ever gathered in one place. ``by=None`` gives one row overall.
    """
    df = (sumstats.where(F.col("p").isNotNull())
          .select("study_id", "variant_id", "p",
                  p_value_exponent(F.col("p")).alias("pValueExponent")))
    key = F.struct("pValueExponent", "p", "variant_id", "study_id")
    row = F.struct("study_id", "variant_id", "pValueExponent", "p")
    if by == "study":
        agg = df.groupBy("study_id").agg(F.min_by(row, key).alias("w"))
    else:
        agg = df.agg(F.min_by(row, key).alias("w"))
    return agg.select("w.study_id", "w.variant_id", "w.pValueExponent", "w.p")


def with_nlog10p(sumstats: DataFrame) -> DataFrame:
    """Add -log10 of the chi-square tail at z^2, and -log10 of the reported p."""
    df = sumstats.withColumn("_t", F.col("z") * F.col("z"))
    return df.select(
        "study_id", "variant_id",
        chi2_nlog10p(F.col("_t")).alias("nlog10p"),
        F.when(F.col("p") > 0, -F.log10(F.col("p"))).alias("nlog10p_reported"),
    )


def rank_within(df: DataFrame, part: list[str], order: list[Column], name: str) -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
