"""Variant-key expressions.

Keys arrive as ``chrom:pos:ref:alt``, ``chrom_pos_ref_alt``, ``chr``-prefixed, or with a fifth
counted-allele part (``1:100:A:T_T``). These expressions split any of them with built-in string
functions (no Python UDF) and rebuild one canonical style.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = "[:_,]"


def strip_chr(chrom: Column) -> Column:
    """Chromosome without a leading 'chr' in any case."""
    return F.regexp_replace(chrom, "(?i)^chr", "")


def clean_allele(allele: Column) -> Column:
    return F.upper(F.trim(allele))


def make_variant_id(chrom: Column, pos: Column, ref: Column, alt: Column, sep: str = "_") -> Column:
    """chrom<sep>pos<sep>ref<sep>alt; NULL when any part is NULL."""
    return F.concat(chrom, F.lit(sep), pos.cast("string"), F.lit(sep), ref, F.lit(sep), alt)


def split_variant_key(key: Column) -> Column:
    """Struct (chrom, pos, ref, alt, counted) parsed from a key of any style.

    Fewer than four parts gives NULL for every part; alleles keep their case; pos is NULL
    unless it is all digits.
    """
    parts = F.split(key, SEPARATORS)
    ok = F.size(parts) >= 4
    pos_txt = F.get(parts, 1)
    pos = F.when(pos_txt.rlike("^[0-9]+$"), pos_txt.try_cast("bigint"))
    return F.struct(
        F.when(ok, strip_chr(F.get(parts, 0))).alias("chrom"),
        F.when(ok, pos).alias("pos"),
        F.when(ok, F.get(parts, 2)).alias("ref"),
        F.when(ok, F.get(parts, 3)).alias("alt"),
        F.when(ok, F.get(parts, 4)).alias("counted"),
    )


def canonical_key(key: Column, sep: str = "_", chr_prefix: bool = False) -> Column:
    """Rewrite a key of any style to chrom<sep>pos<sep>REF<sep>ALT (suffix dropped)."""
    s = split_variant_key(key)
    chrom = F.concat(F.lit("chr"), s["chrom"]) if chr_prefix else s["chrom"]
    return make_variant_id(chrom, s["pos"], F.upper(s["ref"]), F.upper(s["alt"]), sep)
