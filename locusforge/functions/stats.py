"""Numeric column expressions: chi-square tails and DENTIST-S statistics.

Spark has no ``erf``/``erfc``, so the upper tail of a 1-df chi-square is built from two
classical expansions of erfc (Abramowitz and Stegun 7.1.6 and 7.1.14), unrolled into plain
arithmetic so that whole-stage code generation keeps it in the JVM:

* x < 2: erf(x) = 2/sqrt(pi) * x * exp(-x^2) * sum_n t^n / (1*3*...*(2n+1)), with t = 2 x^2,
  evaluated by Horner's rule over 40 terms; ln p = log1p(-erf(x)).
* x >= 2: the continued fraction erfc(x) = exp(-x^2) / sqrt(pi) / f, f = x + (1/2)/(x + 1/(x + ...)),
  evaluated bottom-up over 60 terms; ln p = -x^2 - ln(pi)/2 - ln f, which never underflows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES_TERMS = 40
FRACTION_TERMS = 60
LN10 = math.log(10.0)
HALF_LN_PI = 0.5 * math.log(math.pi)
TWO_OVER_SQRT_PI = 2.0 / math.sqrt(math.pi)

# Closeness to zero under which 1 - r^2 (and then the numerator) counts as zero.
DENTIST_EPS = 1e-12


def _ln_chi2_sf_finite(t: Column) -> Column:
    """ln P(chi2_1 > t) for finite t >= 0 (``t`` should be a plain column reference)."""
    x2 = t / 2.0
    x = F.sqrt(x2)
    a = F.lit(1.0)
    for n in range(SERIES_TERMS, 0, -1):
        a = 1.0 + a * t / float(2 * n + 1)
    ln_series = F.log1p(-TWO_OVER_SQRT_PI * x * F.exp(-x2) * a)
    f = x
    for k in range(FRACTION_TERMS, 0, -1):
        f = x + (k / 2.0) / f
    ln_fraction = -x2 - HALF_LN_PI - F.log(f)
    return F.when(x < 2.0, ln_series).otherwise(ln_fraction)


def chi2_nlog10p(t: Column) -> Column:
    """-log10 of the upper tail of a 1-df chi-square at ``t``.

    0 at t = 0; NULL for NULL or negative t; +inf at +inf. Pass a column reference: the
    expansion references ``t`` many times.
    """
    finite = -_ln_chi2_sf_finite(t) / LN10 + 0.0
    return (F.when(t.isNull() | (t < 0), F.lit(None).cast("double"))
            .when(t == float("inf"), F.lit(float("inf")))
            .otherwise(finite))


def chi2_sf(t: Column) -> Column:
    """Upper tail P(chi2_1 > t); 1 at t = 0, 0 at +inf, NULL for NULL or negative t."""
    return (F.when(t.isNull() | (t < 0), F.lit(None).cast("double"))
            .when(t == float("inf"), F.lit(0.0))
            .otherwise(F.exp(_ln_chi2_sf_finite(t))))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL (Spark orders NaN above every number, so it must not reach a test)."""
    return F.nanvl(c, F.lit(None).cast("double"))


def dentist_t(z: Column, r: Column, z_lead: Column, negative_to_inf: bool = True) -> Column:
    """DENTIST-S statistic (z - r z_lead)^2 / (1 - r^2).

    +inf when |1 - r^2| < 1e-12, NULL if the numerator is that small too; NULL when any input is
    NULL; a negative value (|r| > 1) becomes +inf.
    """
    num = F.pow(z - r * z_lead, 2)
    den = 1.0 - r * r
    t = (F.when(z.isNull() | r.isNull() | z_lead.isNull(), F.lit(None).cast("double"))
         .when(F.abs(den) < DENTIST_EPS,
               F.when(F.abs(num) < DENTIST_EPS, F.lit(None).cast("double"))
               .otherwise(F.lit(float("inf"))))
         .otherwise(num / den))
    if negative_to_inf:
        t = F.when(t < 0, F.lit(float("inf"))).otherwise(t)
    return t


def safe_divide(a: Column, b: Column) -> Column:
    """a / b, NULL when b is zero or either side is NULL (never raises under ANSI mode)."""
    return F.try_divide(a, b)


def oracle_nlog10p_sql(t: str) -> str:
    """The same tail written for DuckDB (list_reduce in place of unrolling), for oracle SQL."""
    x2 = f"(({t}) / 2.0)"
    x = f"sqrt({x2})"
    series = (f"list_reduce(list_transform(range({SERIES_TERMS}, 0, -1), lambda n: n::DOUBLE), "
              f"lambda a, n: 1.0 + a * ({t}) / (2 * n + 1), 1.0)")
    frac = (f"list_reduce(list_transform(range({FRACTION_TERMS}, 0, -1), lambda k: k::DOUBLE), "
            f"lambda f, k: {x} + (k / 2.0) / f, {x})")
    ln_series = f"ln(1 - {TWO_OVER_SQRT_PI!r} * {x} * exp(-{x2}) * {series})"
    ln_frac = f"(-{x2} - {HALF_LN_PI!r} - ln({frac}))"
    return (f"(CASE WHEN ({t}) IS NULL OR ({t}) < 0 THEN NULL "
            f"WHEN isinf({t}) THEN 'inf'::DOUBLE "
            f"WHEN ({t}) = 0 THEN 0.0 "
            f"WHEN {x} < 2 THEN -({ln_series}) / {LN10!r} "
            f"ELSE -({ln_frac}) / {LN10!r} END)")
