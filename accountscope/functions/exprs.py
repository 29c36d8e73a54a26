"""Scalar column expressions.

All of them are built from ``pyspark.sql.functions`` so that they stay inside
whole-stage code generation.  Division never raises: a zero or null divisor
gives NULL, as does a non-finite result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(x: ColumnOrName) -> Column:
    """NULL for NaN and +-infinity, the value otherwise."""
    x = col(x)
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None)).otherwise(x)


def safe_div(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den as double; NULL when either side is NULL, den is 0, or the result is not finite."""
    return finite_or_null(F.try_divide(col(num).cast("double"), col(den).cast("double")))


def clip_lower(x: ColumnOrName, lower: float = 0.0) -> Column:
    """max(x, lower) that keeps NULL as NULL (``greatest`` would turn it into ``lower``)."""
    x = col(x)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(x.cast("double"), F.lit(lower)))


def log_compress(x: ColumnOrName) -> Column:
    """ln(1 + max(x, 0)); NULL stays NULL."""
    return F.log1p(clip_lower(x, 0.0))


def rate_of(c: ColumnOrName, value: str) -> Column:
    """Share of rows where ``c`` equals ``value`` exactly; NULLs count in the denominator."""
    return F.avg(col(c).eqNullSafe(F.lit(value)).cast("int"))


def count_if_equal(c: ColumnOrName, value: str) -> Column:
    return F.count_if(col(c).eqNullSafe(F.lit(value)))


# Fiscal quarter labels look exactly like Q3-2023: 'Q', a quarter 1-4, '-', a year.
QUARTER_PATTERN = r"\AQ[1-4]-[0-9]{4}\z"


def is_valid_quarter(label: ColumnOrName) -> Column:
    label = col(label)
    return F.coalesce(label.rlike(QUARTER_PATTERN), F.lit(False))


def quarter_key(label: ColumnOrName) -> Column:
    """'Q3-2023' -> 202303 as int; NULL for a malformed or missing label."""
    label = col(label)
    key = F.substring(label, 4, 4).cast("int") * 100 + F.substring(label, 2, 1).cast("int")
    return F.when(is_valid_quarter(label), key).otherwise(F.lit(None).cast("int"))


ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(s: ColumnOrName) -> Column:
    """yyyy-MM-dd to DATE; anything else (TBD, '', 2023-02-30, 31/04/2022) gives NULL."""
    s = col(s)
    return F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


# Churn-probability bands: High at 0.60 or more, Medium at 0.30 or more, else Low.
RISK_HIGH, RISK_MEDIUM = 0.60, 0.30


def risk_level(p: ColumnOrName) -> Column:
    p = col(p)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p >= RISK_HIGH, "High")
        .when(p >= RISK_MEDIUM, "Medium")
        .otherwise("Low")
    )


# Adoption-percentile bands: High at 0.66 or more, Moderate at 0.33 or more, else Low.
ENGAGEMENT_HIGH, ENGAGEMENT_MODERATE = 0.66, 0.33


def engagement_level(pct: ColumnOrName) -> Column:
    pct = col(pct)
    return (
        F.when(pct.isNull(), F.lit(None).cast("string"))
        .when(pct >= ENGAGEMENT_HIGH, "High")
        .when(pct >= ENGAGEMENT_MODERATE, "Moderate")
        .otherwise("Low")
    )


def revenue_at_risk(forecast: ColumnOrName, probability: ColumnOrName) -> Column:
    """Expected revenue lost: max(forecast, 0) * churn probability."""
    return clip_lower(forecast, 0.0) * col(probability)


def round_half_even(x: ColumnOrName, digits: int) -> Column:
    return F.bround(col(x), digits)


def stand_in_churn_probability(renewal_probability: ColumnOrName = "Renewal_Probability") -> Column:
    """Closed-form churn score used where no fitted model is given: 1 - renewal probability."""
    return F.lit(1.0) - col(renewal_probability)


def stand_in_forecast(acv: ColumnOrName = "ACV_USD") -> Column:
    """Closed-form next-quarter revenue used where no fitted model is given: ACV / 4."""
    return col(acv) / F.lit(4.0)


# Rational approximation of the standard normal quantile (P. J. Acklam), |relative error| < 1.2e-9.
_A = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
      1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00]
_B = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
      6.680131188771972e01, -1.328068155288572e01]
_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
      -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00]
_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
      3.754408661907416e00]
_P_LOW = 0.02425


def _poly(coeffs: list[float], x: Column) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: ColumnOrName) -> Column:
    """Inverse of the standard normal CDF for p in (0, 1)."""
    p = col(p).cast("double")
    q_low = F.sqrt(F.lit(-2.0) * F.log(p))
    low = _poly(_C, q_low) / (_poly(_D, q_low) * q_low + F.lit(1.0))
    q_high = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    high = -_poly(_C, q_high) / (_poly(_D, q_high) * q_high + F.lit(1.0))
    q = p - F.lit(0.5)
    r = q * q
    mid = _poly(_A, r) * q / (_poly(_B, r) * r + F.lit(1.0))
    return F.when(p < _P_LOW, low).when(p > 1 - _P_LOW, high).otherwise(mid)


SQRT_2PI = math.sqrt(2.0 * math.pi)
