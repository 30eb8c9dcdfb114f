"""Categorical keys and numeric transforms that exploration and modelling group by."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel that the archive uses for "not closed".
OPEN_SENTINEL = "NA"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def closure_status(col: Column | str, sentinel: str = OPEN_SENTINEL) -> Column:
    """'closed' unless the closing date is null or exactly the sentinel, else 'open'.

    The empty string and any date count as closed. A real timestamp column is
    accepted too: it is compared through its string form.
    """
    c = _col(col).cast("string")
    return F.when(c.isNull() | (c == F.lit(sentinel)), F.lit("open")).otherwise(F.lit("closed"))


def score_bucket(col: Column | str) -> Column:
    """'negative' (< 0), 'zero', 'low' (1 to 10), 'high' (> 10); null for null."""
    s = _col(col)
    return (
        F.when(s < 0, "negative")
        .when(s == 0, "zero")
        .when(s <= 10, "low")
        .when(s > 10, "high")
    )


# Score bands for regression analysis, in display order, with inclusive bounds.
SCORE_BANDS = (("0", 0, 0), ("1-5", 1, 5), ("6-20", 6, 20), ("21-100", 21, 100))
SCORE_BAND_ORDER = ("0", "1-5", "6-20", "21-100", "100+")


def score_band(col: Column | str) -> Column:
    """'0', '1-5', '6-20', '21-100' (inclusive), '100+' above 100.

    Null for null or negative scores. Fractional values between bands fall in
    the band whose lower bound they pass (2.5 is '1-5').
    """
    s = _col(col)
    expr = F.when(s.isNull() | (s < 0), F.lit(None).cast("string"))
    for name, _lo, hi in SCORE_BANDS:
        expr = expr.when(s <= hi, F.lit(name))
    return expr.otherwise(F.lit("100+"))


def creation_year(col: Column | str) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone.

    The instant is turned into a day count since the epoch, which has no zone.
    """
    days = F.floor(F.unix_micros(_col(col)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.year(F.date_from_unix_date(days))


def primary_tag(col: Column | str) -> Column:
    """First element of a tag list; null for an empty or null list."""
    return F.try_element_at(_col(col), F.lit(1))


def log_score(col: Column | str) -> Column:
    """Regression target ``ln(1 + score)``; null for scores below zero."""
    s = _col(col).cast("double")
    return F.when(s >= 0, F.log1p(s))


def restore_score(col: Column | str) -> Column:
    """Inverse of :func:`log_score`, ``exp(x) - 1``, not clamped at zero."""
    return F.expm1(_col(col).cast("double"))


def correlation_strength(col: Column | str) -> Column:
    """Label |r| > 0.5 strong, > 0.3 moderate, else weak; null for null."""
    r = F.abs(_col(col))
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(r > 0.5, "Strong correlation")
        .when(r > 0.3, "Moderate correlation")
        .otherwise("Weak correlation")
    )


def round_mean_half_away(total: Column | str, count: Column | str, digits: int = 2) -> Column:
    """Exact mean of integers ``total / count`` rounded half away from zero.

    Works in integer arithmetic, so 1.005 rounds to 1.01 exactly and no float
    rounding error leaks in; null when ``count`` is 0 or null.
    """
    s = _col(total).cast("long")
    n = _col(count).cast("long")
    scale = 10**digits
    a = F.abs(s) * F.lit(2 * scale) + n
    b = F.when(n > 0, F.lit(2) * n)
    # (a - a mod b) / b is an exact integer quotient; decimals keep it exact.
    units = ((a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("long")
    signed = F.when(s < 0, -units).otherwise(units)
    return F.when(n > 0, signed.cast("double") / F.lit(float(scale)))


def round_half_away(col: Column | str, digits: int = 2) -> Column:
    """Round a double half away from zero to ``digits`` places."""
    return F.round(_col(col), digits)


def round_metric(col: Column | str, digits: int = 2, scale: float = 1.0) -> Column:
    """A metric for display: multiplied by ``scale`` (100 for percent), then rounded."""
    return F.round(_col(col) * F.lit(float(scale)), digits)
