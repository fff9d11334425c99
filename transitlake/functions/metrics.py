"""Numeric helpers for KPIs: percentages, rounding and OTP classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# OTP class thresholds on the rounded percentage: at least 90 is good,
# at least 75 regular, anything else (null too) critical.
OTP_CLASSES = (("BOM", 90.0), ("REGULAR", 75.0))
OTP_CRITICAL = "CRITICO"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Values this close below a tie still round up, so two engines that sum the
# same numbers in a different order round the same way.
TIE_EPSILON = 1e-9


def round_half_up(x: Column | str, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, returning a double."""
    v = _c(x).cast("double")
    scale = float(10 ** places)
    return F.signum(v) * F.floor(F.abs(v) * scale + 0.5 + TIE_EPSILON) / scale


def percent(num: Column | str, den: Column | str) -> Column:
    """100 x num / den as a double; null when den is 0 or null."""
    return F.try_divide(F.lit(100.0) * _c(num).cast("double"), _c(den).cast("double"))


def otp_class(pct: Column | str) -> Column:
    """OTP class of an already rounded percentage."""
    p = _c(pct)
    expr = None
    for name, floor in OTP_CLASSES:
        expr = F.when(p >= floor, name) if expr is None else expr.when(p >= floor, name)
    return expr.otherwise(OTP_CRITICAL)
