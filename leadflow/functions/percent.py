"""Percentages and ratios as exact decimals, rounded the way reports show them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def pct(n, d, scale: int) -> Column:
    """``n * 100 / d`` as an exact decimal, rounded half away from zero to
    ``scale`` places, as a double. NULL when ``d`` is 0 or NULL."""
    num = _c(n).cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)")
    return F.round(F.try_divide(num, _c(d).cast("decimal(20,0)")), scale).cast("double")


def ratio_round(num, den, scale: int) -> Column:
    """``num / den`` as an exact decimal rounded half away from zero."""
    q = F.try_divide(_c(num).cast("decimal(30,4)"), _c(den).cast("decimal(20,0)"))
    return F.round(q, scale).cast("double")


def ratio_round_half_even(num, den, scale: int = 0) -> Column:
    """``num / den`` as an exact decimal rounded half to even."""
    q = F.try_divide(_c(num).cast("decimal(30,4)"), _c(den).cast("decimal(20,0)"))
    return F.bround(q, scale).cast("double")
