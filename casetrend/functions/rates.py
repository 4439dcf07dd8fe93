"""Ratio expressions. A zero or NULL denominator gives NULL, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(n: Column | str, d: Column | str) -> Column:
    """n / d as a double; NULL when d is 0 or either side is NULL."""
    return F.try_divide(_c(n).cast("double"), _c(d).cast("double"))


def percent(n: Column | str, d: Column | str) -> Column:
    """(n / d) * 100, unrounded: divide first, then scale."""
    return ratio(n, d) * F.lit(100)


def per_100k(n: Column | str, d: Column | str) -> Column:
    """n / d * 100000, unrounded."""
    return ratio(n, d) * F.lit(100000)


def percent_2dp(n: Column | str, d: Column | str) -> Column:
    """(n / d) * 100 rounded half-up to two decimals."""
    return F.round(percent(n, d), 2)


def whole_percent(n: Column | str, d: Column | str) -> Column:
    """n / d rounded half-up to two decimals, then times 100.

    This is the coarse formula used for the Global row of the fatality
    ranking (2.0977% reads as 2.0); ``percent_2dp`` is the precise one.
    """
    return F.round(ratio(n, d), 2) * F.lit(100)
