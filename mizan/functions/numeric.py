"""Exact means, shares and rounding.

Reports round exact means and percentages. Values are summed as decimals,
so a mean that lies exactly on a half rounds the same way every time
instead of depending on floating-point summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(28,6)"


def exact_mean(col: Column) -> Column:
    """Mean of non-NULL values computed in decimal arithmetic (NULL if none)."""
    return F.avg(col.cast(_DEC))


def mean_of_positive(col: Column) -> Column:
    """Exact mean over values > 0, NULL if there are none."""
    return exact_mean(F.when(col > 0, col))


def round_half_up(col: Column, digits: int = 0) -> Column:
    """Round half away from zero, returned as double."""
    return F.round(col, digits).cast("double")


def round_half_even(col: Column, digits: int = 0) -> Column:
    """Round halves to even, returned as double."""
    return F.bround(col, digits).cast("double")


def pct(part: Column, whole: Column, digits: int = 1, half_even: bool = False) -> Column:
    """100 x part / whole, rounded; NULL when whole is 0 or NULL."""
    ratio = F.try_divide(part.cast("decimal(38,0)") * F.lit(100), whole.cast("decimal(38,0)"))
    return (F.bround if half_even else F.round)(ratio, digits).cast("double")
