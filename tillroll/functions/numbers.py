"""Arithmetic helpers: guarded division and discount depths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") / den)


def depth_from_rounded_rate(rate: Column) -> Column:
    """Offer depth from a decimal rate rounded half up to two decimals.

    depth = 5 * ceil(100 * round(rate, 2) / 5), so 0.05 and 0.054 both give 5.
    Computed on decimals: in doubles ceil(0.55 * 100 / 5) is 12, not 11.
    """
    rounded = F.round(rate, 2)
    return (F.ceil(rounded * 20) * 5).cast("int")


def depth_from_rate(rate: Column) -> Column:
    """Offer depth from the exact, unrounded decimal rate: 0.054 gives 10."""
    return (F.ceil(rate * 20) * 5).cast("int")
