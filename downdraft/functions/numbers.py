"""Ratios and rounding for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def imbalance_weight(negatives: Column | str, positives: Column | str) -> Column:
    """Return the ratio of negatives to positives, or 1 when there are no positives."""
    return F.coalesce(F.try_divide(negatives, positives), F.lit(1.0))


def rounded(value: Column, decimals: int) -> Column:
    """Return the same result as ``round``, using its slow decimal arithmetic only near ties or for huge values."""
    scaled = value * 10**decimals
    is_unambiguous = (F.abs(scaled - F.rint(scaled)) < 0.49) & (F.abs(scaled) < 2**44)
    return (
        F.when(value == F.rint(value), value)
        .when(is_unambiguous, F.rint(scaled) / 10**decimals + 0.0)
        .otherwise(F.round(value, decimals))
    )
