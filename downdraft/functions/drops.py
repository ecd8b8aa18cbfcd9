"""Column expressions for detecting and measuring price drops."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from downdraft.conventions import DROP_PCT


def has_dropped(future_close: Column, drop_pct: float = DROP_PCT) -> Column:
    """Return whether ``future_close`` is strictly more than ``drop_pct`` percent below the row's close."""
    return future_close < F.col("close") * ((100 - drop_pct) / 100)


def price_drop_pct(future_close: Column) -> Column:
    """Return the percentage drop from ``close`` to ``future_close``: negative for a rise, null if ``close`` is 0."""
    return F.try_divide(F.col("close") - future_close, F.col("close")) * 100
