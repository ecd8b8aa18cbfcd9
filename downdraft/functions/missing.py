"""Missing-value checks. Both null and NaN count as missing, because Spark sorts NaN above every number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def all_present(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return whether none of the columns is null or NaN. The null checks can be pushed down to the scan."""
    names = df.columns if columns is None else columns
    float_cols = [
        name
        for name in names
        if isinstance(df.schema[name].dataType, DoubleType | FloatType)
    ]
    predicates = [f"`{name}` IS NOT NULL" for name in names] + [
        f"NOT isnan(`{name}`)" for name in float_cols
    ]
    return F.expr(" AND ".join(predicates))


def is_missing(df: DataFrame, column: str) -> Column:
    return ~all_present(df, [column])


def missing_column_names(df: DataFrame) -> Column:
    """Return the names of the row's null or NaN columns, comma-separated in schema order; null for a complete row."""
    names = F.concat_ws(
        ",", *(F.when(is_missing(df, name), name) for name in df.columns)
    )
    return F.when(~all_present(df), names)
