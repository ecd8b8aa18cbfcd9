"""Reshape data between columns, arrays and rows without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def double_array(columns: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(f'double(`{name}`)' for name in columns)})")


def explode_variants(
    key_column: str, variants: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Build a ``select`` expression that emits one row per variant: its key as ``key_column``, then its columns."""
    structs = [
        F.struct(
            F.lit(key).alias(key_column),
            *(column.alias(name) for name, column in columns.items()),
        )
        for key, columns in variants.items()
    ]
    return F.inline(F.array(*structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(key_column: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending each one's mapping key as ``key_column``."""
    return union_all(
        df.select(F.lit(key).alias(key_column), "*") for key, df in dfs.items()
    )
