"""Column statistics and z-score scaling.

MLlib's scaler divides by the sample standard deviation and works on vectors. This one uses the
population standard deviation and keeps features as named columns, as reports and saved models require.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from downdraft.conventions import require_columns
from downdraft.operators.reshape import double_array


def column_statistics(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count ``n``, ``mean`` and population standard deviation ``sd`` per group and ``feature``.

    For a constant column, the mean is exactly its value and the standard deviation is exactly 0.
    Columns are unpivoted first: the code Spark generates for a hundred aggregate expressions is
    too large for the JVM to compile, and runs several times slower.
    """
    require_columns(df, columns)
    unpivoted = df.select(
        *by, F.posexplode(double_array(columns)).alias("_column", "_x")
    )
    statistics = unpivoted.groupBy(*by, "_column").agg(
        F.expr("count(_x) AS n"),
        F.expr("IF(min(_x) = max(_x), min(_x), avg(_x)) AS mean"),
        F.expr("IF(min(_x) = max(_x), 0, stddev_pop(_x)) AS sd"),
    )
    return statistics.select(
        *by, F.get(F.lit(list(columns)), "_column").alias("feature"), "n", "mean", "sd"
    )


def mean_products(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Return the matrix of mean pairwise column products, aggregated by matrix row. Empty input yields NaN."""
    exploded = df.select(
        *columns, F.posexplode(double_array(columns)).alias("_column", "_x")
    )
    means = F.expr(
        f"array({', '.join(f'sum(_x * `{name}`) / count(*)' for name in columns)})"
    )
    products = np.full((len(columns), len(columns)), np.nan)
    for column_index, row in exploded.groupBy("_column").agg(means).collect():
        products[column_index] = row
    return products


class ColumnStats(NamedTuple):
    """A column's count, mean and population standard deviation."""

    n: int = 0
    mean: float | None = None
    sd: float | None = None

    @classmethod
    def pooled(cls, statistics: Iterable[Row], feature: str) -> ColumnStats:
        """Combine per-group rows from ``column_statistics`` into overall statistics for ``feature``."""
        groups = [row for row in statistics if row.feature == feature and row.n]
        if not groups:
            return cls()
        n = sum(group.n for group in groups)
        shift = groups[0].mean
        mean = shift + math.fsum(group.n * (group.mean - shift) for group in groups) / n
        return cls(
            n,
            mean,
            math.sqrt(
                math.fsum(g.n * (g.sd**2 + (g.mean - mean) ** 2) for g in groups) / n
            ),
        )


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and scales. Constant features have scale 1; features with no values have mean None."""

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        return cls.from_statistics(column_statistics(df, features).collect(), features)

    @classmethod
    def from_statistics(
        cls, statistics: Sequence[Row], features: Sequence[str]
    ) -> Scaler:
        pooled_stats = [ColumnStats.pooled(statistics, name) for name in features]
        return cls(
            tuple(features),
            tuple(s.mean for s in pooled_stats),
            tuple(s.sd or 1.0 for s in pooled_stats),
        )

    def scaled_sql(self) -> list[str]:
        """Return each feature's z-score as a SQL expression. Multiplication generates less code than division."""
        return [
            f"((`{name}` - {sql_double(mean)}) * {sql_double(1 / scale)})"
            for name, mean, scale in zip(
                self.features, self.means, self.scales, strict=True
            )
        ]

    def scaled_array(self) -> Column:
        return F.expr(f"array({', '.join(self.scaled_sql())})")

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their z-scores."""
        require_columns(df, self.features)
        return df.withColumns(
            dict(zip(self.features, map(F.expr, self.scaled_sql()), strict=True))
        )

    def rounded(self, digits: int = 7) -> Scaler:
        """Return a rounded copy, dropping the low-order digits that depend on task completion order.

        Iterative training amplifies this floating-point noise, so it uses a rounded scaler for reproducibility.
        """
        places = [digits - math.ceil(math.log10(scale)) for scale in self.scales]
        return Scaler(
            self.features,
            tuple(map(round, self.means, places)),
            tuple(map(round, self.scales, places)),
        )


def sql_double(value: float | None) -> str:
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"
