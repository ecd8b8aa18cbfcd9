"""Profile features before modelling: percentiles, correlations, drift and decile lift."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downdraft.functions.numbers import rounded
from downdraft.operators.reshape import double_array
from downdraft.operators.scaling import Scaler, column_statistics, mean_products
from downdraft.plans.ranges import Ordering
from downdraft.plans.series import add_series_columns
from downdraft.plans.staging import create_small_df, stage
from downdraft.plans.steps import RunningSum

DECILES = 10

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def approximate_percentiles(
    df: DataFrame, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute the approximate percentile and exact count ``n`` of the ``value`` column per group and ``pct``."""
    percentiles = F.percentile_approx(
        "value", [pct / 100 for pct in percents], PERCENTILE_ACCURACY
    )
    aggregated_df = df.groupBy(*by).agg(
        F.count("value").alias("n"), percentiles.alias("value")
    )
    exploded_df = aggregated_df.select(
        *by, "n", F.inline(F.arrays_zip(F.lit(list(percents)).alias("pct"), "value"))
    )
    return exploded_df.select(*by, "pct", "n", "value")


def feature_percentiles(
    df: DataFrame, features: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute ``approximate_percentiles`` for each ``feature`` over its non-null values."""
    return approximate_percentiles(
        df.unpivot([], list(features), "feature", "value"), ["feature"], percents
    )


def decile_lift(
    labelled_df: DataFrame, features: Sequence[str], decimals: int = 6
) -> DataFrame:
    """Compute the positive ``label`` rate and its lift over the overall rate, per feature and decile.

    Deciles are exact over the rounded values, and ties share a decile. No feature or label may be missing.
    """
    staged_df = stage(labelled_df.select("label", *features))
    n_rows, overall_rate = staged_df.agg(F.count("*"), F.avg("label")).first()
    buckets_df = stage(_count_decile_buckets(staged_df, features, decimals))
    ranked_df = add_series_columns(
        buckets_df,
        {"last_rank": RunningSum("n")},
        ordering=Ordering("feature", ("min_value",)),
    )
    return (
        ranked_df.groupBy(
            "feature",
            F.expr(f"int(1 + {DECILES} * (last_rank - n) div {n_rows}L) AS decile"),
        )
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_drops").alias("n_drops"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
        .withColumn("drop_rate", F.expr("n_drops / n"))
        .withColumn("lift", F.try_divide("drop_rate", F.lit(overall_rate)))
    )


def _count_decile_buckets(
    df: DataFrame, features: Sequence[str], decimals: int
) -> DataFrame:
    """Count each feature's rows in value buckets that never cross a decile boundary.

    A quantile sketch with bounded error gives an interval around each of the nine boundaries. Only values
    inside these intervals get individual buckets, so only a small fraction of the data is shuffled and sorted.
    """
    relative_error = 1 / PERCENTILE_ACCURACY
    probabilities = [
        decile / DECILES + margin
        for decile in range(1, DECILES)
        for margin in (-2 * relative_error, 2 * relative_error)
    ]
    quantiles = df.approxQuantile(list(features), probabilities, relative_error)
    bounds_df = create_small_df(
        df.sparkSession,
        zip(count(), features, quantiles),
        "number int, feature string, marks array<double>",
    )
    # The quantiles were computed on unrounded values, so widen each interval by one rounding step.
    lower_bounds_crossed = " + ".join(
        f"int(value >= marks[{i}] - 1e-{decimals})"
        for i in range(0, len(probabilities), 2)
    )
    upper_bounds_crossed = " + ".join(
        f"int(value > marks[{i}] + 1e-{decimals})"
        for i in range(1, len(probabilities), 2)
    )
    return (
        df.select(
            "label", F.posexplode(double_array(features)).alias("number", "value")
        )
        .withColumn("value", rounded(F.col("value"), decimals))
        .join(F.broadcast(bounds_df), "number")
        .withColumns(
            {
                "entered": F.expr(lower_bounds_crossed),
                "passed": F.expr(upper_bounds_crossed),
            }
        )
        .groupBy(
            "feature",
            "passed",
            F.expr("IF(entered > passed, value, NULL) AS bracketed_value"),
        )
        .agg(
            F.count("*").alias("n"),
            F.sum("label").alias("n_drops"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .drop("passed", "bracketed_value")
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations, null if either column is constant. Inputs must have no nulls."""
    names = sorted(columns)
    staged_df = stage(df.select(*names))
    statistics = column_statistics(staged_df, names).collect()
    products = mean_products(
        Scaler.from_statistics(statistics, names).transform(staged_df), names
    )

    def compute_correlation(i: int, j: int) -> float | None:
        denominator = math.sqrt(products[i, i] * products[j, j])
        return (
            max(-1.0, min(1.0, products[i, j] / denominator))
            if denominator > 0
            else None
        )

    n_rows = statistics[0].n if statistics else 0
    pairs = [
        (names[i], names[j], n_rows, compute_correlation(i, j))
        for i, j in combinations(range(len(names)), 2)
    ]
    return create_small_df(
        df.sparkSession,
        pairs,
        "column_a string, column_b string, n bigint, correlation double",
    )


def feature_drift(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compare each feature's mean and standard deviation between the training and test ``split``."""
    stats_df = column_statistics(df, features, by=["split"])
    feature_names_df = create_small_df(
        df.sparkSession, [(name,) for name in features], "feature string"
    )
    alias_templates = {"n": "n_{}", "mean": "{}_mean", "sd": "{}_sd"}
    pivot_exprs = (
        F.max(F.when(F.col("split") == split, F.col(statistic))).alias(
            template.format(split)
        )
        for statistic, template in alias_templates.items()
        for split in ("train", "test")
    )
    return (
        stats_df.unionByName(feature_names_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(*pivot_exprs)
        .fillna(0, ["n_train", "n_test"])
        .withColumn(
            "mean_shift", F.expr("try_divide(test_mean - train_mean, train_sd)")
        )
        .withColumn("sd_ratio", F.expr("try_divide(test_sd, train_sd)"))
    )
