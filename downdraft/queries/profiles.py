"""Queries that profile the features across the full panel dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from downdraft.functions.drops import price_drop_pct
from downdraft.operators import profiling
from downdraft.operators.datasets import classification_features, filter_scorable
from downdraft.operators.indicators import INDICATOR_COLUMNS
from downdraft.operators.labels import drop_label, lead_column
from downdraft.queries.datasets import LABELLED_CTE, NEXT_FALLS_CTE
from downdraft.queries.inputs import (
    CLASSIFICATION_FEATURES,
    INDICATORS_LIST,
    load_features,
    load_next_bar_classification_dataset,
    build_sql,
)

_FEATURES_LIST = ", ".join(CLASSIFICATION_FEATURES)


def feature_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate and lift of next-bar 5% drops for each decile of each indicator."""
    labelled_df = filter_scorable(load_features(spark, data_dir, [1])).withColumn(
        "label", drop_label(1)
    )
    return profiling.decile_lift(
        labelled_df.filter("label IS NOT NULL"), INDICATOR_COLUMNS
    )


FEATURE_DECILE_LIFT_SQL = build_sql(
    LABELLED_CTE,
    f"""
    listed AS (
        UNPIVOT (SELECT label, {INDICATORS_LIST} FROM labelled WHERE horizon = 1)
        ON {INDICATORS_LIST} INTO NAME feature VALUE unrounded),
    ranked AS (
        SELECT feature, label, round(unrounded, 6) AS value, avg(label) OVER (PARTITION BY feature) AS overall,
            (1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1)
                // count(*) OVER (PARTITION BY feature))::INT AS decile
        FROM listed)""",
    """
    SELECT feature, decile, count(*) AS n, count(*) FILTER (label = 1) AS n_drops, min(value) AS min_value,
        max(value) AS max_value, avg(label) AS drop_rate, avg(label) / nullif(max(overall), 0) AS lift
    FROM ranked GROUP BY ALL""",
)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the next-bar percent drop."""
    scorable_df = filter_scorable(load_features(spark, data_dir, [1]))
    labelled_df = scorable_df.withColumn(
        "future_drop_pct", price_drop_pct(lead_column("close", 1))
    ).filter("future_drop_pct IS NOT NULL")
    return profiling.correlations(
        labelled_df, [*classification_features(scorable_df), "future_drop_pct"]
    )


FEATURE_CORRELATION_SQL = build_sql(
    NEXT_FALLS_CTE,
    f"""
    listed AS MATERIALIZED (
        UNPIVOT (SELECT bar_id, {_FEATURES_LIST}, future_drop_pct FROM next_falls)
        ON COLUMNS(* EXCLUDE (bar_id)) INTO NAME name VALUE value)""",
    """
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n,
        if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
    FROM listed a JOIN listed b ON a.bar_id = b.bar_id AND a.name < b.name GROUP BY ALL""",
)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the train and test splits, which contain different symbols."""
    dataset = load_next_bar_classification_dataset(spark, data_dir)
    return profiling.feature_drift(dataset.rows, dataset.scaler.features)


FEATURE_DRIFT_SQL = build_sql(
    LABELLED_CTE,
    f"""
    listed AS (
        UNPIVOT (SELECT split = 'train' AS train, {_FEATURES_LIST} FROM labelled WHERE horizon = 1)
        ON {_FEATURES_LIST} INTO NAME feature VALUE value)""",
    f"""
    SELECT feature, count(*) FILTER (train) AS n_train, count(*) FILTER (NOT train) AS n_test,
        avg(value) FILTER (train) AS train_mean, avg(value) FILTER (NOT train) AS test_mean,
        stddev_pop(value) FILTER (train) AS train_sd, stddev_pop(value) FILTER (NOT train) AS test_sd,
        (test_mean - train_mean) / nullif(train_sd, 0) AS mean_shift, test_sd / nullif(train_sd, 0) AS sd_ratio
    FROM (SELECT unnest({list(CLASSIFICATION_FEATURES)}) AS feature) LEFT JOIN listed USING (feature)
    GROUP BY feature""",
)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of every indicator, with a rank error of at most 0.05%."""
    return profiling.feature_percentiles(
        load_features(spark, data_dir), INDICATOR_COLUMNS, [1, 5, 25, 50, 75, 95, 99]
    )
