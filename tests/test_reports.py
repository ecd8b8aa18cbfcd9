from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from downdraft.functions.numbers import rounded
from downdraft.operators import (
    classification_reports,
    profiling,
    regression_reports,
    score_logs,
)
from downdraft.operators.indicators import INDICATOR_COLUMNS
from downdraft.plans.staging import create_small_df
from tests import brute_force


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(1, p) for p in (0.9, 0.6, 0.45, 0.4)] + [
        (0, p) for p in (0.7, 0.5, 0.2, 0.1)
    ]
    return create_small_df(spark, rows, "label int, probability double")


def make_predictions_df(spark, rows):
    return create_small_df(spark, rows, "actual double, prediction double")


@pytest.mark.parametrize(
    ("cutoff", "expected"),
    [
        (0.4, (3, 2, 1, 2, 0.625, 0.6, 0.75, 2 / 3)),
        (0.5, (2, 1, 2, 3, 0.625, 2 / 3, 0.5, 4 / 7)),
        (0.6, (1, 1, 3, 3, 0.5, 0.5, 0.25, 1 / 3)),
        (0.95, (0, 0, 4, 4, 0.5, 0, 0, 0)),
    ],
)
def test_score_equal_to_cutoff_is_classified_as_negative(classified, cutoff, expected):
    predictions_df = classified.withColumn(
        "prediction", (F.col("probability") > cutoff).cast("int")
    )
    assert tuple(
        classification_reports.classification_metrics(predictions_df, []).first()
    ) == pytest.approx(expected)
    sweep_df = classification_reports.threshold_sweep(classified, []).where(
        F.col("cutoff_pct") == round(cutoff * 100)
    )
    assert tuple(sweep_df.first()[1:]) == pytest.approx((*expected[:3], *expected[5:]))


def test_log_loss_is_capped_for_confident_misclassification(spark):
    scored_df = create_small_df(
        spark, [(1, 0.0), (0, 0.5), (0, 0.0)], "label int, probability double"
    )
    total_loss = 100 + math.log(2)
    expected = (3, 2, total_loss / 3, 2 * total_loss / 3, (total_loss + 100) / 3)
    assert tuple(
        classification_reports.log_loss(scored_df, []).first()
    ) == pytest.approx(expected)


def test_regression_reports_match_hand_computed_values(spark):
    scored_df = make_predictions_df(
        spark, [(-2, -1), (-1, 0), (2, 0.5), (-3, 1), (6, 5), (10, 9)]
    )
    metrics = regression_reports.regression_metrics(scored_df, []).first()
    assert (metrics.mae, metrics.mse, metrics.r2) == pytest.approx(
        (1.5833, 3.7083, 0.8288), abs=5e-5
    )
    assert regression_reports.huber_loss(
        scored_df, []
    ).first().mean_loss == pytest.approx(1.5208, abs=5e-5)
    assert sorted(regression_reports.bin_summary(scored_df, []).collect()) == [
        (1, "<1%", 1, 1.0, 1, 2.0, 2, 0.5),
        (2, "1–3%", 1, 3.0, 0, None, 1, -3.0),
        (3, "3–5%", 0, None, 0, None, 0, None),
        (4, "5–7%", 0, None, 1, 6.0, 1, 6.0),
        (5, "7–9%", 0, None, 0, None, 0, None),
        (6, "≥9%", 0, None, 1, 10.0, 1, 10.0),
    ]


@pytest.mark.parametrize(
    ("rows", "r2"),
    [([(1, 1)], None), ([(0.1, 0.1)] * 9, 1), ([(0.1, 0.1), (0.1, 2)] * 5, 0)],
)
def test_r_squared_with_zero_variance(spark, rows, r2):
    assert (
        regression_reports.regression_metrics(make_predictions_df(spark, rows), [])
        .first()
        .r2
        == r2
    )


def test_nan_and_null_probabilities_are_not_flagged(spark):
    rows = [
        ("network", 0.6),
        ("network", 0.61),
        ("forest", 0.55),
        ("forest", math.nan),
        ("forest", None),
    ]
    scores_df = create_small_df(spark, rows, "model string, probability double")
    assert scores_df.where(score_logs.is_flagged()).collect() == [
        ("network", 0.61),
        ("forest", 0.55),
    ]


def test_fast_rounding_matches_decimal_rounding(spark):
    value_exprs = "randn(1) * pow(10, id % 24 - 8), id / -2e6, id / 128D"
    values_df = spark.range(20_000).selectExpr(f"explode(array({value_exprs})) AS x")
    assert values_df.where(rounded(F.col("x"), 6) != F.round("x", 6)).count() == 0


def assert_percentile(row, values) -> None:
    sorted_values, n = np.sort(values), len(values)
    min_rank = math.floor(n * (row.pct - 0.1) / 100)
    max_rank = math.ceil(n * (row.pct + 0.1) / 100) + 1
    assert row.n == n
    assert (
        sorted_values[max(min_rank, 1) - 1] - 1e-6
        <= row.value
        <= sorted_values[min(max_rank, n) - 1] + 1e-6
    )


def test_feature_percentiles_skip_nulls_and_stay_within_rank_error(features, panel):
    expected = brute_force.feature_table(panel)
    null_feature_df = features.withColumn("never", F.lit(None).cast("double"))
    rows = profiling.feature_percentiles(
        null_feature_df, [*INDICATOR_COLUMNS, "never"], [1, 50, 99]
    ).collect()
    assert len(rows) == 3 * len(INDICATOR_COLUMNS)
    for row in rows:
        assert_percentile(row, expected[row.feature].dropna())


def test_percentiles_stay_within_rank_error_when_merging_many_sketches(spark):
    df = spark.range(0, 300_000, 1, 40).selectExpr(
        "id % 2 AS side", "exp(randn(1) + id / 50000) AS value"
    )
    pdf = df.toPandas()
    for row in profiling.approximate_percentiles(
        df, ["side"], [1, 50, 90, 95, 99]
    ).collect():
        assert_percentile(row, pdf.value[pdf.side == row.side])


def test_distinct_symbols_are_estimated_within_five_percent(spark):
    scores_df = spark.range(60_000).selectExpr(
        "1 AS horizon",
        "array('logistic', 'svm', 'forest')[id % 3] AS model",
        "timestamp'2021-03-31 23:59:59Z' AS ts",
        "0.9D AS probability",
        "ltrim('0', string(id div 3 % array(1, 50, 9000)[id % 3])) AS symbol",
    )
    rows_by_model = {
        row.model: row
        for row in score_logs.flagged_symbols_by_month(scores_df).collect()
    }
    for model, symbol_count in {"logistic": 1, "svm": 50, "forest": 9000}.items():
        assert (
            str(rows_by_model[model].month_start),
            rows_by_model[model].n_flagged,
        ) == ("2021-03-01", 20_000)
        assert rows_by_model[model].approx_symbols == pytest.approx(
            symbol_count, rel=0.05
        )
