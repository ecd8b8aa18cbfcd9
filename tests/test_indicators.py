from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from downdraft.operators import indicators, labels
from downdraft.operators.datasets import filter_scorable
from downdraft.operators.indicators import (
    INDICATOR_COLUMNS,
    MODEL_INDICATORS,
    add_indicators,
)
from tests import brute_force
from tests.builders import make_bars_df, day, numbered, make_series
from tests.comparing import assert_same_rows, physical_plan

NAN = np.nan


@pytest.fixture(scope="module")
def tiny(spark):
    """Sample bars: A has an unchanged close and an exact 5% drop; B has flat prices, zero volume and only gains."""
    series_a = make_series("A", [100, 102, 96, 96, 100, 95], [10, 20, 30, 40, 50, 60])
    return make_bars_df(
        spark,
        numbered(series_a, make_series("B", [50, 50, 50, 50, 55], [0, 0, 0, 30, 60])),
    )


def assert_columns(df, expected: dict[str, list[float]]) -> None:
    actual = df.toPandas().sort_values("bar_id")
    for column, values in expected.items():
        np.testing.assert_allclose(
            actual[column].astype(float), values, atol=5e-5, err_msg=column
        )


def test_indicators_match_hand_computed_values(tiny):
    windowed_names = [
        "sma",
        "ema",
        "bollinger_bands",
        "rsi",
        "volatility",
        "atr",
        "volume_spike",
        "price_to_sma",
    ]
    indicator_specs = [getattr(indicators, name)(3) for name in windowed_names]
    indicator_specs += [
        indicators.rate_of_change(1),
        indicators.obv(),
        indicators.drawdown(),
    ]
    indicator_specs += [indicators.volatility_ratio(2, 3), indicators.macd(1, 3, 3)]
    expected = {
        "sma_3": [NAN, NAN, 99.3333, 98, 97.3333, 97, NAN, NAN, 50, 50, 51.6667],
        "ema_3": [100, 101, 98.5, 97.25, 98.625, 96.8125, 50, 50, 50, 50, 52.5],
        "bollinger_upper_3": [
            NAN,
            NAN,
            105.4434,
            104.9282,
            101.9521,
            102.2915,
            NAN,
            NAN,
            50,
            50,
            57.4402,
        ],
        "bollinger_lower_3": [
            NAN,
            NAN,
            93.2232,
            91.0718,
            92.7145,
            91.7085,
            NAN,
            NAN,
            50,
            50,
            45.8932,
        ],
        "rsi_3": [NAN, NAN, 25, 25, 40, 44.4444, NAN, NAN, NAN, NAN, 100],
        "volatility_3": [
            NAN,
            NAN,
            NAN,
            0.0410,
            0.0505,
            0.0459,
            NAN,
            NAN,
            NAN,
            0,
            0.0577,
        ],
        "atr_3": [NAN, NAN, 4, 4, 4.6667, 4.3333, NAN, NAN, 2, 2, 3.3333],
        "volume_spike_3": [NAN, NAN, 1.5, 1.3333, 1.25, 1.2, NAN, NAN, NAN, 3, 2],
        "price_to_sma_3": [
            NAN,
            NAN,
            0.9664,
            0.9796,
            1.0274,
            0.9794,
            NAN,
            NAN,
            1,
            1,
            1.0645,
        ],
        "roc_1": [NAN, 2, -5.8824, 0, 4.1667, -5, NAN, 0, 0, 0, 10],
        "obv": [0, 20, -10, -10, 40, -20, 0, 0, 0, 0, 60],
        "drawdown_pct": [0, 0, -5.8824, -5.8824, -1.9608, -6.8627, 0, 0, 0, 0, 0],
        "volatility_ratio": [
            NAN,
            NAN,
            NAN,
            1.0151,
            0.5836,
            1.4123,
            NAN,
            NAN,
            NAN,
            NAN,
            1.2247,
        ],
        "macd": [0, 1, -2.5, -1.25, 1.375, -1.8125, 0, 0, 0, 0, 2.5],
        "macd_signal": [0, 0.5, -1, -1.125, 0.125, -0.84375, 0, 0, 0, 0, 1.25],
    }
    assert_columns(add_indicators(tiny, indicator_specs), expected)


def test_exact_five_percent_drop_sets_is_drop_but_not_label(tiny):
    assert_columns(
        labels.drop_labels(tiny, [1]), {"label": [0, 1, 0, 0, 0, NAN, 0, 0, 0, 0, NAN]}
    )
    expected = {
        "future_drop_pct": [-2, 5.8824, 0, -4.1667, 5, NAN, 0, 0, 0, -10, NAN],
        "is_drop": [0, 1, 0, 0, 1, NAN, 0, 0, 0, 0, NAN],
    }
    assert_columns(labels.future_drops(tiny, [1]), expected)


def test_drop_threshold_is_configurable(tiny):
    assert_columns(
        labels.drop_labels(tiny, [2], drop_pct=1),
        {"label": [1, 1, 0, 1, NAN, NAN, 0, 0, 0, NAN, NAN]},
    )


def test_detects_drop_within_horizon_even_if_price_recovers(spark):
    bars_df = make_bars_df(
        spark, numbered(make_series("A", [100, 99, 90, 101, 0, 102, 103, 104]))
    )
    expected = {
        "first_hit": [2, 1, 2, 1, NAN, NAN, NAN, NAN],
        "worst_drop_pct": [10, 100, 100, 100, NAN, NAN, NAN, NAN],
    }
    assert_columns(labels.drops_within_horizon(bars_df, [3]), expected)


def test_features_match_reference_on_dirty_panel(features, panel):
    assert_same_rows(features, brute_force.feature_table(panel))


def test_features_are_independent_of_range_boundaries_and_row_order(
    bars, panel, short_ranges
):
    assert_same_rows(
        add_indicators(bars.repartition(5, "volume")), brute_force.feature_table(panel)
    )


def test_features_have_no_lookahead_or_cross_symbol_leakage(bars, features):
    history_filter = (F.col("symbol") == "ACME") & (F.col("ts") < day(300))
    assert_same_rows(
        add_indicators(bars.where(history_filter)), features.where(history_filter)
    )


def test_warm_up_lengths(features):
    rows = features.where("symbol = 'ZED'").toPandas()
    expected_null_counts = [19, 0, 13, 19, 19, 0, 0, 10, 0, 1, 3, 5, 0, 9, 49, 20]
    assert rows[list(INDICATOR_COLUMNS)].isna().sum().tolist() == expected_null_counts
    assert indicators.WARMUP_ROWS == max(expected_null_counts)


@pytest.mark.parametrize("cut", [False, True])
def test_features_and_labels_use_one_scan_one_shuffle_and_no_python_udfs(
    bars, request, cut
):
    if cut:
        request.getfixturevalue("short_ranges")
    plan = physical_plan(
        add_indicators(bars, [*MODEL_INDICATORS, labels.lead_indicator()])
    )
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 1)
    assert "SinglePartition" not in plan and "Python" not in plan
    assert "PushedFilters: [IsNotNull(bar_id)" in plan


def test_codegen_method_size_is_below_jit_limit(bars, short_ranges, configure):
    configure("spark.sql.adaptive.enabled", "false")
    df = filter_scorable(
        add_indicators(
            bars, [*MODEL_INDICATORS, labels.lead_indicator(columns=["close", "ts"])]
        )
    )
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", physical_plan(df, "codegen")),
            )
        )
        < 8000
    )


def test_invalid_arguments_fail_fast(tiny):
    with pytest.raises(ValueError, match="high"):
        add_indicators(tiny.drop("high"), [indicators.atr()])
    with pytest.raises(ValueError, match="same output column"):
        add_indicators(tiny, [indicators.macd(), indicators.macd(5, 10, 3)])
    with pytest.raises(ValueError, match="positive"):
        indicators.sma(0)
    with pytest.raises(ValueError, match="empty"):
        labels.drop_labels(tiny, [])
