"""Shared query inputs: loaders for cleaned bars and features, and their equivalent SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from downdraft.conventions import BAR_VALUES, HORIZONS
from downdraft.operators.cleaning import drop_incomplete
from downdraft.operators.datasets import (
    CLASSIFIER_ONLY_FEATURES,
    Dataset,
    classification_datasets,
    regression_datasets,
)
from downdraft.operators.indicators import (
    INDICATOR_COLUMNS,
    MODEL_INDICATORS,
    add_indicators,
)
from downdraft.operators.labels import lead_indicator
from downdraft.sources.tables import read_table

CLASSIFICATION_FEATURES = (
    *(name for name in BAR_VALUES if name != "close"),
    *INDICATOR_COLUMNS,
)
REGRESSION_FEATURES = tuple(
    name for name in CLASSIFICATION_FEATURES if name not in CLASSIFIER_ONLY_FEATURES
)


def read_complete_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete(read_table(spark, data_dir, "price_bars"))


def load_features(
    spark: SparkSession,
    data_dir: str,
    horizons: Sequence[int] = (),
    lead_columns: Sequence[str] = ("close",),
) -> DataFrame:
    """Load complete bars with their indicators and the lead values for ``horizons``, computed in the same shuffle."""
    lead_indicators = [lead_indicator(horizons, lead_columns)] if horizons else []
    return add_indicators(
        read_complete_bars(spark, data_dir), [*MODEL_INDICATORS, *lead_indicators]
    )


def load_classification_datasets(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = HORIZONS
) -> dict[int, Dataset]:
    return classification_datasets(load_features(spark, data_dir, horizons), horizons)


def load_next_bar_classification_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    return load_classification_datasets(spark, data_dir, [1])[1]


def load_next_bar_regression_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    return regression_datasets(load_features(spark, data_dir, [1]))[1]


def build_sql(*parts: str) -> str:
    """Join common table expressions and a final SELECT into one SQL statement."""
    *ctes, select = parts
    return f"WITH RECURSIVE {','.join(ctes)}\n{select}"


VALUES_LIST = ", ".join(BAR_VALUES)
INDICATORS_LIST = ", ".join(INDICATOR_COLUMNS)
UTC_MONTH_START = "date_trunc('month', make_timestamp(epoch_us(ts)))::DATE"

IS_COMPLETE = """coalesce(symbol IS NOT NULL AND ts IS NOT NULL AND volume IS NOT NULL
    AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close)), false)"""

BARS_CTE = f"""
bars AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, bar_id) AS bar_no
    FROM price_bars WHERE {IS_COMPLETE})"""

# Rolling-window indicators. Requires a table named bars.
ROLLING_CTE = """
moves AS (
    SELECT *, coalesce(close - lag(close) OVER w, 0) AS change, close / nullif(lag(close) OVER w, 0) - 1 AS gain,
        greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) AS true_range
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_no)),
rolling AS (
    SELECT *,
        if(bar_no >= 20, avg(close) OVER (w ROWS 19 PRECEDING), NULL) AS sma_20,
        if(bar_no >= 14, 100 * (sum(greatest(change, 0)) OVER (w ROWS 13 PRECEDING)
            / nullif(sum(abs(change)) OVER (w ROWS 13 PRECEDING), 0)), NULL) AS rsi_14,
        sma_20 + 2 * stddev_samp(close) OVER (w ROWS 19 PRECEDING) AS bollinger_upper_20,
        sma_20 - 2 * stddev_samp(close) OVER (w ROWS 19 PRECEDING) AS bollinger_lower_20,
        if(count(gain) OVER (w ROWS 9 PRECEDING) = 10, stddev_samp(gain) OVER (w ROWS 9 PRECEDING), NULL)
            AS volatility_10,
        100 * (close / nullif(lag(close, 10) OVER w, 0) - 1) AS roc_10,
        if(bar_no >= 14, avg(true_range) OVER (w ROWS 13 PRECEDING), NULL) AS atr_14,
        sum(sign(change) * volume::DOUBLE) OVER w AS obv,
        100 * gain AS lag_close_change_1,
        100 * (close / nullif(lag(close, 3) OVER w, 0) - 1) AS lag_close_change_3,
        100 * (close / nullif(lag(close, 5) OVER w, 0) - 1) AS lag_close_change_5,
        (close - max(close) OVER w) / nullif(max(close) OVER w, 0) * 100 AS drawdown_pct,
        if(bar_no >= 10, volume / nullif(avg(volume) OVER (w ROWS 9 PRECEDING), 0), NULL) AS volume_spike_10,
        if(bar_no >= 50, close / nullif(avg(close) OVER (w ROWS 49 PRECEDING), 0), NULL) AS price_to_sma_50,
        if(count(gain) OVER (w ROWS 19 PRECEDING) = 20, stddev_samp(gain) OVER (w ROWS 4 PRECEDING)
            / nullif(stddev_samp(gain) OVER (w ROWS 19 PRECEDING), 0), NULL) AS volatility_ratio
    FROM moves WINDOW w AS (PARTITION BY symbol ORDER BY bar_no))"""

# Exponential moving averages, computed recursively bar by bar. Requires a table named bars.
SMOOTHED_CTE = """
averages(symbol, bar_no, e12, e20, e26, signal) AS (
    SELECT symbol, bar_no, close, close, close, 0::DOUBLE FROM bars WHERE bar_no = 1
    UNION ALL
    SELECT bars.symbol, bars.bar_no, e12 + (close - e12) * 2 / 13 AS fast, e20 + (close - e20) * 2 / 21,
        e26 + (close - e26) * 2 / 27 AS slow, signal + (fast - slow - signal) * 2 / 10
    FROM averages JOIN bars ON bars.symbol = averages.symbol AND bars.bar_no = averages.bar_no + 1),
smoothed AS (SELECT symbol, bar_no, e20 AS ema_20, e12 - e26 AS macd, signal AS macd_signal FROM averages)"""

FEATURES_CTE = f"""{ROLLING_CTE}, {SMOOTHED_CTE},
features AS MATERIALIZED (FROM rolling JOIN smoothed USING (symbol, bar_no)),
scorable AS (FROM features WHERE {" AND ".join(f"{name} IS NOT NULL" for name in INDICATOR_COLUMNS)})"""

# Future close, drop label and regression target for each bar and horizon.
OUTCOMES_CTE = """
horizons(horizon) AS (VALUES (1), (3), (5)),
outcomes AS (
    SELECT now.bar_id, horizon, later.close AS later_close, later.ts AS label_ts,
        (later.close < now.close * 0.95::DOUBLE)::INT AS label,
        (now.close - later.close) / nullif(now.close, 0) * 100 AS future_drop_pct
    FROM (SELECT *, unnest([1, 3, 5]) AS horizon FROM bars) now
    LEFT JOIN bars later ON later.symbol = now.symbol AND later.bar_no = now.bar_no + horizon)"""
