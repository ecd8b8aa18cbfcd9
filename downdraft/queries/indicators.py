"""Queries that compute a single technical indicator, or all model indicators, for each complete bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from downdraft.conventions import BAR_KEY
from downdraft.operators import indicators
from downdraft.plans.staging import create_scratch_folder
from downdraft.queries.inputs import (
    BARS_CTE,
    FEATURES_CTE,
    INDICATORS_LIST,
    ROLLING_CTE,
    SMOOTHED_CTE,
    VALUES_LIST,
    read_complete_bars,
    load_features,
    build_sql,
)
from downdraft.sources.feature_files import read_feature_files, write_feature_files


def _compute_indicator(
    spark: SparkSession, data_dir: str, indicator: indicators.Indicator
) -> DataFrame:
    return indicators.add_indicators(
        read_complete_bars(spark, data_dir), [indicator]
    ).select(*BAR_KEY, *indicator.formulas)


def _rolling_sql(columns: str) -> str:
    return build_sql(
        BARS_CTE, ROLLING_CTE, f"SELECT bar_id, symbol, ts, {columns} FROM rolling"
    )


def _smoothed_sql(columns: str) -> str:
    select = f"SELECT bar_id, symbol, ts, {columns} FROM bars JOIN smoothed USING (symbol, bar_no)"
    return build_sql(BARS_CTE, SMOOTHED_CTE, select)


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar simple moving average of the close."""
    return _compute_indicator(spark, data_dir, indicators.sma())


SMA_SQL = _rolling_sql("sma_20")


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average of the close with span 20, over each symbol's full history."""
    return _compute_indicator(spark, data_dir, indicators.ema())


EMA_SQL = _smoothed_sql("ema_20")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index, from 0 (only losses) to 100 (only gains)."""
    return _compute_indicator(spark, data_dir, indicators.rsi())


RSI_SQL = _rolling_sql("rsi_14")


def bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands two standard deviations above and below the 20-bar moving average of the close."""
    return _compute_indicator(spark, data_dir, indicators.bollinger_bands())


BOLLINGER_SQL = _rolling_sql("bollinger_upper_20, bollinger_lower_20")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD (the 12-span EMA minus the 26-span EMA) and its 9-span signal line."""
    return _compute_indicator(spark, data_dir, indicators.macd())


MACD_SQL = _smoothed_sql("macd, macd_signal")


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-bar rolling standard deviation of one-bar returns."""
    return _compute_indicator(spark, data_dir, indicators.volatility())


VOLATILITY_SQL = _rolling_sql("volatility_10")


def rate_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent change in the close over 10 bars."""
    return _compute_indicator(spark, data_dir, indicators.rate_of_change())


RATE_OF_CHANGE_SQL = _rolling_sql("roc_10")


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average true range as a 14-bar simple moving average."""
    return _compute_indicator(spark, data_dir, indicators.atr())


ATR_SQL = _rolling_sql("atr_14")


def obv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume over each symbol's full history."""
    return _compute_indicator(spark, data_dir, indicators.obv())


OBV_SQL = _rolling_sql("obv")


def lag_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent change in the close over 1, 3 and 5 bars."""
    return _compute_indicator(spark, data_dir, indicators.lag_returns())


LAG_RETURNS_SQL = _rolling_sql(
    "lag_close_change_1, lag_close_change_3, lag_close_change_5"
)


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent drawdown from each symbol's running maximum close."""
    return _compute_indicator(spark, data_dir, indicators.drawdown())


DRAWDOWN_SQL = _rolling_sql("drawdown_pct")


def volume_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of volume to its 10-bar moving average."""
    return _compute_indicator(spark, data_dir, indicators.volume_spike())


VOLUME_SPIKE_SQL = _rolling_sql("volume_spike_10")


def price_to_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of the close to its 50-bar moving average."""
    return _compute_indicator(spark, data_dir, indicators.price_to_sma())


PRICE_TO_SMA_SQL = _rolling_sql("price_to_sma_50")


def volatility_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of 5-bar volatility to 20-bar volatility."""
    return _compute_indicator(spark, data_dir, indicators.volatility_ratio())


VOLATILITY_RATIO_SQL = _rolling_sql("volatility_ratio")


def feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every complete bar with the 16 model indicators. Warm-up rows are kept and contain nulls."""
    return load_features(spark, data_dir)


def feature_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``feature_set`` to gzipped CSV files and read it back. The round trip is lossless."""
    path = create_scratch_folder(spark)
    write_feature_files(load_features(spark, data_dir), path, compress=True)
    return read_feature_files(spark, path)


FEATURE_SET_SQL = build_sql(
    BARS_CTE,
    FEATURES_CTE,
    f"SELECT bar_id, symbol, ts, {VALUES_LIST}, {INDICATORS_LIST} FROM features",
)
