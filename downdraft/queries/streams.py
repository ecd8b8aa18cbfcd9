"""Queries that backfill a streaming job from a full stored table and return the job's output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from downdraft.conventions import CLASSIFICATION
from downdraft.models.registry import load_saved_models
from downdraft.plans.staging import create_scratch_folder
from downdraft.queries.inputs import (
    BARS_CTE,
    IS_COMPLETE,
    OUTCOMES_CTE,
    ROLLING_CTE,
    UTC_MONTH_START,
    build_sql,
)
from downdraft.queries.panel import MISSING_NAMES_LIST
from downdraft.queries.score_logs import CLASSIFIER_LOG_CTE
from downdraft.sources.tables import read_table
from downdraft.streaming.base import StreamJob
from downdraft.streaming.classifier_monitor import ClassifierMonitor
from downdraft.streaming.clean_bars import CleanBars
from downdraft.streaming.drop_alerts import DropAlerts
from downdraft.streaming.drop_labels import DropLabels
from downdraft.streaming.latest_indicators import LatestIndicators
from downdraft.streaming.replay import replay


def _run_backfill(
    job_factory: Callable[[SparkSession, str], StreamJob], history_df: DataFrame
) -> DataFrame:
    folder = create_scratch_folder(history_df.sparkSession)
    return replay(
        job_factory(history_df.sparkSession, f"{folder}/job"),
        history_df,
        f"{folder}/landing",
    )


def stream_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingested bar with its destination: the price table if complete, otherwise quarantine."""
    return _run_backfill(CleanBars, read_table(spark, data_dir, "price_bars"))


ROUTED_BARS_SQL = f"""
    SELECT *, if({IS_COMPLETE}, 'clean', 'quarantine') AS destination,
        nullif(concat_ws(',', {MISSING_NAMES_LIST}), '') AS missing_columns
    FROM price_bars"""


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of each symbol's latest bar and its rolling indicators."""
    return _run_backfill(LatestIndicators, read_table(spark, data_dir, "price_bars"))


LATEST_INDICATORS_SQL = build_sql(
    BARS_CTE,
    ROLLING_CTE,
    """
    SELECT symbol, bar_no AS n_bars, bar_id, ts, close, sma_20, rsi_14, bollinger_upper_20, bollinger_lower_20,
        volatility_10, drawdown_pct, volume_spike_10, price_to_sma_50, volatility_ratio
    FROM rolling QUALIFY bar_no = max(bar_no) OVER (PARTITION BY symbol)""",
)


def stream_drop_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels published as later closes arrived, after all corrections for late bars."""
    return _run_backfill(DropLabels, read_table(spark, data_dir, "price_bars"))


KNOWN_LABELS_SQL = build_sql(
    BARS_CTE,
    OUTCOMES_CTE,
    """
    SELECT bar_id, symbol, ts, horizon, label_ts, label
    FROM bars JOIN outcomes USING (bar_id) WHERE label IS NOT NULL""",
)


def stream_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved neural networks' current drop alerts, after all corrections and retractions for late bars."""
    networks = load_saved_models(
        read_table(spark, data_dir, "saved_models"), CLASSIFICATION, "network"
    )
    return _run_backfill(
        partial(DropAlerts, classifiers=networks),
        read_table(spark, data_dir, "price_bars"),
    )


def stream_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly precision and recall for each logged classifier, updated incrementally as scores arrive."""
    return _run_backfill(
        ClassifierMonitor, read_table(spark, data_dir, "classifier_scores")
    )


MONTHLY_CLASSIFIER_METRICS_SQL = build_sql(
    CLASSIFIER_LOG_CTE,
    f"""
    SELECT horizon, model, {UTC_MONTH_START} AS month_start, count(*) AS n, count(*) FILTER (predicted AND fell) AS tp,
        count(*) FILTER (predicted AND NOT fell) AS fp, count(*) FILTER (fell) - tp AS fn,
        tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall
    FROM judged GROUP BY 1, 2, 3""",
)
