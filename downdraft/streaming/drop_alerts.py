"""Maintain a table of drop alerts from saved classifiers, correcting past alerts when late bars arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from downdraft.conventions import BAR_KEY
from downdraft.models.registry import SavedModel, score_bars
from downdraft.operators.cleaning import drop_incomplete
from downdraft.operators.indicators import LOOKBACK_ROWS, add_indicators
from downdraft.operators.revisions import revised_features, series_starts
from downdraft.plans.series import BY_SYMBOL
from downdraft.sources.series_history import history_for, series_table
from downdraft.sources.stored_table import StoredTable
from downdraft.streaming.base import MicroBatchJob


class DropAlerts(MicroBatchJob):
    """Maintains a ``features`` table of all processed bars and an ``alerts`` table of predicted drops.

    Each batch recomputes features and scores from each symbol's earliest new bar onward. When bars
    arrive in order, only the new bars are processed.
    """

    def __init__(
        self, spark: SparkSession, path: str, classifiers: Sequence[SavedModel]
    ):
        super().__init__(spark, path)
        self.classifiers = classifiers
        self.features = series_table(
            spark, f"{path}/features", BY_SYMBOL, LOOKBACK_ROWS
        )
        self.alerts = StoredTable(
            spark, f"{path}/alerts", BY_SYMBOL.groups, BY_SYMBOL.order
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return drop_incomplete(stream_df)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.features.exists():
            starts = series_starts(batch_df, BY_SYMBOL)
            history_df = history_for(
                self.features, batch_df, BY_SYMBOL, LOOKBACK_ROWS, starts
            )
            features_df = self.features.merge(
                revised_features(history_df, batch_df, BY_SYMBOL, starts=starts)
            )
            retractions_df = starts.table.select(BY_SYMBOL.group, "_start.*")
        else:
            features_df = retractions_df = self.features.replace(
                add_indicators(batch_df, keep_state=True)
            )
        alerts_df = score_bars(features_df, self.classifiers).filter("prediction = 1")
        self.alerts.merge(
            alerts_df.select("model_id", "horizon", *BAR_KEY, "probability"),
            withdrawn=retractions_df,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
