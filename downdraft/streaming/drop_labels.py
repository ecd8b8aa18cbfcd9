"""Publish training labels as later closes arrive, and correct the labels affected by late bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from downdraft.conventions import BAR_KEY, DROP_PCT, HORIZONS
from downdraft.operators.cleaning import drop_incomplete
from downdraft.operators.labels import (
    drop_label,
    lead_column,
    explode_horizons,
    with_lead_columns,
)
from downdraft.operators.revisions import changed_tails
from downdraft.plans.series import BY_SYMBOL
from downdraft.sources.series_history import history_for, series_table
from downdraft.sources.stored_table import StoredTable
from downdraft.streaming.base import MicroBatchJob


class DropLabels(MicroBatchJob):
    """Maintains a table of the ``closes`` received so far and a table of the ``labels`` derived from them.

    Each batch recomputes a symbol's labels starting one horizon before its earliest new bar. When
    bars arrive in order, this covers only the new bars and the few with pending labels.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        horizons: Sequence[int] = HORIZONS,
        drop_pct: float = DROP_PCT,
    ):
        super().__init__(spark, path)
        self.horizons = horizons
        self.drop_pct = drop_pct
        self.closes = series_table(
            spark, f"{path}/closes", BY_SYMBOL, context=max(horizons)
        )
        self.labels = StoredTable(
            spark, f"{path}/labels", BY_SYMBOL.groups, BY_SYMBOL.order
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return drop_incomplete(stream_df).select(*BAR_KEY, "close")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        bars_df, lookback = batch_df, max(self.horizons)
        if self.closes.exists():
            bars_df = changed_tails(
                history_for(self.closes, batch_df, BY_SYMBOL, lookback),
                batch_df,
                BY_SYMBOL,
                lookback,
            )
        leads_df = with_lead_columns(
            self.closes.merge(bars_df), self.horizons, ["close", "ts"]
        )
        labels_df = explode_horizons(leads_df, self.horizons, self._label).filter(
            "label IS NOT NULL"
        )
        self.labels.merge(labels_df.drop("close"))

    def result(self) -> DataFrame:
        return self.labels.read()

    def _label(self, horizon: int) -> dict[str, Column]:
        return {
            "label_ts": lead_column("ts", horizon),
            "label": drop_label(horizon, self.drop_pct),
        }
