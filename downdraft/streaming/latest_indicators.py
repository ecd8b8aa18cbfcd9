"""Maintain a snapshot of each symbol's latest bar and its rolling indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downdraft.operators import indicators
from downdraft.operators.cleaning import drop_incomplete
from downdraft.operators.revisions import RECENCY, last_bars
from downdraft.plans.series import BY_SYMBOL
from downdraft.plans.staging import stage
from downdraft.sources.stored_table import StoredTable
from downdraft.streaming.base import MicroBatchJob

SNAPSHOT_INDICATORS = (
    indicators.sma(),
    indicators.rsi(),
    indicators.bollinger_bands(),
    indicators.volatility(),
    # The peak close is order-independent, so the snapshot stores it and needs only the drawdown formula.
    indicators.Indicator(indicators.drawdown().formulas),
    indicators.volume_spike(),
    indicators.price_to_sma(),
    indicators.volatility_ratio(),
)
RECENT_BARS = indicators.get_lookback_rows(SNAPSHOT_INDICATORS) + 1

_BAR_COLUMNS = ("ts", "bar_id", "close", "volume")


class LatestIndicators(MicroBatchJob):
    """Maintains per-symbol state of only the bar count, the peak close and the last ``RECENT_BARS`` bars.

    The snapshot depends on nothing else, so state size is bounded regardless of series length.
    A late bar that falls before the recent window affects only the count and the peak.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.board = StoredTable(spark, f"{path}/board", ["symbol"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return drop_incomplete(stream_df).select("symbol", *_BAR_COLUMNS)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.board.facts().get("batch_id") == batch_id:
            return
        stats_df = batch_df.groupBy("symbol").agg(
            F.count("*").alias("n_bars"), F.max("close").alias("_peak_close")
        )
        bars_df = batch_df
        if self.board.exists():
            batch_symbols_df = stats_df.select("symbol")
            state_df = stage(
                self.board.read(
                    lambda df: df.join(batch_symbols_df, "symbol", "left_semi")
                )
            )
            bars_df = bars_df.unionByName(state_df.select("symbol", F.inline("recent")))
            stats_df = (
                stats_df.unionByName(state_df.select(stats_df.columns))
                .groupBy("symbol")
                .agg(
                    F.sum("n_bars").alias("n_bars"),
                    F.max("_peak_close").alias("_peak_close"),
                )
            )
        recent_df = stage(
            last_bars(bars_df, RECENT_BARS, BY_SYMBOL).join(stats_df, "symbol")
        )
        self.board.merge(_compute_snapshot(recent_df), batch_id=batch_id)

    def result(self) -> DataFrame:
        indicator_columns = indicators.get_output_columns(SNAPSHOT_INDICATORS)
        return self.board.read().select(
            "symbol", "n_bars", "bar_id", "ts", "close", *indicator_columns
        )


def _compute_snapshot(recent_df: DataFrame) -> DataFrame:
    recent_bars = F.collect_list(F.struct(*_BAR_COLUMNS)).over(
        Window.partitionBy("symbol")
    )
    features_df = indicators.add_indicators(recent_df, SNAPSHOT_INDICATORS).withColumn(
        "recent", recent_bars
    )
    return features_df.filter(F.col(RECENCY) == 1).drop(RECENCY)
