"""Backtest flagged bars as short trades, with at most one open position per symbol and horizon.

Whether a signal opens a trade depends on all earlier signals, but the only state needed is how many
more bars the last trade stays open. Long series are therefore split into segments, each segment is
simulated for every possible initial state, and the state is then propagated across segments. No
task needs a whole series.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from downdraft.conventions import HORIZONS
from downdraft.functions.drops import price_drop_pct
from downdraft.operators.datasets import flagged_bars
from downdraft.operators.indicators import add_indicators, bar_number
from downdraft.operators.labels import lead_column, lead_indicator
from downdraft.operators.revisions import BY_TIME, current_bars
from downdraft.plans.joins import LookupTable
from downdraft.plans.ranges import Ordering, get_target_range_rows
from downdraft.plans.series import add_series_columns
from downdraft.plans.staging import stage
from downdraft.plans.steps import RunningSum

_EXIT_ORDERING = Ordering("horizon", ("exit_ts",))
_SEGMENT_KEY = ["horizon", "symbol", "stretch"]
_TRADE_COLUMNS = [
    "horizon",
    "symbol",
    "entry_ts",
    "entry_close",
    "exit_ts",
    "exit_close",
    "return_pct",
]


def backtest(
    bars: DataFrame, candidates: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return one row per trade, with its ``return_pct`` and its horizon's cumulative ``total_pct`` at exit.

    Uses the latest complete version of each bar among those with a positive close. A flagged bar
    opens a trade unless one is already open. The trade exits ``horizon`` bars later, and the next
    trade may open on that same bar. A trade with no exit bar stays open, with a null exit, return
    and total. Transaction costs are ignored.
    """
    closes_df = stage(
        current_bars(bars.filter("close > 0")).select("symbol", "ts", "close")
    )
    segment_size = max(
        get_target_range_rows(bars.sparkSession, closes_df.count()), *horizons
    )
    leads_df = add_indicators(
        closes_df, [bar_number(), lead_indicator(horizons, ["close", "ts"])], BY_TIME
    )

    def get_exit_value(column: str) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("horizon") == horizon, lead_column(column, horizon))
                for horizon in horizons
            )
        )

    signals_df = flagged_bars(
        leads_df, candidates.filter(F.col("horizon").isin(*horizons))
    ).select(
        "horizon",
        "symbol",
        "ts",
        "close",
        get_exit_value("ts"),
        get_exit_value("close"),
        price_drop_pct(get_exit_value("close")),
        "bar_no",
    )
    trades_df = stage(
        _select_entry_signals(
            signals_df.toDF(*_TRADE_COLUMNS, "bar_no"), segment_size
        ).select(*_TRADE_COLUMNS)
    )
    exits_df = (
        trades_df.dropna(subset="exit_ts")
        .groupBy("horizon", "exit_ts")
        .agg(F.sum("return_pct").alias("gained"))
    )
    totals_df = add_series_columns(
        stage(exits_df), {"total_pct": RunningSum("gained")}, ordering=_EXIT_ORDERING
    )
    return trades_df.join(totals_df, ["horizon", "exit_ts"], "left").select(
        *_TRADE_COLUMNS, "total_pct"
    )


def _select_entry_signals(signals_df: DataFrame, segment_size: int) -> DataFrame:
    """Return the signals that open a trade."""
    segmented_df = signals_df.selectExpr(
        "*",
        f"bar_no div {segment_size} AS stretch",
        f"bar_no % {segment_size} AS offset",
    )
    sorted_df = segmented_df.repartition(*_SEGMENT_KEY).sortWithinPartitions(
        *_SEGMENT_KEY, "offset"
    )
    simulated_df = stage(
        sorted_df.mapInArrow(
            _simulate_segments,
            StructType.fromDDL(f"{segmented_df.schema.toDDL()}, opens array<int>"),
        )
    )

    # For each initial state, compute how many bars a segment's last trade carries over into the next segment.
    carryover = F.col("offset") + F.col("horizon") - segment_size
    end_states_df = simulated_df.filter(carryover > 0).select(
        *_SEGMENT_KEY, F.explode("opens").alias("busy"), carryover.alias("overrun")
    )
    start_states_df = end_states_df.groupBy("horizon", "symbol").applyInArrow(
        _propagate_open_positions, end_states_df.drop("overrun").schema.toNullable()
    )
    joined_df = LookupTable.build(start_states_df, *_SEGMENT_KEY).join(
        simulated_df, lambda df, lookup_df: df.join(lookup_df, _SEGMENT_KEY, "left")
    )
    return joined_df.filter(F.array_contains("opens", F.coalesce("busy", F.lit(0))))


def _simulate_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add an ``opens`` column listing the initial segment states for which each signal opens a trade.

    An initial state is the number of bars that a position from the previous segment stays open.
    """
    current_key, next_entry_offsets = None, []
    for batch in batches:
        entry_states = []
        for *segment_key, offset in zip(
            *(batch[name].to_pylist() for name in (*_SEGMENT_KEY, "offset")),
            strict=True,
        ):
            horizon = segment_key[0]
            if segment_key != current_key:
                current_key, next_entry_offsets = segment_key, list(range(horizon))
            entry_states.append(
                [
                    state
                    for state, min_offset in enumerate(next_entry_offsets)
                    if min_offset <= offset
                ]
            )
            next_entry_offsets = [
                offset + horizon if min_offset <= offset else min_offset
                for min_offset in next_entry_offsets
            ]
        yield batch.append_column("opens", pa.array(entry_states, pa.list_(pa.int32())))


def _propagate_open_positions(endings: pa.Table) -> pa.Table:
    """Return the segments of one series that start with an open position, with its remaining bars in ``busy``.

    A series has at most ``MAX_RANGES`` segments.
    """
    start_states = {}
    for end_state in endings.sort_by("stretch").to_pylist():
        if (
            end_state["busy"]
            == start_states.get(end_state["stretch"], {"busy": 0})["busy"]
        ):
            start_states[end_state["stretch"] + 1] = end_state | {
                "stretch": end_state["stretch"] + 1,
                "busy": end_state["overrun"],
            }
    return pa.Table.from_pylist(
        list(start_states.values()), endings.drop_columns("overrun").schema
    )
