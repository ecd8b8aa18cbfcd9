"""Evaluate steps within each range partition of a series using native Spark window functions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from downdraft.plans.ranges import OWNED
from downdraft.plans.steps import (
    RollingStddev,
    RollingMean,
    RunningMax,
    RunningSum,
    Shifted,
    Stage,
)

# 1-based row number within a range, including the overlap rows from the previous range.
ROW = "_row"
NAN = "double('NaN')"

# Upper bound on the scale factor of an exponentially decayed sum, just below double overflow.
MAX_SCALE = 1e290
# Larger stddev windows fall back to Spark's sliding frame, since the unrolled expression grows with window size.
MAX_UNROLLED_ROWS = 200


@dataclass(frozen=True)
class WindowClauses:
    """Builder for SQL OVER clauses that share partition and ordering columns."""

    partition: tuple[str, ...]
    order: tuple[str, ...]

    def clause(self, frame: str = "") -> str:
        partition_by, order_by = (
            ", ".join(f"`{name}`" for name in names)
            for names in (self.partition, self.order)
        )
        return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"

    def last(self, window_size: int) -> str:
        return self.clause(f"ROWS {window_size - 1} PRECEDING")

    def so_far(self) -> str:
        return self.clause("ROWS UNBOUNDED PRECEDING")

    def before(self) -> str:
        return self.clause("ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")

    def restarting_with(self, column: str) -> WindowClauses:
        """Move the ordering columns up to and including ``column`` into the partition key. Needs no extra sort."""
        end = self.order.index(column) + 1
        return WindowClauses((*self.partition, *self.order[:end]), self.order[end:])


def with_sql_columns(df: DataFrame, *layers: Mapping[str, str]) -> DataFrame:
    """Add the last layer's columns. Earlier layers define temporary columns that later layers can reference."""
    for layer in filter(None, layers):
        df = df.selectExpr("*", *(f"{sql} AS `{name}`" for name, sql in layer.items()))
    temp_columns = [name for layer in layers[:-1] for name in layer]
    return df.drop(*temp_columns) if temp_columns else df


def add_stage(df: DataFrame, stage: Stage, window: WindowClauses) -> DataFrame:
    """Add one column per step. Running aggregates exclude overlap rows from other ranges."""
    unrolled_steps = {
        name: step
        for name, step in stage.items()
        if isinstance(step, RollingStddev) and 1 < step.rows <= MAX_UNROLLED_ROWS
    }
    other_steps = {
        name: step for name, step in stage.items() if name not in unrolled_steps
    }
    # Apply the long stddev expressions first so that the subsequent windows isolate them in their own
    # codegen stage. Otherwise the generated code would be too large for the JVM to compile.
    return _add_windows(
        _add_rolling_stddevs(df, unrolled_steps, window), other_steps, window
    )


def _add_windows(df: DataFrame, steps: Stage, window: WindowClauses) -> DataFrame:
    block_sizes = _block_sizes(steps)
    blocks = {
        _block_column_name(size): f"{ROW} div {size}"
        for size in sorted(block_sizes.values(), reverse=True)
    }
    window = WindowClauses(window.partition, (*blocks, *window.order))

    scales, block_sums, results = {}, {}, {}
    for name, step in steps.items():
        owned_term = f"IF({OWNED}, {step.term}, NULL)"
        match step:
            case Shifted(term, offset):
                results[name] = (
                    f"{'lead' if offset > 0 else 'lag'}({term}, {abs(offset)}) {window.clause()}"
                )
            case RollingMean(term, n):
                results[name] = (
                    f"IF({ROW} >= {n}, nanvl(sum({_null_to_nan(term)}) {window.last(n)}, NULL) / {n}, NULL)"
                )
            case RollingStddev(term, n):
                results[name] = (
                    f"IF({ROW} >= {n}, nanvl(stddev_samp({_null_to_nan(term)}) {window.last(n)}, NULL), NULL)"
                )
            case RunningMax():
                results[name] = f"max({owned_term}) {window.so_far()}"
            case RunningSum(term, 0):
                results[name] = f"coalesce({term}, 0)"
            case RunningSum(_, 1):
                results[name] = f"sum(coalesce({owned_term}, 0)) {window.so_far()}"
            case RunningSum(_, decay):
                size, scale, block_sum = (
                    block_sizes[decay],
                    f"_scale{name}",
                    f"_block_sum{name}",
                )
                scales[scale] = f"pow({decay!r}D, {ROW} % {size} - {size - 1})"
                block_window = window.restarting_with(_block_column_name(size))
                block_sums[block_sum] = (
                    f"sum(coalesce({owned_term}, 0) / {scale}) {block_window.so_far()}"
                )
                prev_block_sum = f"last(IF({ROW} % {size} = {size - 1}, {block_sum}, NULL), true) {window.before()}"
                results[name] = (
                    f"({block_sum} + {decay**size!r}D * coalesce({prev_block_sum}, 0)) * {scale}"
                )
    return with_sql_columns(df, blocks | scales, block_sums, results)


def _add_rolling_stddevs(
    df: DataFrame, steps: Mapping[str, RollingStddev], window: WindowClauses
) -> DataFrame:
    """Compute rolling standard deviations from the differences between lagged values and the current value.

    Unlike ``stddev_samp`` over a sliding frame, this is numerically stable for large-magnitude values, and
    windows of different sizes share their lag columns.
    """
    term_columns = {step.term: f"_term{name}" for name, step in steps.items()}
    lags, results = {}, {}
    for name, step in steps.items():
        x, n = term_columns[step.term], step.rows
        step_lags = {
            f"{x}_back_{k}": f"lag({x}, {k}, {NAN}) {window.clause()}"
            for k in range(1, n)
        }
        lags |= step_lags
        sum_diffs = " + ".join(f"({lag_column} - {x})" for lag_column in step_lags)
        sum_squared_diffs = " + ".join(
            f"pow({lag_column} - {x}, 2)" for lag_column in step_lags
        )
        results[name] = (
            f"nanvl(sqrt(({sum_squared_diffs} - pow({sum_diffs}, 2) / {n}) / {n - 1}), NULL)"
        )
    return with_sql_columns(
        df, {x: _null_to_nan(term) for term, x in term_columns.items()}, lags, results
    )


def _null_to_nan(term: str) -> str:
    """Replace nulls with NaN so that missing values propagate through sums without counts or null checks."""
    return f"coalesce(double({term}), {NAN})"


def _block_sizes(stage: Stage) -> dict[float, int]:
    """Return the block size, in rows, used to compute y[t] = d * y[t-1] + x[t] for each decay d.

    With the scale factor s[t] = d ** t, y[t] is s[t] times the cumulative sum of x / s. The factor
    quickly leaves the range of a double, so it resets per block, reaching 1 on each block's last
    row, and the previous block's final sum is carried over. A block covers at least a quarter of the
    rows needed to reach ``MAX_SCALE``, so older blocks have weights below 1e-72 and are lost to
    rounding. Block sizes for different decays are nested so that they can share a single sort.
    """
    decays = [
        step.decay
        for step in stage.values()
        if isinstance(step, RunningSum) and 0 < step.decay < 1
    ]
    max_sizes = {decay: math.ceil(-math.log(MAX_SCALE, decay)) for decay in decays}
    base_size = min(max_sizes.values(), default=1)
    return {
        decay: base_size * 4 ** int(math.log(max_size / base_size, 4))
        for decay, max_size in max_sizes.items()
    }


def _block_column_name(size: int) -> str:
    return f"_block_of_{size}"
