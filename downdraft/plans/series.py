"""Skew-resistant window calculations over series of any length.

A plain ``Window.partitionBy("symbol")`` sends all of a symbol's rows to one task. This module splits
oversized series into ranges (see ``ranges``). Ranges overlap enough to compute lags, leads and
rolling windows, and running totals are adjusted by the totals carried over from preceding ranges.
The table is shuffled once and processed entirely in the JVM. If no series needs splitting, the
query plan is the same as for plain windows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downdraft.conventions import require_columns
from downdraft.plans.ranges import (
    OWNED,
    RANGE_ID,
    GroupSizes,
    KeyRanges,
    Ordering,
    repartition_by_size,
    get_target_range_rows,
)
from downdraft.plans.staging import create_small_df
from downdraft.plans.steps import Running, RunningMax, Stage, get_window_extent
from downdraft.plans.windows import ROW, WindowClauses, add_stage, with_sql_columns

BY_SYMBOL = Ordering("symbol", ("ts", "bar_id"))

# Running row count within a range, excluding rows replicated from adjacent ranges.
POSITION = "_position"


def add_series_columns(
    df: DataFrame,
    *stages: Stage,
    ordering: Ordering = BY_SYMBOL,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Add one column per step (see ``steps``), applying the stages in order.

    A term may reference columns from earlier stages, but only running totals may depend on another
    running total. Sort keys must be unique and non-null. Planning scans the keys eagerly, so stage
    expensive inputs first. Pass ``sizes``, if known, to skip the count.
    """
    require_columns(df, ordering.columns)
    sizes = sizes or GroupSizes.measure(df, ordering.groups)
    ranges = KeyRanges.plan(
        df,
        ordering,
        sizes,
        get_target_range_rows(df.sparkSession, sizes.total),
        *get_window_extent(stages),
    )
    window = WindowClauses((*ordering.groups, RANGE_ID), ordering.order)
    row_numbers = {
        ROW: f"row_number() {window.clause()}",
        POSITION: f"count_if({OWNED}) {window.so_far()}",
    }

    # With no boundaries the range ID is constant, so Spark drops it from the window partitioning.
    keys = window.partition if ranges.cuts else ordering.groups
    result = with_sql_columns(
        repartition_by_size(ranges.assign_with_overlap(df), sizes.total, keys),
        row_numbers,
    )
    for stage in stages:
        result = add_stage(result, stage, window)
        running_steps = {
            name: step for name, step in stage.items() if isinstance(step, Running)
        }
        if running_steps and ranges.cuts:
            result = _propagate_running_totals(result, running_steps, ranges)
    return result.filter(OWNED).drop(RANGE_ID, OWNED, *row_numbers)


def _propagate_running_totals(
    df: DataFrame, running_steps: Mapping[str, Running], ranges: KeyRanges
) -> DataFrame:
    """Convert per-range running totals into running totals over the whole series.

    A column-pruned pass over the split series produces one summary row per range. There are at most
    about ``MAX_RANGES`` boundaries, so the summaries can be accumulated on the driver and broadcast back.
    """
    keys = [*ranges.ordering.groups, RANGE_ID]
    summary_sql, adjusted_sql = {}, {}
    for name, step in running_steps.items():
        carry = f"_carry{name}"
        if isinstance(step, RunningMax):
            summary_sql[carry], adjusted_sql[name] = (
                f"max({step.term})",
                f"greatest({name}, {carry})",
            )
        elif step.decay == 1:
            summary_sql[carry], adjusted_sql[name] = (
                f"coalesce(sum({step.term}), 0)",
                f"{name} + coalesce({carry}, 0)",
            )
        else:
            summary_sql[carry] = f"max_by({name}, {POSITION})"
            adjusted_sql[name] = (
                f"{name} + coalesce({carry} * pow({step.decay!r}D, {POSITION}), 0)"
            )
    summaries = (
        df.filter(F.col(OWNED) & ranges.in_cut_group())
        .groupBy(*keys)
        .agg(
            *(F.expr(sql).alias(carry) for carry, sql in summary_sql.items()),
            F.count("*").alias("_rows"),
        )
    )

    carry_rows, totals_by_group = [], {}
    for summary in sorted(summaries.collect(), key=lambda row: row[RANGE_ID]):
        group = summary[: len(keys) - 1]
        previous_totals = totals_by_group.get(group, [None] * len(running_steps))
        carry_rows.append((*group, summary[RANGE_ID], *previous_totals))
        totals_by_group[group] = [
            step.extend(value, summary[carry], summary["_rows"])
            for step, carry, value in zip(
                running_steps.values(), summary_sql, previous_totals, strict=True
            )
        ]
    carry_df = create_small_df(
        df.sparkSession, carry_rows, summaries.drop("_rows").schema
    )
    columns = (
        f"{adjusted_sql.get(name, f'`{name}`')} AS `{name}`" for name in df.columns
    )
    return df.join(F.broadcast(carry_df), keys, "left").selectExpr(*columns)
