"""Derive classification labels and regression targets from future bars.

Horizons are measured in bars within each symbol. If the future bar is not available yet, the
label is null; such a bar can be scored, but is excluded from training and evaluation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downdraft.conventions import DROP_PCT, HORIZONS, require_columns, require_positive
from downdraft.functions.drops import price_drop_pct, has_dropped
from downdraft.operators.indicators import Indicator
from downdraft.operators.reshape import explode_variants
from downdraft.plans.ranges import Ordering
from downdraft.plans.series import BY_SYMBOL, add_series_columns
from downdraft.plans.steps import Shifted

LEAD_PREFIX = "later_"


def lead_column(column: str, horizon: int) -> Column:
    """Return the column that ``lead_indicator`` adds for a value ``horizon`` bars ahead."""
    return F.col(_lead_column_name(column, horizon))


def lead_indicator(
    horizons: Sequence[int] = HORIZONS, columns: Sequence[str] = ("close",)
) -> Indicator:
    """Define lead columns as an indicator, so ``add_indicators`` computes them without an extra shuffle."""
    lead_steps = _build_lead_steps(horizons, columns)
    return Indicator(
        {name: f"_{name}" for name in lead_steps},
        {f"_{name}": step for name, step in lead_steps.items()},
    )


def with_lead_columns(
    bars: DataFrame,
    horizons: Sequence[int],
    columns: Sequence[str] = ("close",),
    ordering: Ordering = BY_SYMBOL,
) -> DataFrame:
    """Add any ``lead_indicator`` columns that are not already present."""
    require_columns(bars, columns)
    missing_leads = {
        name: step
        for name, step in _build_lead_steps(horizons, columns).items()
        if name not in bars.columns
    }
    return (
        add_series_columns(bars, missing_leads, ordering=ordering)
        if missing_leads
        else bars
    )


def explode_horizons(
    bars: DataFrame,
    horizons: Sequence[int],
    build_columns: Callable[[int], Mapping[str, Column]],
) -> DataFrame:
    """Explode to one row per bar and horizon, replacing the lead columns with ``build_columns(horizon)``."""
    base_columns = [name for name in bars.columns if not name.startswith(LEAD_PREFIX)]
    return bars.select(
        *base_columns,
        explode_variants(
            "horizon", {horizon: build_columns(horizon) for horizon in horizons}
        ),
    )


def drop_label(horizon: int, drop_pct: float = DROP_PCT) -> Column:
    """Return 1 if the close exactly ``horizon`` bars later is more than ``drop_pct`` percent lower, else 0."""
    return has_dropped(lead_column("close", horizon), drop_pct).cast("int")


def drop_labels(
    bars: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    drop_pct: float = DROP_PCT,
    ordering: Ordering = BY_SYMBOL,
) -> DataFrame:
    """Compute the classification ``label`` per bar and horizon, ignoring intermediate closes."""
    leads_df = with_lead_columns(bars, horizons, ordering=ordering)
    return explode_horizons(
        leads_df, horizons, lambda horizon: {"label": drop_label(horizon, drop_pct)}
    )


def future_drops(
    bars: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    drop_pct: float = DROP_PCT,
    ordering: Ordering = BY_SYMBOL,
) -> DataFrame:
    """Compute the regression target ``future_drop_pct`` per bar and horizon, and flag values >= ``drop_pct``."""

    def build_target_columns(horizon: int) -> dict[str, Column]:
        future_drop = price_drop_pct(lead_column("close", horizon))
        return {
            "future_drop_pct": future_drop,
            "is_drop": (future_drop >= drop_pct).cast("int"),
        }

    return explode_horizons(
        with_lead_columns(bars, horizons, ordering=ordering),
        horizons,
        build_target_columns,
    )


def drops_within_horizon(
    bars: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    drop_pct: float = DROP_PCT,
    ordering: Ordering = BY_SYMBOL,
) -> DataFrame:
    """Compute the maximum drop within each horizon, whether it reaches ``drop_pct``, and the first offset that does."""
    require_positive(horizons=horizons)
    drops = {
        offset: price_drop_pct(lead_column("close", offset))
        for offset in range(1, max(horizons) + 1)
    }

    def build_outcome_columns(horizon: int) -> dict[str, Column]:
        offsets = range(1, horizon + 1)
        has_outcome = drops[horizon].isNotNull()
        max_drop = F.when(
            has_outcome, F.array_max(F.array(*(drops[offset] for offset in offsets)))
        )
        first_hit = F.when(
            has_outcome,
            F.coalesce(
                *(F.when(drops[offset] >= drop_pct, offset) for offset in offsets)
            ),
        )
        return {
            "worst_drop_pct": max_drop,
            "label": (max_drop >= drop_pct).cast("int"),
            "first_hit": first_hit,
        }

    return explode_horizons(
        with_lead_columns(bars, list(drops), ordering=ordering),
        horizons,
        build_outcome_columns,
    )


def _build_lead_steps(
    horizons: Sequence[int], columns: Sequence[str]
) -> dict[str, Shifted]:
    require_positive(horizons=horizons)
    return {
        _lead_column_name(column, horizon): Shifted(column, horizon)
        for column in columns
        for horizon in horizons
    }


def _lead_column_name(column: str, horizon: int) -> str:
    return f"{LEAD_PREFIX}{column}_{horizon}"
