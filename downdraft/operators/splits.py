"""Split bars into train and test sets by position or time, without shuffling.

Each split is defined by one boundary key and applied as a row-level predicate. This avoids a global
sort of the wide feature table, and the same boundary also applies to unlabelled rows.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downdraft.conventions import HORIZONS
from downdraft.operators.labels import lead_column, explode_horizons, with_lead_columns
from downdraft.plans.order_statistics import find_keys_at_rank
from downdraft.plans.ranges import GroupSizes, Ordering, SortKey
from downdraft.plans.series import BY_SYMBOL, add_series_columns
from downdraft.plans.staging import stage
from downdraft.plans.steps import RunningSum

TRAIN_FRACTION = 0.5


@dataclass(frozen=True)
class Split:
    """Predicates that select the train and test rows. Rows matching neither are purged."""

    train: Column
    test: Column

    @classmethod
    def at_time(cls, cutoff_ts: Column, label_ts: Column) -> Split:
        """Test on rows at or after ``cutoff_ts``, and train only on labels known before it."""
        return cls(train=label_ts < cutoff_ts, test=F.col("ts") >= cutoff_ts)

    @property
    def name(self) -> Column:
        return F.when(self.test, "test").when(self.train, "train").otherwise("purged")


def position_splits(
    bars: DataFrame,
    subsets: Mapping[Hashable, Column],
    train_fraction: float = TRAIN_FRACTION,
) -> dict[Hashable, Split]:
    """Split each subset in symbol and time order, training on the first rows and testing on the rest.

    This splits by company rather than by period: at most one symbol appears in both sets.
    """
    _validate_train_fraction(train_fraction)
    last_train_keys = find_keys_at_rank(
        bars, BY_SYMBOL.columns, subsets, lambda n: math.floor(n * train_fraction)
    )
    key = SortKey(bars, BY_SYMBOL.columns)
    train_filters = {
        name: key.at_most(last) if last else F.lit(False)
        for name, last in last_train_keys.items()
    }
    return {
        name: Split(is_train, ~is_train) for name, is_train in train_filters.items()
    }


def position_split(bars: DataFrame, train_fraction: float = TRAIN_FRACTION) -> Split:
    """Apply ``position_splits`` to the whole table."""
    return position_splits(bars, {"all": F.lit(True)}, train_fraction)["all"]


def compute_cutoff_times(
    bars: DataFrame,
    subsets: Mapping[Hashable, Column],
    train_fraction: float = TRAIN_FRACTION,
) -> dict[Hashable, Column]:
    """Return the timestamp of the first row after each subset's training fraction, as a literal."""
    _validate_train_fraction(train_fraction)
    first_test_keys = find_keys_at_rank(
        bars, ["ts"], subsets, lambda n: math.floor(n * train_fraction) + 1
    )
    micros = {
        name: F.lit(key[0] if key else None).cast("bigint")
        for name, key in first_test_keys.items()
    }
    return {name: F.timestamp_micros(literal) for name, literal in micros.items()}


def holdout_split(bars: DataFrame, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``row_no`` in symbol and time order, and assign each bar a ``split`` based on it."""
    _validate_train_fraction(train_fraction)
    total = bars.count()
    numbered = add_series_columns(
        bars,
        {"row_no": RunningSum("1")},
        ordering=Ordering(None, BY_SYMBOL.columns),
        sizes=GroupSizes(total, total),
    )
    is_train = F.col("row_no") <= math.floor(total * train_fraction)
    return numbered.withColumn("split", Split(is_train, ~is_train).name)


def time_split(
    bars: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Return one row per horizon and labelled bar, with ``label_ts``, the horizon's ``cut_ts`` and ``split``."""
    leads = stage(with_lead_columns(bars, horizons, ["ts"]))
    cutoffs = compute_cutoff_times(
        leads,
        {horizon: lead_column("ts", horizon).isNotNull() for horizon in horizons},
        train_fraction,
    )
    exploded = explode_horizons(
        leads,
        horizons,
        lambda horizon: {
            "label_ts": lead_column("ts", horizon),
            "cut_ts": cutoffs[horizon],
        },
    )
    split = Split.at_time(F.col("cut_ts"), F.col("label_ts"))
    return exploded.filter("label_ts IS NOT NULL").withColumn("split", split.name)


def _validate_train_fraction(train_fraction: float) -> None:
    if not 0 < train_fraction < 1:
        raise ValueError(
            f"train_fraction must lie between 0 and 1, got {train_fraction}"
        )
