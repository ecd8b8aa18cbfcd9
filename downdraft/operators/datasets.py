"""Build labelled, split and scaled training and test datasets from a feature table."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from downdraft.conventions import (
    BAR_KEY,
    DROP_PCT,
    HORIZONS,
    require_choice,
    require_columns,
)
from downdraft.functions.calendar import utc_year, utc_year_start
from downdraft.functions.drops import price_drop_pct
from downdraft.functions.missing import all_present
from downdraft.functions.numbers import imbalance_weight
from downdraft.operators.labels import (
    LEAD_PREFIX,
    drop_label,
    lead_column,
    with_lead_columns,
)
from downdraft.operators.reshape import explode_variants
from downdraft.operators.scaling import Scaler, ColumnStats, column_statistics
from downdraft.operators.splits import (
    TRAIN_FRACTION,
    Split,
    compute_cutoff_times,
    position_splits,
)
from downdraft.plans.joins import bloom_filter_join
from downdraft.plans.staging import stage

TARGET = "target"

# Identifier and label source columns, which are excluded from the features.
NON_FEATURE_COLUMNS = (*BAR_KEY, "bar_no", "close")
# Indicators that the classifiers use but the regressors do not.
CLASSIFIER_ONLY_FEATURES = (
    "drawdown_pct",
    "volume_spike_10",
    "price_to_sma_50",
    "volatility_ratio",
)


def classification_features(df: DataFrame) -> list[str]:
    """Return all numeric columns in schema order, including custom ones, except identifiers, close and leads."""
    numeric_columns = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [
        name
        for name in numeric_columns
        if name not in NON_FEATURE_COLUMNS and not name.startswith(LEAD_PREFIX)
    ]


def regression_features(df: DataFrame) -> list[str]:
    return [
        name
        for name in classification_features(df)
        if name not in CLASSIFIER_ONLY_FEATURES
    ]


def select_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the bar key and the given features, casting the features to double."""
    return df.selectExpr(
        *BAR_KEY, *(f"double(`{name}`) AS `{name}`" for name in features)
    )


def filter_scorable(features: DataFrame) -> DataFrame:
    """Keep bars with no missing features, whether or not they are labelled."""
    # Filter with explode, because predicate pushdown would inline every indicator's formula into a plain
    # filter. The generated code then gets too large for the JVM to compile and runs at half the speed.
    singleton_if_complete = F.when(
        all_present(features, classification_features(features)), F.lit([1])
    )
    return features.withColumn("_once", F.explode(singleton_if_complete)).drop("_once")


def join_candidates(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join bars to candidates on symbol and timestamp, returning one row per match with its ``horizon``.

    The number of candidates scales with the number of bars, so no single task loads all of them.
    """
    joined_df = bloom_filter_join(
        rows, candidates.select("symbol", "ts", "horizon"), ["symbol", "ts"]
    )
    return joined_df.select("horizon", *rows.columns)


def flagged_bars(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Deduplicate the candidates, then apply ``join_candidates``."""
    return join_candidates(
        rows, stage(candidates.select("symbol", "ts", "horizon").distinct())
    )


@dataclass(frozen=True)
class DatasetOptions:
    """Options for labelling, splitting and scaling bars.

    ``split_by`` is "position", which separates companies, or "time", which separates periods and
    purges training labels that look past the cutoff. ``scale_on`` is "all" or "train"; it defaults to
    "all" for classification and "train" for regression. With ``drops_only``, regressors train only
    on price drops of at least ``drop_pct``.
    """

    drop_pct: float = DROP_PCT
    split_by: str = "position"
    train_fraction: float = TRAIN_FRACTION
    scale_on: str | None = None
    drops_only: bool = False

    def __post_init__(self) -> None:
        require_choice("split_by", self.split_by, ("position", "time"))
        require_choice("scale_on", self.scale_on or "all", ("all", "train"))


@dataclass(frozen=True)
class Dataset:
    """A target, split and scaler over a staged table of scorable bars. Datasets built together share the table."""

    table: DataFrame
    target: Column
    split: Split
    scaler: Scaler
    train_target: ColumnStats

    @cached_property
    def rows(self) -> DataFrame:
        """The training and test rows: bar key, ``split``, ``target`` and the unscaled features."""
        included_df = self.table.filter(
            self.target.isNotNull() & (self.split.train | self.split.test)
        )
        return included_df.select(
            *BAR_KEY,
            self.split.name.alias("split"),
            self.target.alias(TARGET),
            *self.scaler.features,
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'")

    @property
    def held_out_bars(self) -> DataFrame:
        """The feature rows in the test split, including unlabelled rows."""
        base_columns = [
            name for name in self.table.columns if not name.startswith(LEAD_PREFIX)
        ]
        return self.table.filter(self.split.test).select(*base_columns)

    @property
    def n_train(self) -> int:
        return self.train_target.n

    @property
    def n_positive(self) -> int:
        """The number of training rows labelled 1, assuming a binary target."""
        return round(self.n_train * (self.train_target.mean or 0))

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.n_positive < self.n_train

    @property
    def imbalance_weight(self) -> float:
        """The ratio of negative to positive training rows, or 1 if there are no positives."""
        return (
            (self.n_train - self.n_positive) / self.n_positive
            if self.n_positive
            else 1.0
        )

    def require_train_rows(self) -> None:
        if not self.n_train:
            raise ValueError(
                "there are no training rows: too few bars have all features and a known outcome"
            )


def classification_datasets(
    features: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    options: DatasetOptions = DatasetOptions(),
) -> dict[int, Dataset]:
    """Build one dataset per horizon with the drop label as target. Labels are computed before filtering bars."""
    scorable_df = stage(
        _scorable_with_future_bars(features, horizons, options.split_by), compact=True
    )
    targets = {horizon: drop_label(horizon, options.drop_pct) for horizon in horizons}
    splits = _compute_splits(scorable_df, targets, options)
    return _build_datasets(
        scorable_df,
        classification_features(scorable_df),
        targets,
        splits,
        options.scale_on or "all",
    )


def class_balance(
    features: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    options: DatasetOptions = DatasetOptions(),
) -> DataFrame:
    """Return the training class counts and imbalance weight per horizon for ``classification_datasets``."""
    bars = _scorable_with_future_bars(features, horizons, options.split_by)
    staged_df = stage(bars.drop(*classification_features(bars)))
    labels = {horizon: drop_label(horizon, options.drop_pct) for horizon in horizons}
    counts = {
        horizon: {
            "n_negative": F.count_if(split.train & (labels[horizon] == 0)),
            "n_positive": F.count_if(split.train & (labels[horizon] == 1)),
        }
        for horizon, split in _compute_splits(staged_df, labels, options).items()
    }
    return staged_df.select(explode_variants("horizon", counts)).withColumn(
        "weight", imbalance_weight("n_negative", "n_positive")
    )


def regression_datasets(
    features: DataFrame,
    horizons: Sequence[int] = (1,),
    options: DatasetOptions = DatasetOptions(),
) -> dict[int, Dataset]:
    """Build one dataset per horizon with the percent drop in the close over that horizon as target."""
    scorable_df = stage(
        _scorable_with_future_bars(features, horizons, options.split_by), compact=True
    )
    targets = {
        horizon: price_drop_pct(lead_column("close", horizon)) for horizon in horizons
    }
    splits = _compute_splits(scorable_df, targets, options)
    if options.drops_only:
        splits = {
            h: Split(split.train & (targets[h] >= options.drop_pct), split.test)
            for h, split in splits.items()
        }
    return _build_datasets(
        scorable_df,
        regression_features(scorable_df),
        targets,
        splits,
        options.scale_on or "train",
    )


def yearly_datasets(
    features: DataFrame, horizons: Sequence[int] = HORIZONS, drop_pct: float = DROP_PCT
) -> dict[tuple[int, int], Dataset]:
    """Build walk-forward datasets per horizon and UTC year: test on that year, train on labels known before it."""
    scorable_df = stage(
        _scorable_with_future_bars(features, horizons, split_by="time"), compact=True
    )
    label_counts_df = scorable_df.groupBy(utc_year("ts")).agg(
        *(F.count(lead_column("ts", horizon)) for horizon in horizons)
    )
    targets, splits = {}, {}
    for year, *counts in sorted(label_counts_df.collect())[1:]:
        year_start = utc_year_start(year)
        in_year = (F.col("ts") >= year_start) & (F.col("ts") < utc_year_start(year + 1))
        for horizon, count in zip(horizons, counts, strict=True):
            if count:
                targets[horizon, year] = drop_label(horizon, drop_pct)
                splits[horizon, year] = Split(
                    lead_column("ts", horizon) < year_start, in_year
                )
    return (
        _build_datasets(
            scorable_df, classification_features(scorable_df), targets, splits, "train"
        )
        if targets
        else {}
    )


def _scorable_with_future_bars(
    features: DataFrame, horizons: Sequence[int], split_by: str
) -> DataFrame:
    require_columns(features, [*BAR_KEY, "close"])
    return filter_scorable(
        with_lead_columns(
            features, horizons, ["close", "ts"] if split_by == "time" else ["close"]
        )
    )


def _compute_splits(
    df: DataFrame, targets: Mapping[int, Column], options: DatasetOptions
) -> dict[int, Split]:
    has_label = {horizon: target.isNotNull() for horizon, target in targets.items()}
    if options.split_by == "position":
        return position_splits(df, has_label, options.train_fraction)
    cutoffs = compute_cutoff_times(df, has_label, options.train_fraction)
    return {
        horizon: Split.at_time(cutoff, lead_column("ts", horizon))
        for horizon, cutoff in cutoffs.items()
    }


def _build_datasets(
    df: DataFrame,
    features: Sequence[str],
    targets: Mapping[Hashable, Column],
    splits: Mapping[Hashable, Split],
    scale_on: str,
) -> dict[Hashable, Dataset]:
    """Build the datasets, computing all scaler and training target statistics in one aggregation.

    Rows are grouped by dataset membership, so a row shared by several datasets is aggregated once.
    """
    membership_flags, train_targets = [], {}
    for index, (key, target) in enumerate(targets.items()):
        split = splits[key]
        is_included = target.isNotNull() & (
            split.train | split.test if scale_on == "all" else split.train
        )
        membership_flags.append(F.when(is_included, "1").otherwise("0"))
        train_targets[f"_target_{index}"] = F.when(split.train, target)
    included_df = df.withColumns(
        {"_used_by": F.concat(*membership_flags), **train_targets}
    ).filter(F.col("_used_by").contains("1"))
    statistics = column_statistics(
        included_df, [*features, *train_targets], by=["_used_by"]
    ).collect()

    datasets = {}
    for index, (key, target) in enumerate(targets.items()):
        dataset_stats = [row for row in statistics if row["_used_by"][index] == "1"]
        scaler = Scaler.from_statistics(dataset_stats, features)
        train_target = ColumnStats.pooled(dataset_stats, f"_target_{index}")
        datasets[key] = Dataset(df, target, splits[key], scaler, train_target)
    return datasets
