from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from downdraft.conventions import BAR_KEY
from downdraft.operators import cleaning, datasets, profiling, resampling, splits
from downdraft.operators.datasets import DatasetOptions
from downdraft.operators.scaling import Scaler
from downdraft.plans.staging import create_small_df
from downdraft.sources.tables import SCHEMAS
from tests import brute_force
from tests.builders import make_bars_df, day, numbered, make_series
from tests.comparing import assert_same_rows, to_pandas


def test_classification_rows_are_labelled_then_split_and_scaled_on_all_rows(
    drop_datasets, panel
):
    dataset = drop_datasets[3]
    labelled = brute_force.outcome_table(panel, 3).dropna(subset="label")
    x = labelled[list(dataset.scaler.features)]
    split = np.where(np.arange(len(labelled)) < len(labelled) // 2, "train", "test")
    expected = (
        labelled[list(BAR_KEY)]
        .assign(split=split, target=labelled.label)
        .join((x - x.mean()) / x.std(ddof=0))
    )

    assert_same_rows(dataset.scaler.transform(dataset.rows), expected)
    assert (dataset.n_train, dataset.n_positive) == (
        len(labelled) // 2,
        labelled.label[split == "train"].sum(),
    )


def test_held_out_bars_include_unlabelled_rows_and_exclude_training_rows(
    drop_datasets, panel, features
):
    dataset = drop_datasets[5]
    scorable = brute_force.outcome_table(panel, 5)
    last_train_index = scorable.dropna(subset="label").index[dataset.n_train - 1]
    assert_same_rows(
        dataset.held_out_bars,
        scorable[scorable.index > last_train_index][features.columns],
    )


def test_time_split_does_not_leak_test_period_labels(features, panel):
    options = DatasetOptions(split_by="time", train_fraction=0.7, scale_on="train")
    dataset = datasets.classification_datasets(features, [5], options)[5]
    labelled = brute_force.outcome_table(panel, 5).dropna(subset="label")
    cutoff = labelled.ts.sort_values().iloc[int(len(labelled) * 0.7)]

    assert set(to_pandas(dataset.train).bar_id) == set(
        labelled[labelled.label_ts < cutoff].bar_id
    )
    assert set(to_pandas(dataset.test).bar_id) == set(
        labelled[labelled.ts >= cutoff].bar_id
    )
    assert dataset.scaler.means[0] == pytest.approx(
        labelled[labelled.label_ts < cutoff].open.mean()
    )


def test_extra_numeric_columns_become_features(features):
    extended_df = features.withColumns(
        {"dividends": F.lit(0.0), "sector": F.lit("energy"), "bar_no": F.lit(1)}
    )
    assert len(datasets.classification_features(extended_df)) == 21
    assert datasets.regression_features(extended_df)[-2:] == [
        "lag_close_change_5",
        "dividends",
    ]


def test_series_shorter_than_warmup_produces_empty_dataset(features):
    dataset = datasets.classification_datasets(features.where("symbol = 'BRIEF'"), [1])[
        1
    ]
    assert (
        dataset.n_train,
        dataset.imbalance_weight,
        dataset.scaler.transform(dataset.rows).count(),
    ) == (0, 1.0, 0)
    drift = profiling.feature_drift(dataset.rows, ["open", "obv"]).collect()
    assert sorted(drift) == [(name, 0, 0, *[None] * 6) for name in ("obv", "open")]
    assert profiling.correlations(dataset.rows, ["open", "obv"]).collect() == [
        ("obv", "open", 0, None)
    ]
    with pytest.raises(ValueError, match="no training rows"):
        dataset.require_train_rows()


def test_duplicate_candidates_fan_out_and_null_join_keys_do_not_match(spark):
    bars_df = make_bars_df(
        spark,
        numbered(
            make_series("A", [1, 2]), make_series("A", [3]), make_series("a", [4])
        ),
    )
    candidate_rows = [
        ("A", day(0), 1),
        ("A", day(0), 1),
        ("A ", day(1), 1),
        (None, day(1), 3),
        ("A", None, 3),
    ]
    candidates_df = create_small_df(spark, candidate_rows, SCHEMAS["drop_candidates"])
    assert sorted(
        row.bar_id for row in datasets.join_candidates(bars_df, candidates_df).collect()
    ) == [1, 1, 3, 3]
    assert sorted(
        row.bar_id for row in datasets.flagged_bars(bars_df, candidates_df).collect()
    ) == [1, 3]


def test_symbols_are_split_in_code_point_order(spark):
    symbols = ["Z", "a", "a ", "Å", "￮", "\U0001f4c8", "\U0001f4c9"]
    bars_df = make_bars_df(
        spark, numbered(*(make_series(symbol, [1]) for symbol in reversed(symbols)))
    )
    rows = sorted(
        splits.holdout_split(bars_df).select("row_no", "symbol", "split").collect()
    )
    assert rows == [
        (i + 1, symbol, "train" if i < 3 else "test")
        for i, symbol in enumerate(symbols)
    ]
    assert {
        row.symbol
        for row in bars_df.where(splits.position_split(bars_df).train).collect()
    } == set(symbols[:3])


def test_scaler_uses_unit_scale_for_constant_column(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr("0.1D AS constant", "id % 2 AS coin")
    scaler = Scaler.fit(df, ["constant", "coin"])
    assert (scaler.means[0], scaler.scales[0]) == (0.1, 1.0)
    assert scaler.rounded() == Scaler(("constant", "coin"), (0.1, 0.5), (1.0, 0.5))
    assert profiling.correlations(df, df.columns).collect() == [
        ("coin", "constant", 1000, None)
    ]


def test_scaler_fitted_on_empty_input_returns_nulls(spark):
    assert Scaler.fit(spark.range(0), ["id"]).transform(spark.range(1)).collect() == [
        (None,)
    ]


def test_equal_values_share_a_decile(spark):
    df = spark.range(20).selectExpr(
        "double(greatest(id, 11)) AS x", "int(id >= 18) AS label"
    )
    lifts = profiling.decile_lift(df, ["x"]).select("decile", "n", "lift").collect()
    assert sorted(lifts) == [(1, 12, 0), (7, 2, 0), (8, 2, 0), (9, 2, 0), (10, 2, 10)]


def test_deciles_are_exact_despite_approximate_quantile_sketch(spark):
    feature_exprs = {
        "smooth": "randn(1)",
        "sorted": "id / 7",
        "tied": "greatest(randn(2), -0.4D)",
        "tiny": "randn(3) / 1e5",
    }
    columns = (f"{sql} AS {name}" for name, sql in feature_exprs.items())
    df = spark.range(0, 250_003, 1, 3).selectExpr("int(id % 9 = 0) AS label", *columns)
    melted = to_pandas(df).melt("label", var_name="feature").round(6)
    melted["decile"] = (
        1
        + 10 * (melted.groupby("feature").value.rank("min") - 1).astype(int) // 250_003
    )
    expected = melted.groupby(["feature", "decile"], as_index=False).agg(
        n=("label", "size"),
        n_drops=("label", "sum"),
        min_value=("value", "min"),
        max_value=("value", "max"),
    )
    assert_same_rows(
        profiling.decile_lift(df, list(feature_exprs)).select(*expected.columns),
        expected,
    )


def test_series_coverage_handles_out_of_order_duplicate_and_incomplete_bars(spark):
    out_of_order = make_series("LATE", [1, 2, 3]).assign(ts=[day(9), day(0), day(2)])
    rows = numbered(
        out_of_order,
        make_series("TWICE", [1]),
        make_series("TWICE", [1]),
        make_series("NAN", [np.nan]),
        make_series(None, [1]),
    )
    coverage_df = cleaning.series_coverage(
        make_bars_df(spark, rows), warmup_rows=2
    ).drop("first_ts", "last_ts")
    assert sorted(coverage_df.collect()) == [
        ("LATE", 3, 3, 0, 2, 7 * 86400, 1),
        ("NAN", 1, 0, 0, 0, None, 0),
        ("TWICE", 2, 2, 1, 0, None, 0),
    ]


def test_find_invalid_bars_reports_each_failed_check(spark):
    rows = make_series("A", [100, 50, 51, 0, 52], [5, 5, 0, 5, 5]).assign(
        high=[101, 51, 40, 1, 53]
    )
    invalid_df = cleaning.find_invalid_bars(
        make_bars_df(spark, numbered(rows, rows.tail(1), make_series("B", [2])))
    )
    assert sorted(invalid_df.select("bar_id", "problem").collect()) == [
        (2, "price_jump"),
        (3, "high_below_low"),
        (3, "no_volume"),
        (4, "price_not_positive"),
        (6, "repeated_time"),
    ]


def test_resample_daily_uses_latest_version_of_each_complete_bar(spark):
    timestamps = [
        day(0) + pd.Timedelta(hours=hours) for hours in (15, 9, 12, 12, 20, 24)
    ]
    bars_df = make_bars_df(
        spark,
        numbered(make_series("A", [12, 10, 99, 20, np.nan, 30]).assign(ts=timestamps)),
    )
    assert sorted(
        resampling.resample_daily(bars_df).drop("symbol", "ts").collect()
    ) == [
        (2, 10, 21, 9, 12, 300),
        (6, 30, 31, 29, 30, 100),
    ]
