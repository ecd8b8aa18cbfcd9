"""Tests for classical models against reference solutions and held-out data, and for model persistence."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from downdraft.models import classifiers, validation
from downdraft.models.base import ModelOptions
from downdraft.operators.datasets import yearly_datasets
from tests import brute_force
from tests.comparing import to_pandas

SMALL_MODEL_OPTIONS = ModelOptions(
    epochs=20, trees=20, max_depth=6, kernel_features=128
)


def test_walk_forward_trains_only_on_labels_known_before_each_year(
    spark, features, panel, drop_datasets
):
    report = to_pandas(
        validation.walk_forward(spark, yearly_datasets(features, [3]))
    ).set_index("test_year")
    labelled = brute_force.outcome_table(panel, 3).dropna(subset="label")
    feature_cols = list(drop_datasets[3].scaler.features)
    assert sorted(report.index) == [2021, 2022, 2023]
    for year, row in report.iterrows():
        train, test = (
            labelled[labelled.label_ts.dt.year < year],
            labelled[labelled.ts.dt.year == year],
        )
        x_train, x_test = (
            (
                (split[feature_cols] - train[feature_cols].mean())
                / train[feature_cols].std(ddof=0)
            )
            for split in (train, test)
        )
        weights, _ = brute_force.fit_reference_logistic(
            x_train.to_numpy(), train.label.to_numpy()
        )
        probabilities = 1 / (1 + np.exp(-(x_test @ weights[:-1] + weights[-1])))
        assert (row.n_train, row.n_test, row.n_positive) == (
            len(train),
            len(test),
            test.label.sum(),
        )
        assert (row.tp, row.tp + row.fp) == (
            test.label[probabilities > 0.5].sum(),
            (probabilities > 0.5).sum(),
        )
        assert row.mean_probability == pytest.approx(probabilities.mean(), rel=1e-6)


def fit_reference_least_squares(df, feature_cols, target) -> np.ndarray:
    x = (
        (df[feature_cols] - df[feature_cols].mean()) / df[feature_cols].std(ddof=0)
    ).to_numpy()
    return np.append(
        np.linalg.lstsq(x, target - target.mean(), rcond=1e-9)[0], target.mean()
    )
