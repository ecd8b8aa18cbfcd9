"""Scoring and refitting with the models in a ``saved_models`` table."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from downdraft.conventions import BAR_KEY, CLASSIFICATION, REGRESSION
from downdraft.models import registry
from tests import brute_force
from tests.builders import make_models_df, make_saved_model
from tests.comparing import assert_same_rows, to_pandas

MODELS = [
    make_saved_model(1, CLASSIFICATION, 1, "logistic", ["rsi_14", "volume"], []),
    make_saved_model(
        2, CLASSIFICATION, 3, "network", ["volume", "macd", "obv"], [5, 4]
    ),
    make_saved_model(3, REGRESSION, 3, "linear", ["macd"], []),
    make_saved_model(
        4, REGRESSION, 3, "network", ["open", "rsi_14"], [6, 3], normalised=True
    ),
    make_saved_model(5, REGRESSION, 5, "network", ["obv"], [2]),
]


@pytest.fixture(scope="module")
def scorable(panel):
    return brute_force.outcome_table(panel, 1)


@pytest.fixture(scope="module")
def loaded(spark):
    models_df = make_models_df(spark, MODELS)
    return {
        stage: registry.load_saved_models(models_df, stage)
        for stage in (CLASSIFICATION, REGRESSION)
    }


def compute_expected_outputs(model: dict, features_pdf: pd.DataFrame) -> pd.DataFrame:
    raw_output = brute_force.forward_pass(model, features_pdf)
    output = (
        1 / (1 + np.exp(-raw_output))
        if model["stage"] == CLASSIFICATION
        else raw_output
    )
    metadata = {"model_id": model["model_id"], "horizon": model["horizon"]}
    return pd.DataFrame({**metadata, "bar_id": features_pdf.bar_id, "output": output})


def test_each_classifier_scores_each_scorable_bar_with_its_own_features(
    features, scorable, loaded
):
    expected = pd.concat(
        compute_expected_outputs(model, scorable) for model in MODELS[:2]
    )
    expected["prediction"] = (
        expected.output > expected.model_id.map({1: 0.5, 2: 0.6})
    ).astype(int)
    scored_df = registry.score_bars(features, loaded[CLASSIFICATION])
    actual = scored_df.selectExpr(
        "model_id", "horizon", "bar_id", "probability AS output", "prediction"
    )
    assert_same_rows(actual, expected)


def test_regressors_score_deduplicated_candidates_with_matching_horizon(
    features, raw_bars, scorable, loaded
):
    candidates_df = raw_bars.where("volume > 3000").selectExpr(
        "symbol", "ts", "explode(array(1, 3, 3)) AS horizon"
    )
    flagged_pdf = scorable.merge(
        to_pandas(candidates_df)[["symbol", "ts"]].drop_duplicates()
    )
    scored_df = registry.predict_candidate_drop_sizes(
        features, candidates_df, loaded[REGRESSION]
    )
    expected = pd.concat(
        compute_expected_outputs(model, flagged_pdf) for model in MODELS[2:4]
    )
    assert_same_rows(
        scored_df.selectExpr(
            "model_id", "horizon", "bar_id", "predicted_drop_pct AS output"
        ),
        expected,
    )


def test_forecast_pairs_classifiers_and_regressors_by_horizon(
    features, scorable, loaded
):
    flagged_pdf = scorable.assign(
        probability=compute_expected_outputs(MODELS[1], scorable).output
    ).query("probability > 0.6")
    assert 0 < len(flagged_pdf) < len(scorable)
    expected = pd.concat(
        flagged_pdf.assign(
            classifier_id=2,
            regressor_id=model["model_id"],
            horizon=3,
            drop=compute_expected_outputs(model, flagged_pdf).output,
        )
        for model in MODELS[2:4]
    )[
        [
            "classifier_id",
            "regressor_id",
            "horizon",
            *BAR_KEY,
            "close",
            "probability",
            "drop",
        ]
    ]
    forecast_df = registry.forecast_drops(features, *loaded.values())
    assert_same_rows(
        forecast_df.withColumnRenamed("predicted_drop_pct", "drop"), expected
    )


def test_hundreds_of_models_are_applied_in_several_passes(spark, features, scorable):
    models = [
        make_saved_model(
            model_id, CLASSIFICATION, 1, "logistic", ["rsi_14", "volume"], []
        )
        for model_id in range(300)
    ]
    classifiers = registry.load_saved_models(
        make_models_df(spark, models), CLASSIFICATION
    )
    scored_df = registry.score_bars(features.where("bar_id < 400"), classifiers)
    expected = pd.concat(
        compute_expected_outputs(model, scorable[scorable.bar_id < 400])
        for model in models
    )
    assert_same_rows(
        scored_df.selectExpr("model_id", "horizon", "bar_id", "probability AS output"),
        expected,
    )


def test_forecast_is_empty_without_models(features):
    assert registry.forecast_drops(features, [], []).count() == 0


def test_saved_models_round_trip(spark, loaded):
    assert (
        registry.saved_models_table(spark, sum(loaded.values(), []))
        .toArrow()
        .to_pylist()
        == MODELS
    )
