"""Run batch inference with the dense models in a ``saved_models`` table. No training happens here."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downdraft.conventions import BAR_KEY, DEFAULT_THRESHOLDS, NETWORK_THRESHOLDS
from downdraft.models.dense import DenseModel, predict_all, predict_selected
from downdraft.operators.datasets import flagged_bars, filter_scorable
from downdraft.operators.reshape import union_all
from downdraft.operators.scaling import Scaler
from downdraft.plans import staging
from downdraft.plans.staging import create_small_df
from downdraft.sources.tables import SCHEMAS

# Models are serialized to every task that applies them, so larger sets are split across several passes.
MODELS_PER_PASS = 64


class SavedModel(NamedTuple):
    model_id: int
    horizon: int
    model: DenseModel


def load_saved_models(
    models_df: DataFrame, stage: str, name: str | None = None
) -> list[SavedModel]:
    """Load the models for a stage, optionally filtered by name, ordered by ``model_id``."""
    filtered_df = models_df.filter(F.col("stage") == stage).filter(
        F.lit(name is None) | (F.col("model") == name)
    )
    batches = filtered_df.toArrow().sort_by("model_id").to_batches(MODELS_PER_PASS)
    models = []
    for record in (record for batch in batches for record in batch.to_pylist()):
        scaler = Scaler(
            tuple(record["features"]), tuple(record["means"]), tuple(record["scales"])
        )
        model = DenseModel.from_layer_records(
            stage, record["model"], scaler, record["layers"]
        )
        models.append(SavedModel(record["model_id"], record["horizon"], model))
    return models


def saved_models_table(spark: SparkSession, models: Sequence[SavedModel]) -> DataFrame:
    """Serialize models to a ``saved_models`` DataFrame. This is the inverse of ``load_saved_models``."""
    rows = [
        (
            model_id,
            m.stage,
            horizon,
            m.name,
            m.scaler.features,
            m.scaler.means,
            m.scaler.scales,
            m.layer_records(),
        )
        for model_id, horizon, m in models
    ]
    return create_small_df(spark, rows, SCHEMAS["saved_models"])


def apply_in_model_batches(
    apply_fn: Callable[[DataFrame, Sequence[SavedModel]], DataFrame],
    df: DataFrame,
    models: Sequence[SavedModel],
) -> DataFrame:
    """Run ``apply_fn`` per batch of ``MODELS_PER_PASS`` models and union the results. ``df`` is computed only once."""
    if len(models) <= MODELS_PER_PASS:
        return apply_fn(df, models)
    staged_df = staging.stage(df)
    return union_all(
        apply_fn(staged_df, models[i : i + MODELS_PER_PASS])
        for i in range(0, len(models), MODELS_PER_PASS)
    )


def score_bars(features: DataFrame, classifiers: Sequence[SavedModel]) -> DataFrame:
    """Return one row per scorable bar and classifier, with ``model_id``, ``horizon``, ``probability`` and ``prediction``.

    The prediction uses the model's flagging threshold.
    """
    return apply_in_model_batches(_score, filter_scorable(features), classifiers)


def _score(bars: DataFrame, classifiers: Sequence[SavedModel]) -> DataFrame:
    thresholds = [
        (
            NETWORK_THRESHOLDS if saved.model.name == "network" else DEFAULT_THRESHOLDS
        ).flagging
        for saved in classifiers
    ]
    probabilities = predict_all([saved.model for saved in classifiers])
    scored_df = bars.select(
        "*", F.posexplode(probabilities).alias("_position", "probability")
    )
    return scored_df.withColumns(
        {
            "model_id": _lookup_by_position(
                [saved.model_id for saved in classifiers], "bigint"
            ),
            "horizon": _lookup_by_position(
                [saved.horizon for saved in classifiers], "int"
            ),
            "prediction": (
                F.col("probability") > _lookup_by_position(thresholds, "double")
            ).cast("int"),
        }
    ).drop("_position")


def predict_drop_sizes(
    flagged: DataFrame, regressors: Sequence[SavedModel]
) -> DataFrame:
    """Score each row once per regressor with the same ``horizon``, adding ``model_id`` and ``predicted_drop_pct``."""
    return apply_in_model_batches(_apply_regressors, flagged, regressors)


def _apply_regressors(
    flagged: DataFrame, regressors: Sequence[SavedModel]
) -> DataFrame:
    lookup_rows = [
        (saved.horizon, saved.model_id, position)
        for position, saved in enumerate(regressors)
    ]
    lookup_df = create_small_df(
        flagged.sparkSession, lookup_rows, "horizon int, model_id bigint, _position int"
    )
    prediction = predict_selected(
        [saved.model for saved in regressors], F.col("_position")
    )
    return (
        flagged.join(F.broadcast(lookup_df), "horizon")
        .withColumn("predicted_drop_pct", prediction)
        .drop("_position")
    )


def predict_candidate_drop_sizes(
    features: DataFrame, candidates: DataFrame, regressors: Sequence[SavedModel]
) -> DataFrame:
    """Run ``predict_drop_sizes`` on the scorable bars flagged in ``candidates``, ignoring duplicate flags."""
    return predict_drop_sizes(
        flagged_bars(filter_scorable(features), candidates), regressors
    )


def forecast_drops(
    features: DataFrame,
    classifiers: Sequence[SavedModel],
    regressors: Sequence[SavedModel],
) -> DataFrame:
    """Flag bars with each classifier, then predict drop sizes with each regressor of the same horizon, in one plan."""
    flagged_df = (
        score_bars(features, classifiers)
        .filter("prediction = 1")
        .withColumnRenamed("model_id", "classifier_id")
    )
    forecasts_df = predict_drop_sizes(flagged_df, regressors).withColumnRenamed(
        "model_id", "regressor_id"
    )
    return forecasts_df.select(
        "classifier_id",
        "regressor_id",
        "horizon",
        *BAR_KEY,
        "close",
        "probability",
        "predicted_drop_pct",
    )


def _lookup_by_position(values: list, element_type: str) -> Column:
    return F.get(F.lit(values).cast(f"array<{element_type}>"), "_position")
