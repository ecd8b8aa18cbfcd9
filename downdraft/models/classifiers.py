"""Fit, tune and evaluate the four models that predict whether a price will drop."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downdraft.conventions import (
    CLASSIFICATION,
    DEFAULT_THRESHOLDS,
    NETWORK_THRESHOLDS,
    DecisionThresholds,
)
from downdraft.models.base import Model, ModelOptions
from downdraft.models.forest import fit_forest_classifier
from downdraft.models.logistic import fit_logistic
from downdraft.models.losses import CrossEntropy
from downdraft.models.optimisers import Adam
from downdraft.models.search import (
    Search,
    outputs_by_number,
    scores_by_epoch,
    with_history,
    with_settings,
)
from downdraft.models.svm import fit_svm
from downdraft.models.training import Recipe, Setting, TrainingRun, train_networks
from downdraft.operators.classification_reports import (
    CLASSIFICATION_METRICS,
    classification_metrics,
)
from downdraft.operators.comparison import mark_best, mark_best_classifier
from downdraft.operators.datasets import TARGET, Dataset
from downdraft.operators.reshape import explode_variants
from downdraft.plans.staging import materialize_report

DEFAULT_HYPERPARAMS = Setting(learning_rate=0.001, batch_size=64)

# The SVM outputs a signed decision value; the other classifiers output probabilities.
CLASSIFIER_THRESHOLDS = {
    "logistic": DEFAULT_THRESHOLDS,
    "svm": DecisionThresholds(0.0, 0.0),
    "forest": DEFAULT_THRESHOLDS,
    "network": NETWORK_THRESHOLDS,
}


def train_drop_networks(
    dataset: Dataset,
    param_grid: Sequence[Setting] = (DEFAULT_HYPERPARAMS,),
    options: ModelOptions = ModelOptions(),
) -> list[TrainingRun]:
    """Train one drop network per hyperparameter setting, with hidden layers of 128, 64 and 32 units."""
    weight = dataset.imbalance_weight
    loss = CrossEntropy(
        negative_weight=weight if options.weighting == "uniform" else 1.0,
        positive_weight=weight,
    )
    training_config = Recipe(
        CLASSIFICATION,
        (128, 64, 32),
        batch_norm=False,
        loss=loss,
        optimiser=Adam(),
        rate_decay=0.9,
        decay_epochs=5,
    )
    return train_networks(dataset, training_config, param_grid, options)


def build_untuned_trainers(
    dataset: Dataset, options: ModelOptions = ModelOptions()
) -> dict[str, Callable[[], Model]]:
    """Return training callables for the untuned classifiers, keyed by name and ready to run concurrently."""
    return {
        "logistic": partial(fit_logistic, dataset),
        "svm": partial(fit_svm, dataset, options),
        "forest": partial(fit_forest_classifier, dataset, options),
    }


def predict(
    model: Model,
    df: DataFrame,
    output_col: str,
    thresholds: Mapping[str, DecisionThresholds] = CLASSIFIER_THRESHOLDS,
) -> DataFrame:
    """Add the model's score as ``output_col`` and a binary ``prediction`` using the evaluation threshold."""
    return model.transform(df, output_col).withColumn(
        "prediction", _binarize(output_col, thresholds[model.name].evaluation)
    )


def flag_drops(
    model: Model,
    df: DataFrame,
    thresholds: Mapping[str, DecisionThresholds] = CLASSIFIER_THRESHOLDS,
) -> DataFrame:
    """Return the rows to publish: those whose score exceeds the model's flagging threshold."""
    return (
        model.transform(df, "_output")
        .filter(F.col("_output") > thresholds[model.name].flagging)
        .drop("_output")
    )


def compare_classifiers(
    models: Mapping[str, Model],
    dataset: Dataset,
    horizon: int,
    thresholds: Mapping[str, DecisionThresholds] = CLASSIFIER_THRESHOLDS,
) -> DataFrame:
    """Compute metrics per ``model`` in one pass over the test set, and mark the model with the highest precision."""
    df = dataset.test
    for name, model in models.items():
        df = model.transform(df, f"_{name}_output")
    predictions = {
        name: {
            "prediction": _binarize(
                f"_{name}_output", thresholds[model.name].evaluation
            )
        }
        for name, model in models.items()
    }
    report = _build_test_report(
        df.select(TARGET, explode_variants("model", predictions)), "model", dataset
    )
    return mark_best_classifier(
        materialize_report(report.select(F.lit(horizon).alias("horizon"), "*"))
    )


def tune_drop_network(
    dataset: Dataset,
    horizon: int,
    param_grid: Sequence[Setting],
    options: ModelOptions = ModelOptions(),
    validation: DataFrame | None = None,
    thresholds: Mapping[str, DecisionThresholds] = CLASSIFIER_THRESHOLDS,
) -> Search:
    """Search ``param_grid`` for the setting with the highest precision, choosing the first on a tie.

    Settings are evaluated on the test set unless a labelled ``validation`` set is provided.
    """
    runs = train_drop_networks(dataset, param_grid, options)
    eval_df = dataset.test if validation is None else validation
    scored = outputs_by_number(
        eval_df, [run.model for run in runs], "config_no", "probability"
    )
    predictions = scored.withColumn(
        "prediction", _binarize("probability", thresholds["network"].evaluation)
    )
    report = with_settings(
        _build_test_report(predictions, "config_no", dataset), param_grid
    )
    report = mark_best(
        materialize_report(report.select(F.lit(horizon).alias("horizon"), "*")),
        F.desc("precision"),
        "config_no",
    )
    return Search.won_by_best(report, runs)


def learning_curve(run: TrainingRun, dataset: Dataset) -> DataFrame:
    """Return each epoch's training loss, and its training and test accuracy at a 0.5 threshold."""
    return with_history(scores_by_epoch(run, dataset.test, CrossEntropy()), run).select(
        "epoch",
        "learning_rate",
        "batch_size",
        F.lit(dataset.n_train).cast("bigint").alias("n_train"),
        "n_test",
        "train_loss",
        F.col("train_score").alias("train_accuracy"),
        F.col("test_score").alias("test_accuracy"),
    )


def _binarize(score_col: str, threshold: float) -> Column:
    return (F.col(score_col) > threshold).cast("int")


def _build_test_report(
    predictions: DataFrame, group_col: str, dataset: Dataset
) -> DataFrame:
    return classification_metrics(
        predictions.withColumnRenamed(TARGET, "label"), [group_col]
    ).selectExpr(
        group_col,
        f"{dataset.n_train}L AS n_train",
        "tp + fp + fn + tn AS n_test",
        "tp + fn AS n_positive",
        "tp",
        "fp",
        *CLASSIFICATION_METRICS,
    )
