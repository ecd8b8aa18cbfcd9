"""Coefficient reports and walk-forward validation for the logistic drop classifier."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from downdraft.conventions import DEFAULT_THRESHOLDS
from downdraft.models.dense import predict_selected
from downdraft.models.logistic import fit_logistic_models
from downdraft.operators.classification_reports import classification_metrics
from downdraft.operators.datasets import Dataset
from downdraft.plans.staging import create_small_df

COEFFICIENTS_SCHEMA = (
    "horizon int, term string, coefficient double, n_train bigint, objective double"
)
YEARLY_RESULTS_SCHEMA = """horizon int, test_year int, n_train bigint, n_test bigint, n_positive bigint,
    mean_probability double, tp bigint, fp bigint, precision double, recall double"""


def logistic_coefficients(
    spark: SparkSession, datasets: Mapping[int, Dataset]
) -> DataFrame:
    """Return the scaled-feature coefficients and intercept for each horizon whose training set has both classes."""
    fits = fit_logistic_models(
        {
            horizon: dataset
            for horizon, dataset in datasets.items()
            if dataset.has_both_labels
        }
    )
    rows = [
        (horizon, term, coefficient, datasets[horizon].n_train, objective)
        for horizon, (model, objective) in fits.items()
        for term, coefficient in zip(
            [*model.scaler.features, "intercept"], model.network.values, strict=True
        )
    ]
    return create_small_df(spark, rows, COEFFICIENTS_SCHEMA)


def walk_forward(
    spark: SparkSession, datasets: Mapping[tuple[int, int], Dataset]
) -> DataFrame:
    """Return test metrics per horizon and year for the folds from ``yearly_datasets``.

    Folds whose training set lacks either class are skipped.
    """
    trainable = {
        fold: dataset for fold, dataset in datasets.items() if dataset.has_both_labels
    }
    if not trainable:
        return create_small_df(spark, [], YEARLY_RESULTS_SCHEMA)
    models = [fit.model for fit in fit_logistic_models(trainable).values()]
    folds_df = create_small_df(
        spark,
        [
            (position, *fold, dataset.n_train)
            for position, (fold, dataset) in enumerate(trainable.items())
        ],
        "_fold int, horizon int, test_year int, n_train bigint",
    )
    shared_df = next(iter(trainable.values())).table
    test_labels = F.array(
        *(F.when(dataset.split.test, dataset.target) for dataset in trainable.values())
    )
    scored_df = (
        shared_df.select("*", F.posexplode(test_labels).alias("_fold", "label"))
        .filter("label IS NOT NULL")
        .withColumn("probability", predict_selected(models, F.col("_fold")))
        .withColumn(
            "prediction",
            (F.col("probability") > DEFAULT_THRESHOLDS.evaluation).cast("int"),
        )
    )
    metrics_df = classification_metrics(
        scored_df, ["_fold"], F.avg("probability").alias("mean_probability")
    )
    totals = {"n_test": F.expr("tp + fp + fn + tn"), "n_positive": F.expr("tp + fn")}
    return (
        metrics_df.join(folds_df, "_fold")
        .withColumns(totals)
        .select(StructType.fromDDL(YEARLY_RESULTS_SCHEMA).names)
    )
