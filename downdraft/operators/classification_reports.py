"""Evaluation reports for binary classifiers.

Each function takes a DataFrame with a binary ``label`` and either a binary ``prediction`` or a
``probability``, plus the ``group_cols`` to report by. Rows are aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downdraft.functions.numbers import imbalance_weight, ratio_or_zero
from downdraft.plans.ranges import Ordering
from downdraft.plans.series import add_series_columns
from downdraft.plans.staging import stage
from downdraft.plans.steps import RunningSum

CLASSIFICATION_METRICS = ("accuracy", "precision", "recall", "f1")
MAX_ROW_LOSS = 100.0


def classification_metrics(
    scored_df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute confusion counts, accuracy, and positive-class precision, recall and F1. Division by zero gives 0."""
    counts_df = scored_df.groupBy(*group_cols).agg(
        *extra_aggs,
        F.expr("count_if(prediction = 1 AND label = 1) AS tp"),
        F.expr("count_if(prediction = 1 AND label = 0) AS fp"),
        F.expr("count_if(prediction = 0 AND label = 1) AS fn"),
        F.expr("count_if(prediction = 0 AND label = 0) AS tn"),
    )
    return counts_df.withColumns(
        {
            "accuracy": ratio_or_zero(F.expr("tp + tn"), F.expr("tp + fp + fn + tn")),
            **_precision_recall_f1(),
        }
    )


def log_loss(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute mean cross-entropy: unweighted, scaled by the imbalance weight, and with only positives weighted."""
    true_class_probability = F.expr("IF(label = 1, probability, 1 - probability)")
    # log(0) is null, which least() skips, so the loss is capped at MAX_ROW_LOSS.
    losses_df = scored_df.withColumn(
        "loss", F.least(-F.log(true_class_probability), F.lit(MAX_ROW_LOSS))
    )
    weight = imbalance_weight(
        F.expr("count_if(label = 0)"), F.expr("count_if(label = 1)")
    )
    return losses_df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        weight.alias("weight"),
        F.avg("loss").alias("mean_loss"),
        (weight * F.avg("loss")).alias("weighted_loss"),
        (
            weight * F.expr("avg(loss * label)") + F.expr("avg(loss * (1 - label))")
        ).alias("balanced_loss"),
    )


def threshold_sweep(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and F1 at every ``cutoff_pct`` from 1 to 99.

    Rows are pre-aggregated by the highest threshold they exceed, so only about a hundred buckets
    per group are exploded instead of the input rows.
    """
    nearest_pct = F.expr("int(rint(least(greatest(probability, 0), 1) * 100))")
    max_exceeded_pct = F.when(
        F.col("probability") > nearest_pct / 100, nearest_pct
    ).otherwise(nearest_pct - 1)
    histogram_df = scored_df.groupBy(*group_cols, max_exceeded_pct.alias("passed")).agg(
        *_label_counts()
    )
    return (
        histogram_df.withColumn("cutoff_pct", F.expr("explode(sequence(1, 99))"))
        .groupBy(*group_cols, "cutoff_pct")
        .agg(
            F.expr("sum(IF(passed >= cutoff_pct, positives, 0)) AS tp"),
            F.expr("sum(IF(passed >= cutoff_pct, negatives, 0)) AS fp"),
            F.expr("sum(IF(passed < cutoff_pct, positives, 0)) AS fn"),
        )
        .withColumns(_precision_recall_f1())
    )


def area_under_roc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC: the probability that a positive ranks above a negative, with ties counting half.

    ``auc`` is null unless both classes are present. Unlike precision, it does not depend on a threshold.
    """
    counts_df = (
        scored_df.groupBy(*group_cols, "probability")
        .agg(*_label_counts())
        .withColumn("_group", F.to_json(F.struct(*group_cols)))
    )
    ordering = Ordering("_group", ("probability",))
    cumulative_df = add_series_columns(
        stage(counts_df),
        {"negatives_so_far": RunningSum("negatives")},
        ordering=ordering,
    )
    return cumulative_df.groupBy(*group_cols).agg(
        F.expr("sum(positives) AS n_positive"),
        F.expr("sum(negatives) AS n_negative"),
        F.try_divide(
            F.expr("sum(positives * (negatives_so_far - negatives / 2))"),
            F.expr("double(sum(positives)) * sum(negatives)"),
        ).alias("auc"),
    )


def calibration(
    scored_df: DataFrame, group_cols: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed drop rate per equal-width ``bin``, numbered from 1."""
    bin_number = F.least(F.floor(F.col("probability") * bins) + 1, F.lit(bins)).cast(
        "int"
    )
    return scored_df.groupBy(*group_cols, bin_number.alias("bin")).agg(
        F.count("*").alias("n"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("drop_rate"),
    )


def signal_metrics(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the precision and recall of the signals, and their ``lift`` over the base rate of drops."""
    n = F.expr("tp + fp + fn + tn")
    n_positive = F.expr("tp + fn")
    return classification_metrics(scored_df, group_cols).select(
        *group_cols,
        n.alias("n"),
        n_positive.alias("n_positive"),
        F.expr("tp + fp AS n_flagged"),
        F.expr("tp AS n_hits"),
        "precision",
        "recall",
        ratio_or_zero("precision", F.try_divide(n_positive, n)).alias("lift"),
    )


def _label_counts() -> list[Column]:
    return [
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    ]


def _precision_recall_f1() -> dict[str, Column]:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
