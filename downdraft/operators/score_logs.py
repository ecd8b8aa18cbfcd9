"""Prepare historical model score logs for reporting. Log rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downdraft.conventions import DROP_PCT, DEFAULT_THRESHOLDS, NETWORK_THRESHOLDS
from downdraft.functions.calendar import utc_month_start
from downdraft.functions.drops import price_drop_pct, has_dropped
from downdraft.functions.missing import all_present
from downdraft.operators.classification_reports import classification_metrics
from downdraft.operators.comparison import mark_best_classifier

BY_MODEL = ("horizon", "model")

# HyperLogLog sketches with 2**14 buckets are nearly exact for small sets and within about 1% for large ones.
SKETCH_BITS = 14


def is_predicted_drop() -> Column:
    """Return whether the logged probability exceeds the model's evaluation threshold."""
    return _exceeds_cutoff(NETWORK_THRESHOLDS.evaluation, DEFAULT_THRESHOLDS.evaluation)


def is_flagged() -> Column:
    """Return whether the logged probability exceeds the model's threshold for publishing a flag."""
    return _exceeds_cutoff(NETWORK_THRESHOLDS.flagging, DEFAULT_THRESHOLDS.flagging)


def label_classifier_scores(
    log: DataFrame, predicted: Column | None = None, drop_pct: float = DROP_PCT
) -> DataFrame:
    """Filter the classifier log to rows with a known outcome and add ``label`` and ``prediction``."""
    predicted = is_predicted_drop() if predicted is None else predicted
    valid_df = log.filter(all_present(log, ["probability", "close", "later_close"]))
    label = has_dropped(F.col("later_close"), drop_pct)
    return valid_df.withColumns(
        {"label": label.cast("int"), "prediction": predicted.cast("int")}
    )


def label_regressor_scores(log: DataFrame) -> DataFrame:
    """Filter the regressor log to rows with a known outcome and add the ``actual`` percentage drop."""
    valid_df = log.filter(
        all_present(log, ["prediction", "close", "next_close"]) & (F.col("close") != 0)
    )
    return valid_df.withColumn("actual", price_drop_pct(F.col("next_close")))


def flagged_counts(log: DataFrame) -> DataFrame:
    """Count scored rows, flagged rows and distinct flagged bars per horizon and model."""
    return log.groupBy(*BY_MODEL).agg(
        F.count_if(all_present(log, ["probability"])).alias("n_scored"),
        F.count_if(is_flagged()).alias("n_flagged"),
        F.count_distinct(F.when(is_flagged(), F.col("bar_id"))).alias("n_bars"),
    )


def flagged_symbols_by_month(log: DataFrame) -> DataFrame:
    """Count flagged rows and approximate distinct flagged symbols per horizon, model and UTC month."""
    # Hash the symbol first because the sketch ignores empty strings.
    approx_symbols = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("symbol"), SKETCH_BITS)
    )
    by_month = log.filter(is_flagged()).groupBy(
        *BY_MODEL, utc_month_start("ts").alias("month_start")
    )
    return by_month.agg(
        F.count("*").alias("n_flagged"), approx_symbols.alias("approx_symbols")
    )


def best_logged_classifiers(log: DataFrame) -> DataFrame:
    """Return the metrics of the highest-precision logged model for each horizon."""
    return mark_best_classifier(
        classification_metrics(label_classifier_scores(log), BY_MODEL)
    ).filter("is_best")


def best_classifier_flags(log: DataFrame) -> DataFrame:
    """Return the distinct ``horizon`` and ``bar_id`` pairs flagged by each horizon's highest-precision model."""
    # One row per horizon, so the broadcast does not grow with the log.
    best_models = F.broadcast(best_logged_classifiers(log).select(*BY_MODEL))
    return (
        log.filter(is_flagged())
        .join(best_models, list(BY_MODEL), "left_semi")
        .select("horizon", "bar_id")
        .distinct()
    )


def _exceeds_cutoff(network_cutoff: float, default_cutoff: float) -> Column:
    cutoff = F.when(F.col("model") == "network", network_cutoff).otherwise(
        default_cutoff
    )
    return ~F.isnan("probability") & (F.col("probability") > cutoff)
