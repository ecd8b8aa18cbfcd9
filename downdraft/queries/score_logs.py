"""Queries that evaluate previous models using the ``classifier_scores`` and ``regressor_scores`` logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downdraft.conventions import BAR_KEY
from downdraft.operators import (
    classification_reports,
    comparison,
    profiling,
    regression_reports,
    score_logs,
)
from downdraft.operators.score_logs import BY_MODEL
from downdraft.queries.inputs import build_sql
from downdraft.sources.tables import read_table

CLASSIFIER_LOG_CTE = """
scores AS (
    SELECT *, NOT isnan(probability) AND probability > if(model = 'network', 0.6, 0.5)::DOUBLE AS flagged,
        probability > if(model = 'network', 0.4, 0.5)::DOUBLE AS predicted, later_close < close * 0.95::DOUBLE AS fell
    FROM classifier_scores),
judged AS (FROM scores WHERE NOT (isnan(probability) OR isnan(close) OR isnan(later_close))),
classifier_metrics AS (
    SELECT horizon, model, count(*) FILTER (predicted AND fell) AS tp, count(*) FILTER (predicted AND NOT fell) AS fp,
        count(*) FILTER (fell) - tp AS fn, count(*) FILTER (NOT fell) - fp AS tn, (tp + tn) / count(*) AS accuracy,
        tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM judged GROUP BY horizon, model),
best_classifiers AS (
    FROM classifier_metrics QUALIFY 1 = row_number() OVER (
        PARTITION BY horizon
        ORDER BY "precision" DESC, list_position(['logistic', 'svm', 'forest', 'network'], model)))"""

REGRESSOR_LOG_CTE = """
estimates AS (
    SELECT *, (close - next_close) / close * 100 AS actual, prediction - actual AS error
    FROM regressor_scores WHERE NOT (isnan(prediction) OR isnan(close) OR isnan(next_close)) AND close <> 0),
regressor_metrics AS (
    SELECT horizon, model, count(*) AS n, avg(abs(error)) AS mae, avg(error * error) AS mse,
        CASE WHEN n < 2 THEN NULL WHEN min(actual) = max(actual) THEN (mse = 0)::DOUBLE
             ELSE 1 - mse / var_pop(actual) END AS r2
    FROM estimates GROUP BY horizon, model)"""


def _read_classifier_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "classifier_scores")


def _read_labelled_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_logs.label_classifier_scores(_read_classifier_log(spark, data_dir))


def _read_labelled_regressor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_logs.label_regressor_scores(
        read_table(spark, data_dir, "regressor_scores")
    )


def flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged scores flagged as drops: probability above 0.6 for the network and 0.5 for other models."""
    return (
        _read_classifier_log(spark, data_dir)
        .filter(score_logs.is_flagged())
        .select(*BAR_KEY, *BY_MODEL, "probability")
    )


FLAGGED_ROWS_SQL = build_sql(
    CLASSIFIER_LOG_CTE,
    "SELECT bar_id, symbol, ts, horizon, model, probability FROM scores WHERE flagged",
)


def flagged_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flagged rows and distinct flagged bars per classifier and horizon."""
    return score_logs.flagged_counts(_read_classifier_log(spark, data_dir))


FLAGGED_COUNT_SQL = build_sql(
    CLASSIFIER_LOG_CTE,
    """
    SELECT horizon, model, count(*) FILTER (NOT isnan(probability)) AS n_scored,
        count(*) FILTER (flagged) AS n_flagged, count(DISTINCT bar_id) FILTER (flagged) AS n_bars
    FROM scores GROUP BY ALL""",
)


def approx_flagged_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of flagged symbols per classifier and month."""
    return score_logs.flagged_symbols_by_month(_read_classifier_log(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 per classifier and horizon."""
    return classification_reports.classification_metrics(
        _read_labelled_classifier_scores(spark, data_dir), BY_MODEL
    )


CLASSIFICATION_METRICS_SQL = build_sql(CLASSIFIER_LOG_CTE, "FROM classifier_metrics")


def best_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier with the highest precision for each horizon."""
    best_df = score_logs.best_logged_classifiers(_read_classifier_log(spark, data_dir))
    return best_df.selectExpr(*BY_MODEL, "precision", "tp + fp AS n_predicted")


BEST_CLASSIFIER_SQL = build_sql(
    CLASSIFIER_LOG_CTE,
    'SELECT horizon, model, "precision", tp + fp AS n_predicted FROM best_classifiers',
)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss, unweighted and weighted for class imbalance, for the probabilistic classifiers."""
    return classification_reports.log_loss(
        _read_labelled_classifier_scores(spark, data_dir).filter("model != 'svm'"),
        BY_MODEL,
    )


LOG_LOSS_SQL = build_sql(
    CLASSIFIER_LOG_CTE,
    """
    losses AS (
        SELECT *, -ln(greatest(if(fell, probability, 1 - probability), exp(-100))) AS loss
        FROM judged WHERE model <> 'svm')""",
    """
    SELECT horizon, model, count(*) AS n,
        coalesce(count(*) FILTER (NOT fell) / nullif(count(*) FILTER (fell), 0), 1) AS weight,
        avg(loss) AS mean_loss, weight * mean_loss AS weighted_loss,
        (weight * sum(if(fell, loss, 0)) + sum(if(fell, 0, loss))) / n AS balanced_loss
    FROM losses GROUP BY horizon, model""",
)


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's precision and recall at decision thresholds from 1% to 99%."""
    return classification_reports.threshold_sweep(
        _read_labelled_classifier_scores(spark, data_dir), BY_MODEL
    )


CUTOFF_SWEEP_SQL = build_sql(
    CLASSIFIER_LOG_CTE,
    """
    SELECT horizon, model, cutoff_pct, count(*) FILTER (probability > cutoff_pct / 100 AND fell) AS tp,
        count(*) FILTER (probability > cutoff_pct / 100 AND NOT fell) AS fp, count(*) FILTER (fell) - tp AS fn,
        tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM (SELECT *, unnest(range(1, 100))::INT AS cutoff_pct FROM judged) GROUP BY 1, 2, 3""",
)


def classifier_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's ROC AUC, a threshold-independent measure of ranking quality."""
    return classification_reports.area_under_roc(
        _read_labelled_classifier_scores(spark, data_dir), BY_MODEL
    )


CLASSIFIER_AUC_SQL = build_sql(
    CLASSIFIER_LOG_CTE,
    """
    ranked AS (
        SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
        FROM judged WINDOW w AS (PARTITION BY horizon, model ORDER BY probability))""",
    """
    SELECT horizon, model, count(*) FILTER (fell) AS n_positive, count(*) - n_positive AS n_negative,
        (avg(mid_rank) FILTER (fell) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
    FROM ranked GROUP BY horizon, model""",
)


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's mean predicted probability with the observed drop rate in 10 equal-width bins."""
    return classification_reports.calibration(
        _read_labelled_classifier_scores(spark, data_dir), BY_MODEL
    )


PROBABILITY_CALIBRATION_SQL = build_sql(
    CLASSIFIER_LOG_CTE,
    """
    SELECT horizon, model, least(floor(probability * 10) + 1, 10)::INT AS bin, count(*) AS n,
        avg(probability) AS mean_probability, avg(fell::INT) AS drop_rate
    FROM judged GROUP BY ALL""",
)


def precision_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-symbol precision, recall and lift over the base rate for each classifier's published flags."""
    labelled_df = score_logs.label_classifier_scores(
        _read_classifier_log(spark, data_dir), predicted=score_logs.is_flagged()
    )
    return classification_reports.signal_metrics(labelled_df, [*BY_MODEL, "symbol"])


PRECISION_BY_SYMBOL_SQL = build_sql(
    CLASSIFIER_LOG_CTE,
    """
    SELECT horizon, model, symbol, count(*) AS n, count(*) FILTER (fell) AS n_positive,
        count(*) FILTER (flagged) AS n_flagged, count(*) FILTER (flagged AND fell) AS n_hits,
        n_hits / greatest(n_flagged, 1) AS "precision", n_hits / greatest(n_positive, 1) AS recall,
        "precision" * n / greatest(n_positive, 1) AS lift
    FROM judged GROUP BY 1, 2, 3""",
)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean absolute error, mean squared error and R squared per regressor and horizon."""
    metrics_df = regression_reports.regression_metrics(
        _read_labelled_regressor_scores(spark, data_dir), BY_MODEL
    )
    return metrics_df.select(*BY_MODEL, "n", *regression_reports.REGRESSION_METRICS)


REGRESSION_METRICS_SQL = build_sql(REGRESSOR_LOG_CTE, "FROM regressor_metrics")


def best_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regressor with the highest R squared for each horizon."""
    metrics_df = comparison.mark_best_regressor(regression_metrics(spark, data_dir))
    return metrics_df.filter("is_best").select(*BY_MODEL, "n", "mae", "r2")


BEST_REGRESSOR_SQL = build_sql(
    REGRESSOR_LOG_CTE,
    """
    SELECT horizon, model, n, mae, r2 FROM regressor_metrics QUALIFY 1 = row_number() OVER (
        PARTITION BY horizon ORDER BY r2 DESC NULLS LAST, list_position(['linear', 'forest', 'network'], model))""",
)


def huber_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean Huber loss per regressor and horizon. It is more robust to outliers than squared error."""
    return regression_reports.huber_loss(
        _read_labelled_regressor_scores(spark, data_dir), BY_MODEL
    )


HUBER_LOSS_SQL = build_sql(
    REGRESSOR_LOG_CTE,
    """
    SELECT horizon, model, count(*) AS n, avg(if(abs(error) <= 2, error * error / 2, 2 * (abs(error) - 1))) AS mean_loss
    FROM estimates GROUP BY ALL""",
)


def bin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize actual price changes for each of six bins of predicted drop size."""
    return regression_reports.bin_summary(
        _read_labelled_regressor_scores(spark, data_dir), BY_MODEL
    )


BIN_SUMMARY_SQL = build_sql(
    REGRESSOR_LOG_CTE,
    """
    binned AS (
        SELECT horizon, model, bin, if(prediction >= [0, 1, 3, 5, 7, 9][bin]
            AND (bin = 6 OR prediction < [1, 3, 5, 7, 9][bin]), actual, NULL) AS move
        FROM (SELECT *, unnest(range(1, 7))::INT AS bin FROM estimates))""",
    """
    SELECT horizon, model, bin, ['<1%', '1–3%', '3–5%', '5–7%', '7–9%', '≥9%'][bin] AS bin_label,
        count(*) FILTER (move < 0) AS n_rises, -avg(move) FILTER (move < 0) AS avg_rise,
        count(*) FILTER (move > 0) AS n_drops, avg(move) FILTER (move > 0) AS avg_drop,
        count(move) AS n, avg(move) AS avg_actual
    FROM binned GROUP BY ALL""",
)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper percentiles of each regressor's absolute error."""
    errors_df = _read_labelled_regressor_scores(spark, data_dir).withColumn(
        "value", F.expr("abs(prediction - actual)")
    )
    return profiling.approximate_percentiles(errors_df, BY_MODEL, [50, 90, 95, 99])


def metrics_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all classification and regression metrics per model, pivoted by horizon for comparison charts."""
    metrics_df = comparison.metric_rows(
        classification_metrics(spark, data_dir), regression_metrics(spark, data_dir)
    )
    return comparison.metrics_by_horizon(metrics_df)


METRICS_BY_HORIZON_SQL = build_sql(
    CLASSIFIER_LOG_CTE,
    REGRESSOR_LOG_CTE,
    """
    listed AS (
        SELECT 'classification' AS stage, horizon, model, unnest(['accuracy', 'precision', 'recall', 'f1']) AS metric,
            unnest([accuracy, "precision", recall, f1]) AS value
        FROM classifier_metrics
        UNION ALL
        SELECT 'regression', horizon, model, unnest(['mae', 'mse', 'r2']), unnest([mae, mse, r2])
        FROM regressor_metrics)""",
    """
    SELECT stage, metric, model, max(value) FILTER (horizon = 1) AS h1, max(value) FILTER (horizon = 3) AS h3,
        max(value) FILTER (horizon = 5) AS h5
    FROM listed GROUP BY ALL""",
)
