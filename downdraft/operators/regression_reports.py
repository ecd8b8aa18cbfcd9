"""Evaluation reports for regression models.

Each report takes rows with a ``prediction`` and the ``actual`` drop, both in percent, and the columns to
group ``by``. Rows with a null ``actual`` are excluded from the metrics, but their groups still appear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downdraft.operators.reshape import explode_variants

REGRESSION_METRICS = ("mae", "mse", "r2")
HUBER_DELTA = 2.0

# Bin labels for predicted drops, keyed by lower bound in percent.
DROP_BINS = {0: "<1%", 1: "1–3%", 3: "3–5%", 5: "5–7%", 7: "7–9%", 9: "≥9%"}


def r_squared(n: Column, mse: Column, variance: Column) -> Column:
    """Return R-squared, or null for fewer than two rows. A constant target gives 1 if ``mse`` is zero, else 0."""
    return (
        F.when(n < 2, None)
        .when(variance == 0, (mse == 0).cast("double"))
        .otherwise(1 - F.try_divide(mse, variance))
    )


def regression_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``mae``, ``mse``, ``r2``, ``target_mean`` and ``target_variance`` per group."""
    metrics_df = scored_df.groupBy(*by).agg(
        F.expr("count(actual) AS n"),
        F.expr("avg(actual) AS target_mean"),
        F.expr("IF(min(actual) = max(actual), 0, var_pop(actual)) AS target_variance"),
        F.expr("avg(abs(prediction - actual)) AS mae"),
        F.expr("avg((prediction - actual) * (prediction - actual)) AS mse"),
    )
    return metrics_df.withColumn(
        "r2", r_squared(F.col("n"), F.col("mse"), F.col("target_variance"))
    )


def huber_loss(
    scored_df: DataFrame, by: Sequence[str], delta: float = HUBER_DELTA
) -> DataFrame:
    """Compute the mean Huber loss per group: quadratic for errors up to ``delta`` and linear beyond."""
    abs_error = F.expr("abs(prediction - actual)")
    loss = F.when(abs_error <= delta, abs_error * abs_error / 2).otherwise(
        delta * (abs_error - delta / 2)
    )
    return scored_df.groupBy(*by).agg(
        F.count("actual").alias("n"), F.avg(loss).alias("mean_loss")
    )


def bin_summary(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the count and mean size of actual rises, drops and all price changes per prediction bin.

    Every group includes all bins, even empty ones. Negative predictions are excluded.
    """
    bin_number = sum(
        (F.col("prediction") >= lower_bound).cast("int") for lower_bound in DROP_BINS
    )
    bin_stats = F.expr(
        """struct(count_if(actual < 0) AS n_rises, -avg(IF(actual < 0, actual, NULL)) AS avg_rise,
                  count_if(actual > 0) AS n_drops, avg(IF(actual > 0, actual, NULL)) AS avg_drop,
                  count(actual) AS n, avg(actual) AS avg_actual)"""
    )
    bin_stats_df = scored_df.groupBy(
        *by, F.coalesce(bin_number, F.lit(0)).alias("bin")
    ).agg(bin_stats.alias("moves"))
    stats_map_df = bin_stats_df.groupBy(*by).agg(
        F.expr("map_from_entries(collect_list(struct(bin, moves))) AS moves")
    )
    bins = {
        index: {
            "bin_label": F.lit(label),
            "moves": F.try_element_at("moves", F.lit(index)),
        }
        for index, label in enumerate(DROP_BINS.values(), start=1)
    }
    exploded_df = stats_map_df.select(*by, explode_variants("bin", bins))
    return exploded_df.select(*by, "bin", "bin_label", "moves.*").fillna(
        0, ["n_rises", "n_drops", "n"]
    )
