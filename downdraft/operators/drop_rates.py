"""Compute historical drop rates as baselines for evaluating model predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downdraft.conventions import DROP_PCT, HORIZONS
from downdraft.functions.calendar import utc_month_start, utc_year
from downdraft.functions.drops import price_drop_pct, has_dropped
from downdraft.operators.indicators import add_indicators, rsi
from downdraft.operators.labels import (
    drop_labels,
    lead_column,
    lead_indicator,
    explode_horizons,
    with_lead_columns,
)
from downdraft.operators.reshape import explode_variants

# RSI thresholds: a bar is oversold below the first and overbought above the second.
OVERSOLD = 30
OVERBOUGHT = 70


def drop_rate_by_rsi_band(
    bars: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    window: int = 14,
    drop_pct: float = DROP_PCT,
) -> DataFrame:
    """Compute the drop rate per horizon and RSI band (oversold, neutral or overbought)."""
    # Round so that floating-point error cannot push a boundary value into another band.
    rsi_value = F.round(f"rsi_{window}", 6)
    band = (
        F.when(rsi_value < OVERSOLD, "oversold")
        .when(rsi_value > OVERBOUGHT, "overbought")
        .otherwise("neutral")
    )
    indicators_df = add_indicators(bars, [rsi(window), lead_indicator(horizons)])
    banded_df = indicators_df.filter(f"rsi_{window} IS NOT NULL").withColumn(
        "band", band
    )
    return (
        drop_labels(banded_df, horizons, drop_pct)
        .filter("label IS NOT NULL")
        .groupBy("horizon", "band")
        .agg(
            F.count("*").alias("n"),
            F.sum("label").alias("n_drops"),
            F.avg("label").alias("drop_rate"),
        )
    )


def drop_rate_by_threshold(
    bars: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    thresholds: Sequence[int] = range(1, 11),
) -> DataFrame:
    """Compute the drop rate per horizon, UTC year and percent threshold."""
    leads_df = with_lead_columns(bars, horizons)
    outcomes_df = explode_horizons(
        leads_df, horizons, lambda horizon: {"outcome": lead_column("close", horizon)}
    )
    drop_counts = (F.count_if(has_dropped(F.col("outcome"), pct)) for pct in thresholds)
    counts_df = (
        outcomes_df.filter("outcome IS NOT NULL")
        .groupBy("horizon", utc_year("ts").alias("bar_year"))
        .agg(F.count("*").alias("n"), F.array(*drop_counts).alias("drops"))
    )
    variants = {
        pct: {"n": F.col("n"), "n_drops": F.col("drops")[i]}
        for i, pct in enumerate(thresholds)
    }
    exploded_df = counts_df.select(
        "horizon", "bar_year", explode_variants("threshold_pct", variants)
    )
    return exploded_df.withColumn("drop_rate", F.expr("n_drops / n"))


def candidate_outcomes(
    bars: DataFrame,
    candidates: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    drop_pct: float = DROP_PCT,
) -> DataFrame:
    """Count the distinct candidates that match a bar, have an outcome, and dropped, per horizon and UTC month.

    Bars are deduplicated by symbol and timestamp, keeping the last one loaded. That is the bar whose
    next row has a different timestamp, so the window pass finds it without an aggregation.
    """
    leads_df = add_indicators(
        bars, [lead_indicator(horizons), lead_indicator([1], ["ts"])]
    )
    latest_bars = leads_df.filter(~lead_column("ts", 1).eqNullSafe(F.col("ts")))
    distinct_candidates = (
        candidates.select("symbol", "ts", "horizon")
        .filter(F.col("horizon").isin(*horizons))
        .dropna()
        .distinct()
    )
    future_close = F.coalesce(
        *(
            F.when(F.col("horizon") == horizon, lead_column("close", horizon))
            for horizon in horizons
        )
    )
    hit_count = F.count_if(has_dropped(future_close, drop_pct))
    return (
        distinct_candidates.join(latest_bars, ["symbol", "ts"], "left")
        .groupBy("horizon", utc_month_start("ts").alias("month_start"))
        .agg(
            F.count("*").alias("n_candidates"),
            F.count("close").alias("n_matched"),
            F.count(future_close).alias("n_known"),
            hit_count.alias("n_hits"),
            F.try_divide(hit_count, F.count(future_close)).alias("hit_rate"),
            F.avg(price_drop_pct(future_close)).alias("avg_drop_pct"),
        )
    )
