"""Profile and drop incomplete bars, and check the data quality assumptions that the indicators rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downdraft.conventions import BAR_KEY
from downdraft.functions.missing import all_present, is_missing
from downdraft.plans.ranges import GroupSizes, Ordering
from downdraft.plans.series import BY_SYMBOL, add_series_columns
from downdraft.plans.steps import RunningMax, Shifted

ARRIVAL_ORDERING = Ordering("symbol", ("bar_id",))

# Failure conditions for complete bars. A price jump outside these bounds is most likely an
# unadjusted stock split of at least 3-for-2 or 2-for-3.
QUALITY_CHECKS = {
    "price_not_positive": "least(open, high, low, close) <= 0",
    "high_below_low": "high < low",
    "outside_range": "high >= low AND (least(open, close) < low OR greatest(open, close) > high)",
    "no_volume": "volume <= 0",
    "repeated_time": "ts = previous_ts",
    "price_jump": "least(close, previous_close) > 0 AND try_divide(close, previous_close) NOT BETWEEN 0.7D AND 1.4D",
}


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column. Does not impute values or deduplicate."""
    return df.filter(all_present(df))


def null_profile(df: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``n_missing`` for each column with missing values."""
    counts_df = df.agg(
        *(F.count_if(is_missing(df, name)).alias(name) for name in df.columns)
    )
    return counts_df.unpivot([], None, "column_name", "n_missing").filter(
        "n_missing > 0"
    )


def sorted_preview(
    df: DataFrame, n_rows: int = 5, ordering: Ordering = BY_SYMBOL
) -> DataFrame:
    """Return the first ``n_rows`` rows in series order, numbered by ``row_no``. Runs as a top-k, not a full sort."""
    struct_cols = dict.fromkeys([*ordering.columns, *df.columns])
    top_df = df.orderBy(*ordering.columns).limit(n_rows)
    collected_df = top_df.agg(
        F.sort_array(F.collect_list(F.struct(*struct_cols))).alias("rows")
    )
    numbered_df = collected_df.select(F.posexplode("rows")).select(
        (F.col("pos") + 1).alias("row_no"), "col.*"
    )
    return numbered_df.select("row_no", *df.columns)


def series_coverage(bars: DataFrame, warmup_rows: int) -> DataFrame:
    """Report complete rows, duplicate timestamps, late arrivals, the longest gap and rows past warm-up per symbol."""
    complete_df = drop_incomplete(bars).select("symbol", "ts", "bar_id")
    sizes = GroupSizes.measure(complete_df, ["symbol"])
    lagged_df = add_series_columns(
        complete_df, {"previous_ts": Shifted("ts", -1)}, sizes=sizes
    )
    high_watermark = {"newest_micros": RunningMax("unix_micros(ts)")}
    arrivals_df = add_series_columns(
        complete_df, high_watermark, ordering=ARRIVAL_ORDERING, sizes=sizes
    )

    time_stats_df = lagged_df.groupBy("symbol").agg(
        F.count("*").alias("n_complete"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.expr("count_if(ts = previous_ts) AS n_repeated"),
        F.expr(
            "nullif(max(unix_micros(ts) - unix_micros(previous_ts)), 0) div 1000000 AS longest_gap_seconds"
        ),
    )
    late_counts_df = arrivals_df.groupBy("symbol").agg(
        F.expr("count_if(unix_micros(ts) < newest_micros) AS n_late")
    )
    return (
        bars.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(F.count("*").alias("n_rows"))
        .join(time_stats_df.join(late_counts_df, "symbol"), "symbol", "left")
        .fillna(0, ["n_complete", "n_repeated", "n_late"])
        .select(
            "symbol",
            "n_rows",
            "n_complete",
            "first_ts",
            "last_ts",
            "n_repeated",
            "n_late",
            "longest_gap_seconds",
        )
        .withColumn(
            "n_past_warmup", F.greatest(F.col("n_complete") - warmup_rows, F.lit(0))
        )
    )


def find_invalid_bars(bars: DataFrame) -> DataFrame:
    """Return one row per complete bar and failed quality check, named in ``problem``.

    Cleaning does not remove these bars, although they distort indicators and labels.
    """
    lag_cols = {
        "previous_close": Shifted("close", -1),
        "previous_ts": Shifted("ts", -1),
    }
    failed_checks = F.array(
        *(F.when(F.expr(condition), name) for name, condition in QUALITY_CHECKS.items())
    )
    lagged_df = add_series_columns(drop_incomplete(bars), lag_cols)
    exploded_df = lagged_df.select(
        *BAR_KEY, F.explode(failed_checks).alias("problem"), "close", "previous_close"
    )
    return exploded_df.filter("problem IS NOT NULL")
