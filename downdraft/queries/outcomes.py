"""Queries for forward-looking outcomes: labels, regression targets and drop rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from downdraft.conventions import BAR_VALUES
from downdraft.operators import drop_rates, labels
from downdraft.operators.backtest import backtest
from downdraft.queries.inputs import (
    BARS_CTE,
    IS_COMPLETE,
    OUTCOMES_CTE,
    ROLLING_CTE,
    UTC_MONTH_START,
    read_complete_bars,
    build_sql,
)
from downdraft.sources.tables import read_table


def drop_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar by whether the close is down more than 5% exactly 1, 3 or 5 bars later."""
    return labels.drop_labels(read_complete_bars(spark, data_dir)).drop(*BAR_VALUES)


DROP_LABEL_SQL = build_sql(
    BARS_CTE,
    OUTCOMES_CTE,
    "SELECT bar_id, symbol, ts, horizon, label FROM bars JOIN outcomes USING (bar_id)",
)


def drop_within_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether the close drops at least 5% within the horizon, with the maximum drop and first-hit offset."""
    return labels.drops_within_horizon(read_complete_bars(spark, data_dir)).drop(
        *BAR_VALUES
    )


DROP_WITHIN_HORIZON_SQL = build_sql(
    BARS_CTE,
    """
    ahead AS (
        SELECT *,
            list(close) OVER (PARTITION BY symbol ORDER BY bar_no ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS closes
        FROM bars),
    paths AS (
        SELECT *, if(len(closes) >= horizon AND close <> 0,
            list_transform(closes[:horizon], lambda later: (close - later) / close * 100), NULL) AS falls
        FROM (SELECT *, unnest([1, 3, 5]) AS horizon FROM ahead))""",
    """
    SELECT bar_id, symbol, ts, horizon, list_max(falls) AS worst_drop_pct, (worst_drop_pct >= 5)::INT AS label,
        list_position(list_transform(falls, lambda fall: fall >= 5), true) AS first_hit
    FROM paths""",
)


def future_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent drop in the close 1, 3 and 5 bars ahead, and flag drops of at least 5%."""
    return labels.future_drops(read_complete_bars(spark, data_dir)).drop(*BAR_VALUES)


FUTURE_DROP_SQL = build_sql(
    BARS_CTE,
    OUTCOMES_CTE,
    """
    SELECT bar_id, symbol, ts, horizon, future_drop_pct, (future_drop_pct >= 5)::INT AS is_drop
    FROM bars JOIN outcomes USING (bar_id)""",
)


def rsi_band_drop_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of 5% drops following oversold, neutral and overbought bars."""
    return drop_rates.drop_rate_by_rsi_band(read_complete_bars(spark, data_dir))


RSI_BAND_DROP_RATE_SQL = build_sql(
    BARS_CTE,
    ROLLING_CTE,
    OUTCOMES_CTE,
    """
    SELECT horizon,
        CASE WHEN round(rsi_14, 6) < 30 THEN 'oversold' WHEN round(rsi_14, 6) > 70 THEN 'overbought'
             ELSE 'neutral' END AS band,
        count(*) AS n, count(*) FILTER (label = 1) AS n_drops, avg(label) AS drop_rate
    FROM rolling JOIN outcomes USING (bar_id) WHERE rsi_14 IS NOT NULL AND label IS NOT NULL GROUP BY ALL""",
)


def drop_rate_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive label rate for drop thresholds from 1% to 10%, by horizon and year."""
    return drop_rates.drop_rate_by_threshold(read_complete_bars(spark, data_dir))


DROP_RATE_BY_THRESHOLD_SQL = build_sql(
    BARS_CTE,
    OUTCOMES_CTE,
    """
    SELECT horizon, year(make_timestamp(epoch_us(ts)))::INT AS bar_year, threshold_pct, count(*) AS n,
        count(*) FILTER (later_close < close * ((100 - threshold_pct) / 100)) AS n_drops, n_drops / n AS drop_rate
    FROM (SELECT *, unnest(range(1, 11))::INT AS threshold_pct FROM bars JOIN outcomes USING (bar_id))
    WHERE later_close IS NOT NULL GROUP BY 1, 2, 3""",
)


def candidate_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize published candidates by month: how many actually dropped 5%, and their average percent drop."""
    return drop_rates.candidate_outcomes(
        read_complete_bars(spark, data_dir),
        read_table(spark, data_dir, "drop_candidates"),
    )


CANDIDATE_OUTCOMES_SQL = build_sql(
    BARS_CTE,
    OUTCOMES_CTE,
    f"""
    SELECT horizon, {UTC_MONTH_START} AS month_start, count(*) AS n_candidates, count(bar_id) AS n_matched,
        count(label) AS n_known, count(*) FILTER (label = 1) AS n_hits, avg(label) AS hit_rate,
        avg(future_drop_pct) AS avg_drop_pct
    FROM (SELECT DISTINCT * FROM drop_candidates WHERE symbol IS NOT NULL AND ts IS NOT NULL)
    LEFT JOIN (SELECT symbol, ts, max(bar_id) AS bar_id FROM bars GROUP BY ALL) USING (symbol, ts)
    LEFT JOIN outcomes USING (bar_id, horizon)
    GROUP BY ALL""",
)


def candidate_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest shorting the candidates, reporting each trade's return and the cumulative sum of returns."""
    return backtest(
        read_table(spark, data_dir, "price_bars"),
        read_table(spark, data_dir, "drop_candidates"),
    )


CANDIDATE_BACKTEST_SQL = build_sql(
    f"""
    closes AS MATERIALIZED (
        SELECT symbol, ts, arg_max(close, bar_id) AS close,
            row_number() OVER (PARTITION BY symbol ORDER BY ts) AS bar_no
        FROM price_bars WHERE {IS_COMPLETE} AND close > 0 GROUP BY symbol, ts),
    flags AS MATERIALIZED (SELECT DISTINCT horizon, symbol, bar_no FROM closes JOIN drop_candidates USING (symbol, ts)),
    entries(horizon, symbol, bar_no) AS (
        SELECT horizon, symbol, min(bar_no) FROM flags GROUP BY ALL
        UNION ALL
        SELECT horizon, symbol, min(flags.bar_no) FROM entries JOIN flags USING (horizon, symbol)
        WHERE flags.bar_no >= entries.bar_no + horizon GROUP BY ALL),
    trades AS (
        SELECT horizon, sale.symbol, sale.ts AS entry_ts, sale.close AS entry_close, cover.ts AS exit_ts,
            cover.close AS exit_close, (sale.close - cover.close) / sale.close * 100 AS return_pct
        FROM entries JOIN closes sale USING (symbol, bar_no)
        LEFT JOIN closes cover ON cover.symbol = sale.symbol AND cover.bar_no = sale.bar_no + horizon)""",
    """
    SELECT *, if(exit_ts IS NULL, NULL, sum(return_pct) OVER (PARTITION BY horizon ORDER BY exit_ts)) AS total_pct
    FROM trades""",
)
