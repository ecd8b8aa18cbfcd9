"""Tests that every query expressible in SQL matches its reference SQL on the sample data."""

from __future__ import annotations

import pytest

from downdraft.plans.joins import BROADCAST_BYTES_SETTING
from downdraft.queries import (
    indicators,
    outcomes,
    price_files,
    profiles,
    score_logs,
    streams,
)
from tests.comparing import assert_same_rows, run_sql

SQL_BY_QUERY = {
    getattr(module, name.removesuffix("_SQL").lower()): sql
    for module in (
        price_files,
        indicators,
        outcomes,
        profiles,
        score_logs,
    )
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
} | {
    indicators.feature_sink: indicators.FEATURE_SET_SQL,
    streams.stream_clean_bars: streams.ROUTED_BARS_SQL,
    streams.stream_latest_indicators: streams.LATEST_INDICATORS_SQL,
    streams.stream_drop_labels: streams.KNOWN_LABELS_SQL,
    streams.stream_classifier_metrics: streams.MONTHLY_CLASSIFIER_METRICS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert len(expected) > 0
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        price_files.feature_job,
        outcomes.drop_within_horizon,
        outcomes.candidate_outcomes,
        profiles.feature_decile_lift,
    ],
)
def test_query_matches_reference_sql_on_large_data_code_paths(
    spark, data_dir, short_ranges, configure, query
):
    configure(BROADCAST_BYTES_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))


@pytest.mark.parametrize(
    "query",
    [
        price_files.parse_utc,
        outcomes.drop_rate_by_threshold,
        outcomes.candidate_outcomes,
    ],
)
def test_query_ignores_the_session_time_zone(spark, data_dir, configure, query):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))
