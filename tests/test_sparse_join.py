"""Bloom filter joins between a wide table and a narrow table that matches few of its rows."""

from __future__ import annotations

import pytest

from downdraft.plans import joins
from downdraft.plans.staging import stage
from tests.comparing import assert_same_rows
from tests.measuring import task_totals


@pytest.mark.parametrize(
    ("words", "kind"), [(1, "bigint"), (1000, "bigint"), (1000, "int")]
)
def test_matches_inner_join_with_null_and_duplicate_keys_at_any_filter_saturation(
    spark, monkeypatch, words, kind
):
    monkeypatch.setattr(joins, "MAX_SIEVE_WORDS", words)
    left_df = spark.range(900).selectExpr("nullif(id % 400, 7) AS key", "id")
    right_df = spark.range(200).selectExpr(
        f"{kind}(nullif(id % 80 * 7, 14)) AS key", "id AS flag"
    )
    assert_same_rows(
        joins.bloom_filter_join(left_df, right_df, ["key"]),
        left_df.join(right_df, "key"),
    )
    assert (
        joins.bloom_filter_join(left_df, right_df.filter("flag < 0"), ["key"]).count()
        == 0
    )


def test_unmatched_rows_are_filtered_before_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with task_totals(spark) as task_metrics:
        joined_df = stage(
            joins.bloom_filter_join(
                spark.range(50_000), spark.range(0, 50_000, 100), ["id"]
            )
        )
    assert joined_df.count() == 500
    assert task_metrics["shuffled"] < 5_000
