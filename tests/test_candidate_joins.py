"""Tests that candidates are not broadcast, since the table grows with the bars and may not fit in one task."""

from __future__ import annotations

import pytest

from downdraft.operators.datasets import flagged_bars, join_candidates
from downdraft.plans.ranges import PARTITION_ROWS_SETTING


@pytest.mark.parametrize(("join", "times"), [(join_candidates, 2), (flagged_bars, 1)])
def test_candidates_are_not_broadcast(spark, configure, capsys, join, times):
    configure(PARTITION_ROWS_SETTING, 10)
    bars_df = spark.range(1000).selectExpr(
        "id AS bar_id", "string(id % 3) AS symbol", "timestamp(id) AS ts"
    )
    candidates_df = bars_df.filter("bar_id % 10 = 0").selectExpr(
        "symbol", "ts", "explode(array(1, 1)) AS horizon"
    )
    joined_df = join(bars_df, candidates_df)
    assert sorted(row.bar_id for row in joined_df.collect()) == sorted(
        times * list(range(0, 1000, 10))
    )
    joined_df.explain()
    inner_joins = [
        line for line in capsys.readouterr().out.splitlines() if "Inner" in line
    ]
    assert inner_joins and all("SortMergeJoin" in line for line in inner_joins)
