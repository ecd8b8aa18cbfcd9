from __future__ import annotations

import pytest

from downdraft.operators.backtest import backtest
from downdraft.plans.staging import create_small_df
from downdraft.queries.outcomes import CANDIDATE_BACKTEST_SQL
from downdraft.sources.tables import SCHEMAS
from tests.builders import make_bars_df, day, numbered, make_series
from tests.comparing import assert_same_rows, run_sql_on


def test_trades_match_hand_computed_values(spark):
    bars_df = make_bars_df(
        spark,
        numbered(
            make_series("A", [100, 99, 0, 98, 90, 80, 85, 99]),
            make_series("B", [1, 50, 1, 1, 60]),
        ),
    )
    candidate_rows = [
        *(("A", day(i), 3) for i in (0, 0, 1, 2, 4, 6, 7)),
        ("B", day(1), 3),
        (None, day(0), 1),
    ]
    trades_df = backtest(
        bars_df, create_small_df(spark, candidate_rows, SCHEMAS["drop_candidates"])
    ).orderBy("symbol", "entry_ts")
    expected = [
        (100, 90, 10, -10),
        (90, 99, -10, -20),
        (99, None, None, None),
        (50, 60, -20, -10),
    ]
    actual = trades_df.select(
        "entry_close", "exit_close", "return_pct", "total_pct"
    ).collect()
    assert [tuple(trade) for trade in actual] == [
        pytest.approx(trade) for trade in expected
    ]


def test_open_trades_carry_over_across_range_partitions(raw_bars, short_ranges):
    candidates_df = raw_bars.filter("bar_id % 37 > 0").selectExpr(
        "symbol", "ts", "explode(array(1, 3, 5)) AS horizon"
    )
    expected = run_sql_on(
        CANDIDATE_BACKTEST_SQL, price_bars=raw_bars, drop_candidates=candidates_df
    )
    assert_same_rows(backtest(raw_bars, candidates_df), expected)
