"""Reports checked against hand-computed values on small synthetic datasets."""

from __future__ import annotations

from datetime import date

import pytest
from downdraft.operators import cleaning, datasets, drop_rates, resampling, splits
from downdraft.plans.staging import create_small_df
from downdraft.queries import score_logs
from downdraft.sources.tables import SCHEMAS, read_table, table_path
from tests.builders import make_bars_df, day, numbered, make_series

# Bar ID, symbol, model, probability and next close. The current close is always 100. Bars 1 and 3 are drops.
CLASSIFIER_LOG = [
    (1, "A", "network", 0.95, 90.0),
    (1, "A", "network", 0.95, 90.0),
    (2, "A", "network", 0.65, 99.0),
    (3, "B", "network", 0.45, 94.0),
    (4, "B", "network", 0.45, 95.0),
    (5, "B", "network", None, 80.0),
    (1, "A", "forest", 0.55, 90.0),
    (2, "A", "forest", 0.5, 99.0),
]


def assert_rows(df, expected: list[tuple]) -> None:
    assert sorted(map(tuple, df.collect())) == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def closes(spark):
    """Return a series whose close falls by more than 5% after the third and fourth bars."""
    return make_bars_df(
        spark, numbered(make_series("A", [100, 110, 120, 110, 100, 97, 97]))
    )


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("logs"))
    scores = [
        (bar_id, symbol, day(bar_id), 1, model, p, 100.0, later_close)
        for bar_id, symbol, model, p, later_close in CLASSIFIER_LOG
    ]
    predictions = [
        (1, "A", day(1), 3, "linear", prediction, 100.0, later_close)
        for prediction, later_close in [(8, 90), (1, 100)]
    ]
    for table_name, rows in {
        "classifier_scores": scores,
        "regressor_scores": predictions,
    }.items():
        create_small_df(spark, rows, SCHEMAS[table_name]).write.parquet(
            table_path(data_dir, table_name)
        )
    return data_dir


def test_drop_rate_by_rsi_band(closes):
    # The two-period RSI is 100, 100, 50, 0 and 0 for bars 2 through 6.
    expected = [
        (1, "neutral", 1, 1, 1),
        (1, "overbought", 2, 1, 0.5),
        (1, "oversold", 2, 0, 0),
    ]
    assert_rows(drop_rates.drop_rate_by_rsi_band(closes, [1], window=2), expected)


def test_drop_rate_by_threshold(closes):
    # The price drops are 8.3%, 9.1% and 3%.
    expected = [
        (1, 2020, 2, 6, 3, 0.5),
        (1, 2020, 9, 6, 1, 1 / 6),
        (1, 2020, 10, 6, 0, 0),
    ]
    assert_rows(drop_rates.drop_rate_by_threshold(closes, [1], [2, 9, 10]), expected)


def test_candidate_outcomes(spark, closes):
    candidates_df = create_small_df(
        spark,
        [("A", day(offset), 1) for offset in (0, 3, 3, 6, 20)],
        SCHEMAS["drop_candidates"],
    )
    expected = [(1, date(2020, 1, 1), 4, 3, 2, 1, 0.5, (100 / 11 - 10) / 2)]
    assert_rows(drop_rates.candidate_outcomes(closes, candidates_df), expected)


def test_class_balance(closes):
    assert_rows(datasets.class_balance(closes, [1]), [(1, 2, 1, 2)])


def test_time_split(closes):
    # Five bars have a label at horizon 2, so the test set starts at bar 3. Bars 1 and 2 are purged because
    # their labels are not known before then.
    expected = [(1, "purged"), (2, "purged"), (3, "test"), (4, "test"), (5, "test")]
    assert_rows(splits.time_split(closes, [2]).select("bar_id", "split"), expected)
    assert_rows(
        splits.time_split(closes, [1]).groupBy("split").count(),
        [("purged", 1), ("test", 3), ("train", 2)],
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (score_logs.flagged_count, [(1, "forest", 2, 1, 1), (1, "network", 5, 3, 2)]),
        (
            score_logs.classifier_auc,
            [(1, "forest", 1, 1, 1), (1, "network", 3, 2, 4.5 / 6)],
        ),
        (
            score_logs.precision_by_symbol,
            [
                (1, "forest", "A", 2, 1, 1, 1, 1, 1, 2),
                (1, "network", "A", 3, 2, 3, 2, 2 / 3, 1, 1),
                (1, "network", "B", 2, 1, 0, 0, 0, 0, 0),
            ],
        ),
        (
            score_logs.probability_calibration,
            [
                (1, "forest", 6, 2, 0.525, 0.5),
                (1, "network", 5, 2, 0.45, 0.5),
                (1, "network", 7, 1, 0.65, 0),
                (1, "network", 10, 2, 0.95, 1),
            ],
        ),
    ],
)
def test_report_on_logged_scores(spark, logs, query, expected):
    assert_rows(query(spark, logs), expected)


def test_metrics_by_horizon(spark, logs):
    expected = [
        ("classification", "precision", "forest", 1, None, None),
        ("classification", "precision", "network", 0.6, None, None),
        ("regression", "r2", "linear", None, 1 - 2.5 / 25, None),
    ]
    assert_rows(
        score_logs.metrics_by_horizon(spark, logs).filter(
            "metric IN ('precision', 'r2')"
        ),
        expected,
    )


def test_flags_three_for_two_stock_split_and_out_of_range_open(spark):
    bars_pdf = numbered(make_series("A", [90, 60, 58]))
    bars_pdf.loc[2, "open"] = 59.5
    invalid_df = cleaning.find_invalid_bars(make_bars_df(spark, bars_pdf)).select(
        "bar_id", "problem"
    )
    assert_rows(invalid_df, [(2, "price_jump"), (3, "outside_range")])


def test_trading_days_use_latest_valid_time_zone(spark):
    bars_pdf = numbered(make_series("A", [1, 2, 3]), make_series("B", [4]))
    bars_pdf["ts"] = [day(0).replace(hour=hour) for hour in (13, 14, 22, 22)]
    listings = [
        (1, "A", "Europe/Berlin"),
        (2, "A", "Asia/Tokyo"),
        (3, "A", "Nowhere"),
        (4, "A", ""),
        (5, "B", None),
    ]
    daily_df = resampling.resample_by_trading_day(
        make_bars_df(spark, bars_pdf),
        create_small_df(spark, listings, SCHEMAS["symbol_markets"]),
    )
    expected = [
        (1, 1, date(2020, 1, 1), "Asia/Tokyo"),
        (2, 3, date(2020, 1, 2), "Asia/Tokyo"),
    ]
    assert_rows(
        daily_df.select("open", "close", "trading_day", "time_zone"),
        [*expected, (4, 4, date(2020, 1, 1), "UTC")],
    )
