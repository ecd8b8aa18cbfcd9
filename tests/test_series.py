"""Window functions and exact ranks over range-partitioned series."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from downdraft.plans import order_statistics
from downdraft.plans.ranges import (
    MAX_RANGES,
    OWNED,
    RANGE_ID,
    GroupSizes,
    KeyRanges,
    Ordering,
    SortKey,
    get_target_range_rows,
)
from downdraft.plans.series import add_series_columns
from downdraft.plans.steps import (
    RollingStddev,
    RollingMean,
    RunningMax,
    RunningSum,
    Shifted,
    get_window_extent,
)
from tests.comparing import assert_same_rows

ORDERING = Ordering("group", ("time", "id"))


def make_skewed_groups(num_rows: int) -> pd.DataFrame:
    """Generate two large groups and many small ones. Most rows in the largest group share one time value."""
    rng = np.random.default_rng(0)
    group = rng.choice(
        ["hot", "warm", *map(str, range(40))], num_rows, p=[0.6, 0.2, *[0.005] * 40]
    )
    time = np.where(
        (group == "hot") & (rng.random(num_rows) < 0.6),
        500,
        rng.integers(0, 1000, num_rows),
    )
    pdf = pd.DataFrame({"group": group, "time": time, "id": rng.permutation(num_rows)})
    return pdf.assign(x=rng.normal(size=num_rows)).sort_values(
        list(ORDERING.columns), ignore_index=True
    )


def table(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.table(pdf))


def decayed(values: pd.Series, decay: float) -> list[float]:
    totals = [0.0]
    for value in values:
        totals.append(decay * totals[-1] + value)
    return totals[1:]


def test_range_partitioned_series_match_unpartitioned_results(spark, short_ranges):
    pdf = make_skewed_groups(3000)
    first_stage = {"back": Shifted("x", -3), "ahead": Shifted("x", 4)}
    first_stage |= {"peak": RunningMax("x"), "slow": RunningSum("x", 0.999)}
    second_stage = {
        "mean": RollingMean("x - back", 9),
        "total": RunningSum("back"),
        "nested": RunningSum("slow", 0.5),
    }
    actual = add_series_columns(
        table(spark, pdf), first_stage, second_stage, ordering=ORDERING
    )

    x = pdf.groupby("group").x
    pdf = pdf.assign(
        back=x.shift(3),
        ahead=x.shift(-4),
        peak=x.cummax(),
        slow=x.transform(decayed, 0.999),
    )
    expected = pdf.assign(
        mean=(pdf.x - pdf.back)
        .groupby(pdf.group)
        .transform(lambda change: change.rolling(9).mean()),
        total=pdf.back.fillna(0).groupby(pdf.group).cumsum(),
        nested=pdf.groupby("group").slow.transform(decayed, 0.5),
    )
    assert_same_rows(actual.select(*expected.columns), expected)


def test_decaying_sums_propagate_outlier_across_many_blocks(spark):
    pdf = pd.DataFrame(
        {
            "group": "a",
            "time": range(2500),
            "id": 0,
            "x": [1e30, *np.sin(np.arange(2499))],
        }
    )
    decays = {"none": 0.0, "fast": 0.01, "medium": 0.9, "slow": 0.97}
    steps = {name: RunningSum("x", decay) for name, decay in decays.items()}
    expected = pdf.assign(
        **{name: decayed(pdf.x, decay) for name, decay in decays.items()}
    )
    actual = add_series_columns(table(spark, pdf), steps, ordering=ORDERING)
    assert_same_rows(actual.select(*expected.columns), expected)


@pytest.mark.parametrize("windows", [[1], [2, 23], [7, 200]])
def test_rolling_statistics_are_numerically_stable_for_large_and_constant_values(
    spark, windows
):
    x = 1e9 + np.random.default_rng(0).normal(size=700)
    x[100:350], x[380], x[400] = 1e9 + 0.1, 1e15, np.nan
    pdf = pd.DataFrame({"group": "a", "time": range(700), "id": 0, "x": x})
    steps = {f"mean_{n}": RollingMean("x", n) for n in windows} | {
        f"sd_{n}": RollingStddev("x", n) for n in windows
    }
    actual = (
        add_series_columns(table(spark, pdf), steps, ordering=ORDERING)
        .toPandas()
        .sort_values("time")
    )
    for n in windows:
        expected_stddev = pdf.x.rolling(n).apply(
            lambda values: (values - values.iloc[0]).std()
        )
        np.testing.assert_allclose(
            actual[f"sd_{n}"].astype(float), expected_stddev, rtol=1e-10
        )
        np.testing.assert_allclose(
            actual[f"mean_{n}"], pdf.x.rolling(n).apply(np.mean, raw=True), rtol=1e-14
        )


def test_rolling_stddev_with_large_window(spark):
    pdf = pd.DataFrame(
        {"group": "a", "time": range(2500), "id": 0, "x": np.sin(np.arange(2500))}
    )
    pdf.loc[100, "x"] = np.nan
    actual = add_series_columns(
        table(spark, pdf), {"sd": RollingStddev("x", 2000)}, ordering=ORDERING
    )
    assert_same_rows(actual, pdf.assign(sd=pdf.x.rolling(2000).std()))


def test_sampled_range_boundaries_split_hot_key_with_sufficient_overlap(spark):
    df = table(spark, make_skewed_groups(60_000))
    ranges = KeyRanges.plan(
        df, ORDERING, GroupSizes.measure(df, ["group"]), rows=2000, before=20, after=5
    )
    assigned_pdf = (
        ranges.assign_with_overlap(df).toPandas().sort_values(list(ORDERING.columns))
    )

    assert sorted(assigned_pdf[assigned_pdf[OWNED]].id) == list(range(60_000))
    assert assigned_pdf.groupby(["group", RANGE_ID]).size().max() < 2 * 2000
    assert len(assigned_pdf) < 1.15 * 60_000
    hot_ranges = assigned_pdf.query("group == 'hot'").groupby(RANGE_ID)
    range_layouts = [
        np.flatnonzero(range_pdf[OWNED]).tolist() + [len(range_pdf)]
        for _, range_pdf in hot_ranges
    ]
    assert all(first_owned >= 20 for first_owned, *_ in range_layouts[1:])
    assert all(
        length - 1 - last_owned >= 5 for *_, last_owned, length in range_layouts[:-1]
    )


@pytest.mark.parametrize("partitions", [8, 20_000, 1_000_000])
def test_range_count_is_bounded_for_large_inputs(spark, configure, partitions):
    configure("spark.sql.shuffle.partitions", partitions)
    assert (
        min(partitions, MAX_RANGES - 1)
        <= 10**13 // get_target_range_rows(spark, 10**13)
        <= MAX_RANGES
    )


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz", "date"])
def test_datetime_types_support_range_partitioning_and_ranking(
    spark, short_ranges, configure, kind
):
    configure("spark.sql.session.timeZone", "America/New_York")
    df = spark.range(900).selectExpr(
        "'a' AS group", f"CAST(date_from_unix_date(int(id)) AS {kind}) AS time", "id"
    )
    numbered_df = add_series_columns(df, {"number": RunningSum("1")}, ordering=ORDERING)
    assert numbered_df.where("number = id + 1").count() == 900
    [median_key] = order_statistics.find_keys_at_rank(
        df, ["time"], {"all": F.lit(True)}, lambda n: n // 2
    ).values()
    assert df.where(SortKey(df, ["time"]).at_most(median_key)).count() == 450


def test_window_extent_accumulates_across_stages():
    stages = [
        {"a": Shifted("x", -1), "b": Shifted("x", 2)},
        {"c": RollingMean("a", 20), "d": RunningMax("x")},
    ]
    assert get_window_extent(stages) == (20, 2)


RANKS = {
    "none": lambda n: 0,
    "first": lambda n: 1,
    "third": lambda n: n // 3 + 1,
    "half": lambda n: n // 2 + 1,
    "last": lambda n: n,
    "beyond": lambda n: n + 1,
}


@pytest.mark.parametrize("rank", RANKS)
@pytest.mark.parametrize(
    ("order", "listed"),
    [(["time"], 200), (["time", "id"], 5000), (["group", "time", "id"], 200)],
)
def test_keys_at_rank_are_exact_with_ties_and_above_collect_limit(
    spark, monkeypatch, order, listed, rank
):
    monkeypatch.setattr(order_statistics, "MAX_LISTED_KEYS", listed)
    pdf = make_skewed_groups(3000)
    conditions = [
        "id >= 0",
        "x > 1",
        "group == 'absent'",
        "group == 'hot'",
        "group == 'warm'",
        "group == '7'",
    ]
    actual = order_statistics.find_keys_at_rank(
        table(spark, pdf), order, {c: F.expr(c) for c in conditions}, RANKS[rank]
    )
    for condition in conditions:
        filtered_pdf = pdf.query(condition).sort_values(order)
        keys = [None, *filtered_pdf[order].itertuples(index=False, name=None), None]
        assert actual[condition] == keys[RANKS[rank](len(filtered_pdf))]
