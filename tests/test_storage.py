"""Stored tables, candidates and their versions."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from downdraft.plans.joins import BROADCAST_BYTES_SETTING
from downdraft.plans.staging import create_small_df
from downdraft.sources import stored_table
from downdraft.sources.stored_table import StoredTable
from downdraft.sources.versions import VersionLog, find_unused_folders
from tests.comparing import physical_plan
from tests.measuring import task_totals


def make_key_value_df(spark, values: dict):
    return create_small_df(spark, values.items(), "key int, value string").coalesce(1)


def test_publish_increments_version_and_updates_latest(spark, tmp_path):
    version_log = VersionLog(spark, f"{tmp_path}/not/there/yet")
    with pytest.raises(FileNotFoundError):
        version_log.require_latest()
    for version in range(1, 11):
        version_log.publish({"number": version})
        assert (version_log.count(), version_log.latest()) == (
            version,
            {"number": version},
        )


@pytest.mark.parametrize(
    "base_rows", [1, 5000], ids=["into a new base", "into one change set"]
)
def test_compaction_preserves_upserts(spark, tmp_path, monkeypatch, base_rows):
    monkeypatch.setattr(stored_table, "MAX_CHANGE_SETS", 2)
    table = StoredTable(spark, str(tmp_path), ["key"])
    expected = {key: f"base {key}" for key in range(base_rows)}
    table.merge(make_key_value_df(spark, expected))
    for upserts in {1: "a", 2: "a"}, {2: None, -1: "b"}, {3: "c"}, {1: "d"}:
        assert dict(table.merge(make_key_value_df(spark, upserts)).collect()) == upserts
        expected |= upserts
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert len(table.read().inputFiles()) <= 3


@pytest.mark.parametrize(
    "base_rows", [9, 5000], ids=["into a new base", "into one change set"]
)
def test_compaction_preserves_series_tail_overwrites_and_deletes(
    spark, tmp_path, monkeypatch, base_rows
):
    def make_series_df(rows: list[tuple]):
        return create_small_df(
            spark, rows, "name string, time int, value string"
        ).coalesce(1)

    monkeypatch.setattr(stored_table, "MAX_CHANGE_SETS", 2)
    table = StoredTable(spark, str(tmp_path), ["name"], ["time"])
    expected = [
        (name, time, f"base {time}") for name in "abcd" for time in range(base_rows)
    ]
    table.merge(make_series_df(expected))
    merges = [
        ([("a", 5, "first"), ("a", 7, "first")], [("b", 4, None)]),
        ([("a", 7, None), ("new", 1, "second")], [("c", -1, None)]),
        ([("b", 8, "third")], []),
        ([("a", 3, "fourth")], [("a", 2, None), ("new", 2, None), ("absent", 0, None)]),
    ]
    for upserts, deletes in merges:
        table.merge(make_series_df(upserts), make_series_df(deletes))
        for name, start, _ in upserts + deletes:
            expected = [row for row in expected if row[0] != name or row[1] < start]
        expected += upserts
        assert sorted(
            map(tuple, StoredTable(spark, str(tmp_path)).read().collect())
        ) == sorted(expected)
    assert len(VersionLog(spark, str(tmp_path)).latest()["folders"]) == (
        2 if base_rows == 9 else 3
    )
    assert "Exchange hashpartitioning" not in physical_plan(table.read())


def test_long_series_is_not_shuffled_when_broadcast_is_disabled(
    spark, tmp_path, configure, short_ranges
):
    df = spark.range(3000).selectExpr(
        "IF(id < 2000, 'hot', string(id % 50)) AS name", "id AS time", "0 AS value"
    )
    table = StoredTable(spark, str(tmp_path), ["name"], ["time"])
    table.replace(df)
    table.merge(df.filter("time >= 1990").withColumn("value", F.lit(1)))
    configure(BROADCAST_BYTES_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    current_df = table.read()
    with task_totals(spark) as task_metrics:
        actual = current_df.collect()
    assert sorted(map(tuple, actual)) == sorted(
        (*row[:2], int(row.time >= 1990)) for row in df.collect()
    )
    short_series_rows, position_rows = 2 * 1000, 51
    assert task_metrics["shuffled"] == short_series_rows + position_rows


@pytest.mark.parametrize(
    "base_rows", [9, 5000], ids=["into a new base", "into one change set"]
)
def test_stored_series_tails_stay_current_after_merges_and_compaction(
    spark, tmp_path, monkeypatch, base_rows
):
    def make_series_df(name: str, times: range, value: int):
        return create_small_df(
            spark,
            [(name, time, value) for time in times],
            "name string, time int, value int",
        )

    monkeypatch.setattr(stored_table, "MAX_CHANGE_SETS", 2)
    table = StoredTable(spark, str(tmp_path), ["name"], ["time"], end_rows=3)
    table.replace(
        make_series_df("a", range(-base_rows, 0), 0).union(
            make_series_df("b", range(-base_rows, 0), 0)
        )
    )
    merges = [
        ("a", range(-5, 1)),
        ("new", range(2)),
        ("a", range(2)),
        ("a", range(2, 3)),
    ]
    for merge_index, (name, times) in enumerate(merges):
        table.merge(make_series_df(name, times, merge_index + 1).coalesce(1))
    expected = [
        ("a", 0, 3),
        ("a", 1, 3),
        ("a", 2, 4),
        *(("b", time, 0) for time in range(-3, 0)),
    ]
    assert sorted(map(tuple, table.ends().collect())) == [
        *expected,
        ("new", 0, 2),
        ("new", 1, 2),
    ]


def test_failed_write_leaves_table_and_unrelated_files_unchanged(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    table = StoredTable(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, {1: "first"}), source="first")
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(1).select(
                F.lit(2).alias("key"),
                F.raise_error("stop").cast("string").alias("value"),
            )
        )
    assert (dict(table.read().collect()), table.facts()) == (
        {1: "first"},
        {"source": "first"},
    )

    table.replace(make_key_value_df(spark, {2: "second"}))
    assert dict(table.read().collect()) == {2: "second"}
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_only_superseded_folders_are_listed_as_unused(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/nested/table", ["key"])
    table.replace(make_key_value_df(spark, {1: "superseded"}))
    table.replace(make_key_value_df(spark, {1: "base"}))
    table.merge(make_key_value_df(spark, {2: "change"}))
    for name in "v000004-0123abcd", "notes":
        (tmp_path / "nested/table" / name).mkdir()
    assert list(find_unused_folders(spark, str(tmp_path))) == [
        str(path) for path in tmp_path.glob("*/*/v000001-*")
    ]
