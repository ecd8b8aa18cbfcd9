"""Tests for lookup joins, staging and aggregation over cached blocks."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from downdraft.plans import blocks
from downdraft.plans.concurrency import run_concurrently
from downdraft.plans.joins import BROADCAST_BYTES_SETTING, LookupTable
from downdraft.plans.staging import (
    create_scratch_folder,
    scratch_scope,
    shared_folder,
    create_small_df,
    stage,
)
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_lookup_matches_inner_join_with_and_without_broadcast(
    spark, short_ranges, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES_SETTING, broadcast_bytes)
    skewed_df = spark.range(900).selectExpr(
        "CASE WHEN id < 400 THEN 7 WHEN id < 890 THEN id % 50 END AS key", "id"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "id * id AS fact")
    lookup = LookupTable.build(lookup_df, "key")
    assert lookup.n_rows == 40
    assert_same_rows(lookup.attach(skewed_df), skewed_df.join(lookup_df, "key"))


@pytest.mark.parametrize("broadcast_bytes", [1_000, 10**6])
def test_derived_lookup_inherits_broadcast_eligibility(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES_SETTING, broadcast_bytes)
    source = LookupTable.build(
        spark.range(10).selectExpr("id", "repeat(string(id), 500) AS name"), "id"
    )
    derived = source.derive(source.table.where("id < 5").select("name"), "name")
    assert derived.keys == ["name"]
    assert derived.fits_broadcast == source.fits_broadcast == (broadcast_bytes > 5_000)


def test_empty_lookup_returns_no_rows(spark):
    lookup = LookupTable.build(
        create_small_df(spark, [], "id bigint, fact string"), "id"
    )
    assert lookup.attach(spark.range(5)).count() == 0


def test_stage_writes_to_shared_folder(spark):
    folder = shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in stage(spark.range(3)).inputFiles())


def test_scratch_scope_cleans_up_only_its_own_folders_on_failure(spark):
    def create_folder() -> Path:
        return Path(urlparse(create_scratch_folder(spark)).path)

    existing_folder = create_folder()
    with pytest.raises(KeyError), scratch_scope():
        scoped_folders = [
            create_folder(),
            *run_concurrently(spark, {"in a thread": create_folder}).values(),
        ]
        assert all(folder.exists() for folder in scoped_folders)
        raise KeyError
    assert [
        folder.exists()
        for folder in (existing_folder, *scoped_folders, create_folder())
    ] == [True, False, False, True]


def test_evicted_blocks_are_recomputed_with_same_rows_and_order(spark, bars):
    def compute_checksum(block_id: int, matrix: np.ndarray) -> list[np.ndarray]:
        return [(block_id + np.arange(len(matrix))) @ matrix]

    with blocks.RowBlocks(
        bars, F.array("close", "open"), bars.count()
    ) as cached_blocks:
        expected = cached_blocks.sum(compute_checksum)
        spark.catalog.clearCache()
        np.testing.assert_array_equal(cached_blocks.sum(compute_checksum), expected)


def test_tree_aggregation_counts_each_row_once_and_is_deterministic(bars, monkeypatch):
    monkeypatch.setattr(blocks, "LARGEST_BLOCK_ROWS", 150)
    monkeypatch.setattr(blocks, "MAX_PARTITIONS", 11)
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    expected = bars.select("close", "open").toPandas().to_numpy()

    def aggregate_blocks(df):
        with blocks.RowBlocks(
            df, F.array("close", "open"), len(expected)
        ) as cached_blocks:
            return cached_blocks.sum(
                lambda block_id, matrix: [np.array([1, len(matrix)]), matrix.T @ matrix]
            )

    counts, gram_matrix = aggregate_blocks(bars)
    assert counts.tolist() == [blocks.block_count(len(expected)), len(expected)]
    np.testing.assert_allclose(gram_matrix, expected.T @ expected)
    assert (aggregate_blocks(bars.repartition(5, "close"))[1] == gram_matrix).all()
