"""Tests for histogram-based random forests, using synthetic grids with a known target function."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from downdraft.models.base import ModelOptions
from downdraft.models.forest import fit_forest_classifier, fit_forest_regressor
from downdraft.models.trees import pack_histogram, unpack_histogram
from downdraft.operators.datasets import Dataset
from downdraft.operators.scaling import Scaler, ColumnStats
from downdraft.operators.splits import Split
from tests.comparing import to_pandas


def make_grid_dataset(spark, target_expr: str) -> Dataset:
    key_exprs = "id AS bar_id", "'A' AS symbol", "timestamp(id) AS ts"
    df = spark.range(4000).selectExpr(
        *key_exprs, "id % 10 AS x", "(id div 10) % 10 AS y", "sin(id) AS noise"
    )
    is_train = F.col("bar_id") < 3000
    scaler = Scaler(("x", "y", "noise"), (0.0,) * 3, (1.0,) * 3)
    return Dataset(
        df,
        F.expr(target_expr),
        Split(is_train, ~is_train),
        scaler,
        ColumnStats(3000, 0.5, 0.5),
    )


def test_classifier_trees_are_distinct_and_independent_of_partitioning(spark):
    dataset = make_grid_dataset(spark, "int(x > 6 AND y > 2)")
    options = ModelOptions(trees=8, max_depth=4)
    model = fit_forest_classifier(dataset, options)
    refitted_model = fit_forest_classifier(
        replace(dataset, table=dataset.table.repartition(3, "noise")), options
    )
    assert model.save_parameters("") == refitted_model.save_parameters("")
    assert len({tree.mean[0] for tree in model.trees}) == 8
    assert max(tree.depth.max() for tree in model.trees) <= 4
    predictions = to_pandas(model.transform(dataset.test, "share"))
    assert ((predictions.share > 0.5) == predictions.target).all()


def test_regression_trees_find_exact_splits_with_one_node_per_pass(spark):
    dataset = make_grid_dataset(spark, "IF(x > 6, 8, 0) + IF(y > 2, 1, -1)")
    model = fit_forest_regressor(
        dataset, ModelOptions(trees=3, max_depth=2, max_bins=20_000, split_memory_mb=1)
    )
    for tree in model.trees:
        assert (tree.feature[:3].tolist(), tree.cut[:3].tolist()) == (
            [0, 1, 1],
            [6.5, 2.5, 2.5],
        )
        assert tree.mean[3:].tolist() == [-1, 1, 7, 9]
    predictions = to_pandas(model.transform(dataset.test, "estimate"))
    np.testing.assert_array_equal(predictions.estimate, predictions.target)


def test_histogram_packing_is_lossless_and_uses_one_bit_per_empty_bin():
    histogram = np.zeros(80_001, complex)
    histogram[[3, 80_000]] = 1 + 0.1j, 70_000 - 1e9j
    packed = pack_histogram(histogram)
    assert len(packed) < 11_000
    assert [array.tolist() for array in unpack_histogram(packed)] == [
        [3, 80_000],
        [1, 70_000],
        [0.1, -1e9],
    ]
