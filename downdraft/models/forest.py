"""Random forests trained on binned features with a configurable maximum depth."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downdraft.conventions import BAR_KEY, CLASSIFICATION, REGRESSION, require_columns
from downdraft.models.base import Model, ModelOptions
from downdraft.models.trees import BinnedRows, Tree, bin_dtype, grow_trees
from downdraft.operators.datasets import TARGET, Dataset
from downdraft.operators.scaling import Scaler
from downdraft.plans.blocks import RowBlocks, to_matrix

# Bin edges are quantiles of a sample of one to two times this many rows. Trees are trained on all rows.
EDGE_SAMPLE_ROWS = 10_000
UNBOUNDED_EDGE = np.finfo(float).max


@dataclass(frozen=True, eq=False)
class BinnedForestModel(Model):
    """A forest that averages its trees' class 1 probabilities or regression predictions.

    The output is null if any feature is missing.
    """

    trees: list[Tree]

    def transform(self, df: DataFrame, output_col: str) -> DataFrame:
        @F.arrow_udf("double")
        def predict_batch(features: pa.Array) -> pa.Array:
            columns = np.minimum(to_matrix(features).T, UNBOUNDED_EDGE, order="C")
            row_indices = np.arange(len(features))
            total = sum(
                tree.mean.take(tree.leaves_of(columns, row_indices))
                for tree in self.trees
            )
            return pa.array(total / len(self.trees), mask=np.isnan(columns).any(axis=0))

        require_columns(df, self.scaler.features)
        return df.withColumn(output_col, predict_batch(self.scaler.scaled_array()))

    def save_parameters(self, path: str) -> dict[str, Any]:
        return {
            "trees": [
                {name: array.tolist() for name, array in tree._asdict().items()}
                for tree in self.trees
            ]
        }

    @classmethod
    def restore(
        cls,
        stage: str,
        name: str,
        scaler: Scaler,
        parameters: dict[str, Any],
        path: str,
    ) -> BinnedForestModel:
        trees = [
            Tree(*(np.array(record[field]) for field in Tree._fields))
            for record in parameters["trees"]
        ]
        return cls(stage, name, scaler, trees)


@dataclass(frozen=True, eq=False)
class ForestModel(Model):
    """A forest in the MLlib format used by existing model stores. See ``BinnedForestModel`` for its output."""

    forest: RandomForestClassificationModel | RandomForestRegressionModel

    def transform(self, df: DataFrame, output_col: str) -> DataFrame:
        require_columns(df, self.scaler.features)
        scored = self.forest.transform(
            df.withColumn("features", array_to_vector(self.scaler.scaled_array()))
        )
        score = (
            vector_to_array(F.col("_forest"))[1]
            if self.stage == CLASSIFICATION
            else F.col("_forest")
        )
        return scored.withColumn(output_col, score).drop("features", "_forest")

    def save_parameters(self, path: str) -> dict[str, Any]:
        self.forest.save(path)
        return {}

    @classmethod
    def restore(
        cls,
        stage: str,
        name: str,
        scaler: Scaler,
        parameters: dict[str, Any],
        path: str,
    ) -> ForestModel:
        model_class = (
            RandomForestClassificationModel
            if stage == CLASSIFICATION
            else RandomForestRegressionModel
        )
        return cls(stage, name, scaler, model_class.load(path))


def fit_forest_classifier(
    dataset: Dataset, options: ModelOptions = ModelOptions()
) -> BinnedForestModel:
    """Fit bootstrapped trees using Gini impurity, considering sqrt(n_features) features per split."""
    return _fit_forest(
        CLASSIFICATION,
        dataset,
        math.ceil(math.sqrt(len(dataset.scaler.features))),
        options,
    )


def fit_forest_regressor(
    dataset: Dataset, options: ModelOptions = ModelOptions()
) -> BinnedForestModel:
    """Fit bootstrapped trees using squared error, considering all features per split."""
    return _fit_forest(REGRESSION, dataset, len(dataset.scaler.features), options)


def _fit_forest(
    stage: str, dataset: Dataset, max_features: int, options: ModelOptions
) -> BinnedForestModel:
    dataset.require_train_rows()
    if options.max_bins < 2:
        raise ValueError(f"a forest needs at least 2 bins, got {options.max_bins}")
    scaler = dataset.scaler.rounded()
    edges = _compute_bin_edges(dataset, scaler, options)
    features_and_target = F.concat(
        scaler.scaled_array(), F.array(F.col(TARGET).cast("double"))
    )
    bin_encoder = partial(_bin_rows, edges, bin_dtype(options))
    with RowBlocks(
        dataset.train, features_and_target, dataset.n_train, encode=bin_encoder
    ) as blocks:
        trees = grow_trees(blocks, len(scaler.features), max_features, options)
    if not trees:
        raise ValueError(
            "no tree has an estimate: the training rows are too few, or their targets not finite"
        )
    trees_with_thresholds = [
        tree._replace(cut=edges[tree.feature, tree.cut]) for tree in trees
    ]
    return BinnedForestModel(stage, "forest", scaler, trees_with_thresholds)


def _compute_bin_edges(
    dataset: Dataset, scaler: Scaler, options: ModelOptions
) -> np.ndarray:
    """Compute each feature's upper bin edges as midpoints between adjacent sampled values.

    The last bin and any unused bins are unbounded.
    """
    stride = max(dataset.n_train // max(EDGE_SAMPLE_ROWS, options.max_bins**2), 1)
    is_sampled = F.pmod(F.xxhash64(*BAR_KEY, F.lit(options.seed)), F.lit(stride)) == 0
    sample = dataset.train.filter(is_sampled).select(scaler.scaled_array()).toArrow()
    edges = np.full((len(scaler.features), options.max_bins), UNBOUNDED_EDGE)
    for feature_edges, column in zip(
        edges, to_matrix(sample[0].combine_chunks()).T, strict=True
    ):
        values, counts = np.unique(column, return_counts=True)
        split_indices = np.arange(len(values) - 1)
        if len(values) > options.max_bins:
            ranks = np.arange(1, options.max_bins) * len(column) / options.max_bins
            split_indices = np.unique(
                (np.searchsorted(counts.cumsum() - counts / 2, ranks) - 1).clip(
                    0, split_indices[-1]
                )
            )
        feature_edges[: len(split_indices)] = (
            values[split_indices] + values[split_indices + 1]
        ) / 2
    return edges


def _bin_rows(edges: np.ndarray, kind: np.dtype, matrix: np.ndarray) -> BinnedRows:
    bins = [
        np.searchsorted(feature_edges[:-1], column)
        for feature_edges, column in zip(edges, matrix.T[:-1], strict=True)
    ]
    return np.array(bins, kind), matrix[:, -1].copy()
