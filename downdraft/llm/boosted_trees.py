"""Fit gradient-boosted trees with MLlib, and apply them to NumPy rows inside a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from downdraft.plans.staging import create_scratch_folder


@dataclass(frozen=True)
class BoostingOptions:
    n_trees: int = 20
    max_depth: int = 7
    step_size: float = 0.4
    min_leaf_rows: int = 10
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble in flat node arrays. Each leaf holds a weighted prediction and has itself as both children."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row, which is twice MLlib's margin."""
        columns = np.ascontiguousarray(features.T)
        row_indices = np.arange(len(features))
        margin = np.zeros(len(features))
        for root in self.roots:
            nodes = None
            next_nodes = np.full(len(features), root)
            while not np.array_equal(nodes, next_nodes):
                nodes = next_nodes
                goes_right = columns.take(
                    self.feature.take(nodes) * len(row_indices) + row_indices
                ) > self.threshold.take(nodes)
                next_nodes = self.children.take(2 * nodes + goes_right)
            margin += self.value.take(nodes)
        return 2 * margin


def fit_trees(
    train_df: DataFrame,
    options: BoostingOptions = BoostingOptions(),
    path: str | None = None,
) -> BoostedTrees:
    """Fit on a ``features`` array and a 0/1 ``label``. The MLlib model is saved to ``path``, which must not exist."""
    estimator = GBTClassifier(
        maxIter=options.n_trees,
        maxDepth=options.max_depth,
        stepSize=options.step_size,
        minInstancesPerNode=options.min_leaf_rows,
        seed=options.seed,
    )
    path = path or f"{create_scratch_folder(train_df.sparkSession)}/model"
    estimator.fit(
        train_df.select(array_to_vector("features").alias("features"), "label")
    ).save(path)
    return load_trees(train_df.sparkSession, path)


def load_trees(spark: SparkSession, path: str) -> BoostedTrees:
    """Read a saved MLlib model whose features are all continuous."""
    weights = {
        tree_id: weight
        for tree_id, _, weight in spark.read.parquet(f"{path}/treesMetadata").collect()
    }
    nodes = sorted(
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    )
    index_by_node = {(node.treeID, node.id): index for index, node in enumerate(nodes)}
    children = [
        [
            index_by_node.get((node.treeID, child), index)
            for child in (node.leftChild, node.rightChild)
        ]
        for index, node in enumerate(nodes)
    ]
    return BoostedTrees(
        roots=np.array([index_by_node[tree_id, 0] for tree_id in sorted(weights)]),
        feature=np.array([max(node.split.featureIndex, 0) for node in nodes]),
        threshold=np.array(
            [(node.split.leftCategoriesOrThreshold or [0.0])[0] for node in nodes]
        ),
        children=np.array(children),
        value=np.array([node.prediction * weights[node.treeID] for node in nodes]),
    )
