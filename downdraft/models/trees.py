"""Train bagged decision trees level by level from histograms of binned features.

Each Spark job expands all trees. Tasks build partial histograms by tree, node, feature and bin. These
are shuffled by tree and node and then merged, so only the best splits are collected to the driver.

Splits minimise the squared error. For binary labels that is half the Gini impurity, so the same
criterion works for regression and classification.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from downdraft.models.base import ModelOptions
from downdraft.plans.blocks import RowBlocks

NODES_PER_GROUP = 128
# The top levels have so few nodes that evaluating each split on a whole column is faster than per-row lookups.
TOP_LEVELS = 5

# Inverse CDF of Poisson(1): maps a uniform 16-bit integer to a row's count in the bootstrap sample.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)

_HISTOGRAMS_SCHEMA = "tree bigint, first bigint, part bigint, cells binary"
_SPLITS_SCHEMA = "tree bigint, node bigint, mean double, feature bigint, cut bigint, left_mean double, right_mean double"

# A block's bin indices, with shape (features, rows), and its targets.
BinnedRows = tuple[np.ndarray, np.ndarray]


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays, indexed by node in breadth-first order.

    A row is routed to node ``left``, or to ``left + 1`` if its ``feature`` exceeds the threshold ``cut``.
    A leaf points to itself and has a threshold that no value exceeds.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    mean: np.ndarray
    depth: np.ndarray

    def leaves_of(self, columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the leaf index for the given rows of a contiguous (features, rows) matrix."""
        top_nodes = np.broadcast_to(
            self._descend(columns, 0, TOP_LEVELS), columns.shape[1]
        )
        feature_offsets = self.feature * columns.shape[1]
        nodes = top_nodes.take(rows).astype(rows.dtype)
        for _ in range(TOP_LEVELS, self.depth[-1]):
            goes_right = columns.take(
                feature_offsets.take(nodes) + rows
            ) > self.cut.take(nodes)
            nodes = self.left.take(nodes)
            nodes += goes_right
        return nodes

    def _descend(
        self, columns: np.ndarray, node: int, levels: int
    ) -> np.ndarray | np.uint8:
        """Return the node each row reaches ``levels`` below ``node``. Node indices in the top levels fit in a byte."""
        left = int(self.left[node])
        if not levels or left == node:
            return np.uint8(node)
        left_nodes, right_nodes = (
            self._descend(columns, child, levels - 1) for child in (left, left + 1)
        )
        goes_right = columns[self.feature[node]] > self.cut[node]
        return left_nodes + goes_right.view(np.uint8) * (right_nodes - left_nodes)


def bin_dtype(options: ModelOptions) -> np.dtype:
    return np.min_scalar_type(options.max_bins - 1)


def grow_trees(
    blocks: RowBlocks, n_features: int, max_features: int, options: ModelOptions
) -> list[Tree]:
    """Train trees on blocks of ``BinnedRows``, sampling ``max_features`` features per split. Thresholds are bin indices."""
    node_bytes = max_features * options.max_bins * np.dtype(complex).itemsize
    max_nodes = max(options.split_memory_mb * 2**20 // node_bytes, 1)
    trees = [
        _make_leaves(0, np.array([math.nan]), np.array([0]), options)
        for _ in range(options.trees)
    ]
    open_nodes = [range(1)] * options.trees
    while any(open_nodes):
        splits = _HistogramPass(
            trees, open_nodes, n_features, max_features, options
        ).run(blocks)
        trees = [
            _apply_splits(tree, splits.filter(pc.field("tree") == i), options)
            for i, tree in enumerate(trees)
        ]
        open_nodes = [
            range(
                processed.stop,
                min(
                    processed.stop + max_nodes,
                    np.count_nonzero(tree.depth < options.max_depth),
                ),
            )
            for tree, processed in zip(trees, open_nodes, strict=True)
        ]
    # A tiny dataset can yield an empty bootstrap sample. Drop those trees, since they cannot predict.
    return [tree for tree in trees if not math.isnan(tree.mean[0])]


@dataclass(frozen=True)
class _HistogramPass:
    """A single pass over the data that builds histograms and finds splits for the open nodes.

    Histogram cells are complex numbers, so one addition updates both the row count (real) and target sum (imaginary).
    """

    trees: Sequence[Tree]
    open_nodes: Sequence[range]
    n_features: int
    n_tried: int
    options: ModelOptions

    def run(self, blocks: RowBlocks) -> pa.Table:
        """Return the best split for each non-empty open node. ``feature`` is -1 if no split has positive gain."""

        def find_best_splits(partials: pa.Table) -> pa.Table:
            return self._best_splits(partials)

        histograms_df = blocks.map_partitions(self._histograms, _HISTOGRAMS_SCHEMA)
        groups = histograms_df.repartition(blocks.partitions, "tree", "first").groupBy(
            "tree", "first"
        )
        return (
            groups.applyInArrow(find_best_splits, _SPLITS_SCHEMA)
            .toArrow()
            .sort_by("node")
        )

    def _tried(self, tree_idx: int) -> np.ndarray:
        """Sample the candidate features for each open node of a tree, sorted by feature index."""
        nodes = self.open_nodes[tree_idx]
        random_keys = np.random.default_rng(
            [self.options.seed, 0, tree_idx, nodes.start]
        ).random((len(nodes), self.n_features))
        return np.sort(random_keys.argsort(axis=1)[:, : self.n_tried], axis=1)

    def _histograms(
        self, partition_id: int, blocks: Iterable[tuple[int, BinnedRows]]
    ) -> Iterator[pa.RecordBatch]:
        blocks = list(blocks)
        # In row-major layout, one lookup fetches a row's bins for all features.
        row_major_blocks = [bins.T.copy() for _, (bins, _) in blocks]
        for tree_idx, nodes in enumerate(self.open_nodes):
            if not nodes:
                continue
            histogram = self._histogram(tree_idx, blocks, row_major_blocks)
            records = []
            for start in range(0, len(nodes), NODES_PER_GROUP):
                cells = (
                    histogram[:, start : start + NODES_PER_GROUP].swapaxes(0, 1).ravel()
                )
                if cells.real.any():
                    records.append(
                        {
                            "tree": tree_idx,
                            "first": nodes[start],
                            "part": partition_id,
                            "cells": pack_histogram(cells),
                        }
                    )
            if records:
                yield pa.RecordBatch.from_pylist(records)

    def _histogram(
        self,
        tree_idx: int,
        blocks: Sequence[tuple[int, BinnedRows]],
        row_major_blocks: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Build the histogram of a tree's bootstrap sample, with shape (candidate features, open nodes, bins)."""
        nodes = self.open_nodes[tree_idx]
        candidate_features = self._tried(tree_idx).T.copy()
        n_bins = self.options.max_bins
        histogram = np.zeros((self.n_tried, len(nodes) * n_bins), complex)
        index_dtype = np.min_scalar_type(len(nodes) * n_bins - 1)
        for (block_id, (bins, targets)), row_major_bins in zip(
            blocks, row_major_blocks, strict=True
        ):
            rng = np.random.default_rng([self.options.seed, 1, tree_idx, block_id])
            sample_counts = _POISSON_LOOKUP.take(
                rng.integers(len(_POISSON_LOOKUP), size=len(targets), dtype=np.uint16)
            )
            rows = np.flatnonzero(sample_counts > 0)
            node_offsets = self.trees[tree_idx].leaves_of(bins, rows) - nodes.start
            is_open = (node_offsets >= 0) & (node_offsets < len(nodes))
            if not is_open.all():
                rows, node_offsets = rows[is_open], node_offsets[is_open]
            increments = np.empty(len(rows), complex)
            cell_offsets = (node_offsets * n_bins).astype(index_dtype)
            increments.real = sample_counts.take(rows)
            increments.imag = increments.real * targets.take(rows)
            if self.n_tried == self.n_features:
                candidate_bins = row_major_bins.take(rows, axis=0).T
            else:
                candidate_bins = (
                    bins.take((features * len(targets)).take(node_offsets) + rows)
                    for features in candidate_features
                )
            for cells, row_bins in zip(histogram, candidate_bins, strict=True):
                np.add.at(cells, (cell_offsets + row_bins).astype(np.intp), increments)
        return histogram.reshape(self.n_tried, len(nodes), n_bins)

    def _best_splits(self, partials: pa.Table) -> pa.Table:
        tree_idx = partials["tree"][0].as_py()
        first_node = partials["first"][0].as_py()
        nodes = np.arange(
            first_node,
            min(first_node + NODES_PER_GROUP, self.open_nodes[tree_idx].stop),
        )
        counts, sums = np.zeros((2, len(nodes), self.n_tried, self.options.max_bins))
        for packed in partials.sort_by("part")["cells"]:
            cell_indices, partial_counts, partial_sums = unpack_histogram(
                packed.as_buffer()
            )
            counts.ravel()[cell_indices] += partial_counts
            sums.ravel()[cell_indices] += partial_sums

        n_left = counts.cumsum(axis=2)
        left_sums = sums.cumsum(axis=2)
        n_right = n_left[..., -1:] - n_left
        right_sums = np.zeros_like(sums)
        right_sums[..., -2::-1] = sums[..., :0:-1].cumsum(axis=2)
        left_means = left_sums / np.maximum(n_left, 1)
        right_means = right_sums / np.maximum(n_right, 1)
        gains = n_left * n_right * (left_means - right_means) ** 2
        best_candidates, thresholds = np.divmod(
            gains.reshape(len(nodes), -1).argmax(axis=1), self.options.max_bins
        )
        best_idx = nodes - first_node, best_candidates, thresholds
        features = self._tried(tree_idx)[
            nodes - self.open_nodes[tree_idx].start, best_candidates
        ]
        return pa.table(
            {
                "tree": np.full(len(nodes), tree_idx),
                "node": nodes,
                "mean": left_means[:, 0, -1],
                "feature": np.where(gains[best_idx] > 0, features, -1),
                "cut": thresholds,
                "left_mean": left_means[best_idx],
                "right_mean": right_means[best_idx],
            }
        )


def pack_histogram(cells: np.ndarray) -> bytes:
    """Serialize a histogram sparsely, using one bit per empty cell, since most cells of deep nodes are empty."""
    nonempty_mask = cells.real > 0
    nonempty_cells = cells.compress(nonempty_mask)
    counts = nonempty_cells.real.astype(
        np.min_scalar_type(int(nonempty_cells.real.max()))
    )
    return pickle.dumps(
        (np.packbits(nonempty_mask), counts, nonempty_cells.imag.copy())
    )


def unpack_histogram(
    packed: bytes | pa.Buffer,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize a histogram into the indices, row counts and target sums of its non-empty cells."""
    nonempty_mask, counts, sums = pickle.loads(packed)
    return np.flatnonzero(np.unpackbits(nonempty_mask).view(bool)), counts, sums


def _make_leaves(
    first_node: int, means: np.ndarray, depths: np.ndarray, options: ModelOptions
) -> Tree:
    last_bins = np.full(len(means), options.max_bins - 1, bin_dtype(options))
    return Tree(
        np.zeros(len(means), int),
        last_bins,
        first_node + np.arange(len(means)),
        means,
        depths,
    )


def _apply_splits(tree: Tree, splits: pa.Table, options: ModelOptions) -> Tree:
    """Return a copy of the tree with two new leaves under each node whose split has positive gain."""
    valid_splits = splits.filter(pc.field("feature") >= 0).select(
        ["node", "feature", "cut", "left_mean", "right_mean"]
    )
    nodes, features, thresholds, *means = (
        column.to_numpy() for column in valid_splits.columns
    )
    leaves = _make_leaves(
        len(tree.left),
        np.column_stack(means).ravel(),
        np.repeat(tree.depth[nodes] + 1, 2),
        options,
    )
    new_tree = Tree(*map(np.concatenate, zip(tree, leaves, strict=True)))
    new_tree.feature[nodes], new_tree.cut[nodes], new_tree.left[nodes] = (
        features,
        thresholds,
        leaves.left[::2],
    )
    new_tree.mean[splits["node"].to_numpy()] = splits["mean"].to_numpy()
    return new_tree
