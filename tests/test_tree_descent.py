"""Tree traversal is vectorised by column at the top levels and reaches the same leaves as row-by-row traversal."""

from __future__ import annotations

import numpy as np
import pytest

from downdraft.models.trees import Tree


def make_unbalanced_tree(max_depth: int) -> Tree:
    """Build a random tree whose leaves are every fifth node and all nodes at ``max_depth``."""
    rng = np.random.default_rng(0)
    depths = [0]
    nodes = []
    for node, depth in enumerate(depths):
        if depth == max_depth or node % 5 == 4:
            nodes.append((0, 31, node, 0.0, depth))
        else:
            nodes.append(
                (rng.integers(6), rng.integers(8, 24), len(depths), 0.0, depth)
            )
            depths += [depth + 1] * 2
    return Tree(*map(np.array, zip(*nodes, strict=True)))


@pytest.mark.parametrize("kind", [np.uint8, float])
@pytest.mark.parametrize("max_depth", [0, 1, 5, 10])
def test_only_deep_levels_use_per_row_lookups(max_depth, kind):
    class SpyArray(np.ndarray):
        def take(self, indices: np.ndarray) -> np.ndarray:
            lookup_ndims.append(self.ndim)
            return np.asarray(self).take(indices)

    def find_leaf(row: int, node: int = 0) -> int:
        child = tree.left[node] + (columns[tree.feature[node], row] > tree.cut[node])
        return node if child == node else find_leaf(row, child)

    tree = make_unbalanced_tree(max_depth)
    row_indices = np.arange(0, 900, 3)
    lookup_ndims = []
    columns = np.random.default_rng(1).integers(0, 32, (6, 900)).astype(kind)
    assert tree.leaves_of(columns.view(SpyArray), row_indices).tolist() == list(
        map(find_leaf, row_indices)
    )
    assert lookup_ndims.count(2) == max(max_depth - 5, 0)
