"""Extract language-independent numeric features for every node in a batch of DOM trees."""

from __future__ import annotations

import numpy as np

from downdraft.llm.batches import offsets_to_parent_indices
from downdraft.llm.dom import HINTS, KINDS, DomTrees

_SENTENCE_PUNCTUATION = ".,!?\N{IDEOGRAPHIC FULL STOP}"


class NodeTable:
    """A columnar view of the nodes in a non-empty batch, with subtree sums and ancestor lookups."""

    def __init__(self, trees: DomTrees):
        parent, depth, kind, hints, self.texts, link_chars = zip(
            *trees.nodes, strict=True
        )
        self.parent, self.depth, self._kind, self._hints = map(
            np.array, (parent, depth, kind, hints)
        )
        self.offsets = np.array(trees.offsets)
        self.index = np.arange(len(parent))
        self.root = self.offsets[offsets_to_parent_indices(self.offsets)]
        self.own_chars = np.array(list(map(len, self.texts)))
        self.own_link_chars = np.array(link_chars)
        last_child = self.index.copy()
        np.maximum.at(last_child, self.parent, self.index)
        self.end = _follow(last_child) + 1

    def is_kind(self, *names: str) -> np.ndarray:
        return np.isin(self._kind, [list(KINDS).index(name) for name in names])

    def has_hint(self, *names: str) -> np.ndarray:
        return self._hints & sum(1 << list(HINTS).index(name) for name in names) > 0

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def children_sum(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.parent, values * (self.parent != self.index), len(self.index)
        )

    def sum_before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of ``values`` within each page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.root]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, falling back to its root."""
        return _follow(np.where(mask, self.index, self.parent))

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the highest-scoring node on its page, breaking ties by document order."""
        return np.lexsort((-scores, self.root))[self.root]

    def contains(self, outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
        return (outer <= inner) & (inner < self.end[outer])

    def names_furniture(self) -> np.ndarray:
        """Return a mask of elements whose tag or attributes suggest boilerplate."""
        has_boilerplate_tag = self.is_kind("header", "margin", "form") & (
            self.own_chars == 0
        )
        return has_boilerplate_tag | self.has_hint(
            *(name for name in HINTS if name != "content")
        )

    def has_headline(self) -> np.ndarray:
        return self.subtree_sum(self.is_kind("headline")) > 0

    def in_furniture(self) -> np.ndarray:
        """Return a mask of nodes in boilerplate elements. Elements with a headline may wrap the article and don't count."""
        return self.nearest(self.names_furniture() & ~self.has_headline()) != self.root


def _follow(pointers: np.ndarray) -> np.ndarray:
    """Resolve each pointer chain to its final node by pointer jumping."""
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return pointers


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def node_features(nodes: NodeTable) -> np.ndarray:
    """Return one feature row per node. Text blocks also get the features of their parent element."""
    is_text = nodes.own_chars > 0
    element = np.where(is_text, nodes.parent, nodes.index)
    chars = nodes.subtree_sum(nodes.own_chars)
    density = _density_features(nodes, chars)
    context = [
        *_markup_features(nodes, chars),
        *_sibling_features(nodes, chars),
        *_position_features(nodes, chars),
    ]
    parent_density = [values[nodes.parent[element]] for values in density]
    return np.array(
        [is_text, *density, *parent_density, *(values[element] for values in context)],
        np.float32,
    ).T


def _density_features(nodes: NodeTable, chars: np.ndarray) -> list[np.ndarray]:
    """Compute each subtree's text length, text density per node and per block, and link and punctuation density."""
    punctuation_counts = np.array(
        [
            sum(map(text.count, _SENTENCE_PUNCTUATION)) if text else 0
            for text in nodes.texts
        ]
    )
    return [
        chars,
        _ratio(chars, chars[nodes.root]),
        _ratio(chars, nodes.end - nodes.index),
        _ratio(chars, nodes.subtree_sum(nodes.own_chars > 0)),
        _ratio(nodes.subtree_sum(nodes.own_link_chars), chars),
        _ratio(nodes.subtree_sum(punctuation_counts), chars),
    ]


def _markup_features(nodes: NodeTable, chars: np.ndarray) -> list[np.ndarray]:
    """Compute features from the tags and attribute keywords of each element and its ancestors."""
    has_headline = nodes.has_headline()
    nearest_boilerplate = nodes.nearest(nodes.names_furniture())
    nearest_content = nodes.nearest(
        (nodes.is_kind("article") | nodes.has_hint("content"))
        & ~nodes.names_furniture()
    )
    return [
        *(nodes.is_kind(name) for name in KINDS),
        *(nodes.has_hint(name) for name in HINTS),
        nearest_boilerplate != nodes.root,
        nodes.in_furniture(),
        _ratio(chars[nearest_boilerplate], chars[nodes.root]),
        nearest_content != nodes.root,
        (nearest_content != nodes.root) & has_headline[nearest_content],
        np.sign(nearest_content - nearest_boilerplate),
        nodes.nearest(nodes.is_kind("article")) != nodes.root,
        has_headline,
    ]


def _sibling_features(nodes: NodeTable, chars: np.ndarray) -> list[np.ndarray]:
    """Compute features that compare each element with its siblings."""
    n_siblings = nodes.children_sum(chars > 0)[nodes.parent]
    char_offsets = nodes.sum_before(nodes.own_chars)
    return [
        n_siblings,
        _ratio(chars, chars[nodes.parent]),
        _ratio(chars * n_siblings, chars[nodes.parent]),
        _ratio(char_offsets - char_offsets[nodes.parent], chars[nodes.parent]),
        _ratio(
            nodes.children_sum(nodes.is_kind("paragraph") & (chars > 0))[nodes.parent],
            n_siblings,
        ),
    ]


def _position_features(nodes: NodeTable, chars: np.ndarray) -> list[np.ndarray]:
    """Compute each element's position relative to the page, the headline and the container with the most body text."""
    is_headline = nodes.is_kind("headline") & (nodes.own_chars == 0)
    is_prose = nodes.is_kind(
        "paragraph", "headline", "heading", "quote", "list", "item"
    ) | (nodes.own_chars > 0)
    container = nodes.nearest(~is_prose)
    text_scores = (nodes.own_chars - nodes.own_link_chars) * np.where(
        nodes.in_furniture(), 0.001, 1
    )
    main_container = nodes.best_of_page(
        np.bincount(container, text_scores, len(container))
    )
    headline_ancestor = nodes.nearest(nodes.has_headline())
    article_root = headline_ancestor[main_container]
    common_ancestor = nodes.nearest(nodes.contains(nodes.index, main_container))
    return [
        nodes.depth,
        _ratio(nodes.sum_before(nodes.own_chars), chars[nodes.root]),
        nodes.subtree_sum(is_headline)[nodes.root]
        - nodes.sum_before(is_headline)
        - nodes.subtree_sum(is_headline),
        nodes.depth[container] - nodes.depth[headline_ancestor[container]],
        container == main_container,
        nodes.contains(main_container, nodes.index),
        nodes.contains(article_root, nodes.index) & (article_root != nodes.root),
        nodes.depth - nodes.depth[common_ancestor],
        nodes.depth[main_container] - nodes.depth[common_ancestor],
        np.sign(nodes.index - main_container),
    ]
