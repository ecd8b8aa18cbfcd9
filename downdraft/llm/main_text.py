"""Extract the main text of web pages by scoring DOM nodes with boosted trees and decoding labels over the DOM tree."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downdraft.llm.batches import apply_in_batches, list_array
from downdraft.llm.boosted_trees import BoostedTrees, BoostingOptions, fit_trees
from downdraft.llm.corpus import TempColumnScope
from downdraft.llm.dom import DomTrees
from downdraft.llm.dom_features import NodeTable, node_features
from downdraft.llm.page_layouts import SyntheticLayout
from downdraft.plans.staging import stage

TRAINING_PARTITIONS = 6


@dataclass(frozen=True)
class TrainingOptions:
    """Training uses at most ``max_pages`` pages of up to ``max_page_bytes``, each augmented with synthetic layouts."""

    max_pages: int = 200
    max_page_bytes: int = 2**19
    layouts_per_page: int = 4
    boosting: BoostingOptions = BoostingOptions()


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add the article ``text`` extracted from each page's ``html``, and its length ``n_chars``, without a shuffle.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are removed. Character
    references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines in document order; ``<br>`` ends a block. Pages that are null, empty or have no article give an
    empty string. Rows are processed independently. Existing ``text`` and ``n_chars`` columns are
    overwritten, and all other columns pass through.

    If no ``model`` is given, one is fitted on these pages with ``fit_extractor``.
    """
    model = model or fit_extractor(pages.select("html"))

    def extract_batch(batch: pa.Array) -> dict[str, list[str]]:
        nodes = NodeTable(DomTrees.of(batch.to_pylist()))
        is_main = decode_tree(
            nodes.parent, nodes.own_chars > 0, model.log_odds(node_features(nodes))
        )
        return {
            "text": [
                "\n".join(compress(nodes.texts[start:end], is_main[start:end]))
                for start, end in pairwise(nodes.offsets)
            ]
        }

    scope = TempColumnScope(pages)
    text = scope.add(
        apply_in_batches(extract_batch, "text string", F.make_valid_utf8("html"))
    ).text
    return scope.result(text=text, n_chars=F.length(text).cast("bigint"))


def decode_tree(
    parent: np.ndarray, is_text: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return a mask of the text blocks selected by the most likely consistent labelling.

    A positive label means that a node contains main text, so an element is selected if and only if at
    least one of its children is. A bottom-up pass computes each subtree's best score given that its root
    is selected. A top-down pass then selects, under each selected node, the best child and every other
    child with a positive score. Parents must precede their children, and a root is its own parent.
    """
    parents = parent.tolist()
    scores = log_odds.tolist()
    text_mask = is_text.tolist()
    child_gains = [0.0] * len(parents)
    best_child_scores = [-np.inf] * len(parents)
    for node in reversed(range(len(parents))):
        if not text_mask[node]:
            scores[node] += child_gains[node] + min(best_child_scores[node], 0)
        if (parent_node := parents[node]) != node:
            child_gains[parent_node] += max(scores[node], 0)
            best_child_scores[parent_node] = max(
                best_child_scores[parent_node], scores[node]
            )
    selected = []
    for node, (parent_node, score) in enumerate(zip(parents, scores, strict=True)):
        selected.append(
            score > 0
            if parent_node == node
            else selected[parent_node]
            and (score > 0 or score == best_child_scores[parent_node])
        )
    return np.array(selected) & is_text


def fit_extractor(
    pages: DataFrame,
    options: TrainingOptions = TrainingOptions(),
    path: str | None = None,
) -> BoostedTrees:
    """Fit the node classifier on a bounded, hash-based sample of pages. The model is saved to ``path`` if given.

    Labels come from the ``main_text`` column if it exists and is not null. Otherwise they are inferred
    from the page's ``article`` or ``main`` element, if any. Each sampled article is also rendered in
    synthetic layouts with known labels; unlabelled pages only supply text for those layouts.
    """
    main_text = (
        F.col("main_text")
        if "main_text" in pages.columns
        else F.lit(None).cast("string")
    )
    eligible = pages.filter(F.octet_length("html") <= options.max_page_bytes)
    eligible = eligible.select(
        F.make_valid_utf8("html").alias("html"), main_text.alias("main_text")
    )
    sample = (
        eligible.orderBy(F.col("main_text").isNull(), F.xxhash64("html"))
        .limit(options.max_pages)
        .toArrow()
    )
    padding = pa.nulls(options.max_pages - len(sample), pa.string())
    sample = pa.concat_tables(
        [sample, pa.table([padding, padding], schema=sample.schema)]
    )
    sample = sample.append_column("number", pa.array(range(len(sample))))

    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                yield from _generate_training_examples(
                    **page, n_layouts=options.layouts_per_page
                )

    sample_df = (
        pages.sparkSession.createDataFrame(sample)
        .repartition(TRAINING_PARTITIONS)
        .sortWithinPartitions("number")
    )
    examples = stage(
        sample_df.mapInArrow(label_nodes, "features array<float>, label double")
    )
    return fit_trees(examples, options.boosting, path)


def _generate_training_examples(
    html: str | None, main_text: str | None, number: int, n_layouts: int
) -> Iterator[pa.RecordBatch]:
    nodes = NodeTable(DomTrees.of([html]))
    is_main = (
        _semantic_article_mask(nodes)
        if main_text is None
        else _matching_text_mask(nodes, main_text.split("\n"))
    )
    if main_text is not None or is_main.any():
        yield _build_labelled_batch(nodes, is_main)
    blocks = list(
        compress(
            nodes.texts,
            is_main if is_main.any() else nodes.own_chars > 2 * nodes.own_link_chars,
        )
    )
    for seed in range(number * n_layouts, (number + 1) * n_layouts):
        layout = SyntheticLayout(blocks, seed)
        layout_nodes = NodeTable(DomTrees.of([layout.html()]))
        yield _build_labelled_batch(
            layout_nodes, _matching_text_mask(layout_nodes, layout.blocks)
        )


def _matching_text_mask(nodes: NodeTable, blocks: list[str]) -> np.ndarray:
    target_blocks = set(blocks) - {""}
    return np.array([text in target_blocks for text in nodes.texts])


def _semantic_article_mask(nodes: NodeTable) -> np.ndarray:
    """Return a mask of the text blocks in the longest ``article`` or ``main`` element, excluding marked-up boilerplate."""
    article = nodes.nearest(nodes.is_kind("article") & (nodes.own_chars == 0))
    is_content = (nodes.own_chars > 0) & (article != nodes.root) & ~nodes.in_furniture()
    longest_article = nodes.best_of_page(
        np.bincount(article, nodes.own_chars * is_content, len(article))
    )
    return (
        is_content
        & (article == longest_article)
        & (nodes.own_link_chars < nodes.own_chars)
    )


def _build_labelled_batch(nodes: NodeTable, is_main: np.ndarray) -> pa.RecordBatch:
    has_text = nodes.subtree_sum(nodes.own_chars) > 0
    features = node_features(nodes)[has_text]
    feature_vectors = list_array(
        np.arange(len(features) + 1) * features.shape[1], pa.array(features.ravel())
    )
    return pa.record_batch(
        {
            "features": feature_vectors,
            "label": (nodes.subtree_sum(is_main) > 0)[has_text].astype(float),
        }
    )
