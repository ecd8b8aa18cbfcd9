"""Find and cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Identical texts are deduplicated first. An LSH forest then finds candidates among the distinct texts,
which are verified exactly without materializing candidate pairs:

- Texts that share a trie node with the same earliest text are grouped into blocks of bounded size.
- A tile pairs a block with another block or itself. A text is sent to a tile if it shares a node with the other block.
- One UDF call counts all overlaps in a tile with a matrix product. Each pair belongs to a single tile.

A large group of near-duplicates therefore becomes many small tiles, each emitting one row per text.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downdraft.llm.batches import apply_in_batches
from downdraft.llm.components import connected_components
from downdraft.llm.corpus import DOCUMENT_KEY_TYPE, TempColumnScope, document_key
from downdraft.llm.disk_use import stage_with_cleanup
from downdraft.llm.hot_keys import (
    explode_salts,
    salt,
    collect_salts,
    with_group_summary,
)
from downdraft.llm.lsh_forest import LSHForest
from downdraft.llm.shingles import Shingles
from downdraft.plans.staging import stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JoinOptions:
    """Texts match at similarity >= ``threshold``. Blocks are limited to roughly ``block_texts`` or ``block_bytes``."""

    shingle_words: int = 5
    threshold: float = 0.8
    forest: LSHForest = LSHForest()
    block_texts: int = 256
    block_bytes: int = 2**21

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )


@dataclass(frozen=True)
class _TileEdges:
    """The verified edges of a tile, as row indices into ``texts``."""

    texts: pa.Table
    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray


class JaccardJoin:
    """A similarity self-join over documents. The constructor eagerly builds the index in shared storage.

    Words are split on ASCII whitespace and lowercased, and a text shorter than ``shingle_words``
    words forms a single shingle. Null and blank texts have no shingles and match nothing.
    There are no false positives; the forest's recall targets control the false negative rate.
    """

    def __init__(self, docs: DataFrame, options: JoinOptions = JoinOptions()):
        self._docs, self._options = docs, options
        self._rows = stage(self._sketch()).filter(F.col("signature").isNotNull())
        duplicate_aggs = (
            F.min("doc").alias("doc"),
            F.count("*").alias("n_copies"),
            collect_salts(),
        )
        text_aggs = (F.first(name).alias(name) for name in ("n_bytes", "signature"))
        self._texts = stage(
            self._rows.groupBy("digest").agg(*duplicate_aggs, *text_aggs)
        )
        profile = options.forest.similarity_profile(self._texts, options.threshold)
        self.depth = options.forest.search_depth(options.threshold, profile)
        log.info("searching %d trees at depth %d", options.forest.n_trees, self.depth)

    def classes(self) -> DataFrame:
        """Return the documents with ``class_id`` and ``n_links`` columns added.

        A cluster is a connected component of the similarity graph, and ``class_id`` is the id of its first document.
        ``n_links`` counts the other rows that a row matches, including identical texts and duplicate rows.
        """
        scope, _, cluster_info = self._with_classes()
        class_id = F.coalesce(cluster_info.head.doc_id, F.col("doc_id"))
        return scope.result(
            class_id=class_id, n_links=F.coalesce(cluster_info.n_links, F.lit(0))
        )

    def first_of_each_class(self) -> DataFrame:
        """Return the first document of each cluster, with the input columns. Repeated rows are deduplicated."""
        scope, key, cluster_info = self._with_classes()
        scope.rows = scope.rows.filter(F.coalesce(cluster_info.head, key) == key)
        row_number = scope.add(
            F.row_number().over(Window.partitionBy(key).orderBy(key))
        )
        scope.rows = scope.rows.filter(row_number == 1)
        return scope.result()

    def pairs(self) -> DataFrame:
        """Return matching pairs of distinct texts by their first documents: the earlier ``doc_id`` and later ``other_id``."""

        def edges_to_table(links: _TileEdges) -> pa.Table:
            docs = links.texts["doc"]
            return pa.table(
                {
                    "a": docs.take(links.left),
                    "b": docs.take(links.right),
                    "similarity": links.similarity,
                }
            )

        edges = self._verify(
            edges_to_table,
            f"a {DOCUMENT_KEY_TYPE}, b {DOCUMENT_KEY_TYPE}, similarity double",
        )
        endpoints = F.least("a", "b").doc_id.alias("doc_id"), F.greatest(
            "a", "b"
        ).doc_id.alias("other_id")
        return edges.select(*endpoints, "similarity")

    def _sketch(self) -> DataFrame:
        shingle_words = self._options.shingle_words
        forest = self._options.forest

        def compute_signatures(texts: pa.Array) -> dict[str, list]:
            shingles = Shingles.of(texts, shingle_words)
            signatures = shingles.signatures(forest.signature_length, forest.seed)
            rows = zip(signatures, np.diff(shingles.offsets), strict=True)
            return {
                "signature": [
                    signature.tobytes() if n_shingles else None
                    for signature, n_shingles in rows
                ]
            }

        return self._docs.select(
            document_key().alias("doc"),
            salt(self._docs.sparkSession, "doc_id").alias("salt"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.octet_length("text").alias("n_bytes"),
            apply_in_batches(
                compute_signatures, "signature binary", F.make_valid_utf8("text")
            ).signature.alias("signature"),
        )

    def _tiles_per_text(self) -> DataFrame:
        """Return each candidate text's ``block`` and ``partners`` (the blocks it shares a trie node with)."""
        options = self._options
        nodes = F.explode(options.forest.nodes(F.col("signature"), self.depth)).alias(
            "node"
        )
        leaves = self._texts.select("doc", "n_copies", "n_bytes", nodes)
        node_aggs = F.min("doc").alias("leader"), F.count("*").alias("n_leaves")
        collisions = with_group_summary(
            leaves, "node", *node_aggs, spread_by="doc", having=F.col("n_leaves") > 1
        )
        by_text = collisions.groupBy("doc", "n_copies", "n_bytes")
        candidates = stage(
            by_text.agg(
                F.min("leader").alias("leader"), F.collect_list("node").alias("nodes")
            )
        )

        blocks_needed = F.greatest(
            F.count("*") / options.block_texts, F.sum("n_bytes") / options.block_bytes
        )
        with_block_counts = with_group_summary(
            candidates,
            "leader",
            F.ceil(blocks_needed).alias("n_blocks"),
            spread_by="doc",
        )
        block = F.xxhash64("leader", F.pmod(F.hash("doc"), "n_blocks")).alias("block")
        block_members = stage(
            with_block_counts.select(
                "doc", "n_copies", block, F.explode("nodes").alias("node")
            )
        )
        with_node_blocks = with_group_summary(
            block_members,
            "node",
            F.collect_set("block").alias("blocks"),
            spread_by="doc",
        )
        block_pairs = with_node_blocks.select(
            "doc", "n_copies", "block", F.explode("blocks").alias("partner")
        )
        return block_pairs.groupBy("doc", "n_copies", "block").agg(
            F.collect_set("partner").alias("partners")
        )

    def _verify(
        self, build_output: Callable[[_TileEdges], pa.Table], schema: str
    ) -> DataFrame:
        options = self._options
        texts = self._docs.select(
            document_key().alias("doc"), F.make_valid_utf8("text").alias("text")
        )
        candidates = stage_with_cleanup(texts.sparkSession, self._tiles_per_text)
        replicated_texts = (
            candidates.hint("merge")
            .join(texts, "doc")
            .withColumn("partner", F.explode("partners"))
        )
        tile_key = F.least("block", "partner").alias("low"), F.greatest(
            "block", "partner"
        ).alias("high")
        tiles = (
            replicated_texts.select(*tile_key, "block", "doc", "n_copies", "text")
            .distinct()
            .groupBy("low", "high")
        )

        def verify_tile(texts: pa.Table) -> pa.Table:
            return build_output(_compute_exact_edges(texts.sort_by("block"), options))

        return tiles.applyInArrow(verify_tile, schema)

    def _with_classes(self) -> tuple[TempColumnScope, Column, Column]:
        """Left-join the documents to ``_linked_documents`` and return the scope, join key and joined struct."""
        scope = TempColumnScope(self._docs)
        matched_docs = stage_with_cleanup(
            self._docs.sparkSession, self._linked_documents
        )
        key = scope.add(document_key())
        return scope, key, scope.look_up(matched_docs, doc=key)

    def _linked_documents(self) -> DataFrame:
        """Return each matched document with its match count and cluster representative (``head``)."""
        edge_summaries = stage(
            self._verify(
                _summarise_edges,
                f"doc {DOCUMENT_KEY_TYPE}, root {DOCUMENT_KEY_TYPE}, n_linked bigint",
            )
        )
        components = connected_components(
            edge_summaries.select("doc", "root").toDF("source", "target")
        ).toDF("doc", "head")
        degrees = edge_summaries.groupBy("doc").agg(F.sum("n_linked").alias("n_linked"))
        per_text = self._texts.join(components, "doc", "left").join(
            degrees, "doc", "left"
        )
        n_links = F.col("n_copies") - 1 + F.coalesce("n_linked", F.lit(0))
        per_text = per_text.select(
            "digest",
            "salts",
            F.coalesce("head", "doc").alias("head"),
            n_links.alias("n_links"),
        )
        matched_docs = self._rows.join(
            explode_salts(per_text.filter("n_links > 0")), ["digest", "salt"]
        )
        return matched_docs.select("doc", "head", "n_links").distinct()


def _compute_exact_edges(texts: pa.Table, options: JoinOptions) -> _TileEdges:
    """Compute the edges between a tile's two blocks, or within its single block. ``texts`` must be sorted by block."""
    is_single_block = texts["low"][0] == texts["high"][0]
    n_left = int(np.sum(texts["block"].to_numpy() == texts["low"].to_numpy()))
    left = slice(0, n_left)
    right = slice(0 if is_single_block else n_left, len(texts))
    intersections, sizes = Shingles.of(
        texts["text"].combine_chunks(), options.shingle_words
    ).overlaps(left, right)
    similarity = intersections / (
        sizes[left, None] + sizes[None, right] - intersections
    )
    is_match = similarity >= options.threshold
    rows, columns = np.nonzero(np.triu(is_match, 1) if is_single_block else is_match)
    return _TileEdges(texts, rows, columns + right.start, similarity[rows, columns])


def _summarise_edges(links: _TileEdges) -> pa.Table:
    """Return one row per matched text, with its matching row count and component ``root`` within the tile."""
    sources = np.concatenate([links.left, links.right])
    targets = np.concatenate([links.right, links.left])
    n_linked = np.zeros(len(links.texts), np.int64)
    np.add.at(n_linked, sources, links.texts["n_copies"].to_numpy()[targets])
    roots = np.arange(len(links.texts))
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, sources, roots[targets])
        roots = roots[roots]
    rows = np.flatnonzero(n_linked)
    docs = links.texts["doc"]
    return pa.table(
        {
            "doc": docs.take(rows),
            "root": docs.take(roots[rows]),
            "n_linked": n_linked[rows],
        }
    )
