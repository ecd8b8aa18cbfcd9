"""An LSH forest over MinHash signatures (Bawa et al., "LSH Forest", 2005).

Each tree is a trie over a separate slice of the signature. A trie is stored as its sorted labels, so a
node is a range of labels with a common prefix. Two texts of similarity ``s`` share the node at depth
``d`` with probability ``s**d``, so shorter prefixes increase recall but produce more false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downdraft.llm.batches import TextBatch

SYMBOL_BYTES = 2
RANGE_DEPTH = 2


@dataclass(frozen=True)
class LSHForest:
    """A forest of ``n_trees`` tries, each ``max_depth`` symbols deep.

    Prefixes are shortened until the expected recall over the corpus's near-duplicate pairs reaches
    ``target_recall``, and the recall for pairs exactly at the threshold reaches ``borderline_recall``.
    """

    n_trees: int = 32
    max_depth: int = 10
    target_recall: float = 0.9999
    borderline_recall: float = 0.995
    seed: int = 0

    @property
    def signature_length(self) -> int:
        return self.n_trees * self.max_depth

    def recall(self, similarity: float, depth: int) -> float:
        """Return the probability that two texts share a prefix of ``depth`` symbols in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.n_trees

    def search_depth(self, threshold: float, profile: Mapping[float, float]) -> int:
        """Return the longest prefix length that meets both recall targets, given pair counts by similarity."""
        pair_counts = profile or {threshold: 1}
        for depth in range(self.max_depth, 0, -1):
            expected_recall = np.average(
                [self.recall(similarity, depth) for similarity in pair_counts],
                weights=[*pair_counts.values()],
            )
            if (
                expected_recall >= self.target_recall
                and self.recall(threshold, depth) >= self.borderline_recall
            ):
                return depth
        raise ValueError(
            f"{self.n_trees} trees cannot reach the recall asked for at a similarity of {threshold}"
        )

    def nodes(self, signature: Column, depth: int) -> Column:
        """Return the id of the signature's node at ``depth`` in each tree."""

        def hash_prefix(tree_index: Column) -> Column:
            prefix = F.substr(
                signature,
                tree_index * self.max_depth * SYMBOL_BYTES + 1,
                F.lit(depth * SYMBOL_BYTES),
            )
            return F.xxhash64(tree_index, prefix)

        return F.transform(F.sequence(F.lit(0), F.lit(self.n_trees - 1)), hash_prefix)

    def similarity_profile(
        self, signatures: DataFrame, threshold: float
    ) -> dict[float, float]:
        """Estimate the similarity distribution of near-duplicate pairs from adjacent leaves of the first trie.

        A pair shares its first symbol with probability equal to its similarity, so it is weighted by the
        inverse. The trie is range-partitioned by its nodes at ``RANGE_DEPTH``, salted with a hash to split
        skewed nodes. Spark samples this short key for the range bounds; a plain sort would sample full signatures.
        """

        def compare_neighbours(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = (
                    TextBatch.of(batch["signature"])
                    .data.view("<u2")
                    .reshape(-1, self.signature_length)
                )
                match_rates = (leaves[1:] == leaves[:-1]).mean(axis=1)
                similarities, counts = np.unique(
                    match_rates[match_rates >= threshold], return_counts=True
                )
                yield pa.record_batch({"similarity": similarities, "n": counts})

        range_key = F.substring("signature", 1, RANGE_DEPTH * SYMBOL_BYTES), F.hash(
            "signature"
        )
        trie = (
            signatures.select("signature")
            .repartitionByRange(*range_key)
            .sortWithinPartitions("signature")
        )
        histogram = (
            trie.mapInArrow(compare_neighbours, "similarity double, n bigint")
            .groupBy("similarity")
            .sum("n")
        )
        return {
            similarity: n / similarity for similarity, n in sorted(histogram.collect())
        }
