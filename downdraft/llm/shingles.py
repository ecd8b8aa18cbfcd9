"""Compute word shingles, MinHash signatures and exact shingle overlaps for a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from downdraft.llm.batches import (
    NOT_WHITE_SPACE,
    TextBatch,
    sizes_to_offsets,
    offsets_to_parent_indices,
    expand_ranges,
    run_start_mask,
)

_HASH_BLOCK = 2**15
_OVERLAP_COLUMNS = 2**12


@dataclass(frozen=True)
class Shingles:
    """Lowercased word n-grams of length ``width``. A shorter text has one shingle, or none if it has no words.

    ``words`` holds 1-based indices into ``vocabulary``, with zero padding after each text. The shingles
    of text ``i`` begin at ``starts[offsets[i]:offsets[i + 1]]``.
    """

    width: int
    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        tokens = TextBatch.of(pc.utf8_lower(texts)).tokens(NOT_WHITE_SPACE)
        token_ids, vocabulary = tokens.numbered()
        n_words = np.diff(tokens.offsets)
        n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
        words = np.insert(token_ids + 1, np.repeat(tokens.offsets[1:], width), 0)
        starts = expand_ranges(
            tokens.offsets[:-1] + width * np.arange(len(texts)), n_shingles
        )
        return cls(width, vocabulary, words, starts, sizes_to_offsets(n_shingles))

    def signatures(self, n_permutations: int, seed: int) -> np.ndarray:
        """Return one MinHash signature per text: the low 16 bits of the minimum shingle hash per permutation."""
        word_hashes = np.append(
            np.uint64(0),
            pd.util.hash_array(np.asarray(self.vocabulary), categorize=False),
        )
        hashes = np.zeros(len(self.starts), np.uint64)
        for shift in range(self.width):
            hashes = pd.util.hash_array(
                hashes + word_hashes[self.words[self.starts + shift]]
            )
        hashes = hashes.astype(np.uint32)
        text_indices = offsets_to_parent_indices(self.offsets)

        multipliers = (
            np.random.default_rng(seed).integers(
                2**32, size=n_permutations, dtype=np.uint32
            )
            | 1
        )
        min_hashes = np.full(
            (len(self.offsets) - 1, n_permutations), 2**32 - 1, np.uint32
        )
        for start in range(0, len(hashes), _HASH_BLOCK):
            block, block_text_indices = (
                hashes[start : start + _HASH_BLOCK],
                text_indices[start : start + _HASH_BLOCK],
            )
            text_starts = np.flatnonzero(run_start_mask(block_text_indices))
            block_minima = np.array(
                [
                    np.minimum.reduceat(block * multiplier, text_starts)
                    for multiplier in multipliers
                ]
            )
            min_hashes[block_text_indices[text_starts]] = np.minimum(
                min_hashes[block_text_indices[text_starts]], block_minima.T
            )
        return min_hashes.astype("<u2")

    def overlaps(self, left: slice, right: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise intersection sizes for ``left`` and ``right`` texts, and each text's distinct shingle count.

        Shingles are compared word by word, not by hash.
        """
        n_texts = len(self.offsets) - 1
        shingle_text_pairs = np.sort(
            self._numbers() * n_texts + offsets_to_parent_indices(self.offsets)
        )
        shingle_ids, text_indices = np.divmod(
            shingle_text_pairs[run_start_mask(shingle_text_pairs)], n_texts
        )
        set_sizes = np.bincount(text_indices, minlength=n_texts)
        is_shared = np.bincount(shingle_ids) > 1
        columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
        text_indices = text_indices[is_shared[shingle_ids]]

        intersection_sizes = np.zeros(
            (len(set_sizes[left]), len(set_sizes[right])), np.int64
        )
        block_starts = np.flatnonzero(run_start_mask(columns // _OVERLAP_COLUMNS))
        for start, stop in pairwise([*block_starts, len(columns)]):
            incidence_matrix = np.zeros(
                (n_texts, columns[stop - 1] - columns[start] + 1), np.float32
            )
            incidence_matrix[
                text_indices[start:stop], columns[start:stop] - columns[start]
            ] = 1
            intersection_sizes += (
                incidence_matrix[left] @ incidence_matrix[right].T
            ).astype(np.int64)
        return intersection_sizes, set_sizes

    def _numbers(self) -> np.ndarray:
        """Return 0-based shingle IDs that are equal if and only if the shingles are equal."""
        base = len(self.vocabulary) + 1
        shingle_ids = np.zeros(len(self.starts), np.int64)
        for shift in range(self.width):
            if shingle_ids.max(initial=0) >= 2**62 // base:
                shingle_ids = pd.factorize(shingle_ids)[0]
            shingle_ids = shingle_ids * base + self.words[self.starts + shift]
        return pd.factorize(shingle_ids)[0]
