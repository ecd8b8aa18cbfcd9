"""Tokenize text by building a lattice of piece matches with a suffix array and relaxing its edges in order.

Each match is an edge between two positions in the text. For a unigram model, relaxation keeps the
best-scoring path to each position (Viterbi). A BPE model has no path score, but a sequence is a valid
encoding if and only if every adjacent pair, encoded on its own, yields that same pair (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023). Relaxation therefore keeps the one edge that is
compatible with the preceding piece. In both cases the ids match those of the SentencePiece library.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from downdraft.llm.batches import (
    TextBatch,
    TokenBatch,
    list_array,
    sizes_to_offsets,
    expand_ranges,
)
from downdraft.llm.piece_model import PieceModel
from downdraft.llm.suffix_arrays import occurrence_ranges, suffix_array

INDEX_CHARS = 2**18
MAX_CACHED_WORDS = 2**19
MAX_CACHED_PAIRS = 2**19

WORD_END = 0xD800  # Sentinel: a surrogate code point cannot occur in any text or piece
LABEL_BITS = 24
NO_MERGE = -math.inf

Edges = Iterable[tuple[int, int, int]]


class PieceEncoder:
    """Encodes the batches of one task, with bounded caches of words and piece pairs.

    An edge's label is a piece id or, for an out-of-vocabulary (OOV) character, the vocabulary size
    plus its code point.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._n_ids = len(model.scores)
        self._spellings = {piece_id: piece for piece, piece_id in model.ids.items()}
        self._piece_scores = {
            piece: model.scores[piece_id] for piece, piece_id in model.ids.items()
        }
        pieces = sorted(model.ids)
        self._piece_ids = np.array([model.ids[piece] for piece in pieces])
        self._lengths = np.array([len(piece) for piece in pieces])
        self._patterns = np.array(pieces).view(np.int32).reshape(len(pieces), -1)
        self._spans_words = any(" " in piece.lstrip(" ") for piece in model.ids)
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        self._known_pairs: dict[int, bool] = {}
        self._known_steps: dict[int, list[tuple[float, str, str]]] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids. Pieces never cross word boundaries, so each distinct word is indexed once."""
        words = self._words(TextBatch.of(self._model.normalise(texts)))
        word_indices, distinct_words = words.numbered()
        all_words = pa.concat_arrays(
            [self._known_words, distinct_words]
        ).dictionary_encode()
        n_cached = len(self._known_words)
        word_encodings = pa.concat_arrays(
            [self._known_ids, self._encode_words(all_words.dictionary[n_cached:])]
        )
        if len(word_encodings) <= MAX_CACHED_WORDS:
            self._known_words, self._known_ids = all_words.dictionary, word_encodings
        ordered_ids = word_encodings.take(
            all_words.indices[n_cached:].take(word_indices)
        )
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(words.offsets),
            ordered_ids.values,
            mask=texts.is_null(),
        )

    def _words(self, texts: TextBatch) -> TokenBatch:
        """Split texts into words with their leading spaces. Texts are left whole if the model's pieces span words."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if not self._spans_words:
            is_space = texts.data == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return texts.tokens_at(bounds[:-1], bounds[1:])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points = np.frombuffer(
            TextBatch.of(words).data.tobytes().decode().encode("utf-32-le"), "<i4"
        )
        word_ends = np.cumsum(pc.utf8_length(words.view(pa.large_string())).to_numpy())
        text = np.insert(code_points, word_ends, WORD_END)
        edges = chain.from_iterable(
            self._edges(text, start) for start in range(0, len(text), INDEX_CHARS)
        )

        incoming_labels = np.full(len(text) + 1, self._n_ids + WORD_END, np.int32)
        backpointers = np.zeros(len(text) + 1, np.int32)
        relax = self._relax_by_merges if self._model.is_bpe else self._relax_by_scores
        relax(edges, memoryview(incoming_labels), memoryview(backpointers))
        return self._ids_per_word(
            incoming_labels[
                np.fromiter(_backtrack(memoryview(backpointers)), np.int32)[::-1]
            ]
        )

    def _edges(self, text: np.ndarray, block_start: int) -> Edges:
        """Return sorted ``(end, start, label)`` tuples for the edges that end in one block of the text."""
        base = max(0, block_start - self._patterns.shape[1])
        block = text[base : block_start + INDEX_CHARS]
        in_alphabet = np.zeros(block.max() + 1, bool)
        in_alphabet[block] = True
        suffixes = suffix_array(
            np.cumsum(in_alphabet, dtype=np.int32)[block], depth=self._patterns.shape[1]
        )
        low, high = occurrence_ranges(block, suffixes, self._patterns, self._lengths)
        starts = suffixes[expand_ranges(low, high - low)]
        lengths = np.repeat(self._lengths, high - low)
        labels = np.repeat(self._piece_ids, high - low)

        is_oov = np.ones(len(block), bool)
        is_oov[starts[lengths == 1]] = False
        oov_positions = np.flatnonzero(is_oov)
        position_bits = len(block).bit_length()
        spans = np.concatenate(
            [
                (starts + lengths) << position_bits | starts,
                (oov_positions + 1) << position_bits | oov_positions,
            ]
        )
        packed = np.sort(
            spans << LABEL_BITS
            | np.concatenate([labels, block[oov_positions] + self._n_ids])
        )
        packed = packed[
            np.searchsorted(
                packed, (block_start - base + 1) << position_bits + LABEL_BITS
            ) :
        ]
        ends = packed >> position_bits + LABEL_BITS
        starts = packed >> LABEL_BITS & 2**position_bits - 1
        return zip(
            *map(memoryview, (ends + base, starts + base, packed & 2**LABEL_BITS - 1)),
            strict=True,
        )

    def _relax_by_merges(
        self, edges: Edges, incoming_labels: memoryview, backpointers: memoryview
    ) -> None:
        pair_cache, resolved_end = self._known_pairs, 0
        for end, start, label in edges:
            if end == resolved_end:
                continue
            pair_key = incoming_labels[start] << LABEL_BITS | label
            is_compatible = pair_cache.get(pair_key)
            if is_compatible is None:
                if len(pair_cache) >= MAX_CACHED_PAIRS:
                    pair_cache.clear()
                is_compatible = pair_cache[pair_key] = self._stay_apart(
                    incoming_labels[start], label
                )
            if is_compatible:
                incoming_labels[end], backpointers[end], resolved_end = (
                    label,
                    start,
                    end,
                )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether BPE produces two adjacent pieces without merging across their boundary.

        Merges are applied highest score first, with ties going to the leftmost.
        """
        left_steps = iter(self._merge_steps(left))
        right_steps = iter(self._merge_steps(right))
        (left_score, _, tail), (right_score, head, _) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self._piece_scores.get(tail + head, NO_MERGE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == NO_MERGE:
                return head == self._spelling(right)
            if left_score >= right_score:
                left_score, _, tail = next(left_steps)
            else:
                right_score, head, _ = next(right_steps)

    def _merge_steps(self, label: int) -> list[tuple[float, str, str]]:
        """Return the next merge score, first symbol and last symbol at each step of merging a piece's characters."""
        if label not in self._known_steps:
            symbols, steps = list(self._spelling(label)), []
            while not steps or steps[-1][0] != NO_MERGE:
                scores = [
                    self._piece_scores.get(a + b, NO_MERGE)
                    for a, b in pairwise(symbols)
                ] + [NO_MERGE]
                steps.append((max(scores), symbols[0], symbols[-1]))
                merge_index = scores.index(max(scores))
                symbols[merge_index : merge_index + 2] = [
                    "".join(symbols[merge_index : merge_index + 2])
                ]
            self._known_steps[label] = steps
        return self._known_steps[label]

    def _spelling(self, label: int) -> str:
        return (
            self._spellings[label] if label < self._n_ids else chr(label - self._n_ids)
        )

    def _relax_by_scores(
        self, edges: Edges, incoming_labels: memoryview, backpointers: memoryview
    ) -> None:
        scores = self._model.scores
        word_end_label = self._n_ids + WORD_END
        oov_score = (
            min(self._piece_scores.values()) - 10
        )  # SentencePiece's penalty for an unknown character
        best_scores = memoryview(
            np.append(0.0, np.full(len(backpointers) - 1, -np.inf))
        )
        for end, start, label in edges:
            path_score = (
                0.0
                if label == word_end_label
                else best_scores[start]
                + (scores[label] if label < self._n_ids else oov_score)
            )
            if path_score > best_scores[end]:
                best_scores[end], incoming_labels[end], backpointers[end] = (
                    path_score,
                    label,
                    start,
                )

    def _ids_per_word(self, path: np.ndarray) -> pa.ListArray:
        """Convert a lattice path to piece ids per word.

        OOV characters use byte fallback if the model supports it. Otherwise each run of them becomes one unknown piece.
        """
        is_word_end = path == self._n_ids + WORD_END
        is_oov = (path >= self._n_ids) & ~is_word_end
        counts = np.where(is_word_end, 0, 1)
        if self._model.byte_ids:
            oov_bytes = [
                chr(code_point).encode()
                for code_point in (path[is_oov] - self._n_ids).tolist()
            ]
            counts[is_oov] = [len(char_bytes) for char_bytes in oov_bytes]
            oov_ids = np.array(self._model.byte_ids)[
                np.frombuffer(b"".join(oov_bytes), np.uint8)
            ]
        else:
            counts[is_oov & np.roll(is_oov, 1)] = 0
            oov_ids = self._model.unknown_id
        ids = np.repeat(path, counts)
        ids[np.repeat(is_oov, counts)] = oov_ids
        return list_array(
            np.append(0, sizes_to_offsets(counts)[1:][is_word_end]), pa.array(ids)
        )


def _backtrack(backpointers: memoryview) -> Iterator[int]:
    position = len(backpointers) - 1
    while position:
        yield position
        position = backpointers[position]
