"""Filter out short or repetitive documents using a word-level suffix array."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from downdraft.llm.batches import (
    NOT_WHITE_SPACE,
    TextBatch,
    TokenBatch,
    byte_lookup_table,
    apply_in_batches,
    offsets_to_parent_indices,
)
from downdraft.llm.corpus import TempColumnScope
from downdraft.llm.suffix_arrays import lcp_array, suffix_array

SYMBOLS = byte_lookup_table(b"#*$%&|<>")
NOT_LINE_BREAK = ~byte_lookup_table(b"\n")

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "passage_chars",
    "longest_repeat",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Length and repetition thresholds for the quality filter.

    A repeat is a word sequence that occurs at least twice in one text. It counts as a phrase if it
    has at least ``phrase_words`` words, and as a passage if it has at least ``passage_words``.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_share: float = 0.5
    passage_words: int = 10
    max_passage_share: float = 0.4
    max_repeat_words: int = 200


def judge_quality(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. Adds these columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words`` and ``passage_chars``: the number of words in repeated phrases and of code
      points in repeated passages, including first and overlapping occurrences;
    - ``longest_repeat``: the length of the longest repeat, in words;
    - ``base_failed``: the text has too few words, or too high a fraction of them in repeated phrases;
    - ``kept``: not ``base_failed``, and within the passage and longest-repeat thresholds.

    A value equal to a threshold passes. A null or blank text has all-zero metrics and fails the minimum
    word count. Rows are evaluated independently, so IDs and duplicate rows do not affect the result.
    """
    scope = TempColumnScope(docs)
    schema = ", ".join(f"{name} bigint" for name in QUALITY_METRICS)
    metrics = scope.add(
        apply_in_batches(
            partial(_compute_quality_metrics, limits=limits), schema, "text"
        )
    )
    base_failed = (metrics.n_words < limits.min_words) | (
        metrics.n_repeat_words > limits.max_phrase_share * metrics.n_words
    )
    exceeds_passage_share = (
        metrics.passage_chars > limits.max_passage_share * metrics.word_chars
    )
    is_kept = ~(
        base_failed
        | exceeds_passage_share
        | (metrics.longest_repeat > limits.max_repeat_words)
    )
    return scope.result(
        **{name: metrics[name] for name in QUALITY_METRICS},
        base_failed=base_failed,
        kept=is_kept,
    )


def _compute_quality_metrics(
    batch: pa.Array, limits: QualityThresholds
) -> dict[str, np.ndarray]:
    texts = TextBatch.of(batch)
    words = texts.tokens(NOT_WHITE_SPACE)
    word_lengths = pc.utf8_length(words.values.view(pa.large_string())).to_numpy()
    repeat_lengths = _longest_repeat_lengths(words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest_repeat, offsets_to_parent_indices(words.offsets), repeat_lengths
    )
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": words.sum_per_text(word_lengths),
        "n_symbols": texts.count(SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(texts.tokens(NOT_LINE_BREAK), words),
        "n_repeat_words": words.sum_per_text(
            _repeat_coverage_mask(repeat_lengths, limits.phrase_words)
        ),
        "passage_chars": words.sum_per_text(
            word_lengths * _repeat_coverage_mask(repeat_lengths, limits.passage_words)
        ),
        "longest_repeat": longest_repeat,
    }


def _text_scoped_token_ids(tokens: TokenBatch) -> np.ndarray:
    """Return IDs that are equal only for equal tokens in the same text, so matches never cross texts."""
    token_ids, vocabulary = tokens.numbered()
    return offsets_to_parent_indices(tokens.offsets) * len(vocabulary) + token_ids


def _longest_repeat_lengths(words: TokenBatch) -> np.ndarray:
    """Return the length of the longest repeat starting at each word.

    The occurrences of a repeat form one LCP interval of the suffix array, and the deepest interval
    containing a suffix is the one it shares with an adjacent suffix. Each occurrence of a maximal repeat
    lies within the longest repeat at its start position, so these spans cover the union of all repeats.
    """
    token_ids = _text_scoped_token_ids(words)
    suffix_order = suffix_array(token_ids)
    lcp = lcp_array(token_ids, suffix_order)
    lengths = np.empty_like(lcp)
    lengths[suffix_order] = np.maximum(lcp, np.roll(lcp, -1))
    return lengths


def _repeat_coverage_mask(repeat_lengths: np.ndarray, min_words: int) -> np.ndarray:
    """Return a mask of the words covered by any repeat of at least ``min_words`` words."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            (positions + repeat_lengths) * (repeat_lengths >= min_words)
        )
        > positions
    )


def _count_duplicate_lines(lines: TokenBatch, words: TokenBatch) -> np.ndarray:
    is_duplicate = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate[np.unique(_text_scoped_token_ids(lines), return_index=True)[1]] = False
    return lines.sum_per_text(is_duplicate)
