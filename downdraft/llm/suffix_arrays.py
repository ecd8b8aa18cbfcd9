"""Suffix arrays and longest common prefix (LCP) arrays for a single batch of text."""

from __future__ import annotations

import math

import numpy as np

from downdraft.llm.batches import run_start_mask


def suffix_array(symbols: np.ndarray, depth: float = math.inf) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` symbols.

    Symbols must be non-negative integers. Uses prefix doubling, where each pass sorts only the
    suffixes that are still tied (Larsson and Sadakane, "Faster Suffix Sorting", 2007).
    """
    size = len(symbols)
    keys, prefix_length = _packed_prefixes(symbols)
    suffix_order = np.arange(size)
    unsorted_slots = np.arange(size)
    suffixes = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    while len(unsorted_slots):
        sort_indices = np.argsort(keys)
        suffix_order[unsorted_slots] = suffixes = suffixes[sort_indices]
        if prefix_length >= depth:
            break
        is_group_start = run_start_mask(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(unsorted_slots * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        unsorted_slots = unsorted_slots[tied]
        suffixes = suffixes[tied]
        keys = (
            rank[suffixes] * (size + 1)
            + rank[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_order


def _packed_prefixes(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Bit-pack as many leading symbols of each suffix as fit in an int64. Return the keys and the prefix length."""
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = 63 // bits_per_symbol
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64)]
    )
    keys = np.zeros(len(symbols), np.int64)
    for shift in range(prefix_length):
        keys <<= bits_per_symbol
        keys |= padded[shift : shift + len(symbols)]
    return keys, prefix_length


def lcp_array(symbols: np.ndarray, suffix_order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in a fully sorted ``suffix_order``.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the
    suffixes starting at that symbol, so only the remaining (irreducible) pairs are compared
    (Kärkkäinen et al., "Permuted Longest-Common-Prefix Array", 2009).
    """
    size = len(symbols)
    padded = np.append(symbols.astype(np.int64), -1)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_order[:1]], predecessors[suffix_order[1:]] = (
        size,
        suffix_order[:-1],
    )
    match_end = np.arange(size)
    pending = np.flatnonzero(
        (padded[match_end - 1] != padded[predecessors - 1]) & (predecessors < size)
    )
    width = 1
    while len(pending):
        positions = match_end[pending, None] + np.arange(width)
        predecessor_positions = positions + (predecessors[pending] - pending)[:, None]
        mismatches = padded.take(positions, mode="clip") != padded.take(
            predecessor_positions, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        match_end[pending] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        pending = pending[~has_mismatch]
        width = min(2 * width, size // max(len(pending), 1))
    return (np.maximum.accumulate(match_end) - np.arange(size))[suffix_order]


def occurrence_ranges(
    symbols: np.ndarray,
    suffix_order: np.ndarray,
    patterns: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``patterns``, return the half-open range of ``suffix_order`` whose suffixes start with it.

    A vectorized binary search narrows the ranges of all patterns one symbol at a time.
    Adjacent patterns share the search for a common prefix, so sorted patterns are fastest.
    """
    padded = np.concatenate([symbols, np.full(patterns.shape[1], -1)])
    low = np.zeros(len(patterns), np.int64)
    high = np.full(len(patterns), len(suffix_order))
    for depth in range(patterns.shape[1]):
        active = np.flatnonzero((lengths > depth) & (low < high))
        is_new_prefix = run_start_mask(low[active]) | run_start_mask(
            patterns[active, depth]
        )
        search_rows = active[is_new_prefix]
        inverse_indices = np.cumsum(is_new_prefix) - 1
        targets = patterns[search_rows, depth]
        low[active] = _lower_bound(
            padded[depth:], suffix_order, targets, low[search_rows], high[search_rows]
        )[inverse_indices]
        high[active] = _lower_bound(
            padded[depth:],
            suffix_order,
            targets + 1,
            low[search_rows],
            high[search_rows],
        )[inverse_indices]
    return low, high


def _lower_bound(
    symbols: np.ndarray,
    suffix_order: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    pending = np.flatnonzero(low < high)
    while len(pending):
        middle = (low[pending] + high[pending]) // 2
        is_below_target = symbols[suffix_order[middle]] < targets[pending]
        low[pending] = np.where(is_below_target, middle + 1, low[pending])
        high[pending] = np.where(is_below_target, high[pending], middle)
        pending = pending[low[pending] < high[pending]]
    return low
