"""Split texts into overlapping fragments so that identical byte windows always get the same anchor.

A window's anchor is its minimizer, the smallest hash of the n-grams it contains, so it depends only on
the window's bytes (Schleimer et al., "Winnowing", 2003). A fragment is a run of consecutive windows
with the same anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from downdraft.llm.batches import TextBatch, list_array, run_start_mask

FRAGMENT_TYPE = "struct<anchor: bigint, start: int, n_windows: int, n_grams: int>"
MAX_FRAGMENT_WINDOWS = 2**12

_BLOCK_WINDOWS = 2**15
_POSITION_MASK = np.uint64(2**20 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio


def compute_fragments(
    texts: TextBatch, window_size: int, gram_size: int
) -> pa.ListArray:
    """Return each text's fragments, which together cover each of its windows exactly once.

    A fragment has an ``anchor``, the ``start`` of its first window, ``n_windows``, and ``n_grams``, the
    number of distinct minimizer positions in its windows. If ``n_grams`` is 1, its windows are all distinct.
    """
    blocks = [
        _block_fragments(texts, block_start, window_size, gram_size)
        for block_start in range(0, len(texts.data) - window_size + 1, _BLOCK_WINDOWS)
    ]
    anchors, starts, n_windows, n_grams = np.concatenate(
        [np.empty((4, 0), np.int64), *blocks], axis=1
    )
    text_indices = np.searchsorted(texts.offsets, starts, side="right") - 1
    in_bounds = starts + window_size <= texts.offsets[text_indices + 1]
    int_fields = [
        values[in_bounds].astype(np.int32)
        for values in (starts - texts.offsets[text_indices], n_windows, n_grams)
    ]
    fragments = pa.StructArray.from_arrays(
        [anchors[in_bounds], *int_fields], ["anchor", "start", "n_windows", "n_grams"]
    )
    return list_array(np.searchsorted(starts[in_bounds], texts.offsets), fragments)


def _block_fragments(
    texts: TextBatch, block_start: int, window_size: int, gram_size: int
) -> np.ndarray:
    """Group the windows starting in one block into fragments. Windows that cross a text boundary are grouped separately."""
    hashes = _gram_hashes(
        texts.data[block_start : block_start + _BLOCK_WINDOWS + window_size - 1],
        gram_size,
    )
    packed_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    min_positions = (
        _sliding_minimum(packed_keys, window_size - gram_size + 1) & _POSITION_MASK
    ).view(np.int64)
    anchors = hashes.take(min_positions).view(np.int64)

    is_start = run_start_mask(anchors)
    is_start[::MAX_FRAGMENT_WINDOWS] = True
    text_bounds = (
        np.concatenate([texts.offsets, texts.offsets - window_size + 1]) - block_start
    )
    is_start[text_bounds[(text_bounds >= 0) & (text_bounds < len(is_start))]] = True
    starts = np.flatnonzero(is_start)
    n_grams = np.add.reduceat(
        is_start | run_start_mask(min_positions), starts, dtype=np.int64
    )
    return np.stack(
        [
            anchors[starts],
            starts + block_start,
            np.diff(starts, append=len(is_start)),
            n_grams,
        ]
    )


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    """Hash the ``gram_size`` bytes starting at each position, using prefix doubling."""
    hashes, hashed_length = data.astype(np.uint64), 1
    while hashed_length < gram_size:
        step = min(hashed_length, gram_size - hashed_length)
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
        hashed_length += step
    return _mix_hashes(hashes)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
