"""Burrows-Wheeler transforms (BWTs) of string collections, merged by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). It also computes
the longest common prefix (LCP) array, as in Egidi and Manzini, "Lightweight BWT and LCP merging" (2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from downdraft.llm.batches import TextBatch, sizes_to_offsets, run_start_mask
from downdraft.llm.suffix_arrays import suffix_array

END_SYMBOL = 0


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """One row per sorted suffix, with its preceding symbol (``before``) and start position (``place``).

    A symbol is a byte value plus one, or ``END_SYMBOL``. Each string is terminated by a sentinel that
    occupies one position. Sentinels sort before all bytes, in string order, and never match.
    """

    before: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, strings: TextBatch) -> BurrowsWheelerTransform:
        sentinels = np.arange(len(strings))
        text = np.insert(
            strings.data.astype(np.int64) + len(strings), strings.offsets[1:], sentinels
        )
        order = suffix_array(text)
        return cls(
            np.maximum(text[order - 1] - len(strings) + 1, END_SYMBOL).astype(
                np.uint16
            ),
            order,
        )

    def longer_suffix(self) -> np.ndarray:
        """Return the LF mapping: for each row, the row of the suffix that starts one symbol earlier."""
        lf_mapping = np.empty(len(self.before), np.int64)
        lf_mapping[np.argsort(self.before, kind="stable")] = np.arange(len(lf_mapping))
        return lf_mapping


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int, stride: int = 1
) -> tuple[BurrowsWheelerTransform, np.ndarray]:
    """Merge the shards and return the combined BWT and each row's LCP length with the previous row.

    Suffixes are not compared again. Sort order and LCP values are valid up to ``depth`` symbols. Once the
    first ``stride`` symbols are sorted, each pass sorts that many more, and LCP values are rounded down to those steps.
    """
    offsets = sizes_to_offsets([len(shard.before) for shard in shards])[:-1]
    before = np.concatenate([shard.before for shard in shards])
    positions = np.concatenate(
        [shard.place + offset for shard, offset in zip(shards, offsets, strict=True)]
    )
    lf_mapping = np.concatenate(
        [
            shard.longer_suffix() + offset
            for shard, offset in zip(shards, offsets, strict=True)
        ]
    )

    interleave = _Interleave(before, lf_mapping, depth)
    single_step = interleave.step_along(lf_mapping)
    while interleave.depth < min(stride, depth):
        interleave.refine(single_step)
        lf_mapping = single_step.longer.take(lf_mapping)
    stride_step = interleave.step_along(lf_mapping)
    while interleave.depth < depth and not interleave.opens_block.all():
        interleave.refine(
            stride_step
            if interleave.depth + stride_step.length <= depth
            else single_step
        )
    return (
        BurrowsWheelerTransform(before[interleave.rows], positions[interleave.rows]),
        interleave.shared,
    )


class _LFMapping(NamedTuple):
    """An LF mapping applied ``length`` times: each row's target row and the rank of the prepended symbols."""

    length: int
    longer: np.ndarray
    ranks: np.ndarray


class _Interleave:
    """The ``rows`` of all shards, sorted by their first ``depth`` symbols with each shard's order preserved.

    Rows with the same prefix of that length form a block.
    """

    def __init__(self, before: np.ndarray, lf_mapping: np.ndarray, max_depth: int):
        order = np.argsort(before, kind="stable")
        self.depth, self.rows = 1, lf_mapping.take(order)
        self.opens_block = run_start_mask(before.take(order)) | (
            before.take(order) == END_SYMBOL
        )
        self.shared = (~self.opens_block).astype(np.min_scalar_type(max_depth))

    def step_along(self, lf_mapping: np.ndarray) -> _LFMapping:
        """Build the step that extends suffixes by the current depth, ranking the prepended symbols by block."""
        block_ids = np.cumsum(self.opens_block)
        block_id_by_row = np.empty(len(block_ids), np.min_scalar_type(block_ids[-1]))
        block_id_by_row[self.rows] = block_ids
        return _LFMapping(self.depth, lf_mapping, block_id_by_row.take(lf_mapping))

    def refine(self, step: _LFMapping) -> None:
        """Stable-sort rows by their preceding symbols. Adjacent rows stay in a block only if they came from the same one."""
        order = np.argsort(step.ranks.take(self.rows), kind="stable")
        self.depth, self.rows = self.depth + step.length, step.longer.take(
            self.rows.take(order)
        )
        self.opens_block |= run_start_mask(
            np.cumsum(self.opens_block, dtype=np.int32).take(order)
        )
        self.shared += ~self.opens_block * self.shared.dtype.type(step.length)


def find_duplicate_positions(
    merged: BurrowsWheelerTransform, lcp: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted start positions of substrings of ``length`` symbols that also occur earlier.

    A substring's occurrences form an interval of rows, in which all but the smallest position are duplicates.
    """
    is_interval_start = lcp < length
    first_positions = np.minimum.reduceat(
        merged.place, np.flatnonzero(is_interval_start)
    )
    return np.sort(
        merged.place[merged.place > first_positions[np.cumsum(is_interval_start) - 1]]
    )
