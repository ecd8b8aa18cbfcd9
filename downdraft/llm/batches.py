"""Batch texts within a task into a single byte buffer for vectorized processing with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES = 2**20


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


NOT_WHITE_SPACE = ~byte_lookup_table(b" \t\n\v\f\r")


def apply_in_batches(
    compute: Callable[..., Mapping[str, Sequence]],
    schema: str,
    *inputs: Column | str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Compute a struct column from a column of texts or token lists and any additional inputs, using an Arrow UDF.

    ``compute`` receives one Arrow array per input, covering about ``batch_bytes`` of text, and returns
    one value per row for each field of ``schema``.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(batch.field(0).type)
                else pc.binary_length
            )
            for row_slice in slice_by_size(
                length_fn(batch.field(0)).fill_null(0).to_numpy(), batch_bytes
            ):
                values = compute(*batch[row_slice].flatten())
                yield pa.StructArray.from_arrays(
                    [pa.array(values[f.name], f.type) for f in fields], fields=fields
                )

    return compute_batches(F.struct(*inputs))


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is less than ``limit``."""
    batch_ids = sizes_to_offsets(sizes)[:-1] // limit
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_start_mask(batch_ids)).tolist(), len(sizes)]
        )
    ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with these sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the indices covered by each range, concatenated in input order."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans, and sort the result."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def remove_spans(
    text: str | bytes, starts: Sequence[int], ends: Sequence[int]
) -> str | bytes:
    """Return the text with the given spans removed. The spans must be sorted and disjoint."""
    return text[:0].join(
        text[start:end]
        for start, end in zip([0, *ends], [*starts, len(text)], strict=True)
    )


def list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class TokenBatch:
    """Words or lines of a batch. The tokens of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the tokens, returning an id per token and the vocabulary that the ids index."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(values)[self.offsets])


@dataclass(frozen=True)
class TextBatch:
    """The UTF-8 bytes of a batch. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``; nulls are treated as empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBatch:
        filled = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, filled.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, byte_set: np.ndarray) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``, a boolean lookup table."""
        return np.diff(
            np.searchsorted(np.flatnonzero(byte_set.take(self.data)), self.offsets)
        )

    def tokens(self, token_bytes: np.ndarray) -> TokenBatch:
        """Tokenize each text into maximal runs of bytes in the set ``token_bytes``."""
        in_token = token_bytes.take(self.data)
        is_continuation = np.zeros(len(in_token) + 1, bool)
        is_continuation[1:-1] = in_token[1:] & in_token[:-1]
        is_continuation[self.offsets] = False
        return self.tokens_at(
            np.flatnonzero(in_token & ~is_continuation[:-1]),
            np.flatnonzero(in_token & ~is_continuation[1:]) + 1,
        )

    def tokens_at(self, starts: np.ndarray, ends: np.ndarray) -> TokenBatch:
        """Extract the tokens at the given byte ranges, which must be sorted, disjoint and non-empty."""
        bounds = np.append(np.column_stack([starts, ends]), len(self.data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        tokens_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        )
        values = tokens_and_gaps.take(np.arange(0, len(tokens_and_gaps), 2))
        return TokenBatch(values, starts, ends, np.searchsorted(starts, self.offsets))
