"""Mini-batch matrix multiplication, using the shapes and memory layouts that are fastest in NumPy."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
from numpy.typing import DTypeLike

CACHE_LINE_BYTES = 64
# Up to this many multiplications, OpenBLAS reads its operands directly. Above it, they are repacked
# first, which for a single batch takes about as long as the arithmetic itself.
MAX_DIRECT_MULTIPLICATIONS = 1_000_000
# From this size up, transposing a batch first is faster, provided its columns fill a few whole vector registers.
MIN_TRANSPOSED_MULTIPLICATIONS = 250_000
TRANSPOSED_ROWS = (32, 64)


def aligned_zeros(shape: tuple[int, ...], dtype: DTypeLike) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros, so that vector loads do not span two cache lines."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(n_bytes + CACHE_LINE_BYTES, np.uint8)
    offset = -buffer.ctypes.data % CACHE_LINE_BYTES
    return buffer[offset : offset + n_bytes].view(dtype).reshape(shape)


def aligned_copy(array: np.ndarray) -> np.ndarray:
    """Return a copy with every row aligned to a cache line."""
    *leading_dims, n_cols = array.shape
    aligned = aligned_zeros(
        (*leading_dims, n_cols + -n_cols % (CACHE_LINE_BYTES // array.itemsize)),
        array.dtype,
    )[..., :n_cols]
    aligned[...] = array
    return aligned


def build_matmul(
    left: np.ndarray, right: np.ndarray, out: np.ndarray
) -> Callable[[], object]:
    """Return a callable that writes ``left @ right`` to ``out``.

    Large products are split into row blocks, which keeps each dot product intact.
    """
    n_blocks = (
        _count_blocks(left.shape[-2], math.prod(left.shape[-2:]) * right.shape[-1])
        if left.ndim > 1
        else 1
    )
    if n_blocks > 1:
        return partial(
            np.matmul,
            _split_row_blocks(left, n_blocks),
            _split_row_blocks(right, 1),
            _split_row_blocks(out, n_blocks),
        )
    # ``dot`` has less overhead than ``matmul``, but cannot batch matrices or cast its result, and copies non-contiguous input.
    if right.ndim == 2 and left.dtype == right.dtype == out.dtype and left.flags.forc:
        return partial(left.dot, right, out)
    is_outer = left.ndim > 1 and left.shape[-1] == 1
    return partial(np.multiply if is_outer else np.matmul, left, right, out)


def build_transposed_matmul(
    left: np.ndarray, right: np.ndarray, out: np.ndarray, scratch: np.ndarray
) -> list[Callable[[], object]]:
    """Return callables that, run in order, write ``left @ right.mT`` to ``out``.

    This product avoids repacking only if ``left`` is also column-major.
    """
    n_multiplications = math.prod(left.shape[-2:]) * right.shape[-2]
    if (
        n_multiplications < MIN_TRANSPOSED_MULTIPLICATIONS
        or left.shape[-2] not in TRANSPOSED_ROWS
    ):
        return [build_matmul(left, right.mT, out)]
    col_major = scratch[: left.size].reshape(left.mT.shape).mT
    n_blocks = _count_blocks(right.shape[-2], n_multiplications)
    return [
        partial(np.copyto, col_major, left),
        partial(
            np.matmul,
            _split_row_blocks(col_major, 1),
            _split_row_blocks(right, n_blocks).mT,
            _split_row_blocks(out.mT, n_blocks).mT,
        ),
    ]


def _count_blocks(axis_length: int, n_multiplications: int) -> int:
    """Return the smallest power-of-two block count that avoids repacking, or 1 if it does not divide the axis."""
    n_blocks = 1
    while n_multiplications > n_blocks * MAX_DIRECT_MULTIPLICATIONS:
        n_blocks *= 2
    return 1 if axis_length % n_blocks else n_blocks


def _split_row_blocks(matrix: np.ndarray, n_blocks: int) -> np.ndarray:
    return matrix.reshape(*matrix.shape[:-2], n_blocks, -1, matrix.shape[-1])
