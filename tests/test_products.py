"""Tests that tiled matrix multiplication over aligned buffers matches the full matrix product."""

from __future__ import annotations

import numpy as np
import pytest

from downdraft.models import products


@pytest.mark.parametrize("n_rows", [1, 32, 33, 64, 128, 129])
def test_forward_and_backward_matmuls_match_numpy_for_any_batch_size(n_rows):
    rng = np.random.default_rng(0)
    shapes = (n_rows, 256), (256, 128), (n_rows, 128)
    x, weights, grad_output = (
        rng.integers(-9, 9, shape).astype(np.float32) for shape in shapes
    )
    grad_input, grad_weights, output = (
        products.aligned_zeros(shape, np.float32) for shape in shapes
    )
    backward_ops = products.build_transposed_matmul(
        grad_output, weights, grad_input, np.empty(x.size, np.float32)
    )
    for op in (
        products.build_matmul(x, weights, output),
        products.build_matmul(x.T, grad_output, grad_weights),
        *backward_ops,
    ):
        op()
    np.testing.assert_array_equal(output, x @ weights)
    np.testing.assert_array_equal(grad_weights, x.T @ grad_output)
    np.testing.assert_array_equal(grad_input, grad_output @ weights.T)
    assert not any(
        buffer.ctypes.data % products.CACHE_LINE_BYTES
        for buffer in (grad_input, grad_weights, output)
    )


def test_large_matmul_is_tiled_to_avoid_repacking():
    left, right, _ = products.build_matmul(
        np.ones((128, 256)), np.ones((256, 128)), np.empty((128, 128))
    ).args
    assert (
        products.MAX_DIRECT_MULTIPLICATIONS / 2
        < left.shape[-2] * right.size
        <= products.MAX_DIRECT_MULTIPLICATIONS
    )
