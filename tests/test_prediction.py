"""Tests for batched network inference with preallocated buffers."""

from __future__ import annotations

import numpy as np
import pytest

from downdraft.models.layers import PREDICTION_ROWS, Network


@pytest.mark.parametrize("batch_norm", [False, True])
@pytest.mark.parametrize("n_rows", [0, 1, PREDICTION_ROWS, 3 * PREDICTION_ROWS + 5])
def test_batched_prediction_matches_full_forward_pass(batch_norm, n_rows):
    network = Network.random([16, 256, 128, 5, 1], batch_norm, seed=1)
    x = activations = np.random.default_rng(0).normal(size=(n_rows, 16))
    for layer in network.layers:
        weights, bias = layer.folded()
        pre_activations = activations @ weights + bias
        activations = np.maximum(pre_activations, 0)
    np.testing.assert_allclose(
        network.predict(x), pre_activations[:, 0], rtol=0, atol=1e-13, strict=True
    )


def test_full_batches_reuse_one_buffer_per_layer(monkeypatch):
    def mock_maximum(x1: np.ndarray, x2: np.ndarray, out: np.ndarray) -> None:
        buffers.append(out)

    buffers = []
    monkeypatch.setattr(np, "maximum", mock_maximum)
    Network.random([3, 8, 4, 1], batch_norm=False, seed=1).predict(
        np.ones((10 * PREDICTION_ROWS, 3))
    )
    assert (len(buffers), len(set(map(id, buffers)))) == (20, 2)
