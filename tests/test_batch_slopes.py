"""Tests that the gradient function prepared once per training block matches the loss's direct gradient."""

from __future__ import annotations

import numpy as np
import pytest

from downdraft.models.losses import CrossEntropy, Huber


@pytest.mark.parametrize("kind", [np.float32, np.float64])
@pytest.mark.parametrize(
    "loss", [CrossEntropy(1, 30.3), CrossEntropy(7.1, 7.1), Huber(), Huber(0.3)]
)
def test_batch_gradient_matches_direct_gradient_exactly(loss, kind):
    rng = np.random.default_rng(0)
    targets = rng.integers(0, 2, 100).astype(kind)
    outputs = np.append(rng.normal(0, 5, 60), [0, np.inf, -np.inf, np.nan]).astype(kind)
    gradient_fn = loss.batch_slope(targets)
    for batch in (slice(0, 64), slice(36, 100)):
        np.testing.assert_array_equal(
            gradient_fn(outputs, batch),
            loss.slope(outputs, targets[batch]),
            strict=True,
        )
