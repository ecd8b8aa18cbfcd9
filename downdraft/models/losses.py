"""Per-row loss functions, computed from a network's raw output layer."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from downdraft.models.dense import sigmoid
from downdraft.operators.classification_reports import MAX_ROW_LOSS
from downdraft.operators.regression_reports import HUBER_DELTA

# Maps a batch's outputs and its index into the targets to the loss gradient with respect to each output.
BatchGradient = Callable[[np.ndarray, slice | int], np.ndarray]


@dataclass(frozen=True)
class CrossEntropy:
    """Class-weighted binary cross-entropy. ``score`` is 1 for rows classified correctly at a 0.5 threshold."""

    negative_weight: float = 1.0
    positive_weight: float = 1.0
    max_row_loss: float = MAX_ROW_LOSS

    def value(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return self._weights(labels) * np.minimum(
            np.logaddexp(0, outputs) - labels * outputs, self.max_row_loss
        )

    def slope(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return self._weights(labels) * (sigmoid(outputs) - labels)

    def batch_slope(self, labels: np.ndarray) -> BatchGradient:
        """Return a mini-batch gradient function equivalent to ``slope``, with precomputed weights and constants."""
        weights = self._weights(labels)
        half = np.array(0.5, np.result_type(labels, np.float32))
        return lambda outputs, idx: weights[idx] * (
            half + half * np.tanh(half * outputs) - labels[idx]
        )

    def score(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return (outputs > 0) == labels

    def _weights(self, labels: np.ndarray) -> np.ndarray:
        return (
            self.negative_weight
            + (self.positive_weight - self.negative_weight) * labels
        )


@dataclass(frozen=True)
class Huber:
    """Huber loss: quadratic for errors up to ``delta`` and linear beyond. ``score`` is the squared error."""

    delta: float = HUBER_DELTA

    def value(self, outputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        gradient = self.slope(outputs, targets)
        return gradient * (outputs - targets - gradient / 2)

    def slope(self, outputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return (outputs - targets).clip(-self.delta, self.delta)

    def batch_slope(self, targets: np.ndarray) -> BatchGradient:
        """Return a mini-batch gradient function equivalent to ``slope``, with precomputed clipping bounds."""
        low, high = (
            np.array(bound, np.result_type(targets, np.float32))
            for bound in (-self.delta, self.delta)
        )
        return lambda outputs, idx: np.minimum(
            np.maximum(outputs - targets[idx], low), high
        )

    def score(self, outputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return (outputs - targets) ** 2
