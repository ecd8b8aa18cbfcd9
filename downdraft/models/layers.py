"""Forward and backward passes of a small dense network, run on one batch at a time in Spark tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from downdraft.models.products import (
    aligned_copy,
    aligned_zeros,
    build_matmul,
    build_transposed_matmul,
)

NORM_EPSILON = 1e-5
NORM_MOMENTUM = 0.1
PREDICTION_ROWS = 128

Operations = list[Callable[[], object]]


class Layer(NamedTuple):
    """Parameters of a dense layer.

    ``weights`` has shape (inputs, units). ``norm`` has one row each for the batch norm mean, variance,
    gain and shift, or is empty if the layer is not normalised.
    """

    weights: np.ndarray
    bias: np.ndarray
    norm: np.ndarray

    def folded(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights and bias with batch normalisation folded in, using the running statistics."""
        if not len(self.norm):
            return self.weights, self.bias
        mean, variance, gain, shift = self.norm
        scale = gain / np.sqrt(variance + NORM_EPSILON)
        return self.weights * scale, (self.bias - mean) * scale + shift


class Network:
    """A dense network with optional batch normalisation, ReLU hidden activations and a single output.

    All parameters are stored in the flat vector ``values``, and ``layers`` holds views into it, so
    optimisers and model averaging can treat a network as a single vector. A 2-D ``values`` array
    represents a stack of networks, one per row, which a ``BatchWorkspace`` trains together.
    """

    def __init__(
        self,
        widths: Sequence[int],
        normalised: Sequence[bool],
        values: np.ndarray | None = None,
    ):
        self.widths = tuple(widths)
        self.normalised = tuple(normalised)
        shapes = [
            (fan_in + 1 + 4 * has_norm, units)
            for (fan_in, units), has_norm in zip(
                pairwise(widths), normalised, strict=True
            )
        ]
        end_offsets = np.cumsum([rows * units for rows, units in shapes])
        self.values = np.zeros(end_offsets[-1]) if values is None else values
        chunks = zip(
            np.split(self.values, end_offsets[:-1], axis=-1), shapes, strict=True
        )
        layer_params = (
            chunk.reshape(*self.values.shape[:-1], *shape) for chunk, shape in chunks
        )
        self.layers = [
            Layer(
                params[..., :fan_in, :],
                params[..., fan_in, :],
                params[..., fan_in + 1 :, :].swapaxes(0, -2),
            )
            for params, fan_in in zip(layer_params, widths)
        ]

    def __reduce__(self):
        return Network, (self.widths, self.normalised, self.values)

    @classmethod
    def random(cls, widths: Sequence[int], batch_norm: bool, seed: int) -> Network:
        """Initialise each layer's weights and biases uniformly within +/- 1 / sqrt(fan_in)."""
        network = cls(widths, [batch_norm] * (len(widths) - 2) + [False])
        rng = np.random.default_rng(seed)
        for weights, bias, norm in network.layers:
            bound = len(weights) ** -0.5
            weights[:] = rng.uniform(-bound, bound, weights.shape)
            bias[:] = rng.uniform(-bound, bound, bias.shape)
            norm[1:3] = 1
        return network

    def with_values(self, values: np.ndarray) -> Network:
        return Network(self.widths, self.normalised, values)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Score rows in batches that fit the CPU cache, using the running batch norm statistics.

        Single-precision inputs are processed in single precision.
        """
        dtype = np.result_type(x, np.float32)
        folded_layers = [
            [aligned_copy(param.astype(dtype)) for param in layer.folded()]
            for layer in self.layers
        ]
        get_prediction_pass = cache(partial(_build_prediction_pass, folded_layers))
        outputs = np.empty(len(x), dtype)
        for start in range(0, len(x), PREDICTION_ROWS):
            batch_slice = slice(start, start + PREDICTION_ROWS)
            input_buffer, ops, output_buffer = get_prediction_pass(
                min(len(x) - start, PREDICTION_ROWS)
            )
            input_buffer[...] = x[batch_slice]
            for op in ops:
                op()
            outputs[batch_slice] = output_buffer
        return outputs

    def backpropagate(
        self,
        x: np.ndarray,
        loss_grad_fn: Callable[[np.ndarray], np.ndarray],
        gradient: Network,
        training: bool = True,
    ) -> np.ndarray:
        """Run a forward and backward pass, filling ``gradient`` and returning the batch's outputs.

        ``loss_grad_fn`` computes the gradient of the loss with respect to each output.

        When ``training``, batch normalisation uses the batch statistics and updates the running
        statistics. Otherwise it is frozen and its parameters receive no gradient.
        """
        return BatchWorkspace(
            self, gradient, len(x), np.result_type(x, self.values), training
        ).backpropagate(x, loss_grad_fn)


class BatchWorkspace:
    """Preallocated buffers for a fixed batch size, which minimise allocations in each training step.

    On small batches, allocations, views and scalar conversions cost about as much as the elementwise arithmetic,
    so each NumPy call is bound to its arrays once. The backward pass overwrites activations with their gradients.
    Stacked networks each take their own batch and share the same calls.
    """

    def __init__(
        self,
        network: Network,
        gradient: Network,
        n_rows: int,
        kind: np.dtype,
        training: bool = True,
    ):
        stack_shape = network.values.shape[:-1]
        buffer_size = math.prod(stack_shape) * n_rows * max(network.widths[1:])
        zeros, scratch, mask_buffer = (
            aligned_zeros((buffer_size,), dtype) for dtype in (kind, kind, bool)
        )
        ones = np.ones(n_rows, kind)
        zero = np.zeros((), kind)
        augmented_inputs = np.ones((*stack_shape, n_rows, network.widths[0] + 1), kind)
        self._inputs = inputs = augmented_inputs[..., :-1]
        self._forward: Operations = []
        self._backward: Operations = []
        for layer, layer_grad, width in zip(
            network.layers, gradient.layers, network.widths[1:], strict=True
        ):
            units = aligned_zeros((*stack_shape, n_rows, width), kind)
            if inputs is self._inputs:
                # The bias is stored as an extra row of weights, so a column of ones adds it in the same matmul.
                params = network.values[
                    ..., : augmented_inputs.shape[-1] * width
                ].reshape(*stack_shape, -1, width)
                forward = [build_matmul(augmented_inputs, params, units)]
            else:
                forward = [
                    build_matmul(inputs, layer.weights, units),
                    _broadcast_op(np.add, units, layer.bias, units),
                ]
            backward = [
                build_matmul(ones, units, layer_grad.bias),
                build_matmul(inputs.mT, units, layer_grad.weights),
            ]
            if len(layer.norm):
                norm = _BatchNorm(
                    layer.norm, units, _buffer_view_like(units, scratch), training
                )
                forward = forward + norm.forward()
                backward = norm.backward(layer_grad.norm) + backward
            if inputs is not self._inputs:
                relu_mask = _buffer_view_like(inputs, mask_buffer)
                relu_grad = _buffer_view_like(inputs, scratch)
                forward.insert(
                    0,
                    partial(
                        np.maximum, inputs, _buffer_view_like(inputs, zeros), out=inputs
                    ),
                )
                backward += [
                    partial(np.greater, inputs, zero, relu_mask),
                    *build_transposed_matmul(units, layer.weights, inputs, scratch),
                    partial(np.copyto, relu_grad, relu_mask.view(np.uint8)),
                    partial(np.multiply, inputs, relu_grad, inputs),
                ]
            self._forward, self._backward, inputs = (
                self._forward + forward,
                backward + self._backward,
                units,
            )
        self._outputs = inputs[..., 0]

    def backpropagate(
        self, x: np.ndarray, loss_grad_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Run a forward and backward pass. See ``Network.backpropagate``."""
        self._inputs[...] = x
        for op in self._forward:
            op()
        outputs = self._outputs.copy()
        self._outputs[...] = loss_grad_fn(outputs)
        for op in self._backward:
            op()
        return outputs


class _BatchNorm:
    """Builds one layer's batch normalisation operations, which modify its ``units`` in place."""

    def __init__(
        self, norm: np.ndarray, units: np.ndarray, scratch: np.ndarray, training: bool
    ):
        self.norm = norm
        self.units = units
        self.scratch = scratch
        self.learning = training
        self.standard = aligned_zeros(units.shape, units.dtype)
        self.stretch = np.empty(norm[0].shape, units.dtype)

    def forward(self) -> Operations:
        x = self.units
        x_hat = self.standard
        scale = self.stretch
        n_rows, dtype = x.shape[-2], x.dtype
        running_stats, (gain, shift) = self.norm[:2], self.norm[2:]
        batch_stats, delta, bias_correction = np.ones((3, *running_stats.shape), dtype)
        mean, variance = batch_stats if self.learning else running_stats
        ops = [_broadcast_op(np.subtract, x, mean, x)]
        if self.learning:
            mean_weights = np.full(n_rows, 1 / max(n_rows, 1), dtype)
            bias_correction[1] = n_rows / max(n_rows - 1, 1)
            ops = [
                build_matmul(mean_weights, x, mean),
                *ops,
                partial(np.square, x, x_hat),
                build_matmul(mean_weights, x_hat, variance),
                partial(np.multiply, batch_stats, bias_correction, delta),
                partial(np.subtract, delta, running_stats, delta),
                partial(np.multiply, delta, np.array(NORM_MOMENTUM, dtype), delta),
                partial(np.add, running_stats, delta, running_stats),
            ]
        return [
            *ops,
            partial(np.add, variance, np.array(NORM_EPSILON, dtype), scale),
            partial(np.sqrt, scale, scale),
            partial(np.reciprocal, scale, scale),
            _broadcast_op(np.multiply, x, scale, x_hat),
            _broadcast_op(np.multiply, x_hat, gain, x),
            _broadcast_op(np.add, x, shift, x),
            partial(np.multiply, scale, gain, scale),
        ]

    def backward(self, norm_grad: np.ndarray) -> Operations:
        grad = self.units
        x_hat = self.standard
        scratch = self.scratch
        scale_op = _broadcast_op(np.multiply, grad, self.stretch, grad)
        if not self.learning:
            return [scale_op]
        ones = np.ones(grad.shape[-2], grad.dtype)
        means = np.empty(norm_grad[2:].shape, grad.dtype)
        return [
            partial(np.multiply, grad, x_hat, scratch),
            build_matmul(ones, scratch, norm_grad[2]),
            build_matmul(ones, grad, norm_grad[3]),
            partial(np.divide, norm_grad[2:], np.array(len(ones), grad.dtype), means),
            _broadcast_op(np.multiply, x_hat, means[0], x_hat),
            partial(np.subtract, grad, x_hat, grad),
            _broadcast_op(np.subtract, grad, means[1], grad),
            scale_op,
        ]


def _build_prediction_pass(
    layers: Sequence[Sequence[np.ndarray]], n_rows: int
) -> tuple[np.ndarray, Operations, np.ndarray]:
    """Return the input buffer, operations and output buffer to score ``n_rows`` with (weights, bias) layers."""
    (first_weights, _), ops = layers[0], []
    inputs = input_buffer = np.empty((n_rows, len(first_weights)), first_weights.dtype)
    zeros = aligned_zeros(
        (n_rows * max(len(bias) for _, bias in layers),), input_buffer.dtype
    )
    for weights, bias in layers:
        if inputs is not input_buffer:
            ops.append(
                partial(
                    np.maximum, inputs, _buffer_view_like(inputs, zeros), out=inputs
                )
            )
        # NumPy is about twice as fast on arrays of the same shape as when it has to broadcast.
        units, biases = aligned_zeros((2, n_rows, len(bias)), input_buffer.dtype)
        biases[...] = bias
        ops += [
            build_matmul(inputs, np.ascontiguousarray(weights), units),
            partial(np.add, units, biases, units),
        ]
        inputs = units
    return input_buffer, ops, inputs[:, 0]


def _broadcast_op(
    operation: np.ufunc, matrix: np.ndarray, per_unit: np.ndarray, out: np.ndarray
) -> Callable[[], object]:
    return partial(operation, matrix, per_unit[..., None, :], out)


def _buffer_view_like(matrix: np.ndarray, buffer: np.ndarray) -> np.ndarray:
    return buffer[: matrix.size].reshape(matrix.shape)
