"""Training and inference for a bidirectional GRU that labels every byte of a window.

The cell follows Cho et al. (2014). Windows are batched as the columns of a (position, window) matrix of byte
values, so one NumPy call advances hundreds of them by one time step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Padding token for short windows. Its update gate is zero, so it leaves the hidden state unchanged.
PADDING = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))
_RESET, _UPDATE, _PROPOSAL = range(3)


class Weights(NamedTuple):
    """The network's parameters, or their gradients."""

    inputs: np.ndarray  # shape: (direction, gate, byte, unit)
    recurrent: np.ndarray  # shape: (direction, gate, unit, unit)
    outputs: np.ndarray  # shape: (direction, label, unit)
    bias: np.ndarray  # shape: (label, 1)


class _StepState(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    echo: np.ndarray
    after: np.ndarray


def init_weights(units: int, n_labels: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights, biasing the update gates to cover short- to long-range dependencies."""
    inputs = rng.normal(0, 0.3, (2, 3, PADDING + 1, units))
    inputs[:, _UPDATE] += np.linspace(-1.5, 0.5, units)
    inputs[:, _UPDATE, PADDING] = -1e4
    recurrent = rng.normal(0, 0.5 / np.sqrt(units), (2, 3, units, units))
    outputs = rng.normal(0, 1 / np.sqrt(units), (2, n_labels, units))
    return Weights(
        *(
            param.astype(np.float32)
            for param in (inputs, recurrent, outputs, np.zeros((n_labels, 1)))
        )
    )


def predict(
    weights: Weights, windows: np.ndarray, caches: tuple[list, list] | None = None
) -> np.ndarray:
    """Return probabilities of shape (position, label, window), with zeros at padded positions.

    If given, ``caches`` collects each direction's activations for backpropagation.
    """
    scores = np.tile(weights.bias, (len(windows), 1, windows.shape[1]))
    for direction, order in enumerate(_DIRECTIONS):
        for step_scores, step in zip(
            scores[order], _run_direction(weights, direction, windows[order])
        ):
            step_scores += weights.outputs[direction] @ step.after.T
            if caches:
                caches[direction].append(step)
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= (windows != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
    return scores


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy over all positions by backpropagation through time."""
    caches: tuple[list, list] = ([], [])
    mask = windows != PADDING
    d_logits = predict(weights, windows, caches)
    d_logits[:, labels, np.arange(len(labels))] -= mask
    d_logits /= mask.sum()
    grads = Weights(*map(np.zeros_like, weights))
    grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
    for direction, order in enumerate(_DIRECTIONS):
        h_prev, gates, h_proj, h_next = map(np.stack, zip(*caches[direction]))
        reset, update, candidate = gates.swapaxes(0, 1)
        # Local derivatives of the new state with respect to each gate's input. The loop applies the chain rule.
        d_cand = update * (1 - candidate**2)
        d_gates = np.stack(
            [
                d_cand * h_proj * 2 * reset * (1 - reset),
                (candidate - h_prev) * 2 * update * (1 - update),
                d_cand,
            ],
            axis=1,
        )
        d_recurrent = d_gates.copy()
        d_recurrent[:, _PROPOSAL] *= reset
        d_outputs = d_logits[order].swapaxes(1, 2) @ weights.outputs[direction]
        recurrent_t = weights.recurrent[direction].swapaxes(1, 2)
        d_carry = 0
        for position in reversed(range(len(windows))):
            d_state = d_outputs[position] + d_carry
            d_gates[position] *= d_state
            d_recurrent[position] *= d_state
            d_carry = d_state * (1 - update[position]) + (
                d_recurrent[position] @ recurrent_t
            ).sum(axis=0)
        grads.outputs[direction] = (d_logits[order] @ h_next).sum(axis=0)
        grads.recurrent[direction] = (h_prev.swapaxes(1, 2)[:, None] @ d_recurrent).sum(
            axis=0
        )
        idx = (
            np.arange(grads.inputs[direction].size)
            .reshape(grads.inputs[direction].shape)
            .take(windows[order], axis=1)
        )
        np.add.at(
            grads.inputs[direction].reshape(-1),
            idx.ravel(),
            d_gates.swapaxes(0, 1).ravel(),
        )
    return grads


def train(
    weights: Weights,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Train ``weights`` in place using Adam, gradient clipping and linear learning rate decay."""
    moments1 = [np.zeros_like(param) for param in weights]
    moments2 = [np.zeros_like(param) for param in weights]
    for step in range(1, steps + 1):
        grads = compute_gradients(weights, *next_batch())
        norm = max(1.0, float(np.sqrt(sum((g**2).sum() for g in grads))))
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weight, grad, moment1, moment2 in zip(weights, grads, moments1, moments2):
            moment1 += 0.1 * (grad / norm - moment1)
            moment2 += 0.01 * ((grad / norm) ** 2 - moment2)
            weight -= step_size * moment1 / (np.sqrt(moment2) + 1e-8)


def _run_direction(
    weights: Weights, direction: int, windows: np.ndarray
) -> Iterator[_StepState]:
    """Run the GRU in one direction. Sigmoid gates are computed as (1 + tanh) / 2, which is fastest in NumPy."""
    inputs = weights.inputs[direction]
    recurrent = weights.recurrent[direction]
    h_prev = np.zeros((windows.shape[1], inputs.shape[-1]), inputs.dtype)
    for tokens in windows:
        gates = inputs.take(tokens, axis=1)
        projections = h_prev @ recurrent
        sigmoid_gates = gates[:_PROPOSAL]
        candidate = gates[_PROPOSAL]
        sigmoid_gates += projections[:_PROPOSAL]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += gates[_RESET] * projections[_PROPOSAL]
        np.tanh(candidate, out=candidate)
        h_next = candidate - h_prev
        h_next *= gates[_UPDATE]
        h_next += h_prev
        yield _StepState(h_prev, gates, projections[_PROPOSAL], h_next)
        h_prev = h_next
