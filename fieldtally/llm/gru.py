"""A bidirectional GRU for byte-level sequence labelling.

Batches are time-major, with one row per time step and one column per sequence, so each step takes
a few matrix operations for the whole batch. Shorter sequences are padded with `PAD`, which leaves
the hidden state unchanged and contributes no gradient.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

PAD = 256

# Time step order for the forward and reverse directions.
_DIRECTION_SLICES = (slice(None), slice(None, None, -1))
_RESET, _UPDATE, _CANDIDATE = range(3)
_MAX_GRADIENT_NORM = 1.0


class BidirectionalGRU(NamedTuple):
    """GRU weights or their gradients. All fields except `bias` have a leading direction axis."""

    inputs: np.ndarray  # gate, symbol, unit
    recurrent: np.ndarray  # gate, unit, unit
    outputs: np.ndarray  # label, unit
    bias: np.ndarray  # label, 1

    @classmethod
    def random(
        cls, units: int, num_labels: int, rng: np.random.Generator
    ) -> BidirectionalGRU:
        """Initialize small random weights, biasing the update gates towards the previous state."""
        inputs = rng.normal(0, 0.3, (2, 3, PAD + 1, units))
        inputs[:, _UPDATE] += np.linspace(-0.5, 1.5, units)
        # Saturate the update gate so that padding neither changes the state nor gets a gradient.
        inputs[:, _UPDATE, PAD] = 1e3
        recurrent = rng.normal(0, 0.5 / np.sqrt(units), (2, 3, units, units))
        outputs = rng.normal(0, 1 / np.sqrt(units), (2, num_labels, units))
        weights = (inputs, recurrent, outputs, np.zeros((num_labels, 1)))
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(
        self, symbols: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return label probabilities with shape (step, label, sequence), and 0 at padding.

        If `cache` is given, each direction's activations are appended to it for the backward pass.
        """
        logits = np.zeros(
            (len(symbols), len(self.bias), symbols.shape[1]), self.bias.dtype
        )
        for direction, order in enumerate(_DIRECTION_SLICES):
            steps = self._steps(direction, symbols[order])
            if cache is not None:
                cache.append(steps := list(steps))
            for step_logits, step in zip(logits[order], steps):
                step_logits += self.outputs[direction] @ step.state.T
        logits += self.bias
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits *= (symbols != PAD)[:, None] / logits.sum(axis=1, keepdims=True)
        return logits

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> BidirectionalGRU:
        """Compute gradients of mean per-position cross-entropy by backpropagation through time."""
        cache, valid_mask = [], symbols != PAD
        d_logits = self.probabilities(symbols, cache)
        d_logits -= (
            labels[:, None] == np.arange(len(self.bias))[:, None]
        ) & valid_mask[:, None]
        d_logits /= valid_mask.sum()
        grads = BidirectionalGRU(*map(np.zeros_like, self))
        grads.bias[:, 0] = d_logits.sum(axis=(0, 2))

        for direction, (order, steps) in enumerate(zip(_DIRECTION_SLICES, cache)):
            recurrent_t = np.ascontiguousarray(
                self.recurrent[direction].transpose(0, 2, 1)
            )
            d_state = np.zeros_like(steps[0].state)
            d_inputs = np.empty((3, len(steps), *d_state.shape), d_state.dtype)
            for t in reversed(range(len(steps))):
                step = steps[t]
                d_step_logits = d_logits[order][t]
                d_gates = d_inputs[:, t]
                reset, update, candidate = step.gates
                grads.outputs[direction] += d_step_logits @ step.state
                d_state += d_step_logits.T @ self.outputs[direction]

                d_candidate = d_state * (1 - update)
                d_gates[_CANDIDATE] = d_candidate * (1 - candidate**2)
                d_gates[_UPDATE] = d_candidate * (step.before - candidate) * 2 * update
                d_candidate_proj = d_gates[_CANDIDATE] * reset
                d_gates[_RESET] = d_candidate_proj * step.recalled * 2 * (1 - reset)

                d_projections = np.stack(
                    [d_gates[_RESET], d_gates[_UPDATE], d_candidate_proj]
                )
                grads.recurrent[direction] += step.before.T @ d_projections
                d_state = d_state * update + (d_projections @ recurrent_t).sum(axis=0)
            symbol_ids = np.unique(symbols)
            one_hot = (symbol_ids[:, None] == symbols[order].ravel()).astype(
                d_inputs.dtype
            )
            grads.inputs[direction][:, symbol_ids] = one_hot @ d_inputs.reshape(
                3, symbols.size, -1
            )
        return grads

    def _steps(self, direction: int, symbols: np.ndarray) -> Iterator[_Step]:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((symbols.shape[1], recurrent.shape[1]), recurrent.dtype)
        for row in symbols:
            gates = inputs.take(row, axis=1)
            projections = state @ recurrent
            prev_state = state
            # The reset and update gates use sigmoid(2x), computed as (tanh(x) + 1) / 2.
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            sigmoid_gates += projections[:_CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += gates[_RESET] * projections[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            state = prev_state - candidate
            state *= gates[_UPDATE]
            state += candidate
            yield _Step(prev_state, gates, projections[_CANDIDATE], state)


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


def train(
    network: BidirectionalGRU,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Train the network in place with Adam, decaying the learning rate to zero over `steps`."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        gradients = network.gradients(*next_batch())
        norm = float(np.sqrt(sum((gradient**2).sum() for gradient in gradients)))
        lr = learning_rate * min(1, 2 * (1 - (step - 1) / steps))
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            gradient /= max(1, norm / _MAX_GRADIENT_NORM)
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
