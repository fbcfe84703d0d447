"""A bidirectional GRU (Cho et al., 2014) that labels every byte of a window.

Windows are batched as columns of an array of shape (positions, windows), so one matrix product
advances all of them by one time step in both directions. Gates use softsign, x / (1 + |x|), which
has a similar shape to tanh at a tenth of the cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

PADDING = 256
_VOCAB_SIZE = 257


@dataclass(frozen=True)
class ByteGRU:
    """The weights of a byte-level GRU. Gates are ordered reset, update, candidate.

    Attributes:
        inputs: Input weights, including biases, of shape (gate, direction * 257 + symbol, hidden).
        recurrent: Recurrent weights of shape (gate, direction, hidden, hidden).
        output: Output weights of shape (direction, label, hidden).
        bias: Output bias of shape (label, 1).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, num_labels: int, rng: np.random.Generator
    ) -> ByteGRU:
        """Create a GRU with small random weights and update gates biased to retain the state."""
        inputs = rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, hidden_size))
        inputs[1] -= 1
        recurrent = rng.normal(
            0, 0.5 / hidden_size**0.5, (3, 2, hidden_size, hidden_size)
        )
        output = rng.normal(0, 1 / hidden_size**0.5, (2, num_labels, hidden_size))
        params = (inputs, recurrent, output, np.zeros((num_labels, 1)))
        return cls(*(param.astype(np.float32) for param in params))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        """The weight arrays, in the same order as `gradients`."""
        return self.inputs, self.recurrent, self.output, self.bias

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities of shape (position, label, window), with 0 for padding."""
        logits = np.zeros(
            (len(windows), len(self.bias), windows.shape[1]), self.bias.dtype
        )
        for position, (state, *_) in enumerate(
            self._steps(_bidirectional_indices(windows))
        ):
            forward, backward = self.output @ state.transpose(0, 2, 1)
            logits[position] += forward
            logits[-1 - position] += backward
        return self._normalised(logits, windows)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Backpropagate the mean per-byte cross-entropy through time, given one label per window."""
        input_ids = _bidirectional_indices(windows)
        states, activations, inv_denoms, candidate_proj = map(
            np.stack, zip(*self._steps(input_ids))
        )
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])

        direction_logits = self.output @ states.transpose(0, 1, 3, 2)
        grad_logits = self._normalised(
            direction_logits[:, 0] + direction_logits[::-1, 1], windows
        )
        valid_mask = windows != PADDING
        grad_logits[:, labels, np.arange(len(labels))] -= valid_mask
        grad_logits /= max(1, int(valid_mask.sum()))
        grad_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_output = grad_logits.transpose(0, 1, 3, 2) @ self.output

        # Derivatives of each state with respect to the input and recurrent terms of its three gates.
        reset = (1 + activations[:, 0]) / 2
        update = (1 + activations[:, 1]) / 2
        candidate = activations[:, 2]
        grad_input = inv_denoms * inv_denoms
        grad_input[:, 2] *= update
        grad_input[:, 1] *= (candidate - prev_states) / 2
        grad_input[:, 0] *= grad_input[:, 2] * candidate_proj / 2
        grad_recurrent = grad_input.copy()
        grad_recurrent[:, 2] *= reset

        recurrent_transposed = np.ascontiguousarray(
            self.recurrent.transpose(0, 1, 3, 2)
        )
        grad_state = np.zeros_like(states[0])
        for position in reversed(range(len(windows))):
            grad_state += grad_from_output[position]
            grad_input[position] *= grad_state
            grad_recurrent[position] *= grad_state
            grad_state *= 1 - update[position]
            grad_state += (grad_recurrent[position] @ recurrent_transposed).sum(axis=0)

        unit_grads = grad_input.transpose(1, 4, 0, 2, 3).reshape(-1, input_ids.size)
        grad_embeddings = np.array(
            [
                np.bincount(input_ids.ravel(), grad, 2 * _VOCAB_SIZE)
                for grad in unit_grads
            ]
        )
        return (
            grad_embeddings.reshape(3, -1, 2 * _VOCAB_SIZE).transpose(0, 2, 1),
            (prev_states.transpose(0, 1, 3, 2)[:, None] @ grad_recurrent).sum(axis=0),
            (grad_logits @ states).sum(axis=0),
            grad_logits[:, 0].sum(axis=(0, 2))[:, None],
        )

    def _steps(self, input_ids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's state, activations, 1 / (1 + |x|) and candidate recurrent projection."""
        state = np.zeros(
            (*input_ids.shape[1:], self.inputs.shape[2]), self.inputs.dtype
        )
        for step_ids in input_ids:
            gates = self.inputs.take(step_ids, axis=1)
            recurrent_proj = state @ self.recurrent
            inv_denoms = np.empty_like(gates)
            gates[:2] += recurrent_proj[:2]
            _activate_in_place(gates[:2], inv_denoms[:2])
            rescaled_gates = gates[:2] + 1
            rescaled_gates *= 0.5
            reset, update = rescaled_gates
            reset *= recurrent_proj[2]
            gates[2] += reset
            _activate_in_place(gates[2], inv_denoms[2])
            update *= gates[2] - state
            state = state + update
            yield state, gates, inv_denoms, recurrent_proj[2]

    def _normalised(self, logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits += self.bias
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits *= (windows != PADDING)[:, None] / logits.sum(axis=1, keepdims=True)
        return logits


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into `inputs` for both directions, of shape (step, direction, window)."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


def _activate_in_place(values: np.ndarray, inv_denoms: np.ndarray) -> None:
    np.abs(values, out=inv_denoms)
    inv_denoms += 1
    np.divide(1, inv_denoms, out=inv_denoms)
    values *= inv_denoms
