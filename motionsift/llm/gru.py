"""A small bidirectional GRU that classifies every byte in a batch of equal-length segments.

    reset, update = gate(E[byte] + state U)
    candidate     = softsign(E[byte] + reset * (state U))
    state        += update * (candidate - state)

Both gates and the candidate have their own embedding E and recurrent weights U per direction. ``softsign`` replaces
tanh, and ``gate`` is softsign rescaled to 0..1. They cost a quarter as much as the usual activations, which matters
because the network runs over every byte of a corpus.
"""

from __future__ import annotations

import numpy as np

PADDING = 256

_N_SYMBOLS = PADDING + 1
_RESET, _UPDATE, _CANDIDATE = range(3)


def _softsign(values: np.ndarray) -> None:
    divisor = np.abs(values)
    divisor += 1
    values /= divisor


class BidirectionalGRU:
    """A byte-level classifier. Inputs are byte arrays of shape (position, segment), right-padded with ``PADDING``."""

    def __init__(
        self,
        n_classes: int,
        n_hidden: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> None:
        self.inputs = rng.normal(0, 0.1, (3, 2 * _N_SYMBOLS, n_hidden)).astype(dtype)
        self.recurrent = rng.normal(
            0, 0.5 * n_hidden**-0.5, (3, 2, n_hidden, n_hidden)
        ).astype(dtype)
        self.outputs = rng.normal(0, n_hidden**-0.5, (2, n_classes, n_hidden)).astype(
            dtype
        )
        self.bias = np.zeros((n_classes, 1), dtype)
        # Initialize units with short to long time scales. Padding zeroes the update gate, leaving the state unchanged.
        self.inputs[_UPDATE] -= np.linspace(0, 4, n_hidden, dtype=dtype)
        self.inputs[_UPDATE, PADDING::_N_SYMBOLS] = -1e20

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    @staticmethod
    def _both_ways(segments: np.ndarray) -> np.ndarray:
        return np.stack([segments, segments[::-1] + _N_SYMBOLS], axis=1).astype(np.intp)

    def _states(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the hidden state after each step, with shape (direction, step, segment, unit)."""
        n_steps, _, n_segments = symbols.shape
        states = np.empty(
            (2, n_steps, n_segments, self.inputs.shape[-1]), self.inputs.dtype
        )
        state = np.zeros_like(states[:, 0])
        for step in range(n_steps):
            activations = self.inputs.take(symbols[step], axis=1)
            hidden_proj = state @ self.recurrent
            gates = activations[:_CANDIDATE]
            candidate = activations[_CANDIDATE]
            gates += hidden_proj[:_CANDIDATE]
            _softsign(gates)
            gates += 1
            gates *= 0.5
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            _softsign(candidate)
            if cache is not None:
                cache.append((state, activations, hidden_proj[_CANDIDATE]))
            state = np.add(
                state, gates[_UPDATE] * (candidate - state), out=states[:, step]
            )
        return states

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        _, n_steps, n_segments, n_hidden = states.shape
        forward, backward = self.outputs @ states.reshape(2, -1, n_hidden).mT
        logits = (forward + self.bias).reshape(-1, n_steps, n_segments)
        logits += backward.reshape(logits.shape)[:, ::-1]
        logits -= logits.max(axis=0)
        probs = np.exp(logits, out=logits)
        probs /= probs.sum(axis=0)
        return probs

    def probabilities(self, segments: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (class, position, segment). Padded positions are zero."""
        return self._softmax(self._states(self._both_ways(segments))) * (
            segments != PADDING
        )

    def gradients(self, segments: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagate the mean log loss through time, using each segment's label as the target for all its bytes."""
        symbols = self._both_ways(segments)
        cache = []
        mask = segments != PADDING
        states = self._states(symbols, cache)
        n_hidden = states.shape[-1]
        d_logits = self._softmax(states)
        d_logits[labels, :, np.arange(len(labels))] -= 1
        d_logits *= mask / mask.sum()
        d_logits_by_direction = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
            2, len(d_logits), -1
        )
        d_output_states = (d_logits_by_direction.mT @ self.outputs).reshape(
            states.shape
        )

        d_inputs = np.empty((3, *symbols.shape, n_hidden), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for step in reversed(range(len(cache))):
            prev_state, activations, hidden_proj = cache[step]
            (reset, update, candidate), delta = activations, d_inputs[:, step]
            d_state = d_state + d_output_states[:, step]
            delta[_CANDIDATE] = d_state * update * (1 - np.abs(candidate)) ** 2
            delta[_RESET], delta[_UPDATE] = delta[_CANDIDATE] * hidden_proj, d_state * (
                candidate - prev_state
            )
            delta[:_CANDIDATE] *= (
                2
                * np.minimum(activations[:_CANDIDATE], 1 - activations[:_CANDIDATE])
                ** 2
            )
            d_hidden_proj = delta.copy()
            d_hidden_proj[_CANDIDATE] *= reset
            d_recurrent += prev_state.mT @ d_hidden_proj
            d_state = d_state * (1 - update) + (d_hidden_proj @ self.recurrent.mT).sum(
                axis=0
            )

        flat_indices = (symbols[..., None] * n_hidden + np.arange(n_hidden)).ravel()
        d_embeddings = [
            np.bincount(flat_indices, grad.ravel(), self.inputs[0].size)
            for grad in d_inputs
        ]
        d_outputs = d_logits_by_direction @ states.reshape(2, -1, n_hidden)
        d_bias = d_logits_by_direction[0].sum(axis=1, keepdims=True)
        return [
            np.reshape(d_embeddings, self.inputs.shape),
            d_recurrent,
            d_outputs,
            d_bias,
        ]
