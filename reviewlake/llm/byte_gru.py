"""A bidirectional GRU (Cho et al., 2014) for per-byte classification.

In each direction, with input byte ``x`` and previous hidden state ``h``::

    update    = clip(E_u[x] + h U_u, 0, 1)
    reset     = clip(E_r[x] + h U_r, 0, 1)
    candidate = softsign(E_n[x] + reset * (h U_n))
    h'        = h + update * (candidate - h)

Hard gates and softsign are much cheaper than sigmoid and tanh, which matters when processing
every byte of a corpus. Inputs have shape (position, window).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reviewlake.llm.training import softmax

# Token id used to right-pad windows. Its embedding is zero, so a zero initial state stays zero.
PAD = 256


class _StepCache(NamedTuple):
    position: int
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


class ByteGru:
    """Bidirectional GRU with a linear layer that maps both hidden states to class logits."""

    def __init__(
        self, num_classes: int, hidden: int, rng: np.random.Generator, dtype=np.float32
    ):
        self.embedding = rng.normal(0, 0.1, (2, 3, PAD + 1, hidden)).astype(dtype)
        self.embedding += np.array([0.25, 0.5, 0], dtype)[:, None, None]
        self.embedding[:, :, PAD] = 0
        self.recurrent = rng.normal(
            0, 0.3 / hidden**0.5, (2, 3, hidden, hidden)
        ).astype(dtype)
        self.output = rng.normal(0, 0.5, (2, num_classes, hidden)).astype(dtype)
        self.bias = np.zeros((num_classes, 1), dtype)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.recurrent, self.output, self.bias]

    def _steps(self, direction: int, windows: np.ndarray) -> Iterator[_StepCache]:
        embedding = self.embedding[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((windows.shape[1], recurrent.shape[1]), recurrent.dtype)
        for position in range(len(windows))[:: -1 if direction else 1]:
            gates = embedding.take(windows[position], axis=1)
            hidden_proj = state @ recurrent
            gates[:2] += hidden_proj[:2]
            gates[:2].clip(0, 1, out=gates[:2])
            update, reset, candidate = gates
            next_state = reset * hidden_proj[2]
            candidate += next_state
            np.abs(candidate, out=next_state)
            next_state += 1
            candidate /= next_state
            np.subtract(candidate, state, out=next_state)
            next_state *= update
            next_state += state
            yield _StepCache(position, state, gates, hidden_proj[2], next_state)
            state = next_state

    def _classify(self, windows: np.ndarray, steps_by_direction: list) -> np.ndarray:
        logits = np.tile(self.bias, (len(windows), 1, windows.shape[1]))
        for output_weights, steps in zip(self.output, steps_by_direction):
            for step in steps:
                logits[step.position] += output_weights @ step.after.T
        return softmax(logits, axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (position, class, window), zeroed at padded positions."""
        probs = self._classify(
            windows, [self._steps(direction, windows) for direction in (0, 1)]
        )
        probs *= (windows != PAD)[:, None]
        return probs

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagate through time the mean per-byte cross-entropy against the window labels."""
        steps_by_direction = [
            list(self._steps(direction, windows)) for direction in (0, 1)
        ]
        grad_logits = self._classify(windows, steps_by_direction)
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        grad_logits *= (windows != PAD)[:, None] / np.count_nonzero(windows != PAD)
        grads = [
            self._backward(
                direction, windows, steps_by_direction[direction], grad_logits
            )
            for direction in (0, 1)
        ]
        return [*map(np.stack, zip(*grads)), grad_logits.sum((0, 2))[:, None]]

    def _backward(
        self,
        direction: int,
        windows: np.ndarray,
        steps: list[_StepCache],
        grad_logits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        positions, prev_states, gates, candidate_proj, next_states = map(
            np.stack, zip(*steps)
        )
        grad_logits, (update, reset, candidate) = grad_logits[
            positions
        ], gates.swapaxes(0, 1)

        # Local derivatives of each state w.r.t. the byte embedding and the hidden projection.
        d_candidate = update * (1 - np.abs(candidate)) ** 2
        d_input = np.stack(
            [candidate - prev_states, d_candidate * candidate_proj, d_candidate], axis=1
        )
        d_input[:, :2] *= (gates[:, :2] > 0) & (gates[:, :2] < 1)
        d_hidden_proj = d_input.copy()
        d_hidden_proj[:, 2] *= reset

        grad_state = grad_logits.swapaxes(1, 2) @ self.output[direction]
        recurrent_transposed = self.recurrent[direction].swapaxes(1, 2)
        for step in range(len(steps) - 1, 0, -1):
            grad_via_gates = (
                (d_hidden_proj[step] * grad_state[step]) @ recurrent_transposed
            ).sum(0)
            grad_state[step - 1] += grad_via_gates + grad_state[step] * (
                1 - update[step]
            )

        width = d_input.shape[1] * d_input.shape[3]
        flat_indices = windows[positions][:, :, None] * width + np.arange(width)
        grad_input = (d_input * grad_state[:, None]).swapaxes(1, 2)
        grad_embedding = np.bincount(
            flat_indices.ravel(), grad_input.ravel(), (PAD + 1) * width
        )
        grad_embedding[PAD * width :] = 0
        grad_recurrent = (
            prev_states.swapaxes(1, 2)[:, None] @ (d_hidden_proj * grad_state[:, None])
        ).sum(0)
        return (
            grad_embedding.reshape(PAD + 1, 3, -1).swapaxes(0, 1),
            grad_recurrent,
            (grad_logits @ next_states).sum(0),
        )
