"""Bounded sampling and gradient descent utilities for training small models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame


def oversample_candidates(
    pinned_df: DataFrame, sample_key: Column, target_rows: int
) -> DataFrame:
    """Return the ``target_rows`` rows with the smallest ``sample_key``, plus a six-sigma margin.

    ``sample_key`` is a hash uniformly distributed between 0 and 1.
    """
    expected_rows = target_rows + 6 * target_rows**0.5 + 20
    total_rows = pinned_df.count()
    return pinned_df.filter(sample_key < expected_rows / max(total_rows, 1))


def bounded_sample(pinned_df: DataFrame, sample_key: Column, max_rows: int) -> pa.Table:
    """Collect the first ``max_rows`` rows by ``sample_key``, independent of partitioning.

    A limit alone would send that many rows from each partition to one task, which over thousands
    of partitions is the whole table. To avoid this, only prefiltered candidates are sorted.
    """
    return (
        oversample_candidates(pinned_df, sample_key, max_rows)
        .orderBy(sample_key, *pinned_df.columns)
        .limit(max_rows)
        .toArrow()
    )


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Convert logits to probabilities in place."""
    logits -= logits.max(axis, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis, keepdims=True)
    return logits


class Adam:
    """Adam (Kingma and Ba, 2015), with linear learning rate decay to zero over ``steps`` steps."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Update the parameters in place."""
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            self._parameters, gradients, self._moments
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad * grad - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
