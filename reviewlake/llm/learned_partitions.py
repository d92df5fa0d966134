"""Learned vector space partitions that co-locate nearest neighbours (Dong et al., 2020).

A sample's nearest-neighbour graph is split into balanced partitions. A small classifier is then
trained on the partition labels to assign all other vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reviewlake.llm.arrays import positions_within_runs
from reviewlake.llm.training import Adam, softmax


def _bisect_recursively(
    vectors: np.ndarray, n_parts: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign equal-sized partitions by recursively splitting on the axis between two centroids."""
    if n_parts == 1:
        return np.zeros(len(vectors), np.intp)
    direction = rng.normal(size=vectors.shape[1])
    for _ in range(3):
        order = np.argsort(vectors @ direction, kind="stable")
        low, high = np.split(order, [len(vectors) * (n_parts // 2) // n_parts])
        direction = vectors[high].mean(0) - vectors[low].mean(0)
    labels = np.empty(len(vectors), np.intp)
    labels[low] = _bisect_recursively(vectors[low], n_parts // 2, rng)
    labels[high] = (
        _bisect_recursively(vectors[high], n_parts - n_parts // 2, rng) + n_parts // 2
    )
    return labels


def _within_quota(
    groups: np.ndarray, gains: np.ndarray, quotas: np.ndarray
) -> np.ndarray:
    """Return a mask selecting the top ``quotas[group]`` moves by gain in each group."""
    order = np.lexsort([-gains, groups])
    allowed = np.empty(len(groups), bool)
    allowed[order] = positions_within_runs(groups[order]) < quotas[groups[order]]
    return allowed


def balanced_partition(
    vectors: np.ndarray,
    neighbours: np.ndarray,
    n_parts: int,
    slack: float = 0.1,
    rounds: int = 20,
) -> np.ndarray:
    """Assign nodes to partitions with a small edge cut and a size imbalance of about ``slack``.

    Uses size-constrained label propagation (Meyerhenke et al., 2014), starting from an even split.
    Each round, a random half of the nodes move to their neighbours' most common partition, subject
    to the size limits.
    """
    n_nodes = len(vectors)
    rng = np.random.default_rng(0)
    labels = _bisect_recursively(vectors, n_parts, rng)
    node_ids = np.repeat(np.arange(n_nodes), neighbours.shape[1])
    src = np.append(node_ids, neighbours)
    dst = np.append(neighbours, node_ids)
    min_size = np.floor((1 - slack) * n_nodes / n_parts)
    max_size = np.ceil((1 + slack) * n_nodes / n_parts)
    for _ in range(rounds):
        active = (rng.random(n_nodes) < 0.5)[src]
        keys, votes = np.unique(
            src[active] * n_parts + labels[dst[active]], return_counts=True
        )
        nodes, targets = np.divmod(keys, n_parts)
        gains = (
            votes
            - np.bincount(nodes, votes * (targets == labels[nodes]), n_nodes)[nodes]
        )
        nodes, targets, gains = (array[gains > 0] for array in (nodes, targets, gains))
        is_best = _within_quota(nodes, gains, np.ones(n_nodes))
        nodes, targets, gains = nodes[is_best], targets[is_best], gains[is_best]
        sizes = np.bincount(labels, minlength=n_parts)
        fits_target = _within_quota(targets, gains, max_size - sizes)
        can_move = fits_target & _within_quota(
            labels[nodes], gains * fits_target, sizes - min_size
        )
        labels[nodes[can_move]] = targets[can_move]
    return labels


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps unit vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, vectors: np.ndarray, neighbours: np.ndarray, n_parts: int, steps: int = 200
    ) -> Router:
        """Fit the router on soft labels from the partitions of each vector and its neighbours.

        Including the neighbours makes lower-ranked predictions useful too.
        """
        vectors = vectors.astype(np.float32)
        rng = np.random.default_rng(0)
        labels = balanced_partition(vectors, neighbours, n_parts)
        target_labels = np.column_stack([labels, labels[neighbours]])
        mean = vectors.mean(0)
        std = max((vectors - mean).std(), 1e-6)
        inputs = (vectors - mean) / std

        weights = np.zeros((inputs.shape[1], n_parts), np.float32)
        bias = np.zeros(n_parts, np.float32)
        optimiser = Adam([weights, bias], 0.4 / inputs.shape[1] ** 0.5, steps)
        for batch_indices in rng.integers(0, len(inputs), (steps, 512)):
            errors = softmax(inputs[batch_indices] @ weights + bias, axis=1)
            for column in target_labels[batch_indices].T:
                errors[np.arange(len(batch_indices)), column] -= (
                    1 / target_labels.shape[1]
                )
            optimiser.step([inputs[batch_indices].T @ errors, errors.sum(0)])
        return cls(weights / std, bias - mean @ weights / std)

    def likeliest(self, vectors: np.ndarray, top_k: int) -> np.ndarray:
        """Return the ``top_k`` partitions for each vector, in descending order of probability."""
        logits = vectors @ self.weights + self.bias
        ranked = (
            logits.argmax(1)[:, None]
            if top_k == 1
            else np.argsort(-logits, 1, kind="stable")
        )
        return ranked[:, :top_k].astype(np.int32)
