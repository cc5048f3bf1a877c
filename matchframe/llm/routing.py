"""Learn a partitioning of vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with few edges between them. A softmax
classifier is then trained to predict which partitions hold a vector's neighbours, which extends the
partitioning to unseen vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GRAPH_NEIGHBOURS = 10

_SEED = 7
_MAX_SCORES_PER_BATCH = 4_000_000
_DIFFUSION_STEPS = 40
_SWAP_PASSES = 30
_TRAINING_STEPS = 400
_BATCH_ROWS = 512
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class Router:
    """A linear softmax classifier that routes vectors by direction, ignoring magnitude."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> Router:
        """Learn 2**depth partitions from the rows of `sample`."""
        neighbours = build_knn_graph(sample, GRAPH_NEIGHBOURS)
        partitions = partition_graph(neighbours, depth)
        points = _normalise_vectors(sample)
        mean = points.mean(axis=0)
        std = float((points - mean).std()) or 1.0
        inputs = np.c_[(points - mean) / std, np.ones(len(points))]
        coefficients = _fit_softmax(
            inputs, np.c_[partitions, partitions[neighbours]], 2**depth
        )
        return cls(
            coefficients[:-1] / std, coefficients[-1] - mean @ coefficients[:-1] / std
        )

    @property
    def dimensions(self) -> int:
        return len(self.weights)

    @classmethod
    def from_numbers(cls, flat_params: np.ndarray, dimensions: int) -> Router:
        rows = np.reshape(flat_params, (dimensions + 1, -1))
        return cls(rows[:-1], rows[-1])

    def to_numbers(self) -> list[float]:
        return np.append(self.weights, self.bias).tolist()

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return log-probabilities with one row per vector and one column per partition."""
        logits = _normalise_vectors(vectors) @ self.weights + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def build_knn_graph(sample: np.ndarray, k: int) -> np.ndarray:
    """Return each row's top `k` other rows by inner product, or all others if there are fewer."""
    points = (sample / np.abs(sample).max()).astype(np.float32)
    k = min(k, len(points) - 1)
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(points))
    neighbours = np.empty((len(points), k), np.int64)
    for start in range(0, len(points), batch_size):
        distances = -points[start : start + batch_size] @ points.T
        np.fill_diagonal(distances[:, start:], np.inf)
        neighbours[start : start + batch_size] = np.argpartition(distances, k, axis=1)[
            :, :k
        ]
    return neighbours


def partition_graph(neighbours: np.ndarray, depth: int) -> np.ndarray:
    """Assign each node to one of 2**depth partitions whose sizes differ by at most one.

    Spectral bisection splits each partition at the median of the slowest mode of a random walk
    within it. Nodes with more neighbours in another partition are then swapped in equal numbers.
    """
    nodes = np.arange(len(neighbours))
    rng = np.random.default_rng(_SEED)
    edges = np.stack([nodes.repeat(neighbours.shape[1]), neighbours.ravel()])
    edges = np.hstack([edges, edges[::-1]])
    partitions = np.zeros(len(nodes), np.int64)
    for _ in range(depth):
        src, dst = edges[:, partitions[edges[0]] == partitions[edges[1]]]
        degrees = np.bincount(src, minlength=len(nodes)) + 1
        mode = rng.normal(size=len(nodes))
        for _ in range(_DIFFUSION_STEPS):
            mode = (mode + np.bincount(src, mode[dst], len(nodes))) / degrees
            mode -= (
                np.bincount(partitions, mode * degrees)
                / np.bincount(partitions, degrees)
            )[partitions]
        partitions = 2 * partitions + (
            2 * rank_within_groups(partitions, mode)
            >= np.bincount(partitions)[partitions]
        )
    for _ in range(_SWAP_PASSES if depth else 0):
        _swap(partitions, edges[:, (rng.random(len(nodes)) < 0.5)[edges[0]]], 2**depth)
    return partitions


def _swap(partitions: np.ndarray, edges: np.ndarray, n_partitions: int) -> None:
    """Run one in-place pass of balanced label propagation over the source nodes of `edges`."""
    pairs, edge_counts = np.unique(
        edges[0] * n_partitions + partitions[edges[1]], return_counts=True
    )
    nodes, targets = np.divmod(pairs, n_partitions)
    is_internal = targets == partitions[nodes]
    gains = (edge_counts - np.bincount(nodes, edge_counts * is_internal)[nodes])[
        ~is_internal
    ]
    nodes = nodes[~is_internal]
    targets = targets[~is_internal]
    is_candidate = (rank_within_groups(nodes, -gains) == 0) & (gains >= 0)
    nodes = nodes[is_candidate]
    targets = targets[is_candidate]
    gains = gains[is_candidate]
    move_ids = partitions[nodes] * n_partitions + targets
    reverse_ids = targets * n_partitions + partitions[nodes]
    should_move = (
        rank_within_groups(move_ids, -gains)
        < np.bincount(move_ids, minlength=n_partitions**2)[reverse_ids]
    )
    partitions[nodes[should_move]] = targets[should_move]


def rank_within_groups(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each item's zero-based rank within its group, by ascending value."""
    order = np.lexsort([values, groups])
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
    return ranks


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(1)


def _fit_softmax(inputs: np.ndarray, labels: np.ndarray, n_classes: int) -> np.ndarray:
    """Fit softmax weights with Adam on cross-entropy, treating a row's `labels` as equally likely."""
    rng = np.random.default_rng(_SEED)
    weights, first_moment, second_moment = np.zeros((3, inputs.shape[1], n_classes))
    for step in range(1, _TRAINING_STEPS + 1):
        rows = rng.integers(len(inputs), size=_BATCH_ROWS)
        logits = inputs[rows] @ weights
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        np.subtract.at(
            errors, (np.arange(len(rows))[:, None], labels[rows]), 1 / labels.shape[1]
        )
        gradient = inputs[rows].T @ errors / len(rows)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        step_size = _LEARNING_RATE * (1 - step / _TRAINING_STEPS) / (1 - 0.9**step)
        weights -= (
            step_size
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
    return weights
