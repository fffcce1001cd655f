"""Learn a partitioning of vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut, and a softmax
classifier generalizes those partitions to the whole space. Used by ``llm.learned_search``.
"""

from dataclasses import dataclass

import numpy as np

_GRAPH_NEIGHBOURS = 10
_GRAPH_BLOCK_ROWS = 256
_SMOOTHING_STEPS = 30
_REFINING_STEPS = 20
_TRAINING_STEPS = 400
_BATCH_ROWS = 1024


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps unit vectors to partitions."""

    weights: np.ndarray
    biases: np.ndarray

    @property
    def width(self) -> int:
        return len(self.weights)

    def log_odds(self, vectors: np.ndarray) -> np.ndarray:
        """Return unnormalized logits for how likely each partition is to contain each vector's neighbours."""
        return vectors[:, : self.width] @ self.weights[: vectors.shape[1]] + self.biases


def fit_router(vectors: np.ndarray, n_levels: int, seed: int) -> Router:
    """Fit a router with ``2 ** n_levels`` partitions on a sample of unit vectors."""
    if not n_levels:
        return Router(np.zeros((vectors.shape[1], 1)), np.zeros(1))
    rng = np.random.default_rng(seed)
    vectors = vectors.astype(np.float32)
    neighbours = build_neighbour_graph(vectors)
    return _train_router(
        vectors,
        partition_graph(vectors, neighbours, n_levels)[neighbours],
        1 << n_levels,
        rng,
    )


def build_neighbour_graph(vectors: np.ndarray) -> np.ndarray:
    """Return the row indices of each unit vector's nearest neighbours, including itself."""
    degree = min(_GRAPH_NEIGHBOURS + 1, len(vectors))
    blocks = (
        vectors[i : i + _GRAPH_BLOCK_ROWS] @ vectors.T
        for i in range(0, len(vectors), _GRAPH_BLOCK_ROWS)
    )
    return np.concatenate(
        [block.argpartition(-degree, axis=1)[:, -degree:].copy() for block in blocks]
    )


def partition_graph(
    vectors: np.ndarray, neighbours: np.ndarray, n_levels: int
) -> np.ndarray:
    """Return each node's partition id after ``n_levels`` rounds of recursive bisection with a small edge cut.

    Each partition's first principal coordinate is smoothed over its edges to approximate spectral bisection.
    Label propagation then moves nodes to their neighbours' majority side, while a median split keeps it balanced.
    """
    n_nodes, degree = neighbours.shape
    directed_edges = np.stack(
        [np.repeat(np.arange(n_nodes), degree), neighbours.ravel()]
    )
    edges = np.concatenate([directed_edges, directed_edges[::-1]], axis=1)
    partition_ids = np.zeros(n_nodes, np.int64)
    for _ in range(n_levels):
        edges = edges[:, partition_ids[edges[0]] == partition_ids[edges[1]]]
        scores = _principal_coordinates(vectors, partition_ids)
        for _ in range(_SMOOTHING_STEPS):
            scores = _neighbour_means(scores, edges)
        scores = _upper_halves(scores, partition_ids).astype(float)
        for _ in range(_REFINING_STEPS):
            scores = (
                scores + _neighbour_means(_upper_halves(scores, partition_ids), edges)
            ) / 2
        partition_ids = partition_ids * 2 + _upper_halves(scores, partition_ids)
    return partition_ids


def _principal_coordinates(
    vectors: np.ndarray, partition_ids: np.ndarray
) -> np.ndarray:
    coordinates = np.zeros(len(vectors))
    for partition_id in np.unique(partition_ids):
        centred = vectors[partition_ids == partition_id] - vectors[
            partition_ids == partition_id
        ].mean(axis=0)
        projection = centred @ centred[0]
        for _ in range(_SMOOTHING_STEPS):
            projection = (
                centred @ (projection @ centred) / (np.linalg.norm(projection) + 1e-30)
            )
        coordinates[partition_ids == partition_id] = projection
    return coordinates


def _neighbour_means(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    degrees = np.bincount(edges[0], minlength=len(values))
    return np.bincount(edges[0], values[edges[1]], len(values)) / np.maximum(degrees, 1)


def _upper_halves(values: np.ndarray, partition_ids: np.ndarray) -> np.ndarray:
    sizes = np.bincount(partition_ids)
    ranks = np.empty_like(partition_ids)
    ranks[np.lexsort((values, partition_ids))] = np.arange(len(partition_ids))
    return ranks >= (np.cumsum(sizes) - sizes // 2)[partition_ids]


def _train_router(
    vectors: np.ndarray,
    knn_labels: np.ndarray,
    n_partitions: int,
    rng: np.random.Generator,
) -> Router:
    """Train using SGD with momentum, with the partitions of each vector and its neighbours as soft labels."""
    centroid = vectors.mean(axis=0)
    scale = np.linalg.norm(vectors - centroid, axis=1).mean() + 1e-12
    inputs = np.column_stack(
        [(vectors - centroid) / scale, np.full(len(vectors), 0.2)]
    ).astype(np.float32)
    weights = np.zeros((inputs.shape[1], n_partitions), np.float32)
    velocity = np.zeros_like(weights)
    for step in range(_TRAINING_STEPS):
        batch = rng.choice(len(inputs), min(_BATCH_ROWS, len(inputs)), replace=False)
        errors = inputs[batch] @ weights
        errors = np.exp(errors - errors.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        np.subtract.at(
            errors,
            (np.arange(len(batch))[:, None], knn_labels[batch]),
            1 / knn_labels.shape[1],
        )
        velocity = 0.9 * velocity + inputs[batch].T @ errors / len(batch)
        weights -= n_partitions * (1 - step / _TRAINING_STEPS) * velocity
    coefficients = weights[:-1].astype(float) / scale
    return Router(coefficients, inputs[0, -1] * weights[-1] - centroid @ coefficients)
