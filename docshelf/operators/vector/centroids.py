"""In-memory nearest-centroid assignment and k-means++ initialization."""

from __future__ import annotations

import numpy as np

from docshelf.functions.matrices import row_norms


class Centroids:
    """Nearest-centroid lookup with float64 accuracy. Ties resolve to the lowest index.

    A float32 matrix product resolves nearly every point. Points whose top two scores are within
    its error bound are recomputed using direct float64 distances.
    """

    def __init__(self, centroids: np.ndarray) -> None:
        first_indices = {}
        for index, centroid in enumerate(centroids):
            first_indices.setdefault(centroid.tobytes(), index)
        self._numbers = np.fromiter(first_indices.values(), np.intp)
        self._exact = centroids[self._numbers].astype(np.float64)
        max_norm = row_norms(self._exact).max()
        self._error = (
            (centroids.shape[1] + 4)
            * np.finfo(np.float32).eps
            * (max_norm + max_norm**2)
        )

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid. Point norms must not exceed 1."""
        rows = np.arange(len(points))
        with np.errstate(invalid="ignore", over="ignore"):
            scores = score_centroids(
                points.astype(np.float32), self._exact.astype(np.float32)
            )
            best_indices = scores.argmax(axis=1)
            threshold = scores[rows, best_indices] - self._error
            scores[rows, best_indices] = -np.inf
            runner_up_scores = scores[rows, scores.argmax(axis=1)]
        for row in np.flatnonzero(~(runner_up_scores < threshold)):
            best_indices[row] = (
                np.square(self._exact - points[row]).sum(axis=1).argmin()
            )
        return self._numbers[best_indices]


def init_kmeans_plus_plus(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to ``num_centroids`` distinct points as initial centroids using k-means++."""
    squared_norms = np.einsum("ij,ij->i", points, points)
    selected = [rng.integers(len(points))]
    min_sq_distances = np.full(len(points), np.inf)
    while len(selected) < num_centroids:
        last = selected[-1]
        sq_distances = squared_norms + squared_norms[last] - 2 * (points @ points[last])
        sq_distances[sq_distances < 1e-12] = 0
        cum_weights = np.cumsum(
            np.minimum(min_sq_distances, sq_distances, out=min_sq_distances)
        )
        if cum_weights[-1] == 0:
            break
        selected.append(
            np.searchsorted(cum_weights, rng.random() * cum_weights[-1], side="right")
        )
    return points[selected]


def score_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score each point against each centroid; higher is nearer.

    The score is minus half the squared distance, up to a per-point constant.
    """
    scores = points @ centroids.T
    scores -= np.einsum("ij,ij->i", centroids, centroids) / 2
    return scores
