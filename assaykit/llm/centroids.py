"""Balanced clustering of unit vectors, and an in-memory graph for nearest-centroid search.

All distances are squared Euclidean, which for unit vectors is ``2 - 2 * cosine``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 24

_SPLIT_ITERATIONS, _REFINEMENTS = 6, 8
_RANDOM_EDGES = 3
_MAX_CELLS_PER_BATCH = 1 << 22
# Smaller distances are indistinguishable in float32.
_MIN_DISTANCE = 1e-6


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row and cast to float32. All-zero rows remain zero."""
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return (matrix / np.where(norms > 0, norms, 1)).astype(np.float32)


def fit_balanced_centroids(
    points: np.ndarray, num_centroids: int, seed: int = 0
) -> np.ndarray:
    """Fit about ``num_centroids`` centroids whose clusters are roughly equal in size.

    Centroids are initialized by bisecting k-means with balanced splits. Each refinement assigns
    points to their nearest centroid, splits clusters that are a multiple of the target size, and
    drops those under half of it. Nearby centroids get nearby indices.
    """
    num_centroids = min(num_centroids, len(points))
    rng = np.random.default_rng(seed)
    centroids = normalize_rows(np.array(_bisect_clusters(points, num_centroids, rng)))
    batch_size = max(_MAX_CELLS_PER_BATCH // num_centroids, 1)
    for _ in range(_REFINEMENTS):
        cosine_batches = (
            points[i : i + batch_size] @ centroids.T
            for i in range(0, len(points), batch_size)
        )
        assignments = np.concatenate(
            [cosines.argmax(axis=1) for cosines in cosine_batches]
        )
        sizes = np.bincount(assignments)
        clusters = np.split(
            points[np.argsort(assignments, kind="stable")], np.cumsum(sizes)[:-1]
        )
        split_counts = np.rint(sizes * num_centroids / len(points)).astype(np.int64)
        new_centroids = (
            _bisect_clusters(cluster, k, rng)
            for cluster, k in zip(clusters, split_counts)
            if k
        )
        centroids = normalize_rows(np.concatenate(list(new_centroids)))
    return centroids


def _bisect_clusters(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    if k == 1:
        return [points.mean(axis=0)]
    left_k = k // 2
    split_index = len(points) * left_k // k
    direction = rng.standard_normal(points.shape[1])
    for _ in range(_SPLIT_ITERATIONS):
        order = np.argsort(points @ direction.astype(np.float32), kind="stable")
        left = points[order[:split_index]]
        right = points[order[split_index:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect_clusters(left, left_k, rng) + _bisect_clusters(
        right, k - left_k, rng
    )


@dataclass(frozen=True)
class CentroidGraph:
    """A graph of ``centroids``, each with ``edges`` to its nearest and a few random neighbours."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(
        cls, centroids: np.ndarray, degree: int = GRAPH_DEGREE, seed: int = 0
    ) -> CentroidGraph:
        """Build the graph. Each centroid also links to the next index, so all are reachable."""
        num_centroids = len(centroids)
        rng = np.random.default_rng(seed)
        degree = min(degree, num_centroids)
        batch_size = max(_MAX_CELLS_PER_BATCH // num_centroids, 1)
        edges = []
        for start in range(0, num_centroids, batch_size):
            similarity = centroids[start : start + batch_size] @ centroids.T
            rows = np.arange(len(similarity))
            similarity[
                rows[:, None],
                rng.integers(num_centroids, size=(len(rows), _RANDOM_EDGES)),
            ] = 2
            similarity[rows, start + rows] = -2
            similarity[rows, (start + rows + 1) % num_centroids] = 3
            edges.append(
                np.argpartition(similarity, -degree, axis=1)[:, -degree:].astype(
                    np.int32
                )
            )
        return cls(centroids, np.concatenate(edges))

    def search(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's approximate ``beam`` nearest centroids and distances, nearest first."""
        num_centroids = len(self.centroids)
        batch_size = max(
            _MAX_CELLS_PER_BATCH
            // max(num_centroids, self.edges.shape[1] * points.shape[1]),
            1,
        )
        starts = range(0, max(len(points), 1), batch_size)
        results = [
            self._walk(points[start : start + batch_size], min(beam, num_centroids))
            for start in starts
        ]
        return tuple(map(np.concatenate, zip(*results)))

    def _walk(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search, vectorized over points, until every beam is fully expanded."""
        num_centroids = len(self.centroids)
        rows = np.arange(len(points))
        candidates = np.tile(np.arange(beam) * num_centroids // beam, (len(points), 1))
        distances = self._distances(points, candidates)
        is_open = np.ones(candidates.shape, bool)
        visited = np.zeros((len(points), num_centroids), bool)
        visited[rows[:, None], candidates] = True
        while len(rows):
            best_pos = np.where(is_open[rows], distances[rows], np.inf).argmin(axis=1)
            is_open[rows, best_pos] = False
            neighbours = self.edges[candidates[rows, best_pos]]
            is_new = ~visited[rows[:, None], neighbours]
            visited[rows[:, None], neighbours] = True
            new_distances = np.where(
                is_new, self._distances(points[rows], neighbours), np.inf
            )
            order = np.argsort(
                np.hstack([distances[rows], new_distances]), kind="stable"
            )[:, :beam]
            for current, new in (
                (candidates, neighbours),
                (distances, new_distances),
                (is_open, is_new),
            ):
                current[rows] = np.take_along_axis(
                    np.hstack([current[rows], new]), order, axis=1
                )
            rows = rows[is_open[rows].any(axis=1)]
        return candidates, distances

    def _distances(self, points: np.ndarray, centroid_ids: np.ndarray) -> np.ndarray:
        cosines = np.einsum("pd,pcd->pc", points, self.centroids[centroid_ids])
        return np.maximum(2 - 2 * cosines, _MIN_DISTANCE)
