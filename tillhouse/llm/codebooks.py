"""Codebook training, cell assignment and cell traversal for an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 12
ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the two halves of a vector. Each pair of centroids is a cell, numbered in row-major order."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int) -> Codebooks:
        """Run k-means on each of the two subspaces. ``sample`` must already be shuffled."""
        return cls(
            *(
                _k_means(subvectors, centroids)
                for subvectors in _split_subvectors(sample)
            )
        )

    @property
    def cell_count(self) -> int:
        """The number of centroid pairs."""
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the nearest cell for each vector."""
        first, second = _split_subvectors(vectors)
        return _find_nearest_centroids(first, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids by increasing squared distance from ``query``, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the summed distance never decreases along a row, so the heap only
        needs the next pair from each row reached so far.
        """
        (row_dists, rows), (column_dists, columns) = map(
            _rank_centroids, _split_subvectors(query), (self.first, self.second)
        )
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier,
                    (row_dists[row] + column_dists[column + 1], row, column + 1),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0)
                )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _rank_centroids(
    half: np.ndarray, centroids: np.ndarray
) -> tuple[list[float], list[int]]:
    squared_dists = np.square(centroids - half).sum(axis=1)
    order = np.argsort(squared_dists, kind="stable")
    return squared_dists[order].tolist(), order.tolist()


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = np.square(centroids).sum(axis=1)
    batches = np.array_split(points, len(points) // ROWS_PER_BATCH + 1)
    return np.concatenate(
        [
            np.argmin(squared_norms - 2 * batch @ centroids.T, axis=1)
            for batch in batches
        ]
    )


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    for _ in range(KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
