"""The in-memory part of a vector index: balanced centroids and a graph for searching them.

All points are L2-normalized, so the largest dot product corresponds to the smallest distance.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tonewheel.llm.batches import lengths_to_offsets

SPLIT_STEPS, REFINING_STEPS = 6, 2
NEIGHBOUR_EDGES = 24
BEAM_WIDTH = 24
DOT_PRODUCTS_PER_BATCH = 2**21
# Single precision cannot resolve smaller distances, so their ratios would be noise.
MIN_DISTANCE = 2e-3


def balanced_centroids(sample: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Return up to ``count`` centroids of balanced clusters, ordered so nearby ones are adjacent.

    The sample is recursively bisected by balanced 2-means, so each region gets clusters in
    proportion to its point count. A few standard k-means iterations then refine the boundaries.
    """
    centroids = _l2_normalize(
        np.stack(list(_bisect_points(sample, count, np.random.default_rng(seed))))
    )
    for _ in range(REFINING_STEPS):
        np.add.at(
            centroids, find_nearest_centroids(sample, centroids, 1)[0][:, 0], sample
        )
        centroids = _l2_normalize(centroids)
    return centroids[np.sort(np.unique(centroids, axis=0, return_index=True)[1])]


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's nearest centroids, nearest first."""
    count = min(count, len(centroids))
    batch_size = max(1, DOT_PRODUCTS_PER_BATCH // len(centroids))
    indices = np.empty((len(points), count), np.int32)
    top_products = np.empty((len(points), count))
    for start in range(0, len(points), batch_size):
        products = points[start : start + batch_size] @ centroids.T
        rows = np.arange(len(products))
        for rank in range(count):
            nearest = products.argmax(axis=1)
            indices[start + rows, rank] = nearest
            top_products[start + rows, rank] = products[rows, nearest]
            products[rows, nearest] = -np.inf
    return indices, _dot_products_to_distances(top_products)


class CentroidGraph(NamedTuple):
    """Centroids, their ``edges``, and the count of vectors primarily assigned to each one."""

    centroids: np.ndarray
    edges: np.ndarray
    residents: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, cluster_sizes: np.ndarray) -> "CentroidGraph":
        """Link each centroid to its nearest neighbours and to those at index offsets 1, 2, 4...

        The long-range edges lead out of dense clusters and make every centroid reachable.
        """
        strides = 2 ** np.arange(len(centroids).bit_length())
        long_range_edges = (np.arange(len(centroids))[:, None] + strides) % len(
            centroids
        )
        knn_edges = find_nearest_centroids(centroids, centroids, NEIGHBOUR_EDGES + 1)[
            0
        ][:, 1:]
        return cls(
            centroids,
            np.hstack([knn_edges, long_range_edges]).astype(np.int32),
            cluster_sizes,
        )

    def select(self, points: np.ndarray, min_vectors: int, ratio: float) -> np.ndarray:
        """Return the (point index, posting list index) pairs to probe, as a 2 x N array.

        A point's base radius is the smallest distance within which the lists hold ``min_vectors``
        primary assignments. All lists within ``ratio`` times that radius are probed. If the index
        has fewer vectors in total, every list is probed.
        """
        batch_size = max(1, 4 * DOT_PRODUCTS_PER_BATCH // self.centroids.size)
        batch_probes = (
            self._walk(points[start : start + batch_size], min_vectors, ratio)
            + [[start], [0]]
            for start in range(0, len(points), batch_size)
        )
        return np.hstack([np.empty((2, 0), np.int64), *batch_probes])

    def _walk(self, points: np.ndarray, min_vectors: int, ratio: float) -> np.ndarray:
        """Run a beam search, expanding each point's nearest centroids and all within its radius."""
        visited = np.zeros((len(points), len(self.centroids)), bool)
        reached = visited.copy()
        reached[:, :: math.isqrt(len(self.centroids))] = True
        candidates = np.empty((2, 0), np.int64)
        distances = np.empty(0)
        while (frontier := np.stack(np.nonzero(reached & ~visited))).size:
            visited |= reached
            products = np.einsum(
                "ij,ij->i", points[frontier[0]], self.centroids[frontier[1]]
            )
            is_new = np.repeat([False, True], [len(distances), len(products)])
            candidates = np.hstack([candidates, frontier])
            distances = np.append(distances, _dot_products_to_distances(products))
            # No distance exceeds 2, so this sorts by point and then by distance.
            order = np.argsort(4 * candidates[0] + distances, kind="stable")
            (rows, nodes), distances, is_new = (
                candidates[:, order],
                distances[order],
                is_new[order],
            )

            row_starts = np.searchsorted(rows, np.arange(len(points)))[rows]
            cum_sizes = lengths_to_offsets(self.residents[nodes])
            has_enough = cum_sizes[1:] - cum_sizes[row_starts] >= min_vectors
            base_radii = np.full(len(points), np.inf)
            np.minimum.at(base_radii, rows[has_enough], distances[has_enough])
            in_radius = distances <= ratio * base_radii[rows]
            is_active = in_radius | (np.arange(len(rows)) - row_starts < BEAM_WIDTH)

            reached[
                rows[is_active & is_new, None], self.edges[nodes[is_active & is_new]]
            ] = True
            candidates = np.stack([rows[is_active], nodes[is_active]])
            distances = distances[is_active]
        return np.stack([rows[in_radius], nodes[in_radius]])


def _bisect_points(
    points: np.ndarray, count: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    if count == 1:
        yield points.mean(axis=0)
        return
    left_size = len(points) * (count // 2) // count
    direction = rng.standard_normal(points.shape[1], np.float32)
    for _ in range(SPLIT_STEPS):
        left, right = np.split(
            points[np.argpartition(points @ direction, left_size)], [left_size]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    yield from _bisect_points(left, count // 2, rng)
    yield from _bisect_points(right, count - count // 2, rng)


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-30)


def _dot_products_to_distances(products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * products.astype(float), MIN_DISTANCE**2))
