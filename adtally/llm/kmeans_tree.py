"""Hierarchical k-means tree: a small model that routes vectors and queries to leaf clusters.

See Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (TPAMI 2014).
"""

from __future__ import annotations

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A tree storing each node's centroid and children. Nodes are numbered breadth-first, with the root at 0."""

    centres: np.ndarray
    children: list[range]

    @staticmethod
    def fit(
        sample: np.ndarray, branching: int, leaf_points: int, seed: int = 0
    ) -> KMeansTree:
        """Split ``sample`` with k-means until each leaf has at most ``leaf_points`` points or cannot be split."""
        rng = np.random.default_rng(seed)
        centres = [np.zeros(sample.shape[1])]
        children = []
        queue = deque([sample])
        while queue:
            points = queue.popleft()
            n_clusters = min(branching, math.ceil(len(points) / leaf_points))
            clusters = _run_kmeans(points, n_clusters, rng) if n_clusters > 1 else []
            clusters = clusters if len(clusters) > 1 else []
            children.append(range(len(centres), len(centres) + len(clusters)))
            centres += [cluster.mean(axis=0) for cluster in clusters]
            queue += clusters
        return KMeansTree(np.array(centres), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if children := self.children[node]:
                nearest = _nearest_centres(vectors[indices], self.centres[children])
                stack += [
                    (children[child], indices[nearest == child])
                    for child in np.unique(nearest)
                ]
            else:
                leaves[indices] = node
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using a priority queue keyed by centroid distance to ``query``."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                distances = np.square(
                    self.centres[children.start : children.stop] - query
                ).sum(axis=1)
                for entry in zip(distances.tolist(), children):
                    heapq.heappush(queue, entry)
            else:
                yield node


def _nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * (points @ centres.T)).argmin(axis=1)


def _run_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    centres = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centres(points, centres)
        clusters = [points[labels == label] for label in np.unique(labels)]
        centres = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters
