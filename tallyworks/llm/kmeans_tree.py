"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe 2014)."""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

LLOYD_STEPS = 10
# An inner node is prioritized as if its best leaf were this many standard deviations towards
# the query.
OPTIMISM_FACTOR = 2.0


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree indexed by node ID, with the root at 0. A leaf has no ``children``.

    ``spreads`` holds the per-dimension standard deviation of the leaf centres under each node.
    """

    centres: np.ndarray
    spreads: np.ndarray
    children: tuple[range, ...]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> "KMeansTree":
        """Split by k-means until each leaf has at most ``leaf_size`` points, or only duplicates."""
        rng = np.random.default_rng(seed)
        centres, children = [sample.sum(axis=0) / max(len(sample), 1)], [range(0)]
        stack = [(0, sample)] if len(sample) > leaf_size else []
        while stack:
            node, points = stack.pop()
            child_centres = _kmeans(
                points, min(branching, -(-len(points) // leaf_size)), rng
            )
            if len(child_centres) > 1:
                children[node] = range(len(centres), len(centres) + len(child_centres))
                centres += [*child_centres]
                children += [range(0)] * len(child_centres)
                labels = _assign_clusters(points, child_centres)
                clusters = (
                    (child, points[labels == i])
                    for i, child in enumerate(children[node])
                )
                stack += [
                    cluster
                    for cluster in clusters
                    if leaf_size < len(cluster[1]) < len(points)
                ]
        centres, variances = np.array(centres), np.zeros(len(centres))
        for node, child_ids in reversed([*enumerate(children)]):
            if child_ids:
                offsets = centres[child_ids] - centres[node]
                variances[node] = np.mean(offsets**2) + np.mean(variances[child_ids])
        return cls(centres, np.sqrt(variances), tuple(children))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest centre."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            child_ids = self.children[node]
            if child_ids and len(rows):
                labels = _assign_clusters(vectors[rows], self.centres[child_ids])
                stack += [
                    (child, rows[labels == i]) for i, child in enumerate(child_ids)
                ]
            else:
                leaves[rows] = node
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, prioritizing the largest estimated inner product with the query."""
        spread_weight = OPTIMISM_FACTOR * np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            node = heappop(queue)[1]
            if child_ids := self.children[node]:
                child_slice = slice(child_ids.start, child_ids.stop)
                scores = (
                    self.centres[child_slice] @ query
                    + spread_weight * self.spreads[child_slice]
                )
                for entry in zip((-scores).tolist(), child_ids):
                    heappush(queue, entry)
            else:
                yield node


def _assign_clusters(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - 0.5 * (centres**2).sum(axis=1)).argmax(axis=1)


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit at most ``k`` centres using Lloyd's algorithm with k-means++ initialization."""
    seeds, distances = [], np.ones(len(points))
    while len(seeds) < k and 0 < distances.sum() < np.inf:
        seeds.append(points[rng.choice(len(points), p=distances / distances.sum())])
        new_distances = ((points - seeds[-1]) ** 2).sum(axis=1)
        distances = (
            np.minimum(distances, new_distances) if len(seeds) > 1 else new_distances
        )
    centres = np.array(seeds)
    for _ in range(LLOYD_STEPS):
        labels = _assign_clusters(points, centres)
        centres = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centres
