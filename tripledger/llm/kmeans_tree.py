"""A hierarchical k-means tree over unit vectors (Muja and Lowe, TPAMI 2014)."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_ROOT = 0


def _spherical_kmeans(
    points: np.ndarray,
    num_clusters: int,
    rng: np.random.Generator,
    iterations: int = 12,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return up to `num_clusters` non-empty clusters as (centroid, point indices) pairs."""
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(iterations):
        assignments = np.eye(len(centroids), dtype=points.dtype)[
            (points @ centroids.T).argmax(axis=1)
        ]
        sums = assignments.T @ points
        if not (norms := np.linalg.norm(sums, axis=1)).any():
            break
        centroids = sums[norms > 0] / norms[norms > 0, None]
    nearest = (points @ centroids.T).argmax(axis=1)
    return [(centroids[i], np.flatnonzero(nearest == i)) for i in np.unique(nearest)]


class KMeansTree(NamedTuple):
    """A tree stored as each node's centroid and children. A node without children is a leaf."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ) -> "KMeansTree":
        """Split the distinct vectors of a sample until each leaf has at most `leaf_size`."""
        sample = np.unique(sample.astype(np.float32), axis=0)
        rng = np.random.default_rng(seed)
        centroids = [np.zeros(sample.shape[1])]
        children = [range(0)]
        pending = [(_ROOT, np.arange(len(sample)))]
        while pending:
            node, indices = pending.pop()
            num_clusters = min(branching, -(-len(indices) // leaf_size))
            if (
                num_clusters > 1
                and len(
                    clusters := _spherical_kmeans(sample[indices], num_clusters, rng)
                )
                > 1
            ):
                children[node] = range(len(centroids), len(centroids) + len(clusters))
                for centroid, members in clusters:
                    pending.append((len(centroids), indices[members]))
                    centroids.append(centroid)
                    children.append(range(0))
        return cls(np.array(centroids, np.float32), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        pending = [(_ROOT, np.arange(len(vectors)))]
        while pending:
            node, indices = pending.pop()
            if children := self.children[node]:
                nearest = (vectors[indices] @ self.centres[children].T).argmax(axis=1)
                pending += [
                    (children[i], indices[nearest == i]) for i in np.unique(nearest)
                ]
            else:
                leaves[indices] = node
        return leaves

    def best_bin_first(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using a priority queue of unvisited nodes."""
        queue = [(0.0, _ROOT)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                distances = 1 - self.centres[children.start : children.stop] @ vector
                for branch in zip(distances.tolist(), children):
                    heapq.heappush(queue, branch)
            else:
                yield node
