"""Inverted multi-index (Babenko and Lempitsky, 2012) with one codebook per half of a vector."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_K_MEANS_ITERATIONS = 15
_TUNING_QUERIES = 300


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of `centroids` rows each. Centroid pair (i, j) is cell i * centroids + j."""

    codebooks: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "MultiIndex":
        num_centroids = min(num_centroids, len(sample))
        return cls(
            tuple(
                _k_means(half, num_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def centroids(self) -> int:
        return len(self.codebooks[0])

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        left_dists, right_dists = self._half_distances(vectors)
        return left_dists.argmin(axis=1) * self.centroids + right_dists.argmin(axis=1)

    def nearest_cells(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells in ascending order of their centroids' summed distance to the query.

        With each half's centroids sorted by distance, pair (i, j) is only pushed after (i, j - 1)
        is popped, and (i, 0) after (i - 1, 0). The heap therefore holds at most one pair per row.
        """
        distances = [half[0] for half in self._half_distances(query[None])]
        left_order, right_order = (
            np.argsort(half, kind="stable").tolist() for half in distances
        )
        left_dists, right_dists = (np.sort(half).tolist() for half in distances)
        num_centroids = self.centroids
        heap = [(left_dists[0] + right_dists[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield left_order[i] * num_centroids + right_order[j]
            if j + 1 < num_centroids:
                heapq.heappush(heap, (left_dists[i] + right_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < num_centroids:
                heapq.heappush(heap, (left_dists[i + 1] + right_dists[0], i + 1, 0))

    def cells_to_probe(
        self, query: np.ndarray, cell_sizes: list[int], entries: int
    ) -> list[int]:
        """Return the nearest non-empty cells, stopping once their total size reaches `entries`."""
        cells = []
        for cell in self.nearest_cells(query):
            if cell_sizes[cell]:
                cells.append(cell)
                entries -= cell_sizes[cell]
                if entries <= 0:
                    break
        return cells

    def share_for_recall(self, sample: np.ndarray, k: int, recall: float) -> float:
        """Estimate the fraction of entries a search must rerank to reach the target recall@k.

        Measured against brute-force search on the sample. The estimate is conservative: a larger
        table has closer neighbours, which are found earlier.
        """
        cells = self.cells_of(sample)
        scan_fractions = []
        for query in sample[:_TUNING_QUERIES]:
            left_dists, right_dists = self._half_distances(query[None])
            cell_dists = np.add.outer(left_dists[0], right_dists[0]).ravel()[cells]
            exact_dists = _squared_distances(query[None], sample)[0]
            neighbours = np.argsort(exact_dists)[1 : k + 1]
            scan_fractions.extend(
                (cell_dists <= cell_dists[neighbours, None]).mean(axis=1)
            )
        return (
            float(np.quantile(scan_fractions, recall))
            if scan_fractions and recall < 1
            else 1.0
        )

    def _half_distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return list(
            map(_squared_distances, np.array_split(vectors, 2, axis=1), self.codebooks)
        )


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each vector's squared norm, which does not affect ranking."""
    return np.einsum("ij,ij->i", centroids, centroids) - 2 * vectors @ centroids.T


def _k_means(vectors: np.ndarray, num_centroids: int) -> np.ndarray:
    # Initialise from distinct vectors so a heavily duplicated vector does not seed many centroids.
    distinct_vectors = np.random.default_rng(0).permutation(np.unique(vectors, axis=0))
    centroids = distinct_vectors[np.arange(num_centroids) % len(distinct_vectors)]
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = _squared_distances(vectors, centroids).argmin(axis=1)
        for cluster in np.unique(assignments):
            centroids[cluster] = vectors[assignments == cluster].mean(axis=0)
    return centroids
