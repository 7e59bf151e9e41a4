"""Product quantisers, and an inverted index of unit vectors built from a coarse and a fine one.

See Jegou, Douze and Schmid, "Product quantization for nearest neighbor search", 2011. The coarse
quantiser is a product of two subspaces, so a bounded sample can define a million inverted lists
(Babenko and Lempitsky, "The inverted multi-index", 2012).
"""

import math
from itertools import pairwise

import numpy as np

_ITERATIONS = 6
_DIMENSIONS_PER_CODE = 8
_CODEBOOK_SIZE = 256
_EXAMPLES_PER_CENTROID = 16
# Each probe shuffles a vector, so lists grow with the vector count, up to what one task can handle.
_SHORTEST_LIST, _LONGEST_LIST = 128, 1000
_CALIBRATION_PAIRS = 4000
# Allows for rounding error in single-precision distances.
_ROUNDING_TOLERANCE = 1e-3


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centroids.T)
    distances += (centroids**2).sum(axis=1)
    distances += (points**2).sum(axis=1, keepdims=True)
    return distances


def _k_means(points: np.ndarray, count: int, least_gap: float) -> np.ndarray:
    """Fit up to `count` centroids to `points`, which must be in random order.

    A centroid is dropped if its squared distance to an earlier one is less than `least_gap`.
    """
    centroids = points[:count].copy()
    for _ in range(_ITERATIONS):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(labels, coords, len(sizes)) for coords in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    too_close = np.tril(_squared_distances(centroids, centroids) < least_gap, -1)
    return centroids[~too_close.any(axis=1)]


class ProductQuantizer:
    """Splits vectors into `parts` subvectors and encodes each as its nearest codebook centroid."""

    def __init__(
        self, sample: np.ndarray, parts: int, count: int, least_gap: float = 0
    ) -> None:
        offsets = np.unique(np.linspace(0, sample.shape[1], parts + 1).astype(int))
        self._parts = [slice(start, end) for start, end in pairwise(offsets)]
        self._codebooks = [
            _k_means(sample[:, part], count, least_gap) for part in self._parts
        ]

    def distance_tables(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return a table of squared vector-to-centroid distances for each subspace."""
        subvectors = (vectors[:, part] for part in self._parts)
        return list(map(_squared_distances, subvectors, self._codebooks))

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [table.argmin(axis=1) for table in self.distance_tables(vectors)]
        )

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.hstack(
            [
                codebook[code]
                for codebook, code in zip(self._codebooks, codes.T, strict=True)
            ]
        )

    @property
    def shape(self) -> tuple[int, ...]:
        """The number of centroids in each subspace."""
        return tuple(map(len, self._codebooks))


class VectorIndex:
    """Finds candidate unit vectors whose cosine similarity to a query may be at least `threshold`.

    Each vector is assigned to the inverted list with the nearest centroid. It probes every list
    whose centroid is at most `slack` further in squared distance. The slack is calibrated to reach
    `recall` on synthetic pairs that are generated from the sample and lie exactly at the threshold.
    """

    def __init__(
        self, sample: np.ndarray, max_vectors: int, threshold: float, recall: float
    ) -> None:
        """Fit on a randomly ordered `sample`, for groups of up to `max_vectors` vectors."""
        self.dimensions = sample.shape[1]
        self._radius = math.sqrt(2 - 2 * threshold)
        list_size = min(max(math.sqrt(max_vectors), _SHORTEST_LIST), _LONGEST_LIST)
        target_centroids = math.ceil(math.sqrt(max_vectors / list_size))
        num_centroids = max(
            min(target_centroids, len(sample) // _EXAMPLES_PER_CENTROID), 1
        )
        # Training vectors lie unusually close to their centroids, so calibrate on a holdout set.
        holdout = sample[: len(sample) // 8 + 1]
        train = sample[len(sample) // 8 :]
        # Centroids closer than the radius would only split near-duplicates across many lists.
        self._coarse = ProductQuantizer(
            train, 2, num_centroids, least_gap=self._radius**2 / 2
        )
        residuals = sample - self._coarse.decode(self._coarse.encode(sample))
        code_count = math.ceil(self.dimensions / _DIMENSIONS_PER_CODE)
        self._fine = ProductQuantizer(
            residuals[: 32 * _CODEBOOK_SIZE], code_count, _CODEBOOK_SIZE
        )
        self.slack = (
            float(np.quantile(self._slack_needed(holdout, threshold), recall))
            + _ROUNDING_TOLERANCE
        )

    def _detours(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return, per subspace, each centroid's excess squared distance over the nearest one."""
        tables = self._coarse.distance_tables(vectors)
        return [table - table.min(axis=1, keepdims=True) for table in tables]

    def _slack_needed(self, sample: np.ndarray, threshold: float) -> np.ndarray:
        """Return the minimum slack at which one vector of each calibration pair finds the other.

        Pairs are generated by rotating sample vectors towards other sample vectors.
        """
        rng = np.random.default_rng(0)
        anchors, targets = sample[
            rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))
        ]
        targets = targets + rng.normal(0, _ROUNDING_TOLERANCE, targets.shape)
        orthogonal = targets - anchors * (targets * anchors).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(
            min=_ROUNDING_TOLERANCE**2
        )
        rotated = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal

        def compute_slack(queries: np.ndarray, neighbors: np.ndarray) -> np.ndarray:
            subspaces = zip(
                self._detours(queries), self._coarse.encode(neighbors).T, strict=True
            )
            return sum(
                table[np.arange(len(table)), codes] for table, codes in subspaces
            )

        return np.minimum(
            compute_slack(anchors, rotated), compute_slack(rotated, anchors)
        )

    def probes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (vector index, list id) pairs to probe, sorted by vector, its own list first."""
        rows = np.arange(len(vectors))
        cells = np.zeros(len(rows), np.int64)
        used_slack = np.zeros(len(rows), np.float32)
        for table in self._detours(vectors):
            indices, codes = np.nonzero(table[rows] <= self.slack - used_slack[:, None])
            rows = rows[indices]
            cells = cells[indices] * table.shape[1] + codes
            used_slack = used_slack[indices] + table[rows, codes]
        order = np.lexsort((used_slack, rows))
        return rows[order], cells[order]

    def _residuals(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        codes = np.column_stack(np.unravel_index(cells, self._coarse.shape))
        return vectors - self._coarse.decode(codes)

    def encode(
        self, vectors: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode residuals from the list centroids, returning the codes and quantisation errors."""
        residuals = self._residuals(vectors, cells)
        codes = self._fine.encode(residuals)
        return codes.astype(np.uint8), np.linalg.norm(
            residuals - self._fine.decode(codes), axis=1
        )

    def candidates(
        self, cell: int, queries: np.ndarray, codes: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (encoded list member, query) pairs that may meet the threshold.

        Distances are asymmetric: the query is not quantised, and its distance to a code is a sum of
        table lookups. By the triangle inequality, widening the radius by the member's quantisation
        error ensures that no true neighbour is missed.
        """
        tables = self._fine.distance_tables(self._residuals(queries, np.array([cell])))
        approx_distances = np.zeros((len(codes), len(queries)), np.float32)
        for table, code in zip(tables, codes.T, strict=True):
            approx_distances += np.ascontiguousarray(table.T)[code]
        return (
            approx_distances
            <= ((self._radius + errors) ** 2 + _ROUNDING_TOLERANCE)[:, None]
        )
