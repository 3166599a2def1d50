"""IVF-PQ index for unit vectors: inverted lists with product-quantised residuals (Jegou, Douze and Schmid, 2011)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tenderlake.llm.batches import lengths_to_offsets

_SUBSPACE_WIDTH = 4
_CODEBOOK_SIZE = 256
_ROWS_PER_CENTROID = 20
_K_MEANS_STEPS = 8
_TRIAL_PAIRS = 2000
_STRIP_ROWS = 1024
# Allows for float32 rounding error in estimated distances.
_TOLERANCE = 1e-3


class Vectors:
    """Finite, non-zero vectors of varying dimension, each scaled losslessly by a power of two to avoid overflow."""

    def __init__(self, list_array: pa.Array):
        self.lengths = list_array.value_lengths().to_numpy()
        self._starts = lengths_to_offsets(self.lengths)[:-1]
        values = list_array.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), self._starts))
        self._values = np.ldexp(values, -np.repeat(exponents, self.lengths))
        self._norms = np.sqrt(np.add.reduceat(np.square(self._values), self._starts))

    def _matrix(self, rows: np.ndarray, width: int) -> np.ndarray:
        columns = np.arange(width)
        return self._values.take(self._starts[rows, None] + columns, mode="clip") * (
            columns < self.lengths[rows, None]
        )

    def units(self, rows: np.ndarray, width: int) -> np.ndarray:
        """L2-normalise the given rows, then pad or truncate to ``width``. Truncation never increases distances."""
        return (self._matrix(rows, width) / self._norms[rows, None]).astype(np.float32)

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return float64 cosine similarities between two sets of rows, or ``-inf`` where their dimensions differ."""
        dot_products = np.full((len(left), len(right)), -np.inf)
        for dim in np.intersect1d(self.lengths[left], self.lengths[right]):
            left_mask = self.lengths[left] == dim
            right_mask = self.lengths[right] == dim
            dot_products[np.ix_(left_mask, right_mask)] = (
                self._matrix(left[left_mask], dim)
                @ self._matrix(right[right_mask], dim).T
            )
        return dot_products / np.outer(self._norms[left], self._norms[right])


def _centroid_distance_scores(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return half the squared distance from each point to each centroid, minus a per-point constant."""
    return np.square(centroids).sum(1) / 2 - points @ centroids.T


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids, closest first."""
    nearest = np.empty((len(points), k), np.int64)
    for start in range(0, len(points), _STRIP_ROWS):
        scores = _centroid_distance_scores(
            points[start : start + _STRIP_ROWS], centroids
        )
        nearest[start : start + _STRIP_ROWS] = (
            scores.argmin(1, keepdims=True) if k == 1 else scores.argsort(1)[:, :k]
        )
    return nearest


def _deduplicate_points(points: np.ndarray, threshold: float) -> np.ndarray:
    """Drop near-duplicates of earlier points, so that a dense cluster seeds only one inverted list."""
    starts = range(0, len(points), _STRIP_ROWS)
    duplicate_masks = [
        np.tril(
            points[start : start + _STRIP_ROWS] @ points.T >= threshold, start - 1
        ).any(1)
        for start in starts
    ]
    return points[~np.concatenate(duplicate_masks)]


def _fit_k_means(points: np.ndarray, initial_centroids: np.ndarray) -> np.ndarray:
    """Fit k-means using Lloyd's algorithm. Centroids of empty clusters are left unchanged."""
    centroids = initial_centroids.copy()
    for _ in range(_K_MEANS_STEPS):
        assignments = _find_nearest_centroids(points, centroids)[:, 0]
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        points.reshape(len(points), -1, _SUBSPACE_WIDTH).transpose(1, 0, 2)
    )


def _estimate_probe_count(
    points: np.ndarray, centroids: np.ndarray, threshold: float, recall: float
) -> int:
    """Estimate how many lists to probe to reach ``recall`` on synthetic pairs exactly at the similarity threshold.

    A pair counts as found if either point probes the other's list. Each synthetic neighbour is a sample point rotated
    towards another, so the perturbation follows the directions in which the data vary.
    """
    rng = np.random.default_rng(0)
    origins, directions = points[rng.integers(len(points), size=(2, _TRIAL_PAIRS))]
    directions = directions + rng.normal(scale=1e-4, size=directions.shape)
    directions -= origins * (origins * directions).sum(1, keepdims=True)
    neighbours = threshold * origins + math.sqrt(
        1 - threshold**2
    ) * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    origin_scores = _centroid_distance_scores(origins, centroids)
    neighbour_scores = _centroid_distance_scores(
        neighbours.astype(np.float32), centroids
    )

    def count_probes(query_scores: np.ndarray, target_scores: np.ndarray) -> np.ndarray:
        return (
            query_scores
            <= np.take_along_axis(
                query_scores, target_scores.argmin(1, keepdims=True), 1
            )
        ).sum(1)

    return int(
        np.quantile(
            np.minimum(
                count_probes(origin_scores, neighbour_scores),
                count_probes(neighbour_scores, origin_scores),
            ),
            recall,
            method="higher",
        )
    )


@dataclass(frozen=True)
class VectorIndex:
    """A trained IVF-PQ index: median vector dimension, list centroids, per-subspace codebooks and probes per query."""

    length: int
    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: Vectors, total_rows: int, threshold: float, recall: float
    ) -> VectorIndex:
        """Fit on a randomly ordered sample, using up to ``sqrt(total_rows)`` lists if the sample is large enough."""
        if not len(sample.lengths):
            origin = np.zeros((1, _SUBSPACE_WIDTH), np.float32)
            return cls(0, origin, origin[None], 1)
        dim = math.ceil(np.median(sample.lengths))
        points = sample.units(
            np.arange(len(sample.lengths)),
            _SUBSPACE_WIDTH * math.ceil(dim / _SUBSPACE_WIDTH),
        )
        num_lists = max(
            1, min(math.isqrt(total_rows), len(points) // _ROWS_PER_CENTROID)
        )
        centroids = _fit_k_means(
            points, _deduplicate_points(points[:num_lists], threshold)
        )
        codebook_sample = points[: _CODEBOOK_SIZE * _ROWS_PER_CENTROID]
        residuals = (
            codebook_sample
            - centroids[_find_nearest_centroids(codebook_sample, centroids)[:, 0]]
        )
        codebooks = np.stack(
            [
                _fit_k_means(subspace, subspace[:_CODEBOOK_SIZE])
                for subspace in _split_subspaces(residuals)
            ]
        )
        return cls(
            dim,
            centroids,
            codebooks,
            _estimate_probe_count(points, centroids, threshold, recall),
        )

    @property
    def width(self) -> int:
        """The number of vector dimensions used by the index."""
        return self.centroids.shape[1]

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's lists to probe (its assigned list first), PQ codes and reconstruction error."""
        list_ids = _find_nearest_centroids(points, self.centroids, self.probes)
        residuals = _split_subspaces(points - self.centroids[list_ids[:, 0]])
        codes = np.stack(
            [
                _find_nearest_centroids(subspace, codebook)
                for subspace, codebook in zip(residuals, self.codebooks, strict=True)
            ]
        )
        errors = np.sqrt(
            np.square(residuals - np.take_along_axis(self.codebooks, codes, 1)).sum(
                (0, 2)
            )
        )
        return list_ids, codes[:, :, 0].T.astype(np.uint8), errors

    def in_core(
        self, points: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Flag points within half the threshold angle of their centroid. Any two such points in a list are a match."""
        centroids = self.centroids[list_ids]
        return (points * centroids).sum(1) > (
            math.sqrt((1 + threshold) / 2) + _TOLERANCE
        ) * np.linalg.norm(centroids, axis=1)

    def may_be_within(
        self,
        radius: float,
        queries: np.ndarray,
        list_id: int,
        codes: np.ndarray,
        errors: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of encoded list members (rows) that may be within ``radius`` of each query (columns).

        Uses asymmetric distance computation: queries are not quantised, and their distances to all codes come from a
        lookup table. By the triangle inequality, adding each member's reconstruction error to the radius guarantees
        no false negatives.
        """
        residuals = queries - self.centroids[list_id]
        squared_distances = np.tile(np.square(residuals).sum(1), (len(codes), 1))
        for subspace, codebook, subspace_codes in zip(
            _split_subspaces(residuals), self.codebooks, codes.T, strict=True
        ):
            lookup_table = codebook @ (-2 * subspace.T)
            lookup_table += np.square(codebook).sum(1, keepdims=True)
            squared_distances += lookup_table[subspace_codes]
        return squared_distances <= np.square(radius + errors + _TOLERANCE)[:, None]
