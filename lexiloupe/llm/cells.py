"""Partition the unit sphere into cells with two-level spherical k-means (Dhillon and Modha, 2001).

The first level has at most 1,024 centroids. If more cells are needed, a second k-means clusters the
directions of the residuals, and each (centroid, direction) pair defines a cell. A bounded sample
can therefore fit millions of cells, and assigning a vector costs one dot product per centroid and
per direction rather than one per cell.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

MAX_CENTROIDS = 1024
MAX_PROBES = 64

_DOT_PRODUCTS_PER_BATCH = 1 << 22
_KMEANS_ITERATIONS = 10
_MIN_ROWS_PER_CENTROID = 4
_VALIDATION_PAIRS = 2000
# Prevents rounding errors from assigning a vector to a core.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True, eq=False)
class Cells:
    """Unit centroids (`centres`), residual `offsets` and each centroid's core cosine threshold.

    The first offset is zero. Two vectors match if their cosine similarity is at least `min_cosine`.
    A core is the region within half that angle of a centroid, so by the triangle inequality all its
    vectors match each other. A centroid only has a core if it is far enough from the others that
    vectors in different cores cannot match.
    """

    centres: np.ndarray
    offsets: np.ndarray
    core_cosines: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int, min_cosine: float) -> "Cells":
        """Fit about `n_cells` cells to a randomly ordered sample of unit vectors.

        Centroids that match each other are merged to avoid splitting a group of duplicates.
        """
        max_clusters = max(1, len(sample) // _MIN_ROWS_PER_CENTROID)
        n_centroids = min(n_cells, MAX_CENTROIDS, max_clusters)
        centroids = _fit_kmeans(sample, n_centroids, min_cosine)
        offsets = _principal_offsets(
            sample,
            centroids,
            min(round(n_cells / n_centroids), max_clusters),
            min_cosine,
        )
        max_angle = math.acos(min_cosine)
        separation_cosine = math.cos(2 * max_angle) - _CORE_MARGIN
        neighbor_counts = [
            (block >= separation_cosine).sum(axis=1)
            for block in _iter_dot_products(centroids, centroids)
        ]
        core_cosine = math.cos(max_angle / 2) + _CORE_MARGIN
        return cls(
            centroids,
            offsets,
            np.where(np.concatenate(neighbor_counts) == 1, core_cosine, np.inf),
        )

    def __len__(self) -> int:
        return len(self.centres) * len(self.offsets)

    def assign(self, vectors: np.ndarray, probes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's `probes` nearest cells, in order, and whether it is in a core.

        A vector in a core gets that same cell for every probe. Vectors whose dimension differs from
        the centroids' are truncated or zero-padded, for cell assignment only.
        """
        dim = self.centres.shape[1]
        n_offsets = len(self.offsets)
        padded = np.pad(vectors[:, :dim], [(0, 0), (0, max(0, dim - vectors.shape[1]))])
        batch_size = max(
            1, _DOT_PRODUCTS_PER_BATCH // max(len(self.centres), probes * n_offsets)
        )
        cell_ids, core_masks = [], []
        for batch in np.split(padded, range(batch_size, len(padded), batch_size)):
            cosines = batch @ self.centres.T
            top_centroids = _top_k_indices(cosines, probes)
            top_cosines = np.take_along_axis(cosines, top_centroids, axis=1)[:, :, None]
            cell_cosines = (
                top_cosines + (batch @ self.offsets.T)[:, None]
            ) / self._lengths[top_centroids]
            rank, offset_idx = np.divmod(
                _top_k_indices(cell_cosines.reshape(len(batch), -1), probes), n_offsets
            )
            nearest_cells = (
                np.take_along_axis(top_centroids, rank, axis=1) * n_offsets + offset_idx
            )
            in_core = (
                top_cosines[:, 0, 0] >= self.core_cosines[top_centroids[:, 0]]
            ) & (len(vectors.T) == dim)
            cell_ids.append(
                np.where(
                    in_core[:, None], top_centroids[:, :1] * n_offsets, nearest_cells
                )
            )
            core_masks.append(in_core)
        return np.concatenate(cell_ids), np.concatenate(core_masks)

    def recall_by_probes(self, vectors: np.ndarray, min_cosine: float) -> np.ndarray:
        """Estimate recall for 1, 2, ... probes as the fraction of test pairs that share a cell.

        Each pair is built by rotating one of the unit `vectors` towards another until its cosine
        similarity to the original is exactly `min_cosine`, the worst case for a match.
        """
        rng = np.random.default_rng(0)
        anchors = np.resize(vectors, (_VALIDATION_PAIRS, vectors.shape[1]))
        directions = rng.permutation(anchors) + 0.1 * normalize_rows(
            rng.normal(size=anchors.shape)
        )
        directions = normalize_rows(
            directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
        )
        rotated = min_cosine * anchors + math.sqrt(1 - min_cosine**2) * directions
        (anchor_cells, _), (rotated_cells, _) = (
            self.assign(side, MAX_PROBES) for side in (anchors, rotated)
        )
        ranks = np.arange(anchor_cells.shape[1], dtype=np.int16)
        is_shared = anchor_cells[:, :, None] == rotated_cells[:, None]
        collision_ranks = np.where(
            is_shared, np.maximum.outer(ranks, ranks), MAX_PROBES
        )
        return (collision_ranks.min(axis=(1, 2))[:, None] <= ranks).mean(axis=0)

    @cached_property
    def _lengths(self) -> np.ndarray:
        """The L2 norm of centroid + offset for every (centroid, offset) pair."""
        return np.sqrt(
            1 + 2 * self.centres @ self.offsets.T + (self.offsets**2).sum(axis=1)
        )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow or underflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _fit_kmeans(sample: np.ndarray, n_clusters: int, min_cosine: float) -> np.ndarray:
    centroids = _deduplicate_centroids(sample[:n_clusters], min_cosine)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(sample, centroids), sample)
        updated = np.where(
            sums.any(axis=1, keepdims=True), normalize_rows(sums), centroids
        )
        centroids = _deduplicate_centroids(updated, min_cosine)
    return normalize_rows(centroids.astype(np.float64))


def _principal_offsets(
    sample: np.ndarray, centroids: np.ndarray, n_offsets: int, min_cosine: float
) -> np.ndarray:
    """Return a zero offset and the main residual directions, scaled by the mean projection."""
    zero_offset = np.zeros_like(centroids[:1])
    if n_offsets == 1:
        return zero_offset
    assigned_centroids = centroids[_nearest_centroids(sample, centroids)]
    cosines = (sample * assigned_centroids).sum(axis=1, keepdims=True)
    residuals = sample - cosines * assigned_centroids
    directions = _fit_kmeans(normalize_rows(residuals)[::-1], n_offsets - 1, min_cosine)
    mean_projection = (
        (residuals * directions[_nearest_centroids(residuals, directions)])
        .sum(axis=1)
        .mean()
    )
    # Keep offset norms below 1 so that an offset can never cancel out a centroid.
    return np.vstack(
        [
            zero_offset,
            directions
            * mean_projection
            / max(cosines.mean(), 1.1 * mean_projection, 1e-9),
        ]
    )


def _iter_dot_products(
    vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // len(centroids))
    return (
        vectors[start : start + batch_size] @ centroids.T
        for start in range(0, len(vectors), batch_size)
    )


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [block.argmax(axis=1) for block in _iter_dot_products(vectors, centroids)]
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to `k` top scores per row, in descending order of score."""
    k = min(k, scores.shape[1])
    indices = np.argpartition(scores, -k, axis=1)[:, -k:]
    order = np.argsort(-np.take_along_axis(scores, indices, axis=1), axis=1)
    return np.take_along_axis(indices, order, axis=1)


def _deduplicate_centroids(centroids: np.ndarray, min_cosine: float) -> np.ndarray:
    """Drop centroids whose cosine similarity to any earlier centroid is at least `min_cosine`."""
    duplicate_masks, n_processed = [], 0
    for block in _iter_dot_products(centroids, centroids):
        duplicate_masks.append(
            np.tril(block >= min_cosine, k=n_processed - 1).any(axis=1)
        )
        n_processed += len(block)
    return centroids[~np.concatenate(duplicate_masks)]
