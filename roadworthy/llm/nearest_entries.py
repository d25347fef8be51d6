"""Assign subvectors to their nearest codebook entries (centroids), using distance bounds to skip redundant scans.

Each subvector caches the distances to its assigned centroid and to the nearest other centroid, along with the
iteration in which each was computed. By the triangle inequality, a distance can have changed by at most the
centroid's drift since then. All previous codebooks are retained, so drift is the straight-line displacement since
that iteration rather than the sum of per-iteration steps (the norm-of-sum bounds of Newling and Fleuret, "Fast
k-means with accurate bounds").

Vectors have shape (rows, subspaces, width), and the codebook history has shape (iterations, subspaces, entries, width).
"""

from math import isqrt
from typing import NamedTuple, Self

import numpy as np

# Larger distances are clamped to this value. This is safe because a subvector this far from its centroid is always
# rescanned.
_MAX_DISTANCE = np.iinfo(np.int64).max

# Bounds are compared in floating point. Comparisons within this tolerance, including ties, fall back to an exact scan.
_ROUNDING_MARGIN = 1 + 1e-9


class DistanceBounds(NamedTuple):
    """Each subvector's code and squared distances to its assigned (``own``) and nearest ``other`` centroids.

    The ``*_stamps`` fields hold the iteration in which each distance was computed.
    """

    codes: np.ndarray
    own: np.ndarray
    own_stamps: np.ndarray
    other: np.ndarray
    other_stamps: np.ndarray

    @classmethod
    def unknown(cls, num_rows: int, num_subspaces: int) -> Self:
        """Return all-zero bounds, which force a full scan because another centroid may be at distance zero."""
        return cls(*np.zeros((len(cls._fields), num_rows, num_subspaces), np.int64))


def assign_nearest_entries(
    vectors: np.ndarray, prev_bounds: DistanceBounds, history: np.ndarray
) -> tuple[DistanceBounds, np.ndarray]:
    """Return the bounds for the latest codebooks and a mask of scanned subvectors. Ties go to the lower index."""
    bounds = DistanceBounds(*map(np.array, prev_bounds))
    iteration = len(history) - 1
    vectors, history = _widen_to_avoid_overflow(vectors, history)
    own_drift, other_drift = compute_centroid_drift(history)
    all_subspaces = np.arange(vectors.shape[1])
    max_other_drift = other_drift[bounds.other_stamps, all_subspaces, bounds.codes]

    def needs_scan() -> np.ndarray:
        upper_bound = (
            np.sqrt(bounds.own)
            + own_drift[bounds.own_stamps, all_subspaces, bounds.codes]
        )
        return (upper_bound + max_other_drift) * _ROUNDING_MARGIN >= np.sqrt(
            bounds.other
        )

    rows, subspaces = np.nonzero(needs_scan())
    distances = squared_norm(
        vectors[rows, subspaces]
        - history[iteration, subspaces, bounds.codes[rows, subspaces]]
    )
    bounds.own[rows, subspaces], bounds.own_stamps[rows, subspaces] = (
        np.minimum(distances, _MAX_DISTANCE),
        iteration,
    )

    scanned = needs_scan()
    for subspace in all_subspaces:
        rows = np.flatnonzero(scanned[:, subspace])
        scan_result = _scan(vectors[rows, subspace], history[iteration, subspace])
        (
            bounds.codes[rows, subspace],
            bounds.own[rows, subspace],
            bounds.other[rows, subspace],
        ) = scan_result
    bounds.other_stamps[scanned] = iteration
    return bounds, scanned


def compute_quantization_errors(
    vectors: np.ndarray, codes: np.ndarray, codebooks: np.ndarray
) -> np.ma.MaskedArray:
    """Return each row's squared distance to its assigned centroids, masked where it overflows int64."""
    vectors, centroids = _widen_to_avoid_overflow(
        vectors, codebooks[np.arange(len(codebooks)), codes]
    )
    errors = squared_norm(vectors - centroids).sum(axis=1)
    return np.ma.array(
        np.minimum(errors, _MAX_DISTANCE).astype(np.int64), mask=errors > _MAX_DISTANCE
    )


def compute_centroid_drift(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each centroid's drift since each iteration, and the maximum drift of the others in its subspace."""
    drift = np.sqrt(squared_norm(history - history[-1]).astype(float))
    sorted_drift = np.sort(np.pad(drift, ((0, 0), (0, 0), (1, 0))))
    largest = sorted_drift[..., -1:]
    second_largest = sorted_drift[..., -2:-1]
    return drift, np.where(drift == largest, second_largest, largest)


def squared_norm(differences: np.ndarray) -> np.ndarray:
    """Return the sum of squares along the last axis."""
    return np.einsum("...i,...i", differences, differences)


def _widen_to_avoid_overflow(*arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cast the arrays to slower, arbitrary-precision Python ints only if a squared distance could overflow int64."""
    num_subspaces, width = arrays[0].shape[1:]
    max_safe_value = isqrt(_MAX_DISTANCE // (4 * num_subspaces * width))
    if all(
        -max_safe_value <= array.min() and array.max() <= max_safe_value
        for array in arrays
    ):
        return arrays
    return tuple(array.astype(object) for array in arrays)


def _scan(
    subvectors: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nearest centroid's index and the integer squared distances to the two nearest centroids."""
    distances = (
        squared_norm(subvectors)[:, None]
        + squared_norm(codebook)
        - 2 * subvectors @ codebook.T
    )
    rows = np.arange(len(subvectors))
    nearest = distances.argmin(axis=1)
    min_distances = np.minimum(distances[rows, nearest], _MAX_DISTANCE)
    distances[rows, nearest] = _MAX_DISTANCE
    return nearest, min_distances, distances.min(axis=1)
