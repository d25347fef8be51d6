"""An inverted file (IVF) index of unit vectors for approximate cosine similarity search without comparing all pairs.

Random centroids partition the unit sphere into cells. Each vector is assigned to its nearest cells, and a query probes
only the few nearest to it. Queries far outnumber indexed vectors, so the index favors long lists and few probes. The
fraction of all pairs compared falls with the square root of the number of vectors, to a tenth at 30,000.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2, sqrt
from typing import Self

import numpy as np

from roadworthy.llm.words import lengths_to_offsets

_VECTORS_PER_CELL = 32
_COSINE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class CosineIndex:
    """An IVF index. Cell ``i`` has centroid ``centres[i]`` and inverted list ``members[bounds[i]:bounds[i + 1]]``."""

    vectors: np.ndarray
    centres: np.ndarray
    members: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, seed: int = 0) -> Self:
        num_cells = ceil(len(vectors) / _VECTORS_PER_CELL)
        centroids = normalize_rows(
            np.random.default_rng(seed).standard_normal(
                (num_cells, vectors.shape[1]), np.float32
            )
        )
        return cls(
            vectors,
            centroids,
            *_build_inverted_lists(vectors, centroids, ceil(0.75 * sqrt(num_cells)))
        )

    def search(
        self, queries: np.ndarray, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query row, indexed row) pairs with a cosine of at least ``min_cosine``. Pairs may repeat."""
        query_ids, offsets = _build_inverted_lists(
            queries, self.centres, ceil(0.4 * log2(len(self.centres) + 1))
        )
        for cell in np.flatnonzero(np.diff(offsets) * np.diff(self.bounds)):
            members = self.members[self.bounds[cell] : self.bounds[cell + 1]]
            cell_vectors = self.vectors[members].T
            batch_size = max(_COSINE_BATCH_SIZE // len(members), 1)
            for start in range(offsets[cell], offsets[cell + 1], batch_size):
                batch_ids = query_ids[
                    start : min(start + batch_size, offsets[cell + 1])
                ]
                rows, columns = np.divmod(
                    np.flatnonzero(queries[batch_ids] @ cell_vectors >= min_cosine),
                    len(members),
                )
                yield batch_ids[rows], members[columns]


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. All-zero rows are left unchanged."""
    return (
        vectors
        / np.maximum(
            np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), np.float32(1e-12)
        )[:, None]
    )


def _build_inverted_lists(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each vector to its ``k`` nearest centroids. Return the row indices grouped by cell, and the offsets."""
    nearest = np.empty((len(vectors), k), np.int32)
    batch_size = max(_COSINE_BATCH_SIZE // len(centroids), 1)
    for start in range(0, len(vectors), batch_size):
        cosines = vectors[start : start + batch_size] @ centroids.T
        for rank in range(k):
            nearest[start : start + batch_size, rank] = best = cosines.argmax(axis=1)
            cosines[np.arange(len(best)), best] = -np.inf
    cell_ids = nearest.ravel()
    return (np.argsort(cell_ids) // k).astype(np.int32), lengths_to_offsets(
        np.bincount(cell_ids, minlength=len(centroids))
    )
