"""Downweights near-duplicate clusters so that a heavily duplicated text cannot dominate corpus statistics.

Each text gets a few fingerprints (LSH bands), each combining two MinHash values of its word shingles. Exact duplicates
have identical fingerprints, and near-duplicates almost always share one. When too many texts share a fingerprint,
they split a fixed total weight. No text is dropped, there are no pairwise comparisons, and only fingerprints are
shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadworthy.llm.tasks import apply_chunk_udf
from roadworthy.llm.words import (
    HASH_MULTIPLIER,
    WORD_PUNCTUATION_CLASSES,
    Words,
    split_words,
)
from roadworthy.operators.frames import aggregate
from roadworthy.sources.workspace import checkpoint_to_workspace

# Weight of a text outside any large cluster. Weights are integers so that sums do not depend on aggregation order.
FULL_WEIGHT = 4096

_SHINGLE_WORDS = 5
_HASH_MULTIPLIERS = np.random.default_rng(0).integers(
    2**64, size=(6, 2), dtype=np.uint64
) | np.uint64(1)
_FINGERPRINT_TYPE = pa.struct({"n_words": pa.int64(), "marks": pa.list_(pa.int64())})


@dataclass(frozen=True)
class LargeClusters:
    """The fingerprints (``marks``) of oversized clusters in ascending order, and the per-text weight for each."""

    marks: np.ndarray
    weights: np.ndarray

    def weigh(self, words: Words) -> np.ndarray:
        """Return each text's weight, from 1 to ``FULL_WEIGHT``, given its word and punctuation-run tokens."""
        fingerprints = _compute_fingerprints(words)
        weights = np.full(fingerprints.shape, FULL_WEIGHT)
        in_large_cluster = np.isin(fingerprints, self.marks)
        weights[in_large_cluster] = self.weights[
            np.searchsorted(self.marks, fingerprints[in_large_cluster])
        ]
        return weights.min(axis=1)


def find_large_clusters(docs: DataFrame, words_per_copy: int) -> LargeClusters:
    """Find oversized near-duplicate clusters and compute weights that cap their contribution.

    The cap is one copy per ``words_per_copy`` words in the corpus, with a minimum of one copy. Fewer than
    ``words_per_copy`` clusters can exceed it, which bounds the number of fingerprints collected to the driver.
    Null texts and texts without words belong to no cluster, and an empty input has no clusters.
    """
    fingerprinted = checkpoint_to_workspace(
        docs.select(
            apply_chunk_udf(_fingerprint_texts, _FINGERPRINT_TYPE).alias("marked")
        ).select("marked.*")
    )
    max_copies = max(
        (fingerprinted.selectExpr("sum(n_words)").first()[0] or 0) / words_per_copy, 1
    )
    cluster_sizes = aggregate(
        fingerprinted.filter("n_words > 0").selectExpr("explode(marks) AS mark"),
        ["mark"],
        n="count(*)",
    )
    large_clusters = (
        cluster_sizes.filter(cluster_sizes.n > max_copies).toArrow().sort_by("mark")
    )
    weights = np.ceil(FULL_WEIGHT * max_copies / large_clusters["n"].to_numpy()).astype(
        np.int64
    )
    return LargeClusters(large_clusters["mark"].to_numpy(), weights)


def _fingerprint_texts(texts: list[bytes]) -> dict[str, object]:
    words = split_words(texts, WORD_PUNCTUATION_CLASSES)
    return {"n_words": words.counts, "marks": list(_compute_fingerprints(words))}


def _compute_fingerprints(words: Words) -> np.ndarray:
    """Return one row of fingerprints per text. A text shorter than a shingle is padded to a single shingle."""
    shingles = words.padded(np.maximum(words.counts, _SHINGLE_WORDS)).windows(
        _SHINGLE_WORDS
    )

    def minhash(multiplier: np.uint64) -> np.ndarray:
        return np.minimum.reduceat(shingles.hashes * multiplier, shingles.bounds[:-1])

    return np.stack(
        [
            minhash(first) * HASH_MULTIPLIER + minhash(second)
            for first, second in _HASH_MULTIPLIERS
        ],
        axis=1,
    ).view(np.int64)
