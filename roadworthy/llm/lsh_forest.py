"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, "LSH forest: self-tuning indexes").

Each tree sorts the documents by a separate sequence of MinHash values. More similar documents tend to share longer
prefixes, so a document's best candidates are its neighbours in those sort orders. A tree's first ``ROOT_DEPTH``
values are hashed into a ``root`` bucket key: documents with different roots are not candidates in that tree. The
next ``PATH_DEPTH`` values each contribute one byte to the ``path``.
"""

from collections.abc import Iterable, Iterator, Sequence
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadworthy.llm.words import HASH_MULTIPLIER, lengths_to_offsets
from roadworthy.operators.frames import aggregate, skew_join
from roadworthy.sources.workspace import checkpoint_to_workspace

ROOT_DEPTH = 4
PATH_DEPTH = 8


def required_tree_count(similarity: float, miss_rate: float) -> int:
    """Return the tree count at which a pair with this similarity shares no root with probability <= ``miss_rate``."""
    return (
        1 if similarity == 1 else ceil(log(miss_rate) / log(1 - similarity**ROOT_DEPTH))
    )


def compute_signatures(
    shingle_sets: Sequence[np.ndarray], n_trees: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``roots`` and ``paths`` for sets of shingle hashes, with one row per set and one column per tree."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    non_empty = np.flatnonzero(sizes)
    starts = lengths_to_offsets(sizes)[non_empty]
    hashes = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
    # The hashes are already random, so multiplying by an odd number is a sufficient permutation.
    multipliers = (
        np.random.default_rng(0).integers(
            2**31, size=n_trees * (ROOT_DEPTH + PATH_DEPTH)
        )
        * 2
        + 1
    )
    minhashes = np.zeros((len(shingle_sets), len(multipliers)), np.uint64)
    permuted = np.empty_like(hashes)
    for column, multiplier in enumerate(multipliers.astype(np.uint32)):
        minhashes[non_empty, column] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts
        )

    minhashes = minhashes.reshape(len(shingle_sets), n_trees, -1)
    roots = np.arange(n_trees, dtype=np.uint64) << np.uint64(32)
    paths = np.uint64(0)
    for depth in range(ROOT_DEPTH):
        roots = (roots + minhashes[..., depth]) * HASH_MULTIPLIER
    for depth in range(ROOT_DEPTH, ROOT_DEPTH + PATH_DEPTH):
        paths = (paths << np.uint64(8)) | (minhashes[..., depth] & np.uint64(0xFF))
    return roots.view(np.int64), paths.view(np.int64)


def build_forest(signatures: DataFrame) -> DataFrame:
    """Return the forest entries that share a root bucket with another document, as ``root``, ``path``, ``doc_id``,
    ``n_shingles`` and ``centrality`` (the total size of the document's shared buckets).

    In a cluster of near-duplicates, the most central document is the one closest to their common source.
    """
    entries = signatures.selectExpr(
        "doc_id", "n_shingles", "inline(arrays_zip(roots, paths)) AS (root, path)"
    )
    bucket_sizes = aggregate(entries, ["root"], crowd="count(*)").filter("crowd > 1")
    colliding_entries = skew_join(entries, bucket_sizes, ["root"])
    documents = aggregate(
        colliding_entries,
        ["doc_id", "n_shingles"],
        centrality="sum(crowd)",
        entries="collect_list(struct(root, path))",
    )
    return checkpoint_to_workspace(documents).selectExpr(
        "doc_id", "n_shingles", "centrality", "inline(entries)"
    )


def find_prefix_neighbours(forest: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and one ``leader`` per document: among documents with higher centrality, the
    one that shares the longest prefix with it in any tree.

    The prefix length therefore adapts to local density: long among many near-duplicates, short in sparse regions.
    The trees are range-partitioned, so a large root bucket is spread across tasks. A prefix group that is split
    across partitions gets a leader in each.
    """
    sort_keys = ("root", "path", "doc_id")
    trees = forest.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    candidates = trees.mapInArrow(
        _emit_leader_candidates,
        "doc_id long, n_shingles long, leader long, depth long, centrality long",
    )
    return aggregate(
        candidates,
        ["doc_id", "n_shingles"],
        leader="min_by(leader, struct(-depth, -centrality, leader))",
    )


def _emit_leader_candidates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_id, n_shingles, centrality, root, path = (
            batch[name].to_numpy()
            for name in ("doc_id", "n_shingles", "centrality", "root", "path")
        )
        by_rank = np.lexsort((doc_id, -centrality))
        rank = np.argsort(by_rank)
        leader = np.arange(len(batch))
        depth = np.zeros(len(batch), np.int64)
        is_group_start = np.append(True, root[1:] != root[:-1])
        for prefix_len in range(PATH_DEPTH + 1):
            if prefix_len:
                is_group_start[1:] |= (path[1:] ^ path[:-1]) >> (
                    8 * (PATH_DEPTH - prefix_len)
                ) != 0
            best = by_rank[np.minimum.reduceat(rank, np.flatnonzero(is_group_start))][
                np.cumsum(is_group_start) - 1
            ]
            has_leader = doc_id[best] != doc_id
            leader[has_leader], depth[has_leader] = (
                best[has_leader],
                ROOT_DEPTH + prefix_len,
            )
        candidates = {
            "leader": doc_id[leader],
            "depth": depth,
            "centrality": centrality[leader],
        }
        yield pa.record_batch(
            {"doc_id": doc_id, "n_shingles": n_shingles, **candidates}
        ).filter(depth > 0)
