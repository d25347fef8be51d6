"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Documents with identical shingle sets are deduplicated by aggregation.
2. An LSH forest pairs each remaining document with its longest-common-prefix neighbour, and the pair is verified on
   the full sets. This connects most of a cluster of any size with one comparison per member.
3. If a forest root still contains several clusters, the search expands to the whole root: every document outside
   the largest cluster is compared exactly with all the others, in tiles of bounded size. Hot hubs with many similar
   documents are first split by a prefix filter; see ``crowds``.

There are therefore no false positives, and an edge is missed only if its documents share no root in any tree. Only
pairs that merge two clusters are materialized.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.llm.components import Links, find_connected_components, find_roots
from roadworthy.llm.crowds import split_hot_hubs
from roadworthy.llm.lsh_forest import (
    build_forest,
    find_prefix_neighbours,
    compute_signatures,
    required_tree_count,
)
from roadworthy.llm.shingles import find_merge_edges, compute_shingle_sets
from roadworthy.llm.tasks import (
    to_python_list,
    iter_chunk_slices,
    document_id,
    apply_chunk_udf,
    text_bytes,
)
from roadworthy.operators.frames import (
    aggregate,
    skew_join,
    with_exprs,
    latest,
    get_latest_for_keys,
    bloom_prefilter,
    get_shuffle_partitions,
)
from roadworthy.sources.workspace import (
    checkpoint_to_workspace,
    resolve_job_folder,
    write_run_table,
)

# Maximum number of ids to broadcast when dropping rows. Larger sets use a shuffle join.
BROADCAST_IDS = 2_000_000

_SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "set_hash": pa.binary(),
        "roots": pa.list_(pa.int64()),
        "paths": pa.list_(pa.int64()),
    }
)

# When there are few probes, replicating them is cheap, so tiles shrink by up to this factor to increase parallelism.
_MAX_SPLITS = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least
    ``similarity``. ``miss_rate`` is the false negative rate for pairs exactly at the threshold; it is much lower for
    more similar pairs. A task compares at most about ``2 * tile_shingles`` shingles at a time.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss_rate: float = 1e-6
    tile_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.similarity <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "Shingles need a word, and the similarity and miss rate must lie between 0 and 1"
            )


def find_near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (its component's minimum id) and ``kept``.

    Texts are split on ASCII whitespace, and A-Z are lowercased. A text shorter than the shingle size has one shingle.
    A null or blank text has none and matches nothing. Rows with the same id are treated as one document; if their
    texts differ, the one with the highest hash is used. Rows with a null id are excluded. The similarity threshold
    is inclusive. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(document_id(), text_bytes().alias("text")).filter(
        "doc_id IS NOT NULL"
    )
    texts = with_exprs(texts, version="xxhash64(text)")
    raw_sketches = texts.select(
        "doc_id",
        "version",
        apply_chunk_udf(partial(_compute_sketches, likeness), _SKETCH_TYPE).alias(
            "sketch"
        ),
    )
    sketches = checkpoint_to_workspace(
        latest(
            raw_sketches.select("doc_id", "version", "sketch.*"),
            ["doc_id"],
            ["version"],
        )
    )

    sketch_aggs = {name: f"first({name})" for name in ("n_shingles", "roots", "paths")}
    non_empty = sketches.filter("n_shingles > 0")
    representatives = checkpoint_to_workspace(
        aggregate(non_empty, ["set_hash"], doc_id="min(doc_id)", **sketch_aggs)
    )
    forest = build_forest(representatives)
    texts = _materialize_texts(forest.select("doc_id").distinct(), texts)
    clusters = find_roots(
        _compare(_build_leader_tiles(forest, likeness), texts, likeness)
    )
    labelled = clusters.relabel(with_exprs(forest, label="doc_id"), "label")
    merges = find_connected_components(
        _compare(_build_root_tiles(labelled, texts, likeness), texts, likeness)
    )

    # Each representative has the minimum id of its duplicates, so a component's minimum id is a representative's.
    edges = merges.relabel(clusters.rows, "parent").unionByName(merges.rows)
    min_ids = (
        aggregate(edges, ["parent"], smallest="min(node)")
        .filter("smallest < parent")
        .toDF("node", "parent")
    )
    members = skew_join(
        sketches,
        representatives.selectExpr("set_hash", "doc_id AS original"),
        ["set_hash"],
        "left",
    )
    members = members.selectExpr(
        "doc_id", "n_shingles", "coalesce(original, doc_id) AS component_id"
    )
    for mapping in (clusters, merges, Links.of(min_ids)):
        members = mapping.relabel(members, "component_id")
    return with_exprs(members, kept="doc_id = component_id")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all input columns, for each document kept by ``find_near_duplicate_groups``.

    Ties between rows with the same id and text go to the highest hash of all columns. Rows with a null id cannot be
    compared and are all retained. Only rows with duplicate ids are ranked; the rest are just filtered.
    """
    rows = docs.select(
        document_id(),
        F.xxhash64(text_bytes()).alias("version"),
        F.struct("*").alias("document"),
    )
    duplicate_ids = aggregate(rows, ["doc_id"], n_rows="count(*)").filter("n_rows > 1")
    groups = find_near_duplicate_groups(docs, likeness).join(
        duplicate_ids, "doc_id", "left"
    )
    affected_ids = checkpoint_to_workspace(
        groups.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )

    unaffected_rows = _join_ids(rows, affected_ids, "left_anti")
    duplicate_rows = _join_ids(rows, affected_ids.filter("kept"), "left_semi")
    deduplicated = latest(
        with_exprs(duplicate_rows, tie="xxhash64(CAST(document AS string))"),
        ["doc_id"],
        ["version", "tie"],
    )
    return unaffected_rows.select("document.*").union(deduplicated.select("document.*"))


def _join_ids(rows: DataFrame, stored: DataFrame, how: str) -> DataFrame:
    ids = stored.select("doc_id")
    if ids.count() <= BROADCAST_IDS:
        return rows.join(F.broadcast(ids), "doc_id", how)
    return skew_join(rows, ids, ["doc_id"], how)


def _compute_sketches(
    likeness: SimilarityConfig, texts: list[bytes]
) -> dict[str, list]:
    shingle_sets = compute_shingle_sets(texts, likeness.shingle_words)
    roots, paths = compute_signatures(
        shingle_sets, required_tree_count(likeness.similarity, likeness.miss_rate)
    )
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "set_hash": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "roots": list(roots),
        "paths": list(paths),
    }


def _build_leader_tiles(forest: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Build tiles that each contain a leader as the probe and a subset of its followers."""
    followers = checkpoint_to_workspace(find_prefix_neighbours(forest))
    num_blocks_sql = f"least(count(*), ceil(sum(n_shingles) / {likeness.tile_shingles / _MAX_SPLITS}D))"
    leaders = with_exprs(
        aggregate(followers, ["leader"], blocks=num_blocks_sql),
        first_tile="shiftright(xxhash64(leader), 1)",
    )
    members = skew_join(followers, leaders, ["leader"]).selectExpr(
        "doc_id",
        "doc_id AS label",
        "false AS is_probe",
        "array(first_tile + pmod(xxhash64(doc_id), blocks))",
    )
    all_tiles_sql = "sequence(first_tile, first_tile + blocks - 1) AS tiles"
    return leaders.selectExpr(
        "leader AS doc_id", "leader AS label", "true AS is_probe", all_tiles_sql
    ).union(members)


def _build_root_tiles(
    labelled: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Build tiles covering all pairs with a common root and different labels, skipping documents that cannot match.

    A cluster's roots across all trees are grouped under one hub, so a pair is compared once rather than once per
    tree. A root's pivot is its most central document, and its hub is the most central document that shares a root
    with that pivot.
    """
    ranked = with_exprs(labelled, rank="struct(-centrality AS order, doc_id)")
    roots = aggregate(
        ranked,
        ["root"],
        pivot="min(rank)",
        shortest="min(n_shingles)",
        mixed="min(label) <> max(label)",
    )
    entries = skew_join(ranked, roots.filter("mixed"), ["root"])
    unresolved = checkpoint_to_workspace(
        aggregate(
            entries,
            ["doc_id", "label", "n_shingles"],
            pivots="collect_set(pivot)",
            shortest="min(shortest)",
        )
    )

    hubs = unresolved.selectExpr("doc_id AS pivot", "array_min(pivots).doc_id AS hub")
    candidates = _prune_candidates(
        unresolved, bloom_prefilter(texts, unresolved, ["doc_id"]), likeness
    )
    with_hubs = skew_join(
        candidates.selectExpr("*", "explode(pivots.doc_id) AS pivot"), hubs, ["pivot"]
    )
    hub_members = checkpoint_to_workspace(
        with_hubs.select("hub", "doc_id", "label", "n_shingles", "shortest").distinct()
    )
    members = split_hot_hubs(
        hub_members, texts, likeness.shingle_words, _as_fraction(likeness.similarity)
    )

    probe_size = "(sum(size) - max(size))"
    block_size = f"least(greatest({probe_size}, {likeness.tile_shingles / _MAX_SPLITS}D), {likeness.tile_shingles})"
    tile_grids = aggregate(
        aggregate(members, ["hub", "label"], size="sum(n_shingles)"),
        ["hub"],
        largest="max_by(label, struct(size, label))",
        probe_blocks=f"ceil({probe_size} / {likeness.tile_shingles})",
        blocks=f"ceil(sum(size) / {block_size})",
    )
    with_grid = skew_join(members, tile_grids.filter("probe_blocks > 0"), ["hub"])
    hashed = with_exprs(
        with_grid, draw="xxhash64(doc_id)", first_tile="shiftright(xxhash64(hub), 1)"
    )
    probe_tiles = "transform(sequence(0L, blocks - 1), block -> first_tile + pmod(draw, probe_blocks) * blocks + block)"
    member_tiles = "transform(sequence(0L, probe_blocks - 1), block -> first_tile + block * blocks + pmod(draw, blocks))"
    with_roles = hashed.selectExpr(
        "*",
        "explode(IF(label = largest, array(false), array(false, true))) AS is_probe",
    )
    # Probes in a tile are also compared with each other, so a probe need not be added again as a member.
    tiles = f"IF(is_probe, {probe_tiles}, IF(label = largest, {member_tiles}, array_except({member_tiles}, {probe_tiles})))"
    return with_roles.selectExpr("doc_id", "label", "is_probe", f"{tiles} AS tiles")


def _prune_candidates(
    candidates: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Drop candidates with too many unique shingles to reach the similarity threshold with any other document.

    The upper bound assumes a match that contains all of the candidate's non-unique shingles, plus only enough others
    to be as long as the ``shortest`` text under the candidate's roots. This prunes, in linear time, large groups
    that share a root only because of a common passage or template.
    """

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                shingle_sets = compute_shingle_sets(
                    to_python_list(batch["text"][chunk]), likeness.shingle_words
                )
                shingles, first_indices, doc_counts = np.unique(
                    np.concatenate(shingle_sets), return_index=True, return_counts=True
                )
                doc_ids = np.repeat(
                    batch["doc_id"][chunk].to_numpy(),
                    [len(shingle_set) for shingle_set in shingle_sets],
                )[first_indices]
                yield pa.record_batch(
                    [shingles.view(np.int64), doc_counts, doc_ids],
                    ["shingle", "n", "doc_id"],
                )

    shingle_counts = texts.mapInArrow(
        count_shingles, "shingle long, n long, doc_id long"
    )
    unique_shingles = aggregate(
        shingle_counts, ["shingle"], n="sum(n)", doc_id="min(doc_id)"
    ).filter("n = 1")
    with_counts = candidates.join(
        aggregate(unique_shingles, ["doc_id"], own="count(*)"), "doc_id", "left"
    ).fillna({"own": 0})
    threshold = _as_fraction(likeness.similarity)
    min_union_size = "greatest(n_shingles, own + shortest)"
    return with_counts.filter(
        f"{threshold.denominator} * (n_shingles - own) >= {threshold.numerator} * {min_union_size}"
    )


def _materialize_texts(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize one ``text`` per ``doc_id`` in ``wanted`` so that later steps do not rescan the corpus."""
    candidate_texts = get_latest_for_keys(
        texts, wanted, ["doc_id"], ["version"]
    ).select("doc_id", "text")
    return write_run_table(
        candidate_texts,
        resolve_job_folder(texts.sparkSession, None, "near_duplicates"),
        "candidates",
    )


def _compare(
    requests: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compare the requested texts within their ``tiles`` and return edges between labels as ``node`` and ``parent``."""
    requests = checkpoint_to_workspace(requests)
    with_texts = requests.join(bloom_prefilter(texts, requests, ["doc_id"]), "doc_id")
    tiled = with_texts.selectExpr(
        "explode(tiles) AS tile", "doc_id", "label", "is_probe", "text"
    )
    # A cluster's tile ids are consecutive, so partitioning by modulo spreads them across tasks.
    num_partitions = get_shuffle_partitions(tiled)
    partitioned = tiled.repartitionById(
        num_partitions, F.pmod("tile", F.lit(num_partitions)).cast("int")
    ).sortWithinPartitions("tile")
    return partitioned.mapInArrow(
        partial(_compare_tiles, likeness), "node long, parent long"
    )


def _compare_tiles(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                shingle_sets = compute_shingle_sets(
                    to_python_list(batch["text"][chunk]), likeness.shingle_words
                )
                yield from zip(
                    *(
                        to_python_list(batch[name][chunk])
                        for name in ("tile", "label", "is_probe")
                    ),
                    shingle_sets,
                )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, members in groupby(iter_rows(), key=lambda row: row[0]):
            _, labels, is_probe, shingle_sets = zip(*members)
            yield from find_merge_edges(
                shingle_sets, np.array(labels), np.flatnonzero(is_probe), threshold
            )

    threshold = _as_fraction(likeness.similarity)
    for edges in batched(iter_edges(), 10_000):
        yield pa.record_batch(
            [pa.array(endpoints) for endpoints in zip(*edges)], ["node", "parent"]
        )


def _as_fraction(similarity: float) -> Fraction:
    """Convert the similarity to a ratio of small integers so that pairs exactly at the threshold match."""
    return Fraction(similarity).limit_denominator(10_000)
