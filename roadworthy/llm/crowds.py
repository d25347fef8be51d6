"""Splits hot hubs (large groups of similar documents) into small blocks of near-duplicate candidates.

This uses prefix filtering (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning").
With shingles ordered from rare to common, two sets that meet the similarity threshold must share one of their first
few shingles, their prefixes. In templated pages, these come from the filled-in values, which few other pages share.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadworthy.llm.shingles import compute_shingle_sets
from roadworthy.llm.tasks import to_python_list, iter_chunk_slices
from roadworthy.operators.frames import (
    aggregate,
    skew_join,
    with_exprs,
    bloom_prefilter,
)
from roadworthy.sources.workspace import checkpoint_to_workspace

# Cost of shuffling a text to one more tile, measured in comparisons.
_TRANSFER_COST = 32

# A hub with fewer comparisons per document than this is not worth splitting.
_HOT_HUB_THRESHOLD = 8 * _TRANSFER_COST


def split_hot_hubs(
    members: DataFrame, texts: DataFrame, shingle_words: int, similarity: Fraction
) -> DataFrame:
    """Return ``members`` with each hot hub split into blocks wherever that lowers the cost. No matching pair is lost.

    Each member has ``hub``, ``doc_id``, ``label``, ``n_shingles`` and ``shortest``, the size of the smallest set it
    must be compared with. A block (the ``circle`` column) holds the members whose prefixes share a given shingle.
    """
    hot_hubs = checkpoint_to_workspace(
        _estimate_comparison_costs(members, "hub").filter(
            f"comparisons > documents * {_HOT_HUB_THRESHOLD}"
        )
    )
    if hot_hubs.isEmpty():
        return members
    hot_members = skew_join(members, hot_hubs.select("hub"), ["hub"])
    member_features = hot_members.join(
        _get_prefix_features(
            hot_members.drop("hub").distinct(), texts, shingle_words, similarity
        ),
        "doc_id",
    )
    blocks = checkpoint_to_workspace(
        with_exprs(member_features, circle="xxhash64(hub, trait)").drop("trait")
    )

    cost_expr = (
        f"sum(IF(comparisons > 0, comparisons + {_TRANSFER_COST} * documents, 0))"
    )
    split_costs = aggregate(
        _estimate_comparison_costs(blocks, "hub", "circle"), ["hub"], cost=cost_expr
    )
    hubs_to_split = (
        hot_hubs.join(split_costs, "hub", "left")
        .filter("coalesce(cost, 0) < comparisons")
        .select("hub")
    )
    split_members = with_exprs(
        skew_join(blocks, hubs_to_split, ["hub"]), hub="circle"
    ).drop("circle")
    return checkpoint_to_workspace(
        skew_join(members, hubs_to_split, ["hub"], "left_anti").unionByName(
            split_members
        )
    )


def _estimate_comparison_costs(members: DataFrame, *group_cols: str) -> DataFrame:
    """Count each group's ``documents`` and the ``comparisons`` of all of them with those outside its largest cluster."""
    cluster_sizes = aggregate(members, [*group_cols, "label"], size="count(*)")
    return aggregate(
        cluster_sizes,
        group_cols,
        documents="sum(size)",
        comparisons="(sum(size) - max(size)) * 1D * sum(size)",
    )


def _get_prefix_features(
    docs: DataFrame, texts: DataFrame, shingle_words: int, similarity: Fraction
) -> DataFrame:
    """Return each ``doc_id`` with every feature (``trait``) in its prefix that also occurs in another document.

    Shingles that occur in exactly the same documents, as adjacent ones usually do, are collapsed into one feature.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                shingle_sets = compute_shingle_sets(
                    to_python_list(batch["text"][chunk_slice]), shingle_words
                )
                doc_ids = np.repeat(
                    batch["doc_id"][chunk_slice].to_numpy(),
                    [len(shingles) for shingles in shingle_sets],
                )
                yield pa.record_batch(
                    [doc_ids, np.concatenate(shingle_sets).view(np.int64)],
                    ["doc_id", "shingle"],
                )

    doc_shingles = bloom_prefilter(texts, docs, ["doc_id"]).mapInArrow(
        explode_shingles, "doc_id long, shingle long"
    )
    shingle_stats = aggregate(
        doc_shingles, ["shingle"], holders="count(*)", trait="bit_xor(xxhash64(doc_id))"
    )
    with_stats = skew_join(doc_shingles, shingle_stats, ["shingle"])
    ranked = with_exprs(
        with_stats,
        rarity="row_number() OVER (PARTITION BY doc_id ORDER BY holders, trait)",
    )
    # The larger the other set must be, the greater the required overlap and the shorter this set's prefix.
    numerator = similarity.numerator
    denominator = similarity.denominator
    suffix_length = "(n_shingles - rarity + 1)"
    in_prefix = f"{denominator} * {suffix_length} >= {numerator} * greatest(n_shingles, n_shingles + shortest - {suffix_length})"
    return (
        ranked.join(docs, "doc_id")
        .filter(f"holders > 1 AND {in_prefix}")
        .select("doc_id", "trait")
        .distinct()
    )
