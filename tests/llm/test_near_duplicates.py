"""Tests that near-duplicate groups exactly match a brute-force pairwise comparison."""

from math import comb
from random import Random

import numpy as np
import pytest

from roadworthy.llm import components, near_duplicates
from roadworthy.llm.components import find_connected_components
from roadworthy.llm.lsh_forest import (
    ROOT_DEPTH,
    find_prefix_neighbours,
    compute_signatures,
    required_tree_count,
)
from roadworthy.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from roadworthy.llm.queries import duplicate_groups
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    prose,
)
from tests.support.tables import assert_same_rows, collect_rows


def apply_random_edits(text, num_edits, rng, choices=1000):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(choices)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def tangle():
    """Return texts that are hard to group correctly.

    Includes a cluster straddling the similarity threshold, a chain of incremental edits, a shared passage,
    duplicates, and pairs exactly at the threshold.
    """
    rng = Random(7)
    texts = [
        apply_random_edits(prose("family", 100), rng.randint(0, 7), rng, choices=1)
        for _ in range(500)
    ]
    texts.append(prose("chain", 100))
    for _ in range(120):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        f"{prose('passage', 70)} {prose(seed, rng.randint(3, 40))}"
        for seed in range(150)
    ]
    texts += [
        prose("copy", 20),
        prose("copy", 20).upper(),
        prose("copy", 20).replace(" ", "\n "),
    ] * 30
    texts += [
        prose("tie at 85", 22),
        prose("tie at 85", 19),
        prose("tie at 80", 24),
        prose("tie at 80", 20),
    ]
    texts += EDGE_CASE_TEXTS * 2 + ["ONE", "two words", "émile émile"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "tile_shingles"), [(3, 85, 4000), (5, 80, 1_000_000)]
)
def test_groups_match_brute_force_for_any_tile_size(
    spark, tangle, width, percent, tile_shingles
):
    docs = make_documents(spark, tangle)
    groups = find_near_duplicate_groups(
        docs, SimilarityConfig(width, percent / 100, tile_shingles=tile_shingles)
    )
    assert_same_rows(
        groups, plain.find_duplicate_groups(collect_rows(docs), width, percent)
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_dir, sample_docs):
    assert_same_rows(
        duplicate_groups(spark, sample_dir),
        plain.find_duplicate_groups(sample_docs, 3, 85),
    )


@pytest.fixture
def tiles(monkeypatch):
    """Record the number of texts in each tile compared during the test."""
    tile_sizes = []
    original_compare = near_duplicates._compare

    def spy_compare(requests, *args):
        tile_sizes.extend(
            size
            for _, size in requests.selectExpr("explode(tiles)")
            .groupBy("col")
            .count()
            .collect()
        )
        return original_compare(requests, *args)

    monkeypatch.setattr(near_duplicates, "_compare", spy_compare)
    return tile_sizes


def test_comparisons_stay_bounded_for_large_cluster_and_shared_passage(spark, tiles):
    rng = Random(1)
    cluster = [apply_random_edits(prose("family", 200), 1, rng) for _ in range(3000)]
    overlapping = [f"{prose('passage', 130)} {prose(seed, 70)}" for seed in range(3000)]
    groups = find_near_duplicate_groups(
        make_documents(spark, cluster + overlapping),
        SimilarityConfig(tile_shingles=20_000),
    )
    assert groups.filter("kept").count() == 3001
    assert sum(tiles) < 2 * 6000 and max(tiles) < 200


def make_templated_text(text_id, num_fields):
    """Return a 200-word template with `num_fields` evenly spaced words replaced by a value unique to `text_id`."""
    words = prose("form", 200).split()
    for field_index in range(num_fields):
        words[10 + 20 * field_index] = f"value{text_id}"
    return " ".join(words)


def test_texts_just_below_threshold_are_not_compared_pairwise(spark, tiles):
    texts = [make_templated_text(text_id, 6) for text_id in range(3000)]
    groups = find_near_duplicate_groups(
        make_documents(spark, texts), SimilarityConfig(tile_shingles=20_000)
    )
    assert groups.filter("kept").count() == 3000
    assert sum(tiles) < 2 * 3000


def test_templates_with_low_cardinality_fields_are_compared_in_small_tiles(
    spark, tiles
):
    rng, words = Random(5), prose("form", 200).split()
    values = [[rng.randrange(100) for _ in range(10)] for _ in range(2000)]
    # Each template field appears in 5 of 196 shingles, so two texts match if at most four field values differ.
    values += [
        [
            value + (field_index < 3 + i % 3)
            for field_index, value in enumerate(values[i])
        ]
        for i in range(90)
    ]
    texts = [
        " ".join(
            f"value{field_values[pos // 20]}" if pos % 20 == 10 else word
            for pos, word in enumerate(words)
        )
        for field_values in values
    ]
    expected_pairs = np.argwhere(
        np.tril((np.array(values)[:, None] != values).sum(axis=2) <= 4, -1)
    )
    dropped_df = (
        find_near_duplicate_groups(make_documents(spark, texts))
        .filter("NOT kept")
        .select("doc_id", "component_id")
    )
    assert (
        sorted(map(list, dropped_df.collect())) == expected_pairs.tolist()
        and len(expected_pairs) == 60
    )
    assert sum(comb(size, 2) for size in tiles) < 0.05 * comb(len(texts), 2)


@pytest.mark.parametrize("shorter", [[], [188, 170, 150]])
def test_pruning_preserves_matches_with_shorter_or_less_edited_texts(spark, shorter):
    texts = [make_templated_text(text_id, 3 + text_id % 6) for text_id in range(120)]
    docs = make_documents(
        spark,
        texts
        + [" ".join(make_templated_text(-1, 1).split()[:length]) for length in shorter],
    )
    assert_same_rows(
        find_near_duplicate_groups(docs),
        plain.find_duplicate_groups(collect_rows(docs), 5, 80),
    )


def test_root_collision_rate_matches_jaccard_prediction():
    rng = np.random.default_rng(3)
    hashes = rng.integers(2**64, size=(2000, 100), dtype=np.uint64)
    num_trees = required_tree_count(0.8, 1e-6)
    collisions = (
        compute_signatures(list(hashes[:, :90]), num_trees)[0]
        == compute_signatures(list(hashes[:, 10:]), num_trees)[0]
    )
    assert collisions.mean() == pytest.approx(0.8**ROOT_DEPTH, abs=0.01)
    assert collisions.sum(axis=1).var() == pytest.approx(
        num_trees * collisions.mean() * (1 - collisions.mean()), rel=0.15
    )


def test_leader_is_more_central_document_with_longest_common_prefix(spark):
    entries = [
        (1, 9, 7, 0x1111 << 48),
        (2, 5, 7, 0x2222 << 48),
        (3, 2, 7, 0x2233 << 48),
        (4, 2, 7, -1),
        (5, 1, 8, -1),
    ]
    forest = spark.createDataFrame(
        entries, "doc_id long, centrality long, root long, path long"
    )
    leaders = find_prefix_neighbours(forest.selectExpr("*", "1L AS n_shingles")).select(
        "doc_id", "leader"
    )
    assert dict(leaders.collect()) == {2: 1, 3: 2, 4: 1}


@pytest.mark.parametrize("broadcast_links", [0, 1000])
def test_shuffled_chain_resolves_to_min_node_with_either_join_strategy(
    spark, monkeypatch, broadcast_links
):
    monkeypatch.setattr(components, "BROADCAST_LINKS", broadcast_links)
    monkeypatch.setattr(components, "_LINKS_PER_TASK", 40)
    nodes = Random(4).sample(range(200), 200)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (300, 301), (302, 302)], "node long, parent long"
    )
    assert dict(find_connected_components(edges).rows.collect()) == dict.fromkeys(
        range(1, 200), 0
    ) | {301: 300}


@pytest.mark.parametrize("broadcast_ids", [0, 1000])
def test_deduplication_keeps_one_full_row_per_group_and_null_id_rows(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(near_duplicates, "BROADCAST_IDS", broadcast_ids)
    docs = make_edge_case_documents(
        spark, [prose("least", 30), "ONE", prose("no id", 30)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    output_rows = collect_rows(deduplicated_df)
    input_rows = collect_rows(docs)
    assert deduplicated_df.columns == docs.columns and all(
        row in input_rows for row in output_rows
    )
    expected_ids = [
        *range(len(EDGE_CASE_TEXTS)),
        len(EDGE_CASE_TEXTS) + 2,
        None,
        None,
        -(2**63),
        2**63 - 1,
    ]
    assert sorted((row["doc_id"] for row in output_rows), key=str) == sorted(
        expected_ids, key=str
    )


def test_empty_corpus_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []
