"""Tests that quality counts are exact and that the likelihood ratio separates junk from unseen prose."""

from itertools import count, islice
from random import Random
from string import ascii_lowercase, digits

import numpy as np
import pytest

from roadworthy.llm.families import FULL_WEIGHT, find_large_clusters
from roadworthy.llm.quality import (
    QualityModel,
    fit_log_ratios,
    fit_quality_model,
    evaluate_quality,
    filter_by_quality,
    select_trusted_documents,
)
from roadworthy.llm.queries import document_quality, read_corpus_table
from roadworthy.llm.words import WORD_PUNCTUATION_CLASSES, split_words
from tests.llm import plain
from tests.llm.corpora import make_edge_case_documents, make_documents, prose
from tests.support.tables import assert_same_rows, collect_rows


def add_quality_counts(docs):
    return [doc | plain.compute_quality_counts(doc["text"]) for doc in docs]


def test_sample_corpus_counts_match_reference(spark, sample_dir, sample_docs):
    assert_same_rows(
        document_quality(spark, sample_dir).drop("kept", "log_ratio"),
        add_quality_counts(sample_docs),
    )


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(
        select_trusted_documents(docs, labels.filter("doc_id % 2 = 0")), docs
    )
    scored_rows = collect_rows(
        evaluate_quality(docs, model).join(labels.filter("doc_id % 2 = 1"), "doc_id")
    )
    assert not any(row["kept"] for row in scored_rows if row["base_failed"])
    base_passed_rows = [row for row in scored_rows if not row["base_failed"]]
    assert all(row["kept"] for row in base_passed_rows if row["quality"])
    assert (
        np.mean([row["kept"] for row in base_passed_rows if not row["quality"]]) < 0.1
    )


def test_score_is_independent_of_length_and_partitioning(spark):
    good, junk = prose("good", 200), " ### ".join(prose("junk", 200).split())
    trusted = make_documents(spark, [prose(seed, 300) for seed in range(20)])
    corpus = trusted.union(make_documents(spark, [junk] * 5))
    model = fit_quality_model(trusted, corpus)
    repartitioned_model = fit_quality_model(
        trusted.repartition(3), corpus.repartition(7)
    )
    assert (
        np.array_equal(model.log_ratios, repartitioned_model.log_ratios)
        and model.threshold == repartitioned_model.threshold
    )
    scored_rows = sorted(
        evaluate_quality(
            make_documents(spark, [good, junk, " ".join([junk] * 10)]), model
        ).collect()
    )
    assert [row.kept for row in scored_rows[:2]] == [True, False] and not scored_rows[
        1
    ].base_failed
    assert scored_rows[2].log_ratio == pytest.approx(scored_rows[1].log_ratio, abs=0.01)


def test_drops_gibberish_and_keeps_held_out_good_documents_in_every_language(
    spark, sample_dir
):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    # Synthetic junk in which almost every word is unique.
    rng = Random(0)
    words = (
        "".join(rng.choices(ascii_lowercase + digits, k=rng.randint(2, 9)))
        for _ in count()
    )
    junk = [" ".join(islice(words, rng.randint(12, 300))) for _ in range(100)]
    corpus = docs.unionByName(
        make_documents(spark, junk, doc_id=[-1] * 100), allowMissingColumns=True
    )
    model = fit_quality_model(
        select_trusted_documents(docs, labels.filter("doc_id % 3 > 0")), corpus
    )
    scored_df = evaluate_quality(corpus, model).filter("NOT base_failed").cache()
    assert scored_df.filter("doc_id = -1").groupBy("kept").count().collect() == [
        (False, 100)
    ]
    held_out_df = scored_df.join(
        labels.filter("doc_id % 3 = 0 AND quality = 1"), "doc_id"
    ).join(docs, "doc_id")
    assert dict(
        held_out_df.groupBy("lang").agg({"kept": "min"}).collect()
    ) == dict.fromkeys(["de", "en", "es", "fr"], True)


def test_score_matches_reference_log_ratio(spark):
    corpus = [f"{prose(seed, 15)}, {prose(-seed, 5)}!?" for seed in range(1, 12)] + [
        "### " * 12,
        "one",
        "",
    ]
    model = QualityModel(
        fit_log_ratios(
            make_documents(spark, corpus[:6]), make_documents(spark, corpus)
        ),
        0,
    )
    scored_rows = sorted(
        evaluate_quality(
            make_documents(spark, [*corpus, "never seen"]), model
        ).collect()
    )
    expected = plain.log_ratios(corpus[:6], corpus, [*corpus, "never seen"])
    assert [row.log_ratio for row in scored_rows] == pytest.approx(
        list(expected), abs=1e-5
    )


def generate_edited_copies(text, num_copies, num_edits):
    for copy_index in range(num_copies):
        words = text.split()
        for pos in Random(copy_index).sample(range(len(words)), num_edits):
            words[pos] = prose(f"{copy_index} {pos}", 1)
        yield " ".join(words)


@pytest.mark.parametrize("edits", [0, 4])
@pytest.mark.parametrize("crowded", ["corpus", "trusted", "both"])
def test_dominant_duplicate_cluster_does_not_change_predictions(spark, edits, crowded):
    clean = [prose(seed, 200) for seed in range(600)]
    junk = [" ### ".join(prose(f"junk {seed}", 100).split()) for seed in range(20)]
    cluster = list(generate_edited_copies(prose("much copied", 200), 600, edits))
    trusted = make_documents(
        spark, clean[:300] + (cluster if crowded != "corpus" else [])
    )
    corpus = make_documents(
        spark, clean + junk + (cluster if crowded != "trusted" else [])
    )
    model = fit_quality_model(trusted, corpus)
    scored_rows = sorted(
        evaluate_quality(make_documents(spark, junk + clean + cluster), model).collect()
    )
    assert [row.kept for row in scored_rows] == [False] * len(junk) + [True] * len(
        clean + cluster
    )


def test_heavily_duplicated_junk_is_filtered_out(spark):
    clean, junk = [prose(seed, 200) for seed in range(300)], " ### ".join(
        prose("junk", 200).split()
    )
    corpus = make_documents(spark, clean + [junk] * 300)
    filtered_df = filter_by_quality(
        corpus, fit_quality_model(make_documents(spark, clean[:150]), corpus)
    )
    assert sorted(row.text for row in filtered_df.collect()) == sorted(clean)


def test_only_large_cluster_members_are_downweighted(spark):
    texts = (
        [prose("often", 50)] * 80
        + [prose("seldom", 50)] * 10
        + [prose(seed, 50) for seed in range(10)]
    )
    clusters = find_large_clusters(
        make_documents(spark, texts + [None, ""] * 50), words_per_copy=500
    )
    words = split_words(
        [text.encode() for text in [*texts, ""]], WORD_PUNCTUATION_CLASSES
    )
    assert (
        clusters.weigh(words).tolist() == [FULL_WEIGHT // 8] * 80 + [FULL_WEIGHT] * 21
    )


def test_edge_case_rows_are_counted_and_filtered_with_columns_preserved(spark):
    boundary_texts = [
        prose(1, 9),
        prose(2, 10),
        *(f"{prose(3, 5)} {prose(4, length)} {prose(3, 5)}" for length in (39, 40)),
    ]
    docs = make_edge_case_documents(spark, boundary_texts)
    model = fit_quality_model(docs.limit(0), docs)
    expected = add_quality_counts(collect_rows(docs))
    expected_scored = [
        doc | {"kept": not doc["base_failed"], "log_ratio": 0.0} for doc in expected
    ]
    assert_same_rows(evaluate_quality(docs, model), expected_scored)
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df, [doc for doc in expected if not doc["base_failed"]])


def test_trusted_documents_are_high_quality_non_toxic_and_capped(spark):
    rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, None, 0),
        (4, 0, 0),
        (None, 1, 0),
    ]
    docs = make_documents(spark, list("abcde"))
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    assert sorted(
        row.text for row in select_trusted_documents(docs, labels).collect()
    ) == ["a", "b"]
    assert (
        select_trusted_documents(
            docs, labels.filter("doc_id IS NOT NULL"), most=1
        ).count()
        == 1
    )


def test_empty_corpus_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert evaluate_quality(docs, fit_quality_model(docs, docs)).collect() == []
