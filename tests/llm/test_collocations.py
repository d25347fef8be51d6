"""Tests that sharded phrase mining returns exactly the same phrases as an exhaustive count."""

from random import Random

import duckdb
import pyarrow as pa
import pytest

from roadworthy.llm.collocations import (
    find_collocations,
    score_phrases,
    get_top_collocations,
)
from roadworthy.llm.frequent_phrases import PhraseMiner, find_frequent_phrases
from roadworthy.llm.queries import phrase_collocations
from roadworthy.statements import load_statement
from tests.llm import plain
from tests.llm.corpora import make_edge_case_documents, make_documents
from tests.support.tables import assert_same_rows, collect_rows

COLUMN_ALIASES = {
    "occurrences": "a",
    "left_occurrences": "l",
    "right_occurrences": "r",
    "language_words": "n",
}


def make_random_texts(seed, count):
    rng = Random(seed)
    vocabulary = [
        "New",
        "york",
        "É",
        "é",
        "🚕",
        "￿",
        "a\x00",
        "of",
        "the",
        "the",
        "the",
        ".",
        ",",
        "\t",
        "\r",
        "!",
    ]
    return [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(count)
    ]


def test_sample_collocations_match_reference_and_sql(spark, sample_dir, sample_docs):
    result_df = phrase_collocations(spark, sample_dir).cache()
    assert_same_rows(result_df, plain.collocations(sample_docs))
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        sql_rows = conn.execute(load_statement("phrase_collocations")).fetchall()
    assert sql_rows and sorted(result_df.collect()) == sorted(sql_rows)


@pytest.mark.parametrize("shard_bytes", [1 << 30, 100_000, 20_000])
def test_counts_are_independent_of_shard_count(spark, shard_bytes):
    docs = make_edge_case_documents(spark, make_random_texts(1, 900))
    expected = [
        {"lang": lang, "phrase": " ".join(phrase), "occurrences": count}
        for (lang, phrase), count in plain.count_phrases(collect_rows(docs), 4).items()
        if count >= 30 or not phrase
    ]
    assert_same_rows(
        find_frequent_phrases(docs, 30, 4, shard_bytes=shard_bytes), expected
    )


def test_ranking_matches_reference_for_edge_cases_and_ties(spark):
    tied_texts = [f"{word} {word}x" for word in ("z", "é", "￿￿", "🚕🚕")] * 9
    docs = make_edge_case_documents(
        spark, [*make_random_texts(2, 100), *tied_texts, "la " * 40]
    )
    ranked_df = get_top_collocations(
        find_collocations(docs, support=3), 25
    ).withColumnsRenamed(COLUMN_ALIASES)
    assert_same_rows(
        ranked_df, plain.collocations(collect_rows(docs), support=3, each=25)
    )


def test_finds_phrase_at_min_support_spread_across_shards(spark):
    docs = make_documents(
        spark,
        [f"thin spread. {i}" for i in range(30)]
        + [f"too thin. {i}" for i in range(29)],
    )
    assert find_collocations(docs, shard_bytes=1).collect() == [
        ("und", "thin spread", 30, 674157, 59, 30, 177)
    ]


def test_shard_emits_only_phrases_meeting_local_support():
    miner = PhraseMiner(support=30, longest=2, shards=4)
    texts = pa.table(
        {
            "shard": [0],
            "lang": ["en"],
            "text": [b"a b. " * 9 + b"c d. " * 8 + b"e f. " * 7],
        }
    )
    local_results = miner.mine(texts)
    assert (
        miner.local_support == 8
        and sum(len(batch.as_py()) for batch in local_results["surpluses"]) == 6
    )
    # The three non-reporting shards can add at most 21 occurrences, so a count of 9 can reach the support but 8 cannot.
    candidates = pa.concat_tables(
        miner.unite(local_results[i : i + 1])[:1] for i in range(len(local_results))
    )
    assert sorted(miner.count(texts, candidates)["phrase"].to_pylist()) == [
        b"",
        b"a",
        b"a b",
        b"b",
    ]


def test_scores_do_not_overflow_int64(spark):
    max_int64 = 2**63 - 1
    counts = {"": max_int64, "a": max_int64, "b": max_int64 - 1, "a b": max_int64 - 1}
    counts_df = spark.createDataFrame(
        [("en", *item) for item in counts.items()], ["lang", "phrase", "occurrences"]
    )
    assert score_phrases(counts_df, 80).first().score == 999_999


@pytest.mark.parametrize("texts", [[], [None, "", " .", "one"]])
def test_corpus_without_phrases_returns_no_rows(spark, texts):
    assert (
        get_top_collocations(
            find_collocations(make_documents(spark, texts)), 5
        ).collect()
        == []
    )
