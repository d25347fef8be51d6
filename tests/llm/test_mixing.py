"""Tests for source mixing: Poisson copy counts, target source weights and a deterministic global shuffle."""

from collections import Counter
from math import exp, factorial, sqrt

import numpy as np
import pytest

from roadworthy.llm.mixing import mix_sources, replicate, compute_source_rates
from roadworthy.llm.queries import source_mixture
from tests.llm.corpora import make_edge_case_documents, make_documents
from tests.support.tables import collect_rows


@pytest.fixture(scope="module")
def skewed(spark):
    source_expr = "CASE WHEN id < 16000 THEN 'web' WHEN id < 19000 THEN 'books' WHEN id < 19500 THEN 'spam' END"
    return spark.range(20_000).selectExpr(
        "id AS doc_id", f"{source_expr} AS source", "IF(id < 16000, 'a', 'abc') AS text"
    )


def make_single_rate_df(spark, rate):
    return spark.createDataFrame([("web", rate)], "source string, rate double")


def test_rate_is_target_size_divided_by_actual_size(skewed):
    rates_df = compute_source_rates(
        skewed, {"web": 2, "books": 1, None: 1, "absent": 9}, epochs=2
    ).select("source", "rate")
    assert dict(rates_df.collect()) == pytest.approx(
        {"web": 1.5, "books": 2.0, None: 12.0, "spam": 0.0}
    )
    weights = dict(compute_source_rates(skewed).select("source", "weight").collect())
    assert weights["web"] / weights["spam"] == pytest.approx(4) and sum(
        weights.values()
    ) == pytest.approx(1)
    with pytest.raises(ValueError):
        compute_source_rates(skewed, {"web": -1})


def test_source_sizes_match_target_weights(skewed):
    mixed_df = mix_sources(skewed, {"web": 2, "books": 1, None: 1}, epochs=2)
    sizes = dict(
        mixed_df.selectExpr("source", "length(text) + 1 AS size")
        .groupBy("source")
        .sum()
        .collect()
    )
    assert sizes == pytest.approx(
        {"web": 48_000, "books": 24_000, None: 24_000}, rel=0.04
    )


def test_copy_count_is_poisson_quantile_of_row_hash(spark, skewed):
    cdf = np.cumsum([exp(-2.5) * 2.5**count / factorial(count) for count in range(40)])
    hashes = (
        skewed.filter("source = 'web'")
        .selectExpr("doc_id", "xxhash64(3, doc_id, text)")
        .collect()
    )
    expected = Counter(
        {
            doc_id: int(np.searchsorted(cdf, row_hash % 2**64 / 2**64))
            for doc_id, row_hash in hashes
        }
    )
    copies = (
        replicate(skewed, make_single_rate_df(spark, 2.5), seed=3)
        .select("document.doc_id", "copy")
        .collect()
    )
    assert sorted(copies) == [
        (doc_id, copy)
        for doc_id in sorted(expected)
        for copy in range(expected[doc_id])
    ]


def test_large_rate_keeps_poisson_mean_and_variance_without_underflow(spark, skewed):
    mixed_df = replicate(
        skewed.filter("doc_id < 200"), make_single_rate_df(spark, 2500.0)
    )
    counts = [
        count for _, count in mixed_df.groupBy("document.doc_id").count().collect()
    ]
    assert np.mean(counts) == pytest.approx(2500, abs=12) and np.var(
        counts
    ) == pytest.approx(2500, rel=0.3)


def test_global_shuffle_order_is_independent_of_partitioning_and_join_strategy(skewed):
    rates_df = compute_source_rates(skewed)
    mixed_df = replicate(skewed, rates_df)
    rows = mixed_df.collect()
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert (
        abs(np.corrcoef([row.document.doc_id for row in rows], range(len(rows)))[0, 1])
        < 0.03
    )
    assert (
        rows
        == replicate(skewed.repartition(5), rates_df, broadcast_entries=0).collect()
    )
    assert rows[:5] != replicate(skewed, rates_df, seed=1).collect()[:5]
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_edge_case_rows_are_replicated_unchanged(spark):
    docs = make_edge_case_documents(spark)
    mixed_df = mix_sources(docs, epochs=40)
    assert mixed_df.columns == docs.columns and set(mixed_df.collect()) == set(
        docs.collect()
    )
    assert (
        mix_sources(docs, {"absent": 1}).collect()
        == mix_sources(make_documents(spark, []), {}).collect()
        == []
    )


def test_sample_mixture_is_about_one_epoch(spark, sample_dir, sample_docs):
    rows = collect_rows(source_mixture(spark, sample_dir))
    assert (
        len({(row["doc_id"], row["copy"]) for row in rows})
        == len(rows)
        == pytest.approx(len(sample_docs), rel=0.1)
    )


def test_sample_copy_counts_match_source_rate_and_row_hash(
    spark, sample_dir, sample_docs
):
    sizes = Counter()
    for doc in sample_docs:
        sizes[doc["source"]] += len(doc["text"]) + 1
    hashed_df = spark.read.parquet(f"{sample_dir}/documents.parquet").selectExpr(
        "doc_id", "xxhash64(0, doc_id, text)"
    )
    hashes = dict(hashed_df.collect())
    expected = Counter()
    for doc in sample_docs:
        rate = (
            sizes.total() / sum(map(sqrt, sizes.values())) / sqrt(sizes[doc["source"]])
        )
        cdf = np.cumsum(
            [exp(-rate) * rate**count / factorial(count) for count in range(60)]
        )
        expected[doc["doc_id"]] = np.searchsorted(
            cdf, hashes[doc["doc_id"]] % 2**64 / 2**64
        )
    assert (
        Counter(
            row["doc_id"] for row in collect_rows(source_mixture(spark, sample_dir))
        )
        == expected
    )
