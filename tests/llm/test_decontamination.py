"""Tests that verbatim and paraphrased benchmark items are detected and clean documents are not flagged."""

import unicodedata
from functools import cache
from random import Random

import numpy as np
import pytest

from roadworthy.llm.cosine_index import CosineIndex, normalize_rows
from roadworthy.llm.decontamination import (
    LeakSearchConfig,
    find_generic_items,
    weighted_lcs,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from roadworthy.llm.latent_space import randomised_svd
from roadworthy.llm.queries import contaminated_documents, read_corpus_table
from tests.llm import plain
from tests.llm.corpora import make_edge_case_documents, make_documents, prose
from tests.support.tables import assert_same_rows, read_rows, collect_rows


def make_benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def embed_passage(seed, passage):
    """Insert the passage at a random offset in unrelated filler text."""
    return f"{prose(f'before {seed}', Random(seed).randrange(200))} {passage} {prose(f'after {seed}', 50)}"


def perturb_words(text, interval):
    return " ".join(
        "other" if i % interval == 1 else word for i, word in enumerate(text.split())
    )


def test_randomised_svd_recovers_top_singular_values_and_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(300, 40)) * 0.7 ** np.arange(40)) @ rng.normal(
        size=(40, 40)
    )
    rows = [(list(range(1, 41)), weights) for weights in matrix.tolist()]
    values, vectors = randomised_svd(
        spark.createDataFrame(rows, "terms array<int>, weights array<float>"), 5
    )
    _, exact_values, exact_vectors = np.linalg.svd(matrix)
    assert values == pytest.approx(exact_values[:5], rel=1e-3)
    assert np.abs(exact_vectors[:5] @ vectors[1:41]) == pytest.approx(
        np.eye(5), abs=1e-2
    )


def test_weighted_lcs_matches_recursive_reference():
    @cache
    def lcs_length(left, right):
        if not left or not right:
            return 0
        return max(
            lcs_length(left[1:], right),
            lcs_length(left, right[1:]),
            lcs_length(left[1:], right[1:]) + (left[0] == right[0]),
        )

    rng = np.random.default_rng(0)
    item_tokens = rng.integers(5, size=(200, 8))
    passage_tokens = rng.integers(5, size=(200, 13))
    expected = [
        lcs_length(tuple(left), tuple(right))
        for left, right in zip(item_tokens.tolist(), passage_tokens.tolist())
    ]
    assert (
        weighted_lcs(
            item_tokens, np.ones(item_tokens.shape, np.float32), passage_tokens
        ).tolist()
        == expected
    )


def test_flags_exactly_the_sample_documents_that_quote_an_item(
    spark, sample_dir, sample_docs
):
    def normalize_text(text):
        return "".join(filter(str.isalnum, text.casefold()))

    items = [
        normalize_text(item["text"])
        for item in read_rows(f"{sample_dir}/benchmark.parquet")
    ]
    counts = {
        doc["doc_id"]: sum(map(normalize_text(doc["text"]).__contains__, items))
        for doc in sample_docs
    }
    expected = [
        {"doc_id": doc_id, "contaminated": count > 0, "n_items": count}
        for doc_id, count in counts.items()
    ]
    assert_same_rows(
        contaminated_documents(spark, sample_dir).select(
            "doc_id", "contaminated", "n_items"
        ),
        expected,
    )


def test_blockwise_search_handles_benchmark_much_larger_than_svd_rank(spark):
    items = [prose(f"item {i}", 12 + i % 60) for i in range(1500)]
    quotes = [item.upper().replace(" ", ",\n") for item in items[:300]] + [
        perturb_words(item, 5) for item in items[300:600]
    ]
    fragments = [" ".join(item.split()[3:9]) for item in items[620:660]]
    docs = make_documents(
        spark,
        [
            embed_passage(i, text)
            for i, text in enumerate(quotes + fragments + [""] * 300)
        ],
    )
    leaks = (
        find_leaks(
            docs, make_benchmark(spark, items), LeakSearchConfig(block_passages=2000)
        )
        .select("doc_id", "item_id")
        .collect()
    )
    matched_ids = {doc_id for doc_id, item_id in leaks if doc_id == item_id}
    assert len(matched_ids) == len(leaks) and set(range(300)) <= matched_ids <= set(
        range(600)
    )
    assert len(matched_ids) >= 300 + 0.95 * 300


def test_partial_quote_is_a_leak_only_when_long_enough(spark):
    items = [prose(f"item {i}", 80) for i in range(40)]
    quotes = [
        " ".join(item.split()[start : start + length])
        for length in (15, 8)
        for start, item in enumerate(items)
    ]
    docs = make_documents(
        spark, [embed_passage(i, text) for i, text in enumerate(quotes + [""] * 100)]
    )
    leaks = find_leaks(docs, make_benchmark(spark, items)).select("doc_id", "item_id")
    assert sorted(leaks.collect()) == [(i, i) for i in range(40)]


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(cosine=np.inf)],
    ids=["with cosines", "without"],
)
def test_finds_all_verbatim_leaks_in_repetitive_and_normal_text(spark, search):
    items = [prose(f"item {item_id}", 8 + item_id % 50) for item_id in range(300)]
    rng = Random(0)
    texts, expected = [], set()
    for item_id, words in enumerate(map(str.split, items)):
        start = rng.randrange(max(len(words) - 12, 1))
        for quote in (" ".join(words), " ".join(words[start : start + 13])):
            # The keyword spam is synthetic test data.
            for text in (
                f"{'eran ' * rng.randrange(60)}{quote}{' eran' * (item_id % 40)}",
                embed_passage(item_id, quote),
            ):
                expected.add((len(texts), item_id))
                texts.append(text)
    leaks = (
        find_leaks(make_documents(spark, texts), make_benchmark(spark, items), search)
        .select("doc_id", "item_id")
        .collect()
    )
    assert len(leaks) == len(expected) and set(leaks) == expected


def test_shared_ngram_matches_all_items_but_does_not_span_documents(spark):
    shared_ngram = prose("shared", 13).split()
    items = [" ".join([*shared_ngram, prose(f"item {i}", 30)]) for i in range(3)]
    texts = [
        " ".join(shared_ngram),
        " ".join([prose("lead", 10), *shared_ngram[:6]]),
        " ".join(shared_ngram[6:]),
    ]
    leaks = find_leaks(
        make_documents(spark, texts).coalesce(1),
        make_benchmark(spark, items),
        LeakSearchConfig(cosine=np.inf),
    )
    assert sorted(leaks.select("doc_id", "item_id", "run").collect()) == [
        (0, i, 13) for i in range(3)
    ]


def test_cosine_search_has_high_recall_against_exhaustive_search(
    spark, sample_dir, sample_docs
):
    items = [item["text"] for item in read_rows(f"{sample_dir}/benchmark.parquet")]
    rng = Random(0)
    starts = [rng.randrange(max(len(item.split()) - 12, 1)) for item in items]
    quotes = [
        " ".join(item.split()[start : start + 13]) for item, start in zip(items, starts)
    ]
    words = " ".join(doc["text"] for doc in sample_docs).split()
    texts = [
        " ".join([*rng.sample(words, rng.randrange(40)), leak, *rng.sample(words, 20)])
        for leak in quotes + [perturb_words(item, 4) for item in items]
    ]
    detected_leaks, all_leaks = (
        set(
            find_leaks(
                make_documents(spark, texts), make_benchmark(spark, items), config
            )
            .select("doc_id", "item_id")
            .collect()
        )
        for config in (LeakSearchConfig(), LeakSearchConfig(cosine=-np.inf))
    )
    assert detected_leaks <= all_leaks and len(detected_leaks) >= 0.9 * len(
        all_leaks
    ) >= 0.8 * len(texts)


def test_ivf_index_prunes_comparisons_with_high_recall():
    rng = np.random.default_rng(0)
    vectors = normalize_rows(rng.standard_normal((30_000, 128), np.float32))
    queries = normalize_rows(
        vectors[:500] + normalize_rows(rng.standard_normal((500, 128), np.float32))
    )
    index = CosineIndex.of(vectors, seed=1)
    assert sum(len(rows) for rows, _ in index.search(queries, -1)) < 0.12 * len(
        queries
    ) * len(vectors)
    retrieved_pairs = {
        pair for pairs in index.search(queries, 0.6) for pair in zip(*pairs)
    }
    true_pairs = set(zip(*np.nonzero(queries @ vectors.T >= 0.6)))
    assert (
        retrieved_pairs <= true_pairs
        and len(retrieved_pairs) >= 0.9 * len(true_pairs) > 400
    )


def test_paraphrase_recall_is_high_on_large_benchmark(spark):
    items = [prose(f"item {i}", 15 + i % 45) for i in range(10_000)]
    texts = [embed_passage(i, perturb_words(items[i], 3 + i % 3)) for i in range(300)]
    expected = {
        (i, i)
        for i, text in enumerate(texts)
        if plain.has_ordered_overlap(text, items[i])
    }
    actual = set(
        find_leaks(make_documents(spark, texts), make_benchmark(spark, items))
        .select("doc_id", "item_id")
        .collect()
    )
    assert actual <= expected and len(actual) >= 0.9 * len(expected) > 250


def test_generic_items_are_reported_and_excluded_from_leaks(
    spark, sample_dir, sample_docs
):
    docs = read_corpus_table(spark, sample_dir, "documents")
    longest_doc = max(sample_docs, key=lambda doc: doc["n_chars"])
    items = make_benchmark(
        spark, ["the", "of the", " ".join(longest_doc["text"].split()[100:106])]
    )
    assert sorted(find_generic_items(docs, items).collect()) == [(0,), (1,)]
    assert {row.item_id for row in find_leaks(docs, items).collect()} == {2}


def test_ties_are_broken_by_first_passage_and_lowest_item_id(spark):
    item = prose("item", 32)
    docs = make_documents(spark, [f"{item} {prose('between', 96)} {item}"])
    leaks = find_leaks(
        docs, make_benchmark(spark, [prose("other", 32), item, item])
    ).cache()
    assert sorted(leaks.select("item_id", "word").collect()) == [(1, 0), (2, 0)]
    assert flag_contaminated(docs, leaks).collect() == [(0, True, 2, 1, 1.0)]


def test_loose_paraphrase_requires_matching_answer(spark):
    questions = [prose(f"question {i}", 28) for i in range(2)]
    rows = [
        (0, questions[0], "forty two"),
        (1, f"{questions[1]} Answer: blue whale", None),
    ]
    items = spark.createDataFrame(rows, "item_id long, text string, answer string")
    reordered = [
        " ".join(words[7:14] + words[:7] + words[21:] + words[14:21])
        for words in map(str.split, questions)
    ]
    texts = [
        f"{reordered[0]} so forty two",
        f"{reordered[0]} so forty",
        f"{reordered[1]} a blue whale",
        f"{reordered[1]} a whale",
    ]
    leaks = find_leaks(
        make_documents(spark, [*texts, *(prose(seed, 200) for seed in range(50))]),
        items,
    )
    assert sorted(leaks.select("doc_id", "item_id", "has_answer").collect()) == [
        (0, 0, True),
        (2, 1, True),
    ]


def test_long_answer_must_match_in_full(spark):
    question = prose("question 0", 28)
    answer = prose("answer", 150).split()
    items = spark.createDataFrame(
        [(0, question, " ".join(answer))], "item_id long, text string, answer string"
    )
    words = question.split()
    reordered = words[7:14] + words[:7] + words[21:] + words[14:21]
    answer_variants = [
        answer,
        [*answer[:-1], "other"],
        [*answer[:-2], answer[-1], answer[-2]],
        answer[:20],
    ]
    texts = [" ".join(reordered + variant) for variant in answer_variants] + [
        " ".join(answer[20:])
    ]
    leaks = find_leaks(
        make_documents(spark, [*texts, *(prose(seed, 200) for seed in range(50))]),
        items,
    )
    assert leaks.select("doc_id", "has_answer").collect() == [(0, True)]


def test_short_items_match_only_in_full_with_their_answers(spark):
    # The questions and answers are synthetic test data.
    question = "which ferry leaves the north pier first"
    answer = prose("answer", 20)
    rows = [
        (0, question, answer),
        (1, "who tamed zebras", "aunt mirabel"),
        (2, "seven green lanterns hum", None),
    ]
    items = spark.createDataFrame(rows, "item_id long, text string, answer string")
    item_id_by_leak = {
        f"{question} {answer}": 0,
        perturb_words(f"{question} {answer}", 5): 0,
        "who tamed zebras aunt mirabel": 1,
        "Who tamed zebras? It was Aunt Mirabel.": 1,
        "Seven green lanterns hum!": 2,
    }
    clean_texts = [
        question,
        "who tamed zebras",
        "aunt mirabel",
        "seven green lanterns",
        "seven green old lanterns hum",
    ]
    docs = make_documents(
        spark,
        [
            embed_passage(i, text)
            for i, text in enumerate([*item_id_by_leak, *clean_texts, *[""] * 30])
        ],
    )
    assert sorted(
        find_leaks(docs, items).select("doc_id", "item_id").collect()
    ) == list(enumerate(item_id_by_leak.values()))


def test_finds_leaks_in_unicode_variants_and_cjk_text(spark):
    def make_cjk_text(seed, length):
        return "".join(
            chr(code) for code in Random(seed).sample(range(0x4E00, 0x6000), length)
        )

    transforms = [
        lambda item: item.replace(" ", "\N{NO-BREAK SPACE}"),
        lambda item: item.replace(" ", "”—“"),
        lambda item: item.replace("a", "a\N{SOFT HYPHEN}").replace(
            "u", "\N{ZERO WIDTH JOINER}u"
        ),
        lambda item: item.translate(
            {code: code + 0xFEE0 for code in range(ord("a"), ord("z") + 1)}
        ),
        lambda item: unicodedata.normalize("NFD", item),
    ]
    items = [
        prose(f"item {i}", 30).replace("e", "é").replace("i", "ï")
        for i in range(len(transforms))
    ]
    texts = [
        embed_passage(i, transform(item))
        for i, (item, transform) in enumerate(zip(items, transforms))
    ]
    items.append(make_cjk_text("item", 40))
    texts.append(
        f"{make_cjk_text('before', 70)}{items[-1][:15]}，{items[-1][15:]}{make_cjk_text('after', 70)}"
    )
    clean_texts = [
        make_text(seed, 200)
        for seed in range(30)
        for make_text in (prose, make_cjk_text)
    ]
    leaks = find_leaks(
        make_documents(spark, texts + clean_texts), make_benchmark(spark, items)
    )
    expected = [(i, i, 1.0) for i in range(len(items))]
    assert sorted(leaks.select("doc_id", "item_id", "overlap").collect()) == expected


def test_edge_case_rows_are_flagged_by_their_own_text(spark):
    last_words = " ".join(prose("very long", 150_000).split()[-20:])
    leaked_items = [prose("reused id", 30), prose("no id", 30), last_words]
    docs = make_edge_case_documents(spark)
    leaks = find_leaks(
        docs, make_benchmark(spark, [*leaked_items, last_words, None, "", "two words"])
    )
    quotes = [*leaked_items, "Two WORDS"]
    expected = [
        doc | {"contaminated": any(item in (doc["text"] or "") for item in quotes)}
        for doc in collect_rows(docs)
    ]
    assert_same_rows(
        flag_contaminated(docs, leaks).select("doc_id", "contaminated"), expected
    )
    clean_df = drop_contaminated(docs, leaks)
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df, [doc for doc in expected if not doc["contaminated"]])


@pytest.mark.parametrize(
    ("texts", "items"), [([], [prose(1, 20)]), ([prose(1, 20)], [])]
)
def test_empty_input_returns_no_leaks(spark, texts, items):
    assert (
        find_leaks(make_documents(spark, texts), make_benchmark(spark, items)).collect()
        == []
    )
