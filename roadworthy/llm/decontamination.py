"""Detects documents that contain a benchmark item, either verbatim or paraphrased.

Each document passage is projected into a latent semantic (LSA) space, where an inverted file (IVF) index retrieves the
benchmark passages with high cosine similarity. A passage that exactly matches a long n-gram of an item, or all of a
shorter item, is a candidate regardless of similarity. Cosine similarity ignores word order and yields many false
positives, so each candidate is then verified at the word level against these criteria:

- **overlap**: the longest common subsequence (LCS) covers enough of the benchmark passage,
- **run**: coverage is lower, but a long contiguous run of its words matches exactly, or
- **answer**: coverage is lower, but the item's full answer appears verbatim.

Coverage is the minimum of the unweighted and IDF-weighted fractions of matched words, so neither many common words nor
a few rare ones are sufficient. Regardless of item length, the matched words must also have enough surprisal to rule
out a chance match anywhere in the corpus. Document texts are scanned and never shuffled.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.llm.cosine_index import CosineIndex, normalize_rows
from roadworthy.llm.latent_space import (
    PASSAGE_WORDS,
    STRIDE,
    Passages,
    Rarity,
    hash_phrase,
    tokenize_normalized,
    project,
    randomised_svd,
    to_term_ids,
    tf_idf,
)
from roadworthy.llm.quotations import Quotations
from roadworthy.llm.samples import sample_documents
from roadworthy.llm.tasks import (
    to_python_list,
    iter_chunk_slices,
    iter_text_chunks,
    document_id,
    text_bytes,
)
from roadworthy.operators.frames import (
    aggregate,
    skew_join,
    with_exprs,
    create_empty_df,
    union_by_name,
)
from roadworthy.sources.workspace import checkpoint_to_workspace

# Maximum number of contaminated document keys to broadcast. Larger sets use a regular join.
MAX_BROADCAST_LEAKS = 1_000_000

# Number of trailing words used as the answer when an item has no explicit one.
TRAILING_WORDS = 8

_ANSWER_MARKER = re.compile(rb"\banswer\s*:", re.IGNORECASE)
_VECTORS_PER_TASK = 4096
_PAIR_BUFFER_SIZE = 1 << 20
_CANDIDATE_BATCH_SIZE = 4096

_ITEM_PASSAGES_SCHEMA = "item_id long, words array<long>, answer_length long, answer_digest long, answer_surprise double"
_LEAKS_SCHEMA = "doc_id long, version long, item_id long, word long, cosine double, overlap double, run long, has_answer boolean"
_ROW_KEY = "struct(doc_id, version)"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for benchmark leak detection.

    The latent space has ``rank`` dimensions. It is fitted on the benchmark passages plus one passage from each of at
    most ``sample`` hash-sampled documents. A passage is a candidate if its similarity is at least ``cosine``, or if it
    exactly matches ``run`` consecutive words or a whole shorter item. A candidate is a leak if its coverage is at
    least ``overlap``, if it has such a run, or if it has the answer and coverage of at least ``overlap_with_answer``.

    To bound the broadcast size, the benchmark is processed in blocks of about ``block_passages`` passages, each with
    its own latent space and corpus scan. An item with fewer than ``fewest_words`` words is too short to distinguish a
    paraphrase from a chance match, so it must appear verbatim with its answer nearby. If the item and its answer
    together reach that length, their concatenation is also searched for as a single item.
    """

    rank: int = 128
    sample: int = 4096
    cosine: float = 0.4
    overlap: float = 0.6
    run: int = 13
    overlap_with_answer: float = 0.4
    block_passages: int = 100_000
    fewest_words: int = 8
    seed: int = 0


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document and leaked benchmark item, describing the best-matching passage.

    The columns are ``doc_id``, ``version`` (a hash of the text), ``item_id``, ``word`` (the passage's start offset),
    ``cosine``, ``overlap``, ``run`` and ``has_answer``. Ties go to the earliest passage.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. A missing answer defaults to the text after
    "Answer:", or else to the trailing words. Null or empty texts and items never match, nor do items returned by
    ``find_generic_items``. Null IDs are treated like any other ID, and duplicate rows count once. Texts are never
    truncated, other columns are ignored, and the result is empty if either input is empty.
    """
    texts = _select_versioned_texts(docs)
    rarity = Rarity.of(texts)
    background = checkpoint_to_workspace(_sample_passages(texts, search))
    items = checkpoint_to_workspace(
        _build_item_passages(benchmark, search.fewest_words, rarity)
    )
    num_blocks = ceil(items.count() / search.block_passages)

    leak_dfs = [create_empty_df(docs.sparkSession, _LEAKS_SCHEMA)]
    for block in range(num_blocks):
        index = _index(
            items.where(f"pmod(xxhash64(item_id, words), {num_blocks}) = {block}"),
            background,
            rarity,
            search,
        )
        if index:
            broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
            leak_dfs.append(
                checkpoint_to_workspace(
                    texts.mapInArrow(
                        partial(_scan, broadcast_index, search), _LEAKS_SCHEMA
                    )
                )
            )
            broadcast_index.unpersist()
    best_match = "max_by(struct(word, cosine, overlap, run, has_answer), struct(overlap, run, has_answer, -word, cosine))"
    leaks = aggregate(
        union_by_name(leak_dfs), ["doc_id", "version", "item_id"], best=best_match
    )
    return leaks.select("doc_id", "version", "item_id", "best.*")


def find_generic_items(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the ``item_id`` of each item whose words are so few and common that even a full match could be chance."""
    rarity = Rarity.of(docs)

    @F.arrow_udf("double")
    def surprisal_udf(words: pa.Array) -> pa.Array:
        return pa.array(rarity.surprise(_to_hash_matrix(words, PASSAGE_WORDS)))

    passages = _build_item_passages(benchmark, search.fewest_words, rarity).withColumn(
        "surprise", surprisal_udf("words")
    )
    items = aggregate(passages, ["item_id"], surprise="max(surprise + answer_surprise)")
    return items.where(F.col("surprise") < rarity.telling_surprise).select("item_id")


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items``, and the ``item_id`` and ``overlap`` of its top leak.

    The top leak has the highest overlap, with ties going to the smallest ``item_id``. Null or empty texts are clean.
    """
    top_leak = "min_by(struct(item_id, overlap), struct(-overlap, item_id))"
    summary = aggregate(
        with_exprs(leaks, row_key=_ROW_KEY),
        ["row_key"],
        n_items="count(*)",
        fullest=top_leak,
    )
    keyed_docs = _select_versioned_texts(docs).selectExpr(
        "doc_id", f"{_ROW_KEY} AS row_key"
    )
    return skew_join(keyed_docs, summary, ["row_key"], "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "fullest.item_id",
        "coalesce(fullest.overlap, 0) AS overlap",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop rows whose ID and text hash match a leak, preserving all columns."""
    leak_keys = checkpoint_to_workspace(
        leaks.selectExpr(f"{_ROW_KEY} AS row_key").distinct()
    )
    if leak_keys.count() <= MAX_BROADCAST_LEAKS:
        leak_keys = F.broadcast(leak_keys)
    row_key = F.struct(document_id(), F.xxhash64(text_bytes()).alias("version"))
    keyed_docs = docs.select(row_key.alias("row_key"), F.struct("*").alias("document"))
    return keyed_docs.join(leak_keys, "row_key", "left_anti").select("document.*")


def weighted_lcs(
    item_words: np.ndarray, weights: np.ndarray, doc_words: np.ndarray
) -> np.ndarray:
    """Return the maximum total weight of a common subsequence of ``item_words`` and ``doc_words``, per row."""
    scores = np.zeros((doc_words.shape[1] + 1, len(doc_words)), np.float32)
    for words, weight in zip(item_words.T, weights.T):
        np.maximum(
            scores[1:], scores[:-1] + weight * (doc_words.T == words), out=scores[1:]
        )
        np.maximum.accumulate(scores, axis=0, out=scores)
    return scores[-1]


def longest_common_runs(item_words: np.ndarray, doc_words: np.ndarray) -> np.ndarray:
    """Return the length of the longest contiguous word match per row. Zeros are padding and never match."""
    suffix_lengths = np.zeros((doc_words.shape[1] + 1, len(doc_words)), np.int16)
    longest = np.zeros(len(doc_words), np.int64)
    for words in item_words.T:
        suffix_lengths[1:] = (suffix_lengths[:-1] + 1) * (
            (doc_words.T == words) & (words != 0)
        )
        longest = np.maximum(longest, suffix_lengths.max(axis=0))
    return longest


def _select_versioned_texts(docs: DataFrame) -> DataFrame:
    return with_exprs(
        docs.select(document_id(), text_bytes().alias("text")), version="xxhash64(text)"
    )


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel()
    )


def _to_hash_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().view(np.uint64).reshape(-1, width)


def _sample_passages(texts: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """Return the ``words`` of one passage from each of at most ``search.sample`` documents."""

    def select_passage_per_doc(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                passages = Passages.of(tokenize_normalized(chunk))
                order = np.lexsort((passages.words().sum(axis=1), passages.owners))
                selected_idx = order[
                    np.flatnonzero(np.diff(passages.owners, prepend=-1))
                ]
                yield pa.record_batch(
                    {
                        "words": _to_list_array(
                            passages.words(selected_idx).view(np.int64)
                        )
                    }
                )

    sampled = sample_documents(texts, texts, search.sample, search.seed).mapInArrow(
        select_passage_per_doc, "words array<long>"
    )
    return sampled.distinct().orderBy(F.xxhash64("words")).limit(search.sample)


def _build_item_passages(
    benchmark: DataFrame, min_words: int, rarity: Rarity
) -> DataFrame:
    """Split each item into passages, the last aligned to the item's end, and attach its answer metadata.

    A short question gets its own passage, plus those of the concatenated question and answer if they reach
    ``min_words`` together.
    """

    def split_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, text, answer in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                *before_marker, after_marker = _ANSWER_MARKER.split(text)
                tokens = tokenize_normalized(
                    [text, answer or (after_marker if before_marker else b"")]
                )
                words, answer_words = np.split(
                    tokens.hashes.view(np.int64), [tokens.bounds[1]]
                )
                variants = [words] if len(words) else []
                if answer and len(words) < min_words <= len(tokens.hashes):
                    variants.append(tokens.hashes.view(np.int64))
                if not variants:
                    continue
                answer_phrase = (
                    answer_words if len(answer_words) else words[-TRAILING_WORDS:]
                ).view(np.uint64)
                rows = np.concatenate(
                    [_split_passages(variant) for variant in variants]
                )
                yield pa.record_batch(
                    {
                        "item_id": pa.array([item_id] * len(rows), pa.int64()),
                        "words": _to_list_array(rows),
                        "answer_length": np.full(len(rows), len(answer_phrase)),
                        "answer_digest": np.full(
                            len(rows), hash_phrase(answer_phrase)
                        ).view(np.int64),
                        "answer_surprise": np.full(
                            len(rows),
                            rarity.surprise(answer_words.view(np.uint64))
                            * bool(answer),
                        ),
                    }
                )

    answer = text_bytes("answer") if "answer" in benchmark.columns else F.lit(b"")
    items = benchmark.select(
        F.col("item_id").cast("long"),
        text_bytes().alias("text"),
        answer.alias("answer"),
    )
    return items.mapInArrow(split_items, _ITEM_PASSAGES_SCHEMA).distinct()


def _split_passages(words: np.ndarray) -> np.ndarray:
    last_start = max(len(words) - PASSAGE_WORDS, 0)
    windows = sliding_window_view(np.pad(words, (0, PASSAGE_WORDS)), PASSAGE_WORDS)
    return windows[[*range(0, last_start, STRIDE), last_start]]


def _index(
    items: DataFrame, background: DataFrame, rarity: Rarity, search: LeakSearchConfig
) -> dict[str, object] | None:
    """Fit the latent space for one benchmark block and index its passages. Return None if the block is empty."""
    # With plain IDF, the common words of a large benchmark would dominate every dimension.
    squared_idf = rarity.idf**2

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, weights = tf_idf(
                _to_hash_matrix(batch["words"], PASSAGE_WORDS), squared_idf
            )
            weights = weights * batch["scale"].to_numpy()[:, None]
            yield pa.record_batch(
                {
                    "terms": _to_list_array(terms),
                    "weights": _to_list_array(weights.astype(np.float32)),
                }
            )

    block = items.toArrow()
    if not len(block):
        return None
    # Cap the corpus sample's total weight at the benchmark's, so that corpus topics cannot dominate the latent space.
    num_background = background.count()
    scale = min(len(block) / max(num_background, 1), 1.0) ** 0.5
    passages = items.select("words", F.lit(1.0).alias("scale")).union(
        background.select("words", F.lit(scale))
    )
    num_tasks = ceil((len(block) + num_background) / _VECTORS_PER_TASK)
    partitioned = passages.repartitionById(
        num_tasks, F.pmod(F.hash("words"), num_tasks)
    ).sortWithinPartitions("words", "scale")
    vectors = checkpoint_to_workspace(
        partitioned.mapInArrow(vectorize, "terms array<int>, weights array<float>")
    )
    singular_values, components = randomised_svd(vectors, search.rank, seed=search.seed)
    # Cap each dimension's weight at that of one passage. Otherwise the dimensions that separate languages would make
    # most passages look similar.
    basis = components / np.maximum(singular_values, 1).astype(np.float32)

    words = _to_hash_matrix(block["words"].combine_chunks(), PASSAGE_WORDS)
    cosine_index = CosineIndex.of(
        normalize_rows(project(*tf_idf(words, squared_idf), basis)), search.seed
    )
    # Broadcasts do not ship class definitions, so both indexes are serialized as dicts of their fields.
    return {
        "idf": rarity.idf,
        "emphasis": squared_idf,
        "basis": basis,
        "latent": vars(cosine_index),
        "surprises": rarity.surprise(words),
        "answer_surprises": block["answer_surprise"].to_numpy(),
        "telling_surprise": rarity.telling_surprise,
        "words": words,
        "quotations": vars(Quotations.of(words, search.run)),
        "answer_lengths": block["answer_length"].to_numpy(),
        "answer_digests": block["answer_digest"].to_numpy().view(np.uint64),
        "item_ids": block["item_id"].combine_chunks(),
    }


def _scan(
    shared: Broadcast, search: LeakSearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fields = shared.value
    index = fields | {
        "latent": CosineIndex(**fields["latent"]),
        "quotations": Quotations(**fields["quotations"]),
    }
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            passages = Passages.of(
                tokenize_normalized(to_python_list(batch["text"][chunk_slice]))
            )
            for passage_idx, query_idx, cosine in _iter_candidate_pairs(
                passages, index, search.cosine
            ):
                doc_words = passages.words(passage_idx, margin=1)
                mask = _passes_prefilter(doc_words, query_idx, index, search)
                passage_idx = passage_idx[mask]
                query_idx = query_idx[mask]
                cosine = cosine[mask]
                overlap, run = _score_candidates(doc_words[mask], query_idx, index)
                answers = (
                    index["answer_lengths"][query_idx],
                    index["answer_digests"][query_idx],
                )
                has_answer = passages.hold_phrases(passage_idx, *answers)
                min_overlap = np.where(
                    has_answer, search.overlap_with_answer, search.overlap
                )
                lengths = np.count_nonzero(index["words"][query_idx], axis=1)
                is_short = lengths < min(search.fewest_words, PASSAGE_WORDS)
                is_leak = np.where(
                    is_short,
                    (run == lengths) & has_answer,
                    (overlap >= min_overlap) | (run >= search.run),
                )
                surprisal = (
                    np.maximum(overlap, run / lengths) * index["surprises"][query_idx]
                )
                is_leak &= (
                    surprisal + has_answer * index["answer_surprises"][query_idx]
                    >= index["telling_surprise"]
                )
                doc_idx = passages.owners[passage_idx] + chunk_slice.start
                columns = {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "version": batch["version"].take(doc_idx),
                    "item_id": index["item_ids"].take(query_idx),
                    "word": passages.first_words[passage_idx],
                    "cosine": np.minimum(cosine.astype(np.float64).round(3), 1),
                    "overlap": overlap,
                    "run": run,
                    "has_answer": has_answer,
                }
                yield pa.record_batch(columns).filter(is_leak)


def _iter_candidate_pairs(
    passages: Passages, index: dict, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded batches of document passage indices, benchmark passage indices and their cosine similarities.

    A pair is a candidate if the IVF index finds it with a similarity of at least ``min_cosine``, or if it has an
    exact n-gram match.
    """
    embeddings = normalize_rows(
        project(*tf_idf(passages.words(), index["emphasis"]), index["basis"])
    )
    cosine_index = index["latent"]
    exact_matches = index["quotations"].with_sources(
        *index["quotations"].find(passages)
    )
    pairs = chain(exact_matches, cosine_index.search(embeddings, min_cosine))
    for pair_keys in _coalesce_unique(
        passage_idx.astype(np.int64) * len(cosine_index.vectors) + query_idx
        for passage_idx, query_idx in pairs
    ):
        for start in range(0, len(pair_keys), _CANDIDATE_BATCH_SIZE):
            passage_idx, query_idx = np.divmod(
                pair_keys[start : start + _CANDIDATE_BATCH_SIZE],
                len(cosine_index.vectors),
            )
            yield passage_idx, query_idx, np.einsum(
                "ij,ij->i", embeddings[passage_idx], cosine_index.vectors[query_idx]
            )


def _coalesce_unique(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Coalesce small arrays into batches of bounded size, deduplicating within each batch."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        if (size := size + len(array)) >= _PAIR_BUFFER_SIZE:
            yield pd.unique(np.concatenate(buffer))
            buffer, size = [], 0
    if buffer:
        yield pd.unique(np.concatenate(buffer))


def _passes_prefilter(
    doc_words: np.ndarray, query_idx: np.ndarray, index: dict, search: LeakSearchConfig
) -> np.ndarray:
    """Apply a cheap bag-of-words check that rejects most candidates and has no false negatives."""
    item_terms = to_term_ids(index["words"][query_idx]).T.copy()
    is_present = False
    for doc_terms in to_term_ids(doc_words).T.copy():
        is_present |= item_terms == doc_terms
    weights = index["idf"][item_terms]
    coverage = (weights * is_present).sum(axis=0) / weights.sum(axis=0)
    runs = sliding_window_view(
        is_present & (item_terms != 0), min(search.run, PASSAGE_WORDS), axis=0
    )
    # Add a tolerance because overlaps are rounded to three decimal places before comparison.
    return (
        coverage + 0.001 >= min(search.overlap, search.overlap_with_answer)
    ) | runs.all(axis=2).any(axis=0)


def _score_candidates(
    doc_words: np.ndarray, query_idx: np.ndarray, index: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlap and longest run between each row of ``doc_words`` and its benchmark passage."""
    item_words = index["words"][query_idx]
    weightings = (
        (item_words != 0).astype(np.float32),
        index["idf"][to_term_ids(item_words)],
    )
    coverages = [
        weighted_lcs(item_words, weights, doc_words) / weights.sum(axis=1)
        for weights in weightings
    ]
    return np.minimum(*coverages).astype(np.float64).round(3), longest_common_runs(
        item_words, doc_words
    )
