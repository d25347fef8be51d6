"""Score document quality by the likelihood of its n-grams under trusted text relative to the raw corpus.

Tokens (words and punctuation runs) are hashed into buckets as unigrams and bigrams. The trusted texts and the full
corpus each define a multinomial over those buckets, and a document's score is its mean log-likelihood ratio per
n-gram (the importance weight of Xie et al., "Data selection for language models via importance resampling"). There
are far more buckets than words in the trusted texts, so an out-of-vocabulary word hashes to an empty bucket and is
penalized. The threshold is calibrated on held-out trusted texts.
"""

from dataclasses import dataclass
from functools import partial
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadworthy.llm.families import FULL_WEIGHT, LargeClusters, find_large_clusters
from roadworthy.llm.samples import sample_documents
from roadworthy.llm.tasks import (
    document_id,
    apply_chunk_udf,
    aggregate_count_vector,
    text_bytes,
)
from roadworthy.llm.words import (
    HASH_MULTIPLIER,
    WHITE_SPACE,
    WORD_PUNCTUATION_CLASSES,
    Words,
    hash_to_buckets,
    split_words,
)
from roadworthy.sources.workspace import checkpoint_to_workspace

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

# Unigrams and bigrams each have 2**BUCKET_BITS hash buckets.
BUCKET_BITS = 21

# Interpolation weights (unigram, bigram) for smoothing the trusted distribution with the corpus distribution. An
# n-gram absent from the trusted texts therefore scores the log of its weight, regardless of corpus size. Unseen bigrams
# are common in any text, whereas unseen unigrams are not.
CORPUS_SHARES = (0.01, 0.5)

_HOLDOUT_MODULUS = 5

# The threshold is this fraction of the way from the holdout set's 10th percentile to the score of random n-grams.
_MARGIN = 0.2

# Duplicates of one text contribute at most as much as a word with a frequency of one in this many.
_WORDS_PER_COPY = 1 << 21

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SCORE_TYPE = pa.struct({"score": pa.float64()})
_QUALITY_RESULT_TYPE = pa.struct(
    dict.fromkeys(_COUNT_COLUMNS, pa.int64())
    | {"base_failed": pa.bool_(), "kept": pa.bool_(), "log_ratio": pa.float64()}
)


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket ``log_ratios`` and the minimum score required to keep a document."""

    log_ratios: np.ndarray
    threshold: float


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, *, most: int = 20_000
) -> DataFrame:
    """Return documents labelled high quality and non-toxic, hash-sampled to a maximum of ``most`` ids.

    Rows with a null ``quality`` or ``doc_id`` are excluded, a null ``toxic`` is treated as non-toxic, and an id with
    several labels needs only one to qualify. Ten times as many documents would fill the empty buckets used to detect
    out-of-vocabulary words.
    """
    trusted_labels = labels.where(
        "CAST(quality AS int) = 1 AND CAST(toxic AS int) IS DISTINCT FROM 1"
    )
    return sample_documents(docs, trusted_labels, most)


def fit_quality_model(trusted: DataFrame, corpus: DataFrame) -> QualityModel:
    """Fit the log ratios on a hash-based 80% split of the trusted texts, and calibrate the threshold on the rest.

    Members of large duplicate clusters are excluded from calibration. If no holdout texts remain, documents are
    rejected only by the count-based rules.
    """
    texts = checkpoint_to_workspace(trusted.select(text_bytes().alias("text")))
    is_held_out = F.pmod(F.xxhash64("text"), _HOLDOUT_MODULUS) == 0
    log_ratios = fit_log_ratios(texts.where(~is_held_out), corpus)
    score_col = apply_chunk_udf(
        partial(
            _score_typical_texts,
            log_ratios,
            find_large_clusters(texts, _WORDS_PER_COPY),
        ),
        _SCORE_TYPE,
    )
    [p10] = (
        texts.where(is_held_out)
        .select(score_col["score"].alias("score"))
        .agg(F.percentile("score", 0.1))
        .first()
    )
    return QualityModel(
        log_ratios,
        -inf if p10 is None else p10 + _MARGIN * (float(log_ratios.mean()) - p10),
    )


def fit_log_ratios(trusted: DataFrame, corpus: DataFrame) -> np.ndarray:
    """Return, for each unigram and bigram bucket, the log ratio of its smoothed probability in the trusted texts to
    its probability in the full corpus.

    In both inputs, very large clusters of exact or near duplicates have their total weight capped. This keeps a clean
    text from scoring poorly when heavily duplicated in the corpus, and from lowering other scores when heavily
    duplicated in the trusted set. Returns all zeros if either input has no words.
    """
    trusted_counts, corpus_counts = (
        _compute_weighted_counts(docs) for docs in (trusted, corpus)
    )
    if not (trusted_counts.any() and corpus_counts.any()):
        return np.zeros_like(corpus_counts)
    smoothing_weights = np.array(CORPUS_SHARES, np.float32)[:, None]
    ratios = (
        trusted_counts
        / np.maximum(corpus_counts, 1)
        * np.float32(corpus_counts.sum(dtype=float) / trusted_counts.sum(dtype=float))
    )
    return np.log((1 - smoothing_weights) * ratios + smoothing_weights)


def evaluate_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and the following ``text`` metrics for every input row, including duplicates.

    - ``n_words``, ``word_chars``: the number of words (split on ASCII whitespace) and of code points in them.
    - ``n_symbols``: the number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a 5-gram that occurs more than once in the text.
    - ``base_failed``: whether the text has fewer than 10 words, or over 20% of its words are in repeated 5-grams.
    - ``kept``: whether ``base_failed`` is false and the score, ``log_ratio``, is at least the model's threshold.

    A null text is treated as empty: it has no words, scores 0 and fails. Null ids are passed through. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        document_id(), _quality_result_column(model).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows kept by ``evaluate_quality``, with all input columns and without a shuffle."""
    return docs.where(_quality_result_column(model)["kept"])


def _quality_result_column(model: QualityModel) -> Column:
    return apply_chunk_udf(partial(_evaluate_texts, model), _QUALITY_RESULT_TYPE)


def _extract_ngrams(texts: list[bytes]) -> tuple[Words, Words]:
    tokens = split_words(texts, WORD_PUNCTUATION_CLASSES)
    return tokens, tokens.windows(2)


def _compute_weighted_counts(docs: DataFrame) -> np.ndarray:
    clusters = find_large_clusters(docs, _WORDS_PER_COPY)
    counts = aggregate_count_vector(
        docs, partial(_accumulate_bucket_counts, clusters), 2 << BUCKET_BITS
    )
    return counts.astype(np.float32).reshape(2, -1) / FULL_WEIGHT


def _accumulate_bucket_counts(
    families: LargeClusters, counts: np.ndarray, texts: list[bytes]
) -> None:
    ngrams = _extract_ngrams(texts)
    weights = families.weigh(ngrams[0])
    for bucket_counts, grams in zip(counts.reshape(2, -1), ngrams):
        np.add.at(
            bucket_counts,
            hash_to_buckets(grams.hashes, BUCKET_BITS),
            np.repeat(weights, grams.counts),
        )


def _compute_scores(log_ratios: np.ndarray, ngrams: tuple[Words, Words]) -> np.ndarray:
    total = num_ngrams = 0
    for bucket_log_ratios, grams in zip(log_ratios, ngrams):
        total = total + np.bincount(
            grams.owners,
            bucket_log_ratios[hash_to_buckets(grams.hashes, BUCKET_BITS)],
            len(grams.counts),
        )
        num_ngrams = num_ngrams + grams.counts
    return total / np.maximum(num_ngrams, 1)


def _score_typical_texts(
    log_ratios: np.ndarray, families: LargeClusters, texts: list[bytes]
) -> dict[str, object]:
    ngrams = _extract_ngrams(texts)
    is_excluded = (ngrams[0].counts < MIN_WORDS) | (
        families.weigh(ngrams[0]) < FULL_WEIGHT
    )
    return {
        "score": np.ma.masked_array(_compute_scores(log_ratios, ngrams), is_excluded)
    }


def _evaluate_texts(model: QualityModel, texts: list[bytes]) -> dict[str, object]:
    words = split_words(texts)
    repeat_counts = _count_repeated_words(words)
    failed = (words.counts < MIN_WORDS) | (
        100 * repeat_counts > MAX_REPEATED_PERCENT * words.counts
    )
    scores = _compute_scores(model.log_ratios, _extract_ngrams(texts))
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, WHITE_SPACE + _CONTINUATION_BYTES))
            for text in texts
        ],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": repeat_counts,
        "base_failed": failed,
        "kept": ~failed & (scores >= model.threshold),
        "log_ratio": scores,
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    windows = words.windows(REPEAT_WINDOW)
    per_doc_hashes = windows.hashes + windows.owners.astype(np.uint64) * HASH_MULTIPLIER
    starts = words.window_starts(REPEAT_WINDOW)[
        pd.Series(per_doc_hashes).duplicated(keep=False).to_numpy()
    ]
    covered = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return np.diff(np.searchsorted(np.flatnonzero(covered), words.bounds))
