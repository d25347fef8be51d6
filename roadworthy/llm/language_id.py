"""Language identification with a byte-level recurrent network that labels every position in a text.

Each text is split into rows of ``ROW_BYTES`` bytes for batched inference, and all of its rows contribute to the
prediction. A prediction does not depend on other texts in the batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.llm import gru
from roadworthy.llm.tasks import document_id, apply_chunk_udf
from roadworthy.llm.words import lengths_to_offsets

UNDETERMINED = "und"
ROW_BYTES = 128

_MAX_BATCH_ROWS = 1024
_MAX_BATCH_PROBABILITIES = 1 << 21
_TRAINING_ROWS, _TRAINING_ROW_BYTES = 64, 64
_LEARNING_RATE = 0.03

_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
_SPANS_TYPE = pa.struct(
    {
        "spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
        )
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: the language labels in class order and the GRU weights."""

    languages: tuple[str, ...]
    weights: gru.Weights


def fit_language_model(
    labelled_df: DataFrame,
    *,
    examples: int = 4000,
    hidden: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on a bounded sample of ``text`` and ``lang``. The result is independent of row order.

    The sample has at most ``examples`` distinct texts, stratified equally by language, so ``examples`` also caps the
    number of languages. Training windows are sampled from throughout those texts. Increase ``steps`` and ``hidden``
    (the hidden size) when there are many languages. Rows with a null ``lang`` or no letters are ignored; if no rows
    remain, the model has no languages.
    """
    windows = _sample_training_windows(
        labelled_df, examples, steps * _TRAINING_ROWS, seed
    )
    languages, labels = np.unique(
        np.array([lang for lang, _ in windows], object), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    weights = gru.init_weights(len(languages), hidden, rng)
    if len(languages) > 1:
        gru.train(
            weights,
            _iter_training_batches([text for _, text in windows], labels, rng),
            steps,
            _LEARNING_RATE,
        )
    return LanguageModel(tuple(languages), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, including duplicates, based only on ``text``.

    The score is the predicted language's probability, averaged over all bytes. Texts that are null or have no letters
    get ``und`` and a score of 0, as do all texts if the model has no languages. Ties are broken alphabetically.
    Texts are never truncated, other columns are ignored, and an empty input returns no rows.
    """
    prediction_col = apply_chunk_udf(partial(_predict, model), _PREDICTION_TYPE)
    return docs.select(document_id(), prediction_col.alias("predicted")).select(
        "doc_id", "predicted.*"
    )


def find_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row: single-language byte ranges as ``start``, ``end`` and ``lang``.

    Texts that ``identify_languages`` labels ``und`` have no spans.
    """
    spans_col = apply_chunk_udf(partial(_label_spans, model), _SPANS_TYPE)
    return docs.select(document_id(), spans_col.alias("labelled")).select(
        "doc_id", "labelled.*"
    )


def _sample_training_windows(
    labelled_df: DataFrame, max_examples: int, num_windows: int, seed: int
) -> list[tuple[str, bytes]]:
    """Sample about ``num_windows`` (language, window) pairs, with at least one from each sampled text."""
    valid_df = labelled_df.selectExpr(
        "CAST(lang AS string) AS lang", "CAST(text AS string) AS text"
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    hashed_df = valid_df.withColumn("draw", F.xxhash64(F.lit(seed), "text"))
    counts_df = hashed_df.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("size")
    )
    lang_sizes = counts_df.orderBy(F.desc("size"), "lang").limit(max_examples).toArrow()
    if not len(lang_sizes):
        return []
    texts_per_lang = max_examples // len(lang_sizes)
    windows_per_text = ceil(
        num_windows / np.clip(lang_sizes["size"].to_numpy(), 1, texts_per_lang).sum()
    )
    # Downsample to about twice the quota first, to avoid ranking all of a language's rows in one window partition.
    with_sizes_df = hashed_df.join(
        F.broadcast(labelled_df.sparkSession.createDataFrame(lang_sizes)), "lang"
    )
    downsampled_df = with_sizes_df.filter(
        f"pmod(draw, {1 << 32}) / {1 << 32} * size < {2 * texts_per_lang}"
    ).distinct()
    rank_expr = "row_number() OVER (PARTITION BY lang ORDER BY draw, text) AS rank"
    sample_df = downsampled_df.selectExpr(
        "lang", "draw", "CAST(text AS binary) AS bytes", rank_expr
    ).filter(f"rank <= {texts_per_lang}")
    start_expr = f"1 + pmod(xxhash64(draw, turn), greatest(length(bytes) - {_TRAINING_ROW_BYTES // 2}, 0) + 1)"
    windows_expr = f"transform(sequence(1, {windows_per_text}), turn -> substr(bytes, CAST({start_expr} AS int), {_TRAINING_ROW_BYTES}))"
    return sorted(
        (lang, bytes(window))
        for lang, windows in sample_df.selectExpr("lang", windows_expr).collect()
        for window in windows
    )


def _iter_training_batches(
    windows: list[bytes], labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple]:
    rows, _ = _to_padded_rows(windows, _TRAINING_ROW_BYTES)
    while True:
        batch_idx = rng.integers(len(rows), size=_TRAINING_ROWS)
        yield np.ascontiguousarray(rows[batch_idx].T), labels[batch_idx]


def _to_padded_rows(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded fixed-width rows. Return the rows and each text's row offsets."""
    row_counts = [-(-len(text) // width) for text in texts]
    padded = b"".join(
        text.ljust(count * width, bytes([gru.PADDING]))
        for text, count in zip(texts, row_counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, width), lengths_to_offsets(
        np.array(row_counts)
    )


def _iter_byte_probabilities(
    model: LanguageModel, rows: np.ndarray
) -> Iterator[np.ndarray]:
    batch_size = min(
        _MAX_BATCH_ROWS,
        ceil(_MAX_BATCH_PROBABILITIES / ROW_BYTES / max(len(model.languages), 1)),
    )
    for start in range(0, len(rows), batch_size):
        yield gru.predict_proba(
            model.weights, rows[start : start + batch_size].T.astype(np.intp, order="C")
        )


def _blank_undetermined_texts(model: LanguageModel, texts: list[bytes]) -> list[bytes]:
    """Replace texts that have no letters with empty bytes, or all texts if the model has no languages."""
    return [
        (
            text
            if model.languages and any(map(str.isalpha, text.decode(errors="ignore")))
            else b""
        )
        for text in texts
    ]


def _predict(model: LanguageModel, texts: list[bytes]) -> dict[str, list]:
    rows, offsets = _to_padded_rows(_blank_undetermined_texts(model, texts), ROW_BYTES)
    predictions = [UNDETERMINED] * len(texts)
    scores = [0.0] * len(texts)
    if len(rows):
        row_sums = np.concatenate(
            [probs.sum(axis=0).T for probs in _iter_byte_probabilities(model, rows)],
            dtype=np.float64,
        )
        non_empty_idx = np.flatnonzero(np.diff(offsets))
        for index, pooled in zip(
            non_empty_idx, np.add.reduceat(row_sums, offsets[non_empty_idx])
        ):
            predictions[index], scores[index] = model.languages[pooled.argmax()], round(
                pooled.max() / pooled.sum(), 4
            )
    return {"lang_pred": predictions, "score": scores}


def _label_spans(model: LanguageModel, texts: list[bytes]) -> dict[str, list]:
    texts = _blank_undetermined_texts(model, texts)
    rows, offsets = _to_padded_rows(texts, ROW_BYTES)
    labels = np.concatenate(
        [
            [],
            *(
                probs.argmax(axis=1).T.ravel()
                for probs in _iter_byte_probabilities(model, rows)
            ),
        ]
    ).astype(int)
    spans = []
    for text, byte_offset in zip(texts, offsets * ROW_BYTES):
        text_labels = labels[byte_offset : byte_offset + len(text)]
        boundaries = [
            *np.flatnonzero(np.diff(text_labels, prepend=-1)).tolist(),
            len(text),
        ]
        spans.append(
            [
                (start, end, model.languages[text_labels[start]])
                for start, end in pairwise(boundaries)
            ]
        )
    return {"spans": spans}
