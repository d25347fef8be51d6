"""Latent semantic analysis of passages: hashed TF-IDF vectors, reduced by a distributed randomised SVD on Spark.

Each text is split into blocks of ``STRIDE`` words. A passage is two consecutive blocks, so passages overlap by half.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from roadworthy.llm.tasks import aggregate_count_vector
from roadworthy.llm.words import (
    ALPHANUMERIC_CLASSES,
    HASH_MULTIPLIER,
    Words,
    hash_to_buckets,
    concat_ranges,
    split_words,
)

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

# Term ID 0 is reserved for padding.
_TERM_BITS = 15
VOCAB_SIZE = (1 << _TERM_BITS) + 1

_OVERSAMPLING = 16
_TERMS_PER_BLOCK = 1024
_PASSAGE_BATCH_SIZE = 64

# Unicode ranges for spaces, punctuation and symbols, and for kana and ideographs, which are not space-delimited.
_SYMBOL_CHARS = "\x80-\xbf\xd7\xf7 -⯿⸀-⹿　-〿﻿�"
_CJK_CHARS = "぀-ヿ㐀-鿿"
_SYMBOL_OR_CJK = re.compile(f"[{_SYMBOL_CHARS}{_CJK_CHARS}]")


@dataclass(frozen=True)
class Passages:
    """The passages of a batch of texts. ``blocks`` holds the word hashes, with padding blocks between texts."""

    blocks: np.ndarray
    first_blocks: np.ndarray
    owners: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Passages":
        """Split tokenized texts into passages that cover every word. A text with no words has no passages."""
        block_counts = -(-words.counts // STRIDE)
        padded = words.padded((block_counts + 2) * STRIDE)
        passage_counts = np.maximum(block_counts - 1, block_counts > 0)
        first_blocks = concat_ranges(padded.bounds[:-1] // STRIDE, passage_counts)
        text_indices = np.repeat(np.arange(len(passage_counts)), passage_counts)
        first_words = first_blocks * STRIDE - padded.bounds[text_indices]
        return cls(
            padded.hashes.reshape(-1, STRIDE), first_blocks, text_indices, first_words
        )

    def words(
        self, indices: np.ndarray | slice = slice(None), margin: int = 0
    ) -> np.ndarray:
        """Return a row of word hashes per selected passage, with ``margin`` (0 or 1) context blocks on each side."""
        block_indices = self.first_blocks[indices, None] + np.arange(
            -margin, 2 + margin
        )
        return self.blocks[block_indices].reshape(
            len(block_indices), (2 + 2 * margin) * STRIDE
        )

    def hold_phrases(
        self, indices: np.ndarray, lengths: np.ndarray, phrase_hashes: np.ndarray
    ) -> np.ndarray:
        """Check whether a phrase with the given word count and ``hash_phrase`` value starts in, or within one block
        of, each selected passage. The phrase may extend to the end of the text at no extra cost.
        """
        prefix_sums, powers = self._running_digests
        positions = self.first_blocks[indices, None] * STRIDE + np.arange(
            -STRIDE, PASSAGE_WORDS + STRIDE
        )
        starts = np.clip(positions, 0, self.blocks.size - 1)
        stops = np.minimum(starts + lengths[:, None], self.blocks.size)
        return (
            prefix_sums[stops] - prefix_sums[starts]
            == phrase_hashes[:, None] * powers[starts]
        ).any(axis=1)

    @cached_property
    def _running_digests(self) -> tuple[np.ndarray, np.ndarray]:
        powers = _compute_hash_powers(self.blocks.size)
        return np.insert(np.cumsum(self.blocks.ravel() * powers), 0, 0), powers


def hash_phrase(hashes: np.ndarray) -> np.uint64:
    """Return the polynomial hash of a sequence of word hashes."""
    return (hashes * _compute_hash_powers(len(hashes))).sum()


def tokenize_normalized(texts: list[bytes]) -> Words:
    """Split texts into alphanumeric tokens, ignoring case, whitespace, punctuation and typographic variants.

    Ligatures and full-width or decomposed letters are NFKC-normalized, and each kana or ideograph is its own token.
    """
    normalized = [
        text if text.isascii() else _normalize_unicode(text) for text in texts
    ]
    return split_words(normalized, ALPHANUMERIC_CLASSES, fold_case=True)


def to_term_ids(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term IDs, with 0 for padding."""
    return (hash_to_buckets(hashes, _TERM_BITS) + (hashes != 0)).astype(np.int32)


@dataclass(frozen=True)
class Rarity:
    """Smoothed inverse document frequency (``idf``) per term, computed over a corpus of ``passages`` passages."""

    idf: np.ndarray
    passages: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Rarity":
        """Compute IDF weights over all passages of all documents."""
        doc_freqs = aggregate_count_vector(
            docs, _accumulate_document_frequencies, VOCAB_SIZE
        )
        idf = np.log((doc_freqs[0] + 1) / (doc_freqs + 1)) + 1
        idf[0] = 0
        return cls(idf.astype(np.float32), int(doc_freqs[0]))

    def surprise(self, hashes: np.ndarray) -> np.ndarray:
        """Return the surprisal, in nats, of each row of words occurring at a given position by chance."""
        return (
            self.idf[to_term_ids(hashes)] + (hashes != 0) * (np.log(PASSAGE_WORDS) - 1)
        ).sum(axis=-1)

    @property
    def telling_surprise(self) -> float:
        """Significance threshold: the surprisal of a phrase with a 1% chance of occurring in a corpus of this size."""
        return float(np.log(100 * STRIDE * (self.passages + 1)))


def tf_idf(hashes: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert rows of word hashes to L2-normalized sparse vectors, as term IDs and an additive weight per occurrence.

    Only a term's first occurrence is weighted (binary TF), so that a repeated word cannot dominate the vector.
    """
    terms = np.sort(to_term_ids(hashes), axis=1)
    weights = idf[terms] * _is_first_occurrence(terms)
    norms = np.sqrt(np.einsum("ij,ij->i", weights, weights))
    return terms, weights / np.maximum(norms, np.float32(1e-9))[:, None]


def project(terms: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Multiply sparse vectors by a basis matrix that has one row per term."""
    projected = np.empty((len(terms), 1, basis.shape[1]), np.float32)
    for start in range(0, len(terms), _PASSAGE_BATCH_SIZE):
        batch = slice(start, start + _PASSAGE_BATCH_SIZE)
        np.matmul(
            weights[batch, None], basis.take(terms[batch], axis=0), out=projected[batch]
        )
    return projected[:, 0]


def randomised_svd(
    vectors: DataFrame, rank: int, *, power_steps: int = 1, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``rank`` of a matrix's largest singular values and their right singular vectors, as columns.

    ``vectors`` has one row of ``terms`` and ``weights`` per row of the matrix A. Multiplication by A'A runs on the
    executors, and the driver only collects matrices with ``VOCAB_SIZE`` rows, regardless of how many rows A has
    (Halko, Martinsson and Tropp, "Finding structure with randomness").
    """
    basis = np.random.default_rng(seed).standard_normal(
        (VOCAB_SIZE, rank + _OVERSAMPLING), np.float32
    )
    for _ in range(power_steps):
        sketch = _multiply_by_gram(vectors, basis).astype(np.float64)
        eigvals, eigvecs = _leading_eigenpairs(sketch.T @ sketch)
        basis = (sketch @ (eigvecs / np.sqrt(eigvals))).astype(np.float32)
        if not len(eigvals):
            return eigvals, basis
    eigvals, eigvecs = _leading_eigenpairs(
        (basis.T @ _multiply_by_gram(vectors, basis)).astype(np.float64)
    )
    return np.sqrt(eigvals[:rank]), basis @ eigvecs[:, :rank].astype(np.float32)


def _compute_hash_powers(count: int) -> np.ndarray:
    factors = np.full(count, HASH_MULTIPLIER)
    factors[:1] = 1
    return np.cumprod(factors)


def _normalize_unicode(text: bytes) -> bytes:
    def replace_char(match: re.Match) -> str:
        if match[0].isalnum():
            return f" {match[0]} "
        # Soft hyphens and other invisible format characters occur inside words, so they must not split tokens.
        return "" if unicodedata.category(match[0]) == "Cf" else " "

    normalized = unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    return _SYMBOL_OR_CJK.sub(replace_char, normalized).encode()


def _is_first_occurrence(terms: np.ndarray) -> np.ndarray:
    is_first = np.ones(terms.shape, bool)
    is_first[:, 1:] = terms[:, 1:] != terms[:, :-1]
    return is_first


def _accumulate_document_frequencies(totals: np.ndarray, texts: list[bytes]) -> None:
    """Add the number of passages containing each term to ``totals``. Index 0 accumulates the passage count."""
    terms = np.sort(
        to_term_ids(Passages.of(tokenize_normalized(texts)).words()), axis=1
    )
    totals[1:] += np.bincount(
        (terms * _is_first_occurrence(terms)).ravel(), minlength=VOCAB_SIZE
    )[1:]
    totals[0] += len(terms)


def _leading_eigenpairs(symmetric_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues that exceed rounding error, in descending order, with their eigenvectors."""
    eigvals, eigvecs = np.linalg.eigh(symmetric_matrix)
    significant_indices = np.flatnonzero(eigvals > 1e-10 * eigvals.max(initial=0))[::-1]
    return eigvals[significant_indices], eigvecs[:, significant_indices]


def _multiply_by_gram(vectors: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute A'A times the basis. Each partition emits partial sums, which are aggregated per block of terms."""
    basis_bc = vectors.sparkSession.sparkContext.broadcast(basis)
    partials = vectors.mapInArrow(
        partial(_compute_partial_product, basis_bc), "band long, sums binary"
    )
    block_sums = (
        partials.groupBy("band")
        .applyInArrow(_sum_block_partials, "band long, sums binary")
        .toArrow()
    )
    basis_bc.destroy()
    product = np.zeros_like(basis)
    for start, sums in zip(block_sums["band"].to_pylist(), block_sums["sums"]):
        rows = np.frombuffer(sums.as_buffer(), np.float32).reshape(-1, basis.shape[1])
        product[start : start + len(rows)] = rows
    return product


def _compute_partial_product(
    basis: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    product = None
    for batch in batches:
        terms, weights = (
            batch[name].flatten().to_numpy().reshape(len(batch), -1)
            for name in ("terms", "weights")
        )
        product = (
            np.zeros(basis.value.shape[::-1], np.float32)
            if product is None
            else product
        )
        for column, values in enumerate(project(terms, weights, basis.value).T):
            product[column] += np.bincount(
                terms.ravel(), (weights * values[:, None]).ravel(), VOCAB_SIZE
            )
    if product is not None:
        for start in range(0, VOCAB_SIZE, _TERMS_PER_BLOCK):
            yield pa.record_batch(
                {
                    "band": [start],
                    "sums": [product[:, start : start + _TERMS_PER_BLOCK].T.tobytes()],
                }
            )


def _sum_block_partials(partials: pa.Table) -> pa.Table:
    total = sum(
        np.frombuffer(sums.as_buffer(), np.float32).astype(np.float64)
        for sums in partials["sums"]
    )
    return pa.table(
        {"band": partials["band"][:1], "sums": [total.astype(np.float32).tobytes()]}
    )
