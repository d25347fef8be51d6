"""Exact-match word n-gram index for finding quotations regardless of the surrounding text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from roadworthy.llm.latent_space import STRIDE, Passages
from roadworthy.llm.words import (
    Words,
    lengths_to_offsets,
    hash_to_buckets,
    concat_ranges,
)

_FILTER_HASH_BITS = 22
_PAIR_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Quotations:
    """Inverted index over sorted n-gram ``hashes``. N-gram ``i`` occurs in rows ``sources[bounds[i]:bounds[i + 1]]``.

    ``occupied`` is a bitmap of non-empty hash buckets, used to skip the binary search for nearly all non-matches.
    """

    widths: list[int]
    hashes: np.ndarray
    bounds: np.ndarray
    sources: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, ngram_size: int) -> "Quotations":
        """Index the n-grams in padded rows of word hashes. A row shorter than ``ngram_size`` is indexed whole."""
        lengths = np.count_nonzero(rows, axis=1)
        row_widths = np.minimum(lengths, ngram_size)
        widths, pairs = np.unique(row_widths).tolist(), []
        for width in widths:
            row_mask = row_widths == width
            ngrams = Words(
                rows[(rows != 0) & row_mask[:, None]],
                lengths_to_offsets(lengths * row_mask),
            ).windows(width)
            pairs.append(
                np.column_stack([ngrams.hashes, ngrams.owners.astype(np.uint64)])
            )
        all_hashes, sources = np.unique(np.concatenate(pairs), axis=0).T
        hashes, counts = np.unique(all_hashes, return_counts=True)
        occupied = np.zeros(1 << _FILTER_HASH_BITS, bool)
        occupied[hash_to_buckets(hashes, _FILTER_HASH_BITS)] = True
        return cls(
            widths,
            hashes,
            lengths_to_offsets(counts),
            sources.astype(np.int32),
            occupied,
        )

    def find(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (passage, n-gram) index pairs, assigning each match to a passage it starts in."""
        # Padding between texts prevents an n-gram from matching across text boundaries.
        words = Words(passages.blocks.ravel(), np.array([0, passages.blocks.size]))
        pairs = []
        for width in self.widths:
            hashes = words.windows(width).hashes
            starts = np.flatnonzero(
                self.occupied[hash_to_buckets(hashes, _FILTER_HASH_BITS)]
            )
            ngram_ids = np.minimum(
                np.searchsorted(self.hashes, hashes[starts]), len(self.hashes) - 1
            )
            is_match = (self.hashes[ngram_ids] == hashes[starts]) & (
                words.hashes[starts] != 0
            )
            passage_ids = (
                np.searchsorted(
                    passages.first_blocks, starts[is_match] // STRIDE, "right"
                )
                - 1
            )
            pairs.append(passage_ids * len(self.hashes) + ngram_ids[is_match])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.hashes))

    def with_sources(
        self, passage_ids: np.ndarray, ngram_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each passage with every indexed row that contains its n-gram, yielding batches of bounded size."""
        counts = self.bounds[ngram_ids + 1] - self.bounds[ngram_ids]
        for batch in np.split(
            np.arange(len(ngram_ids)),
            np.flatnonzero(np.diff(np.cumsum(counts) // _PAIR_BATCH_SIZE)) + 1,
        ):
            yield np.repeat(passage_ids[batch], counts[batch]), self.sources[
                concat_ranges(self.bounds[ngram_ids[batch]], counts[batch])
            ]
