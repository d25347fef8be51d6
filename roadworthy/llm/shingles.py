"""Word shingle sets and exact Jaccard comparison within a bounded group of sets."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from roadworthy.llm.words import concat_ranges, split_words


def compute_shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, lowercasing ASCII letters first.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    words = split_words(texts, fold_case=True)
    windows = words.padded(
        np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    ).windows(width)
    hashes = windows.hashes
    for start, stop in pairwise(windows.bounds.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[windows.bounds] = True
    return [
        hashes[start:stop][is_first[start:stop]]
        for start, stop in pairwise(windows.bounds.tolist())
    ]


def find_merge_edges(
    sets: Sequence[np.ndarray],
    labels: np.ndarray,
    probes: Sequence[int],
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Compare each probe with all sets, and yield (label, probe label) for each edge that merges two components.

    Two sets are linked if their Jaccard similarity is at least ``threshold``. Each set is stored as its symmetric
    difference from the shingles found in a majority of the sets. This keeps near-duplicates compact, and an inverted
    index over the differences gives a probe's exact distance to every set in one pass.
    """
    shingles, doc_freqs = np.unique(np.concatenate(sets), return_counts=True)
    majority_shingles = shingles[2 * doc_freqs > len(sets)]
    differences = [
        np.setxor1d(shingle_set, majority_shingles, assume_unique=True)
        for shingle_set in sets
    ]
    set_sizes, diff_sizes = (
        np.array([len(item) for item in items]) for items in (sets, differences)
    )
    index_keys = np.concatenate(differences)
    order = np.argsort(index_keys)
    index_keys, set_ids = (
        index_keys[order],
        np.repeat(np.arange(len(sets)), diff_sizes)[order],
    )

    labels = labels.copy()
    for probe in probes:
        starts, stops = (
            np.searchsorted(index_keys, differences[probe], side)
            for side in ("left", "right")
        )
        overlaps = np.bincount(
            set_ids[concat_ranges(starts, stops - starts)], minlength=len(sets)
        )
        distances = diff_sizes + diff_sizes[probe] - 2 * overlaps
        size_sums = set_sizes + set_sizes[probe]
        is_similar = threshold.denominator * (
            size_sums - distances
        ) >= threshold.numerator * (size_sums + distances)
        probe_label = int(labels[probe])
        if len(
            merged_labels := np.unique(labels[is_similar & (labels != probe_label)])
        ):
            yield from ((label, probe_label) for label in merged_labels.tolist())
            labels[np.isin(labels, merged_labels)] = probe_label
