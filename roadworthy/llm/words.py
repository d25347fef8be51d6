"""Vectorised tokenisation of batches of texts into arrays of word hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"

# Tokenisation tables mapping each byte to a class. A word is a run of bytes of one class; class 0 is the delimiter.
# Non-ASCII bytes count as letters.
NON_WHITESPACE_CLASSES = bytes(byte not in WHITE_SPACE for byte in range(256))
ALPHANUMERIC_CLASSES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
WORD_PUNCTUATION_CLASSES = bytes(
    is_non_space + is_alnum
    for is_non_space, is_alnum in zip(NON_WHITESPACE_CLASSES, ALPHANUMERIC_CLASSES)
)

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Flattened 64-bit word hashes for a batch of texts. Text ``i`` spans ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def windows(self, width: int) -> "Words":
        """Hash every n-gram of ``width`` consecutive words within each text."""
        num_windows = max(len(self.hashes) - width + 1, 0)
        ngram_hashes = self.hashes[:num_windows].copy()
        for offset in range(1, width):
            ngram_hashes *= HASH_MULTIPLIER
            ngram_hashes += self.hashes[offset : offset + num_windows]
        return Words(
            ngram_hashes[self.window_starts(width)],
            lengths_to_offsets(np.maximum(self.counts - width + 1, 0)),
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the index of the first word of each n-gram in ``windows(width)``."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def padded(self, counts: np.ndarray) -> "Words":
        """Right-pad each text's hashes with zeros to the length given in ``counts``."""
        bounds = lengths_to_offsets(counts)
        hashes = np.zeros(bounds[-1], np.uint64)
        hashes[concat_ranges(bounds[:-1], self.counts)] = self.hashes
        return Words(hashes, bounds)


def split_words(
    texts: list[bytes],
    byte_classes: bytes = NON_WHITESPACE_CLASSES,
    *,
    fold_case: bool = False
) -> Words:
    """Tokenise texts by byte class and hash each word. With ``fold_case``, ASCII letters are lowercased first."""
    joined = b"\n".join([b"", *texts, b""])
    class_ids = np.frombuffer(joined.translate(byte_classes), np.uint8)
    boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
    if not len(boundaries):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    buffers = [
        None,
        pa.py_buffer(boundaries),
        pa.py_buffer(joined.lower() if fold_case else joined),
    ]
    is_word = class_ids[boundaries[:-1]] != 0
    encoded = (
        pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        .filter(is_word)
        .dictionary_encode()
    )
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    text_starts = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    return Words(
        hashes[encoded.indices.to_numpy()],
        np.searchsorted(boundaries[:-1][is_word], text_starts),
    )


def hash_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** bits`` buckets using its most significant bits."""
    return (hashes >> np.uint64(64 - bits)).astype(np.intp)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with these lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
