"""A minimal perfect hash function that maps n distinct 64-bit keys to 0..n - 1 using about five bits per key.

Keys are hashed into a bit array. Keys with no collision set their bit, and colliding keys are rehashed into the
next, smaller level. A key's slot is the rank of its bit, i.e. the number of set bits before it (Limasset et al.,
"Fast and scalable minimal perfect hashing for massive key sets").
"""

from dataclasses import dataclass

import numpy as np

from roadworthy.llm.words import lengths_to_offsets

_BITS_PER_KEY = 2

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class PerfectHash:
    """A multi-level bit array packed into 64-bit ``words``, with each level's size in words and each word's rank."""

    words: np.ndarray
    levels: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for ``keys``. Key order and duplicates do not affect the result."""
        levels, keys = [], np.unique(keys)
        while len(keys):
            num_bits = 64 * -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _hash_to_slots(keys, len(levels), num_bits)
            is_singleton = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").tobytes())
            keys = keys[~is_singleton[positions]]
        header = np.array([len(levels), *(len(level) // 8 for level in levels)], "<u8")
        return cls.from_bytes(header.tobytes() + b"".join(levels))

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        """Deserialize a hash function written by ``to_bytes``."""
        content = np.frombuffer(data, "<u8")
        levels, words = np.split(content[1:], [int(content[0])])
        return cls(
            words,
            levels.astype(np.int64),
            lengths_to_offsets(np.bitwise_count(words)).astype(np.uint32),
        )

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes and bit arrays as little-endian 64-bit words."""
        return (
            np.array([len(self.levels), *self.levels], "<u8").tobytes()
            + self.words.tobytes()
        )

    def __len__(self) -> int:
        return int(self.ranks[-1])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to either -1 or another key's slot."""
        slots = np.full(len(keys), -1, np.int64)
        pending = np.arange(len(keys))
        for level, (word_offset, num_words) in enumerate(
            zip(lengths_to_offsets(self.levels), self.levels)
        ):
            positions = _hash_to_slots(keys[pending], level, 64 * num_words)
            word_indices = word_offset + (positions >> 6)
            bit_masks = np.uint64(1) << (positions & 63).astype(np.uint64)
            words = self.words[word_indices]
            found = (words & bit_masks) != 0
            slots[pending[found]] = (
                self.ranks[word_indices]
                + np.bitwise_count(words & (bit_masks - np.uint64(1)))
            )[found]
            pending = pending[~found]
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    mixed = keys + np.uint64((level + 1) * _INCREMENT % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * _FIRST
    mixed = (mixed ^ (mixed >> np.uint64(27))) * _SECOND
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(num_bits)).astype(np.int64)
