"""Simple-8b encoding of unsigned integers (Anh and Moffat, "Index compression using 64-bit words").

The top four bits of a word are a selector giving the count and bit width of the values in the other sixty. A value of
``ESCAPE`` or more is written as ``ESCAPE``, with the excess stored after the block, so a rare large id does not
increase the bit width of adjacent values. A frame is a sequence of little-endian 64-bit words:

    MAGIC, the number of values,
    two offsets per block of ``BLOCK_SIZE`` values (the start of its values and of its excesses), the end offset,
    the packed words, which the offsets index into.

No word spans two blocks, so blocks can be decoded independently. Words with the same selector are decoded together.
"""

import numpy as np

from roadworthy.llm.words import lengths_to_offsets, concat_ranges

MAGIC = int.from_bytes(b"Simple8b", "little")
BLOCK_SIZE = 1024
ESCAPE = 2**15 - 1

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_WORD_DTYPE = np.dtype("<u8")
_DENSEST_SELECTOR_BY_COUNT = np.searchsorted(
    -SELECTOR_COUNTS, -np.arange(SELECTOR_COUNTS[0] + 1)
)
_NO_SELECTOR = 255


def encode(values: np.ndarray) -> bytes:
    """Encode values in the range [0, 2^60) as a frame."""
    if len(values) and not 0 <= int(values.min()) <= int(values.max()) < 2**60:
        raise ValueError("Simple-8b holds values from 0 up to 2^60")
    values = values.astype(np.uint64)
    block_bounds = np.append(np.arange(0, len(values), BLOCK_SIZE), len(values))
    escaped = np.flatnonzero(values >= ESCAPE)
    base_words, base_sizes = _pack(
        np.minimum(values, ESCAPE).astype(np.uint16), block_bounds
    )
    excess_words, excess_sizes = _pack(
        values[escaped] - np.uint64(ESCAPE), np.searchsorted(escaped, block_bounds)
    )

    offsets = lengths_to_offsets(np.column_stack([base_sizes, excess_sizes]).ravel())
    words = np.empty(offsets[-1], _WORD_DTYPE)
    words[concat_ranges(offsets[:-1:2], base_sizes)] = base_words
    words[concat_ranges(offsets[1::2], excess_sizes)] = excess_words
    return (
        np.array([MAGIC, len(values)], _WORD_DTYPE).tobytes()
        + offsets.astype(_WORD_DTYPE).tobytes()
        + words.tobytes()
    )


def decode(frame: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the slice ``[start:stop]`` of a frame's values, unpacking only the blocks it overlaps."""
    content = np.frombuffer(frame, _WORD_DTYPE)
    if len(content) < 3 or content[0] != MAGIC:
        raise ValueError("Not a Simple-8b frame")
    n_values = int(content[1])
    header_size = 3 + 2 * -(-n_values // BLOCK_SIZE)
    offsets = content[2:header_size].astype(np.int64)
    words = content[header_size:]
    if len(content) < header_size or offsets[-1] != len(words):
        raise ValueError("The Simple-8b frame is cut off or damaged")
    start, stop, _ = slice(start, stop).indices(n_values)
    start_block = start // BLOCK_SIZE
    stop_block = -(-max(start, stop) // BLOCK_SIZE)
    block_offsets = offsets[2 * start_block : 2 * stop_block + 1]
    starts = block_offsets[:-1]
    sizes = np.diff(block_offsets)
    values, excess = (
        _unpack(words[concat_ranges(starts[section::2], sizes[section::2])])
        for section in (0, 1)
    )
    escaped = np.flatnonzero(values == ESCAPE)
    if len(values) != min(
        stop_block * BLOCK_SIZE, n_values
    ) - start_block * BLOCK_SIZE or len(escaped) != len(excess):
        raise ValueError("The Simple-8b frame is cut off or damaged")
    values[escaped] += excess
    return values[
        start - start_block * BLOCK_SIZE : max(start, stop) - start_block * BLOCK_SIZE
    ]


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the densest selector whose bit width fits every value it would pack from there."""
    densest = np.full(len(values), len(SELECTOR_COUNTS) - 1, np.uint8)
    window_or = values.copy()
    for selector in range(len(SELECTOR_COUNTS) - 2, -1, -1):
        step = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        window_or[:-step] = window_or[:-step] | window_or[step:]
        fits = window_or <= min(
            2 ** int(SELECTOR_BIT_WIDTHS[selector]) - 1, np.iinfo(values.dtype).max
        )
        if not fits.any():
            break
        densest -= fits
    return densest


def _pack(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack all blocks delimited by ``bounds`` in lockstep. Return the words and the word count per block."""
    densest = _find_densest_selectors(values)
    selector_by_position = np.full(len(values), _NO_SELECTOR, np.uint8)
    positions, ends = bounds[:-1], bounds[1:]
    while (is_active := positions < ends).any():
        positions = positions[is_active]
        ends = ends[is_active]
        selector_by_position[positions] = selectors = np.maximum(
            densest[positions],
            _DENSEST_SELECTOR_BY_COUNT.take(ends - positions, mode="clip"),
        )
        positions = positions + SELECTOR_COUNTS[selectors]

    starts = np.flatnonzero(selector_by_position != _NO_SELECTOR)
    selectors = selector_by_position[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_starts = starts[word_indices]
        packed = words[word_indices]
        for slot in range(SELECTOR_COUNTS[selector]):
            packed |= values[value_starts + slot].astype(np.uint64) << np.uint64(
                slot * SELECTOR_BIT_WIDTHS[selector]
            )
        words[word_indices] = packed
    return words, np.diff(np.searchsorted(starts, bounds))


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> np.uint64(60)).astype(np.intp)
    starts = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.empty(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_starts = starts[word_indices]
        packed = words[word_indices]
        mask = np.uint64(2 ** int(SELECTOR_BIT_WIDTHS[selector]) - 1)
        for slot in range(SELECTOR_COUNTS[selector]):
            values[value_starts + slot] = (
                packed >> np.uint64(slot * SELECTOR_BIT_WIDTHS[selector])
            ) & mask
    return values
