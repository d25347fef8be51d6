"""Encodes texts as token ids with the ``tokenizers`` library, caching the result for each distinct word."""

import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from roadworthy.llm.tasks import to_python_list
from roadworthy.llm.words import WHITE_SPACE, lengths_to_offsets, concat_ranges

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Limit on the total length of cached pieces: about a million words, or 50 MB including their token ids.
_MAX_CACHE_BYTES = 12 << 20
_PIECE_BATCH_SIZE = 256

# Maps each byte to 1 for whitespace, 2 for a comma or full stop, and 0 otherwise.
_PIECE_START_TABLE = bytes(
    (byte in WHITE_SPACE) + 2 * (byte in b",.") for byte in range(256)
)


def load_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level tokenizer never merges across the start of whitespace, or between a letter and a following comma
    or full stop. Texts are split into pieces at those points, and most pieces are cache hits. Other tokenizer types
    bypass the cache and receive whole texts. Invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_sizes = _token_sizes(self._tokenizer)
        self._known = pa.array([], pa.large_binary())
        self._known_ids = np.zeros(0, np.uint32)
        self._known_bounds = np.zeros(1, np.int64)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        texts = [
            text if text.isascii() else text.decode(errors="replace").encode()
            for text in texts
        ]
        if self._token_sizes is None:
            ids_per_text = [self._ids(text) for text in texts]
            return np.fromiter(
                chain.from_iterable(ids_per_text), np.uint32
            ), lengths_to_offsets(_lengths(ids_per_text))

        joined = b"".join(texts)
        text_bounds = lengths_to_offsets(_lengths(texts))
        is_split_point = _find_safe_split_points(joined)
        is_split_point[text_bounds] = True
        split_points = np.flatnonzero(is_split_point)
        buffers = [None, pa.py_buffer(split_points), pa.py_buffer(joined)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(split_points) - 1, buffers
        ).dictionary_encode()

        cache_indices = self._look_up(pieces.dictionary)[pieces.indices.to_numpy()]
        starts = self._known_bounds[cache_indices]
        sizes = self._known_bounds[cache_indices + 1] - starts
        return (
            self._known_ids[concat_ranges(starts, sizes)],
            lengths_to_offsets(sizes)[np.searchsorted(split_points, text_bounds)],
        )

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, adding any misses to the cache."""
        while self._known.total_values_length > _MAX_CACHE_BYTES:
            # Evict the newest entries, since the earliest pieces seen tend to be the most frequent.
            n_retained = len(self._known) * 3 // 4
            self._known, self._known_bounds = (
                self._known[:n_retained],
                self._known_bounds[: n_retained + 1],
            )
            self._known_ids = self._known_ids[: self._known_bounds[-1]]
        matches = pc.index_in(self._known, value_set=pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._known) + np.arange(is_miss.sum())
        self._learn(pieces.filter(is_miss))
        return cache_indices

    def _learn(self, pieces: pa.Array) -> None:
        """Tokenize and cache pieces. To reduce call overhead, concatenate them wherever the tokenizer will re-split."""
        joined = b"".join(to_python_list(pieces))
        bounds = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        is_batch_boundary = ~_find_safe_split_points(joined)[bounds]
        is_batch_boundary[::_PIECE_BATCH_SIZE] = True
        ids_per_batch = (
            self._ids(joined[start:stop])
            for start, stop in pairwise(bounds[is_batch_boundary].tolist())
        )
        ids = np.fromiter(chain.from_iterable(ids_per_batch), np.uint32)
        ends = len(self._known_ids) + np.searchsorted(
            lengths_to_offsets(self._token_sizes[ids]), bounds[1:]
        )
        self._known = pa.concat_arrays([self._known, pieces])
        self._known_ids, self._known_bounds = np.append(
            self._known_ids, ids
        ), np.append(self._known_bounds, ends)


def _lengths(items: list) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's length in bytes, indexed by id, or None if this is not a plain byte-level BPE tokenizer."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    is_plain_byte_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and (pre_tokenizer.use_regex, pre_tokenizer.add_prefix_space) == (True, False)
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and all(
            map(_is_unsplittable_token, tokenizer.get_added_tokens_decoder().values())
        )
    )
    if not is_plain_byte_bpe:
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = _lengths(list(vocabulary))
    return sizes


def _is_unsplittable_token(token: AddedToken) -> bool:
    is_literal = token.content.isascii() and not (
        token.lstrip or token.rstrip or token.single_word
    )
    return is_literal and not any(token.content.encode().translate(_PIECE_START_TABLE))


def _find_safe_split_points(text: bytes) -> np.ndarray:
    """Return a mask of the offsets from 0 to ``len(text)`` that no token can span. Both ends are always False.

    Whitespace must follow a character that is guaranteed not to be whitespace: visible ASCII, or U+00C0 to U+07FF
    (lead byte 0xC3 to 0xDF). Punctuation must follow an ASCII letter.
    """
    byte_values = np.frombuffer(text, np.uint8)
    byte_classes = np.frombuffer(text.translate(_PIECE_START_TABLE), np.uint8)[2:]
    prev_byte = byte_values[1:-1]
    lead_byte = byte_values[:-2]
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    after_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    is_split_point = np.zeros(len(text) + 1, bool)
    is_split_point[2:-1] = (after_visible & (byte_classes == 1)) | (
        after_letter & (byte_classes == 2)
    )
    return is_split_point
