"""Finds and counts frequent phrases using the SON partition algorithm (Savasere, Omiecinski and Navathe).

Texts are hash-partitioned into shards that each fit in one task. A phrase that meets the global support threshold
must meet the proportional local threshold in at least one shard. The first pass mines each shard exhaustively at that
local threshold, the results are merged into a candidate set, and a second pass counts every candidate in every shard.

When the shard count exceeds the support, the local threshold is 1 and each shard emits all of its phrases. Local
results are therefore shuffled as packed fingerprints of about five bytes, and the merge prunes those that could not
meet the support even if every non-reporting shard were just one below the local threshold. Fingerprint collisions
only add false-positive candidates, because the second pass counts the actual words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.llm.tasks import to_python_list, document_id, text_bytes
from roadworthy.llm.words import HASH_MULTIPLIER, lengths_to_offsets
from roadworthy.operators.frames import aggregate, with_exprs

# Bounds task memory: intermediate arrays are about 30 times the size of a shard's text.
SHARD_BYTES = 4 << 20

# A phrase never spans one of these characters.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"

_SPACE, _LETTER, _PIECE_END = range(3)
_BYTE_CLASSES = bytes(
    _PIECE_END if byte in SEGMENT_DELIMITERS else _SPACE if byte in b" \t" else _LETTER
    for byte in range(256)
)

# Per-row overhead added to the text size, so that shards of very short texts are also bounded.
_ROW_BYTES = 16


def find_frequent_phrases(
    docs: DataFrame, min_support: int, max_words: int, *, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``lang``, ``phrase`` and exact ``occurrences`` for all phrases of up to ``max_words`` words that occur
    at least ``min_support`` times in a language. The empty phrase holds the language's total word count.

    Texts are ASCII-lowercased, split into segments on ``SEGMENT_DELIMITERS``, and tokenized on spaces and tabs.
    Overlapping occurrences and duplicate rows are all counted. A null ``lang`` is treated as ``und`` and a null
    ``text`` as empty. ``doc_id`` is only used for partitioning and may be null. Texts are never truncated or split
    across shards. Other columns are ignored, and an empty input returns no rows.
    """
    if min_support < 1 or max_words < 1:
        raise ValueError("The support and the length of a phrase must be at least 1")
    lang_col = F.expr("coalesce(CAST(lang AS string), 'und') AS lang")
    texts = docs.select(document_id(), lang_col, text_bytes().alias("text")).where(
        "length(text) > 0"
    )
    total_bytes = texts.selectExpr(f"sum(length(text) + {_ROW_BYTES}L)").first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    miner = PhraseMiner(
        min_support, max_words, shards=max(ceil(total_bytes / shard_bytes), parallelism)
    )

    def mine_shard(shard: pa.Table) -> pa.Table:
        return miner.mine(shard)

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        return miner.unite(bucket)

    def count_candidates(shard: pa.Table, shard_candidates: pa.Table) -> pa.Table:
        return miner.count(shard, shard_candidates)

    shards = (
        with_exprs(texts, shard=f"pmod(xxhash64(doc_id, text), {miner.shards})")
        .drop("doc_id")
        .groupBy("shard")
    )
    local_results = shards.applyInArrow(
        mine_shard, "bucket long, finder long, fingerprints binary, surpluses binary"
    )
    candidates = (
        local_results.groupBy("bucket")
        .applyInArrow(merge_bucket, "counter long, fingerprints binary")
        .groupBy("counter")
    )
    counts = shards.cogroup(candidates).applyInArrow(
        count_candidates, "lang string, phrase binary, occurrences long"
    )
    totals = aggregate(counts, ["lang", "phrase"], occurrences="sum(occurrences)")
    return with_exprs(totals, phrase="CAST(phrase AS string)").where(
        f"occurrences >= {min_support} OR phrase = ''"
    )


@dataclass(frozen=True)
class PhraseMiner:
    """The mine, merge and count stages for a corpus in ``shards`` equal shards. The merge uses as many buckets."""

    support: int
    longest: int
    shards: int

    @property
    def local_support(self) -> int:
        return -(-self.support // self.shards)

    def mine(self, texts: pa.Table) -> pa.Table:
        """Return a shard's locally frequent fingerprints by bucket, with their counts above ``local_support - 1``."""
        all_fingerprints = np.concatenate(
            [fingerprints for _, fingerprints in self._fingerprints(_Shard(texts))]
        )
        fingerprints, counts = np.unique(all_fingerprints, return_counts=True)
        is_frequent = counts >= self.local_support
        fingerprints = fingerprints[is_frequent]
        excess_counts = np.minimum(
            counts[is_frequent] - (self.local_support - 1), self.support
        )
        buckets, offsets = _run_length_encode(fingerprints >> 32)
        return pa.table(
            {
                "bucket": buckets,
                "finder": np.full(len(buckets), texts["shard"][0].as_py()),
                "fingerprints": _pack_values(fingerprints.astype("<u4"), offsets),
                "surpluses": _pack_values(
                    excess_counts.astype(np.min_scalar_type(self.support)), offsets
                ),
            }
        )

    def unite(self, local_results: pa.Table) -> pa.Table:
        """Merge a bucket's local results into candidates and route each to every shard that may contain it."""
        fingerprints = (
            _unpack_values(local_results["fingerprints"], "<u4").astype(np.int64)
            | local_results["bucket"][0].as_py() << 32
        )
        codes, uniques = pd.factorize(fingerprints)
        excess_counts = np.bincount(
            codes,
            _unpack_values(
                local_results["surpluses"], np.min_scalar_type(self.support)
            ),
        )
        is_candidate = (
            excess_counts + self.shards * (self.local_support - 1) >= self.support
        )
        if self.local_support == 1:
            # Each shard reported all of its phrases, so only the reporting shards need to count a candidate.
            mask = is_candidate[codes]
            row_offsets = lengths_to_offsets(
                pc.binary_length(local_results["fingerprints"]).to_numpy() // 4
            )
            target_shards = local_results["finder"]
            candidates = _pack_values(
                fingerprints[mask], lengths_to_offsets(mask)[row_offsets]
            )
        else:
            target_shards = np.arange(self.shards)
            candidates = [uniques[is_candidate].tobytes()] * self.shards
        return pa.table({"counter": target_shards, "fingerprints": candidates}).filter(
            pc.field("fingerprints") != b""
        )

    def count(self, texts: pa.Table, candidates: pa.Table) -> pa.Table:
        """Count a shard's occurrences of each candidate and its total words per language."""
        shard = _Shard(texts)
        candidate_index = pd.Index(_unpack_values(candidates["fingerprints"], np.int64))
        tables = [shard.word_totals()]
        for length, (starts, fingerprints) in enumerate(self._fingerprints(shard), 1):
            tables.append(
                shard.tally(
                    starts[candidate_index.get_indexer(fingerprints) >= 0], length
                )
            )
        return pa.concat_tables(tables)

    def _fingerprints(self, shard: "_Shard") -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield start positions and fingerprints per phrase length. A fingerprint is a bucket ID plus 32 hash bits."""
        word_hashes = shard.word_hashes()
        starts = np.arange(len(word_hashes))
        hashes = word_hashes
        for length in range(1, self.longest + 1):
            if length > 1:
                can_extend = shard.joins_next[starts + length - 2]
                starts = starts[can_extend]
                hashes = (
                    hashes[can_extend] * HASH_MULTIPLIER
                    + word_hashes[starts + length - 1]
                )
            buckets = (hashes >> 32) * self.shards >> 32
            yield starts, (buckets << 32 | hashes & 0xFFFFFFFF).view(np.int64)


class _Shard:
    """A shard's word sequence, dictionary-encoded with a shard-local vocabulary, and a language ID for each word."""

    def __init__(self, texts: pa.Table) -> None:
        joined = b"\n".join(
            [b"", *to_python_list(texts["text"].combine_chunks()), b""]
        ).lower()
        byte_classes = np.frombuffer(joined.translate(_BYTE_CLASSES), np.uint8)
        run_classes, run_offsets = _run_length_encode(byte_classes)
        word_runs = np.flatnonzero(run_classes == _LETTER)
        encoded_words = (
            _pack_values(np.frombuffer(joined, np.uint8), run_offsets)
            .take(word_runs)
            .dictionary_encode()
        )
        self.vocabulary = encoded_words.dictionary
        self.words = encoded_words.indices.to_numpy()
        self.joins_next = (
            np.diff(np.cumsum(run_classes == _PIECE_END)[word_runs], append=-1) == 0
        )

        encoded_langs = texts["lang"].combine_chunks().dictionary_encode()
        text_starts = lengths_to_offsets(pc.binary_length(texts["text"]).to_numpy() + 1)
        word_counts = np.diff(np.searchsorted(run_offsets[word_runs], text_starts))
        self.language_names = encoded_langs.dictionary
        self.languages = np.repeat(encoded_langs.indices.to_numpy(), word_counts)

    def word_hashes(self) -> np.ndarray:
        """Hash each word together with its language. The hashes are consistent across shards."""
        return (
            _hash_texts(self.vocabulary)[self.words]
            ^ (_hash_texts(self.language_names) * HASH_MULTIPLIER)[self.languages]
        )

    def word_totals(self) -> pa.Table:
        language_ids, totals = np.unique(self.languages, return_counts=True)
        return self._counted(
            language_ids, pa.array([b""] * len(totals), pa.binary()), totals
        )

    def tally(self, starts: np.ndarray, length: int) -> pa.Table:
        """Count the phrases of ``length`` words at ``starts``, grouping by their actual words rather than by hash."""
        phrase_ids = self.languages[starts].astype(np.int64)
        for offset in range(length):
            phrase_ids, _ = pd.factorize(
                phrase_ids * len(self.vocabulary) + self.words[starts + offset]
            )
        occurrences = np.bincount(phrase_ids)
        example_starts = np.empty(len(occurrences), np.intp)
        example_starts[phrase_ids] = starts
        words = (
            self.vocabulary.take(self.words[example_starts + offset])
            for offset in range(length)
        )
        return self._counted(
            self.languages[example_starts],
            pc.binary_join_element_wise(*words, b" "),
            occurrences,
        )

    def _counted(
        self, language_ids: np.ndarray, phrases: pa.Array, occurrences: np.ndarray
    ) -> pa.Table:
        return pa.table(
            {
                "lang": self.language_names.take(language_ids),
                "phrase": phrases,
                "occurrences": occurrences,
            }
        )


def _hash_texts(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_list(texts.cast(pa.binary()))),
        np.uint64,
        len(texts),
    )


def _run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value of each run of equal elements, and the run offsets."""
    starts = np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )
    return values[starts], np.append(starts, len(values))


def _pack_values(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between each pair of consecutive offsets into one element of a binary array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _unpack_values(packed: pa.ChunkedArray, dtype: np.dtype | type | str) -> np.ndarray:
    return np.frombuffer(b"".join(to_python_list(packed.combine_chunks())), dtype)
