"""Removes boilerplate lines shared by many documents, such as menus, signatures and notices.

Lines are normalized by stripping ASCII whitespace and lowercasing A to Z, then hashed to 128 bits and counted once
per document. The distinct hashes are partitioned into shards. Within a shard, a minimal perfect hash maps each one
to a slot in a fingerprint array and a count array, using under 13 bytes per line. Each shard is a file in the
shared folder. Lookups happen map-side, so no text is ever shuffled or joined, and no part of the index passes
through the driver.
"""

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import compress, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.llm.perfect_hash import PerfectHash
from roadworthy.llm.tasks import (
    to_python_list,
    iter_chunk_slices,
    iter_text_chunks,
    document_id,
    text_bytes,
)
from roadworthy.llm.words import WHITE_SPACE, lengths_to_offsets
from roadworthy.operators.frames import with_exprs
from roadworthy.sources.storage import creating, memory_map_file
from roadworthy.sources.workspace import (
    checkpoint_to_workspace,
    resolve_job_folder,
    qualify_path,
)

LINES_PER_SHARD = 1_000_000

# Per-task limit on copied shards cached between chunks. Shards on a mounted file system are memory-mapped and exempt.
_MAX_COPY_BYTES = 256 << 20

_CLEANED_SCHEMA = "doc_id long, text binary, n_lines long, n_dropped long"


@dataclass(frozen=True)
class LineIndex:
    """An index of the lines found in at least ``fewest_documents`` documents, stored as one Arrow file per shard."""

    folder: str
    shard_count: int
    fewest_documents: int

    def location(self, shard_id: int) -> str:
        return f"{self.folder}/shard-{shard_id}.arrow"


def build_line_index(
    docs: DataFrame,
    *,
    fewest_documents: int = 2,
    lines_per_shard: int = LINES_PER_SHARD,
) -> LineIndex:
    """Index the lines of ``text`` found in at least ``fewest_documents`` documents. Every row counts as a document.

    Most lines occur only once. They need no entry, because a lookup for them fails the fingerprint check.
    """
    spark = docs.sparkSession
    line_counts = _get_distinct_line_hashes(docs).groupBy("high", "low").count()
    frequent_lines = checkpoint_to_workspace(
        line_counts.filter(F.col("count") >= fewest_documents)
    )
    shard_count = max(ceil(frequent_lines.count() / lines_per_shard), 1)
    index = LineIndex(
        qualify_path(spark, resolve_job_folder(spark, None, "line_index")),
        shard_count,
        fewest_documents,
    )

    def write_group(lines: pa.Table, shard: pa.Table) -> pa.Table:
        _write_shard(lines, index.location(shard["id"][0].as_py()))
        return shard

    lines_by_shard = with_exprs(
        frequent_lines, shard=f"pmod(low, {shard_count})"
    ).groupBy("shard")
    lines_by_shard.cogroup(spark.range(shard_count).groupBy("id")).applyInArrow(
        write_group, "id long"
    ).count()
    return index


def drop_common_lines(
    docs: DataFrame, index: LineIndex, *, documents: int = 10
) -> DataFrame:
    """Remove the lines found in at least ``documents`` documents, returning ``doc_id``, the cleaned ``text``,
    ``n_lines`` and ``n_dropped`` for every row.

    Lines are split on line feeds, and blank lines are always kept. Null text is treated as empty, which counts as one
    blank line. Rows with a null or duplicate id are cleaned like any others. Texts are never truncated, other columns
    are ignored, and empty input returns no rows.
    """
    if documents < index.fewest_documents:
        raise ValueError(
            f"The index knows only lines found in {index.fewest_documents} documents or more"
        )
    texts = docs.select(document_id(), text_bytes().alias("text"))
    return with_exprs(
        texts.mapInArrow(partial(_clean_batches, index, documents), _CLEANED_SCHEMA),
        text="CAST(text AS string)",
    )


class _IndexReader:
    """Per-task index reader that loads shards lazily and caches them."""

    def __init__(self, index: LineIndex) -> None:
        self._index = index
        self._kept = {}
        self._room = _MAX_COPY_BYTES

    def counts(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the document frequency of each line, or 0 for a line that is not indexed."""
        doc_counts = np.zeros(len(low), np.int64)
        shard_ids = low % self._index.shard_count
        order = np.argsort(shard_ids)
        for indices in np.split(order, np.flatnonzero(np.diff(shard_ids[order])) + 1):
            *hash_arrays, fingerprints, counts = self._arrays(
                int(shard_ids[indices[0]])
            )
            slots = PerfectHash(*hash_arrays).slots(high[indices].view(np.uint64))
            indices = indices[slots >= 0]
            slots = slots[slots >= 0]
            doc_counts[indices] = counts[slots] * (fingerprints[slots] == low[indices])
        return doc_counts

    def _arrays(self, shard_id: int) -> list[np.ndarray]:
        if shard_id in self._kept:
            return self._kept[shard_id]
        with memory_map_file(self._index.location(shard_id)) as file:
            arrays = [
                column.values.to_numpy()
                for column in pa.ipc.open_file(file).get_batch(0).columns
            ]
            self._room -= 0 if isinstance(file, pa.MemoryMappedFile) else file.size()
        if self._room >= 0:
            self._kept[shard_id] = arrays
        return arrays


def _compute_line_digests(text: bytes) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(line.strip(WHITE_SPACE))
        for line in text.lower().split(b"\n")
    ]


def _split_digests(digests: Iterable[Iterable[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Split several texts' digests into two arrays: ``high``, the perfect hash key, and ``low``, the fingerprint."""
    halves = np.frombuffer(b"".join(map(b"".join, digests)), "<i8")
    return halves[0::2].copy(), halves[1::2].copy()


def _get_distinct_line_hashes(docs: DataFrame) -> DataFrame:
    """Return the ``high`` and ``low`` hash halves of each non-blank normalized line, deduplicated per document."""

    def hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blank_digests = set(_compute_line_digests(b""))
        for batch in batches:
            for texts in iter_text_chunks(batch["text"]):
                yield pa.record_batch(
                    list(
                        _split_digests(
                            set(_compute_line_digests(text)) - blank_digests
                            for text in texts
                        )
                    ),
                    ["high", "low"],
                )

    return docs.select(text_bytes().alias("text")).mapInArrow(
        hash_lines, "high long, low long"
    )


def _write_shard(lines: pa.Table, path: str) -> None:
    # Sort so the result is deterministic even if two lines in a shard collide on the 64-bit key.
    high, low, count = (
        column.to_numpy()
        for column in lines.sort_by("low").select(["high", "low", "count"])
    )
    perfect_hash = PerfectHash.build(high.view(np.uint64))
    slots = perfect_hash.slots(high.view(np.uint64))
    fingerprints = np.zeros(len(perfect_hash), "<i8")
    counts = np.zeros(len(perfect_hash), "<u4")
    fingerprints[slots], counts[slots] = low, np.minimum(count, 2**32 - 1)
    arrays = asdict(perfect_hash) | {"fingerprints": fingerprints, "counts": counts}
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    with creating(path) as file, pa.ipc.new_file(file, batch.schema) as writer:
        writer.write(batch)


def _clean_batches(
    index: LineIndex, documents: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    reader = _IndexReader(index)
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    ):
        texts = to_python_list(chunk["text"])
        digests = [_compute_line_digests(text) for text in texts]
        offsets = lengths_to_offsets(
            np.array([len(line_digests) for line_digests in digests])
        )
        drop_mask = reader.counts(*_split_digests(digests)) >= documents
        keep_mask = (~drop_mask).tolist()
        cleaned_texts = [
            b"\n".join(compress(text.split(b"\n"), keep_mask[start:end]))
            for text, (start, end) in zip(texts, pairwise(offsets))
        ]
        counts = {
            "n_lines": np.diff(offsets),
            "n_dropped": np.diff(lengths_to_offsets(drop_mask)[offsets]),
        }
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "text": cleaned_texts, **counts}
        )
