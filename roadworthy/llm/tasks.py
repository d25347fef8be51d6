"""Helpers for running NumPy code over a text column in chunks of a few megabytes.

Texts are passed to Python as UTF-8 bytes, with nulls replaced by empty strings.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from roadworthy.operators.frames import get_shuffle_partitions

# Bounds task memory, since intermediate arrays are about 30 times the size of the input text.
CHUNK_BYTES = 1 << 21

# Added to each row's text size so that chunks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 128

_SEGMENT_SLOTS = 1 << 16
_SEGMENT_SCHEMA = "start long, counts binary"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless the session already sets a batch size.

    With Spark's 64 MB default, every task holds several copies of a batch in off-heap memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(CHUNK_BYTES * 7 // 8))


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def document_id() -> Column:
    """Cast ``doc_id`` to long, regardless of its stored integer type."""
    return F.col("doc_id").cast("long").alias("doc_id")


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices covering about ``CHUNK_BYTES`` each. Individual texts are never split."""
    ends = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    split_points = (np.flatnonzero(np.diff(ends // CHUNK_BYTES)) + 1).tolist()
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points, len(texts)])
        if start < stop
    )


def to_python_list(values: pa.Array) -> list:
    """Convert an Arrow array with no nulls to a list. This is several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def iter_text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield the texts in order, in lists of about ``CHUNK_BYTES``."""
    return (
        to_python_list(texts[chunk_slice]) for chunk_slice in iter_chunk_slices(texts)
    )


def apply_chunk_udf(
    func: Callable[[list[bytes]], Mapping[str, Sequence]], fields: pa.StructType
) -> Column:
    """Compute a struct column from ``text``. ``func`` takes a chunk of texts and returns the values for each field."""

    def to_struct_array(texts: list[bytes]) -> pa.Array:
        values = func(texts)
        return pa.StructArray.from_arrays(
            [pa.array(values[f.name], f.type) for f in fields], fields=list(fields)
        )

    return _apply_arrow_udf(to_struct_array, fields, "text")


def apply_text_udf(
    func: Callable[[bytes], object], result_type: pa.DataType, column: str = "text"
) -> Column:
    """Compute a column by applying ``func`` to each text."""
    return _apply_arrow_udf(
        lambda texts: pa.array([func(text) for text in texts], result_type),
        result_type,
        column,
    )


def aggregate_count_vector(
    docs: DataFrame,
    update_counts: Callable[[np.ndarray, list[bytes]], None],
    n_slots: int,
) -> np.ndarray:
    """Aggregate ``n_slots`` counts over all texts. ``update_counts`` adds one chunk's counts to the vector in place.

    Tasks emit their vectors as compressed segments, which are summed as they stream in. A salted pre-aggregation first
    spreads the work over about as many groups as there are shuffle partitions. Only the totals are collected.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_slots, np.int64)
        for batch in batches:
            for texts in iter_text_chunks(batch.column(0)):
                update_counts(counts, texts)
        return _encode_segments(counts)

    def merge_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_segments(_sum_segments(batches, n_slots))

    segments = docs.select(text_bytes().alias("text")).mapInArrow(
        count_partition, _SEGMENT_SCHEMA
    )
    if (
        n_salts := get_shuffle_partitions(docs)
        * _SEGMENT_SLOTS
        // max(n_slots, _SEGMENT_SLOTS)
    ) > 1:
        segments = segments.repartition(
            "start", F.pmod(F.crc32("counts"), n_salts)
        ).mapInArrow(merge_segments, _SEGMENT_SCHEMA)
    return _sum_segments(
        segments.repartition("start")
        .mapInArrow(merge_segments, _SEGMENT_SCHEMA)
        .toArrow()
        .to_batches(),
        n_slots,
    )


def _encode_segments(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(counts), _SEGMENT_SLOTS):
        if (segment := counts[start : start + _SEGMENT_SLOTS]).any():
            yield pa.record_batch(
                {
                    "start": [start],
                    "counts": [pa.compress(segment, "zstd", asbytes=True)],
                }
            )


def _sum_segments(batches: Iterable[pa.RecordBatch], n_slots: int) -> np.ndarray:
    totals = np.zeros(n_slots, np.int64)
    for batch in batches:
        for start, compressed in zip(batch["start"].to_pylist(), batch["counts"]):
            segment = totals[start : start + _SEGMENT_SLOTS]
            segment += np.frombuffer(
                pa.decompress(compressed.as_buffer(), segment.nbytes, "zstd"), np.int64
            )
    return totals


def _apply_arrow_udf(
    func: Callable[[list[bytes]], pa.Array], result_type: pa.DataType, column: str
) -> Column:
    @F.arrow_udf(from_arrow_type(result_type))
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array([], result_type), *map(func, iter_text_chunks(texts))]
        )

    # Marked non-deterministic only to stop Catalyst from duplicating the call in downstream filters and projections.
    return process_batch.asNondeterministic()(text_bytes(column))
