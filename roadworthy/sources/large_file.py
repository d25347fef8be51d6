"""Parallel reads and writes of a single file of any size, with one split per task."""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from roadworthy.sources.storage import creating, open_file
from roadworthy.sources.workspace import (
    resolve_current_path,
    qualify_path,
    replacing,
    scratch_folder,
)

# Transforms a byte stream one chunk at a time.
ByteStreamTransform = Callable[[Iterable[bytes]], Iterable[bytes]]

_PART_SCHEMA = "task long, piece string, digest binary"


@dataclass(frozen=True)
class SplitConfig:
    """Read sizes: each read task covers about ``split_bytes``, and any task buffers ``range_bytes`` at a time."""

    split_bytes: int = 32 << 20
    range_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if self.range_bytes < 16 or self.range_bytes % 16 or self.split_bytes < 4:
            raise ValueError(
                "A range must be a multiple of 16 bytes, and a split at least 4 bytes"
            )

    def ranges_of(self, split: dict) -> range:
        """Return the indexes of the byte ranges that overlap a split."""
        return range(
            split["start"] // self.range_bytes, -(-split["stop"] // self.range_bytes)
        )


class FileCodec(NamedTuple):
    """Transforms that encode a temporary part file, decode it again, and encode the final output file."""

    to_piece: ByteStreamTransform = iter
    from_piece: ByteStreamTransform = iter
    to_file: ByteStreamTransform = iter


class LargeFile:
    """A file whose content is stored unencoded. An instance sees the file as of its first read."""

    def __init__(
        self, spark: SparkSession, location: str, cutting: SplitConfig = SplitConfig()
    ) -> None:
        self.spark = spark
        self.location = qualify_path(spark, location)
        self.cutting = cutting

    def write(self, df: DataFrame, sort_keys: Sequence[str]) -> None:
        """Overwrite the file with the ``content`` of every row, sorted by the unique ``sort_keys``.

        Each task sorts its own partition and writes it to a temporary part file. Only the final streaming
        concatenation runs in a single task.
        """
        sorted_df = (
            df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .selectExpr("CAST(content AS binary)")
        )
        codec = self._coding()
        with scratch_folder(self.spark) as scratch_dir, replacing(
            self.spark, self.location
        ) as staging_path:
            parts_df = sorted_df.mapInArrow(
                partial(_write_part, scratch_dir, codec), _PART_SCHEMA
            )
            part_digests = {
                part_path: bytes(digest)
                for _, part_path, digest in sorted(parts_df.collect())
            }
            run_in_single_task(
                self.spark,
                partial(
                    _concat_parts,
                    part_digests,
                    staging_path,
                    codec,
                    self.cutting.range_bytes,
                ),
            )

    @cached_property
    def content_bound(self) -> int:
        """An upper bound on the content size, in bytes."""
        with open_file(self._stored) as file:
            return file.size()

    def map_stretches(
        self,
        splits: pa.Table,
        func: Callable[[dict, Iterator[bytes]], Iterable[pa.RecordBatch]],
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply ``func`` to each split in a separate task and return the resulting rows.

        ``func`` receives the split's row and its content from ``start`` to ``stop``, one byte range at a time.
        """
        location = self._stored
        split_config = self.cutting
        read_ranges = self._range_reader()

        def read_split(split: dict) -> Iterator[bytes]:
            offset = split_config.ranges_of(split).start * split_config.range_bytes
            with open_file(location) as file:
                for chunk in read_ranges(file, split_config.ranges_of(split), split):
                    yield chunk[
                        max(split["start"] - offset, 0) : max(split["stop"] - offset, 0)
                    ]
                    offset += len(chunk)

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for split in (split for batch in batches for split in batch.to_pylist()):
                yield from func(split, read_split(split))

        tasks = self._with_proofs(splits).append_column(
            "task", pa.array(range(len(splits)), pa.int32())
        )
        tasks_df = self.spark.createDataFrame(tasks).repartitionById(
            max(len(tasks), 1), "task"
        )
        return tasks_df.mapInArrow(process_partition, from_arrow_schema(schema))

    @cached_property
    def _stored(self) -> str:
        return resolve_current_path(self.spark, self.location)

    def _coding(self) -> FileCodec:
        return FileCodec()

    def _with_proofs(self, splits: pa.Table) -> pa.Table:
        """Hook for subclasses to attach the metadata that tasks need to verify the integrity of each split."""
        return splits

    def _range_reader(self) -> Callable[[pa.NativeFile, range, dict], Iterable[bytes]]:
        """Return a function that executors call to read the byte ranges overlapping a split."""
        range_bytes = self.cutting.range_bytes
        return lambda file, range_indexes, split: (
            file.read_at(range_bytes, index * range_bytes) for index in range_indexes
        )


def run_in_single_task(
    spark: SparkSession, func: Callable[[], list[bytes] | None]
) -> list[bytes]:
    """Run non-parallelizable work as a single task, so that Spark retries it if the executor is lost."""

    def run(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"result": pa.array(func() or [], pa.binary())})

    return [
        bytes(result)
        for [result] in spark.range(1, numPartitions=1)
        .mapInArrow(run, "result binary")
        .collect()
    ]


def _write_part(
    folder: str, coding: FileCodec, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a part file. Each task attempt uses a unique path; Spark reports only the successful one."""
    part_path = f"{folder}/{uuid4().hex}"
    digest = hashlib.sha256()
    with creating(part_path) as file:
        for chunk in coding.to_piece(
            b"".join(batch["content"].to_numpy(zero_copy_only=False))
            for batch in batches
        ):
            digest.update(chunk)
            file.write(chunk)
    yield pa.record_batch(
        {
            "task": [TaskContext.get().partitionId()],
            "piece": [part_path],
            "digest": [digest.digest()],
        }
    )


def _concat_parts(
    pieces: dict[str, bytes], destination: str, coding: FileCodec, range_bytes: int
) -> None:
    def read_and_verify(part_path: str) -> Iterator[bytes]:
        digest = hashlib.sha256()
        with open_file(part_path) as part_file:
            while chunk := part_file.read(range_bytes):
                digest.update(chunk)
                yield chunk
        if digest.digest() != pieces[part_path]:
            raise OSError(f"{part_path} has changed since it was written")

    with creating(destination) as file:
        file.writelines(
            coding.to_file(
                chunk
                for part_path in pieces
                for chunk in coding.from_piece(read_and_verify(part_path))
            )
        )
