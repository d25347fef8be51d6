"""Distributed listing and reading of a directory tree.

Spark's file sources hold the whole listing on the driver, skip names that start with a dot or an underscore, and
return no row for an empty file. This module builds the listing as a DataFrame and includes every entry.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from roadworthy.operators.frames import (
    with_exprs,
    get_shuffle_partitions,
    union_by_name,
)
from roadworthy.sources.storage import list_folder, open_file
from roadworthy.sources.workspace import checkpoint_to_workspace, qualify_path

# After listing this many entries under a directory, a task defers its unvisited subdirectories to the next round.
ENTRIES_PER_ROUND = 2_000

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.binary(),
        "kind": pa.string(),
        "file_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_BATCH_BYTES = 8 << 20


def list_tree(
    spark: SparkSession, root: str, *, entries_per_turn: int = ENTRIES_PER_ROUND
) -> DataFrame:
    """List a directory recursively as ``file_path``, ``is_folder``, ``file_bytes`` and ``modified_at``.

    The traversal is breadth-first. Each round distributes the unvisited directories across tasks and checkpoints the
    output, so later changes to the tree do not affect the result. Paths are relative to the root.
    """
    walk = partial(_walk, qualify_path(spark, root), entries_per_turn)
    pending_df = spark.sql("SELECT X'' AS path")
    round_dfs = []
    while not round_dfs or not round_dfs[-1].where("kind = 'unopened'").isEmpty():
        round_dfs.append(
            checkpoint_to_workspace(
                pending_df.mapInArrow(walk, from_arrow_schema(_ENTRY_SCHEMA))
            )
        )
        pending_df = (
            round_dfs[-1]
            .where("kind = 'unopened'")
            .select("path")
            .repartition(get_shuffle_partitions(pending_df), "path")
        )
    return (
        union_by_name(round_dfs)
        .where("kind <> 'unopened'")
        .selectExpr(
            "CAST(path AS string) AS file_path",
            "kind = 'folder' AS is_folder",
            "file_bytes",
            "modified_at",
        )
    )


def with_contents(
    files_df: DataFrame, root: str, path_column: str = "file_path"
) -> DataFrame:
    """Add each file's bytes as ``content``, after repartitioning by relative path to spread reads across tasks."""
    repartitioned_df = with_exprs(
        files_df.repartition(get_shuffle_partitions(files_df), path_column),
        _path=f"CAST({path_column} AS binary)",
    )
    schema = StructType([*files_df.schema, StructField("content", BinaryType())])
    return repartitioned_df.mapInArrow(
        partial(_read, qualify_path(files_df.sparkSession, root)), schema
    )


def _walk(
    root: str, entries_per_turn: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_entries(start_dir: str) -> Iterator[tuple]:
        queue, entry_count = deque([start_dir]), 0
        while queue and entry_count < entries_per_turn:
            folder = queue.popleft()
            for entry in list_folder(f"{root}/{folder}"):
                path = folder + entry.name
                entry_count = entry_count + 1
                yield path, (
                    "folder" if entry.is_folder else "file"
                ), entry.size, entry.modified_micros
                if entry.is_folder and entry_count < entries_per_turn:
                    queue.append(f"{path}/")
                elif entry.is_folder:
                    yield f"{path}/", "unopened", None, None
        yield from ((folder, "unopened", None, None) for folder in queue)

    start_dirs = (
        _decode_path(path) for batch in batches for path in batch["path"].to_pylist()
    )
    for chunk in batched(
        (entry for start_dir in start_dirs for entry in iter_entries(start_dir)), 10_000
    ):
        paths, *metadata_columns = zip(*chunk)
        yield pa.record_batch(
            [
                [path.encode(errors="surrogateescape") for path in paths],
                *metadata_columns,
            ],
            schema=_ENTRY_SCHEMA,
        )


def _read(root: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, buffered_bytes = [], 0
        for files_read, path in enumerate(batch["_path"].to_pylist(), 1):
            with open_file(f"{root}/{_decode_path(path)}") as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or files_read == len(batch):
                metadata_batch = batch[
                    files_read - len(contents) : files_read
                ].drop_columns("_path")
                yield metadata_batch.append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def _decode_path(path: bytes) -> str:
    """Decode a path. Paths are passed as bytes because file names may not be valid UTF-8."""
    return path.decode(errors="surrogateescape")
