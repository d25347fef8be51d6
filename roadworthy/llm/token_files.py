"""Writes and reads a corpus as a single ordered stream of Simple-8b encoded token ids.

A token store is a folder with two Parquet tables, so Spark can write and commit it on any file system:

- ``frames``: the ordered stream. Each row has the ``doc_ids`` and token ``lengths`` of consecutive documents, their
  token ids as one ``simple8b`` ``frame``, its ``shard``, and its token ``offset`` within that shard.
- ``shards``: each shard's ``start`` offset in the stream and its ``n_tokens``. This table is written last.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.llm import simple8b
from roadworthy.llm.tasks import (
    to_python_list,
    iter_chunk_slices,
    document_id,
    text_bytes,
)
from roadworthy.llm.tokenizing import Encoder, load_tokenizer_definition
from roadworthy.llm.words import lengths_to_offsets
from roadworthy.operators.frames import aggregate, collect_bounded
from roadworthy.sources.workspace import glob_escaped

# Each task writes one shard, so the shard count never exceeds the number of shuffle partitions.
MAX_SHARDS = 2_000_000

_FRAME_SCHEMA = "shard int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, frame binary"
_SHARD_SCHEMA = "shard int, start long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"

# Frames are large and already compressed, so use small row groups and disable Parquet compression.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 1 << 24,
    "parquet.page.size.row.check.min": 1,
}


def write_tokens(
    docs: DataFrame,
    folder: str,
    *,
    order: Sequence[str | Column] = ("doc_id",),
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids to a new folder in ascending ``order``.

    Rows are not deduplicated. Null text is treated as empty and produces only the end id. Nulls sort first, and ties
    are broken by a hash of the id and text. Other columns are ignored, regardless of their names. Empty input creates
    an empty store, and writing to an existing store raises an error.
    """
    spark = docs.sparkSession
    sort_keys = [F.col(key) if isinstance(key, str) else key for key in order] + [
        F.xxhash64(document_id(), text_bytes())
    ]
    keyed_docs = docs.select(
        document_id(),
        text_bytes().alias("text"),
        *(k.alias(f"key_{i}") for i, k in enumerate(sort_keys)),
    )
    key_names = keyed_docs.columns[2:]
    sorted_docs = (
        keyed_docs.repartitionByRange(*key_names)
        .sortWithinPartitions(*key_names)
        .select("doc_id", "text")
    )
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": load_tokenizer_definition(tokenizer_file)}
    )
    frames = sorted_docs.mapInArrow(
        partial(_encode_shard, tokenizer_broadcast, end_id), _FRAME_SCHEMA
    )
    frames.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/frames")

    shard_totals = aggregate(
        _read(spark, folder, "frames", _FRAME_SCHEMA),
        ["shard"],
        n_tokens="sum(n_tokens)",
    )
    sizes = np.array(
        sorted(collect_bounded(shard_totals, MAX_SHARDS, "shards")), np.int64
    ).reshape(-1, 2)
    shards = {
        "shard": sizes[:, 0].astype(np.int32),
        "start": lengths_to_offsets(sizes[:, 1])[:-1],
        "n_tokens": sizes[:, 1],
    }
    spark.createDataFrame(pa.table(shards), _SHARD_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/shards"
    )


def read_tokens(
    spark: SparkSession, folder: str, *, with_ids: bool = True
) -> DataFrame:
    """Decode a token store into one row per document.

    The columns are ``doc_id``, ``start`` (token offset in the stream), ``n_tokens`` (including the end id),
    ``ids_crc32`` (checksum of the ids as little-endian 32-bit integers) and, if ``with_ids`` is true, ``ids``.
    """
    shards = collect_bounded(
        _read(spark, folder, "shards", _SHARD_SCHEMA), MAX_SHARDS, "shards"
    )
    starts = spark.sparkContext.broadcast({row.shard: row.start for row in shards})
    schema = f"{_DOCUMENT_SCHEMA}, ids array<int>" if with_ids else _DOCUMENT_SCHEMA
    return _read(spark, folder, "frames", _FRAME_SCHEMA).mapInArrow(
        partial(_decode_frames, starts, with_ids), schema
    )


def _read(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{glob_escaped(folder)}/{table}")


def _encode_shard(
    shared: Broadcast, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["definition"])
    encoder, offset = shared.value["encoder"], 0
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            ids, bounds = encoder.encode(to_python_list(batch["text"][chunk_slice]))
            terminated_ids = np.insert(ids, bounds[1:], end_id)
            yield pa.record_batch(
                {
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "offset": [offset],
                    "n_tokens": [len(terminated_ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(bounds) - 1], batch["doc_id"][chunk_slice]
                    ),
                    "lengths": [np.diff(bounds) + 1],
                    "frame": [simple8b.encode(terminated_ids)],
                }
            )
            offset += len(terminated_ids)


def _decode_frames(
    starts: Broadcast, with_ids: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            ids = simple8b.decode(row["frame"].as_py()).astype("<u4")
            bounds = lengths_to_offsets(row["lengths"].values.to_numpy())
            if bounds[-1] != len(ids):
                raise ValueError("A frame does not hold the ids of its documents")
            columns = {
                "doc_id": row["doc_ids"].values,
                "start": starts.value[row["shard"].as_py()]
                + row["offset"].as_py()
                + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids_crc32": [
                    zlib.crc32(ids[start:stop]) for start, stop in pairwise(bounds)
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    bounds.astype(np.int32), ids.astype(np.int32)
                )
            yield pa.record_batch(columns)
