"""Stores web pages as WARC files and indexes them for random access.

An archive compressed as a single gzip stream is compact but can only be read sequentially. ``normalise_archives``
decompresses each archive once, rewrites every record as a separate gzip member, and stores the member offsets in a
sidecar index. Any task can then fetch any record.

Payloads are never shuffled. Tasks write whole files under content-derived names, so task retries are idempotent.
Each folder has an ``archives`` manifest table, committed by Spark, that lists the files belonging to it.
"""

import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby, repeat
from operator import attrgetter, itemgetter
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roadworthy.llm import warc_records
from roadworthy.llm.tasks import CHUNK_BYTES, to_python_list, text_bytes
from roadworthy.llm.warc_records import RESPONSE, REVISIT, WarcRecord
from roadworthy.operators.frames import (
    aggregate,
    skew_join,
    with_exprs,
    create_empty_df,
    get_shuffle_partitions,
)
from roadworthy.sources.storage import creating, open_file
from roadworthy.sources.workspace import glob_escaped, qualify_path

# Target archive size. A task buffers a whole archive while writing it, and each archive is normalised by one task.
ARCHIVE_BYTES = 32 << 20
INDEX_SUFFIX = ".index.jsonl"

# Estimated size of a fetched row excluding its payload, so that batches of revisit records are bounded too.
_ROW_OVERHEAD_BYTES = 512

_DEFAULT_CAPTURE_TIME = datetime.fromtimestamp(0, UTC)
_TEXT, _NUMBER = pa.string(), pa.int64()
_MANIFEST_SCHEMA = pa.schema(
    {
        "archive": _TEXT,
        "record_id": _TEXT,
        "page_id": _NUMBER,
        "size": _NUMBER,
        "sha256": pa.binary(),
    }
)
_REVISIT_SCHEMA = (
    "archive string, record_id string, original_id string, original_page_id long"
)
_NORMALISE_RESULT_SCHEMA = pa.schema(
    {"source": _TEXT, "archive": _TEXT, "records": _NUMBER, "problem": _TEXT}
)
_INDEX_ENTRY_SCHEMA = """file string, offset long, length long, record_id string, record_type string, url string, digest string,
    page_id long, refers_to_record string"""
_PAGE_SCHEMA = pa.schema({"page_id": _NUMBER, "url": _TEXT, "payload": pa.binary()})
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": _NUMBER,
        "url": _TEXT,
        "record_id": _TEXT,
        "record_type": _TEXT,
        "payload": pa.binary(),
    }
    | {
        "payload_bytes": _NUMBER,
        "payload_digest": _TEXT,
        "refers_to_record": _TEXT,
        "refers_to": _NUMBER,
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime = _DEFAULT_CAPTURE_TIME,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 1,
) -> DataFrame:
    """Write one response record per row to a new folder, compressing each archive as a single gzip stream.

    Returns the folder's ``archives`` manifest: each record's ``archive``, ``record_id`` and ``page_id``, and its
    payload's ``size`` and ``sha256``. The payload is the full ``html`` in UTF-8 (empty if null) and may exceed
    ``archive_bytes``. Duplicate rows each get a record, a null ``page_id`` is omitted from its record, and invalid
    ``url`` characters are percent-encoded. Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    input_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_bytes("html").alias("html"),
    )
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_partition, qualify_path(spark, folder), date, archive_bytes, level
    )
    return _commit_manifest(
        input_df.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA)),
        folder,
    )


def find_revisits(manifest: DataFrame, *, fewest_bytes: int = 0) -> DataFrame:
    """Find records with a duplicate payload of at least ``fewest_bytes`` bytes, and pair each with its original.

    The original is the record with the smallest ``page_id``, nulls last; ties are broken by ``record_id``.
    Payloads are compared by SHA-256 because SHA-1 collisions can be crafted.
    """
    candidates = manifest.where(f"size >= {fewest_bytes}")
    original_expr = "min(struct(page_id IS NULL, page_id, record_id))"
    duplicate_groups = aggregate(
        candidates, ["sha256"], original=original_expr, copies="count(*)"
    ).where("copies > 1")
    duplicates = skew_join(candidates, duplicate_groups, ["sha256"]).where(
        "record_id <> original.record_id"
    )
    return duplicates.selectExpr(
        "archive",
        "record_id",
        "original.record_id AS original_id",
        "original.page_id AS original_page_id",
    )


def normalise_archives(
    archives: DataFrame,
    folder: str,
    *,
    revisits: DataFrame | None = None,
    level: int = 6,
) -> DataFrame:
    """Rewrite each gzipped ``archive``, from any producer, to a new folder with one member per record and an index.

    Record order and bytes are preserved, except that records in ``revisits`` have their payload removed. Only one
    record is in memory at a time. Returns the folder's ``archives`` manifest: each ``source``, the new ``archive``,
    its number of ``records``, and a ``problem`` if the source is corrupt. Records before the corruption are kept.
    """
    spark = archives.sparkSession
    sources = (
        archives.selectExpr("archive AS source").where("source IS NOT NULL").distinct()
    )
    revisits_df = (
        create_empty_df(spark, _REVISIT_SCHEMA) if revisits is None else revisits
    )
    work_items = sources.unionByName(
        revisits_df.withColumnRenamed("archive", "source"), allowMissingColumns=True
    )
    # A few small rows represent a whole file's work, so Spark must not coalesce these partitions based on size.
    num_partitions = get_shuffle_partitions(work_items)
    partitioned = with_exprs(
        work_items, task=f"pmod(hash(source), {num_partitions})"
    ).repartitionById(num_partitions, "task")
    output_folder = qualify_path(spark, folder)

    def normalise(group: pa.Table) -> pa.Table:
        return _normalise_archive(output_folder, level, group)

    return _commit_manifest(
        partitioned.groupBy("task", "source").applyInArrow(
            normalise, from_arrow_schema(_NORMALISE_RESULT_SCHEMA)
        ),
        folder,
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's sidecar indexes: each record's ``archive``, ``offset`` and ``length``, plus its
    ``record_id``, ``record_type``, ``url``, payload ``digest``, ``page_id`` and ``refers_to_record`` for filtering.
    """
    entries = spark.read.schema(_INDEX_ENTRY_SCHEMA).json(
        glob_escaped(folder), pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return entries.withColumn(
        "archive", F.concat(F.lit(f"{qualify_path(spark, folder)}/"), "file")
    ).drop("file")


def read_records(entries: DataFrame, *, with_payloads: bool = True) -> DataFrame:
    """Fetch the records for the given index entries, decompressing only those records.

    The columns are ``page_id``, ``url``, ``record_id``, ``record_type``, ``payload_bytes``, ``payload_digest`` and,
    if ``with_payloads`` is set, ``payload``. A revisit has no payload but reports the original's length and digest,
    with the original's record ID in ``refers_to_record`` and its page ID in ``refers_to``. A corrupt gzip member or
    a SHA-1 digest mismatch fails the job.
    """
    schema = pa.schema(
        [field for field in _RECORD_SCHEMA if with_payloads or field.name != "payload"]
    )
    return entries.select("archive", "offset", "length").mapInArrow(
        partial(_fetch_records, schema), from_arrow_schema(schema)
    )


def read_pages(entries: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the full ``payload`` for the response and revisit records in ``entries``.

    A revisit resolves to the payload of the response it references, in any archive in ``index``, or to null if that
    response is not found. Only index entries are joined. A page's duplicates can be spread across tasks, each of
    which decompresses the original once. Corrupt data fails the job, as in ``read_records``.
    """
    location_expr = "struct(archive, offset, length)"
    is_response = f"record_type = '{RESPONSE}'"
    originals = aggregate(
        index.where(is_response), ["record_id"], place=f"min({location_expr})"
    )
    revisits = entries.where(f"record_type = '{REVISIT}'").selectExpr(
        "page_id", "url", "refers_to_record AS record_id"
    )
    resolved = (
        skew_join(revisits, originals, ["record_id"], "left")
        .drop("record_id")
        .sortWithinPartitions("place")
    )
    pages = (
        entries.where(is_response)
        .selectExpr("page_id", "url", f"{location_expr} AS place")
        .unionByName(resolved)
    )
    return pages.select("page_id", "url", "place.*").mapInArrow(
        _fetch_pages, from_arrow_schema(_PAGE_SCHEMA)
    )


def _commit_manifest(manifest: DataFrame, folder: str) -> DataFrame:
    manifest.write.parquet(f"{folder}/archives")
    return manifest.sparkSession.read.schema(manifest.schema).parquet(
        f"{glob_escaped(folder)}/archives"
    )


def _write_partition(
    folder: str,
    date: str,
    archive_bytes: int,
    level: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for records in _batch_by_size(
        _build_response_records(date, batches), attrgetter("size"), archive_bytes
    ):
        archive_path = f"{folder}/pages-{_short_hash(b''.join(record.head for record in records))}.warc.gz"
        with (
            creating(archive_path) as file,
            gzip.GzipFile("", "wb", level, file, mtime=0) as stream,
        ):
            stream.writelines(map(bytes, records))
        manifest_rows = [
            {"archive": archive_path, "record_id": record.field("WARC-Record-ID")}
            | {
                "page_id": record.number(warc_records.PAGE_ID),
                "size": len(record.payload),
            }
            | {"sha256": hashlib.sha256(record.payload).digest()}
            for record in records
        ]
        yield pa.RecordBatch.from_pylist(manifest_rows, _MANIFEST_SCHEMA)


def _build_response_records(
    date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[WarcRecord]:
    partition_id = TaskContext.get().partitionId()
    page_batches = (
        zip(
            batch["page_id"].to_pylist(),
            batch["url"].to_pylist(),
            to_python_list(batch["html"]),
        )
        for batch in batches
    )
    for row_index, (page_id, url, payload) in enumerate(
        page for pages in page_batches for page in pages
    ):
        uuid_name = (
            f"{date} {partition_id} {row_index} {page_id} {url} {zlib.crc32(payload)}"
        )
        yield warc_records.response(
            f"<{uuid5(NAMESPACE_URL, uuid_name).urn}>", date, page_id, url, payload
        )


def _normalise_archive(folder: str, level: int, work_items: pa.Table) -> pa.Table:
    source = work_items["source"][0].as_py()
    revisits_by_id = {
        row["record_id"]: row
        for row in work_items.drop_columns("source").to_pylist()
        if row["record_id"]
    }
    # Sources in different folders may share a file name, so append a hash of the full path.
    stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    file_name = f"{stem}-{_short_hash(source.encode())}.warc.gz"
    result = {"source": source, "archive": f"{folder}/{file_name}", "records": 0}
    with (
        open_file(source) as source_file,
        creating(f"{folder}/{file_name}{INDEX_SUFFIX}") as index_file,
        creating(f"{folder}/{file_name}") as archive_file,
    ):
        try:
            for record in warc_records.parse_records(
                gzip.GzipFile(mode="rb", fileobj=source_file)
            ):
                if revisit := revisits_by_id.get(record.field("WARC-Record-ID")):
                    record = warc_records.build_revisit_record(
                        record, revisit["original_id"], revisit["original_page_id"]
                    )
                member = gzip.compress(bytes(record), level, mtime=0)
                entry = {
                    "file": file_name,
                    "offset": archive_file.tell(),
                    "length": len(member),
                    **_extract_record_identifiers(record),
                }
                index_file.write(
                    json.dumps(
                        entry | {"digest": record.field("WARC-Payload-Digest")}
                    ).encode()
                    + b"\n"
                )
                archive_file.write(member)
                result["records"] += 1
        except (gzip.BadGzipFile, zlib.error, EOFError, ValueError) as error:
            result["problem"] = str(error)
    return pa.Table.from_pylist([result], _NORMALISE_RESULT_SCHEMA)


def _fetch_records(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (record for _, record in _iter_entry_records(batches)), schema
    )


def _fetch_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (
            entry | {"payload": record["payload"]}
            for entry, record in _iter_entry_records(batches)
        ),
        _PAGE_SCHEMA,
    )


def _iter_entry_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, dict]]:
    """Yield each index entry with its record.

    Consecutive entries with the same location share one read. Entries without a location get a null payload.
    """
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for archive_path, archive_entries in groupby(entries, itemgetter("archive")):
        if archive_path is None:
            yield from zip(archive_entries, repeat({"payload": None}))
            continue
        with open_file(archive_path) as archive_file:
            for (length, offset), member_entries in groupby(
                archive_entries, itemgetter("length", "offset")
            ):
                member = io.BytesIO(
                    gzip.decompress(archive_file.read_at(length, offset))
                )
                [record] = map(_record_to_row, warc_records.parse_records(member))
                yield from zip(member_entries, repeat(record))


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in _batch_by_size(
        rows, lambda row: len(row["payload"] or b"") + _ROW_OVERHEAD_BYTES, CHUNK_BYTES
    ):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _record_to_row(record: WarcRecord) -> dict[str, object]:
    algorithm, _, declared_digest = (
        record.field("WARC-Payload-Digest") or ""
    ).partition(":")
    payload = record.payload
    digest = (
        declared_digest or None
        if payload is None
        else warc_records.payload_digest(payload)
    )
    if algorithm == "sha1" and len(declared_digest) == 32 and digest != declared_digest:
        raise ValueError(
            f"The payload of {record.field('WARC-Record-ID')} does not have its digest"
        )
    return _extract_record_identifiers(record) | {
        "payload": payload,
        "payload_bytes": record.announced_length if payload is None else len(payload),
        "payload_digest": digest,
        "refers_to": record.number(warc_records.REFERRED_PAGE_ID),
    }


def _extract_record_identifiers(record: WarcRecord) -> dict[str, object]:
    return {
        "record_id": record.field("WARC-Record-ID"),
        "record_type": record.field("WARC-Type"),
        "url": record.field("WARC-Target-URI"),
        "page_id": record.number(warc_records.PAGE_ID),
        "refers_to_record": record.field("WARC-Refers-To"),
    }


def _batch_by_size[T](
    items: Iterable[T], size_of: Callable[[T], int], target_bytes: int
) -> Iterator[list[T]]:
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_of(item)
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _short_hash(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()[:24]
