"""Ordered writes and parallel parsing of a single plaintext or encrypted CSV file of any size.

Spark's CSV reader parses a multiline file in a single task and does not number its records. This module reads the
file in two passes. The first scans each split independently (see ``csv_bytes``) and combines the results, three small
rows per split, in file order. That gives the offset and number of each split's first line, so the second pass can
parse all splits in parallel.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.functions import csv_text
from roadworthy.functions.csv_bytes import (
    FIELD_START,
    FILLED,
    NOTHING,
    QUOTED,
    STATES,
    ChunkScan,
    find_line_ends,
)
from roadworthy.functions.sql import literal, literal_list, string_array
from roadworthy.operators.csv_files import OTHER_COLUMNS
from roadworthy.operators.frames import (
    column_named,
    with_exprs,
    with_exprs_once,
    union_by_name,
)
from roadworthy.sources.large_file import LargeFile

_BYTE_ORDER_MARK = "﻿".encode()
_SPLIT_SCHEMA = pa.schema(dict.fromkeys(["start", "stop", "first_line_no"], pa.int64()))
_SCAN_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["start", "arrival", *asdict(ChunkScan(FIELD_START))], pa.int64())
)
_LINE_SCHEMA = pa.schema(
    {"line_no": pa.int64(), "byte_offset": pa.int64(), "line": pa.binary()}
)
_BLOCK_SCHEMA = pa.schema(
    {"records_before": pa.int64(), "lines": pa.list_(pa.binary())}
)


def write_csv(
    file: LargeFile, df: DataFrame, columns: Sequence[str], sort_key: str
) -> None:
    """Write a header and ``columns``, sorted by the unique ``sort_key``. Null and empty strings become empty fields."""
    string_columns = (
        column_named(name).cast("string").alias(f"c{index}")
        for index, name in enumerate(columns)
    )
    fields_sql = ", ".join(
        csv_text.format_bare_field(f"c{index}") for index in range(len(columns))
    )
    lines_df = with_exprs(
        df.select(F.col(sort_key).alias("place"), *string_columns),
        line=f"concat_ws(',', {fields_sql})",
    )
    write_lines(file, columns, lines_df, ["place"])


def write_lines(
    file: LargeFile,
    column_names: Sequence[str],
    lines_df: DataFrame,
    sort_keys: Sequence[str],
) -> None:
    """Write a header and each ``line``, sorted by the unique ``sort_keys``. With no columns or lines, the file is empty."""
    header_df = file.spark.range(min(len(column_names), 1)).select(
        F.lit(csv_text.format_header_line(column_names)).alias("line")
    )
    combined_df = union_by_name(
        [
            with_exprs(header_df, _is_record="false"),
            lines_df.selectExpr("line", "true AS _is_record", *sort_keys),
        ]
    )
    content_expr = rf"{csv_text.quote_empty_line('line')} || '\n' AS content"
    file.write(
        combined_df.selectExpr("_is_record", *sort_keys, content_expr),
        ["_is_record", *sort_keys],
    )


class LargeCsv:
    """A file that has been surveyed. Doing so fails for one that ends inside quotes, or whose token does not open.

    A leading byte-order mark is dropped, unless the file is known to have been written without and ``verbatim`` is
    set. ``line_count`` includes the header but no empty line.
    """

    def __init__(self, file: LargeFile, *, verbatim: bool = False) -> None:
        self._file = file
        self._mark = b"" if verbatim else _BYTE_ORDER_MARK
        size = file.content_bound
        split_bytes = file.cutting.split_bytes
        splits = [
            {"start": start, "stop": min(start + split_bytes, size)}
            for start in range(0, size, split_bytes)
        ]
        scans_df = file.map_stretches(
            pa.Table.from_pylist(splits, _SPLIT_SCHEMA),
            partial(_scan_split, self._mark),
            _SCAN_RESULT_SCHEMA,
        )
        self._splits, self.line_count = _align_splits_to_lines(scans_df.toArrow(), size)

    @cached_property
    def header(self) -> list[str]:
        """The column names. Raises ``ValueError`` if the file has no header."""
        if not self.line_count:
            raise ValueError(f"{self._file.location}: no header")
        [fields] = (
            self.lines(last=0).selectExpr(csv_text.parse_csv_fields("line")).first()
        )
        return [name or "" for name in fields]

    def lines(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Return each non-empty ``line``, without its terminator, with its ``byte_offset`` and 0-based ``line_no``.

        Splits with no lines between ``first`` and ``last`` are neither read nor decrypted.
        """
        last = self.line_count - 1 if last is None else last
        end_line_nos = [
            *(split["first_line_no"] for split in self._splits[1:]),
            self.line_count,
        ]
        selected_splits = [
            split
            for split, end in zip(self._splits, end_line_nos)
            if max(split["first_line_no"], first) < min(end, last + 1)
        ]
        read_lines = partial(_split_into_lines, self._mark)
        lines_df = self._file.map_stretches(
            pa.Table.from_pylist(selected_splits, _SPLIT_SCHEMA),
            read_lines,
            _LINE_SCHEMA,
        )
        return with_exprs(
            lines_df.filter(f"line_no BETWEEN {first} AND {last}"),
            line=_decode_utf8_or_fail("line"),
        )

    def blocks(self) -> DataFrame:
        """Return the file as small blocks in the ``parse_csv_files`` format, each with a ``records_before`` count.

        This lets any operator on parsed files process a large file without a shuffle. A block holds the records that
        end within one byte range, and even a header-only file yields a block. Invalid UTF-8 or a record with more
        fields than the header fails the job.
        """
        splits = pa.Table.from_pylist(self._splits, _SPLIT_SCHEMA)
        blocks_df = self._file.map_stretches(
            splits, partial(_split_into_blocks, self._mark), _BLOCK_SCHEMA
        )
        record_no_expr = "(records_before + at + 1)"
        decoded_expr = f"transform(lines, (line, at) -> {_decode_utf8_or_fail('line', record_no_expr)})"
        fields_expr = (
            f"transform({decoded_expr}, line -> {csv_text.parse_csv_fields('line')})"
        )
        records_expr = f"transform({fields_expr}, (fields, at) -> {self._within_header('fields', record_no_expr)})"
        parsed_df = with_exprs_once(
            blocks_df,
            header=string_array(self.header),
            records=records_expr,
            problem="CAST(NULL AS string)",
        )
        return parsed_df.drop("lines")

    def records(
        self,
        columns: Sequence[str] | Mapping[str, str],
        *,
        integers: Sequence[str] = (),
        others: bool = False,
        first: int = 1,
        last: int | None = None,
    ) -> DataFrame:
        """Return each record's 1-based ``record_no``, its ``byte_offset`` and its fields in the ``csv_records`` format.

        Only the splits containing records ``first`` to ``last`` are read. Within those records, invalid UTF-8, more
        fields than the header or an invalid integer fails the job.
        """
        aliases = (
            columns
            if isinstance(columns, Mapping)
            else {column: column for column in columns}
        )
        column_indexes = {
            name: index for index, name in reversed(list(enumerate(self.header)))
        }
        parsed_df = with_exprs_once(
            self.lines(max(first, 1), last), _split=csv_text.parse_csv_fields("line")
        )

        def build_field_expr(column: str) -> str:
            string_expr = csv_text.nullify_markers(
                f"get(_fields, {column_indexes.get(column, -1)})"
            )
            if column not in integers:
                return string_expr
            error_expr = _raise_error_expr(f"has a {column} that is not an integer")
            return f"IF({string_expr} IS NULL, NULL, coalesce({csv_text.parse_integer(string_expr)}, {error_expr}))"

        select_exprs = {"record_no": "line_no", "byte_offset": "byte_offset"}
        select_exprs |= {
            alias: build_field_expr(name) for name, alias in aliases.items()
        }
        if others:
            extra_columns = sorted(column_indexes.keys() - set(columns))
            indexes_expr = f"CAST(array({literal_list(column_indexes[name] for name in extra_columns)}) AS array<int>)"
            values_expr = f"transform({indexes_expr}, place -> {csv_text.nullify_markers('get(_fields, place)')})"
            select_exprs[OTHER_COLUMNS] = (
                f"map_from_arrays({string_array(extra_columns)}, {values_expr})"
            )
        return (
            with_exprs_once(parsed_df, _fields=self._within_header("_split"))
            .selectExpr(*select_exprs.values())
            .toDF(*select_exprs)
        )

    def _within_header(self, fields_expr: str, record_no_expr: str = "line_no") -> str:
        return f"IF(size({fields_expr}) > {len(self.header)}, {_raise_error_expr('is longer than the header', record_no_expr)}, {fields_expr})"


def _decode_utf8_or_fail(line_expr: str, record_no_expr: str = "line_no") -> str:
    return f"coalesce(try_validate_utf8(CAST({line_expr} AS string)), {_raise_error_expr('is not UTF-8', record_no_expr)})"


def _raise_error_expr(reason: str, record_no_expr: str = "line_no") -> str:
    """Build a ``raise_error`` expression that identifies the record by number, to avoid exposing personal data."""
    return f"raise_error('Record ' || {record_no_expr} || ' ' || {literal(reason)})"


def _with_offsets(
    mark: bytes, offset: int, parts: Iterable[bytes]
) -> Iterator[tuple[int, bytes]]:
    for chunk in parts:
        bom_length = len(mark) if offset == 0 and chunk.startswith(mark) else 0
        yield offset + bom_length, chunk[bom_length:]
        offset += len(chunk)


def _scan_split(
    mark: bytes, split: dict, parts: Iterable[bytes]
) -> Iterator[pa.RecordBatch]:
    scans = [ChunkScan(state) for state in STATES]
    for offset, chunk in _with_offsets(mark, split["start"], parts):
        for scan in scans:
            scan.read(offset, chunk)
    results = [split | asdict(scans[state]) | {"arrival": state} for state in STATES]
    yield pa.RecordBatch.from_pylist(results, _SCAN_RESULT_SCHEMA)


def _align_splits_to_lines(scans: pa.Table, size: int) -> tuple[list[dict], int]:
    """Return splits aligned to line boundaries, each with its first line number, and the total line count."""
    splits = [{"start": 0, "stop": size, "first_line_no": 0}]
    state = FIELD_START
    line_count = 0
    partial_line = NOTHING
    sorted_scans = scans.sort_by(
        [("start", "ascending"), ("arrival", "ascending")]
    ).drop_columns(["start", "arrival"])
    for first_row in range(0, len(sorted_scans), len(STATES)):
        scan = ChunkScan(**sorted_scans.slice(first_row + state, 1).to_pylist()[0])
        if scan.first_start is not None:
            line_count += partial_line + scan.head >= FILLED
            splits[-1]["stop"] = scan.first_start
            splits.append(
                {"start": scan.first_start, "stop": size, "first_line_no": line_count}
            )
            line_count = line_count + scan.lines
            partial_line = NOTHING
        state = scan.state
        partial_line = partial_line + scan.tail
    if state == QUOTED:
        raise ValueError("The file ends inside quotes")
    return [split for split in splits if split["start"] < split["stop"]], line_count + (
        partial_line > NOTHING
    )


def _split_into_lines(
    mark: bytes, split: dict, parts: Iterable[bytes]
) -> Iterator[pa.RecordBatch]:
    """Yield the lines of one split, buffering any line that spans a chunk boundary."""
    state = FIELD_START
    buffer = []
    line_no = split["first_line_no"]
    line_start = None
    for offset, chunk in _with_offsets(mark, split["start"], parts):
        offsets = []
        lines = []
        cursor = 0
        line_start = offset if line_start is None else line_start
        line_ends, state = find_line_ends(chunk, state)
        for end in line_ends.tolist():
            line = chunk[cursor:end] if cursor else b"".join([*buffer, chunk[:end]])
            if line := line.removesuffix(b"\r"):
                offsets.append(line_start)
                lines.append(line)
            cursor, line_start = end + 1, offset + end + 1
        buffer = [chunk[cursor:]] if cursor else [*buffer, chunk]
        yield pa.record_batch(
            [range(line_no, line_no + len(lines)), offsets, lines], schema=_LINE_SCHEMA
        )
        line_no += len(lines)
    if any(buffer):
        yield pa.record_batch(
            [[line_no], [line_start], [b"".join(buffer)]], schema=_LINE_SCHEMA
        )


def _split_into_blocks(
    mark: bytes, split: dict, parts: Iterable[bytes]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, _split_into_lines(mark, split, parts)):
        line_no = batch["line_no"][0].as_py()
        lines = batch["line"] if line_no else batch["line"][1:]
        yield pa.record_batch(
            [[max(line_no - 1, 0)], pa.ListArray.from_arrays([0, len(lines)], lines)],
            schema=_BLOCK_SCHEMA,
        )
