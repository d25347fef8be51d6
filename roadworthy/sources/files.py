"""Read and write directories of plaintext or encrypted CSV files."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from math import ceil

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import MapType, StructType

from roadworthy.functions.csv_text import (
    format_header_line,
    nullify_markers,
    quote_empty_line,
)
from roadworthy.functions.sql import literal, literal_list
from roadworthy.operators.csv_files import (
    OTHER_COLUMNS,
    csv_records,
    format_csv_files,
    parse_csv_files,
    parse_encrypted_csv_files,
)
from roadworthy.operators.frames import rename_by_position, with_exprs, union_by_name
from roadworthy.operators.sealing import FernetKey, encrypt_column
from roadworthy.sources.file_tree import list_tree, with_contents
from roadworthy.sources.storage import creating
from roadworthy.sources.workspace import (
    STAGED_PATH_PATTERN,
    resolve_current_path,
    glob_escaped,
    qualify_path,
    replacing,
    replacing_partitions,
    list_staged_entries,
    write_text_file,
)

DataFrameObserver = Callable[[DataFrame], DataFrame]

# A token is encrypted and decrypted as a whole, so large tables are split into files of about this many rows.
ROWS_PER_ENCRYPTED_FILE = 50_000
_MIN_ROWS_PER_ENCRYPTED_FILE = 1_000
_ENCRYPTED_FILES_PER_TASK = 16

# Files with quoted line breaks are not splittable, so file size determines read parallelism.
_ROWS_PER_PLAIN_FILE = 1_000_000

# Files with arbitrarily wide headers are parsed as a whole, so limit each to about this many fields.
_FIELDS_PER_WIDE_FILE = 1_000_000

_MARKER_PATH_PATTERN = r"(?:\A|/)(?:_SUCCESS|_COMPLETE|_(?:FINISHED|ERROR_COUNTS)_[^/]*|\.[^/]*\.(?:crc|draft))\z"

# Spark's defaults would escape quotes with backslashes and trim values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def find_files(spark: SparkSession, folder: str, path_pattern: str) -> DataFrame:
    """Recursively list files, regardless of name, whose full path matches a regular expression.

    Returns one row per file with ``file_path`` (relative to the folder), ``modified_at`` and ``stored_path``. The two
    paths differ only for staged files that are being committed. Marker and checksum files are excluded.
    """
    entries_df = list_tree(spark, folder)
    files_df = entries_df.filter(
        f"NOT is_folder AND NOT file_path RLIKE {literal(_MARKER_PATH_PATTERN)}"
    )
    staged_pattern = literal(STAGED_PATH_PATTERN)
    target_path_expr = f"regexp_extract(file_path, {staged_pattern}, 1) || regexp_extract(file_path, {staged_pattern}, 2)"
    pending_df = with_exprs(
        files_df.filter(f"file_path RLIKE {staged_pattern}"), place=target_path_expr
    ).join(entries_df.selectExpr("file_path AS place"), "place", "left_anti")
    return (
        files_df.filter(f"NOT file_path RLIKE {staged_pattern}")
        .unionByName(pending_df.drop("place"))
        .selectExpr(
            f"regexp_replace(file_path, {staged_pattern}, '$1$2')",
            "modified_at",
            "file_path",
        )
        .toDF("file_path", "modified_at", "stored_path")
        .filter(
            f"{literal(qualify_path(spark, folder))} || '/' || file_path RLIKE {literal(path_pattern)}"
        )
    )


def read_files(spark: SparkSession, folder: str, path_pattern: str) -> DataFrame:
    """Return ``file_path``, ``modified_at`` and ``content``, opening only the files matched by ``find_files``."""
    return with_contents(
        find_files(spark, folder, path_pattern), folder, "stored_path"
    ).drop("stored_path")


def extract_tokens(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with a ``token`` string, stripping any trailing line break."""
    return files.selectExpr(
        "* EXCEPT (content)",
        r"trim(TRAILING '\r\n' FROM CAST(content AS string)) AS token",
    )


class PlainCsv:
    """A table stored as CSV files with headers in a named subdirectory of a job's folder."""

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self._spark = spark
        self._path = f"{folder}/{name}"

    def write(self, rows: DataFrame) -> None:
        """Overwrite the table, leaving the previous version intact if the write fails."""
        with replacing(self._spark, self._path) as staging_path:
            rows.write.options(
                **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_PLAIN_FILE
            ).csv(staging_path)

    def read(self, schema: StructType) -> DataFrame:
        """Read the table, converting null markers to null. A header mismatch or malformed value fails the job."""
        reader = self._spark.read.options(
            **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
        )
        df = rename_by_position(
            reader.schema(schema).csv(
                glob_escaped(resolve_current_path(self._spark, self._path))
            )
        )
        column_exprs = (
            nullify_markers(name) if dtype == "string" else name
            for name, dtype in df.dtypes
        )
        return df.selectExpr(*column_exprs).toDF(*schema.names)

    def write_lines(self, header: Sequence[str], lines: DataFrame) -> None:
        """Like ``write``, but for a preformatted CSV ``line`` column. The header need not form a valid schema."""
        header_line = format_header_line(header)
        rows_per_file = max(_FIELDS_PER_WIDE_FILE // len(header), 1)

        def write_part_files(
            folder: str, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            partition_lines = (
                line for batch in batches for line in batch.column(0).to_pylist()
            )
            for file_index, chunk in enumerate(batched(partition_lines, rows_per_file)):
                with creating(
                    f"{folder}/part-{TaskContext.get().partitionId():05}-{file_index:05}.csv"
                ) as file:
                    file.write("\n".join([header_line, *chunk, ""]).encode())
                yield pa.record_batch({"part": [file_index]})

        with replacing(
            self._spark, qualify_path(self._spark, self._path)
        ) as staging_path:
            if (
                not lines.selectExpr(quote_empty_line("line"))
                .mapInArrow(partial(write_part_files, staging_path), "part long")
                .count()
            ):
                write_text_file(
                    self._spark, f"{staging_path}/part-00000.csv", f"{header_line}\n"
                )

    def parsed_files(self) -> DataFrame:
        """Parse the output of ``write_lines`` with ``parse_csv_files``. An unreadable file fails the job."""
        return _require_all_accepted(
            parse_csv_files(_read_part_files(self._spark, self._path), "content")
        )


class EncryptedCsv:
    """A table stored as CSV files with headers, each encrypted as a single Fernet token.

    Rows are encrypted before they are written, so plaintext never reaches the folder. A failed write leaves the
    previous version intact. If the input has an ``other_columns`` map, its entries are stored as additional
    columns, and rows with different headers are written to separate files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, key: FernetKey
    ) -> None:
        self._spark = spark
        self._path = f"{folder}/{name}"
        self._key = key

    def write(self, rows: DataFrame, row_count: int) -> None:
        """Overwrite the table, using the approximate ``row_count`` to spread files across the available cores."""
        num_cores = self._spark.sparkContext.defaultParallelism
        num_files = max(
            ceil(row_count / ROWS_PER_ENCRYPTED_FILE),
            min(num_cores, row_count // _MIN_ROWS_PER_ENCRYPTED_FILE),
            1,
        )
        with replacing(self._spark, self._path) as staging_path:
            self._writer(
                rows,
                "NULL AS row_id",
                f"pmod(xxhash64(row_id), {num_files})",
                num_files,
            ).text(staging_path)

    def write_partitions(
        self,
        rows: DataFrame,
        partition_column: str,
        partition_values: Sequence[int],
        max_rows_per_partition: int,
        *,
        keep_others: bool,
        watch: DataFrameObserver | None = None,
    ) -> None:
        """Write one partition directory per value, each expected to hold at most ``max_rows_per_partition`` rows.

        With ``keep_others``, existing partitions not in ``partition_values`` are preserved. ``watch`` is applied to
        the rows after the final shuffle, and any columns it drops are not written.
        """
        files_per_partition = max(
            ceil(max_rows_per_partition / ROWS_PER_ENCRYPTED_FILE), 1
        )
        file_id_expr = f"{partition_column} * {files_per_partition}L + pmod(xxhash64(row_id), {files_per_partition})"
        placeholder_expr = (
            f"explode(array({literal_list(partition_values)})) AS {partition_column}"
        )
        writer = self._writer(
            rows,
            placeholder_expr,
            file_id_expr,
            files_per_partition * len(partition_values),
            partition_column,
            watch=watch,
        )
        with (replacing_partitions if keep_others else replacing)(
            self._spark, self._path
        ) as staging_path:
            writer.partitionBy(partition_column).text(staging_path)

    def columns(self) -> list[str]:
        """Return the stored column names. All files share the same header, so only one is decrypted."""
        return (
            self.parsed_files()
            .filter("problem IS NULL")
            .select("header")
            .first()
            .header
        )

    def read(self, schema: StructType, *, keep_null_marks: bool = False) -> DataFrame:
        """Read the table, matching columns by name. A file that cannot be decrypted or parsed fails the job.

        With ``keep_null_marks``, values are returned exactly as written, including empty strings.
        """
        has_other_columns = _has_other_columns(schema)
        fields = [
            field
            for field in schema
            if not (has_other_columns and field.name == OTHER_COLUMNS)
        ]
        aliases = {field.name: f"c{index}" for index, field in enumerate(fields)}
        files_df = self.parsed_files()
        records_df = csv_records(
            files_df,
            aliases,
            keep_null_marks=keep_null_marks,
            others=has_other_columns,
            namesakes=True,
        )
        cast_exprs = (
            f"CAST({aliases.get(field.name, field.name)} AS {field.dataType.simpleString()})"
            for field in schema
        )
        return records_df.selectExpr(*cast_exprs).toDF(*schema.names)

    def parsed_files(self) -> DataFrame:
        """Decrypt and parse the files into the ``parse_csv_files`` format. An unreadable file fails the job."""
        return _require_all_accepted(
            parse_encrypted_csv_files(
                extract_tokens(_read_part_files(self._spark, self._path)), self._key
            )
        )

    def _writer(
        self,
        rows: DataFrame,
        placeholder_expr: str,
        file_id_expr: str,
        files: int,
        *kept: str,
        watch: DataFrameObserver | None = None,
    ) -> DataFrameWriter:
        """Build a writer that outputs one encrypted token per file.

        ``placeholder_expr`` selects rows without a ``row_id``, so that even an empty table or partition gets a
        header-only file.
        """
        padded_df = union_by_name([rows, self._spark.sql(f"SELECT {placeholder_expr}")])
        num_tasks = max(
            min(files, self._spark.sparkContext.defaultParallelism),
            files // _ENCRYPTED_FILES_PER_TASK,
        )
        # Assign files to tasks round-robin. Hash partitioning on so few keys would cause skew.
        assigned_df = with_exprs(
            padded_df,
            _file=file_id_expr,
            _task=f"CAST(({file_id_expr}) % {num_tasks} AS int)",
        )
        repartitioned_df = assigned_df.repartitionById(num_tasks, "_task")
        observed_df = watch(repartitioned_df) if watch else repartitioned_df
        group_keys = ["_task", "_file", *kept]
        columns = [column for column in rows.columns if column in observed_df.columns]
        if has_other_columns := _has_other_columns(rows.schema):
            observed_df, group_keys = with_exprs(
                observed_df, _layout=f"map_keys({OTHER_COLUMNS})"
            ), [*group_keys, "_layout"]
            columns.remove(OTHER_COLUMNS)
        csv_df = format_csv_files(
            observed_df, group_keys, "row_id", columns, others=has_other_columns
        )
        tokens_df = encrypt_column(csv_df, "csv_text", self._key).select(*kept, "token")
        return tokens_df.write.option("maxRecordsPerFile", 1)


def _has_other_columns(schema: StructType) -> bool:
    return OTHER_COLUMNS in schema.names and isinstance(
        schema[OTHER_COLUMNS].dataType, MapType
    )


def _read_part_files(spark: SparkSession, location: str) -> DataFrame:
    """Read all part files of a table, even while the table or one of its partitions is being replaced."""
    current_path = resolve_current_path(spark, location)
    root_paths = [
        glob_escaped(root)
        for root in (current_path, *list_staged_entries(spark, current_path))
    ]
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root_paths)
    )
    return files_df.filter("startswith(_metadata.file_name, 'part-')").select(
        "path", "content"
    )


def _require_all_accepted(parsed_df: DataFrame) -> DataFrame:
    raise_on_error_expr = (
        "IF(problem IS NULL, problem, raise_error(path || ': ' || problem)) AS problem"
    )
    return parsed_df.selectExpr("header", "records", raise_on_error_expr)
