"""Build the dated report by decrypting a run's shards and merging them by column name into plaintext CSV."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.csv_text import format_bare_field
from roadworthy.operators.csv_files import (
    IS_REJECTED,
    csv_records,
    parse_encrypted_csv_files,
)
from roadworthy.operators.frames import cached, with_exprs
from roadworthy.operators.headings import (
    align_records_to_header,
    prepend_columns,
    merge_headers,
)
from roadworthy.operators.sealing import FernetKey
from roadworthy.sources.files import PlainCsv
from roadworthy.sources.large_csv import LargeCsv, write_lines
from roadworthy.sources.large_file import SplitConfig, LargeFile
from roadworthy.sources.workspace import write_quarantine

# Columns that trace a merged record back to its source in the archive.
_LINEAGE_COLUMNS = ("file_path", "record_no")


def get_report_csv(spark: SparkSession, folder: str, run_date: date) -> PlainCsv:
    """Return the report's CSV partition for a run date."""
    return PlainCsv(spark, folder, f"report/report_date={run_date:%Y_%m_%d}")


def write_report(df: DataFrame, folder: str, run_date: date) -> DataFrame:
    """Write the report for the run date, overwriting any existing one, and read it back."""
    report = get_report_csv(df.sparkSession, folder, run_date)
    report.write(df)
    return with_exprs(report.read(df.schema), report_date=f"'{run_date:%Y_%m_%d}'")


def merge_shards(
    shards: DataFrame,
    folder: str,
    run_date: date,
    key: FernetKey,
    columns: Sequence[str],
) -> DataFrame:
    """Merge encrypted shards of any schema into a report, quarantining those that cannot be decrypted or parsed.

    Each record starts with ``file_path``, ``record_no`` and the given columns, which are read back and returned. All
    other shard columns follow in the written report under their original names. Column names are unique: underscores
    are added to a lineage column's name if it collides with a shard column.
    """
    report = get_report_csv(shards.sparkSession, folder, run_date)
    with _merge_shard_lines(shards, folder, key, columns) as (header, lines_df):
        report.write_lines(header, lines_df)
    column_mapping = dict(zip(header, ["file_path", "number", *columns]))
    return _select_report_columns(
        csv_records(report.parsed_files(), column_mapping), columns, run_date
    )


def merge_shards_to_file(
    shards: DataFrame,
    folder: str,
    run_date: date,
    key: FernetKey,
    columns: Sequence[str],
    cutting: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Like ``merge_shards``, but write a single ``report_<date>.csv``, ordered by shard path and record number."""
    report = LargeFile(
        shards.sparkSession, f"{folder}/report_{run_date:%Y_%m_%d}.csv", cutting
    )
    with _merge_shard_lines(shards, folder, key, columns) as (header, lines_df):
        write_lines(report, header, lines_df, _LINEAGE_COLUMNS)
    column_mapping = dict(zip(header, ["file_path", "number", *columns]))
    return _select_report_columns(
        LargeCsv(report, verbatim=True).records(column_mapping), columns, run_date
    )


@contextmanager
def _merge_shard_lines(
    shards: DataFrame, folder: str, key: FernetKey, columns: Sequence[str]
) -> Iterator[tuple[list[str], DataFrame]]:
    """Yield the report header and ``line`` rows. Shards are decrypted once and cached for both and the quarantine."""
    with cached(
        parse_encrypted_csv_files(shards.select("file_path", "token"), key)
    ) as files_df:
        write_quarantine(
            files_df.filter(IS_REJECTED).select("file_path", "problem"), folder
        )
        header = merge_headers(files_df, ["file_path"], first=columns)
        line_expr = f"concat_ws(',', {format_bare_field('file_path')}, record_no, line)"
        yield prepend_columns(_LINEAGE_COLUMNS, header), with_exprs(
            align_records_to_header(files_df, header), line=line_expr
        )


def _select_report_columns(
    records_df: DataFrame, columns: Sequence[str], run_date: date
) -> DataFrame:
    return records_df.selectExpr(
        "file_path",
        "CAST(number AS bigint) AS record_no",
        *columns,
        f"'{run_date:%Y_%m_%d}' AS report_date",
    )
