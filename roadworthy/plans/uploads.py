"""Jobs for the roster snapshots that depots upload to their channels as CSV files.

Each job reads the uploads table or, if ``csv_folder`` is given, the files in that landing folder.
"""

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.csv_text import parse_integer
from roadworthy.functions.sql import names
from roadworthy.operators.csv_files import (
    IS_REJECTED,
    csv_records,
    infer_columns,
    parse_csv_files,
)
from roadworthy.operators.frames import aggregate, skew_join, cached, with_exprs, latest
from roadworthy.operators.headings import (
    align_records_to_header,
    heading_types,
    to_typed_records,
    merge_headers,
)
from roadworthy.operators.timeline import Lead, Lag, with_window_measures
from roadworthy.operators.verdict import check
from roadworthy.plans.inputs import registry_answers
from roadworthy.sources.large_csv import LargeCsv, write_lines
from roadworthy.sources.large_file import SplitConfig, LargeFile
from roadworthy.sources.tables import CHECKED_COLUMNS, ROSTER_COLUMNS, read_table
from roadworthy.sources.uploads import UPLOAD_ORDER, parse_rosters, read_uploads
from roadworthy.sources.workspace import (
    checkpoint_to_workspace,
    resolve_job_folder,
    write_quarantine,
    write_run_table,
)

_FILE_COLUMNS = ("file_id", "csv_text")


def csv_scan_typed(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load every upload using the roster schema, in which all columns are strings except the integer ``car_type``.

    Records are written to the ``uploaded_rosters`` table. Files that are malformed or have an invalid car type are
    quarantined with the rejection reason.
    """
    folder = resolve_job_folder(spark, folder, "csv_scan_typed")
    with cached(parse_rosters(read_uploads(spark, data_dir, csv_folder))) as files:
        write_quarantine(files.filter(IS_REJECTED).drop("header", "records"), folder)
        records = csv_records(files, ROSTER_COLUMNS, integers=["car_type"])
        output_df = records.select("file_id", "record_no", "channel", *ROSTER_COLUMNS)
        return write_run_table(output_df, folder, "uploaded_rosters")


def csv_scan_inferred(
    spark: SparkSession, data_dir: str, *, csv_folder: str | None = None
) -> DataFrame:
    """Infer the column types of each readable upload to reveal schema drift in the depots' files."""
    files = read_uploads(spark, data_dir, csv_folder).select("file_id", "csv_text")
    return infer_columns(parse_csv_files(files, "csv_text"))


def csv_load_inferred(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load every readable upload with an inferred schema, keeping all fields of each record.

    Use this to access the extra columns that depots add. Each ``record`` is a VARIANT object with one field per
    column of its file, using the narrowest type that fits that column across all files. The ``heading_types`` table
    lists the inferred types, and ``operators.headings.with_typed_columns`` extracts any of the fields as columns.
    """
    files = checkpoint_to_workspace(
        parse_csv_files(
            read_uploads(spark, data_dir, csv_folder).select(*_FILE_COLUMNS), "csv_text"
        )
    )
    column_types = write_run_table(
        heading_types(files),
        resolve_job_folder(spark, folder, "csv_load_inferred"),
        "heading_types",
    )
    return to_typed_records(files, column_types)


def uploads_union_report(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    csv_folder: str | None = None,
    cutting: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Merge all readable uploads into a single plaintext ``uploads.csv`` with the union of their columns.

    Files are ordered by ID and columns by first appearance, with no limit on their number. Malformed files are
    quarantined with the reason, and a rerun overwrites the report. Returns its lines, with the header as line 0.
    """
    folder = resolve_job_folder(spark, folder, "uploads_union_report")
    report_file = LargeFile(spark, f"{folder}/uploads.csv", cutting)
    with cached(
        parse_csv_files(
            read_uploads(spark, data_dir, csv_folder).select(*_FILE_COLUMNS), "csv_text"
        )
    ) as files:
        write_quarantine(files.filter(IS_REJECTED).select("file_id", "problem"), folder)
        header = merge_headers(files, ["file_id"])
        write_lines(
            report_file,
            header,
            align_records_to_header(files, header),
            ["file_id", "record_no"],
        )
    return (
        LargeCsv(report_file, verbatim=True)
        .lines()
        .selectExpr("line_no", "line AS csv_line")
    )


def latest_snapshot_scan(
    spark: SparkSession, data_dir: str, *, csv_folder: str | None = None
) -> DataFrame:
    """Load the latest upload for each channel. If it is rejected, there is no fallback to an older upload."""
    latest_uploads = latest(
        read_uploads(spark, data_dir, csv_folder), ["channel"], UPLOAD_ORDER
    )
    records = csv_records(
        parse_rosters(latest_uploads), ROSTER_COLUMNS, integers=["car_type"]
    )
    return records.select(
        "channel", "record_no", "file_id", "uploaded_at", *ROSTER_COLUMNS
    )


def depot_check(
    spark: SparkSession, data_dir: str, *, csv_folder: str | None = None
) -> DataFrame:
    """Check the drivers in each depot's latest upload, and reconcile them with the central roster.

    The monthly check covers only the central roster. ``on_roster`` shows whether it covered a record: ``same`` if
    the account has a row with identical details, ``differs`` if none of its rows match, and ``unknown`` if it has no
    rows. Account IDs are compared as numbers, since spreadsheets may export account 7 as ``7.0`` or ``007``.
    """
    details_expr = f"struct({names(CHECKED_COLUMNS)}) AS details"
    records = latest_snapshot_scan(spark, data_dir, csv_folder=csv_folder)
    checked_df = check(records, registry_answers(spark, data_dir))
    depot_df = checked_df.selectExpr(
        "*", f"{parse_integer('driver_id')} AS account", details_expr
    )
    central_df = read_table(spark, data_dir, "drivers").selectExpr(
        "driver_id AS account", details_expr
    )
    for match_column, join_keys in {
        "known": ["account"],
        "same": ["account", "details"],
    }.items():
        depot_df = skew_join(
            depot_df,
            with_exprs(
                central_df.select(*join_keys).distinct(), **{match_column: "true"}
            ),
            join_keys,
            "left",
        )
    on_roster_expr = (
        "CASE WHEN same THEN 'same' WHEN known THEN 'differs' ELSE 'unknown' END"
    )
    return depot_df.selectExpr(
        "channel",
        "record_no",
        "file_id",
        "driver_id",
        "expiry",
        "remarks",
        f"{on_roster_expr} AS on_roster",
    )


def roster_snapshot_diff(
    spark: SparkSession, data_dir: str, *, csv_folder: str | None = None
) -> DataFrame:
    """List the accounts added, removed or changed between each accepted upload and its channel's previous one.

    Each file is deduplicated to the last record per account. Only the columns that verdicts depend on are compared.
    """
    uploads = parse_rosters(read_uploads(spark, data_dir, csv_folder))
    csv_rows = checkpoint_to_workspace(
        csv_records(
            uploads,
            ["driver_id", *CHECKED_COLUMNS],
            integers=["car_type"],
            header_rows=True,
        )
    )
    accepted_files = csv_rows.filter("record_no IS NULL").select(
        "channel", *UPLOAD_ORDER
    )
    adjacent_files = with_window_measures(
        accepted_files,
        ["channel"],
        UPLOAD_ORDER,
        earlier=Lag("file_id"),
        later=Lead("file_id"),
    )
    records = skew_join(
        csv_rows, adjacent_files.select("file_id", "earlier", "later"), ["file_id"]
    )
    # Emit each record twice: as the new side of its own file's diff and as the old side of the next file's.
    diff_sides = records.filter("driver_id IS NOT NULL").selectExpr(
        "channel",
        "driver_id",
        f"struct(record_no, {names(CHECKED_COLUMNS)}) AS record",
        "stack(2, file_id, earlier, true, later, file_id, false) AS (compared_id, previous_file_id, is_new)",
    )
    record_pairs = aggregate(
        diff_sides.filter("compared_id IS NOT NULL AND previous_file_id IS NOT NULL"),
        ["compared_id", "driver_id", "channel", "previous_file_id"],
        old="max(record) FILTER (WHERE NOT is_new)",
        new="max(record) FILTER (WHERE is_new)",
    )
    changed_field_exprs = ", ".join(
        f"IF(old.{column} <=> new.{column}, NULL, '{column}')"
        for column in CHECKED_COLUMNS
    )
    return record_pairs.selectExpr(
        "compared_id AS file_id",
        "driver_id",
        "channel",
        "previous_file_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS difference",
        f"IF(difference = 'changed', concat_ws(',', {changed_field_exprs}), NULL) AS changed_fields",
    ).filter("changed_fields IS DISTINCT FROM ''")
