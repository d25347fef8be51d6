"""Jobs over the encrypted archive of past runs, read from its table or from the files under ``archive_folder``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.csv_text import nullify_markers
from roadworthy.operators.csv_files import (
    IS_ACCEPTED,
    IS_REJECTED,
    csv_records,
    parse_encrypted_csv_files,
)
from roadworthy.operators.frames import aggregate, skew_join, cached, with_exprs
from roadworthy.operators.shards import SHARD_COUNT, with_shards_per_roster
from roadworthy.operators.verdict import check
from roadworthy.plans.inputs import registry_answers
from roadworthy.policy import Remark
from roadworthy.settings import RUN_DATE, get_encryption_key
from roadworthy.sources.archive import (
    IS_SHARD,
    RECORD_KEY,
    SHARD_COLUMNS,
    read_runs,
    list_run_names,
)
from roadworthy.sources.file_tree import list_tree, with_contents
from roadworthy.sources.large_file import SplitConfig
from roadworthy.sources.report import merge_shards, merge_shards_to_file
from roadworthy.sources.tables import CHECKED_COLUMNS
from roadworthy.sources.workspace import (
    resolve_job_folder,
    qualify_path,
    write_quarantine,
    overwrite_table,
    write_run_table,
)

_IS_FLAGGED = f"remarks <> '{Remark.ERROR}'"


def import_archive_folder(
    spark: SparkSession, root: str, *, folder: str | None = None
) -> DataFrame:
    """Import the run files under ``root``, which replaces the usual ``data_dir``, into one table with a manifest.

    All files are imported regardless of name, depth or size, and none is modified or decrypted. Listing runs on the
    executors, so it scales to any number of files. Writes ``sealed_files.parquet``, which makes the job folder usable
    as ``data_dir`` for the archive jobs, and ``manifest.parquet``, with each file's size and SHA-256. Rerunning
    overwrites both. Returns the manifest.
    """
    folder = resolve_job_folder(spark, folder, "import_archive_folder")
    if f"{qualify_path(spark, folder)}/".startswith(f"{qualify_path(spark, root)}/"):
        raise ValueError("The imported tables need a folder outside the tree")
    listing_df = (
        list_tree(spark, root)
        .filter("NOT is_folder")
        .select("file_path", "modified_at")
    )
    files_df = with_contents(listing_df, root).selectExpr(
        "file_path",
        "modified_at",
        "make_valid_utf8(CAST(content AS string)) AS token",
        "CAST(length(content) AS bigint) AS file_bytes",
        "sha2(content, 256) AS file_sha256",
    )
    imported_df = overwrite_table(files_df, f"{folder}/sealed_files.parquet")
    manifest_df = imported_df.selectExpr(
        "file_path", "file_bytes", "file_sha256", f"{IS_SHARD} AS is_shard"
    )
    return overwrite_table(manifest_df, f"{folder}/manifest.parquet")


def collate_report(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    run_date: date = RUN_DATE,
    archive_folder: str | None = None,
) -> DataFrame:
    """Decrypt all result shards and merge them by column name into the plaintext CSV report for the run date.

    Raises if no shards are found, so a wrong path is not mistaken for a clean report. Returns the report's records.
    """
    shards_df = _read_shards_to_merge(spark, data_dir, archive_folder)
    return merge_shards(
        shards_df,
        resolve_job_folder(spark, folder, "collate_report"),
        run_date,
        get_encryption_key(spark),
        SHARD_COLUMNS,
    )


def collate_report_file(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    run_date: date = RUN_DATE,
    archive_folder: str | None = None,
    cutting: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Merge all result shards into a single plaintext CSV file, ``report_<date>.csv``, ready for distribution.

    The file has the same columns and records as ``collate_report``, with one header. Sorting by shard path and record
    number makes the output byte-for-byte reproducible at the cost of a shuffle. Rerunning overwrites that date's file.
    """
    shards_df = _read_shards_to_merge(spark, data_dir, archive_folder)
    folder = resolve_job_folder(spark, folder, "collate_report_file")
    return merge_shards_to_file(
        shards_df, folder, run_date, get_encryption_key(spark), SHARD_COLUMNS, cutting
    )


def archive_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    shard_count: int = SHARD_COUNT,
    archive_folder: str | None = None,
) -> DataFrame:
    """Report each archived run's missing shards and whether its shards contain each roster record exactly once.

    Files that cannot be decrypted or parsed are ignored. Records are matched on account, identity number and birth date.
    """
    files_df = parse_encrypted_csv_files(
        read_runs(spark, data_dir, archive_folder), get_encryption_key(spark)
    )
    rows_df = csv_records(files_df, RECORD_KEY, header_rows=True)
    return _reconcile_runs(
        rows_df, list_run_names(spark, data_dir, archive_folder), shard_count
    )


def archive_flag_history(
    spark: SparkSession, data_dir: str, *, archive_folder: str | None = None
) -> DataFrame:
    """Count the archived runs in which each person was checked and flagged, and report the latest flag reason.

    Failed lookups do not count as flags. People who were never flagged are excluded.
    """
    shards_df = read_runs(spark, data_dir, archive_folder, rosters=False)
    return _build_flag_history(
        csv_records(
            parse_encrypted_csv_files(shards_df, get_encryption_key(spark)),
            ["nric", "remarks"],
        )
    )


def audit_stored_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    archive_folder: str | None = None,
    shard_count: int = SHARD_COUNT,
) -> DataFrame:
    """Audit the runs archived by ``monthly_run``, using only their encrypted files and the registry's answers.

    Each roster snapshot record is ``lost`` if it is missing from its run's shards, ``confirmed`` if a recheck matches
    the stored result, and ``outdated`` otherwise. ``runs_flagged`` counts the runs in which the person was flagged.
    Findings are written to the ``run_audit`` table and per-run totals to ``reconciliation``. Unreadable files are
    quarantined, and the archive is not modified. It is decrypted once, and all runs are audited together.
    """
    folder = resolve_job_folder(spark, folder, "audit_stored_runs")
    files_df = parse_encrypted_csv_files(
        read_runs(spark, data_dir, archive_folder), get_encryption_key(spark)
    )
    with cached(_extract_audit_rows(files_df)) as rows_df:
        write_quarantine(
            rows_df.filter(IS_REJECTED).select("file_path", "problem"), folder
        )
        totals_df = _reconcile_runs(
            rows_df.filter(IS_ACCEPTED),
            list_run_names(spark, data_dir, archive_folder),
            shard_count,
        )
        write_run_table(totals_df, folder, "reconciliation")

        results_df = rows_df.filter("is_shard")
        rosters_df = rows_df.filter("NOT is_shard")
        stored_results_df = aggregate(
            results_df,
            ["run_name", "row_id"],
            stored="max(struct(stored_expiry, stored_remarks))",
        )
        flag_counts_df = _build_flag_history(results_df.filter(_IS_FLAGGED)).select(
            "nric", "runs_flagged"
        )
        records_df = rosters_df.filter("row_id IS NOT NULL").select(
            "run_name", "row_id", *CHECKED_COLUMNS
        )
        sharded_df = with_shards_per_roster(records_df, "run_name", shard_count)
        rechecked_df = skew_join(
            check(sharded_df, registry_answers(spark, data_dir)),
            flag_counts_df,
            ["nric"],
            "left",
        )
        finding_expr = """CASE
            WHEN stored IS NULL THEN 'lost'
            WHEN stored.stored_expiry <=> expiry AND stored.stored_remarks <=> remarks THEN 'confirmed'
            ELSE 'outdated' END"""
        findings_df = rechecked_df.join(
            stored_results_df, ["run_name", "row_id"], "left"
        ).selectExpr(
            "run_name AS report_date",
            "row_id",
            "shard",
            "stored.*",
            "expiry",
            "remarks",
            f"{finding_expr} AS finding",
            "coalesce(runs_flagged, 0) AS runs_flagged",
        )
        return write_run_table(findings_df, folder, "run_audit")


def _extract_audit_rows(files_df: DataFrame) -> DataFrame:
    """Return the records with only the audit columns, plus one row per file with null fields and its ``problem``.

    ``stored_expiry`` and ``stored_remarks`` keep their raw values. In other columns, null markers are converted to null.
    """
    int_cols = ["row_id", "car_type"]
    string_cols = [*RECORD_KEY, "type", "vl_expiry_date", "remarks"]
    # Treat rejected files as accepted but empty, so that they still produce a per-file row.
    all_files_df = with_exprs(
        files_df,
        refusal="problem",
        problem="NULL",
        records=f"IF({IS_ACCEPTED}, records, array())",
    )
    rows_df = csv_records(
        all_files_df,
        [*int_cols, *string_cols, "expiry"],
        integers=int_cols,
        keep_null_marks=True,
        header_rows=True,
    )
    normalised_df = with_exprs(
        rows_df,
        stored_remarks="remarks",
        **{name: nullify_markers(name) for name in string_cols},
    )
    return normalised_df.withColumnsRenamed(
        {"expiry": "stored_expiry", "refusal": "problem"}
    )


def _reconcile_runs(
    rows_df: DataFrame, runs_df: DataFrame, shard_count: int
) -> DataFrame:
    key_counts_df = aggregate(
        with_exprs(
            rows_df,
            shard=f"IF(record_no IS NULL AND is_shard AND shard < {shard_count}, shard, NULL)",
        ),
        ["run_name", "shard", *RECORD_KEY],
        in_roster="count(record_no) FILTER (WHERE NOT is_shard)",
        in_shards="count(record_no) FILTER (WHERE is_shard)",
        shard_files="count_if(is_shard AND record_no IS NULL)",
    )
    count_exprs = {
        "roster_records": "sum(in_roster)",
        "shard_records": "sum(in_shards)",
        "lost_records": "sum(greatest(in_roster - in_shards, 0))",
        "extra_records": "sum(greatest(in_shards - in_roster, 0))",
    }
    run_totals_df = aggregate(
        key_counts_df,
        ["run_name"],
        shard_files="sum(shard_files)",
        shards="collect_set(shard)",
        **count_exprs,
    )
    missing_shards_expr = f"sort_array(array_except(sequence(0, {shard_count - 1}), coalesce(shards, array())))"
    all_runs_df = runs_df.join(run_totals_df, "run_name", "left").fillna(0)
    return all_runs_df.selectExpr(
        "run_name",
        "shard_files",
        f"{missing_shards_expr} AS missing_shards",
        *count_exprs,
    )


def _build_flag_history(records_df: DataFrame) -> DataFrame:
    run_flags_df = aggregate(
        records_df.filter("nric IS NOT NULL"),
        ["nric", "run_name"],
        flag=f"max(struct(modified_at, file_path, record_no, remarks)) FILTER (WHERE {_IS_FLAGGED})",
    )
    return aggregate(
        run_flags_df,
        ["nric"],
        runs_checked="count(*)",
        runs_flagged="count(flag)",
        last_remarks="max(flag).remarks",
        last_run="max_by(run_name, flag)",
    ).filter("runs_flagged > 0")


def _read_shards_to_merge(
    spark: SparkSession, data_dir: str, archive_folder: str | None
) -> DataFrame:
    shards_df = read_runs(spark, data_dir, archive_folder, rosters=False)
    if shards_df.isEmpty():
        raise FileNotFoundError(f"No result shards in {archive_folder or data_dir}")
    return shards_df
