"""Licence check jobs: join the roster with registry responses and write the encrypted results.

With ``from_snapshot``, a check reads its roster from the encrypted snapshot that ``extract_roster`` wrote to the
same folder. This ensures that shards checked at different times all use the same roster.

Any extra roster columns are passed through to the snapshot, the shards and the report as strings.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadworthy.functions.sql import literal
from roadworthy.operators.csv_files import (
    IS_REJECTED,
    csv_records,
    format_csv_files,
    parse_encrypted_csv_files,
    require_integers,
)
from roadworthy.operators.error_causes import ERROR_CAUSE_EXPR, diagnose_latest_answers
from roadworthy.operators.frames import cached, column_named, with_exprs
from roadworthy.operators.sampling import take_first_rows
from roadworthy.operators.sealing import encrypt_column
from roadworthy.operators.shards import SHARD_COUNT, plan_shards
from roadworthy.operators.verdict import check
from roadworthy.plans.inputs import (
    read_log_through,
    portal_answers,
    registry_answers,
    read_full_log,
)
from roadworthy.plans.roster import extract_roster, get_encrypted_snapshot
from roadworthy.policy import PORTAL_POLICY, STANDARD_POLICY, TRIAL_POLICY, Policy
from roadworthy.settings import RUN_DATE, get_encryption_key
from roadworthy.sources.archive import read_runs
from roadworthy.sources.files import ROWS_PER_ENCRYPTED_FILE, PlainCsv
from roadworthy.sources.report import write_report
from roadworthy.sources.saved_queries import FULL_ROSTER, run_saved_query
from roadworthy.sources.shard_store import ShardStore
from roadworthy.sources.tables import (
    CHECKED_COLUMNS,
    ROSTER_COLUMNS,
    SCHEMAS,
    read_roster,
)
from roadworthy.sources.workspace import (
    checkpoint_to_workspace,
    resolve_job_folder,
    write_quarantine,
    write_run_table,
)

# Portal results name the licensing authority as their source.
PORTAL_SOURCE = "LTA"

_DECLARED_COLUMNS = ("row_id", *ROSTER_COLUMNS)
_STORED_SCHEMA = f"{SCHEMAS['drivers']}, expiry string, source string, remarks string, shard int, attempt int"


def compliance_check(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    run_date: date = RUN_DATE,
    shard_count: int = SHARD_COUNT,
    from_snapshot: bool = False,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Check every roster row against the latest registry JSON response and write the results as encrypted shards.

    Returns the stored rows: the roster columns, the registry's ``expiry``, and ``remarks`` with the failure reason
    (null if the row passes). A failed or malformed lookup marks only the affected row as ``Error``. Error counts
    by cause are stored with the shards; see ``run_error_counts``.
    """
    folder = resolve_job_folder(spark, folder, "compliance_check")
    store = ShardStore(spark, folder, run_date, get_encryption_key(spark))
    with _open_roster(spark, data_dir, folder, from_snapshot) as roster:
        results = build_check_results(
            roster,
            diagnose_latest_answers(read_full_log(spark, data_dir)),
            policy,
            _cause=ERROR_CAUSE_EXPR,
        )
        store.write_counted(results, plan_shards(roster, shard_count))
    return store.read(results.drop("_cause").schema)


def run_error_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run ``compliance_check`` and return its error counts, to distinguish bad data from registry failures.

    Returns one row per cause, with the number of ``roster_rows`` and their ``first_row_id``. The counts are collected
    during the shard write, without an extra scan. They apply to that run and are not updated by rerunning one shard.
    """
    folder = resolve_job_folder(spark, folder, "run_error_counts")
    compliance_check(spark, data_dir, folder=folder, run_date=run_date)
    error_counts = ShardStore(
        spark, folder, run_date, get_encryption_key(spark)
    ).error_counts()
    return error_counts.selectExpr(f"{literal(run_date)} AS run_date", "*")


def compliance_check_html(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    run_date: date = RUN_DATE,
    shard_count: int = SHARD_COUNT,
    from_snapshot: bool = False,
    spans: bool = False,
    policy: Policy = PORTAL_POLICY,
) -> DataFrame:
    """Check every roster row against its latest saved portal page and write the results as encrypted shards.

    Use this as a fallback when the JSON service is unavailable. A missing or malformed page affects only its
    own row. With ``spans``, merged table cells are expanded to every row and column that they span.
    """
    folder = resolve_job_folder(spark, folder, "compliance_check_html")
    store = ShardStore(spark, folder, run_date, get_encryption_key(spark))
    with _open_roster(spark, data_dir, folder, from_snapshot) as roster:
        results = build_portal_results(
            roster, portal_answers(spark, data_dir, spans=spans), policy
        )
        store.write(results, plan_shards(roster, shard_count))
    return store.read(results.schema)


def compliance_check_shard(
    spark: SparkSession,
    data_dir: str,
    *,
    shard: int = 7,
    folder: str | None = None,
    run_date: date = RUN_DATE,
    shard_count: int = SHARD_COUNT,
    from_snapshot: bool = False,
    portal: bool = False,
    spans: bool = False,
) -> DataFrame:
    """Run or rerun the check for one roster shard, leaving all other stored shards unchanged.

    Uses the same logic as ``compliance_check``, or as ``compliance_check_html`` if ``portal`` is set.
    """
    folder = resolve_job_folder(spark, folder, "compliance_check_shard")
    store = ShardStore(spark, folder, run_date, get_encryption_key(spark))
    with _open_roster(spark, data_dir, folder, from_snapshot) as roster:
        shard_plan = plan_shards(roster, shard_count)
        shard_rows = shard_plan.select(roster, [shard])
        if portal:
            results = build_portal_results(
                shard_rows,
                portal_answers(spark, data_dir, wanted=shard_rows, spans=spans),
                PORTAL_POLICY,
            )
        else:
            results = build_check_results(
                shard_rows, registry_answers(spark, data_dir, wanted=shard_rows)
            )
        store.write_shard(results, shard_plan, shard)
    stored_results = store.read(
        _build_read_schema("row_id", "shard", "driver_id", "expiry", "remarks"), shard
    )
    return stored_results.selectExpr(
        "row_id", f"'{store.month_label}' AS month_label", "* EXCEPT (row_id)"
    )


def resumable_check(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    run_date: date = RUN_DATE,
    shard_count: int = SHARD_COUNT,
    from_snapshot: bool = False,
    shards_per_commit: int = 20,
    shards: Iterable[int] | None = None,
) -> DataFrame:
    """Run the check in batches of shards, so that an interrupted run only reprocesses the unfinished ones.

    When restarted on the same folder, it skips shards that have a completion marker and overwrites the rest.
    If the roster has changed in any way, it restarts from scratch. ``shards`` limits an attempt to the given
    shards. Returns all stored rows with the ``attempt`` that wrote them.
    """
    folder = resolve_job_folder(spark, folder, "resumable_check")
    store = ShardStore(spark, folder, run_date, get_encryption_key(spark))
    with _open_roster(spark, data_dir, folder, from_snapshot) as roster:
        shard_plan = plan_shards(roster, shard_count).tied_to(roster)
        finished_shards = store.finished_shards(shard_plan)
        if pending_shards := sorted(
            set(range(shard_count) if shards is None else shards) - finished_shards
        ):
            attempt = store.begin_attempt(shard_plan)
            with cached(
                registry_answers(
                    spark, data_dir, wanted=shard_plan.select(roster, pending_shards)
                )
            ) as answers:
                for batch in batched(pending_shards, shards_per_commit):
                    results = with_exprs(
                        build_check_results(shard_plan.select(roster, batch), answers),
                        attempt=str(attempt),
                    )
                    store.write(
                        results, shard_plan, batch, keep_others=bool(finished_shards)
                    )
                    store.mark_finished(shard_plan, batch)
                    finished_shards.update(batch)
    return store.read(
        _build_read_schema(
            "row_id", "shard", "attempt", "driver_id", "expiry", "remarks"
        )
    )


def monthly_run(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    run_date: date = RUN_DATE,
    shard_count: int = SHARD_COUNT,
    answers_through: date | None = None,
) -> DataFrame:
    """Run the monthly pipeline: write an encrypted roster snapshot, encrypted result shards and the report.

    The snapshot and shards go to a subfolder named after the run date, so the folder serves as an archive of runs.
    Rerunning a date overwrites only that date's three outputs. To backfill a missed run, set ``answers_through``
    to exclude responses fetched after that UTC day. Returns the report.

    Each stage reads the stored output of the previous one, and only the report is stored in plaintext. A file that
    cannot be decrypted fails the run rather than producing an incomplete report.
    """
    answers = diagnose_latest_answers(
        read_log_through(spark, data_dir, answers_through)
    )
    roster = run_saved_query(spark, data_dir, FULL_ROSTER)
    folder = resolve_job_folder(spark, folder, "monthly_run")
    with monthly_stages(roster, folder, run_date) as (snapshot, store):
        results = build_check_results(snapshot, answers, _cause=ERROR_CAUSE_EXPR)
        store.write_counted(results, plan_shards(snapshot, shard_count))
    return write_report(
        store.read(with_exprs(results.drop("_cause"), shard="0").schema),
        folder,
        run_date,
    )


@contextmanager
def monthly_stages(
    roster: DataFrame, folder: str, run_date: date, row_count: int | None = None
) -> Iterator[tuple[DataFrame, ShardStore]]:
    """Write an encrypted snapshot to the run date's subfolder, then yield its reloaded rows and the shard store.

    Pass ``row_count``, if known, to avoid an extra scan to count the roster.
    """
    spark = roster.sparkSession
    run_folder = f"{folder}/{run_date:%Y_%m_%d}"
    encrypted_snapshot = get_encrypted_snapshot(spark, run_folder)
    encrypted_snapshot.write(roster, roster.count() if row_count is None else row_count)
    with cached(encrypted_snapshot.read(roster.schema)) as snapshot:
        yield snapshot, ShardStore(
            spark, run_folder, run_date, get_encryption_key(spark)
        )


def compliance_check_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    sample_rows: int = 50,
) -> DataFrame:
    """Run a trial check: write the roster as plaintext CSV, then look up its first ``sample_rows`` rows as is.

    Validation and reconciliation are skipped, so the results show what the registry itself reports for those rows.
    """
    folder = resolve_job_folder(spark, folder, "compliance_check_sample")
    extract_roster(spark, data_dir, folder=folder)
    sample = take_first_rows(read_roster(spark, data_dir), sample_rows)
    answers = registry_answers(spark, data_dir, wanted=sample)
    results = checkpoint_to_workspace(
        build_check_results(sample, answers, TRIAL_POLICY).withColumnRenamed(
            "remarks", "remark"
        )
    )
    PlainCsv(spark, folder, "checked_sample").write(results)
    return results


def compliance_check_sealed(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    archive_folder: str | None = None,
) -> DataFrame:
    """Check every encrypted roster in the archive against the latest registry responses, storing no plaintext.

    Each roster's results are written with all columns to the ``sealed_results`` table as encrypted CSV, split into
    parts if large. Rosters that cannot be decrypted or parsed, or that have an invalid car type, are quarantined.
    Returns the stored records.
    """
    folder = resolve_job_folder(spark, folder, "compliance_check_sealed")
    key = get_encryption_key(spark)
    columns = [*ROSTER_COLUMNS, "expiry", "remarks"]
    answers = registry_answers(spark, data_dir)
    encrypted_files = read_runs(spark, data_dir, archive_folder, shards=False)
    parsed_files = parse_encrypted_csv_files(
        encrypted_files.select("file_path", "token"), key
    )
    with cached(require_integers(parsed_files, ["car_type"])) as roster_files:
        roster_rows = csv_records(
            roster_files, columns, integers=["car_type"], header_rows=True, others=True
        )
        checked_rows = check(roster_rows.drop("expiry", "remarks"), answers)
        part_offset_expr = f"coalesce((record_no - 1) DIV {ROWS_PER_ENCRYPTED_FILE}, 0) * {ROWS_PER_ENCRYPTED_FILE}"
        rows_with_offset = with_exprs(checked_rows, records_before=part_offset_expr)
        csv_parts = format_csv_files(
            rows_with_offset,
            ["file_path", "records_before"],
            "record_no",
            columns,
            others=True,
        )
        stored_parts = write_run_table(
            encrypt_column(csv_parts, "csv_text", key).drop("csv_text"),
            folder,
            "sealed_results",
        )
        write_quarantine(
            roster_files.filter(IS_REJECTED).select("file_path", "problem"), folder
        )
    records = csv_records(
        parse_encrypted_csv_files(stored_parts, key),
        columns,
        integers=["car_type"],
        keep_null_marks=True,
    )
    return records.selectExpr(
        "file_path",
        "records_before + record_no AS record_no",
        "driver_id",
        *CHECKED_COLUMNS,
        "expiry",
        "remarks",
    )


def build_check_results(
    roster: DataFrame,
    answers: DataFrame,
    policy: Policy = STANDARD_POLICY,
    **extra_exprs: str,
) -> DataFrame:
    """Check the roster and return all of its columns, regardless of name, followed by ``expiry`` and ``remarks``.

    ``extra_exprs`` adds columns from SQL expressions over the checked rows, which include the ``answers`` columns.
    """
    return apply_check(roster, lambda df: check(df, answers, policy), **extra_exprs)


def apply_check(
    roster: DataFrame, check_fn: Callable[[DataFrame], DataFrame], **extra_exprs: str
) -> DataFrame:
    """Like ``build_check_results``, for any ``check_fn``. Extra roster columns are isolated in a struct while it runs."""
    extras_struct = F.struct(
        *(
            column_named(name)
            for name in roster.columns
            if name not in _DECLARED_COLUMNS
        )
    )
    checked_rows = with_exprs(
        check_fn(roster.select(*_DECLARED_COLUMNS, extras_struct.alias("extras"))),
        **extra_exprs,
    )
    return checked_rows.select(
        *_DECLARED_COLUMNS, "extras.*", "expiry", "remarks", *extra_exprs
    )


def build_portal_results(
    roster: DataFrame, answers: DataFrame, policy: Policy
) -> DataFrame:
    """Like ``build_check_results``, but add ``source`` and put the result columns right after ``vl_expiry_date``."""
    results = with_exprs(
        build_check_results(roster, answers, policy), source=f"'{PORTAL_SOURCE}'"
    )
    columns = list(map(column_named, roster.columns))
    insert_index = roster.columns.index("vl_expiry_date") + 1
    return results.select(
        *columns[:insert_index], "expiry", "source", "remarks", *columns[insert_index:]
    )


def _open_roster(
    spark: SparkSession, data_dir: str, folder: str, from_snapshot: bool
) -> AbstractContextManager[DataFrame]:
    """Open the roster, caching a decrypted snapshot during the check because shard planning takes several passes."""
    if from_snapshot:
        snapshot = get_encrypted_snapshot(spark, folder)
        return cached(snapshot.read(_build_read_schema(*snapshot.columns())))
    return nullcontext(read_roster(spark, data_dir))


def _build_read_schema(*columns: str) -> StructType:
    """Build the read schema for these columns of a stored snapshot or shard. Unknown columns default to string."""
    known_fields = {field.name: field for field in StructType.fromDDL(_STORED_SCHEMA)}
    return StructType(
        [
            known_fields.get(column) or StructField(column, StringType())
            for column in columns
        ]
    )
