"""Jobs for a roster stored as a single CSV file, the format that external tools produce and consume.

The file can be any size. It is encrypted as a single Fernet token unless the job is run with ``plain=True``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.sql import literal
from roadworthy.operators.csv_files import OTHER_COLUMNS
from roadworthy.operators.frames import cached
from roadworthy.operators.headings import heading_types, blocks_to_typed_records
from roadworthy.operators.shards import SHARD_COUNT, ShardPlan
from roadworthy.plans.checks import build_check_results, build_portal_results
from roadworthy.plans.inputs import portal_answers, registry_answers
from roadworthy.policy import PORTAL_POLICY
from roadworthy.settings import RUN_DATE, get_encryption_key
from roadworthy.sources.large_csv import LargeCsv, write_csv
from roadworthy.sources.large_file import SplitConfig, LargeFile
from roadworthy.sources.large_token import LargeToken
from roadworthy.sources.shard_store import ShardStore
from roadworthy.sources.tables import CHECKED_COLUMNS, ROSTER_COLUMNS, read_roster
from roadworthy.sources.workspace import resolve_job_folder, write_run_table

ROSTER_FILE = "drivers.csv"

_RESULT_COLUMNS = (*ROSTER_COLUMNS, "expiry", "remarks")


def large_sealed_roster(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    run_date: date = RUN_DATE,
    plain: bool = False,
    cutting: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Write the roster to a single ``drivers.csv``, ordered by ``row_id``, and run ``check_roster_file`` on it."""
    folder = resolve_job_folder(spark, folder, "large_sealed_roster")
    roster = read_roster(spark, data_dir, extra_columns=False)
    write_csv(
        _open(spark, f"{folder}/{ROSTER_FILE}", plain, cutting),
        roster,
        ROSTER_COLUMNS,
        "row_id",
    )
    return check_roster_file(
        spark, data_dir, folder=folder, run_date=run_date, plain=plain, cutting=cutting
    )


def check_roster_file(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    roster_file: str | None = None,
    run_date: date = RUN_DATE,
    shard_count: int = SHARD_COUNT,
    plain: bool = False,
    cutting: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Check a single-file roster, by default the folder's ``drivers.csv``, and write the results as encrypted shards.

    The job fails with no output if the token cannot be decrypted, or if the file is malformed, has an invalid car
    type or lacks a column that verdicts depend on. Extra columns are passed through to the shards under their own names.
    Returns every record with its ``record_no``, its ``byte_offset`` in the plaintext and the ``token_length``.
    """
    folder = resolve_job_folder(spark, folder, "check_roster_file")
    file = _open(spark, roster_file or f"{folder}/{ROSTER_FILE}", plain, cutting)
    roster_csv = LargeCsv(file)
    results = build_check_results(
        _read_roster_range(roster_csv), registry_answers(spark, data_dir)
    )

    store = ShardStore(spark, folder, run_date, get_encryption_key(spark))
    store.write(results, ShardPlan.of_numbered(roster_csv.line_count - 1, shard_count))
    token_length_expr = (
        f"CAST({literal(None if plain else file.length)} AS bigint) AS token_length"
    )
    stored_df = store.read(results.drop(OTHER_COLUMNS).schema)
    return stored_df.selectExpr(
        "row_id AS record_no", "byte_offset", *_RESULT_COLUMNS, token_length_expr
    )


def check_roster_file_shard(
    spark: SparkSession,
    data_dir: str,
    *,
    shard: int = 7,
    folder: str | None = None,
    roster_file: str | None = None,
    run_date: date = RUN_DATE,
    shard_count: int = SHARD_COUNT,
    portal: bool = False,
    spans: bool = False,
    plain: bool = False,
    cutting: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Run or rerun one shard of ``check_roster_file``, leaving the other shards' stored results unchanged.

    The whole token is authenticated and its records are counted, but only the shard's range is parsed, and only the
    answers for its identities are shuffled. A bad record therefore fails only its own shard. With ``portal``, answers
    come from the saved portal pages. Returns the shard's records, or no rows if it starts past the end of the roster.
    """
    if not 0 <= shard < shard_count:
        raise ValueError(f"Shards are numbered from 0 to {shard_count - 1}")
    folder = resolve_job_folder(spark, folder, "check_roster_file_shard")
    roster_csv = LargeCsv(
        _open(spark, roster_file or f"{folder}/{ROSTER_FILE}", plain, cutting)
    )
    plan = ShardPlan.of_numbered(max(roster_csv.line_count - 1, 0), shard_count)
    store = ShardStore(spark, folder, run_date, get_encryption_key(spark))
    with cached(
        _read_roster_range(
            roster_csv, shard * plan.shard_size + 1, (shard + 1) * plan.shard_size
        )
    ) as shard_df:
        if portal:
            results = build_portal_results(
                shard_df,
                portal_answers(spark, data_dir, wanted=shard_df, spans=spans),
                PORTAL_POLICY,
            )
        else:
            results = build_check_results(
                shard_df, registry_answers(spark, data_dir, wanted=shard_df)
            )
        store.write_shard(results, plan, shard)
    stored_df = store.read(plan.label(results.drop(OTHER_COLUMNS)).schema, shard)
    return stored_df.selectExpr(
        "row_id AS record_no", "shard", "byte_offset", *_RESULT_COLUMNS
    )


def load_csv_file(
    spark: SparkSession,
    csv_file: str,
    *,
    folder: str | None = None,
    plain: bool = False,
    cutting: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Load a CSV file of any size and with any columns, inferring its schema. Takes a file path, not a data folder.

    This is ``csv_load_inferred`` for a file too large for a single task. Each ``record`` is a VARIANT object whose
    fields have the narrowest type that fits their column across the whole file, without sampling. The inferred types
    are written to the ``heading_types`` table. Nothing else is stored, so values from an encrypted file are never
    written in plaintext. The job fails with no output if the token cannot be decrypted or the file is malformed.
    """
    blocks = LargeCsv(_open(spark, csv_file, plain, cutting)).blocks()
    folder = resolve_job_folder(spark, folder, "load_csv_file")
    column_types = write_run_table(
        heading_types(blocks).drop("files"), folder, "heading_types"
    )
    return blocks_to_typed_records(blocks, column_types).selectExpr(
        "records_before + record_no AS record_no", "record"
    )


def _read_roster_range(
    roster_csv: LargeCsv, first: int = 1, last: int | None = None
) -> DataFrame:
    """Read a range of records as roster rows, with the record number as ``row_id``. Drops earlier check results."""
    if missing_columns := [
        column for column in CHECKED_COLUMNS if column not in roster_csv.header
    ]:
        raise ValueError(f"The roster has no column {', '.join(missing_columns)}")
    has_extra_columns = not set(roster_csv.header) <= set(_RESULT_COLUMNS)
    records = roster_csv.records(
        _RESULT_COLUMNS,
        integers=["car_type"],
        others=has_extra_columns,
        first=first,
        last=last,
    )
    return records.drop("expiry", "remarks").withColumnRenamed("record_no", "row_id")


def _open(
    spark: SparkSession, path: str, plain: bool, cutting: SplitConfig
) -> LargeFile:
    return (
        LargeFile(spark, path, cutting)
        if plain
        else LargeToken(spark, path, get_encryption_key(spark), cutting)
    )
