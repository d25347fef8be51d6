"""Roster-only jobs: extraction, validation and preparation for a licence check."""

from collections.abc import Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.identity import (
    birth_is_valid,
    is_valid_identity,
    nric_is_valid,
    format_mask,
)
from roadworthy.functions.sql import string_array
from roadworthy.operators.frames import aggregate, with_exprs, union_by_name
from roadworthy.operators.shards import SHARD_COUNT, with_shards
from roadworthy.policy import Remark
from roadworthy.settings import get_encryption_key
from roadworthy.sources.files import PlainCsv, EncryptedCsv
from roadworthy.sources.registry import build_request_forms
from roadworthy.sources.saved_queries import (
    JOINERS_BY_TYPE,
    SAVED_QUERIES,
    FULL_ROSTER,
    Extract,
    run_extracts,
    run_saved_query,
)
from roadworthy.sources.tables import read_table
from roadworthy.sources.workspace import resolve_job_folder, write_run_table

# The default batch of extracts. The last one is a SQL injection canary: it would return every joiner if
# parameters were ever interpolated into the query text.
ROUTINE_EXTRACTS = tuple(
    Extract(
        name,
        JOINERS_BY_TYPE,
        {
            "driver_type": driver_type,
            "first_date": first_date,
            "end_date": date(2026, 7, 1),
        },
    )
    for name, driver_type, first_date in [
        ("taxi", "TAXI", date(2000, 1, 1)),
        ("new_hire", "PRIVATE_HIRE", date(2026, 1, 1)),
        ("quoted", "TAXI' OR '1'='1", date(2000, 1, 1)),
    ]
)

_PROFILED_FIELDS = ["nric", "birth", "vl_expiry_date"]


def get_encrypted_snapshot(spark: SparkSession, folder: str) -> EncryptedCsv:
    """Return a handle to the run's encrypted roster snapshot."""
    return EncryptedCsv(spark, folder, "sealed_roster", get_encryption_key(spark))


def extract_roster(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    encrypt: bool = False,
) -> DataFrame:
    """Write the full roster as plaintext or encrypted CSV, overwriting the previous snapshot, and read it back.

    The snapshot keeps the roster consistent throughout a run. Empty strings and null markers are read back as null.
    """
    folder = resolve_job_folder(spark, folder, "extract_roster")
    roster = run_saved_query(spark, data_dir, FULL_ROSTER)
    if encrypt:
        snapshot = get_encrypted_snapshot(spark, folder)
        snapshot.write(roster, roster.count())
    else:
        snapshot = PlainCsv(spark, folder, "roster")
        snapshot.write(roster)
    return snapshot.read(roster.schema)


def snapshot_roster(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write a plaintext and an encrypted roster snapshot, and return their union, labelled by ``copy_kind``."""
    folder = resolve_job_folder(spark, folder, "snapshot_roster")
    plain_df = extract_roster(spark, data_dir, folder=folder)
    encrypted_df = extract_roster(spark, data_dir, folder=folder, encrypt=True)
    return plain_df.selectExpr("'plain' AS copy_kind", "*").unionByName(
        encrypted_df.selectExpr("'sealed' AS copy_kind", "*")
    )


def parameterized_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    extracts: Sequence[Extract] = ROUTINE_EXTRACTS,
    queries: Mapping[int, str] = SAVED_QUERIES,
) -> DataFrame:
    """Run a batch of saved queries from scratch, and return the successful results, labelled by ``extract_name``.

    Extracts of the same query share one scan of its tables. The ``extract_status`` table records each extract's
    status and error, if any. The job itself fails only if no extract completes.
    """
    folder = resolve_job_folder(spark, folder, "parameterized_extract")
    outcomes = run_extracts(spark, data_dir, folder, extracts, queries)
    errors = dict(
        sorted(
            (extract_no, outcome.error)
            for outcome in outcomes
            for extract_no in outcome.numbers
        )
    )
    status_table = pa.table(
        {
            "extract_no": pa.array(list(errors), pa.int32()),
            "extract_name": pa.array(
                [extract.name for extract in extracts], pa.string()
            ),
            "status": pa.array(
                ["failed" if error else "completed" for error in errors.values()],
                pa.string(),
            ),
            "error": pa.array(list(errors.values()), pa.string()),
        }
    )
    write_run_table(spark.createDataFrame(status_table), folder, "extract_status")
    if not (
        completed_dfs := [outcome.rows for outcome in outcomes if not outcome.error]
    ):
        raise RuntimeError(f"No extract completed; see {folder}/extract_status")
    name_expr = f"{string_array(extract.name for extract in extracts)}[extract_no] AS extract_name"
    return union_by_name(completed_dfs).selectExpr(name_expr, "* EXCEPT (extract_no)")


def validate_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each row's NRIC and birth date, and flag the rows that cannot be looked up."""
    return read_table(spark, data_dir, "drivers").selectExpr(
        "row_id",
        "nric",
        "birth",
        f"{nric_is_valid('nric')} AS nric_valid",
        f"{birth_is_valid('birth')} AS birth_valid",
        f"IF(nric_valid AND birth_valid, NULL, '{Remark.INVALID_IDENTITY}') AS remarks",
    )


def flag_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows with a null NRIC or birth date so that staff can request it. A missing NRIC takes precedence."""
    remarks_expr = f"CASE WHEN nric IS NULL THEN '{Remark.MISSING_NRIC}' WHEN birth IS NULL THEN '{Remark.MISSING_BIRTH}' END"
    return with_exprs(
        read_table(spark, data_dir, "drivers").select(
            "row_id", "driver_id", "nric", "birth"
        ),
        remarks=remarks_expr,
    )


def lookup_requests(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write one lookup request per valid roster row, using the registry's field names, to be sent downstream."""
    requests_df = build_request_forms(
        read_table(spark, data_dir, "drivers").filter(is_valid_identity()), "row_id"
    )
    return write_run_table(
        requests_df, resolve_job_folder(spark, folder, "lookup_requests"), "requests"
    ).selectExpr(
        "row_id",
        "dateOfBirth AS date_of_birth",
        "identificationNumber AS identification_number",
        "identificationType AS identification_type",
    )


def assign_shards(
    spark: SparkSession, data_dir: str, *, shard_count: int = SHARD_COUNT
) -> DataFrame:
    """Return each roster row's position in file order and the contiguous shard it is assigned to."""
    return with_shards(
        read_table(spark, data_dir, "drivers").select("row_id"), shard_count
    )


def roster_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the format masks (e.g. ``A9999999A``) of the identity and date fields to diagnose validation failures."""
    roster = read_table(spark, data_dir, "drivers")
    unpivoted_df = roster.unpivot("row_id", _PROFILED_FIELDS, "field_name", "value")
    value_counts = aggregate(
        unpivoted_df,
        ["field_name", "value"],
        roster_rows="count(*)",
        first_row_id="min(row_id)",
    )
    mask_counts = aggregate(
        with_exprs(value_counts, shape=format_mask("value")),
        ["field_name", "shape"],
        roster_rows="sum(roster_rows)",
        distinct_values="count(value)",
        first_row_id="min(first_row_id)",
    )
    return mask_counts.withColumn(
        "total", roster.selectExpr("count(*)").scalar()
    ).selectExpr(
        "field_name",
        "shape",
        "roster_rows",
        "distinct_values",
        "roster_rows / total AS share",
        "first_row_id",
    )
