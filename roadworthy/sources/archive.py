"""Naming conventions, file discovery and readers for the encrypted archive of past runs.

The first path segment is the run name. A run contains its roster, ``drivers.csv``, and its result shards at any
depth, named like ``licence_check_Mar_7.csv``. When the archive is a folder, the snapshots and shards written by this
library's checks are also included.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.functions.sql import literal
from roadworthy.operators.frames import with_exprs
from roadworthy.sources.files import extract_tokens, find_files, read_files
from roadworthy.sources.tables import ROSTER_COLUMNS, read_table

SHARD_COLUMNS = (*ROSTER_COLUMNS, "expiry", "source", "remarks")

# The composite key that identifies a record within an archived run.
RECORD_KEY = ("driver_id", "nric", "birth")

_ROSTER_PATH_PATTERN = r"(?:\A|/)drivers\.csv\z"
_SHARD_PATH_PATTERN = r"(?:\A|/)licence_check[^/]*\.csv\z"
_SHARD_NUMBER_PATTERN = r"_([0-9]+)\.csv\z"
_STORED_ROSTER_PATH_PATTERN = r"(?:\A|/)sealed_roster/part-[^/]*\z"
_STORED_SHARD_PATH_PATTERN = (
    r"(?:\A|/month=\w+/|\Amonth=\w+/)shard=([0-9]+)/part-[^/]*\z"
)

# Matches other job output in the folder, which does not belong to any run.
_JOB_OUTPUT_PATTERN = r"\A(?:report/report_date=|roster/part-|[^/]*/run=[0-9]+/)|(?:\A|/)_(?:staged|replaced)/"

# Matches a snapshot or shard outside any run folder, capturing the shard's month if its path has one.
_TOP_LEVEL_RUN_PATTERN = r"\A(?:sealed_roster/|(?:(?:shards/)?month=(\w+)/)?shard=)"

# SQL expressions over the ``file_path`` column of a file listing.
RUN_NAME_EXPR = "substring_index(file_path, '/', 1)"
IS_SHARD = f"file_path RLIKE {literal(_SHARD_PATH_PATTERN)}"
SHARD_NUMBER_EXPR = (
    f"try_cast(regexp_extract(file_path, {literal(_SHARD_NUMBER_PATTERN)}, 1) AS int)"
)


def read_archive(
    spark: SparkSession,
    data_dir: str,
    archive_folder: str | None,
    path_pattern: str = "",
) -> DataFrame:
    """Read the encrypted files matching a path pattern, recursively from ``archive_folder`` or else from the table."""
    if archive_folder is not None:
        return extract_tokens(read_files(spark, archive_folder, path_pattern))
    return read_table(spark, data_dir, "sealed_files").filter(
        f"file_path RLIKE {literal(path_pattern)}"
    )


def read_runs(
    spark: SparkSession,
    data_dir: str,
    archive_folder: str | None,
    *,
    rosters: bool = True,
    shards: bool = True,
) -> DataFrame:
    """Read the runs' encrypted rosters, shards or both, adding ``run_name``, ``is_shard`` and the ``shard`` number."""
    from_folder = archive_folder is not None
    roster_pattern = (
        f"{_ROSTER_PATH_PATTERN}|{_STORED_ROSTER_PATH_PATTERN}"
        if from_folder
        else _ROSTER_PATH_PATTERN
    )
    shard_pattern = (
        f"{_SHARD_PATH_PATTERN}|{_STORED_SHARD_PATH_PATTERN}"
        if from_folder
        else _SHARD_PATH_PATTERN
    )
    files = read_archive(
        spark,
        data_dir,
        archive_folder,
        "|".join([roster_pattern] * rosters + [shard_pattern] * shards),
    )
    stored_shard_expr = f"try_cast(regexp_extract(file_path, {literal(_STORED_SHARD_PATH_PATTERN)}, 1) AS int)"
    return with_exprs(
        _with_run_names(files, from_folder),
        is_shard=f"file_path RLIKE {literal(shard_pattern)}",
        shard=f"coalesce({SHARD_NUMBER_EXPR}, {stored_shard_expr})",
    )


def list_run_names(
    spark: SparkSession, data_dir: str, archive_folder: str | None
) -> DataFrame:
    """Return the distinct ``run_name`` of every run that has at least one file."""
    if archive_folder is None:
        files = read_table(spark, data_dir, "sealed_files")
    else:
        run_file_pattern = literal(f"{_ROSTER_PATH_PATTERN}|{_SHARD_PATH_PATTERN}")
        job_output_pattern = literal(_JOB_OUTPUT_PATTERN)
        files = find_files(spark, archive_folder, "").filter(
            f"file_path RLIKE {run_file_pattern} OR NOT file_path RLIKE {job_output_pattern}"
        )
    return (
        _with_run_names(files, archive_folder is not None).select("run_name").distinct()
    )


def _with_run_names(files: DataFrame, from_folder: bool) -> DataFrame:
    """Add ``run_name`` to each file. A check run step by step writes to the top level of its folder. In that layout
    each month is a run, and the single snapshot belongs to the most recently written month.
    """
    if not from_folder:
        return with_exprs(files, run_name=RUN_NAME_EXPR)
    month_expr = (
        f"nullif(regexp_extract(file_path, {literal(_TOP_LEVEL_RUN_PATTERN)}, 1), '')"
    )
    latest_month = files.filter(f"{month_expr} IS NOT NULL").selectExpr(
        f"max_by({month_expr}, struct(modified_at, file_path))"
    )
    top_level_run_name = F.coalesce(
        F.expr(month_expr), latest_month.scalar(), F.lit("")
    )
    is_top_level = F.col("file_path").rlike(_TOP_LEVEL_RUN_PATTERN)
    return files.withColumn(
        "run_name",
        F.when(is_top_level, top_level_run_name).otherwise(F.expr(RUN_NAME_EXPR)),
    )
