"""Schemas and readers for the input tables: Parquet files or folders named ``<table>.parquet`` in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.operators.frames import column_named, make_unique_names
from roadworthy.sources.workspace import glob_escaped

ROSTER_TYPES = {
    "driver_id": "bigint",
    "driver_name": "string",
    "nric": "string",
    "birth": "string",
    "type": "string",
    "car_type": "bigint",
    "vl_expiry_date": "string",
    "phone": "string",
    "joined_on": "date",
}
ROSTER_COLUMNS = tuple(ROSTER_TYPES)
ROSTER_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ROSTER_TYPES.items()
)

# Roster columns that determine a check result.
CHECKED_COLUMNS = ("nric", "birth", "type", "car_type", "vl_expiry_date")

# Reserved names for columns added by checks and their writers. Conflicting roster columns are renamed.
_ADDED_COLUMNS = (
    "expiry",
    "source",
    "remark",
    "remarks",
    "shard",
    "attempt",
    "report_date",
    "copy_kind",
)
_WRITER_COLUMNS = ("_file", "_task", "_cause")

SCHEMAS = {
    "drivers": f"row_id bigint, {ROSTER_SCHEMA}",
    "registry_responses": (
        "response_id bigint, nric string, birth string, fetched_at timestamp, stored_at timestamp, "
        "http_status int, latency_ms int, body string"
    ),
    "portal_pages": "capture_id bigint, nric string, birth string, fetched_at timestamp, html string",
    "roster_changes": (
        f"change_id bigint, change_kind string, changed_at timestamp, stored_at timestamp, {ROSTER_SCHEMA}"
    ),
    "roster_files": "file_id bigint, channel string, file_name string, uploaded_at timestamp, csv_text string",
    "sealed_files": "file_path string, modified_at timestamp, token string",
    "eligibility_rules": "policy_name string, driver_type string, car_type bigint, licence_type string",
    "status_ranks": "policy_name string, licence_status string, status_rank int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{glob_escaped(data_dir)}/{name}.parquet"
    )


def read_roster(
    spark: SparkSession, data_dir: str, *, extra_columns: bool = True
) -> DataFrame:
    """Read the roster's declared columns, followed by any extra columns cast to string.

    Extra columns that collide with a reserved name get trailing underscores. A missing required column raises
    ``ValueError``, since reading it as null would silently change check results.
    """
    raw_df = spark.read.parquet(f"{glob_escaped(data_dir)}/drivers.parquet")
    present_names = {name.lower() for name in raw_df.columns}
    declared_types = {"row_id": "bigint", **ROSTER_TYPES}
    if missing := [
        name for name in ("row_id", *CHECKED_COLUMNS) if name not in present_names
    ]:
        raise ValueError(f"The roster has no column {', '.join(missing)}")
    extra_names = [
        name
        for name in raw_df.columns
        if extra_columns and name.lower() not in declared_types
    ]
    rename_map = make_unique_names(
        extra_names, [*declared_types, *_ADDED_COLUMNS, *_WRITER_COLUMNS]
    )
    cast_exprs = (
        f"CAST({name if name in present_names else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in declared_types.items()
    )
    string_columns = (
        column_named(name).cast("string").alias(new_name)
        for name, new_name in rename_map.items()
    )
    return raw_df.select(*map(F.expr, cast_exprs), *string_columns)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream a table's existing and newly arriving files with its declared schema."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches a file or a folder.
    pattern = f"{glob_escaped(data_dir)}/{{{name}.parquet}}"
    # The default maxFileAge would skip late-arriving files more than a week older than the newest file.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(SCHEMAS[name]).parquet(pattern)
