"""Helpers for reading and writing input tables without Spark, and for comparing results."""

import os
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import VariantVal

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_TIME = pa.timestamp("us", "UTC")
_ROSTER_TYPES = {
    "driver_id": _LONG,
    **dict.fromkeys(["driver_name", "nric", "birth", "type"], _TEXT),
    "car_type": _LONG,
    **dict.fromkeys(["vl_expiry_date", "phone"], _TEXT),
    "joined_on": pa.date32(),
}
_LOOKUP_TYPES = {"nric": _TEXT, "birth": _TEXT, "fetched_at": _TIME}
ROSTER_COLUMNS = list(_ROSTER_TYPES)
SCHEMAS = {
    "drivers": {"row_id": _LONG, **_ROSTER_TYPES},
    "registry_responses": {
        "response_id": _LONG,
        **_LOOKUP_TYPES,
        "stored_at": _TIME,
        "http_status": _INT,
        "latency_ms": _INT,
        "body": _TEXT,
    },
    "portal_pages": {"capture_id": _LONG, **_LOOKUP_TYPES, "html": _TEXT},
    "roster_changes": {
        "change_id": _LONG,
        "change_kind": _TEXT,
        "changed_at": _TIME,
        "stored_at": _TIME,
        **_ROSTER_TYPES,
    },
    "roster_files": {
        "file_id": _LONG,
        "channel": _TEXT,
        "file_name": _TEXT,
        "uploaded_at": _TIME,
        "csv_text": _TEXT,
    },
    "sealed_files": {"file_path": _TEXT, "modified_at": _TIME, "token": _TEXT},
    "eligibility_rules": {
        "policy_name": _TEXT,
        "driver_type": _TEXT,
        "car_type": _LONG,
        "licence_type": _TEXT,
    },
    "status_ranks": {
        "policy_name": _TEXT,
        "licence_status": _TEXT,
        "status_rank": _INT,
    },
}


def get_shared_data_dir(scale):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def append_rows(data_dir, table, rows):
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])), part_path)


def write_tables(data_dir, **tables):
    """Write all input tables, empty unless rows are given."""
    for table in SCHEMAS:
        append_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def read_rows(path):
    return pq.read_table(path).to_pylist()


def collect_rows(df):
    rows = df.toArrow().to_pylist()
    for name in (name for name, dtype in df.dtypes if dtype == "variant"):
        rows = [row | {name: VariantVal(**row[name]).toPython()} for row in rows]
    return rows


def assert_same_rows(df, expected):
    """Assert that the DataFrame's rows equal ``expected`` as multisets, comparing only the DataFrame's columns."""
    assert_same_records(collect_rows(df), expected, df.columns)


def assert_same_records(actual, expected, columns):
    actual_counts, expected_counts = (
        Counter(tuple(_to_hashable(row[name]) for name in columns) for row in rows)
        for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"{columns}\n{len(unexpected)} unexpected: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        return frozenset(
            (key, type(item), _to_hashable(item)) for key, item in value.items()
        )
    return tuple(value) if isinstance(value, list) else value
