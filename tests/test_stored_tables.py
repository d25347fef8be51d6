"""Tests that persisted tables stay correct after failures, reruns and late-arriving data."""

from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from roadworthy.plans.changes import incremental_recheck, roster_upsert
from roadworthy.plans.expiries import expiry_writeback
from roadworthy.plans.inputs import load_checked_roster
from roadworthy.plans.months import monthly_verdict_backfill
from roadworthy.plans.response_log import compact_response_log
from roadworthy.sources import keyed_table, whole_table
from roadworthy.sources.keyed_table import KeyedTable
from roadworthy.sources.whole_table import SnapshotTable
from tests.support.examples import account, make_response_body, response
from tests.support.tables import (
    append_rows,
    assert_same_records,
    assert_same_rows,
    read_rows,
    collect_rows,
    write_tables,
)


def fail_before_commit_marker(monkeypatch, folder_name):
    """Inject a failure after a version's data files are written but before its commit marker is."""
    write_marker = keyed_table.write_marker

    def write_marker_or_fail(spark, location):
        if folder_name in location:
            raise RuntimeError("stopped on purpose")
        write_marker(spark, location)

    for module in (keyed_table, whole_table):
        monkeypatch.setattr(module, "write_marker", write_marker_or_fail)
    return pytest.raises(RuntimeError, match="on purpose")


def test_keyed_table_upserts_and_deletes_match_dict_semantics(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MERGES_PER_REWRITE", 3)
    rng, expected, history = Random(1), {}, []
    for step in range(7):
        keys = rng.sample(range(10), 6)
        upserts_df = spark.createDataFrame(
            [(key, step) for key in keys[:4]], "key int, value int"
        )
        deletes_df = spark.createDataFrame([(key,) for key in keys[4:]], "key int")
        table = KeyedTable(spark, tmp_path, "table", ["key"])
        table.merge(upserts_df, deletes_df)
        expected = {
            key: value for key, value in expected.items() if key not in keys
        } | dict.fromkeys(keys[:4], step)
        history.append(sorted(expected.items()))
        assert sorted(table.read().collect()) == history[-1]
    assert sorted(table.read(as_of=4).collect()) == history[4]
    active_folders = {
        Path(urlparse(file).path).parent for file in table.read().inputFiles()
    }
    assert (
        set(map(Path, table.superseded_folders()))
        == set(tmp_path.glob("table/*/part=*")) - active_folders
        != set()
    )
    assert max(Counter(folder.name for folder in active_folders).values()) <= 3


def test_merge_compacts_only_repeatedly_updated_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MERGES_PER_REWRITE", 2)
    table = KeyedTable(spark, tmp_path, "table", ["id"])
    table.replace(spark.range(100).selectExpr("id", "0 AS value"))
    for value in (1, 2):
        table.merge(spark.sql(f"SELECT 7L AS id, {value} AS value"))
    assert [
        len(list(tmp_path.glob(f"table/table_version={version}/part=*")))
        for version in range(3)
    ] == [8, 1, 1]
    assert len(table.read().inputFiles()) == 8
    assert dict(table.read().collect()) == dict.fromkeys(range(100), 0) | {7: 2}


def test_version_is_written_once_and_failed_write_is_not_committed(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "table", ["id"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.merge(spark.range(3), version=5)
    table.merge(spark.range(9), version=5)
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr(
                "IF(id < 99, id, raise_error('on purpose')) AS id"
            )
        )
    assert (table.version, table.read().count()) == (5, 3)


@pytest.mark.parametrize(
    ("job", "stored"),
    [
        (roster_upsert, "accounts/table_version=1"),
        (expiry_writeback, "corrected_roster/table_version=1"),
        (compact_response_log, "compacted_log/table_version=0"),
    ],
)
def test_batch_job_writes_full_unpartitioned_snapshot(
    spark, awkward, tmp_path, job, stored
):
    result_count = job(spark, awkward.data_dir, folder=tmp_path).count()
    assert not any(
        path.is_dir() or path.suffix == ".json"
        for path in (tmp_path / stored).iterdir()
    )
    assert (
        sum(not row.get("deleted") for row in read_rows(tmp_path / stored))
        == result_count
    )


def test_snapshot_table_merges_into_existing_partitioned_table(spark, tmp_path):
    for start in (0, 2):
        KeyedTable(spark, tmp_path, "table", ["id"]).merge(
            spark.range(start, start + 2).selectExpr("id", "0 AS value")
        )
    SnapshotTable(spark, tmp_path, "table", ["id"]).merge(
        spark.range(3, 5).selectExpr("id", "1 AS value")
    )
    rows = SnapshotTable(spark, tmp_path, "table", ["id"]).read().collect()
    assert sorted(rows) == [(0, 0), (1, 0), (2, 0), (3, 1), (4, 1)]


def test_roster_upsert_handles_late_changes_replays_and_failures(
    spark, awkward, tmp_path, monkeypatch
):
    changes = awkward.changes()
    folder = tmp_path / "job"
    newer_changes_dir = write_tables(
        tmp_path / "data",
        drivers=awkward.table("drivers"),
        roster_changes=changes[150:],
    )
    rows_before_failure = collect_rows(
        roster_upsert(spark, newer_changes_dir, folder=folder)
    )

    with monkeypatch.context() as patch, fail_before_commit_marker(patch, "accounts"):
        roster_upsert(spark, awkward.data_dir, folder=folder)
    stored_df = (
        SnapshotTable(spark, folder, "accounts", ["driver_id"])
        .read()
        .filter("NOT deleted")
    )
    assert_same_rows(
        stored_df.selectExpr("driver_id", "nric", "change_id AS last_change_id"),
        rows_before_failure,
    )

    assert_same_rows(
        roster_upsert(spark, awkward.data_dir, folder=folder), awkward.roster_upsert()
    )
    null_key_rows = [
        row for row in awkward.table("drivers") if row["driver_id"] is None
    ]
    assert_same_records(read_rows(folder / "quarantine"), null_key_rows, ["row_id"])


def test_incremental_recheck_is_idempotent_after_failure_or_rerun(
    spark, awkward, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, fail_before_commit_marker(
        patch, "account_verdicts/table_version=2"
    ):
        incremental_recheck(spark, awkward.data_dir, folder=tmp_path)
    for _ in range(2):
        assert_same_rows(
            incremental_recheck(spark, awkward.data_dir, folder=tmp_path),
            awkward.incremental_recheck(),
        )


def test_incremental_recheck_processes_only_affected_accounts(spark, tmp_path):
    first_update_at = datetime(2026, 6, 20, tzinfo=UTC)
    roster = [account(row_id=i, driver_id=i, nric=f"S000000{i}A") for i in range(1, 5)]
    responses = [response(i, nric=f"S000000{i}A") for i in range(1, 5)]
    responses.append(
        response(9, first_update_at, make_response_body("Revoked"), nric="S0000002A")
    )
    change_to_existing_identity = account(
        driver_id=3,
        change_id=1,
        change_kind="update",
        changed_at=first_update_at,
        stored_at=first_update_at,
    )
    data_dir = write_tables(
        tmp_path / "data",
        drivers=roster,
        registry_responses=responses,
        roster_changes=[change_to_existing_identity],
    )
    result = collect_rows(incremental_recheck(spark, data_dir, folder=tmp_path))
    assert {row["driver_id"]: row["effect"] for row in result} == {
        1: "kept",
        2: "updated",
        3: "kept",
        4: "kept",
    }
    assert sorted(
        row["driver_id"]
        for row in read_rows(tmp_path / "account_verdicts/table_version=2")
    ) == [2, 3]

    second_update_at = datetime(2026, 6, 25, tzinfo=UTC)
    append_rows(
        data_dir,
        "registry_responses",
        [
            response(
                10, second_update_at, make_response_body("Suspended"), nric="S0000004A"
            )
        ],
    )
    result = collect_rows(
        incremental_recheck(
            spark, data_dir, folder=tmp_path, cutoff=second_update_at.date()
        )
    )
    assert {row["driver_id"]: row["remarks"] for row in result} == {
        1: None,
        2: "Revoked",
        3: None,
        4: "Suspended",
    }
    assert [
        row["driver_id"]
        for row in read_rows(tmp_path / "account_verdicts/table_version=3")
    ] == [4]


def test_expiry_writeback_logs_corrections_and_is_idempotent(spark, awkward, tmp_path):
    expiry_writeback(spark, awkward.data_dir, folder=tmp_path)
    expected = list(awkward.expiry_writeback())
    columns = ["row_id", "previous_expiry_date", "vl_expiry_date"]
    assert_same_records(
        read_rows(tmp_path / "corrections"),
        [row for row in expected if row["corrected"]],
        columns,
    )
    expected_on_rerun = [
        row | {"previous_expiry_date": row["vl_expiry_date"], "corrected": False}
        for row in expected
    ]
    assert_same_rows(
        expiry_writeback(spark, awkward.data_dir, folder=tmp_path), expected_on_rerun
    )


def test_log_compaction_preserves_verdicts(spark, awkward, tmp_path):
    log = collect_rows(compact_response_log(spark, awkward.data_dir))
    data_dir = write_tables(
        tmp_path, drivers=awkward.table("drivers"), registry_responses=log
    )
    assert_same_rows(
        load_checked_roster(spark, data_dir).select("row_id", "expiry", "remarks"),
        awkward.compliance_check(),
    )


def test_single_month_backfill_leaves_other_partitions_unchanged(
    spark, awkward, tmp_path
):
    monthly_verdict_backfill(spark, awkward.data_dir, folder=tmp_path)
    active_files_glob = "monthly_verdicts/check_month=*/*.parquet"
    files_before = set(tmp_path.glob(active_files_glob))
    march_df = monthly_verdict_backfill(
        spark, awkward.data_dir, folder=tmp_path, run_date=date(2026, 3, 31), months=1
    )
    assert_same_rows(
        march_df,
        [
            row
            for row in awkward.monthly_verdict_backfill()
            if row["check_month"].month == 3
        ],
    )
    assert {
        path.parent.name
        for path in files_before ^ set(tmp_path.glob(active_files_glob))
    } == {"check_month=2026-03-01"}
    assert {path.name for path in files_before} < {
        path.name for path in tmp_path.rglob("*.parquet")
    }
