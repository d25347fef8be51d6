"""Tests that archive import loads every file in a directory tree and repair recomputes only invalid shards."""

import os
from datetime import UTC, datetime
from pathlib import Path

import pytest

from roadworthy.plans.archive import archive_reconciliation, import_archive_folder
from roadworthy.plans.repair import repair_archived_runs
from roadworthy.plans.uploads import csv_scan_typed
from roadworthy.sources.file_tree import list_tree
from tests.support import formats
from tests.support.brute_force import build_manifest
from tests.support.fernet import KEYS, make_token, open_token
from tests.support.tables import (
    assert_same_records,
    assert_same_rows,
    read_rows,
    collect_rows,
    write_tables,
)

# Synthetic files with names that file listings tend to skip or rewrite.
EDGE_CASE_FILES = {
    "top": b"",
    "run/_SUCCESS": b"",
    "run/.state/lock": b"",
    "run/_a=1/.b/c/d/e/licence_check_Jun_0.csv": b"same",
    "run/Licence_Check_Jun_0.csv": b"same",
    "r%20n + [1]/{é}:*?\\\n.csv.gz": b"\xff\x00",
    **{f"wide/{number}/_{number}": b"%d" % number for number in range(12)},
}


def write_file_tree(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


@pytest.mark.parametrize("entries_per_turn", [1, 7, 2000])
def test_list_tree_is_independent_of_batch_size(spark, tmp_path, entries_per_turn):
    root = write_file_tree(tmp_path / "[root] 100%", EDGE_CASE_FILES)
    expected = sorted(
        (str(path.relative_to(root)), path.is_dir()) for path in Path(root).rglob("*")
    )
    os.symlink(root, f"{root}/run/loop")
    listing_df = list_tree(spark, root, entries_per_turn=entries_per_turn)
    assert sorted(listing_df.select("file_path", "is_folder").collect()) == expected


def test_import_loads_all_files_and_rerun_drops_removed_files(spark, tmp_path):
    for name, files in {"all": EDGE_CASE_FILES, "few": {"top": b"changed"}}.items():
        root = write_file_tree(tmp_path / name, files)
        assert_same_rows(
            import_archive_folder(spark, root, folder=tmp_path / "job"),
            build_manifest(files),
        )
        assert sorted(
            row["file_path"] for row in read_rows(tmp_path / "job/sealed_files.parquet")
        ) == sorted(files)
        assert all(
            Path(root, path).read_bytes() == content for path, content in files.items()
        )
    with pytest.raises(ValueError, match="outside"):
        import_archive_folder(spark, root, folder=f"{root}/job")


def test_reconciliation_reads_imported_archive(spark, datasets, tmp_path):
    tables = datasets("sf0.01")
    root = write_file_tree(
        tmp_path / "tree",
        {file["file_path"]: file["token"].encode() for file in tables.archive()},
    )
    import_archive_folder(spark, root, folder=tmp_path / "job")
    assert_same_rows(
        archive_reconciliation(spark, str(tmp_path / "job")),
        tables.archive_reconciliation(),
    )


def test_csv_scan_loads_hidden_files_and_quarantines_empty_files(spark, tmp_path):
    root = write_file_tree(
        tmp_path / "in",
        {"north/_a.csv": b"nric\nA", "north/.b.csv": b"nric\nB", "north/c.csv": b""},
    )
    loaded_df = csv_scan_typed(spark, "unused", csv_folder=root, folder=tmp_path)
    assert sorted(loaded_df.select("file_id", "nric").collect()) == [
        ("north/.b.csv", "B"),
        ("north/_a.csv", "A"),
    ]
    assert [row["file_id"] for row in read_rows(tmp_path / "quarantine")] == [
        "north/c.csv"
    ]


def test_repair_keeps_latest_valid_copy_and_reports_rejection_reasons(spark, tmp_path):
    def make_shard_token(
        remarks, ids=(1, 2), key="current", result_columns="expiry,remarks"
    ):
        records = "".join(f"north,{driver_id},NA,{remarks}\n" for driver_id in ids)
        return make_token(
            f"depot,driver_id,{result_columns}\n{records}".encode(), KEYS[key]
        )

    # Synthetic run files, ordered oldest to newest. Most are deliberately invalid.
    tokens = {
        "r/drivers.csv": make_token(b"driver_id,depot\n1,a\n2,b\n3,c\n"),
        "r/licence_check_Jan_0.csv": make_shard_token("first"),
        "r/again/licence_check_Jan_00.csv": make_shard_token("second", key="old"),
        "r/a/licence_check_Jan_0.csv": make_shard_token("x", key="next"),
        "r/b/licence_check_Jan_0.csv": make_shard_token("x", ids=(2, 1)),
        "r/c/licence_check_Jan_0.csv": make_shard_token(
            "x", result_columns="expiry,remark"
        ),
        "r/licence_check_Jan_1.csv": make_shard_token('"', ids=(3,)),
        "bad/drivers.csv": make_token(b"car_type\nbus\n"),
        "none/deeper/drivers.csv": make_token(b"driver_id\n1\n"),
    }
    files = [
        {
            "file_path": path,
            "modified_at": datetime(2025, 1, day, tzinfo=UTC),
            "token": token,
        }
        for day, (path, token) in enumerate(tokens.items(), 1)
    ]
    data_dir = write_tables(tmp_path / "data", sealed_files=files)
    repaired_df = repair_archived_runs(spark, data_dir, folder=tmp_path, shard_count=3)
    assert sorted(
        repaired_df.select(
            "record_no", "shard", "expiry", "remarks", "source_path"
        ).collect()
    ) == [
        (1, 0, None, "second", "r/again/licence_check_Jan_00.csv"),
        (2, 0, None, "second", "r/again/licence_check_Jan_00.csv"),
        (3, 1, None, "Invalid NRIC or DOB", None),
    ]
    assert {
        row["file_path"]: row["problem"]
        for row in read_rows(tmp_path / "unsound_copies")
    } == {
        "r/a/licence_check_Jan_0.csv": "token rejected",
        "r/b/licence_check_Jan_0.csv": "other records than the roster has",
        "r/c/licence_check_Jan_0.csv": "no column remarks",
        "r/licence_check_Jan_1.csv": "ends inside quotes",
    }
    unusable_runs = {
        row["run_name"]: row["problem"] for row in read_rows(tmp_path / "unusable_runs")
    }
    assert unusable_runs == {"bad": "car_type is not an integer", "none": "no roster"}
    assert sorted(row["shard"] for row in read_rows(tmp_path / "rechecked_shards")) == [
        1,
        2,
    ]
    stored_csvs = [
        formats.read_csv(open_token(row["token"]))
        for row in read_rows(tmp_path / "sealed_files.parquet")
    ]
    assert len(stored_csvs) == 4 and all("depot" in header for header, _ in stored_csvs)
    with pytest.raises(ValueError, match="of its own"):
        repair_archived_runs(spark, data_dir, folder=data_dir)


def test_repaired_archive_reconciles_and_repair_is_idempotent(
    spark, datasets, tmp_path
):
    data_dir = datasets("sf0.01").data_dir
    repaired_dir = tmp_path / "once"
    repaired_rows = collect_rows(
        repair_archived_runs(spark, data_dir, folder=repaired_dir)
    )
    audits = (
        archive_reconciliation(spark, str(repaired_dir))
        .drop("run_name", "roster_records", "shard_records")
        .collect()
    )
    assert audits and all(audit == (40, [], 0, 0) for audit in audits)

    os.symlink(
        f"{data_dir}/registry_responses.parquet",
        repaired_dir / "registry_responses.parquet",
    )
    rerun_rows = collect_rows(
        repair_archived_runs(spark, str(repaired_dir), folder=tmp_path / "twice")
    )
    assert_same_records(
        rerun_rows,
        repaired_rows,
        ["run_name", "record_no", "shard", "expiry", "remarks"],
    )
    assert read_rows(repaired_dir / "rechecked_shards") and not read_rows(
        tmp_path / "twice/rechecked_shards"
    )
