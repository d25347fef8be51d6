"""Erasure removes exactly the records of closed accounts, and the pseudonymised export leaks no sensitive data."""

import hmac
from datetime import UTC, datetime

import pytest

from roadworthy.operators.sealing import with_pseudonyms
from roadworthy.plans.privacy import erase_closed_accounts, pseudonymised_report
from tests.support.brute_force import PSEUDONYM_SECRET
from tests.support.fernet import KEYS, make_token, open_token
from tests.support.tables import (
    assert_same_records,
    read_rows,
    collect_rows,
    write_tables,
)

NOON = datetime(2026, 6, 1, 12, tzinfo=UTC)


@pytest.mark.parametrize("dataset", ["awkward", "sf0.01"])
def test_erasure_rewrites_only_files_with_closed_accounts(
    spark, datasets, tmp_path, dataset
):
    expected = {file["file_path"]: file for file in datasets(dataset).erased_archive()}
    rows = collect_rows(
        erase_closed_accounts(spark, datasets(dataset).data_dir, folder=tmp_path)
    )
    assert_same_records(
        rows, expected.values(), [name for name in rows[0] if name != "new_token"]
    )
    assert {row["outcome"] for row in rows} == {"unchecked", "clean", "rewritten"}
    for row, file in ((row, expected[row["file_path"]]) for row in rows):
        if row["outcome"] == "rewritten":
            assert open_token(row["new_token"], file["key"]) == file["content"]
        else:
            assert row["new_token"] == file["token"]
    unchecked_rows = [row for row in rows if row["outcome"] == "unchecked"]
    assert_same_records(
        read_rows(tmp_path / "unchecked_files"), unchecked_rows, ["file_path"]
    )


def test_erasure_preserves_other_bytes_and_is_idempotent(spark, tmp_path):
    # Synthetic file with a byte-order mark, blank lines, mixed line endings and no trailing newline.
    original_csv = '﻿\r\nnote,driver_id\r\n\n"a\n7",7\r\n\r\nb,07\nc,"7"\n7,8\n\nd,7'
    expected_csv = "﻿\r\nnote,driver_id\r\n\n\r\nb,07\n7,8\n\n"
    file = {
        "file_path": "run/a.csv",
        "modified_at": NOON,
        "token": make_token(original_csv.encode(), KEYS["old"]),
    }
    events = [(7, "delete"), (8, "delete"), (8, "insert")]
    changes = [
        {
            "change_id": change_id,
            "driver_id": driver_id,
            "change_kind": kind,
            "changed_at": NOON,
            "stored_at": NOON,
        }
        for change_id, (driver_id, kind) in enumerate(events)
    ]
    data_dir = write_tables(
        tmp_path / "data", sealed_files=[file], roster_changes=changes
    )
    first, second = (
        erase_closed_accounts(spark, data_dir, folder=tmp_path).first()
        for _ in range(2)
    )
    assert open_token(first.new_token, KEYS["old"]) == expected_csv.encode()
    assert (first.outcome, first.erased_records, first.kept_records) == (
        "rewritten",
        3,
        2,
    )
    assert (second.outcome, second.new_token, second.kept_records) == (
        "clean",
        first.new_token,
        2,
    )


@pytest.mark.parametrize("secret", [b"", b"made up", b"made up" * 20])
def test_pseudonyms_match_hmac_for_any_secret_length(spark, secret):
    df = with_pseudonyms(
        spark.sql("SELECT 'Zoë' AS name, CAST(NULL AS string) AS none"),
        secret,
        a="name",
        b="none",
    )
    assert df.select("a", "b").collect() == [
        (hmac.digest(secret, "Zoë".encode(), "sha256").hex(), None)
    ]


def test_export_matches_returned_columns_and_excludes_secret(spark, awkward, tmp_path):
    export_df = pseudonymised_report(spark, awkward.data_dir, folder=tmp_path)
    assert list(read_rows(tmp_path / "export/run=1")[0]) == export_df.columns
    assert not any(
        PSEUDONYM_SECRET.encode() in path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    )


def test_rerun_reflects_archive_changes_and_never_stores_unerased_tokens(
    spark, tmp_path
):
    def run_erasure(run_name, **tokens):
        files = [
            {"file_path": path, "modified_at": NOON, "token": token}
            for path, token in tokens.items()
        ]
        deletes = [
            {
                "change_id": 1,
                "driver_id": 7,
                "change_kind": "delete",
                "changed_at": NOON,
                "stored_at": NOON,
            }
        ]
        data_dir = write_tables(
            tmp_path / run_name, sealed_files=files, roster_changes=deletes
        )
        return dict(
            erase_closed_accounts(spark, data_dir, folder=tmp_path)
            .select("file_path", "outcome")
            .collect()
        )

    token = make_token(b"driver_id\n7\n8\n")
    first_outcomes = run_erasure(
        "first", same=token, repaired=token[:-8], removed=token
    )
    assert first_outcomes == {
        "same": "rewritten",
        "repaired": "unchecked",
        "removed": "rewritten",
    }
    assert run_erasure("second", same=token, repaired=token) == {
        "same": "clean",
        "repaired": "rewritten",
    }
    stored_tokens = (
        row["token"]
        for path in tmp_path.glob("erased_archive/**/*.parquet")
        for row in read_rows(path)
    )
    assert {open_token(token) for token in stored_tokens if token} == {
        b"driver_id\n8\n",
        None,
    }
