"""Tokens interoperate with other Fernet implementations, and corruption or tampering is always detected."""

from datetime import UTC, datetime
from hashlib import sha256
from json import loads

import pytest
from pyspark.errors import PySparkException

from roadworthy.operators.sealing import (
    ENCRYPTED_AT_EXPR,
    FernetKey,
    encrypt_column,
    try_decrypt_tokens,
    decrypt_tokens,
)
from roadworthy.plans.encryption import (
    decrypt_files,
    encrypt_files,
    encrypt_records,
    rotate_file_key,
)
from roadworthy.settings import get_encryption_key
from roadworthy.sources.files import EncryptedCsv
from tests.support.fernet import KEYS, make_token, open_token, get_token_timestamp
from tests.support.tables import (
    ROSTER_COLUMNS,
    assert_same_records,
    read_rows,
    collect_rows,
    write_tables,
)

CURRENT_KEY = FernetKey(KEYS["current"])

# Public test vector from the Fernet specification. The key is not a real secret.
SPEC_KEY = FernetKey.from_text("cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4=")
SPEC_TOKEN = "gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7JcbmrR64jVmpU4IwqDA=="


def make_tokens_df(spark, *tokens):
    return spark.createDataFrame([(token,) for token in tokens], "token string")


def test_decrypts_fernet_spec_test_vector(spark):
    [row] = decrypt_tokens(make_tokens_df(spark, SPEC_TOKEN), SPEC_KEY).collect()
    assert (row.content, row.sealed_seconds) == (b"hello", 499162800)
    assert make_token(b"hello", SPEC_KEY.material, 499162800) == SPEC_TOKEN


def test_tokens_of_any_length_are_interoperable_and_unique(spark):
    plaintexts = [bytes(range(length)) for length in range(70)] * 2
    encrypted_df = encrypt_column(
        spark.createDataFrame(
            [(plaintext,) for plaintext in plaintexts], "plain binary"
        ),
        "plain",
        CURRENT_KEY,
    )
    rows = encrypted_df.filter("token IS NOT NULL AND length(token) > 0").collect()
    assert [open_token(row.token) for row in rows] == plaintexts
    assert len({row.token for row in rows}) == len(plaintexts)


def test_detects_single_character_tampering(spark):
    token = make_token(b"made-up content of two blocks")
    tampered_tokens = [
        token[:i] + ("g" if token[i] < "a" else "A") + token[i + 1 :]
        for i in range(len(token.rstrip("=")))
    ]
    rows = try_decrypt_tokens(
        make_tokens_df(spark, *tampered_tokens), CURRENT_KEY
    ).collect()
    assert {(row.seal_outcome, row.content) for row in rows} == {
        ("rejected", None),
        ("malformed", None),
    }


def test_wrong_key_raises_even_if_content_is_unused(spark):
    with pytest.raises(PySparkException, match="does not open"):
        decrypt_tokens(
            make_tokens_df(spark, make_token(b"x", KEYS["old"])), CURRENT_KEY
        ).count()


def test_reading_encrypted_csv_with_wrong_key_raises(spark, tmp_path):
    df = spark.range(5).toDF("row_id")
    EncryptedCsv(spark, tmp_path, "table", CURRENT_KEY).write(df, 5)
    with pytest.raises(PySparkException, match="token rejected"):
        EncryptedCsv(spark, tmp_path, "table", FernetKey.generate()).read(
            df.schema
        ).count()


def test_out_of_range_token_timestamp_does_not_fail_job(spark):
    decrypted_df = try_decrypt_tokens(
        make_tokens_df(
            spark,
            *(make_token(b"x", seconds=seconds) for seconds in (2**62, 2**64 - 1))
        ),
        CURRENT_KEY,
    )
    assert [
        tuple(row)
        for row in decrypted_df.selectExpr("seal_outcome", ENCRYPTED_AT_EXPR).collect()
    ] == [("ok", None)] * 2


def test_keys_do_not_leak_into_query_plans_or_repr(spark, capsys):
    round_trip_df = decrypt_tokens(
        encrypt_column(spark.range(3), "CAST(id AS string)", CURRENT_KEY), CURRENT_KEY
    )
    round_trip_df.collect()
    round_trip_df.explain("extended")
    round_trip_df.explain("formatted")
    output = (capsys.readouterr().out + repr(CURRENT_KEY)).lower()
    inner_pad = bytes(byte ^ 0x36 for byte in CURRENT_KEY.material[:16])
    assert not any(
        secret.hex() in output
        for secret in (CURRENT_KEY.material[:16], CURRENT_KEY.material[16:], inner_pad)
    )
    assert repr(CURRENT_KEY) == "Key()"


def test_keys_are_loaded_from_config_with_no_default(spark, monkeypatch):
    with pytest.raises(LookupError, match="ROADWORTHY_SECRET_SPARE"):
        get_encryption_key(spark, "spare")
    key = FernetKey.generate()
    monkeypatch.setenv("ROADWORTHY_SECRET_SPARE", key.to_text())
    assert get_encryption_key(spark, "spare") == key
    with pytest.raises(ValueError):
        FernetKey(b"short")


def test_encrypted_records_round_trip_and_are_stored_without_plaintext(
    spark, awkward, tmp_path
):
    rows = collect_rows(encrypt_records(spark, awkward.data_dir, folder=tmp_path))
    assert_same_records(rows, awkward.table("drivers"), ["row_id", *ROSTER_COLUMNS])
    for row in rows:
        fields = {name: row[name] for name in ROSTER_COLUMNS} | {
            "joined_on": row["joined_on"] and row["joined_on"].isoformat()
        }
        assert loads(open_token(row["token"])) == {
            name: value for name, value in fields.items() if value is not None
        }
    stored_rows = read_rows(tmp_path / "sealed_records/run=1")
    assert list(stored_rows[0]) == ["row_id", "token"]
    assert_same_records(stored_rows, rows, ["row_id", "token"])


def test_encrypted_uploads_decrypt_to_original_bytes(spark, awkward, tmp_path):
    files = awkward.table("roster_files")
    plaintext_by_id = {
        file["file_id"]: file["csv_text"].encode()
        for file in files
        if file["csv_text"] is not None
    }
    rows = collect_rows(encrypt_files(spark, awkward.data_dir, folder=tmp_path))
    assert {row["file_id"]: open_token(row["token"]) for row in rows} == plaintext_by_id
    for row in rows:
        content = plaintext_by_id[row["file_id"]]
        assert row["token_length"] == len(make_token(content))
        assert (row["plain_bytes"], row["plain_sha256"]) == (
            len(content),
            sha256(content).hexdigest(),
        )
    assert list(read_rows(tmp_path / "sealed_uploads/run=1")[0]) == ["file_id", "token"]


def test_decryption_writes_every_decryptable_file(spark, awkward, tmp_path):
    decrypt_files(spark, awkward.data_dir, folder=tmp_path)
    assert_same_records(
        read_rows(tmp_path / "decrypted_files"),
        awkward.archive(),
        ["file_path", "content"],
    )


def test_key_rotation_reencrypts_files_quarantines_failures_and_is_idempotent(
    spark, awkward, tmp_path
):
    rotated_by_path = {
        row["file_path"]: row
        for row in collect_rows(
            rotate_file_key(spark, awkward.data_dir, folder=tmp_path)
        )
    }
    assert len(rotated_by_path) == len(awkward.archive())
    undecryptable_files = []
    for file in awkward.archive():
        row = rotated_by_path[file["file_path"]]
        key_name = next(
            (
                name
                for name, key in KEYS.items()
                if open_token(file["token"], key) is not None
            ),
            None,
        )
        assert row["opened_with"] == key_name
        if key_name is None:
            assert row["new_token"] is row["sealed_at"] is row["plain_sha256"] is None
            undecryptable_files.append(file)
            continue
        content = open_token(file["token"], KEYS[key_name])
        assert open_token(row["new_token"], KEYS["next"]) == content
        assert (row["new_token"] == file["token"]) == (key_name == "next")
        assert row["sealed_at"] == datetime.fromtimestamp(
            get_token_timestamp(file["token"]), UTC
        )
        assert row["plain_sha256"] == sha256(content).hexdigest()
    assert_same_records(
        read_rows(tmp_path / "quarantine"),
        undecryptable_files,
        ["file_path", "modified_at", "token"],
    )

    archive = read_rows(tmp_path / "rotated_archive")
    rerun_rows = collect_rows(
        rotate_file_key(spark, write_tables(tmp_path / "again", sealed_files=archive))
    )
    assert {row["file_path"]: row["new_token"] for row in rerun_rows} == {
        row["file_path"]: row["token"] for row in archive
    }
