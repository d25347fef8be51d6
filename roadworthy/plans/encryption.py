"""Jobs that encrypt and decrypt personal data and rotate its encryption key.

Files come from the input tables, or from a ``csv_folder`` or ``archive_folder`` if one is given.
"""

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.sql import names
from roadworthy.operators.frames import cached, with_exprs
from roadworthy.operators.sealing import (
    ENCRYPTED_AT_EXPR,
    encrypt_column,
    try_decrypt_tokens,
    decrypt_tokens,
    try_decrypt_with_keys,
)
from roadworthy.settings import get_encryption_key
from roadworthy.sources.archive import read_archive
from roadworthy.sources.tables import ROSTER_COLUMNS, ROSTER_SCHEMA, read_table
from roadworthy.sources.uploads import read_uploads
from roadworthy.sources.workspace import resolve_job_folder, write_run_table

_PLAINTEXT_BYTES_EXPR = "CAST(length(content) AS bigint) AS plain_bytes"
_PLAINTEXT_SHA256_EXPR = "sha2(content, 256) AS plain_sha256"


def encrypt_records(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Store the roster as one encrypted JSON object per row, so that rows can be decrypted independently.

    Only ``row_id`` and ``token`` are stored. Returns them with the columns decrypted from the stored tokens.
    """
    key = get_encryption_key(spark)
    roster = read_table(spark, data_dir, "drivers")
    encrypted_records = encrypt_column(
        roster, f"to_json(struct({names(ROSTER_COLUMNS)}))", key
    ).select("row_id", "token")
    stored_records = write_run_table(
        encrypted_records,
        resolve_job_folder(spark, folder, "encrypt_records"),
        "sealed_records",
    )
    decrypted_records = with_exprs(
        decrypt_tokens(stored_records, key),
        record=f"from_json(CAST(content AS string), '{ROSTER_SCHEMA}')",
    )
    return decrypted_records.select("row_id", "token", "record.*")


def encrypt_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Store each uploaded roster file as one encrypted token, and return the size and digest of its plaintext."""
    key = get_encryption_key(spark)
    uploads = read_uploads(spark, data_dir, csv_folder).filter("csv_text IS NOT NULL")
    encrypted_files = encrypt_column(uploads, "csv_text", key).select(
        "file_id", "token"
    )
    stored_files = write_run_table(
        encrypted_files,
        resolve_job_folder(spark, folder, "encrypt_files"),
        "sealed_uploads",
    )
    return decrypt_tokens(stored_files, key).selectExpr(
        "file_id",
        "token",
        "CAST(length(token) AS bigint) AS token_length",
        _PLAINTEXT_BYTES_EXPR,
        _PLAINTEXT_SHA256_EXPR,
    )


def decrypt_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    archive_folder: str | None = None,
) -> DataFrame:
    """Decrypt the archive into the table ``decrypted_files``, and report each file as ok, malformed or rejected.

    A rejected file is well-formed, but was modified or encrypted with a different key.
    """
    decryption_results = try_decrypt_tokens(
        read_archive(spark, data_dir, archive_folder), get_encryption_key(spark)
    )
    files = decryption_results.selectExpr(
        "file_path",
        "seal_outcome AS outcome",
        f"{ENCRYPTED_AT_EXPR} AS sealed_at",
        "content",
    )
    stored_files = write_run_table(
        files, resolve_job_folder(spark, folder, "decrypt_files"), "decrypted_files"
    )
    return stored_files.selectExpr(
        "file_path",
        "outcome",
        "sealed_at",
        _PLAINTEXT_BYTES_EXPR,
        _PLAINTEXT_SHA256_EXPR,
    )


def rotate_file_key(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    archive_folder: str | None = None,
) -> DataFrame:
    """Re-encrypt the archive with the next key, preserving encryption timestamps and storing no plaintext.

    Files under the old or the current key are re-encrypted and those already under the next key are copied, so
    rotation is idempotent. Files that no key can decrypt are quarantined unchanged. The returned digests are
    computed by decrypting the stored tokens, which verifies that the new archive is readable.
    """
    folder = resolve_job_folder(spark, folder, "rotate_file_key")
    keys = {
        generation: get_encryption_key(spark, generation)
        for generation in ("current", "old", "next")
    }
    decryption_results = try_decrypt_with_keys(
        read_archive(spark, data_dir, archive_folder), keys
    )
    content_to_rotate_expr = "IF(opened_with <> 'next', content, NULL)"
    reencrypted_files = encrypt_column(
        decryption_results,
        content_to_rotate_expr,
        keys["next"],
        into="fresh",
        seconds="sealed_seconds",
    )
    rotation_results = reencrypted_files.selectExpr(
        "file_path", "modified_at", "coalesce(fresh, token) AS token", "opened_with"
    )
    with cached(rotation_results) as files:
        rotated_files = write_run_table(
            files.filter("opened_with IS NOT NULL"), folder, "rotated_archive"
        )
        quarantined_files = write_run_table(
            files.filter("opened_with IS NULL"), folder, "quarantine"
        )
    verified_files = decrypt_tokens(rotated_files, keys["next"]).selectExpr(
        "file_path",
        "opened_with",
        "token AS new_token",
        f"{ENCRYPTED_AT_EXPR} AS sealed_at",
        _PLAINTEXT_SHA256_EXPR,
    )
    return verified_files.unionByName(
        quarantined_files.select("file_path"), allowMissingColumns=True
    )
