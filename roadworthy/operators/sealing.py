"""Authenticated encryption of column values as Fernet tokens, using Spark's built-in AES and SHA-256 functions.

A token is the URL-safe base64 encoding of: the version byte 0x80, the encryption timestamp (8 bytes), a random IV
(16 bytes), the AES-128-CBC ciphertext, and an HMAC-SHA256 of the preceding fields (32 bytes).
"""

import base64
import hashlib
import secrets
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame

from roadworthy.functions.sql import literal
from roadworthy.operators.frames import with_exprs, with_exprs_once

_BASE64_PATTERN = r"\A[A-Za-z0-9_-]*+={0,2}\z"
HEADER_BYTES = 9
BLOCK_BYTES = 16
SIGNATURE_BYTES = 32
_MAX_EPOCH_SECONDS = 253_402_300_799

# A token's timestamp field can hold any 64-bit value, including values outside the valid timestamp range.
ENCRYPTED_AT_EXPR = f"IF(sealed_seconds BETWEEN 0 AND {_MAX_EPOCH_SECONDS}, timestamp_seconds(sealed_seconds), NULL)"


@dataclass(frozen=True)
class FernetKey:
    """A 32-byte secret: a 16-byte signing key followed by a 16-byte encryption key."""

    material: bytes = field(repr=False)

    def __post_init__(self) -> None:
        if len(self.material) != 32:
            raise ValueError("A key must be 32 bytes long")

    @classmethod
    def generate(cls) -> Self:
        return cls(secrets.token_bytes(32))

    @classmethod
    def from_text(cls, text: str) -> Self:
        """Parse a key in the standard Fernet format, URL-safe base64."""
        return cls(base64.urlsafe_b64decode(text))

    @property
    def signing(self) -> bytes:
        return self.material[:16]

    @property
    def cipher(self) -> bytes:
        return self.material[16:]

    def to_text(self) -> str:
        return base64.urlsafe_b64encode(self.material).decode()


def encrypt_column(
    df: DataFrame,
    plaintext_expr: str,
    key: FernetKey,
    *,
    into: str = "token",
    seconds: str = "unix_timestamp()",
) -> DataFrame:
    """Encrypt a string or binary expression into a token column, with a fresh IV per row. Nulls stay null."""
    encrypted = with_exprs_once(
        _attach_keys(df, [key]),
        _signed=f"""concat(X'80', unhex(lpad(hex({seconds}), 16, '0')),
            aes_encrypt({plaintext_expr}, _keys[0].cipher, 'CBC', 'PKCS'))""",
    )
    base64_expr = f"base64(concat(_signed, {_hmac_sha256_expr('_signed', '_keys[0]')}))"
    token_expr = (
        rf"replace(replace(replace({base64_expr}, '\r\n', ''), '+', '-'), '/', '_')"
    )
    return with_exprs(encrypted, **{into: token_expr}).drop("_keys", "_signed")


def try_decrypt_with_keys(
    df: DataFrame, keys: Mapping[str, FernetKey], key_column: str = "opened_with"
) -> DataFrame:
    """Try to decrypt each ``token`` with the named keys. The signature is always verified before decryption.

    Adds ``seal_outcome`` (``ok``, ``malformed``, or ``rejected`` if no key decrypts it). Decrypted tokens also
    get the key name in ``key_column``, the timestamp in ``sealed_seconds`` and the plaintext bytes in ``content``.
    """
    decoded = with_exprs(
        _attach_keys(df, list(keys.values())),
        _raw=f"""IF(octet_length(token) % 4 = 0 AND token RLIKE {literal(_BASE64_PATTERN)},
            unbase64(replace(replace(token, '-', '+'), '_', '/')), NULL)""",
    )
    ciphertext_length = (
        f"(length(_raw) - {HEADER_BYTES + BLOCK_BYTES + SIGNATURE_BYTES})"
    )
    with_payload = with_exprs(
        decoded,
        _signed=f"""IF(substr(_raw, 1, 1) = X'80' AND {ciphertext_length} > 0 AND {ciphertext_length} % {BLOCK_BYTES} = 0,
            substr(_raw, 1, length(_raw) - {SIGNATURE_BYTES}), NULL)""",
    )
    when_clauses = " ".join(
        f"""WHEN substr(_raw, -{SIGNATURE_BYTES}) = {_hmac_sha256_expr("_signed", f"_keys[{index}]")} THEN struct(
            {literal(name)} AS name,
            try_aes_decrypt(substr(_signed, {HEADER_BYTES + 1}), _keys[{index}].cipher, 'CBC', 'PKCS') AS content)"""
        for index, name in enumerate(keys)
    )
    decrypted = with_exprs_once(
        with_payload,
        _opened=f"CASE {when_clauses} END",
        _seconds="CAST(conv(hex(substr(_signed, 2, 8)), 16, -10) AS bigint)",
    )
    is_decrypted = "_opened.content IS NOT NULL"
    return with_exprs(
        decrypted,
        seal_outcome=f"CASE WHEN {is_decrypted} THEN 'ok' WHEN _seconds IS NULL THEN 'malformed' ELSE 'rejected' END",
        sealed_seconds=f"IF({is_decrypted}, _seconds, NULL)",
        content="_opened.content",
        **{key_column: f"IF({is_decrypted}, _opened.name, NULL)"},
    ).drop("_keys", "_raw", "_signed", "_opened", "_seconds")


def try_decrypt_tokens(df: DataFrame, key: FernetKey) -> DataFrame:
    """Run ``try_decrypt_with_keys`` with one key. Invalid tokens are reported in ``seal_outcome`` without raising."""
    return try_decrypt_with_keys(df, {"key": key}, "_key_name").drop("_key_name")


def decrypt_tokens(df: DataFrame, key: FernetKey) -> DataFrame:
    """Add each token's ``content`` and ``sealed_seconds``, failing the job if any token cannot be decrypted."""
    error_expr = (
        "raise_error('A sealed value does not open: wrong key or altered token')"
    )
    return (
        try_decrypt_tokens(df, key)
        .filter(f"IF(seal_outcome = 'ok', true, {error_expr})")
        .drop("seal_outcome")
    )


def with_pseudonyms(df: DataFrame, secret: bytes, /, **exprs: str) -> DataFrame:
    """Add a column with the hex HMAC-SHA256 of each string expression, keyed by ``secret``. Nulls stay null."""
    digests = {
        name: _hmac_sha256_expr(f"CAST({expr} AS binary)", "_keys[0]")
        for name, expr in exprs.items()
    }
    with_keys = _attach_secrets(df, [_compute_hmac_pads(secret)])
    return with_exprs(
        with_keys, **{name: f"lower(hex({digest}))" for name, digest in digests.items()}
    ).drop("_keys")


def _attach_keys(df: DataFrame, keys: list[FernetKey]) -> DataFrame:
    return _attach_secrets(
        df, [_compute_hmac_pads(key.signing) | {"cipher": key.cipher} for key in keys]
    )


def _attach_secrets(df: DataFrame, key_material: list[dict[str, bytes]]) -> DataFrame:
    """Pass the keys to the executors as data, because literals would leak into query plans and event logs."""
    return df.withColumn(
        "_keys",
        df.sparkSession.createDataFrame(pa.table({"keys": [key_material]})).scalar(),
    )


def _compute_hmac_pads(secret: bytes) -> dict[str, bytes]:
    padded_key = (
        secret if len(secret) <= 64 else hashlib.sha256(secret).digest()
    ).ljust(64, b"\0")
    return {
        "inner": bytes(byte ^ 0x36 for byte in padded_key),
        "outer": bytes(byte ^ 0x5C for byte in padded_key),
    }


def _hmac_sha256_expr(message: str, key: str) -> str:
    """Build a SQL expression for HMAC-SHA256 (RFC 2104) from the key's inner and outer pads."""
    return f"unhex(sha2(concat({key}.outer, unhex(sha2(concat({key}.inner, {message}), 256))), 256))"
