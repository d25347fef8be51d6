"""Read and write a file containing a single Fernet token of arbitrary size.

Two operations cannot be parallelized: the signature is one HMAC over the whole token, and CBC encryption depends on
the previous block. Each therefore streams through the file in a single task. Decryption needs only the previous
*ciphertext* block, so any task can decrypt any range. No task holds more than one range in memory, and plaintext is
never written to a file.
"""

import base64
import binascii
import hashlib
import hmac
import secrets
import time
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import SparkSession

from roadworthy.functions.aes_stream import stream_aes_cbc
from roadworthy.operators.sealing import (
    BLOCK_BYTES,
    HEADER_BYTES,
    SIGNATURE_BYTES,
    FernetKey,
)
from roadworthy.sources.large_file import (
    FileCodec,
    SplitConfig,
    LargeFile,
    run_in_single_task,
)
from roadworthy.sources.storage import open_file

_VERSION = b"\x80"
_INVALID_TOKEN_MESSAGE = (
    "The sealed file does not open: wrong key, or an altered or cut-off token"
)

# Swap the two Base64 alphabets so that strict decoding rejects characters that are not URL-safe.
_FROM_URL_SAFE = bytes.maketrans(b"-_+/", b"+/-_")


class _TokenLayout(NamedTuple):
    """A token's encoded length, the number of bytes before its signature, and the size of each range."""

    characters: int
    signed_bytes: int
    range_bytes: int

    @property
    def cipher_bytes(self) -> int:
        return self.signed_bytes - HEADER_BYTES - BLOCK_BYTES

    @property
    def range_count(self) -> int:
        return -(-self.cipher_bytes // self.range_bytes)

    def read_range(self, file: pa.NativeFile, range_index: int) -> bytes:
        """Read a ciphertext range, prefixed with the preceding block that serves as its IV."""
        start = HEADER_BYTES + range_index * self.range_bytes
        return _decode_base64_range(
            file, start, min(start + BLOCK_BYTES + self.range_bytes, self.signed_bytes)
        )


class LargeToken(LargeFile):
    """A Fernet-encrypted file. The whole token is authenticated before any of it is decrypted."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: FernetKey,
        cutting: SplitConfig = SplitConfig(),
    ) -> None:
        super().__init__(spark, location, cutting)
        self._key = key

    @property
    def length(self) -> int:
        """The token length in characters, excluding any trailing newline."""
        return self._layout.characters

    @property
    def content_bound(self) -> int:
        return self._layout.cipher_bytes

    @cached_property
    def _layout(self) -> _TokenLayout:
        with open_file(self._stored) as file:
            tail_offset = max(file.size() - 8, 0)
            tail = file.read_at(8, tail_offset).rstrip(b"\r\n")
        char_count = tail_offset + len(tail)
        layout = _TokenLayout(
            char_count,
            char_count // 4 * 3 - tail.count(b"=") - SIGNATURE_BYTES,
            self.cutting.range_bytes,
        )
        if (
            char_count % 4
            or layout.cipher_bytes <= 0
            or layout.cipher_bytes % BLOCK_BYTES
        ):
            raise ValueError(_INVALID_TOKEN_MESSAGE)
        return layout

    @cached_property
    def _range_digests(self) -> list[bytes]:
        """Authenticate the token and return per-range digests, which let later readers detect modified ranges."""
        return run_in_single_task(
            self.spark, partial(_authenticate, self._stored, self._layout, self._key)
        )

    def _with_proofs(self, splits: pa.Table) -> pa.Table:
        split_ranges = map(self.cutting.ranges_of, splits.to_pylist())
        digests = [
            self._range_digests[indices.start : indices.stop]
            for indices in split_ranges
        ]
        return splits.append_column("digests", pa.array(digests, pa.list_(pa.binary())))

    def _range_reader(self) -> Callable[[pa.NativeFile, range, dict], Iterable[bytes]]:
        return partial(_decrypt_ranges, self._layout, self._key)

    def _coding(self) -> FileCodec:
        # Staged parts are encrypted with an ephemeral key that is never persisted.
        ephemeral_key = FernetKey.generate()
        return FileCodec(
            partial(_encrypt, ephemeral_key),
            partial(_decrypt, ephemeral_key),
            partial(_encrypt_token, self._key),
        )


def _encrypt(key: FernetKey, parts: Iterable[bytes]) -> Iterator[bytes]:
    yield (iv := secrets.token_bytes(BLOCK_BYTES))
    yield from stream_aes_cbc(key.cipher, iv, parts, encrypt=True)


def _decrypt(
    key: FernetKey, parts: Iterator[bytes], *, padded: bool = True
) -> Iterator[bytes]:
    first = next(parts)
    return stream_aes_cbc(
        key.cipher,
        first[:BLOCK_BYTES],
        chain([first[BLOCK_BYTES:]], parts),
        encrypt=False,
        padded=padded,
    )


def _encrypt_token(key: FernetKey, content: Iterable[bytes]) -> Iterator[bytes]:
    def iter_signed_parts() -> Iterator[bytes]:
        signature = _create_hmac(key)
        for part in chain(
            [_VERSION + int(time.time()).to_bytes(8)], _encrypt(key, content)
        ):
            signature.update(part)
            yield part
        yield signature.digest()

    return _encode_base64_chunks(iter_signed_parts())


def _authenticate(location: str, layout: _TokenLayout, key: FernetKey) -> list[bytes]:
    signature, digests = _create_hmac(key), []
    with open_file(location) as file:
        signature.update(
            header_and_iv := _decode_base64_range(file, 0, HEADER_BYTES + BLOCK_BYTES)
        )
        for range_index in range(layout.range_count):
            ciphertext = layout.read_range(file, range_index)
            signature.update(memoryview(ciphertext)[BLOCK_BYTES:])
            digests.append(hashlib.sha256(ciphertext).digest())
        stored_signature = _decode_base64_range(
            file, layout.signed_bytes, layout.signed_bytes + SIGNATURE_BYTES
        )
    if not (
        header_and_iv.startswith(_VERSION)
        and hmac.compare_digest(signature.digest(), stored_signature)
    ):
        raise ValueError(_INVALID_TOKEN_MESSAGE)
    return digests


def _decrypt_ranges(
    layout: _TokenLayout,
    key: FernetKey,
    file: pa.NativeFile,
    numbers: range,
    stretch: dict,
) -> Iterator[bytes]:
    def read_verified_ranges() -> Iterator[bytes]:
        for range_index, digest in zip(numbers, stretch["digests"], strict=True):
            ciphertext = layout.read_range(file, range_index)
            if hashlib.sha256(ciphertext).digest() != digest:
                raise ValueError(
                    "The sealed file has changed since it was authenticated"
                )
            yield (
                ciphertext if range_index == numbers.start else ciphertext[BLOCK_BYTES:]
            )

    return _decrypt(
        key, read_verified_ranges(), padded=numbers.stop == layout.range_count
    )


def _create_hmac(key: FernetKey) -> hmac.HMAC:
    return hmac.new(key.signing, digestmod="sha256")


def _decode_base64_range(file: pa.NativeFile, start: int, stop: int) -> bytes:
    """Decode token bytes ``[start, stop)``, reading only the Base64 groups that cover them."""
    start_group = start // 3
    stop_group = -(-stop // 3)
    encoded = file.read_at(4 * (stop_group - start_group), 4 * start_group).translate(
        _FROM_URL_SAFE
    )
    try:
        return binascii.a2b_base64(encoded, strict_mode=True)[
            start - 3 * start_group : stop - 3 * start_group
        ]
    except binascii.Error:
        raise ValueError(_INVALID_TOKEN_MESSAGE) from None


def _encode_base64_chunks(parts: Iterable[bytes]) -> Iterator[bytes]:
    buffer = b""
    for part in parts:
        buffer += part
        aligned_length = len(buffer) - len(buffer) % 3
        yield base64.urlsafe_b64encode(buffer[:aligned_length])
        buffer = buffer[aligned_length:]
    yield base64.urlsafe_b64encode(buffer)
