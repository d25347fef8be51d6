"""Streaming AES-128-CBC using OpenSSL's ``libcrypto``, the library that also backs Python's ``hashlib``.

Spark's AES functions need the whole message in a single value and cannot carry CBC state across rows.
"""

import ctypes
import ctypes.util
from collections.abc import Iterable, Iterator

_BLOCK_BYTES = 16


def stream_aes_cbc(
    key: bytes,
    iv: bytes,
    chunks: Iterable[bytes],
    *,
    encrypt: bool,
    padded: bool = True,
) -> Iterator[bytes]:
    """Encrypt or decrypt chunks of any size as a single CBC message with the given ``iv`` and PKCS7 padding.

    For a segment from the middle of a message, pass ``padded=False`` and the preceding ciphertext block as ``iv``.
    """
    if len(key) != _BLOCK_BYTES or len(iv) != _BLOCK_BYTES:
        raise ValueError("The key and the IV must be 16 bytes each")
    if not (library_name := ctypes.util.find_library("crypto")):
        raise ImportError("Sealing or opening a large file needs OpenSSL's libcrypto")
    crypto = ctypes.CDLL(library_name)
    crypto.EVP_CIPHER_CTX_new.restype = crypto.EVP_aes_128_cbc.restype = ctypes.c_void_p
    context = ctypes.c_void_p(_check_result(crypto.EVP_CIPHER_CTX_new()))
    output_len = ctypes.c_int()
    try:
        _check_result(
            crypto.EVP_CipherInit_ex(
                context,
                ctypes.c_void_p(crypto.EVP_aes_128_cbc()),
                None,
                key,
                iv,
                encrypt,
            )
        )
        _check_result(crypto.EVP_CIPHER_CTX_set_padding(context, padded))
        for chunk in chunks:
            output = ctypes.create_string_buffer(len(chunk) + _BLOCK_BYTES)
            _check_result(
                crypto.EVP_CipherUpdate(
                    context, output, ctypes.byref(output_len), chunk, len(chunk)
                )
            )
            yield output[: output_len.value]
        output = ctypes.create_string_buffer(_BLOCK_BYTES)
        _check_result(
            crypto.EVP_CipherFinal_ex(context, output, ctypes.byref(output_len))
        )
        yield output[: output_len.value]
    finally:
        crypto.EVP_CIPHER_CTX_free(context)


def _check_result(result: int | None) -> int:
    if not result:
        raise ValueError(
            "AES refused the message: it has bad padding or an incomplete block"
        )
    return result
