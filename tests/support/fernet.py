"""Reference Fernet implementation built on textbook AES, used to verify the library's tokens."""

import base64
import hashlib
import hmac
import re

import numpy as np

# Test-only keys, used to encrypt the shared test tables.
KEYS = {
    name: hashlib.sha256(f"invented {name} key".encode()).digest()
    for name in ("old", "current", "next")
}


def _gf_multiply(a, b):
    product = 0
    for bit in range(8):
        product ^= a if b >> bit & 1 else 0
        a = (a << 1) ^ (0x11B if a & 0x80 else 0)
    return product


def _substitute_byte(byte):
    inverse = int(np.argmax(_GF_PRODUCTS[byte] == 1))
    xored_shifts = inverse ^ inverse << 1 ^ inverse << 2 ^ inverse << 3 ^ inverse << 4
    return (xored_shifts ^ xored_shifts >> 8) & 0xFF ^ 0x63


_GF_PRODUCTS = np.array(
    [[_gf_multiply(a, b) for b in range(256)] for a in range(256)], np.uint8
)
_SBOX = np.array([_substitute_byte(byte) for byte in range(256)], np.uint8)
_INVERSE_SBOX = np.argsort(_SBOX).astype(np.uint8)
_SHIFT_ROWS = np.arange(16) * 5 % 16


def _expand_key(key):
    words = list(np.frombuffer(key, np.uint8).reshape(4, 4))
    round_constant = 1
    while len(words) < 44:
        word = words[-1]
        if len(words) % 4 == 0:
            word = _SBOX[np.roll(word, -1)] ^ np.array(
                [round_constant, 0, 0, 0], np.uint8
            )
            round_constant = _gf_multiply(round_constant, 2)
        words.append(words[-4] ^ word)
    return np.array(words).reshape(11, 16)


def _mix_columns(state, coefficients):
    columns = state.reshape(-1, 4)
    terms = [
        _GF_PRODUCTS[coeff][columns[:, (np.arange(4) + shift) % 4]]
        for shift, coeff in enumerate(coefficients)
    ]
    return np.bitwise_xor.reduce(terms).reshape(state.shape)


def _encrypt(padded_plaintext, key, iv):
    round_keys = _expand_key(key)
    blocks = [np.frombuffer(iv, np.uint8)]
    for block in np.frombuffer(padded_plaintext, np.uint8).reshape(-1, 16):
        state = block ^ blocks[-1] ^ round_keys[0]
        for round_index in range(1, 11):
            state = _SBOX[state][_SHIFT_ROWS]
            state = (
                _mix_columns(state, (2, 3, 1, 1)) if round_index < 10 else state
            ) ^ round_keys[round_index]
        blocks.append(state)
    return np.concatenate(blocks).tobytes()


def _decrypt(iv_and_ciphertext, key):
    round_keys = _expand_key(key)
    blocks = np.frombuffer(iv_and_ciphertext, np.uint8).reshape(-1, 16)
    state = blocks[1:] ^ round_keys[10]
    for round_index in range(9, -1, -1):
        state = (
            _INVERSE_SBOX[state[:, np.argsort(_SHIFT_ROWS)]] ^ round_keys[round_index]
        )
        state = _mix_columns(state, (14, 11, 13, 9)) if round_index else state
    return (state ^ blocks[:-1]).tobytes()


def make_token(
    plaintext, key=KEYS["current"], seconds=1_750_000_000, iv=bytes(range(16)), pad=True
):
    pad_length = 16 - len(plaintext) % 16 if pad else 0
    payload = (
        b"\x80"
        + seconds.to_bytes(8)
        + _encrypt(plaintext + bytes([pad_length]) * pad_length, key[16:], iv)
    )
    return base64.urlsafe_b64encode(
        payload + hmac.digest(key[:16], payload, "sha256")
    ).decode()


def is_well_formed(token):
    if len(token) % 4 or not re.fullmatch(r"[A-Za-z0-9_-]*={0,2}", token):
        return False
    raw = base64.urlsafe_b64decode(token)
    return raw[:1] == b"\x80" and len(raw) > 57 and (len(raw) - 57) % 16 == 0


def get_token_timestamp(token):
    return int.from_bytes(base64.urlsafe_b64decode(token)[1:9])


def open_token(token, key=KEYS["current"]):
    """Verify and decrypt a token. Return the plaintext, or None if its format, HMAC or padding is invalid."""
    if not is_well_formed(token):
        return None
    raw = base64.urlsafe_b64decode(token)
    if hmac.digest(key[:16], raw[:-32], "sha256") != raw[-32:]:
        return None
    padded = _decrypt(raw[9:-32], key[16:])
    pad_length = padded[-1]
    return (
        padded[:-pad_length]
        if 1 <= pad_length <= 16 and padded.endswith(bytes([pad_length]) * pad_length)
        else None
    )
