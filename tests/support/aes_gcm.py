"""Slow reference AES-256-GCM (FIPS 197, NIST SP 800-38D) for verifying tokens independently."""

import base64
import os
import re
from functools import cache, reduce
from operator import xor

# Dummy keys matching those used in the sample snapshots.
KEYS = {"current": bytes(range(32)), "retired": bytes(range(32, 64)), "zero": bytes(32)}
CURRENT_KEY = KEYS["current"]


def _gf_double(byte):
    return (byte << 1) ^ (0x11B if byte & 0x80 else 0)


def _build_sbox():
    powers = [1]
    for _ in range(254):
        powers.append(powers[-1] ^ _gf_double(powers[-1]))
    inverses = {0: 0} | {power: powers[-index] for index, power in enumerate(powers)}

    def affine_transform(byte):
        return reduce(
            xor,
            [(byte << shift | byte >> (8 - shift)) & 0xFF for shift in range(5)],
            0x63,
        )

    return [affine_transform(inverses[byte]) for byte in range(256)]


_SBOX = _build_sbox()


@cache
def _expand_key(key):
    words = [list(key[i : i + 4]) for i in range(0, 32, 4)]
    round_constant = 1
    for index in range(8, 60):
        word = words[-1]
        if index % 8 == 0:
            word = [_SBOX[byte] for byte in word[1:] + word[:1]]
            word[0] ^= round_constant
            round_constant = _gf_double(round_constant)
        elif index % 8 == 4:
            word = [_SBOX[byte] for byte in word]
        words.append(list(map(xor, words[-8], word)))
    return [
        [byte for word in words[i : i + 4] for byte in word] for i in range(0, 60, 4)
    ]


def _block(key, block):
    initial_key, *round_keys = _expand_key(key)
    state = list(map(xor, block, initial_key))
    for round_no, round_key in enumerate(round_keys, 1):
        state = [_SBOX[state[5 * i % 16]] for i in range(16)]
        if round_no < len(round_keys):
            column_xors = [reduce(xor, state[i : i + 4]) for i in range(0, 16, 4)]
            state = [
                byte
                ^ column_xors[i // 4]
                ^ _gf_double(byte ^ state[i // 4 * 4 + (i + 1) % 4])
                for i, byte in enumerate(state)
            ]
        state = list(map(xor, state, round_key))
    return bytes(state)


@cache
def _hash_key_multiples(key):
    multiples = [int.from_bytes(_block(key, bytes(16)))]
    for _ in range(127):
        multiples.append(multiples[-1] >> 1 ^ (0xE1 << 120 if multiples[-1] & 1 else 0))
    return multiples


def _compute_tag(key, nonce, ciphertext):
    data = (
        ciphertext + bytes(-len(ciphertext) % 16) + (8 * len(ciphertext)).to_bytes(16)
    )
    digest = 0
    for start in range(0, len(data), 16):
        bits = f"{digest ^ int.from_bytes(data[start : start + 16]):0128b}"
        pairs = zip(bits, _hash_key_multiples(key), strict=True)
        digest = reduce(xor, [multiple for bit, multiple in pairs if bit == "1"], 0)
    return bytes(map(xor, digest.to_bytes(16), _block(key, nonce + (1).to_bytes(4))))


def _apply_ctr_mode(key, nonce, data):
    keystream_blocks = [
        _block(key, nonce + (2 + i).to_bytes(4)) for i in range(-(-len(data) // 16))
    ]
    return bytes(map(xor, data, b"".join(keystream_blocks)))


def seal(text, key=CURRENT_KEY, nonce=None):
    nonce = nonce or os.urandom(12)
    ciphertext = _apply_ctr_mode(key, nonce, text.encode())
    return base64.b64encode(
        nonce + ciphertext + _compute_tag(key, nonce, ciphertext)
    ).decode()


def decoded(cell):
    """Base64-decode an encrypted cell. Return None if it is empty or malformed."""
    encoded = re.sub(r"[ \t\r\n]", "", cell or "")
    if len(encoded) % 4 or not re.fullmatch(r"[A-Za-z0-9+/]+={0,2}", encoded):
        return None
    raw = base64.b64decode(encoded)
    return raw if len(raw) >= 28 else None


@cache
def unseal(cell, *keys):
    """Decrypt a cell with the first of ``keys`` that authenticates it, or return None."""
    raw = decoded(cell)
    for key in keys if raw else ():
        if _compute_tag(key, raw[:12], raw[12:-16]) == raw[-16:]:
            return _apply_ctr_mode(key, raw[:12], raw[12:-16]).decode()
    return None
