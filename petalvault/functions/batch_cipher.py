"""Vectorized AES-GCM encryption and decryption of short values using Arrow UDFs.

Spark reinitializes its cipher for every value, which for short values costs far more than the
encryption itself. This module encrypts the counter blocks of a whole Arrow batch in one OpenSSL
AES call and implements the rest of GCM (NIST SP 800-38D, section 7) as XOR over arrays. Lookup
tables are indexed only by ciphertext, never by secret data.

Both expressions return null for values that must fall back to Spark's cipher: long values, tokens
that contain whitespace or fail to decrypt, and all values if Python's OpenSSL is unavailable.
"""

import binascii
import ctypes
import os
import ssl
import sys
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from petalvault.functions.cipher import BASE64_ALPHABET, NONCE_BYTES
from petalvault.functions.keys import Key

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PLAINTEXT_BYTES = 64

_BLOCK_BYTES = 16
_OVERHEAD_BYTES = NONCE_BYTES + _BLOCK_BYTES
_MAX_TOKEN_LENGTH = 4 * -(-(MAX_PLAINTEXT_BYTES + _OVERHEAD_BYTES) // 3)
_GHASH_REDUCTION_POLYNOMIAL = 0xE1 << 120
_IS_BASE64_CHAR = bytes(chr(byte) in BASE64_ALPHABET for byte in range(256))

# Maps a byte matrix (one value per row) and the plaintext size to results and a validity mask.
_BatchConverter = Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]


def make_encryptor(key: Key) -> Callable[[Column], Column]:
    """Return a function that encrypts a plaintext column, with a fresh random nonce per value."""
    cipher = _VectorizedGcm(key.material)

    @F.arrow_udf("binary")
    def encrypt_batch(plaintexts: pa.Array) -> pa.Array:
        return _convert_grouped_by_size(
            plaintexts, pc.binary_length(plaintexts), cipher.seal
        )

    encrypt_udf = encrypt_batch.asNondeterministic()
    return lambda plaintext: encrypt_udf(
        _null_if_oversized(plaintext, MAX_PLAINTEXT_BYTES)
    ).cast("string")


def opener(keys: Sequence[Key]) -> Callable[[Column], Column]:
    """Return a function that decrypts a token column with the first key that verifies each tag."""
    ciphers = [_VectorizedGcm(key.material) for key in keys]

    @F.arrow_udf("binary")
    def decrypt_batch(tokens: pa.Array) -> pa.Array:
        pad_counts = pc.add(
            *[pc.ends_with(tokens, pad).cast(pa.int32()) for pad in ("=", "==")]
        )
        decoded_sizes = pc.multiply(pc.divide(pc.binary_length(tokens), 4), 3)
        is_padded = pc.equal(pc.bit_wise_and(pc.binary_length(tokens), 3), 0)
        sizes = pc.if_else(
            is_padded,
            pc.subtract(decoded_sizes, pc.add(pad_counts, _OVERHEAD_BYTES)),
            None,
        )
        plaintexts = pa.nulls(len(tokens), pa.binary())
        for cipher in ciphers:
            pending_sizes = pc.if_else(plaintexts.is_null(), sizes, None)
            plaintexts = pc.coalesce(
                plaintexts, _convert_grouped_by_size(tokens, pending_sizes, cipher.open)
            )
        return plaintexts

    return lambda token: decrypt_batch(
        _null_if_oversized(token, _MAX_TOKEN_LENGTH)
    ).cast("string")


class _VectorizedGcm:
    """AES-256-GCM without associated data, applied to equal-length values stored as matrix rows."""

    def __init__(self, material: bytes) -> None:
        self._material = material

    def seal(self, plaintexts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        nonces = _rows(os.urandom(NONCE_BYTES * len(plaintexts)), len(plaintexts))
        tag_masks, keystream = self._key_stream(nonces, size)
        ciphertexts = plaintexts ^ keystream
        pad_count = -(size + _OVERHEAD_BYTES) % 3
        padding = np.zeros((len(plaintexts), pad_count), np.uint8)
        raw = np.hstack(
            [nonces, ciphertexts, self._hash(ciphertexts) ^ tag_masks, padding]
        )
        tokens = _rows(
            bytearray(binascii.b2a_base64(raw.tobytes(), newline=False)),
            len(plaintexts),
        )
        tokens[:, tokens.shape[1] - pad_count :] = ord("=")
        return tokens, np.ones(len(plaintexts), bool)

    def open(self, tokens: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        encoded = tokens.copy()
        pad_count = -(size + _OVERHEAD_BYTES) % 3
        encoded[:, encoded.shape[1] - pad_count :] = ord("A")
        is_base64 = _rows(
            encoded.tobytes().translate(_IS_BASE64_CHAR), len(encoded)
        ).all(axis=1)
        encoded[~is_base64] = ord("A")
        raw = _rows(binascii.a2b_base64(encoded.tobytes()), len(encoded))
        nonces, ciphertexts, tags, _ = np.hsplit(
            raw, np.cumsum([NONCE_BYTES, size, _BLOCK_BYTES])
        )
        tag_masks, keystream = self._key_stream(nonces, size)
        tag_diff = (self._hash(ciphertexts) ^ tag_masks ^ tags).view(np.uint64)
        return ciphertexts ^ keystream, is_base64 & (
            (tag_diff[:, 0] | tag_diff[:, 1]) == 0
        )

    def _key_stream(
        self, nonces: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each nonce's tag mask (its first encrypted counter block) and keystream."""
        num_blocks = 1 + -(-size // _BLOCK_BYTES)
        counters = np.zeros((len(nonces), num_blocks, _BLOCK_BYTES), np.uint8)
        counters[:, :, :NONCE_BYTES] = nonces[:, None]
        counters[:, :, -1] = np.arange(1, num_blocks + 1)
        keystream = _rows(
            _encrypt_aes_ecb(self._material, counters.tobytes()), len(nonces)
        )
        return (
            keystream[:, :_BLOCK_BYTES],
            keystream[:, _BLOCK_BYTES : _BLOCK_BYTES + size],
        )

    def _hash(self, ciphertexts: np.ndarray) -> np.ndarray:
        """Compute GHASH: sum the data and length blocks times descending powers of the hash key."""
        size = ciphertexts.shape[1]
        length_terms = self._products[
            0, np.arange(_BLOCK_BYTES), list((8 * size).to_bytes(_BLOCK_BYTES))
        ]
        digests = np.tile(np.bitwise_xor.reduce(length_terms), (len(ciphertexts), 1))
        for offset in range(size):
            power = -(-size // _BLOCK_BYTES) - offset // _BLOCK_BYTES
            digests ^= self._products[power, offset % _BLOCK_BYTES].take(
                ciphertexts[:, offset], axis=0
            )
        return digests

    @cached_property
    def _products(self) -> np.ndarray:
        """GHASH multiplication tables for the hash key H.

        Entry ``[n, offset, byte]`` is H^(n + 1) times the block that has ``byte`` at ``offset``
        and zeros elsewhere.
        """
        tables = []
        power = _encrypt_aes_ecb(self._material, bytes(_BLOCK_BYTES))
        hash_key = list(power)
        for _ in range(MAX_PLAINTEXT_BYTES // _BLOCK_BYTES + 1):
            shifts = [int.from_bytes(power)]
            while len(shifts) < 8 * _BLOCK_BYTES:
                shifts.append(
                    (shifts[-1] >> 1) ^ (shifts[-1] & 1) * _GHASH_REDUCTION_POLYNOMIAL
                )
            bit_products = _rows(
                b"".join(shift.to_bytes(_BLOCK_BYTES) for shift in shifts), len(shifts)
            )
            table = np.zeros((_BLOCK_BYTES, 1, _BLOCK_BYTES), np.uint8)
            for bit in reversed(range(8)):
                table = np.hstack([table, table ^ bit_products[bit::8, None]])
            tables.append(table)
            power = np.bitwise_xor.reduce(
                table[np.arange(_BLOCK_BYTES), hash_key]
            ).tobytes()
        return np.stack(tables)


def _null_if_oversized(value: Column, size: int) -> Column:
    return F.when(F.octet_length(value) <= size, value)


def _convert_grouped_by_size(
    values: pa.Array, sizes: pa.Array, convert: _BatchConverter
) -> pa.Array:
    """Group values by plaintext size, convert each group, and return results in input order."""
    if _openssl() is None:
        return pa.nulls(len(values), pa.binary())
    values = values.cast(pa.binary())
    sizes = sizes.fill_null(-1).to_numpy()
    results = [pa.nulls(1, pa.binary())]
    result_indices = np.zeros(len(values), np.int64)
    next_index = 1
    for size in np.flatnonzero(
        np.bincount(sizes[sizes >= 0])[: MAX_PLAINTEXT_BYTES + 1]
    ).tolist():
        group_indices = np.flatnonzero(sizes == size)
        group = values.take(group_indices)
        data = group.buffers()[2][: group.total_values_length]
        converted, is_valid = convert(_rows(data, len(group)), size)
        offsets = np.arange(len(group) + 1, dtype=np.int32) * converted.shape[1]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(converted.tobytes())]
        results.append(pa.Array.from_buffers(pa.binary(), len(group), buffers))
        result_indices[group_indices[is_valid]] = next_index + np.flatnonzero(is_valid)
        next_index += len(group)
    return pa.concat_arrays(results).take(result_indices)


def _rows(data: bytes | bytearray | pa.Buffer, num_rows: int) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(num_rows, len(data) // num_rows)


def _openssl() -> ctypes.CDLL | None:
    """Load the OpenSSL library used by ``ssl``, or return None if ctypes cannot access it."""
    try:
        library = ctypes.CDLL(ssl._ssl.__file__)
        library.EVP_CIPHER_CTX_new.restype = library.EVP_aes_256_ecb.restype = (
            ctypes.c_void_p
        )
    except (AttributeError, OSError):
        return None
    return library


def _encrypt_aes_ecb(material: bytes, blocks: bytes) -> bytes:
    """Encrypt each 16-byte block independently with AES-256 in ECB mode."""
    library, output_size = _openssl(), ctypes.c_int()
    result = ctypes.create_string_buffer(len(blocks) + _BLOCK_BYTES)
    context = ctypes.c_void_p(library.EVP_CIPHER_CTX_new())
    cipher = ctypes.c_void_p(library.EVP_aes_256_ecb())
    try:
        succeeded = (
            context
            and library.EVP_EncryptInit_ex(context, cipher, None, material, None)
            and library.EVP_EncryptUpdate(
                context, result, ctypes.byref(output_size), blocks, len(blocks)
            )
        )
    finally:
        library.EVP_CIPHER_CTX_free(context)
    if not succeeded or output_size.value != len(blocks):
        raise RuntimeError("OpenSSL could not run AES-256")
    return ctypes.string_at(result, output_size.value)
