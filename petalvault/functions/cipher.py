"""Cell-level AES-GCM encryption.

A token is the single-line base64 encoding of a 12-byte nonce, the ciphertext and a 16-byte tag.
Null is stored as the empty string. An empty string encrypts to a 40-character token, so the two
remain distinguishable.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from petalvault.functions.columns import named, prevent_inlining

NONCE_BYTES = 12
BASE64_ALPHABET = f"{string.ascii_letters}{string.digits}+/"

# List the characters explicitly: Java's regex engine matches them about twice as fast as ranges.
_BASE64_CHAR = f"[{BASE64_ALPHABET}]"
_OPTIONAL_WHITESPACE = r"[ \t\r\n]*+"


def _base64_pattern(char: str, pad: str) -> str:
    """Build a regex for padded standard base64 long enough for a nonce and tag (over 36 chars)."""
    return rf"{char}{{36}}(?!{pad}|\z)(?:{char}{{4}})*+(?:{char}{{2}}(?:{char}|{pad}){pad})?"


# Almost no tokens contain whitespace, so the faster whitespace-free alternative is tried first.
_PLAIN = _base64_pattern(_BASE64_CHAR, "=")
_WRAPPED = _base64_pattern(
    f"(?:{_BASE64_CHAR}{_OPTIONAL_WHITESPACE})", f"={_OPTIONAL_WHITESPACE}"
)
_VALID_TOKEN_PATTERN = rf"\A(?:{_PLAIN}|{_OPTIONAL_WHITESPACE}{_WRAPPED})\z"


def seal(plaintext: Column, key: Column) -> Column:
    """Encrypt ``plaintext`` with a fresh random nonce."""
    encoded = F.base64(F.aes_encrypt(prevent_inlining(plaintext), key, F.lit("GCM")))
    # Spark wraps base64 at 76 characters, which would split a row across lines in a text file.
    return F.coalesce(F.replace(encoded, F.lit("\r\n")), F.lit(""))


def count_required_tokens(columns: Sequence[str]) -> Column:
    """Count the tokens needed to encrypt ``columns`` in each row: one per non-null value."""
    return sum((named(name).isNotNull().cast("long") for name in columns), F.lit(0))


def is_null_cell(cell: Column) -> Column:
    """Check whether a stored cell represents null."""
    return cell.isNull() | (cell == "")


def decode_token(cell: Column) -> Column:
    """Base64-decode a token, ignoring whitespace. Return null if it is malformed."""
    # The decoder ignores whitespace except inside the padding. Padding is optional, so strip it.
    return F.when(
        cell.rlike(_VALID_TOKEN_PATTERN), F.unbase64(F.replace(cell, F.lit("=")))
    )


def extract_nonce(token: Column) -> Column:
    """Return the nonce of a decoded token."""
    return F.substring(token, 1, NONCE_BYTES)


def decrypt_token(token: Column, keys: Sequence[Column]) -> Column:
    """Decrypt a decoded token with the first key that verifies its tag, or return null.

    A failed attempt is several times slower than a successful one, so pass the likeliest key first.
    """
    mode = F.lit("GCM")
    return F.coalesce(*[F.try_aes_decrypt(token, key, mode) for key in keys]).cast(
        "string"
    )
