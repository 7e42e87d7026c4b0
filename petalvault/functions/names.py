"""Derive file names from URLs, and portable folder names from file names."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTPUT_PREFIX = "transformed_"

_MAX_FOLDER_KEY_LENGTH = 200
_DIGEST_MARKER = "~~"
# Spark reads the first pattern as a null partition and skips the second as an incomplete copy.
_SPARK_RESERVED_PATTERN = r"\A__HIVE_DEFAULT_PARTITION__\z|\._COPYING_\z"


def is_https(url: Column) -> Column:
    """Check whether the URL starts with ``https://``, ignoring ASCII case. False for null."""
    return F.coalesce(url.rlike(r"(?i)\Ahttps://"), F.lit(False))


def extract_file_name(url: Column) -> Column:
    """Return the last non-empty ``/`` segment of a URL, including its query and fragment."""
    return F.substring_index(F.rtrim(url, F.lit("/")), "/", -1)


def to_output_name(file_name: Column) -> Column:
    """Return the encrypted output file name for a source file."""
    return F.concat(F.lit(OUTPUT_PREFIX), file_name)


@cache
def folder_key(column: str) -> Column:
    """Encode the name in ``column`` as a short ASCII key without separators or glob characters.

    Ordinary names such as ``plot-7.csv`` are unchanged. Other bytes are escaped as ``~XX``. A name
    that is empty, too long for a folder or reserved by Spark is replaced with a digest.
    """
    name = F.col(column)
    percent_encoded = F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A"))
    escaped = F.replace(percent_encoded, F.lit("%"), F.lit("~"))
    is_valid = F.length(escaped).between(1, _MAX_FOLDER_KEY_LENGTH) & ~name.rlike(
        _SPARK_RESERVED_PATTERN
    )
    return F.when(is_valid, escaped).otherwise(
        F.concat(F.lit(_DIGEST_MARKER), F.sha2(name, 256))
    )


def is_digest(key: Column) -> Column:
    """Check whether a folder key is a digest, which cannot be decoded to the original name."""
    return key.startswith(_DIGEST_MARKER)


def decode_folder_key(key: Column) -> Column:
    """Decode a :func:`folder_key` to the original name, or return null for a digest."""
    return F.when(~is_digest(key), F.url_decode(F.replace(key, F.lit("~"), F.lit("%"))))
