"""Conversions between strings and typed values."""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, NullType, TimestampType

_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX"


def is_finite(value: Column) -> Column:
    """Check whether a double is neither NaN nor infinite. Null input returns null."""
    # Spark orders NaN above infinity.
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def to_double(text: Column) -> Column:
    """Parse plain or scientific decimal notation as a double, or return null. May overflow.

    Stricter than a cast, which also accepts ``NaN``, ``inf``, ``1d`` and hexadecimal floats.
    """
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def is_number(text: Column) -> Column:
    """Return true if the text is decimal notation for a finite double, otherwise false or null."""
    return is_finite(to_double(text))


def to_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value to a string that casts back losslessly in any reader time zone."""
    if not isinstance(data_type, AtomicType | NullType):
        raise TypeError(
            f"only flat columns can be stored as cells, not {data_type.simpleString()}"
        )
    if isinstance(data_type, TimestampType):
        return F.date_format(value, _TIMESTAMP_FORMAT)
    return value.cast("string")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
