"""Expressions for parsing fields from a column of raw CSV lines.

``from_csv`` requires one schema for all rows and does not expose a line's field count. These
expressions preserve every field, so each file can be parsed by its own header and lines with too
few or too many fields can be detected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_OPENING_QUOTE = rf'"(?={_QUOTED_CONTENT}",)'
_UNQUOTED_FIELD = r'(?:[^",]++|"[^"]*+"|")*+'
# Captures the content of a fully quoted field, or any other field verbatim.
_FIELD_AND_COMMA = (
    rf'(?:{_OPENING_QUOTE})?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})"?,'
)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    # The comparison is cheaper than the regex and short-circuits it for almost every line.
    return (line < "!") & line.rlike(r"\A[ \t]*+\z")


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes and strip each field's enclosing quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def field_text(piece: Column) -> Column:
    """Unescape doubled quotes in a raw field without trimming it. Return null if it is empty."""
    return F.when(piece != "", F.replace(piece, F.lit('""'), F.lit('"')))


def get_field(fields: Column, index: Column | int) -> Column:
    """Return the field value at a zero-based index, or null if the index is out of range."""
    return field_text(F.get(fields, index))
