"""Serialize rows to topic messages and deserialize them back.

A message is identified by its partition and offset, regardless of how many times it was delivered.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petalvault.functions.columns import named
from petalvault.functions.json_objects import extract_json_values, to_json_object
from petalvault.layout import Layout
from petalvault.operators.cells import stringify, parse_measures, cast_to_schema

POSITION_COLUMNS = ("partition_no", "offset_no")
DELIVERY_SCHEMA = (
    "partition_no int, offset_no bigint, sent_at timestamp, payload binary"
)


def encode(df: DataFrame) -> DataFrame:
    """Serialize each row to a UTF-8 JSON ``payload`` of strings and nulls, with keys in column order."""
    return stringify(df).select(
        to_json_object(df.columns).cast("binary").alias("payload")
    )


def decode(
    messages_df: DataFrame, columns: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Parse the payload, adding ``status`` and each of ``columns`` as a string; missing keys are null.

    ``status`` is ``ok`` for exactly one strict JSON object in UTF-8, ``empty`` for no payload and
    ``invalid`` otherwise. With ``strict``, a message that is not ``ok`` fails the job.
    """
    parsed_df = messages_df.withColumn("_values", _parse_payload_values(tuple(columns)))
    if strict:
        error_message = F.format_string(
            "invalid message at partition %d, offset %d", *POSITION_COLUMNS
        )
        parsed_df = parsed_df.filter(
            F.isnull(F.assert_true(F.isnotnull("_values"), error_message))
        )
    return parsed_df.withColumns(_build_decoded_columns(tuple(columns))).drop("_values")


def is_valid() -> Column:
    """Check whether :func:`decode` parsed the message successfully."""
    return F.expr("status = 'ok'")


def decode_records(messages_df: DataFrame, layout: Layout) -> DataFrame:
    """Run :func:`decode` and parse numeric measures, quoted or unquoted, as doubles."""
    return parse_measures(decode(messages_df, layout.columns), layout.measures)


def decode_typed(messages_df: DataFrame, schema: StructType) -> DataFrame:
    """Reverse :func:`encode` to produce rows of ``schema``, failing on an invalid message."""
    decoded_df = decode(messages_df, schema.names, strict=True).select(
        *map(named, schema.names)
    )
    return cast_to_schema(decoded_df, schema)


@cache
def display_line(columns: tuple[str, ...]) -> Column:
    """Format the line that the consumer prints for a decoded message."""
    pairs = [
        F.concat(F.lit(f"{name}="), F.coalesce(named(name), F.lit("None")))
        for name in columns
    ]
    return F.concat(
        F.lit("[consumer] partition="),
        F.col("partition_no").cast("string"),
        F.lit(" offset="),
        F.col("offset_no").cast("string"),
        F.lit(" | "),
        F.concat_ws("  ", *pairs),
    )


@cache
def _parse_payload_values(columns: tuple[str, ...]) -> Column:
    return extract_json_values(F.col("payload").cast("string"), columns)


@cache
def _build_decoded_columns(columns: tuple[str, ...]) -> dict[str, Column]:
    values = F.col("_values")
    status = (
        F.when(values.isNotNull(), "ok")
        .when(F.octet_length("payload") > 0, "invalid")
        .otherwise("empty")
    )
    return {"status": status} | {
        name: values[index] for index, name in enumerate(columns)
    }
