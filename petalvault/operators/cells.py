"""Convert columns between their native types and the strings that are stored and published."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, StructType

from petalvault.functions.columns import named, prevent_inlining
from petalvault.functions.text import finite_or_null, to_double, to_text


def stringify(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Losslessly convert ``columns`` (default: all) to strings."""
    schema = df.schema
    return df.withColumns(
        {
            name: _stringify_column(name, schema[name].dataType)
            for name in columns or schema.names
        }
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their types in ``schema``, reversing :func:`stringify`."""
    return df.withColumns(
        {field.name: _cast_column(field.name, field.dataType) for field in schema}
    )


def parse_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Parse ``measures`` as doubles. Non-numeric and non-finite values become null."""
    parsed_df = df.withColumns({name: _parse_double_column(name) for name in measures})
    return parsed_df.withColumns({name: _finite_column(name) for name in measures})


@cache
def _parse_double_column(name: str) -> Column:
    return prevent_inlining(to_double(named(name)))


@cache
def _finite_column(name: str) -> Column:
    return finite_or_null(named(name))


@cache
def _stringify_column(name: str, data_type: DataType) -> Column:
    return to_text(named(name), data_type)


@cache
def _cast_column(name: str, data_type: DataType) -> Column:
    return named(name).cast(data_type)
