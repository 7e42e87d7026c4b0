"""Shared Spark helpers for corpus operators: row keys, text mapping and materialization."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from petalvault.llm import arrays
from petalvault.llm.arrays import Batches
from petalvault.operators.sizing import coalesce_if_small
from petalvault.session import configured
from petalvault.sources.scratch import create_scratch_folder, scratch_scope

# Materialized results are never recomputed, so shuffle cleanup need not wait for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def to_utf8_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def doc_id_as_long() -> Column:
    """Cast ``doc_id`` from any integer type to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Build a key from ``doc_id`` and the text hash to distinguish null or duplicate ids."""
    return F.struct(doc_id_as_long(), F.xxhash64(to_utf8_bytes()).alias("version"))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select each row's ``key`` and its ``text`` as UTF-8 bytes."""
    return documents.select(row_key().alias("key"), to_utf8_bytes().alias("text"))


def map_texts(
    df: DataFrame, convert: Callable[[list[bytes]], Iterable[object]], column_ddl: str
) -> DataFrame:
    """Replace ``text`` with the output of ``convert``, named and typed by ``column_ddl``."""
    (field,) = StructType.fromDDL(column_ddl)
    name = field.name
    arrow_type = to_arrow_type(field.dataType)

    def convert_batches(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches, 1 << 20):
            values = pa.array(list(convert(batch["text"].to_pylist())), arrow_type)
            yield batch.drop_columns("text").append_column(name, values)

    return df.mapInArrow(convert_batches, StructType([*df.drop("text").schema, field]))


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it survives executor loss.

    This also gives the planner its size, so it is broadcast only if small. Otherwise, adaptive
    query execution can split skewed join keys, which it cannot do directly after an aggregation.
    """
    spark = df.sparkSession
    path = path or create_scratch_folder(spark, "corpus")
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_side_table(df: DataFrame) -> DataFrame:
    """:func:`materialize` a side table, coalescing it to avoid shuffles if it measures as small."""
    return coalesce_if_small(materialize(df))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch data."""
    path = create_scratch_folder(spark, "corpus")
    with scratch_scope():
        return materialize(compute(), path)
