"""Readers for snapshots, which store each table as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from petalvault.layout import FLOWERS
from petalvault.operators.downloads import CHUNK_SCHEMA, DOWNLOAD_SCHEMA
from petalvault.operators.messages import DELIVERY_SCHEMA
from petalvault.operators.positions import COMMIT_SCHEMA
from petalvault.operators.records import FILE_SCHEMA, LINE_SCHEMA
from petalvault.sources import folders

_RECORD_FIELDS_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in FLOWERS.schema
)

SCHEMAS = {
    "downloads": DOWNLOAD_SCHEMA,
    "download_chunks": CHUNK_SCHEMA,
    "landing_files": FILE_SCHEMA,
    "landing_lines": LINE_SCHEMA,
    "measurements": f"row_id bigint, source_name string, {_RECORD_FIELDS_DDL}",
    "encrypted_rows": f"row_id bigint, load_id bigint, {FLOWERS.text_schema}",
    "encrypted_csv_lines": "load_id bigint, line_no bigint, line_text string",
    "topic_messages": DELIVERY_SCHEMA,
    "offset_commits": COMMIT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a snapshot table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table, inferring its schema if it is not in ``SCHEMAS``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> tuple[DataFrame, ...]:
    """Read multiple snapshot tables."""
    return tuple(read_table(spark, data_dir, name) for name in names)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table as a stream without copying its files."""
    schema: StructType | str = (
        SCHEMAS.get(name) or read_table(spark, data_dir, name).schema
    )
    return folders.stream_parquet(spark, table_path(data_dir, name), schema)
