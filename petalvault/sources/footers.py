"""Estimate a small Parquet table's row count from its file footers, without running a Spark job.

File size is a poor proxy: a column of repeated values compresses to almost nothing at any length.
"""

from contextlib import closing, suppress
from functools import lru_cache

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import SparkSession

_MAX_SAMPLED_FOOTERS = 32


def estimate_parquet_rows(spark: SparkSession, leaf_node: JavaObject) -> int | None:
    """Estimate the row count of a logical plan leaf, or return None if it is not a Parquet table.

    For tables with many files, the count is extrapolated from an evenly spaced sample.
    """
    if leaf_node.nodeName() != "LogicalRelation":
        return None
    relation = leaf_node.relation()
    if relation.toString() != "parquet":
        return None
    files = relation.inputFiles()
    num_files = len(files)
    sample = tuple(
        files[i] for i in range(0, num_files, num_files // _MAX_SAMPLED_FOOTERS + 1)
    )
    sample_row_count = _count_footer_rows(
        spark.sparkContext, sample, relation.sizeInBytes()
    )
    return sample_row_count * num_files // max(len(sample), 1)


@lru_cache(maxsize=256)
def _count_footer_rows(
    context: SparkContext, uris: tuple[str, ...], table_bytes: int
) -> int:
    """Sum the footer row counts. ``table_bytes`` is only a cache key, to detect table rewrites."""
    jvm = context._jvm
    hadoop_conf = context._jsc.hadoopConfiguration()
    row_count = 0
    uri_cls = getattr(jvm, "java.net.URI")
    path_cls = getattr(jvm, "org.apache.hadoop.fs.Path")
    reader_cls = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    for uri in uris:
        path = path_cls(uri_cls(uri))
        # Leave empty, corrupt or missing files for the scan to skip or report, as configured.
        with suppress(Py4JJavaError), closing(
            reader_cls.open(hadoop_conf, path)
        ) as reader:
            row_count += reader.getRecordCount()
    return row_count
