"""Input size checks for choosing between a simple query plan and a scalable one.

Both plans return the same rows. The thresholds are session settings:

``spark.petalvault.smallInputBytes``
    Inputs up to this size on disk may be processed in a single task (default 4 MiB), except
    highly compressed Parquet that exceeds the per-task row limit.
``spark.petalvault.broadcastBytes``
    Maximum measured size of a table that may be broadcast (default 64 MiB).
``spark.petalvault.rowsPerTask``
    A key with more rows than this is split across several tasks (default 500,000).
``spark.petalvault.batchCipherBytes``
    Above this input size, short values are encrypted and decrypted in batches (default 8 MiB).
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from petalvault.functions.columns import named
from petalvault.sources.footers import estimate_parquet_rows
from petalvault.sources.scratch import materialize, cache_in_scope

SMALL_INPUT_BYTES = "spark.petalvault.smallInputBytes"
BROADCAST_BYTES = "spark.petalvault.broadcastBytes"
ROWS_PER_TASK = "spark.petalvault.rowsPerTask"
BATCH_CIPHER_BYTES = "spark.petalvault.batchCipherBytes"

_DEFAULTS = {
    SMALL_INPUT_BYTES: 4 << 20,
    BROADCAST_BYTES: 64 << 20,
    ROWS_PER_TASK: 500_000,
    BATCH_CIPHER_BYTES: 8 << 20,
}
_INPUT_BYTES_PER_TASK = 64 << 20
_SPLIT_BYTES = 128 << 20
# Below this size, Spark packs files into tasks mainly by file count rather than by size.
_MIN_TARGET_FILE_BYTES = 4 << 20
_UNKNOWN_SIZE = 1 << 62

_counted_bytes: ContextVar[int | None] = ContextVar("counted_bytes", default=None)


def limit(rows: DataFrame, conf_key: str) -> int:
    """Return the threshold for ``conf_key`` from the session of ``rows``, or its default."""
    return int(rows.sparkSession.conf.get(conf_key, str(_DEFAULTS[conf_key])))


def estimate_input_bytes(rows: DataFrame) -> int | None:
    """Return the stored size of the plan's largest source, if known, without running a job."""
    max_bytes = max(
        int(relation.stats().sizeInBytes()) for relation in _get_plan_leaves(rows)
    )
    return max_bytes if max_bytes < _UNKNOWN_SIZE else None


def is_small(rows: DataFrame) -> bool:
    """Return whether every source of ``rows`` is known to fit in a single task."""
    if (override_bytes := _counted_bytes.get()) is not None:
        return override_bytes <= limit(rows, SMALL_INPUT_BYTES)
    size = estimate_input_bytes(rows)
    if size is None or size > limit(rows, SMALL_INPUT_BYTES):
        return False
    max_row_count = max(
        estimate_parquet_rows(rows.sparkSession, relation) or 0
        for relation in _get_plan_leaves(rows)
    )
    return max_row_count <= limit(rows, ROWS_PER_TASK)


@contextmanager
def counted_at(size: int) -> Iterator[None]:
    """Temporarily override the estimate used by :func:`is_small` with ``size`` bytes.

    Intended for blocks with a single input that has just been counted. For numbers decrypted from
    tokens, the stored size is about six times the actual size.
    """
    token = _counted_bytes.set(size)
    try:
        yield
    finally:
        _counted_bytes.reset(token)


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the number of shuffle tasks for ``rows``, with at least one per core."""
    spark = rows.sparkSession
    size = estimate_input_bytes(rows)
    if size is None:
        num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    else:
        num_tasks = size // _INPUT_BYTES_PER_TASK
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work like encryption.

    Skips the shuffle if the input already has a full split or a large enough file for every core.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size = estimate_input_bytes(rows)
    if size is None or size > num_cores * _SPLIT_BYTES:
        return rows
    # Count files in the JVM, because fetching their paths costs one Py4J call per file.
    has_enough_splits = (
        size > num_cores * _MIN_TARGET_FILE_BYTES
        and len(rows._jdf.inputFiles()) >= num_cores
    )
    return rows if has_enough_splits else rows.repartition(num_cores)


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce a small input to one partition so windows and aggregations avoid a shuffle."""
    return rows.coalesce(1) if is_small(rows) else rows


def repartition_for_write(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Range-partition ``rows`` by ``partition_cols`` and a salt to balance the write tasks.

    A small output partition gets one file, and a large one is split across as many tasks as needed.
    ``rows`` is computed twice, once to sample the range bounds, so encrypt afterwards.
    """
    # Include the input partition ID in the salt so exact duplicates are also spread across tasks.
    salted_df = rows.withColumn(
        "_scatter", F.xxhash64(F.spark_partition_id(), F.struct("*"))
    )
    return salted_df.repartitionByRange(
        estimate_task_count(rows), *partition_cols, "_scatter"
    ).drop("_scatter")


def materialize_if_expensive(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to scratch storage unless they are cheap to recompute."""
    return rows if is_small(rows) else materialize(rows)


def cache_if_expensive(rows: DataFrame) -> DataFrame:
    """Cache ``rows`` unless they are cheap to recompute.

    Use this instead of :func:`materialize_if_expensive` for rows that may hold decrypted values,
    which must not be written out.
    """
    return rows if is_small(rows) else cache_in_scope(rows)


def cache_and_measure(rows: DataFrame) -> tuple[DataFrame, int]:
    """Cache ``rows``, and return them with their uncompressed size in bytes."""
    non_numeric_cols = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, NumericType)
    ]
    byte_lengths = [
        F.zeroifnull(F.octet_length(named(name).cast("string")))
        for name in non_numeric_cols
    ]
    cached_df = cache_in_scope(rows)
    (size,) = cached_df.agg(
        F.sum(sum(byte_lengths, F.lit(8 * len(rows.columns)).cast("long")))
    ).first()
    return cached_df, size or 0


def _get_plan_leaves(rows: DataFrame) -> list[JavaObject]:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]
