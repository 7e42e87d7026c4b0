"""Scratch storage for intermediate results that must survive executor loss.

Results are written under ``spark.checkpoint.dir``, which must point to shared storage on a cluster.
A local session without that setting uses a temporary directory. Decrypted values are never written
there: they are kept in Spark's cache and can be recomputed from lineage.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalvault.session import configured
from petalvault.sources.folders import TempFolder

_scope: ContextVar[list[Callable[[], object]] | None] = ContextVar(
    "scratch_scope", default=None
)
_COALESCE_CACHED_CONFIG = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def scratch_root(spark: SparkSession) -> str:
    """Return the shared root for scratch directories."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory that is deleted when the enclosing scope or application ends."""
    folder = TempFolder(
        spark, f"{scratch_root(spark)}/petalvault-{purpose}-{uuid.uuid4().hex}"
    )
    _register_cleanup(folder.release)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the block's scratch files and caches so long-running streams do not leak them."""
    callbacks: list[Callable[[], object]] = []
    token = _scope.set(callbacks)
    try:
        yield
    finally:
        _scope.reset(token)
        for callback in reversed(callbacks):
            callback()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once to Parquet, truncating lineage and giving the planner size stats."""
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def cache_in_scope(rows: DataFrame) -> DataFrame:
    """Cache ``rows`` until the enclosing scope or application ends."""
    # Spark looks up cached data by query plan. A unique no-op filter prevents a stale cache hit
    # in a later job whose input files may have changed.
    cached_df = rows.filter(F.lit(uuid.uuid4().hex).isNotNull())
    with configured(rows.sparkSession, _COALESCE_CACHED_CONFIG):
        cached_df.persist()
    _register_cleanup(cached_df.unpersist)
    return cached_df


def compute_and_release(compute: Callable[[], DataFrame]) -> DataFrame:
    """Run ``compute`` and free its caches and scratch files. The result must fit on the driver."""
    with scratch_scope():
        result_df = compute()
        if not _scope.get():
            return result_df
        return result_df.sparkSession.createDataFrame(
            result_df.toArrow(), result_df.schema
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions. Lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _register_cleanup(callback: Callable[[], object]) -> None:
    callbacks = _scope.get()
    if callbacks is not None:
        callbacks.append(callback)
