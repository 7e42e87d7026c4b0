"""Helpers for building a Spark session, overriding its config and running jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of a column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every load runs the same plans. These two settings let loads reuse cached generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None,
    *,
    hive: bool = False,
    config: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a Spark session for the CLI. Library functions work with any session.

    If ``master`` is omitted, the one passed to ``spark-submit`` is used. ``hive`` connects the
    catalog to the cluster's Hive metastore.
    """
    builder = SparkSession.builder.appName("petalvault")
    if master:
        builder = builder.master(master)
    if hive:
        builder = builder.enableHiveSupport()
    return builder.config(map={**_DEFAULT_CONFIG, **(config or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run independent actions concurrently, wait for all of them, and raise the first failure."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(job)) for job in jobs
        ]
    for future in futures:
        future.result()
