"""Directory utilities for Hadoop-compatible file systems: local disk, HDFS or object stores."""

import re
import time
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, closing
from itertools import count
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petalvault.session import configured

# Writer options. With the v2 committer, each task moves its own files into place. Otherwise they
# are renamed sequentially at job commit, which is only fast on a local disk.
TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
# By default, Parquet buffers 100 rows before checking the row group size.
LARGE_CELL_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
}

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_MAX_DIRECT_PARTITIONS = 256
_BATCH_BYTES_PER_CORE = 128 << 20
_OUTPUT_ENTRY_GLOB = "{part-*,?*=*,_*,.*}"
_GLOB_METACHARACTER = re.compile(r"[*?\[\]{}\\]")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on the local file system rather than HDFS or an object store."""
    fs, _ = _get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def get_local_path(spark: SparkSession, path: str) -> str:
    """Resolve a local Hadoop path to an absolute OS path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def get_umask(spark: SparkSession) -> int:
    """Return the umask that Hadoop applies to new files and directories."""
    permission_cls = getattr(spark._jvm, "org.apache.hadoop.fs.permission.FsPermission")
    return permission_cls.getUMask(spark._jsc.hadoopConfiguration()).toShort()


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create the directory if it is missing, and return its path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def children(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the names of a directory's direct children, skipping hidden ones as Spark does."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name


def is_empty(spark: SparkSession, path: str) -> bool:
    """Return whether a directory is missing or has no visible entries."""
    return next(children(spark, path), None) is None


def contains_visible_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a directory with a visible file at any depth."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    child_results = (
        contains_visible_file(spark, f"{path}/{name}") for name in children(spark, path)
    )
    return fs.isFile(hadoop_path) or any(child_results)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, or return an empty string if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites the previous output at ``path``.

    Spark's overwrite mode clears any directory it is given. To keep a mistyped path from deleting
    unrelated data, this raises if any entry is not a part file, a partition or hidden.
    """
    spark = df.sparkSession
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        # Filter and count entries in the JVM, since fetching each one takes several Py4J calls.
        output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(_OUTPUT_ENTRY_GLOB)
        entries = fs.listStatus(hadoop_path)
        if len(fs.listStatus(hadoop_path, output_filter)) < len(entries):
            child_paths = (entry.getPath() for entry in entries)
            name = next(
                child.getName()
                for child in child_paths
                if not output_filter.accept(child)
            )
            raise ValueError(
                f"cannot replace {path}: it holds {name}, which is not an output"
            )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def get_partition_overwrite_writer(
    df: DataFrame, partition_col: str
) -> DataFrameWriter:
    """Return a writer that overwrites only the ``partition_col`` partitions present in ``df``."""
    writer = df.write.partitionBy(partition_col).option(
        "partitionOverwriteMode", "dynamic"
    )
    return writer.mode("overwrite")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame backed by the written files."""
    get_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def check_not_overwriting_input(df: DataFrame, path: str) -> None:
    """Raise if ``df`` has input files under ``path``, which Spark would delete before reading."""
    if is_empty(df.sparkSession, path):
        return
    fs, hadoop_path = _get_fs_and_path(df.sparkSession, path)
    prefix = f"{fs.makeQualified(hadoop_path).toUri().toString()}/"
    # Search the paths in the JVM and fetch only the first one that sorts at or after the prefix.
    jvm = df.sparkSession._jvm
    files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    sorted_files = jvm.java.util.TreeSet(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(files)
    )
    if (sorted_files.ceiling(prefix) or "").startswith(prefix):
        raise ValueError(f"cannot replace {path}: it is also being read from")


def get_sequence_count(spark: SparkSession, counter_dir: str) -> int:
    """Return how many numbers :func:`claim_sequence_number` has allocated in ``counter_dir``."""

    def is_unclaimed(number: int) -> bool:
        return not exists(spark, f"{counter_dir}/{number}")

    # Numbers are contiguous, so exponential search finds the first unclaimed one without a listing.
    upper_bound = next(2**power - 1 for power in count() if is_unclaimed(2**power - 1))
    return bisect_left(range(upper_bound), True, key=is_unclaimed)


def claim_sequence_number(spark: SparkSession, counter_dir: str) -> int:
    """Claim the next zero-based sequence number by creating an empty marker file named after it."""
    number = get_sequence_count(spark, counter_dir)
    while True:
        fs, marker_path = _get_fs_and_path(spark, f"{counter_dir}/{number}")
        if fs.createNewFile(marker_path):
            return number
        number += 1


def move_in_order(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> None:
    """Move this run's new files, setting increasing mtimes so a stream reads them in order."""
    mtime_ms = 0
    for source, target in moves:
        fs, source_path = _get_fs_and_path(spark, source)
        mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
        fs.setTimes(source_path, mtime_ms, -1)
        if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
            raise OSError(f"cannot move {source} to {target}")


class TempFolder:
    """A temporary directory created by this run and deleted when the application exits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._location = _get_fs_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def release(self) -> None:
        """Delete the directory immediately."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to two tasks per core for readers and streams created in this context."""
    return configured(
        spark, {LISTING_PARALLELISM_KEY: 2 * spark.sparkContext.defaultParallelism}
    )


def load(
    spark: SparkSession, reader: DataFrameReader, paths: Sequence[str]
) -> DataFrame:
    """Call ``reader.load`` with limited listing parallelism, for paths with many subdirectories."""
    with limit_listing_parallelism(spark):
        return reader.load(list(paths))


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if nothing has been written yet."""
    return load(
        spark, spark.read.format("parquet").schema(schema), [ensure_dir(spark, path)]
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    nested: bool = False,
    all_at_once: bool = False,
) -> DataFrame:
    """Read a Parquet file or directory as a stream, including subdirectories if ``nested`` is set.

    Each micro-batch reads about one split per core, or all pending files if ``all_at_once`` is set.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.isFile(hadoop_path):
        # The file source only accepts a single file if its path is a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", nested)
    if not all_at_once:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", _BATCH_BYTES_PER_CORE * num_cores)
    return reader.parquet(path)


def uri_to_path(uri: str) -> str:
    """Convert a file URI reported by a scan to a decoded, glob-escaped path for Spark readers."""
    return _GLOB_METACHARACTER.sub(r"\\\g<0>", unquote(uri))


def load_partitions(
    reader: DataFrameReader, schema: str, root: str, partitions_df: DataFrame
) -> DataFrame:
    """Load at least the partitions of ``root`` listed in ``partitions_df`` (one string column).

    A small set of partitions is loaded by path, so the cost is independent of the dataset's size.
    For larger sets, the whole directory is loaded. Either way the caller must still join or filter.
    """
    spark = partitions_df.sparkSession
    (partition_col,) = partitions_df.columns
    values = partitions_df.distinct().take(_MAX_DIRECT_PARTITIONS + 1)
    should_prune = len(values) <= _MAX_DIRECT_PARTITIONS
    paths = (
        [f"{root}/{partition_col}={value}" for (value,) in values]
        if should_prune
        else [root]
    )
    existing_paths = [path for path in paths if exists(spark, path)]
    if not existing_paths:
        empty_dir = ensure_dir(spark, f"{root}/_no_partition/empty")
        return (
            reader.schema(schema)
            .load(empty_dir)
            .withColumn(partition_col, F.lit(""))
            .filter("false")
        )
    partition_reader = reader.schema(f"{schema}, {partition_col} string").option(
        "basePath", root
    )
    return load(spark, partition_reader, existing_paths)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    # A fully qualified class lookup takes one Py4J call instead of one per package level.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
