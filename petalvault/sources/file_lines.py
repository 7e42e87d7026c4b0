"""Read lines from many CSV files on a locally mounted disk, balancing the load across tasks.

Spark's text readers copy the entire Hadoop configuration for each file, under a lock shared by all
tasks on an executor. That takes far longer than reading a small file. They also assign the largest
files to the first tasks, which causes skew. Here Spark distributes byte ranges instead, each task
reads its own ranges, and Spark splits them into lines.
"""

import io
import os
import re
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_BYTES = 1 << 20

_LINE_BREAK = re.compile(rb"[\r\n]")
_VISIBLE = re.compile(rb"[^\x00-\x20]")
_CODECS = {
    ".gz": "gzip",
    ".gzip": "gzip",
    ".deflate": "gzip",
    ".bz2": "bz2",
    ".zst": "zstd",
    ".zstd": "zstd",
}
_HADOOP_CODECS = (".lz4", ".snappy")
_IGNORABLE_ERRORS_BY_CONFIG = {
    "spark.sql.files.ignoreMissingFiles": FileNotFoundError,
    "spark.sql.files.ignoreCorruptFiles": OSError,
}


def read_data_lines(files_df: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return one ``line_text`` row per data line of the files listed in ``files_df``.

    ``files_df`` is a batch or streaming DataFrame with ``file_name`` (a URI) and ``size`` columns.
    All columns except ``size`` are passed through. As in Spark's CSV reader, blank lines (only
    spaces and control characters) and each file's header (its first non-blank line) are dropped.
    """
    spark = files_df.sparkSession
    passthrough_cols = files_df.drop("size").columns
    ignored_errors = [
        error_type
        for key, error_type in _IGNORABLE_ERRORS_BY_CONFIG.items()
        if spark.conf.get(key).lower() == "true"
    ]

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = zip(
                batch["file_name"].to_pylist(), batch["start"].to_pylist(), strict=True
            )
            row_indices, chunks, buffered_bytes = [], [], 0
            for row_index, (uri, start) in enumerate(ranges):
                with suppress(*ignored_errors):
                    for chunk in _pieces(
                        unquote(urlsplit(uri).path), start, range_bytes
                    ):
                        row_indices.append(row_index)
                        chunks.append(chunk)
                        if (
                            buffered_bytes := buffered_bytes + len(chunk)
                        ) >= range_bytes:
                            yield _build_chunk_batch(
                                batch.select(passthrough_cols), row_indices, chunks
                            )
                            row_indices, chunks, buffered_bytes = [], [], 0
            if row_indices:
                yield _build_chunk_batch(
                    batch.select(passthrough_cols), row_indices, chunks
                )

    start_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes)
    )
    ranges_df = files_df.select(
        *passthrough_cols, F.explode(start_offsets).alias("start")
    )
    # Assign each file's ranges to partitions round-robin, starting from a hash of the file name.
    num_partitions = spark.sparkContext.defaultParallelism
    partition_id = F.pmod(
        F.hash("file_name") + F.floor(F.col("start") / range_bytes),
        F.lit(num_partitions),
    )
    schema = files_df.drop("size").schema.toNullable().add("piece", "binary")
    chunks_df = ranges_df.repartitionById(
        num_partitions, partition_id.cast("int")
    ).mapInArrow(read_ranges, schema)
    exploded_lines = F.explode(F.split(F.col("piece").cast("string"), "\n"))
    lines_df = chunks_df.select(*passthrough_cols, exploded_lines.alias("line_text"))
    line_text = F.col("line_text")
    # The cheaper string comparison short-circuits the regex for nearly every line.
    return lines_df.filter(
        (line_text >= "!") | line_text.rlike(_VISIBLE.pattern.decode())
    )


def _build_chunk_batch(
    batch: pa.RecordBatch, row_indices: list[int], chunks: list[bytes]
) -> pa.RecordBatch:
    return batch.take(row_indices).append_column("piece", pa.array(chunks, pa.binary()))


def _pieces(path: str, start: int, length: int) -> Iterator[bytes]:
    """Yield line-aligned chunks for a byte range. A compressed file is read in full at offset 0."""
    suffix = os.path.splitext(path)[1].lower()
    if suffix in _HADOOP_CODECS:
        raise ValueError(
            f"only Spark's reader can unpack {path}: admit fewer files per trigger"
        )
    if suffix not in _CODECS:
        yield _read_uncompressed_range(path, start, length)
    elif start == 0:
        yield from _iter_decompressed_chunks(path, _CODECS[suffix], length)


def _read_uncompressed_range(path: str, start: int, length: int) -> bytes:
    """Read a byte range, advancing both ends to the next line break after the header.

    This keeps adjacent ranges contiguous without splitting lines.
    """
    with open(path, "rb") as file:
        bom_length = len(BOM_UTF8) if file.read(len(BOM_UTF8)) == BOM_UTF8 else 0
        header_start = _find_byte(file, _VISIBLE, bom_length)
        aligned_start = _find_byte(file, _LINE_BREAK, max(header_start, start))
        end = min(start + length, os.fstat(file.fileno()).st_size)
        aligned_end = _find_byte(file, _LINE_BREAK, max(aligned_start, end))
        file.seek(aligned_start)
        return file.read(aligned_end - aligned_start).replace(b"\r", b"\n")


def _find_byte(file: BinaryIO, pattern: re.Pattern[bytes], offset: int) -> int:
    """Scan from ``offset`` and return the position of the first match, or where EOF was hit."""
    file.seek(offset)
    while block := file.read1():
        if match := pattern.search(block):
            return offset + match.start()
        offset += len(block)
    return offset


def _iter_decompressed_chunks(path: str, codec: str, length: int) -> Iterator[bytes]:
    with io.TextIOWrapper(
        pa.input_stream(path, codec), "utf-8-sig", "surrogateescape"
    ) as stream:
        next((line for line in stream if max(line) > " "), None)
        while chunk := stream.read(length) + stream.readline():
            yield chunk.encode(errors="surrogateescape")
