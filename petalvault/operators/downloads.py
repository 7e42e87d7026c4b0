"""Validate downloads and reassemble their bodies from chunks.

A download is one request and its response. Its body is the ordered concatenation of its chunks,
which may be stored out of order and may contain duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petalvault.functions.fields import is_blank
from petalvault.functions.names import extract_file_name, is_https, to_output_name
from petalvault.operators import sizing
from petalvault.operators.groups import (
    Running,
    join_lookup,
    preceding_rows_window,
    get_latest_per_group,
    with_running,
)

DOWNLOAD_SCHEMA = (
    "download_id bigint, url string, requested_at timestamp, redirect_url string, "
    "http_status int, content_length bigint"
)
CHUNK_SCHEMA = "download_id bigint, chunk_no bigint, chunk_bytes binary"
REQUEST_ORDER = ("requested_at", "download_id")
CHUNKS_PER_PART = 512

# A carriage return at the very end of a chunk may be the first half of CRLF, so it is not matched.
_LINE_END_PATTERN = r"\n|\r(?=[^\n])"


def check_urls(downloads_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add ``accepted`` and, for HTTPS URLs, ``file_name`` and ``output_name``.

    With ``strict``, a non-HTTPS URL fails the job.
    """
    accepted = is_https(F.col("url"))
    if strict:
        error_message = F.format_string(
            "download %d is refused: only HTTPS is accepted", "download_id"
        )
        downloads_df = downloads_df.filter(
            F.when(accepted, True).otherwise(F.raise_error(error_message))
        )
    file_name = F.when(accepted, extract_file_name(F.col("url")))
    return downloads_df.withColumns(
        {
            "accepted": accepted,
            "file_name": file_name,
            "output_name": to_output_name(file_name),
        }
    )


def with_outcomes(downloads_df: DataFrame, chunks_df: DataFrame) -> DataFrame:
    """Add file names, ``n_chunks``, ``body_bytes``, ``outcome`` and ``insecure_redirect``.

    The outcome is ``refused``, ``no_answer``, ``http_error``, ``wrong_length`` or ``ok``.
    """
    body_stats_df = (
        sizing.coalesce_if_small(chunks_df)
        .select("download_id", "chunk_no", F.octet_length("chunk_bytes").alias("size"))
        .distinct()
        .groupBy("download_id")
        .agg(F.count("*").alias("n_chunks"), F.sum("size").alias("body_bytes"))
    )
    outcome = (
        F.when(~F.col("accepted"), "refused")
        .when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") >= 400, "http_error")
        .when(F.col("content_length") != F.col("body_bytes"), "wrong_length")
        .otherwise("ok")
    )
    redirect_url = F.col("redirect_url")
    is_insecure = redirect_url.isNotNull() & ~is_https(redirect_url)
    return (
        check_urls(downloads_df)
        .join(body_stats_df, "download_id", "left")
        .fillna(0, ["n_chunks", "body_bytes"])
        .withColumns({"outcome": outcome, "insecure_redirect": is_insecure})
    )


def get_latest_successes(outcomes_df: DataFrame) -> DataFrame:
    """Return the ``download_id`` of the latest successful request for each ``file_name``."""
    successes_df = outcomes_df.filter(F.col("outcome") == "ok").select(
        "file_name", *REQUEST_ORDER
    )
    latest_df = get_latest_per_group(
        sizing.coalesce_if_small(successes_df), ["file_name"], REQUEST_ORDER
    )
    return latest_df.drop("requested_at")


def read_body_parts(
    downloads_df: DataFrame,
    chunks_df: DataFrame,
    chunks_per_part: int = CHUNKS_PER_PART,
) -> DataFrame:
    """Reassemble the bodies of the given downloads as line-aligned parts of bounded size.

    Returns the columns of ``downloads_df`` plus ``part_no`` and ``content``. Concatenating the
    parts in order reproduces the body byte for byte; an empty body has one part.

    Chunks are grouped into blocks by chunk number, and a part starts after a block's first line
    ending, so no task holds a whole body and no line or character is split. Joining to a block
    index assigns each chunk to its part and filters out the chunks of other downloads.

    The parts of a large body are distributed across tasks in non-decreasing task order.
    """
    chunk_blocks_df = chunks_df.withColumn(
        "block", F.expr(f"chunk_no DIV {int(chunks_per_part)}")
    )
    split_chunk_no = F.min(
        F.when(_first_line_end("chunk_bytes") > 0, F.col("chunk_no"))
    )
    last_split_block = F.max(F.when(F.col("cut_chunk").isNotNull(), F.col("block")))
    block_index_df = (
        sizing.coalesce_if_small(chunk_blocks_df)
        .groupBy("download_id", "block")
        .agg(split_chunk_no.alias("cut_chunk"))
        .withColumn(
            "open_part",
            last_split_block.over(preceding_rows_window(["download_id"], ["block"])),
        )
        .withColumn(
            "blocks", F.max("block").over(Window.partitionBy("download_id")) + 1.0
        )
        .join(downloads_df, "download_id")
    )
    indexed_chunks_df = join_lookup(
        chunk_blocks_df, block_index_df, ["download_id", "block"]
    )
    pieces_df = indexed_chunks_df.select(
        *downloads_df.columns,
        "blocks",
        "chunk_no",
        F.inline(_split_at_first_line_end()),
    )
    placeholder_df = downloads_df.selectExpr(
        "*", "1D blocks", "-1 chunk_no", "0 part_no", "X'' piece"
    )
    n_tasks = sizing.estimate_task_count(chunks_df)
    return (
        pieces_df.unionByName(placeholder_df)
        .withColumn("task", _assign_part_to_task(n_tasks))
        .repartitionById(n_tasks, "task")
        .groupBy(*downloads_df.columns, "part_no", "task")
        .agg(_concat_ordered_bytes("piece", order="chunk_no").alias("content"))
        .drop("task")
    )


def read_body_blocks(
    downloads_df: DataFrame, chunks_df: DataFrame, block_bytes: int
) -> DataFrame:
    """Reassemble the bodies of the given downloads as fixed-size blocks; the last may be shorter.

    Returns the columns of ``downloads_df`` plus ``block_no`` and ``content``. An empty body yields
    no rows. Only the chunk sizes are sorted to compute each chunk's byte offset in its body.
    """
    size = F.octet_length("chunk_bytes").alias("size")
    sizes_df = (
        chunks_df.select("download_id", "chunk_no", size).filter("size > 0").distinct()
    )
    offsets_df = with_running(
        join_lookup(sizes_df, downloads_df, ["download_id"]),
        ["download_id"],
        ["chunk_no"],
        start=Running("sum", "size"),
    ).fillna(0, ["start"])
    block_size = int(block_bytes)
    block_no = F.expr(
        f"explode(sequence(start DIV {block_size}, (start + size - 1) DIV {block_size}))"
    )
    block_start = F.col("block_no") * block_size - F.col("start")
    piece_start = F.greatest(block_start, F.lit(0))
    piece_end = F.least(block_start + block_size, F.col("size"))
    piece = F.substr(
        "chunk_bytes",
        (piece_start + 1).cast("int"),
        (piece_end - piece_start).cast("int"),
    )
    return (
        join_lookup(chunks_df, offsets_df, ["download_id", "chunk_no"])
        .withColumn("block_no", block_no)
        .withColumn("piece", piece)
        .groupBy(*downloads_df.columns, "block_no")
        .agg(_concat_ordered_bytes("piece", order="chunk_no").alias("content"))
    )


def read_body_lines(downloads_df: DataFrame, chunks_df: DataFrame) -> DataFrame:
    """Return one row per non-blank body line: the columns of ``downloads_df`` plus ``line_text``."""
    text = F.make_valid_utf8(F.col("content").cast("string"))
    lines = F.explode(F.split(text, r"[\r\n]")).alias("line_text")
    lines_df = read_body_parts(downloads_df, chunks_df).select(
        *downloads_df.columns, lines
    )
    return lines_df.filter(~is_blank(F.col("line_text")))


def _assign_part_to_task(n_tasks: int) -> Column:
    """Spread a body's parts over a contiguous range of tasks, one per block up to ``n_tasks``."""
    task_span = F.least(F.col("blocks"), F.lit(n_tasks)).cast("int")
    first_task = F.pmod(F.hash("download_id"), n_tasks - task_span + 1)
    return first_task + F.least(
        (F.col("part_no") / F.col("blocks") * task_span).cast("int"), task_span - 1
    )


def _first_line_end(column: str) -> Column:
    """Return the one-based position of the first line ending's last byte, or 0 if there is none."""
    return F.regexp_instr(F.decode(column, "ISO-8859-1"), F.lit(_LINE_END_PATTERN))


def _concat_ordered_bytes(column: str, order: str) -> Column:
    """Build an aggregate that deduplicates a group's rows and concatenates their bytes in order."""
    # Casting to string preserves the bytes, even if a piece splits a multi-byte character.
    pieces = F.collect_set(F.struct(order, F.col(column).cast("string").alias("bytes")))
    return F.concat_ws("", F.sort_array(pieces)["bytes"]).cast("binary")


def _split_at_first_line_end() -> Column:
    """Assign a block's bytes through its first line ending to the open part, and the rest to a new one."""

    def make_piece(part_no: Column, content: Column) -> Column:
        return F.struct(part_no.alias("part_no"), content.alias("piece"))

    content = F.col("chunk_bytes")
    line_end = _first_line_end("chunk_bytes")
    open_part = F.zeroifnull("open_part")
    new_part = F.col("block")
    head = F.substr(content, F.lit(1), line_end)
    tail = F.substr(content, line_end + 1)
    split_pieces = F.array(make_piece(open_part, head), make_piece(new_part, tail))
    chunk_part = F.when(F.col("chunk_no") > F.col("cut_chunk"), new_part).otherwise(
        open_part
    )
    is_split_chunk = (F.col("chunk_no") == F.col("cut_chunk")) & (new_part > 0)
    return F.when(is_split_chunk, split_pieces).otherwise(
        F.array(make_piece(chunk_part, content))
    )
