"""Remove boilerplate lines shared by many documents, such as notices and menus.

Each distinct line's document frequency is counted by its 128-bit hash. A sharded minimal perfect
hash then maps every repeated line to a slot in three arrays: a 64-bit fingerprint from its hash,
its count, and its owner. A line whose fingerprint does not match its slot occurs in only one
document. Lines are looked up in these arrays, so line text is never shuffled or joined.

An index of at most ``spark.petalvault.broadcastBytes`` is broadcast. For a larger index, each shard
is replicated to a few tasks and line hashes are shuffled to them. Both paths give the same result.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from petalvault.llm import arrays
from petalvault.llm.arrays import Batches
from petalvault.llm.corpus import (
    select_keyed_texts,
    materialize,
    materialize_with_cleanup,
)
from petalvault.llm.perfect_hash import NO_SLOT, PerfectHash
from petalvault.operators import sizing
from petalvault.operators.groups import join_lookup

_KEY_SCHEMA = "key struct<doc_id long, version long>"
_HASH_COLUMNS = ("hash", "fingerprint")
_SHARD_ARRAY_COLUMNS = ("words", "fingerprints", "counts", "owners")
_SHARD_SCHEMA = "shard long, level_words array<long>, " + ", ".join(
    f"{name} binary" for name in _SHARD_ARRAY_COLUMNS
)
_RESULT_SCHEMA = "doc_id long, n_lines long, n_dropped long, kept binary"
_NULL_ID = -(2**63)
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class LineIndex:
    """A sharded index of repeated line keys with at least ``min_chars`` characters.

    It has at most ``n_shards`` shards, with a total size of ``n_bytes``.
    """

    shards: DataFrame
    n_shards: int
    n_bytes: int
    min_chars: int


def build_line_index(
    documents: DataFrame, min_chars: int = 20, shard_lines: int = 1 << 18
) -> LineIndex:
    """Index every line key found in two or more rows, in shards of about ``shard_lines`` keys.

    Texts are split on line feeds. A line's key is the line with surrounding ASCII whitespace
    stripped and ASCII letters lowercased; keys shorter than ``min_chars`` code points are skipped.
    A key's owner is the largest ``doc_id`` that contains it, with null ids sorting lowest.
    """
    schema = "doc_id long, hash long, fingerprint long"
    line_hashes = select_keyed_texts(documents).mapInArrow(
        partial(_deduplicate_lines_per_row, min_chars), schema
    )
    line_counts = line_hashes.groupBy(*_HASH_COLUMNS).agg(
        F.count("*").alias("count"), F.max("doc_id").alias("owner")
    )
    repeated_lines = materialize(line_counts.filter(F.col("count") > 1))
    n_shards = repeated_lines.count() // shard_lines + 1
    sharded_lines = repeated_lines.withColumn("shard", F.pmod("hash", F.lit(n_shards)))
    shards = materialize(
        sharded_lines.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA)
    )
    (n_bytes,) = shards.agg(F.sum(sum(map(F.length, _SHARD_ARRAY_COLUMNS)))).first()
    return LineIndex(shards, n_shards, n_bytes or 0, min_chars)


def remove_common_lines(
    documents: DataFrame, index: LineIndex, min_documents: int = 3
) -> DataFrame:
    """Drop lines whose key occurs in at least ``min_documents`` rows, except from the key's owner.

    Returns ``doc_id``, ``n_lines``, ``n_dropped``, and the remaining lines unchanged as ``kept``.
    Null or empty text counts as one empty line, and long texts are never truncated. Every row,
    including duplicates, counts as a document and produces one output row. All rows with the
    owner's id keep the line. Other columns are ignored. Empty input produces empty output.
    """
    if min_documents < 2:
        raise ValueError("a line is common only if at least two documents hold it")
    spark = documents.sparkSession
    texts = select_keyed_texts(documents)
    if index.n_bytes <= sizing.limit(documents, sizing.BROADCAST_BYTES):
        broadcast_shards = spark.sparkContext.broadcast(
            index.shards.toArrow().to_pylist()
        )
        remove_lines = partial(
            _probe_and_remove_lines,
            broadcast_shards,
            index.n_shards,
            index.min_chars,
            min_documents,
        )
        deduplicated = texts.mapInArrow(remove_lines, _RESULT_SCHEMA)
    else:
        lines_to_drop = materialize_with_cleanup(
            spark, lambda: _probe_shards(texts, index, min_documents)
        )
        deduplicated = texts.join(lines_to_drop, "key", "left").mapInArrow(
            _remove_listed_lines, _RESULT_SCHEMA
        )
    return deduplicated.withColumn("kept", F.col("kept").cast("string"))


class _LineBatch:
    """A record batch split into lines. Text ``i`` spans lines ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self._keys = batch["key"]
        self._texts = [text.split(b"\n") for text in batch["text"].to_pylist()]
        self.offsets = arrays.lengths_to_offsets([len(lines) for lines in self._texts])

    def probes(self, min_chars: int) -> pa.Table:
        """Return the position and both 64-bit hash halves of each line with a long enough key."""
        line_keys = [line.strip().lower() for lines in self._texts for line in lines]
        is_long_enough = [
            len(key[: 4 * min_chars].decode(errors="replace")) >= min_chars
            for key in line_keys
        ]
        digests = b"".join(map(xxh3_128_digest, compress(line_keys, is_long_enough)))
        hash_halves = np.frombuffer(digests, "<i8").reshape(-1, 2)
        positions = np.flatnonzero(is_long_enough)
        row_indices = arrays.positions_to_rows(self.offsets, positions)
        return pa.table(
            {
                "key": self._keys.take(row_indices),
                "line_no": positions - self.offsets[row_indices],
                "doc_id": self._keys.field("doc_id")
                .fill_null(_NULL_ID)
                .take(row_indices),
                "hash": hash_halves[:, 0],
                "fingerprint": hash_halves[:, 1],
                "place": positions,
            }
        )

    def without(self, positions: np.ndarray) -> pa.RecordBatch:
        """Return the result batch with the lines at ``positions`` removed."""
        keep_mask = np.ones(self.offsets[-1], bool)
        keep_mask[positions] = False
        row_masks = np.split(keep_mask, self.offsets[1:-1])
        kept_lines = [
            list(compress(*lines_and_mask))
            for lines_and_mask in zip(self._texts, row_masks, strict=True)
        ]
        n_lines = np.diff(self.offsets)
        return pa.record_batch(
            {
                "doc_id": self._keys.field("doc_id"),
                "n_lines": n_lines,
                "n_dropped": n_lines - [len(lines) for lines in kept_lines],
                "kept": pa.array(
                    [b"\n".join(lines) for lines in kept_lines], pa.binary()
                ),
            }
        )


class _Shard:
    """An index shard deserialised for lookups."""

    def __init__(self, row: Mapping) -> None:
        self._hash = PerfectHash(row["level_words"], np.frombuffer(row["words"], "<u8"))
        self._fingerprints = np.frombuffer(row["fingerprints"], "<u8")
        self._owners = np.frombuffer(row["owners"], "<i8")
        self._counts = np.frombuffer(
            row["counts"], f"<u{len(row['counts']) // len(self._owners)}"
        )

    def to_drop(self, probes: pa.Table, min_documents: int) -> pa.Table:
        """Return the probes that match a common line owned by another document."""
        keys = _stack_hash_columns(probes)
        slots = self._hash.slots(keys)
        is_indexed = (slots != NO_SLOT) & (self._fingerprints[slots] == keys[:, 1])
        is_common = is_indexed & (self._counts[slots] >= min_documents)
        return probes.filter(
            is_common & (self._owners[slots] != probes["doc_id"].to_numpy())
        )


def _stack_hash_columns(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines[name].to_numpy() for name in _HASH_COLUMNS]).view(
        np.uint64
    )


def _generate_probes(
    min_chars: int, batches: Iterable[pa.RecordBatch]
) -> Iterable[pa.Table]:
    return (
        _LineBatch(batch).probes(min_chars)
        for batch in arrays.slice_batches(batches, _SLICE_BYTES)
    )


def _deduplicate_lines_per_row(min_chars: int, batches: Batches) -> Batches:
    for probes in _generate_probes(min_chars, batches):
        with_row_offset = probes.append_column(
            "row", pc.subtract(probes["place"], probes["line_no"])
        )
        distinct_lines = with_row_offset.group_by(
            ["row", "doc_id", *_HASH_COLUMNS], use_threads=False
        ).aggregate([])
        yield from distinct_lines.drop_columns("row").to_batches()


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _stack_hash_columns(lines)
    counts = lines["count"].to_numpy()
    perfect_hash = PerfectHash.of(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    count_dtype = np.min_scalar_type(counts.max()).newbyteorder("<")
    shard = {
        "shard": lines["shard"][0].as_py(),
        "level_words": perfect_hash.level_words,
        "words": perfect_hash.words.tobytes(),
        "fingerprints": keys[slot_order, 1].astype("<u8").tobytes(),
        "counts": counts[slot_order].astype(count_dtype).tobytes(),
        "owners": lines["owner"].to_numpy()[slot_order].astype("<i8").tobytes(),
    }
    return pa.Table.from_pylist([shard])


def _probe_and_remove_lines(
    rows: Broadcast, n_shards: int, min_chars: int, min_documents: int, batches: Batches
) -> Batches:
    shards = {row["shard"]: _Shard(row) for row in rows.value}
    for batch in arrays.slice_batches(batches, _SLICE_BYTES):
        line_batch = _LineBatch(batch)
        probes = line_batch.probes(min_chars)
        shard_ids = probes["hash"].to_numpy() % n_shards
        drop_positions = [
            shard.to_drop(probes.filter(shard_ids == shard_id), min_documents)[
                "place"
            ].to_numpy()
            for shard_id, shard in shards.items()
        ]
        yield line_batch.without(
            np.concatenate([np.empty(0, np.int64), *drop_positions])
        )


def _probe_shards(texts: DataFrame, index: LineIndex, min_documents: int) -> DataFrame:
    """Return the ``key`` of each text with lines to remove, and their line numbers as ``dropped``.

    Probes are salted and each shard is replicated in proportion to its probe count, so a very
    common line does not cause task skew.
    """
    min_chars = index.min_chars

    def emit_probes(batches: Batches) -> Batches:
        for batch_probes in _generate_probes(min_chars, batches):
            yield from batch_probes.drop_columns("place").to_batches()

    def probe_shard(shard_probes: pa.Table, shard: pa.Table) -> pa.Table:
        matches = (
            _Shard(*shard.to_pylist()).to_drop(shard_probes, min_documents)
            if shard
            else shard_probes[:0]
        )
        return matches.select(["key", "line_no"])

    probe_schema = (
        f"{_KEY_SCHEMA}, line_no long, doc_id long, hash long, fingerprint long"
    )
    shard_id = F.pmod("hash", F.lit(index.n_shards))
    probes = materialize(
        texts.mapInArrow(emit_probes, probe_schema).withColumn("shard", shard_id)
    )
    n_replicas = F.ceil(F.count("*") / sizing.limit(texts, sizing.ROWS_PER_TASK))
    replica_counts = materialize(
        probes.groupBy("shard").agg(n_replicas.alias("copies"))
    )
    hashed_probes = probes.withColumn(
        "copy", F.xxhash64(F.spark_partition_id(), "key", "line_no")
    )
    salted_probes = join_lookup(hashed_probes, replica_counts, ["shard"]).withColumn(
        "copy", F.pmod("copy", "copies")
    )
    replica_id = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    replicated_shards = index.shards.join(replica_counts, "shard").withColumn(
        "copy", replica_id
    )
    grouped_probes, grouped_shards = (
        df.drop("copies").groupBy("shard", "copy")
        for df in (salted_probes, replicated_shards)
    )
    lines_to_drop = grouped_probes.cogroup(grouped_shards).applyInArrow(
        probe_shard, f"{_KEY_SCHEMA}, line_no long"
    )
    return lines_to_drop.groupBy("key").agg(F.collect_set("line_no").alias("dropped"))


def _remove_listed_lines(batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches, _SLICE_BYTES):
        line_batch = _LineBatch(batch)
        dropped_line_nos = batch["dropped"]
        n_dropped = pc.list_value_length(dropped_line_nos).fill_null(0).to_numpy()
        yield line_batch.without(
            np.repeat(line_batch.offsets[:-1], n_dropped)
            + dropped_line_nos.flatten().to_numpy()
        )
