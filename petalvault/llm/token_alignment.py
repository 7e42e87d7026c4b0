"""Align two tokenizations of the same texts for cross-tokenizer distillation.

Tokenizer A is a byte-level ``tokenizers`` vocabulary and tokenizer B is a SentencePiece model.
An A token and a B token that end at the same byte offset form a link, which closes a token group.
The link count of each id pair shows which A token is the best substitute for a B token.

Within a task, all data stays in Arrow: token lists are flattened with their parent indices, byte
offsets are segmented cumulative sums, and links come from a hash join on document and end offset.
"""

import json
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from petalvault.llm import arrays
from petalvault.llm.arrays import Batches
from petalvault.llm.corpus import doc_id_as_long, to_utf8_bytes
from petalvault.llm.tokenization import BatchEncoder, build_byte_decoder

_PAIR_COLUMNS = ["a_id", "b_id"]
_ALIGNMENT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, groups string, "
    "links array<struct<a_id int, b_id int, n long>>"
)
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")
# SentencePiece represents a space with this character.
_SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class _TokenizerAdapter(NamedTuple):
    """An encode function that prepends a space to each text, and the bytes of each token id."""

    encode: Callable[[pa.Array], pa.ListArray]
    entries: pa.Array


def align(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Tokenize each text, prefixed with a space, with both tokenizers and align the tokens.

    Returns ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``groups`` serialized
    as ``a1,a2|b1;a3|b2,b3`` (see :func:`parse_group_ids`), and ``links`` as ``a_id``, ``b_id`` and
    their count ``n``. Special token strings are treated as plain text.

    A text yields no tokens if it is null, empty or invalid UTF-8, or if either tokenization does
    not round-trip byte for byte. Long texts are not truncated. Each input row produces one output
    row, even with a null or duplicate id. Other columns are ignored; empty input gives empty output.
    """
    file_contents = Path(a_path).read_text(encoding="utf-8"), Path(b_path).read_bytes()
    vocabularies = documents.sparkSession.sparkContext.broadcast(file_contents)
    text = F.when(
        F.is_valid_utf8(to_utf8_bytes().cast("string")), to_utf8_bytes()
    ).otherwise(F.lit(b""))
    texts_df = documents.select(doc_id_as_long(), text.alias("text"))
    return texts_df.mapInArrow(partial(_align_batches, vocabularies), _ALIGNMENT_SCHEMA)


def parse_group_ids(groups: Column) -> Column:
    """Parse serialized ``groups`` into an array of structs with ``a_ids`` and ``b_ids``."""

    def parse_group(group: Column) -> Column:
        a_ids, b_ids = (
            F.split(F.substring_index(group, "|", side), ",") for side in (1, -1)
        )
        return F.struct(a_ids, b_ids).cast("struct<a_ids array<int>, b_ids array<int>>")

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)


def count_token_pairs(aligned_df: DataFrame) -> DataFrame:
    """Return each linked ``a_id`` and ``b_id`` pair with its link ``count`` and ``is_best`` flag.

    ``is_best`` marks every pair tied for the highest count of its B id. One token of a link is a
    suffix of the other, so the result size is bounded by the vocabularies' bytes for any corpus.
    """
    partial_counts = aligned_df.select("links").mapInArrow(
        _count_pairs, "a_id int, b_id int, n long"
    )
    counts = partial_counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("n").alias("count"))
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return counts.withColumn("is_best", F.col("count") == max_count)


def score_links(aligned_df: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``links`` with frequency scores based on :func:`count_token_pairs` of any corpus.

    ``n_links`` is the number of links, ``n_best`` the number that belong to a best pair, and
    ``count_sum`` the sum of their pair counts. If ``counts`` is derived from ``aligned_df``,
    persist ``aligned_df`` first to avoid tokenizing its texts twice.
    """
    broadcast_counts = aligned_df.sparkSession.sparkContext.broadcast(counts.toArrow())
    score_schema = StructType.fromDDL(
        ", ".join(f"{name} long" for name in _SCORE_COLUMNS)
    )
    schema = StructType([*aligned_df.drop("links").schema, *score_schema])
    return aligned_df.mapInArrow(partial(_score_batches, broadcast_counts), schema)


def _load_byte_level_tokenizer(tokenizer_json: str) -> _TokenizerAdapter:
    settings = json.loads(tokenizer_json) | {"added_tokens": []}
    encoder = BatchEncoder(json.dumps(settings))
    byte_decoder = build_byte_decoder()
    id_to_token = {
        token_id: token for token, token_id in settings["model"]["vocab"].items()
    }
    entries = [
        id_to_token.get(token_id, "").translate(byte_decoder)
        for token_id in range(max(id_to_token) + 1)
    ]

    def encode(texts: pa.Array) -> pa.ListArray:
        ids, offsets = encoder.encode(_prepend_space(texts))
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

    return _TokenizerAdapter(
        encode, pa.array([entry.encode("latin-1", "replace") for entry in entries])
    )


def _load_sentencepiece_tokenizer(model_proto: bytes) -> _TokenizerAdapter:
    processor = SentencePieceProcessor(model_proto=model_proto)

    def id_to_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        if processor.is_byte(token_id):
            return bytes.fromhex(piece[3:-1])
        return piece.replace(_SENTENCEPIECE_SPACE, " ").encode()

    def encode(texts: pa.Array) -> pa.ListArray:
        ids = processor.encode(texts.cast(pa.string()).to_pylist(), num_threads=1)
        return pa.array(ids, pa.list_(pa.int32()))

    return _TokenizerAdapter(
        encode,
        pa.array(map(id_to_bytes, range(processor.get_piece_size())), pa.binary()),
    )


def _prepend_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(b" ", texts, b"")


def _align_batches(vocabularies: Broadcast, batches: Batches) -> Batches:
    tokenizer_json, model_proto = vocabularies.value
    a = _load_byte_level_tokenizer(tokenizer_json)
    b = _load_sentencepiece_tokenizer(model_proto)
    for batch in arrays.slice_batches(batches, 1 << 20):
        texts = batch["text"]
        a_ids, b_ids = a.encode(texts), b.encode(texts)
        is_lossless = pc.and_(
            _is_lossless_encoding(a, a_ids, texts),
            _is_lossless_encoding(b, b_ids, texts),
        )
        indices = pc.if_else(is_lossless, np.arange(len(texts)), None)
        token_tables = _build_token_table(
            a, a_ids.take(indices), "a"
        ), _build_token_table(b, b_ids.take(indices), "b")
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **_link_tokens(*token_tables, len(texts))}
        )


def _is_lossless_encoding(
    tokenizer: _TokenizerAdapter, id_lists: pa.ListArray, texts: pa.Array
) -> pa.Array:
    token_bytes = pa.ListArray.from_arrays(
        id_lists.offsets, tokenizer.entries.take(id_lists.values)
    )
    return pc.equal(pc.binary_join(token_bytes, b""), _prepend_space(texts))


def _build_token_table(
    tokenizer: _TokenizerAdapter, id_lists: pa.ListArray, prefix: str
) -> pa.Table:
    """Return one row per token: ``doc``, ``end`` byte offset in that document, id and row index."""
    ids = pc.list_flatten(id_lists)
    doc_indices = pc.list_parent_indices(id_lists)
    token_lengths = pc.binary_length(tokenizer.entries).take(ids)
    end_offsets = pc.cumulative_sum(token_lengths)
    doc_start_offsets = pc.subtract(end_offsets, token_lengths).take(
        id_lists.offsets.take(doc_indices)
    )
    join_keys = {
        "doc": doc_indices.cast(pa.int32()),
        "end": pc.subtract(end_offsets, doc_start_offsets),
    }
    return pa.table(
        {**join_keys, f"{prefix}_id": ids, f"{prefix}_row": np.arange(len(ids))}
    )


def _link_tokens(
    a_tokens: pa.Table, b_tokens: pa.Table, n_docs: int
) -> dict[str, object]:
    def count_by_document(table: pa.Table) -> np.ndarray:
        return np.bincount(table["doc"].to_numpy(), minlength=n_docs)

    def group_by_document(table: pa.Table, values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(count_by_document(table)), values
        )

    links = a_tokens.join(
        b_tokens, ["doc", "end"], join_type="inner", use_threads=False
    )
    a_groups = _serialize_group_ids(a_tokens["a_id"], links["a_row"])
    groups = pc.binary_join_element_wise(
        a_groups, _serialize_group_ids(b_tokens["b_id"], links["b_row"]), "|"
    )
    pairs = links.group_by(["doc", *_PAIR_COLUMNS], use_threads=False).aggregate(
        [([], "count_all")]
    )
    pairs = pairs.sort_by("doc").rename_columns({"count_all": "n"})
    fields = [pairs[name].combine_chunks() for name in (*_PAIR_COLUMNS, "n")]
    return {
        "n_a": count_by_document(a_tokens),
        "n_b": count_by_document(b_tokens),
        "n_groups": count_by_document(links),
        "groups": pc.binary_join(group_by_document(links, groups), ";"),
        "links": group_by_document(
            pairs, pa.StructArray.from_arrays(fields, [*_PAIR_COLUMNS, "n"])
        ),
    }


def _serialize_group_ids(
    ids: pa.ChunkedArray, linked_rows: pa.ChunkedArray
) -> pa.Array:
    """Join one tokenizer's ids with commas for each group. A group ends at a linked token."""
    group_offsets = np.append(0, np.sort(linked_rows.to_numpy()) + 1)
    return pc.binary_join(
        pa.ListArray.from_arrays(group_offsets, ids.combine_chunks().cast("string")),
        ",",
    )


def _flatten_links(batch: pa.RecordBatch) -> pa.Table:
    return pa.Table.from_struct_array(pc.list_flatten(batch["links"]))


def _sum_by_keys(table: pa.Table, keys: list[str]) -> pa.Table:
    value_columns = [name for name in table.column_names if name not in keys]
    sums = table.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in value_columns]
    )
    return sums.rename_columns({f"{name}_sum": name for name in value_columns}).select(
        table.column_names
    )


def _count_pairs(batches: Batches) -> Batches:
    for batch in batches:
        yield from _sum_by_keys(_flatten_links(batch), _PAIR_COLUMNS).to_batches()


def _score_batches(counts: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        links = _flatten_links(batch).append_column(
            "doc", pc.list_parent_indices(batch["links"])
        )
        links = links.join(
            counts.value, _PAIR_COLUMNS, join_type="left outer", use_threads=False
        )
        n_links = links["n"]
        pair_count = links["count"].fill_null(0)
        n_best = pc.if_else(links["is_best"].fill_null(False), n_links, 0)
        columns = [
            links["doc"],
            n_links,
            n_best,
            pc.multiply_checked(n_links, pair_count),
        ]
        sums = _sum_by_keys(pa.table(columns, ["doc", *_SCORE_COLUMNS]), ["doc"])
        scored_batch = batch.drop_columns("links")
        for name in _SCORE_COLUMNS:
            values = np.zeros(len(batch), np.int64)
            values[sums["doc"].to_numpy()] = sums[name].to_numpy()
            scored_batch = scored_batch.append_column(name, pa.array(values))
        yield scored_batch
