"""Encode batches of texts to token ids using a ``tokenizers`` vocabulary file."""

import json

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from petalvault.llm import arrays

# The pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# Up to Cyrillic, all Unicode versions in use agree on which code points are letters.
_FIRST_UNCOMMON_BYTE = 0xD4
_MAX_COMMON_WORD_LENGTH = 64


class BatchEncoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A byte-level tokenizer never merges across a space that is followed by non-whitespace. Texts
    are split at those spaces, and each distinct word in a batch is encoded once. Short words in
    common scripts are encoded in one ``tiktoken`` call, using the merges from the same file. All
    other words fall back to the tokenizer, as do whole texts for any other tokenizer type.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(tokenizer_json)
        self._merger = (
            _WordEncoder(settings["model"]) if _is_plain_byte_level(settings) else None
        )
        # Added tokens are extracted first, which changes how the surrounding text is split.
        added_lead_bytes = [
            token["content"].encode()[0] for token in settings["added_tokens"]
        ]
        all_bytes = np.arange(256)
        self._starts_word = ~np.isin(
            all_bytes, [*_WHITESPACE_LEAD_BYTES, *added_lead_bytes]
        )
        self._uncommon = np.isin(all_bytes, added_lead_bytes) | (
            all_bytes >= _FIRST_UNCOMMON_BYTE
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must be valid UTF-8."""
        if self._merger is None:
            ids, offsets = arrays.to_byte_buffers(self._one_by_one(texts))
            return ids.view("<u4"), offsets // 4
        data, offsets = arrays.to_byte_buffers(texts)
        is_boundary = np.append(self._word_starts(data), False)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.from_byte_buffers(data, boundaries).dictionary_encode()
        ids, word_offsets = arrays.to_byte_buffers(
            self._words(words.dictionary).take(words.indices)
        )
        return ids.view("<u4"), word_offsets[np.searchsorted(boundaries, offsets)] // 4

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_start = data == 0x20
        is_start[-1:] = False
        space_indices = np.flatnonzero(is_start)
        is_start[space_indices] = self._starts_word[data[space_indices + 1]]
        return is_start

    def _words(self, words: pa.Array) -> pa.Array:
        data, offsets = arrays.to_byte_buffers(words)
        is_common = self._word_starts(data)[offsets[:-1]]
        is_common &= (np.diff(offsets) > 1) & (
            np.diff(offsets) <= _MAX_COMMON_WORD_LENGTH
        )
        is_common[
            arrays.positions_to_rows(offsets, np.flatnonzero(self._uncommon[data]))
        ] = False
        ids = [
            self._merger.encode(words.filter(is_common)),
            self._one_by_one(words.filter(~is_common)),
        ]
        indices = (
            np.where(
                is_common, np.cumsum(is_common), is_common.sum() + np.cumsum(~is_common)
            )
            - 1
        )
        return pa.concat_arrays(ids).take(indices)

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        strings = texts.cast(pa.string()).to_pylist()
        id_lists = (encode(text, add_special_tokens=False).ids for text in strings)
        return pa.array(
            [np.array(ids, "<u4").tobytes() for ids in id_lists], pa.binary()
        )


def build_byte_decoder() -> dict[int, int]:
    """Build the ``str.translate`` table that maps byte-level vocabulary characters to byte values."""
    # Printable bytes map to themselves in the vocabulary. The rest use code points from U+0100 up.
    unprintable = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
    return dict(enumerate(unprintable, 256))


class _WordEncoder:
    """Encodes space-prefixed words in a single call by concatenating them into one text."""

    def __init__(self, model: dict) -> None:
        byte_decoder = build_byte_decoder()
        tokens = [*ByteLevel.alphabet(), *_get_merged_tokens(model)]
        ranks = {
            t.translate(byte_decoder).encode("latin-1"): model["vocab"][t]
            for t in tokens
        }
        self._encoding = tiktoken.Encoding(
            "byte-level",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._sizes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, words: pa.Array) -> pa.Array:
        data, offsets = arrays.to_byte_buffers(words)
        ids = self._encoding.encode_to_numpy(data.tobytes().decode()).astype("<u4")
        token_offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._sizes[ids]), offsets
        )
        return arrays.from_byte_buffers(ids, 4 * token_offsets)


def _get_merged_tokens(model: dict) -> list[str]:
    # Older files store a merge as a space-separated string, newer ones as a pair.
    return ["".join(pair).replace(" ", "") for pair in model["merges"]]


def _is_plain_byte_level(settings: dict) -> bool:
    """Return whether the tokenizer only splits on the default regex and merges in token id order."""
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    added_tokens = settings["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        settings["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type", "BPE"))
        == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and not any(
            t["lstrip"] or t["rstrip"] or " " in t["content"] for t in added_tokens
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and bool(
            (
                np.diff([model["vocab"][token] for token in _get_merged_tokens(model)])
                > 0
            ).all()
        )
    )
