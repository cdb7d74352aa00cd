"""Shuffle-free byte-level BPE encoding and decoding using a published rank file.

Each text is pre-tokenized into pieces with a regex, and BPE merges are applied to each piece
independently; see `fieldtally.llm.merges`. Pieces repeat heavily, so each chunk's pieces are
deduplicated before merging.

The `regex` package adopts new Unicode versions well before the tokenizer libraries, which still
treat the newest letters and numbers as unassigned. To match their splits, a character only counts
as a letter or number if Arrow's Unicode tables also recognize it.
"""

from __future__ import annotations

import sys
from base64 import b64decode
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from fieldtally.llm.arrays import list_array, text_udf
from fieldtally.llm.merges import BpeMerger

# The pre-tokenization pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Batch sizes for encoding and decoding.
_CHUNK_BYTES = 2**21
_DECODE_BATCH_ROWS = 256

# A code point that Unicode will never assign.
_UNASSIGNED = "\uffff"


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )


def read_vocabulary(path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a file with one base64 token and its rank per line. Only the driver needs the file."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return Vocabulary({b64decode(token): int(rank) for token, rank in lines}, pattern)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "token_ids",
    verify: bool = False,
) -> DataFrame:
    """Encode each full text as token ids in `output_col`, replacing the column if it exists.

    Null and empty texts produce no tokens. Special token strings are encoded as ordinary text.
    Rows are processed independently: duplicates are kept, and empty input gives empty output. With
    `verify`, the ids are decoded in the same task, and the job fails if they do not round-trip.
    """
    merger = BpeMerger(vocabulary.ranks)
    pretokenize = _build_pretokenizer(vocabulary.pattern)
    tokens = _tokens_by_id(vocabulary)

    def encode_batch(texts: pa.Array) -> pa.Array:
        pieces = [
            pa.array(pretokenize(text), pa.binary()) for text in texts.to_pylist()
        ]
        dict_encoded = pa.concat_arrays(pieces).dictionary_encode()
        piece_token_ids = merger.token_ids(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        offsets = piece_token_ids.offsets.take([0, *accumulate(map(len, pieces))])
        ids = pa.ListArray.from_arrays(offsets, piece_token_ids.values)
        if verify and not _decode_token_ids(ids, tokens).equals(
            texts.cast(pa.binary())
        ):
            raise ValueError(
                "token ids do not decode to their text; does the pattern skip some?"
            )
        return ids

    encode_udf = text_udf(encode_batch, "array<int>", _CHUNK_BYTES, pinned=True)
    return docs.withColumn(output_col, encode_udf(text_col))


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids to bytes in `output_col`, replacing the column if it exists.

    The output is binary because a slice of ids may end mid-character. The result is null if the
    array is null or contains a null or unknown id.
    """
    tokens = _tokens_by_id(vocabulary)

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        offsets = range(0, len(id_lists), _DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [
                _decode_token_ids(id_lists.slice(i, _DECODE_BATCH_ROWS), tokens)
                for i in offsets
            ]
        )

    return docs.withColumn(output_col, decode_udf(ids_col))


def _build_pretokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Build a regex pre-tokenizer that treats alphanumerics unknown to Arrow as unassigned."""
    compiled = regex.compile(pattern)
    unknown_chars = _characters_unknown_to_arrow()
    masks = dict.fromkeys(map(ord, unknown_chars), _UNASSIGNED)

    def pretokenize(text: str) -> list[str]:
        if text.isascii() or unknown_chars.isdisjoint(text):
            return compiled.findall(text)
        return [
            text[slice(*match.span())]
            for match in compiled.finditer(text.translate(masks))
        ]

    return pretokenize


def _characters_unknown_to_arrow() -> frozenset[str]:
    """Return the letters and numbers that `regex` recognizes but Arrow does not."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    return frozenset(
        alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars))).to_pylist()
    )


def _tokens_by_id(vocabulary: Vocabulary) -> pa.Array:
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )


def _decode_token_ids(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    parts = tokens.take(pc.if_else(in_range, ids, None))
    counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    return pc.if_else(
        id_lists.is_valid(), pc.binary_join(list_array(parts, counts), b""), None
    )
