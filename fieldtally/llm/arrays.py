"""Vectorized text processing within a task, using Arrow buffers and NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 2**18

# A shingle key packs the text's index in the chunk (high bits) and the shingle hash (low bits).
_HASH_BITS = 54
_CHUNK_ROWS = 2 ** (64 - _HASH_BITS)


def text_udf(
    chunk_func: Callable[..., pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
    pinned: bool = False,
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies `chunk_func` to text columns, one chunk of rows at a time.

    Nulls become empty strings and invalid UTF-8 becomes U+FFFD. Texts are never split, and only a
    single-row chunk can exceed `chunk_bytes`, so task memory depends only on the longest text.

    Spark inlines a Python UDF into every other UDF that reads its output. `pinned` prevents this
    repeated evaluation by marking the UDF as nondeterministic.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            row_sizes = sum(
                pc.binary_length(column).to_numpy().astype(np.int64)
                for column in columns
            )
            for chunk_slice in _iter_chunk_slices(row_sizes, chunk_bytes):
                yield chunk_func(*(column[chunk_slice] for column in columns))
            pa.default_memory_pool().release_unused()

    udf = arrow_udf(process_batches, return_type)
    udf = udf.asNondeterministic() if pinned else udf
    return lambda *texts: udf(
        *(make_valid_utf8(coalesce(text, lit(""))) for text in texts)
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 mixing function."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def run_offsets(run_lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run (the exclusive prefix sum of the lengths)."""
    return np.cumsum(run_lengths) - run_lengths


def expand_run_lengths(run_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(run_lengths)), run_lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - run_offsets(run_lengths)[run_indices],
    )


def list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the byte length of each."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)


class Words(NamedTuple):
    """The lowercased, whitespace-delimited tokens of a chunk of texts, in order."""

    hashes: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray


class Shingles(NamedTuple):
    """The distinct word n-grams of each text in a chunk, sorted by key, with their counts."""

    keys: np.ndarray
    counts: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        return (self.keys >> np.uint64(_HASH_BITS)).view(np.int64)

    @property
    def hashes(self) -> np.ndarray:
        return self.keys & np.uint64(2**_HASH_BITS - 1)


def split_words(texts: pa.Array) -> Words:
    """Tokenize a chunk of texts and hash each token."""
    # Trim trailing whitespace, or Arrow reads the byte past the end and may miss the split.
    tokens = pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(pc.utf8_lower(texts)))
    data, lengths = utf8_bytes(tokens.flatten())
    text_indices = pc.list_parent_indices(tokens).to_numpy()[lengths > 0]
    lengths = lengths[lengths > 0]
    words_per_text = np.bincount(text_indices, minlength=len(texts))
    return Words(_hash_runs(data, lengths), lengths, words_per_text)


def count_shingles(words: Words, shingle_size: int) -> Shingles:
    """Count each text's `shingle_size`-word shingles. A shorter or empty text yields one shingle."""
    padded_lengths = np.maximum(words.per_text, shingle_size)
    text_indices, positions = expand_run_lengths(words.per_text)
    padded_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    padded_hashes[run_offsets(padded_lengths)[text_indices] + positions] = words.hashes

    window_hashes = np.zeros(len(padded_hashes) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        window_hashes = mix(
            window_hashes + padded_hashes[offset : offset + len(window_hashes)]
        )
    text_indices, positions = expand_run_lengths(padded_lengths - shingle_size + 1)
    hashes = window_hashes[
        run_offsets(padded_lengths)[text_indices] + positions
    ] >> np.uint64(64 - _HASH_BITS)
    keys = text_indices.view(np.uint64) << np.uint64(_HASH_BITS) | hashes
    return Shingles(*np.unique(keys, return_counts=True))


def _hash_runs(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each of the concatenated, non-empty byte runs in 8-byte blocks."""
    padded_data = np.append(data, np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(data), "<u8", padded_data, strides=(1,))
    block_counts = (lengths + 7) >> 3
    run_indices, block_indices = expand_run_lengths(block_counts)
    # The run's remaining length encodes block position and distinguishes zero bytes from padding.
    remaining_bytes = lengths[run_indices] - 8 * block_indices
    blocks = uint64_windows[np.cumsum(lengths)[run_indices] - remaining_bytes]
    blocks <<= (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64)
    return np.add.reduceat(
        mix(mix(blocks) + remaining_bytes.view(np.uint64)), run_offsets(block_counts)
    )


def _iter_chunk_slices(row_sizes: np.ndarray, max_bytes: int) -> Iterator[slice]:
    end_offsets = np.cumsum(row_sizes)
    start = 0
    while start < len(row_sizes):
        candidate_stop = np.searchsorted(
            end_offsets, end_offsets[start] - row_sizes[start] + max_bytes, side="right"
        )
        stop = int(np.clip(candidate_stop, start + 1, start + _CHUNK_ROWS))
        yield slice(start, stop)
        start = stop
