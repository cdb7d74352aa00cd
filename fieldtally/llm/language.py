"""Language identification with a byte-level bidirectional GRU.

Each text is split into consecutive windows, which the network processes in batches in both
directions. This gives per-byte language probabilities for texts of any length in bounded memory.
Text-level probabilities are the mean over all bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from fieldtally.llm.arrays import (
    expand_run_lengths,
    list_array,
    run_offsets,
    struct_array,
    text_udf,
    utf8_bytes,
)
from fieldtally.llm.frames import bounded_sample, uniform
from fieldtally.llm.gru import PAD, BidirectionalGRU, train
from fieldtally.operators.joins import attach
from fieldtally.sources.scratch import checkpoint

UNDETERMINED = "und"
WINDOW_BYTES = 64

# Windows per inference batch, and bytes of text split into windows at a time.
_LANES = 1_024
_CHUNK_BYTES = 2**22


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training the network.

    Training uses one excerpt of `excerpt_chars` characters from each of at most `max_documents`
    labelled documents, sampled by hash with an equal quota per language.
    """

    max_documents: int = 8_000
    excerpt_chars: int = 1_024
    units: int = 16
    steps: int = 400
    batch_windows: int = 96
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained network and the language for each of its labels."""

    languages: tuple[str, ...]
    network: BidirectionalGRU | None

    def pool(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely `lang` and its mean per-byte probability as `score`."""
        data, lengths = utf8_bytes(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for text_idx, _, probabilities in self._read(data, lengths):
            np.add.at(totals, text_idx, probabilities.sum(axis=0).T)
        scores = totals.max(axis=1) / np.maximum(totals.sum(axis=1), 0.5)
        return struct_array(
            lang=pa.array(self.languages).take(totals.argmax(axis=1)), score=scores
        )

    def spans(self, texts: pa.Array) -> pa.Array:
        """Split each text into spans of consecutive characters with the same predicted language."""
        data, lengths = utf8_bytes(texts)
        labels = np.empty(len(data), np.int64)
        for _, positions, probabilities in self._read(data, lengths):
            labels[positions[positions >= 0]] = probabilities.argmax(axis=1)[
                positions >= 0
            ]
        is_lead_byte = data & 0xC0 != 0x80
        num_chars = np.bincount(
            expand_run_lengths(lengths)[0][is_lead_byte], minlength=len(texts)
        )
        labels, (text_idx, char_offset) = labels[is_lead_byte], expand_run_lengths(
            num_chars
        )
        starts = np.flatnonzero((char_offset == 0) | (labels != np.roll(labels, 1)))
        runs = struct_array(
            lang=pa.array(self.languages).take(labels[starts]),
            start=char_offset[starts],
            end=char_offset[starts] + np.diff(starts, append=len(labels)),
        )
        return list_array(runs, np.bincount(text_idx[starts], minlength=len(texts)))

    def _read(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the text indices, byte positions and probabilities for each batch of windows."""
        text_idx, window_idx = expand_run_lengths(-(-lengths // WINDOW_BYTES))
        starts = run_offsets(lengths)[text_idx] + window_idx * WINDOW_BYTES
        text_ends = np.cumsum(lengths)[text_idx]
        for offset in range(0, len(text_idx), _LANES):
            batch = slice(offset, offset + _LANES)
            positions = _window_positions(starts[batch], text_ends[batch])
            yield text_idx[batch], positions, self.network.probabilities(
                _gather_padded_bytes(data, positions)
            )


def fit_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train on a bounded sample of documents, using only the text and language columns.

    Rows with a null language or no letters are ignored, and duplicate texts count once. If no rows
    remain, the returned model has no languages.
    """
    excerpts = _sample_excerpts(
        docs.select(text_col, lang_col).toDF("text", "lang"), config
    )
    if not len(excerpts):
        return LanguageModel((), None)
    excerpts = excerpts.sort_by("lang")
    languages, counts = np.unique(excerpts["lang"].to_numpy(), return_counts=True)
    data, lengths = utf8_bytes(excerpts["excerpt"].combine_chunks())
    lang_offsets = run_offsets(counts)
    byte_offsets = run_offsets(lengths)
    rng = np.random.default_rng(config.seed)

    def sample_windows() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(languages), size=config.batch_windows)
        excerpt_idx = lang_offsets[labels] + rng.integers(counts[labels])
        starts = byte_offsets[excerpt_idx] + rng.integers(lengths[excerpt_idx])
        return (
            _gather_padded_bytes(
                data, _window_positions(starts, (byte_offsets + lengths)[excerpt_idx])
            ),
            labels,
        )

    def sample_spliced_windows() -> tuple[np.ndarray, ...]:
        """Splice a second text into about one in four windows to simulate mixed-language text."""
        splits = rng.integers(4 * WINDOW_BYTES, size=config.batch_windows)
        in_prefix = np.arange(WINDOW_BYTES)[:, None] <= splits
        return tuple(
            np.where(in_prefix, *pair)
            for pair in zip(sample_windows(), sample_windows())
        )

    network = BidirectionalGRU.random(config.units, len(languages), rng)
    train(network, sample_spliced_windows, config.steps, config.learning_rate)
    return LanguageModel(tuple(languages), network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace `lang_pred` and its `score` in [0, 1], computed over each full text.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model has
    no languages. Ties go to the language that sorts first. Rows are processed independently:
    duplicates are kept, and empty input gives empty output.
    """
    prediction = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    if model.languages:
        pooled = text_udf(model.pool, "lang string, score double", _CHUNK_BYTES)(
            text_col
        )
        prediction = when(_has_letter(text_col), pooled).otherwise(prediction)
    return docs.withColumns({"lang_pred": prediction.lang, "score": prediction.score})


def language_spans(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace `spans`, which segments each text into (lang, start, end) structs.

    Offsets are in code points, with the end exclusive. Texts that would be `und` have no spans.
    """
    span_type = "array<struct<lang:string,start:bigint,end:bigint>>"
    spans = array().cast(span_type)
    if model.languages:
        predicted_spans = text_udf(model.spans, span_type)(text_col)
        spans = when(_has_letter(text_col), predicted_spans).otherwise(spans)
    return docs.withColumn("spans", spans)


def _has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")


def _sample_excerpts(docs: DataFrame, config: TrainingConfig) -> pa.Table:
    labelled = docs.filter(col("lang").isNotNull() & _has_letter("text"))
    # Count distinct texts so that a heavily duplicated one cannot use up its language's quota.
    sizes = checkpoint(
        labelled.groupBy("lang").agg(approx_count_distinct("text").alias("texts"))
    )
    quota = config.max_documents / max(sizes.count(), 1)
    seed = lit(config.seed)
    max_offset = greatest(length("text") - config.excerpt_chars, lit(0))
    start = (1 + pmod(xxhash64("text", seed), max_offset + 1)).cast("int")
    excerpts = (
        attach(labelled, sizes, ["lang"])
        .filter(uniform(seed, "text") * col("texts") < quota)
        .select("lang", substring("text", start, config.excerpt_chars).alias("excerpt"))
    )
    return bounded_sample(
        checkpoint(excerpts.distinct()), excerpts.columns, config.max_documents
    )


def _window_positions(starts: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Return byte positions with one column per window, padded with -1 past the end of the text."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(positions < text_ends, positions, -1)


def _gather_padded_bytes(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.where(positions >= 0, data[positions], np.intp(PAD))
