"""Document-level features that separate prose from all-caps text, menus, noise and repetition."""

from __future__ import annotations

from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa

from fieldtally.llm.arrays import (
    count_shingles,
    matrix_to_list_array,
    split_words,
    utf8_bytes,
)

FEATURE_NAMES = (
    "symbol_share",
    "punctuation_share",
    "capital_share",
    "digit_share",
    "line_break_share",
    "log_words",
    "log_word_bytes",
    "short_word_share",
    "commonest_word_share",
    "stutter_share",
    "repeated_trigram_share",
)

# Character classes for the first five features. Where they overlap, the later one takes precedence.
_CHARACTER_CLASSES = (punctuation, ".,;:?'\"()-", ascii_uppercase, digits, "\n")
_SHORT_WORD_BYTES = 3


def text_statistics(texts: pa.Array) -> pa.Array:
    """Compute the `FEATURE_NAMES` features for each text in a batch. Empty texts get all zeros."""
    num_texts = len(texts)
    char_ratios = _character_class_ratios(texts)
    words = split_words(texts)
    word_to_text = np.repeat(np.arange(num_texts), words.per_text)
    word_count = np.maximum(words.per_text, 1)

    def average_per_word(text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, minlength=num_texts) / word_count

    unigrams = count_shingles(words, 1)
    trigrams = count_shingles(words, 3)
    max_word_frequency = np.zeros(num_texts, np.int64)
    np.maximum.at(max_word_frequency, unigrams.texts, unigrams.counts)
    is_consecutive_repeat = (np.diff(words.hashes) == 0) & (np.diff(word_to_text) == 0)
    features = [
        char_ratios,
        np.log1p(words.per_text),
        np.log1p(average_per_word(word_to_text, words.lengths)),
        average_per_word(word_to_text, words.lengths <= _SHORT_WORD_BYTES),
        (max_word_frequency - 1) / word_count,
        average_per_word(word_to_text[1:], is_consecutive_repeat),
        average_per_word(trigrams.texts, trigrams.counts - 1),
    ]
    return matrix_to_list_array(np.column_stack(features).astype(np.float32))


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    """Return the fraction of each text's bytes in each of the `_CHARACTER_CLASSES`."""
    num_classes = len(_CHARACTER_CLASSES)
    byte_to_class = np.full(256, num_classes, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    data, lengths = utf8_bytes(texts)
    classes = byte_to_class[data]
    offsets = np.flatnonzero(classes < num_classes)
    bins = (
        np.searchsorted(np.cumsum(lengths), offsets, side="right") * num_classes
        + classes[offsets]
    )
    counts = np.bincount(bins, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return counts / np.maximum(lengths, 1)[:, None]
