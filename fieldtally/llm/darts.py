"""DartMinHash signatures (Christiani, 2020) and exact similarity for weighted word shingles.

Each possible shingle maps to a strip of the plane containing points ("darts") drawn from a Poisson
process. A dart's vertical position is its rank. A text covers each of its shingles' strips up to a
width equal to the shingle's weight. Each dart is assigned to one signature slot, which keeps the
lowest-ranked dart that the text covers. Two texts keep the same dart with probability equal to
their weighted Jaccard similarity.

Strips are divided into unit cells whose darts are derived from a hash, so all texts see the same
darts and only the lowest cells are evaluated. A signature with k slots costs O(words + k log k).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from fieldtally.llm.arrays import (
    Shingles,
    count_shingles,
    expand_run_lengths,
    list_array,
    matrix_to_list_array,
    mix,
    split_words,
    struct_array,
)

_EMPTY_SLOT = np.iinfo(np.uint64).max

# Poisson(1) CDF for the number of darts per cell, scaled to the 64-bit hash range.
_POISSON_THRESHOLDS = (
    np.cumsum([2**64 / math.e / math.factorial(n) for n in range(14)])
).astype(np.uint64)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH parameters for near-duplicate detection.

    Each shingle has `shingle_words` words and is weighted by its count raised to `repeat_power`: 1
    compares texts as multisets and 0 as sets. Texts with similarity s share at least one LSH bucket
    with probability 1 - (1 - s ** band_rows) ** bands, by default 0.99995 at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    repeat_power: float = 1.0
    bands: int = 25
    band_rows: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.repeat_power <= 1):
            raise ValueError("threshold must be in (0, 1] and repeat_power in [0, 1]")
        if min(self.shingle_words, self.bands, self.band_rows) < 1:
            raise ValueError("shingle_words, bands and band_rows must be at least 1")

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's total shingle weight (`mass`) and LSH `buckets`, one per band."""
        shingles, weights = self._weigh(texts)
        signatures = compute_dart_minhash(
            shingles, weights, self.bands * self.band_rows
        )
        buckets = mix(np.arange(self.bands, dtype=np.uint64))
        for band_row in np.split(signatures, self.band_rows, axis=1):
            buckets = mix(buckets + band_row)
        return struct_array(
            mass=np.bincount(shingles.texts, weights),
            buckets=matrix_to_list_array(buckets.view(np.int64)),
        )

    def similarity(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Compute the exact weighted Jaccard similarity of each pair of texts."""
        (lhs, lhs_weights), (rhs, rhs_weights) = self._weigh(left), self._weigh(right)
        rhs_idx = np.searchsorted(rhs.keys, lhs.keys).clip(max=len(rhs.keys) - 1)
        matched_weights = np.where(
            rhs.keys[rhs_idx] == lhs.keys, rhs_weights[rhs_idx], 0
        )
        intersection = np.bincount(lhs.texts, np.minimum(lhs_weights, matched_weights))
        total_weight = np.bincount(lhs.texts, lhs_weights) + np.bincount(
            rhs.texts, rhs_weights
        )
        return pa.array(intersection / (total_weight - intersection))

    def weighted_shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingles as an array of (shingle, weight) structs."""
        shingles, weights = self._weigh(texts)
        entries = struct_array(shingle=shingles.hashes.view(np.int64), weight=weights)
        return list_array(entries, np.bincount(shingles.texts))

    def _weigh(self, texts: pa.Array) -> tuple[Shingles, np.ndarray]:
        shingles = count_shingles(split_words(texts), self.shingle_words)
        return shingles, shingles.counts ** float(self.repeat_power)


def compute_dart_minhash(
    shingles: Shingles, weights: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute signatures holding the minimum rank of the covered darts per text and slot."""
    total_weight = np.bincount(shingles.texts, weights)
    signatures = np.full((len(total_weight), num_slots), _EMPTY_SLOT)
    # This many rows of cells hold enough darts to fill every slot with probability about 2/3.
    depth = np.ceil(num_slots * (math.log(num_slots) + 1) / total_weight).astype(
        np.int64
    )

    # Split each strip into unit-width columns. Only a shingle's last column can be partly covered.
    shingle_idx, column_offset = expand_run_lengths(np.ceil(weights).astype(np.int64))
    seeds = mix(mix(shingles.hashes)[shingle_idx] + column_offset.view(np.uint64))
    text_idx = shingles.texts[shingle_idx]
    coverage = weights[shingle_idx] - column_offset

    for attempt in count():
        column_idx, level = expand_run_lengths(depth[text_idx])
        level = (level + (attempt * depth)[text_idx][column_idx]).view(np.uint64)
        cells = mix(seeds[column_idx] + level)
        cell_idx, dart_idx = expand_run_lengths(
            np.searchsorted(_POISSON_THRESHOLDS, cells)
        )
        darts = mix(cells[cell_idx] + dart_idx.view(np.uint64))
        column_idx = column_idx[cell_idx]

        # Dart hash layout: 16 bits for the slot, 12 for the x offset in the cell and 36 for y.
        bits = darts.view(np.int64)
        slot = text_idx[column_idx] * num_slots + ((bits & 0xFFFF) * num_slots >> 16)
        is_covered = (bits >> 16 & 0xFFF) < coverage[column_idx] * 0x1000
        ranks = level[cell_idx] << np.uint64(36) | darts >> np.uint64(28)
        np.minimum.at(
            signatures.ravel(), slot, np.where(is_covered, ranks, _EMPTY_SLOT)
        )

        incomplete = (signatures == _EMPTY_SLOT).any(axis=1)[text_idx]
        if not incomplete.any():
            return signatures
        seeds = seeds[incomplete]
        text_idx = text_idx[incomplete]
        coverage = coverage[incomplete]
