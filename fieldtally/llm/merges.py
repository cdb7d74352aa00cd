"""BPE merging with a segment tree over the byte positions of each piece.

The adjacent pair of tokens whose concatenation has the lowest rank is merged repeatedly, leftmost
first. The current tokens form a linked list indexed by starting byte offset. Leaf i of the tree
holds the rank of the pair starting at byte i, with i as the tie-breaker, and each node holds the
minimum of its children, so the root is the next merge. Each merge updates three leaves, so a piece
of n bytes takes O(n log n).

Short pieces are common, so they are merged in vectorized batches with one tree per array row. Long
pieces would stall the rest of a batch, so they are merged individually.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fieldtally.llm.arrays import expand_run_lengths, list_array, utf8_bytes

# Leaves per tree for each length bucket, and the total number of leaves per batch.
_WIDTHS = (8, 16, 32, 64, 128, 256)
_FOREST_LEAVES = 2**16

_NO_PAIR = 2**62
_ABSORBED = -1


class BpeMerger:
    """Converts pieces to token ids. A piece already in the vocabulary maps directly to its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = dict(ranks)
        self._tokens = pa.array(list(ranks))
        self._ids = pa.array(list(ranks.values()), pa.int32())
        merge_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merge_ranks), dtype=np.int64)
        self._pair_ranks = np.array([*merge_ranks.values(), -1])
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])

    def token_ids(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each piece."""
        matched_ids = self._ids.take(pc.index_in(pieces, self._tokens))
        is_token = matched_ids.is_valid().to_numpy(zero_copy_only=False)
        buckets = np.searchsorted(_WIDTHS, pc.binary_length(pieces).to_numpy())
        buckets[is_token] = -1

        results = [list_array(matched_ids.drop_null(), np.ones(is_token.sum(), int))]
        for bucket, width in enumerate(_WIDTHS):
            bucket_pieces = pieces.filter(buckets == bucket)
            batch_size = _FOREST_LEAVES // width
            for offset in range(0, len(bucket_pieces), batch_size):
                results.append(
                    self._together(bucket_pieces[offset : offset + batch_size], width)
                )
        long_pieces = pieces.filter(buckets == len(_WIDTHS)).to_pylist()
        results.append(pa.array(map(self.alone, long_pieces), pa.list_(pa.int32())))
        return pa.concat_arrays(results).take(
            np.argsort(np.argsort(buckets, kind="stable"))
        )

    def alone(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a single piece of any length."""
        ranks, size = self._ranks, len(piece)
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))

        def merge_priority(start: int) -> int:
            right_start = next_pos[start]
            rank = (
                ranks.get(piece[start : next_pos[right_start]])
                if right_start < size
                else None
            )
            return _NO_PAIR if rank is None else rank * size + start

        def update_tree(position: int, priority: int) -> None:
            node = size + position
            while node and tree[node] != priority:
                tree[node], priority = priority, min(priority, tree[node ^ 1])
                node >>= 1

        tree = [_NO_PAIR] * size + [merge_priority(start) for start in range(size)]
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree and tree[1] != _NO_PAIR:
            start = tree[1] % size
            right_start = next_pos[start]
            next_pos[start], next_pos[right_start] = next_pos[right_start], _ABSORBED
            prev_pos[next_pos[start]] = start
            update_tree(right_start, _NO_PAIR)
            for position in (max(prev_pos[start], 0), start):
                update_tree(position, merge_priority(position))
        return [
            ranks[piece[start:end]]
            for start, end in enumerate(next_pos)
            if end != _ABSORBED
        ]

    def _together(self, pieces: pa.BinaryArray, width: int) -> pa.ListArray:
        """Merge a batch of pieces in lockstep. Each token row ends with an empty sentinel slot."""
        data, lengths = utf8_bytes(pieces)
        tokens = np.full((len(pieces), width + 1), _ABSORBED)
        tokens[expand_run_lengths(lengths)] = self._byte_ids[data]
        positions = np.tile(np.arange(width + 1), (len(pieces), 1))
        next_pos = positions + 1
        prev_pos = np.maximum(positions - 1, 0)

        def merge_priority(
            left: np.ndarray, right: np.ndarray, start: np.ndarray
        ) -> np.ndarray:
            rank = self._pair_ranks[
                self._pairs.get_indexer((left << 32 | right).ravel())
            ]
            return np.where(rank < 0, _NO_PAIR, rank * width + start.ravel()).reshape(
                left.shape
            )

        def update_trees(
            rows: np.ndarray, position: np.ndarray, priority: np.ndarray | int
        ) -> None:
            offsets = rows * (2 * width)
            node = width + position
            for _ in range(width.bit_length()):
                nodes[offsets + node] = priority
                priority = np.minimum(priority, nodes[offsets + (node ^ 1)])
                node = node >> 1

        trees = np.full((len(pieces), 2 * width), _NO_PAIR)
        trees[:, width:] = merge_priority(
            tokens[:, :-1], tokens[:, 1:], positions[:, :-1]
        )
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        rows, nodes = np.arange(len(pieces)), trees.ravel()
        while len(rows := rows[trees[rows, 1] != _NO_PAIR]):
            rank, start = np.divmod(trees[rows, 1], width)
            right_start = next_pos[rows, start]
            tokens[rows, start], tokens[rows, right_start] = rank, _ABSORBED
            next_pos[rows, start] = next_pos[rows, right_start]
            prev_pos[rows, next_pos[rows, start]] = start
            update_trees(rows, right_start, _NO_PAIR)
            for position in (prev_pos[rows, start], start):
                pair = tokens[rows, position], tokens[rows, next_pos[rows, position]]
                update_trees(rows, position, merge_priority(*pair, position))
        is_active = tokens != _ABSORBED
        return list_array(tokens[is_active].astype(np.int32), is_active.sum(axis=1))
