"""Task-local operations on batches of integer vectors. Shorter vectors are zero-padded."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LONG_MAX = 2**63 - 1

# Maximum number of scores held in memory at once.
_MAX_SCORES_PER_BLOCK = 2**21

# Relax bounds by this fraction of the vector norms, well above double-precision rounding error.
_ROUNDING_MARGIN = 1e-6


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def row_blocks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Return row slices sized to bound the memory used by each block of scores."""
    block_size = max(1, _MAX_SCORES_PER_BLOCK // max(num_columns, 1))
    return (
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    )


def inner_products(
    left: np.ndarray, right: np.ndarray, dtype: type = float
) -> np.ndarray:
    """Compute pairwise inner products between the rows of `left` and `right`."""
    width = min(left.shape[1], right.shape[1])
    return (
        left[:, :width].astype(dtype, copy=False)
        @ right[:, :width].astype(dtype, copy=False).T
    )


def norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.linalg.norm(vectors.astype(float, copy=False), axis=1)


def nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest pivot and an upper bound on the distance to it."""
    vector_norms = norms(vectors)
    pivot_norms = norms(pivots)
    partial_sq_distances = pivot_norms**2 - 2 * inner_products(vectors, pivots)
    assignments = partial_sq_distances.argmin(axis=1)
    distances = np.sqrt(
        np.maximum(partial_sq_distances.min(axis=1) + vector_norms**2, 0)
    )
    return assignments, distances + _ROUNDING_MARGIN * (
        vector_norms + pivot_norms[assignments]
    )


def choose_pivots(
    sample: np.ndarray, max_pivots: int, num_iterations: int = 5
) -> np.ndarray:
    """Return up to `max_pivots` k-means centroids of a sample in greedy nearest-neighbour order."""
    _, unique_indices = np.unique(sample, axis=0, return_index=True)
    pivots = sample[np.sort(unique_indices)[:max_pivots]].astype(float)
    for _ in range(num_iterations):
        assignments, _ = nearest_pivots(sample, pivots)
        pivots = np.array(
            [
                sample[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    order = [0]
    remaining = list(range(1, len(pivots)))
    while remaining:
        order.append(
            remaining.pop(norms(pivots[remaining] - pivots[order[-1]]).argmin())
        )
    return pivots[order]


def compute_pruning_bounds(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    pivots: np.ndarray,
    k: int,
) -> np.ndarray:
    """For each query and pivot, return a lower bound on a top-k row's distance from the pivot.

    The k-th best candidate sets the score threshold for a result, and a row at distance d from
    pivot p scores at most q.p + |q| d.
    """
    query_norms = norms(queries)[:, None]
    scores = inner_products(
        queries, candidates
    ) - _ROUNDING_MARGIN * query_norms * norms(candidates)
    scores[query_ids[:, None] == candidate_ids] = -np.inf
    if len(candidates) < k:
        return np.full((len(queries), len(pivots)), -np.inf)
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    # Scores outside the 64-bit range are clamped and tie, so their true values cannot prune rows.
    threshold = np.where(
        threshold <= -LONG_MAX,
        -np.inf,
        np.minimum(threshold, (1 - _ROUNDING_MARGIN) * LONG_MAX),
    )
    return (threshold - inner_products(queries, pivots)) / np.maximum(query_norms, 1)


def top_scores(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield top-k (query id, id, exact score) arrays without self-matches. Smaller ids win ties."""
    order = np.argsort(ids)
    # Doubles are exact if no partial sum can exceed 2 ** 53. Otherwise use Python integers.
    dtype = float if norms(queries).max() * norms(vectors).max() < 2**52 else object
    ids = ids[order]
    vectors = vectors[order].astype(dtype)
    k = min(k, len(ids))
    for block in row_blocks(len(queries), len(vectors)):
        scores = (
            inner_products(queries[block], vectors, dtype)
            .clip(-LONG_MAX, LONG_MAX)
            .astype(np.int64)
        )
        is_self_match = query_ids[block, None] == ids
        scores[is_self_match] = -LONG_MAX - 1
        threshold = np.partition(scores, -k, axis=1)[:, -k, None]
        is_above = scores > threshold
        is_tied = scores == threshold
        max_ties = k - is_above.sum(axis=1, keepdims=True)
        query_idx, row_idx = np.nonzero(
            (is_above | is_tied & (is_tied.cumsum(axis=1) <= max_ties)) & ~is_self_match
        )
        yield query_ids[block][query_idx], ids[row_idx], scores[query_idx, row_idx]
