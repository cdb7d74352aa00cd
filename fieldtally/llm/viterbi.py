"""Exact Viterbi decoding of sequences split into blocks and distributed across tasks.

Each step is a matrix of state transition scores, and a block of steps reduces to one such matrix
by max-plus multiplication. A long sequence is first decoded with each block as a single step. This
determines the states at the block boundaries, so the blocks can then be decoded independently.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    collect_set,
    inline_outer,
    lit,
    sort_array,
    struct,
)

from fieldtally.llm.frames import with_join_hint
from fieldtally.operators.joins import attach, null_safe_join
from fieldtally.sources.scratch import checkpoint


def best_path(
    steps: np.ndarray, entry_state: int, final_state: int | None = None
) -> list[int]:
    """Return the Viterbi path: `entry_state`, then one state per step. Lower states win ties."""
    scores = np.where(np.arange(steps.shape[1]) == entry_state, 0.0, -np.inf)
    backpointers = []
    for step in steps:
        path_scores = scores[:, None] + step
        backpointers.append(path_scores.argmax(axis=0))
        scores = path_scores.max(axis=0)
    path = [int(scores.argmax()) if final_state is None else final_state]
    for prev_states in reversed(backpointers):
        path.append(int(prev_states[path[-1]]))
    return path[::-1]


def max_plus_product(steps: np.ndarray) -> np.ndarray:
    """Return the best path score through all steps for each pair of start and end states."""
    identity = np.where(np.eye(steps.shape[1], dtype=bool), 0.0, -np.inf)
    return reduce(
        lambda acc, step: (acc[:, :, None] + step).max(axis=1), steps, identity
    )


def block_index(size: int) -> Column:
    """Map `position` to `block`, truncating so repeated blocking converges to 0 for both signs."""
    return call_function("div", col("position"), lit(size)).alias("block")


def group_into_blocks(items: DataFrame, size: int) -> DataFrame:
    """Group each `sequence`'s distinct (`position`, `value`) into blocks of sorted `items`."""
    sorted_items = sort_array(collect_set(struct("position", "value")))
    return items.groupBy("sequence", block_index(size)).agg(sorted_items.alias("items"))


def with_boundary_states(
    blocks: DataFrame, block_matrix: Column, states: int, start: int, size: int
) -> DataFrame:
    """Add the Viterbi path's states before (`entry`) and at the end of (`final`) each block.

    `final` is null for a sequence's last block. `block_matrix` is the block's flattened max-plus
    product and is evaluated only for multi-block sequences. Each task processes at most about
    `size` blocks of a sequence at once.
    """
    block_counts = blocks.groupBy("sequence").count()
    multi_block_sequences = checkpoint(
        block_counts.filter(col("count") > 1).select("sequence")
    )
    if multi_block_sequences.isEmpty():
        return blocks.withColumns({"entry": lit(start), "final": lit(None).cast("int")})

    def to_step_matrices(items: list[dict]) -> np.ndarray:
        return np.array([item["value"] for item in items]).reshape(-1, states, states)

    @arrow_udf("array<double>")
    def multiply_steps(groups: pa.Array) -> pa.Array:
        return pa.array(
            [
                max_plus_product(to_step_matrices(items.as_py())).ravel()
                for items in groups
            ]
        )

    @arrow_udf("array<struct<block:bigint,entry:int,final:int>>")
    def decode_boundaries(
        groups: pa.Array, entry_states: pa.Array, final_states: pa.Array
    ) -> pa.Array:
        boundaries = []
        for group, entry_state, final_state in zip(
            groups, entry_states.to_pylist(), final_states.to_pylist()
        ):
            items = group.as_py()
            path = best_path(to_step_matrices(items), entry_state, final_state)
            boundaries.append(
                list(
                    zip(
                        (item["position"] for item in items),
                        path,
                        [*path[1:-1], final_state],
                    )
                )
            )
        fields = [("block", pa.int64()), ("entry", pa.int32()), ("final", pa.int32())]
        return pa.array(boundaries, pa.list_(pa.struct(fields)))

    keys = blocks.select("sequence", "block")
    steps = attach(
        blocks, multi_block_sequences, ["sequence"], "inner", like=keys
    ).select("sequence", col("block").alias("position"), block_matrix.alias("value"))
    groups = checkpoint(group_into_blocks(steps, size))
    groups = with_boundary_states(groups, multiply_steps("items"), states, start, size)
    boundaries = groups.select(
        "sequence", inline_outer(decode_boundaries("items", "entry", "final"))
    )
    with_boundaries = null_safe_join(
        blocks, with_join_hint(boundaries), keys.columns, "left"
    )
    return with_boundaries.fillna({"entry": start})
