"""Exact ranks, row numbers and running totals without shuffling a whole group to one task.

A window function sorts each group in a single task, and a leaderboard is one group. Here rows are
range-partitioned evenly, the window runs within each partition, and global results come from
offsets computed from each partition's first and last rows. Range boundaries are sampled, so the
partitioned rows are checkpointed: both consumers, and any retried task, must see the same
partitions.

Every `order_by` is a list of ascending sort keys; see `fieldtally.functions.ordering`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from fieldtally.functions.ordering import desc_nulls_first_keys
from fieldtally.functions.points import or_zero
from fieldtally.operators.joins import fits_broadcast, null_safe_join
from fieldtally.sources.scratch import checkpoint


def dense_rank(
    df: DataFrame,
    order_by: Sequence[Column],
    group_cols: Sequence[str] = (),
    output_col: str = "rank",
) -> DataFrame:
    """Add each row's 1-based dense rank within its group. With unique keys, it is a row number."""
    partitioned = _slice(
        df, order_by, group_cols, lambda window: {"_local": F.dense_rank().over(window)}
    )
    with_offsets = _apply_partition_offsets(
        partitioned, order_by, group_cols, ties_share=True
    )
    return with_offsets.select(*df.columns, col("_global").alias(output_col))


def rank_by_score(
    df: DataFrame, score_col: str, group_cols: Sequence[str], output_col: str = "rank"
) -> DataFrame:
    """Add a dense rank by descending score. `df` is read twice, so checkpoint it if expensive.

    Ties are so common that the distinct scores are almost always small enough to broadcast. In
    that case only the distinct scores are ranked, which avoids shuffling `df`.
    """
    distinct_scores = checkpoint(df.select(*group_cols, score_col).distinct())
    if not fits_broadcast(distinct_scores):
        return dense_rank(df, desc_nulls_first_keys(score_col), group_cols, output_col)
    rank = F.dense_rank().over(
        Window.partitionBy(*group_cols).orderBy(*desc_nulls_first_keys(score_col))
    )
    ranks = distinct_scores.withColumn(output_col, rank.cast("bigint"))
    return null_safe_join(df, broadcast(ranks), distinct_scores.columns)


def with_running_total(
    df: DataFrame,
    amount: Column,
    order_by: Sequence[Column],
    group_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a running total of the integer `amount` within each group. Sort keys must be unique."""

    def build_window_cols(window: WindowSpec) -> dict[str, Column]:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {"_local": F.sum(amount).over(cumulative_window)}

    with_offsets = _apply_partition_offsets(
        _slice(df, order_by, group_cols, build_window_cols),
        order_by,
        group_cols,
        ties_share=False,
    )
    return with_offsets.select(*df.columns, col("_global").alias(output_col))


def chain(
    df: DataFrame, order_by: Sequence[str], group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1 and add `next`, a struct of the next row's sort keys.

    Sort keys must be unique. `next` is null for a group's last row.
    """
    sort_keys = [col(column) for column in order_by]

    def build_window_cols(window: WindowSpec) -> dict[str, Column]:
        return {
            "_local": row_number().over(window),
            "_next": lead(struct(sort_keys)).over(window),
        }

    with_offsets = _apply_partition_offsets(
        _slice(df, sort_keys, group_cols, build_window_cols),
        sort_keys,
        group_cols,
        ties_share=False,
    )
    next_key = coalesce("_next", "_next_slice_key")
    return with_offsets.select(
        *df.columns, col("_global").alias(output_col), next_key.alias("next")
    )


def number_rows(
    df: DataFrame, sort_exprs: Sequence[Column], output_col: str
) -> DataFrame:
    """Number all rows from 1 by `sort_exprs`, which may be descending, with a single shuffle."""
    partitioned = checkpoint(
        df.repartitionByRange(*sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    # Safe to collect: one row per shuffle partition, regardless of table size.
    partition_stats = (
        partitioned.groupBy("_slice").agg(F.min("_place"), count("*")).collect()
    )
    offsets, preceding_rows = {}, 0
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = preceding_rows + 1 - min_row_id
        preceding_rows += row_count
    offsets_sql = ",".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    offset = expr(f"array({offsets_sql})")[col("_slice")]
    return partitioned.select(*df.columns, (col("_place") + offset).alias(output_col))


def _slice(
    df: DataFrame,
    order_by: Sequence[Column],
    group_cols: Sequence[str],
    build_window_cols: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Range-partition the rows and compute the window columns within each partition."""
    # Salt with a row hash so a long run of ties, such as everyone on 0 points, can span partitions.
    partitioned = df.repartitionByRange(*group_cols, *order_by, xxhash64(*df.columns))
    window = Window.partitionBy("_slice", *group_cols).orderBy(*order_by)
    return checkpoint(
        partitioned.withColumn("_slice", spark_partition_id()).withColumns(
            build_window_cols(window)
        )
    )


def _apply_partition_offsets(
    partitioned: DataFrame,
    order_by: Sequence[Column],
    group_cols: Sequence[str],
    ties_share: bool,
) -> DataFrame:
    """Add `_global` (`_local` plus the offset from earlier partitions) and `_next_slice_key`.

    Only a partition's first and last groups can span partitions, so the offsets table has at most
    two rows per shuffle partition and is safe to broadcast.
    """
    grouped = partitioned.withColumn("_group", struct(lit(0), *group_cols))
    boundary_row = struct("_group", struct(*order_by).alias("key"), "_local")
    boundaries = (
        grouped.groupBy("_slice")
        .agg(F.min(boundary_row).alias("head"), F.max(boundary_row).alias("tail"))
        .withColumn(
            "_group", explode(array_distinct(array("head._group", "tail._group")))
        )
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    previous_tail = lag("tail").over(group_window)
    increment = previous_tail["_local"]
    if ties_share:
        increment -= (previous_tail["key"] == col("head.key")).cast("int")
    offsets = boundaries.withColumn("step", increment).select(
        "_slice",
        "_group",
        F.sum("step").over(group_window).alias("_offset"),
        lead("head.key").over(group_window).alias("_next_slice_key"),
    )
    return grouped.join(broadcast(offsets), ["_slice", "_group"], "left").withColumn(
        "_global", col("_local") + or_zero("_offset")
    )
