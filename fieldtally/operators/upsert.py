"""Merge a batch of changes into a target table by key.

A batch is usually much smaller than its target. If its keys are small enough to broadcast, target
rows are not shuffled. A larger batch shuffles only the target rows that may match its keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    first,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
)

from fieldtally.operators.joins import (
    KeySet,
    repartition_by_key_range,
    null_safe_join,
    estimate_row_bytes,
    semi_join,
    anti_join,
)
from fieldtally.sources.scratch import checkpoint


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest `order_by` value for each key. Nulls sort lowest.

    Uses an aggregation rather than a ranking window, so each task shuffles only one row per key.
    """
    value_columns = [name for name in df.columns if name not in key]
    latest = max_by(struct(*value_columns), struct(*order_by))
    return df.groupBy(*key).agg(latest.alias("_last")).select(*key, "_last.*")


def upsert(target: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert rows for new keys and update the columns present in `changes` for existing keys.

    `changes` must have one row per key. Its nulls also overwrite existing values. Columns missing
    from `changes` keep their existing value and are null for new keys.
    """
    changed_keys = checkpoint(changes.select(*key))
    return replace_groups(
        target, changed_keys, get_changed_rows(target, changes, changed_keys)
    )


def get_changed_rows(
    target: DataFrame, changes: DataFrame, changed_keys: DataFrame | KeySet
) -> DataFrame:
    """Return the full rows that an upsert writes for `changed_keys`, each with its `action`."""
    changed_keys = KeySet.of(changed_keys)
    target_only_columns = [
        name for name in target.columns if name not in changes.columns
    ]
    existing = target.select(
        *changed_keys.columns, *target_only_columns, lit("updated").alias("action")
    )
    matched = semi_join(existing, changed_keys)
    # A null-safe join hashes differently and would reshuffle changes already partitioned by key.
    has_null_key = array_contains(array(*map(isnull, changed_keys.columns)), True)
    if changed_keys.rows.filter(has_null_key).isEmpty():
        joined = changes.join(matched, changed_keys.columns, "left")
    else:
        joined = null_safe_join(changes, matched, changed_keys.columns, "left")
    return joined.fillna("inserted", ["action"])


def pair_old_and_new(
    target: DataFrame, changes: DataFrame, key: Sequence[str], change_sizes: DataFrame
) -> DataFrame:
    """Pair each target row (`old`) with its change (`new`), with null for an unmatched side.

    `changes` must have one row per key. A join would hash-partition the pairs. This output is
    range-partitioned by key, so it can be written to a range-partitioned table without a second
    shuffle. `change_sizes` holds the key and `bytes` of each change, so `changes` is read only once.
    """
    # Sizing the ranges takes an extra pass, so checkpoint to avoid rescanning the whole table.
    target = checkpoint(target)
    sizes = target.select(*key, estimate_row_bytes(target).alias("bytes")).unionByName(
        change_sizes
    )
    old_rows = target.select(*key, struct("*").alias("old"))
    new_rows = changes.select(*key, struct("*").alias("new"))
    key_window = Window.partitionBy(*key, "_range")
    return (
        repartition_by_key_range(
            old_rows.unionByName(new_rows, allowMissingColumns=True), key, sizes
        )
        .select(
            "old",
            first("new", ignorenulls=True).over(key_window).alias("new"),
            bool_or(isnotnull("old")).over(key_window).alias("is_stored"),
        )
        .filter(isnotnull("old") | ~col("is_stored"))
        .drop("is_stored")
    )


def upsert_rows(
    target: DataFrame, new_rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Insert or replace whole rows by key."""
    return replace_groups(target, new_rows.select(*key), new_rows)


def replace_groups(
    target: DataFrame, group_keys: DataFrame | KeySet, new_rows: DataFrame
) -> DataFrame:
    """Replace the target rows matching `group_keys` with `new_rows`. A group may end up empty."""
    return anti_join(target, group_keys).unionByName(new_rows.select(*target.columns))
