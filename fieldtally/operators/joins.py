"""Joins and group statistics for large inputs and skewed keys."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from itertools import accumulate
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    map_entries,
    octet_length,
    pmod,
    rand,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from fieldtally.sources.scratch import checkpoint

MAX_BROADCAST_BYTES = 64 * 2**20

# Target number of bytes per sort task, small enough to avoid spilling.
SORT_BYTES = 64 * 2**20

# Approximate number of keys sampled per range, as in Spark's own range partitioner.
_SAMPLES_PER_RANGE = 300

# Number of salt values used to spread a skewed group across tasks.
SALTS = 1_024

# A key is frequent if it accounts for more than this fraction of the rows.
SUPPORT = 0.001

# Rows per salt value for a frequent key. The salt count is capped at the shuffle partition count.
ROWS_PER_SALT = 128

# A skewed bucket is split into a grid of tiles: target rows per tile side, and the grid size limit.
TILE_ROWS = 1_024
MAX_TILES_PER_SIDE = 64

# Bits set per key, all in one 64-bit word. A Bloom filter has as many words as fit in a broadcast.
_BLOOM_BITS_PER_KEY = 3

# Per-row and per-value overhead in a broadcast hash table, excluding string contents.
_BYTES_PER_ROW = 48
_BYTES_PER_VALUE = 8


class KeySet:
    """Join keys shared by multiple filters, with a cached size check and cached Bloom filters."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows, self.columns = rows, rows.columns
        # Cached per tuple of comparison types, because a value's hash depends on its type.
        self.bloom_filters: dict[tuple[DataType, ...], DataFrame] = {}

    @classmethod
    def of(cls, keys: DataFrame | KeySet) -> KeySet:
        """Wrap a DataFrame in a `KeySet`, or return an existing `KeySet` unchanged."""
        return keys if isinstance(keys, cls) else cls(keys)

    @cached_property
    def are_few(self) -> bool:
        """Whether the keys are small enough to broadcast."""
        return fits_broadcast(self.rows)


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan `rows` and return whether their estimated size is within `MAX_BROADCAST_BYTES`."""
    return _estimate_total_bytes(rows) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size allows it, or a sort-merge join hint otherwise.

    Spark's size estimate ignores compression and explodes. AQE uses actual sizes, but only after
    shuffling the other side, which may be an entire stored table. `rows` is evaluated twice.
    """
    return broadcast(rows) if fits_broadcast(rows) else rows.hint("merge")


def get_distinct_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct keys of `rows`, checkpointed and hinted for filtering a large table."""
    return broadcast_if_small(checkpoint(rows.select(*key).distinct()))


def fan_out(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition to the full shuffle partition count ahead of a compute-heavy stage.

    AQE coalesces partitions by input size and would otherwise run the stage on very few tasks.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def repartition_by_key_range(
    rows: DataFrame, key: Sequence[str], row_sizes: DataFrame
) -> DataFrame:
    """Range-partition by a numeric key into about `SORT_BYTES` per range, numbered in `_range`.

    A fixed partition count would spill as the data grows, and `repartitionByRange` would need an
    extra full scan to sample keys. Bounds are instead computed from `row_sizes`, a cheaper
    DataFrame with each row's key and payload size in `bytes`, so `rows` is read only once.
    """
    range_key = coalesce(col(key[0]).cast("double"), lit(-inf))
    row_overhead = _estimate_value_bytes(lit(None).cast(rows.schema), rows.schema)
    bounds = _compute_range_bounds(row_sizes, range_key, col("bytes") + row_overhead)
    if len(bounds) == 2:
        return rows.withColumn("_range", lit(0)).repartition(1)
    bucketizer = Bucketizer(splits=bounds, inputCol="_place", outputCol="_bucket")
    return (
        bucketizer.transform(rows.withColumn("_place", range_key))
        .select(*rows.columns, col("_bucket").cast("int").alias("_range"))
        .repartitionById(len(bounds) - 1, "_range")
    )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size in bytes."""
    field_sizes = (
        _estimate_value_bytes(rows[i], field.dataType)
        for i, field in enumerate(rows.schema)
    )
    return sum(field_sizes, lit(_BYTES_PER_ROW))


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the key columns of `left`."""
    right_keys = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def semi_join(rows: DataFrame, keys: DataFrame | KeySet) -> DataFrame:
    """Return the rows with a null-safe match in `keys`. `keys` is read multiple times.

    If `keys` is too large to broadcast, a Bloom filter prunes `rows` before the shuffle.
    """
    keys = KeySet.of(keys)
    if keys.are_few:
        return null_safe_join(rows, broadcast(keys.rows), keys.columns, "left_semi")
    candidates, _ = split_by_bloom_filter(rows, keys)
    return null_safe_join(
        candidates, keys.rows.hint("merge"), keys.columns, "left_semi"
    )


def anti_join(rows: DataFrame, keys: DataFrame | KeySet) -> DataFrame:
    """Return the rows with no null-safe match in `keys`, shuffling no more than `semi_join`."""
    return union_all(anti_join_parts(rows, keys))


def anti_join_parts(rows: DataFrame, keys: DataFrame | KeySet) -> list[DataFrame]:
    """Return the `anti_join` result in parts: unshuffled rows first, then any shuffled rows."""
    keys = KeySet.of(keys)
    if keys.are_few:
        return [null_safe_join(rows, broadcast(keys.rows), keys.columns, "left_anti")]
    candidates, unmatched = split_by_bloom_filter(rows, keys)
    return [
        unmatched,
        null_safe_join(candidates, keys.rows.hint("merge"), keys.columns, "left_anti"),
    ]


def bitmap_semi_join(rows: DataFrame, serial_ids: DataFrame) -> DataFrame:
    """Return the rows whose serial ID is in `serial_ids`, a DataFrame with only that column.

    Consecutive IDs share a bitmap word, so far more fit in a broadcast than with one row per key.
    """
    [serial_id] = map(col, serial_ids.columns)
    word_index = shiftright(serial_id, 6)
    mask = _bit_mask(serial_id.bitwiseAND(63))
    bitmap = checkpoint(
        serial_ids.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    is_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) != 0)
    return rows.join(broadcast_if_small(bitmap), is_match, "left_semi")


def look_up(
    rows: DataFrame, key: str, table: DataFrame, table_key: str, how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table aggregated by the join key.

    AQE splits a skewed partition only if both sides come directly from a shuffle. A plain join
    would reuse the aggregate's partitioning; a null-safe join hashes differently, forcing a shuffle.
    """
    lookup = table.filter(col(table_key).isNotNull()).withColumnRenamed(table_key, key)
    return null_safe_join(rows, lookup, [key], how)


def find_frequent_key_hashes(
    rows: DataFrame, key: Sequence[str], support: float = SUPPORT
) -> DataFrame:
    """Return up to 1 / `support` values of `key_hash`, including every frequent key's xxhash64.

    Uses the Misra-Gries summary behind Spark's `freqItems`: each task keeps 1 / `support` counters
    and decrements them all when none is free for a new key. Per-task counters are merged by the
    same rule. The result may contain false positives, so verify it with exact counts.
    """
    summary = rows.select(xxhash64(*key).alias("key_hash")).freqItems(
        ["key_hash"], support
    )
    return summary.select(explode(summary[0]).alias("key_hash"))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a null-safe inner or left shuffle join, salting frequent keys to mitigate skew.

    `table` should have few rows per key. Finding the frequent keys takes two extra passes over
    `rows`, or over `like` if given: a cheaper DataFrame with a subset of the columns of `rows`.
    """
    like = rows if like is None else like
    key_hash = xxhash64(*key)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = checkpoint(
        like.select(key_hash.alias("key_hash"))
        .join(broadcast(find_frequent_key_hashes(like, key)), "key_hash")
        .groupBy("key_hash")
        .agg(
            least(ceil(count("*") / ROWS_PER_SALT), lit(num_partitions)).alias("salts")
        )
    )
    num_salts = coalesce("salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("key_hash", key_hash).join(
            broadcast(hot_keys), "key_hash", "left"
        )
        return joined.select(*df.columns, salt.alias("salt"))

    salted = add_salt(rows, pmod(xxhash64(*like.columns), num_salts))
    replicated = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted, replicated.hint("merge"), [*key, "salt"], how).drop(
        "salt"
    )


def attach(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a null-safe broadcast join if `table` is small enough, or fall back to `salted_join`."""
    table = checkpoint(table)
    if fits_broadcast(table):
        return null_safe_join(rows, broadcast(table), key, how)
    return salted_join(rows, table, key, how, like)


def join_in_tiles(left: DataFrame, right: DataFrame, bucket: list[str]) -> DataFrame:
    """Run a many-to-many join on `bucket`, splitting each skewed bucket across a grid of tasks.

    These buckets are small in bytes but need many comparisons, so AQE would not split them. Each
    row pair is joined in exactly one tile. Tiling is skipped if `right` can be broadcast, since
    the work then follows the partitioning of `left`. `right` is read up to three times.
    """
    if fits_broadcast(right):
        return left.join(broadcast(right), bucket)
    tiles_per_side = least(ceil(col("count") / TILE_ROWS), lit(MAX_TILES_PER_SIDE))
    grid_sizes = (
        right.groupBy(bucket).count().select(*bucket, tiles_per_side.alias("_side"))
    )
    skewed_buckets = checkpoint(grid_sizes.filter(col("_side") > 1))
    if skewed_buckets.isEmpty():
        return left.join(right.hint("merge"), bucket)
    skewed_buckets = broadcast_if_small(skewed_buckets)
    tile_key = [*bucket, "_row", "_column"]

    def assign_tiles(
        rows: DataFrame, hash_axis: str, replication_axis: str
    ) -> DataFrame:
        grid_size = coalesce("_side", lit(1))
        return (
            rows.join(skewed_buckets, bucket, "left")
            .withColumn(hash_axis, pmod(xxhash64(*rows.columns), grid_size))
            .withColumn(replication_axis, explode(sequence(lit(0), grid_size - 1)))
            .drop("_side")
            .transform(fan_out, *tile_key)
        )

    tiled_left = assign_tiles(left, "_row", "_column")
    tiled_right = assign_tiles(right, "_column", "_row")
    return tiled_left.join(tiled_right.hint("merge"), tile_key).drop("_row", "_column")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def with_group_stats(
    rows: DataFrame,
    group: Sequence[str],
    **stats: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group-level aggregates to each row. Input rows are expected to be distinct.

    Each statistic is a pair of `F.sum`, `F.min` or `F.max` and its argument. A plain window would
    send a whole group to one task, so groups are salted and only partial aggregates are combined.
    Results are joined back on group and salt, which avoids replicating small groups.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(*rows.columns), lit(SALTS)))
    partial_aggs = salted.groupBy(*group, "_salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in stats.items())
    )
    group_window = Window.partitionBy(*group)
    group_stats = partial_aggs.withColumns(
        {
            name: agg_func(col(name)).over(group_window)
            for name, (agg_func, _) in stats.items()
        }
    )
    return null_safe_join(salted, group_stats, [*group, "_salt"]).drop("_salt")


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame | KeySet
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a Bloom filter of `keys`."""
    num_words = MAX_BROADCAST_BYTES // (_BYTES_PER_ROW + 2 * _BYTES_PER_VALUE)
    if not num_words:
        return rows, rows.limit(0)
    keys = KeySet.of(keys)
    key_types = tuple(rows.schema[key].dataType for key in keys.columns)
    key_hash = xxhash64(
        *(col(key).try_cast(dtype) for key, dtype in zip(keys.columns, key_types))
    )
    word_index = pmod(key_hash, lit(num_words))
    bit_positions = (
        shiftright(key_hash, 58 - 6 * i).bitwiseAND(63)
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), map(_bit_mask, bit_positions))
    if key_types not in keys.bloom_filters:
        by_word = keys.rows.groupBy(word_index.alias("_word"))
        keys.bloom_filters[key_types] = checkpoint(
            by_word.agg(bit_or(mask).alias("_bits"))
        )
    bloom_filter = keys.bloom_filters[key_types]
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).drop(*bloom_filter.columns), probed.filter(
        ~may_match
    ).drop(*bloom_filter.columns)


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), place.cast("int"))


def _compute_range_bounds(rows: DataFrame, place: Column, size: Column) -> list[float]:
    """Return ascending bounds, from -inf to inf, for equal-sized ranges within `SORT_BYTES`."""
    # Sample rows with probability proportional to size, so each represents at least `step_bytes`.
    step_bytes = SORT_BYTES // _SAMPLES_PER_RANGE
    sampled_rows = rows.filter(rand(seed=0) * step_bytes < size).select(
        place, greatest(size, lit(step_bytes))
    )
    sample = sorted(sampled_rows.collect())
    cumulative_bytes = list(accumulate(weight for _, weight in sample))
    total_bytes = max(cumulative_bytes, default=0)
    num_ranges = 1 + total_bytes // SORT_BYTES
    splits = (
        sample[bisect(cumulative_bytes, total_bytes * i // num_ranges)][0]
        for i in range(1, num_ranges)
    )
    return sorted({-inf, *splits, inf})


def _estimate_total_bytes(rows: DataFrame) -> int:
    field_sizes = (
        _estimate_value_bytes(rows[i], field.dataType)
        for i, field in enumerate(rows.schema)
    )
    [(total_bytes,)] = rows.agg(F.sum(sum(field_sizes, lit(_BYTES_PER_ROW)))).collect()
    return total_bytes or 0


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in bytes within a row, including any nested values."""
    zero = lit(0).cast("long")
    match kind:
        case StringType() | BinaryType():
            payload_bytes = octet_length(value)
        case StructType():
            payload_bytes = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                zero,
            )
        case ArrayType():
            payload_bytes = aggregate(
                value,
                zero,
                lambda acc, item: acc + _estimate_value_bytes(item, kind.elementType),
            )
        case MapType():
            entry_type = (
                StructType().add("key", kind.keyType).add("value", kind.valueType)
            )
            payload_bytes = _estimate_value_bytes(
                map_entries(value), ArrayType(entry_type)
            )
        case _:
            payload_bytes = zero
    return coalesce(payload_bytes, zero) + _BYTES_PER_VALUE
