"""Find taxon pairs that co-occur on a day list: one observer's distinct taxa on one UTC day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_size,
    bit_count,
    bit_or,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    when,
    zip_with,
)

from fieldtally.functions.points import or_zero
from fieldtally.functions.times import utc_day
from fieldtally.operators.joins import broadcast_if_small, fan_out
from fieldtally.sources.scratch import checkpoint

# At most this many of the longest lists are counted by bitmap instead of exploded into pairs.
_MAX_LONG_LISTS = 1_024
_WORD_BITS = 64


def find_frequent_pairs(
    observations: DataFrame, min_lists: int = 2, support_divisor: int = 2_000
) -> DataFrame:
    """Return the taxon pairs that meet minimum support, with their exact lift.

    A pair must appear on at least `min_lists` lists and at least 1/`support_divisor` of all lists.
    Three optimizations avoid generating every pair of every list while keeping the result exact:

    - Taxa below minimum support cannot be in a frequent pair and are pruned. The remaining taxa
      number at most `support_divisor` times the mean list length, which bounds both the list size
      and the pair counts that a task shuffles.
    - Lists that are identical after pruning are deduplicated and weighted by their count.
    - Fewer lists than the minimum support cannot make a pair frequent on their own. The longest
      lists therefore skip candidate generation and only add support to pairs from other lists.
    """
    entries = checkpoint(
        observations.select(
            "user_login", utc_day(col("observed_at")).alias("day"), "taxon_id"
        )
        .dropna()
        .distinct()
    )
    list_count = entries.select("user_login", "day").distinct().count()
    min_support = max(1, min_lists, -(-list_count // support_divisor))
    frequent_taxa = checkpoint(
        entries.groupBy("taxon_id").count().filter(col("count") >= min_support)
    )
    lists = checkpoint(
        entries.join(broadcast_if_small(frequent_taxa), "taxon_id", "left_semi")
        .groupBy("user_login", "day")
        .agg(sort_array(collect_list("taxon_id")).alias("taxa"))
        .filter(array_size("taxa") > 1)
        .select(monotonically_increasing_id().alias("list_id"), "taxa")
    )
    longest_first = lists.orderBy(array_size("taxa").desc(), "list_id").select(
        "list_id"
    )
    long_ids = [
        row.list_id for row in longest_first.take(min(min_support - 1, _MAX_LONG_LISTS))
    ]
    is_long = col("list_id").isin(long_ids)
    taxon_stats = frequent_taxa.join(
        _build_long_list_bitmaps(lists.filter(is_long), long_ids), "taxon_id", "left"
    )
    pair_support = col("on_others") + _count_common_bits(col("bits_a"), col("bits_b"))
    support_product = col("lists_a").cast("double") * col("lists_b")
    lift = col("shared_lists") * float(list_count) / support_product
    return (
        _count_pairs(lists.filter(~is_long))
        .filter(col("on_others") + len(long_ids) >= min_support)
        .join(taxon_stats.toDF("taxon_a", "lists_a", "bits_a"), "taxon_a")
        .join(taxon_stats.toDF("taxon_b", "lists_b", "bits_b"), "taxon_b")
        .withColumn("shared_lists", pair_support)
        .filter(col("shared_lists") >= min_support)
        .select(
            "taxon_a",
            "taxon_b",
            "shared_lists",
            "lists_a",
            "lists_b",
            lift.alias("lift"),
        )
    )


def _build_long_list_bitmaps(long_lists: DataFrame, long_ids: list[int]) -> DataFrame:
    """Build a bitmap (array of words) per taxon, with a bit set per long list that contains it."""
    bit_index = array_position(lit(long_ids).cast("array<bigint>"), col("list_id")) - 1
    bit_mask = expr(f"shiftleft(1L, int(slot % {_WORD_BITS}))")
    words = [
        bit_or(
            when(floor(col("slot") / _WORD_BITS) == word_index, bit_mask).otherwise(0)
        )
        for word_index in range(len(long_ids) // _WORD_BITS + 1)
    ]
    return (
        long_lists.withColumn("slot", bit_index)
        .select("slot", explode("taxa").alias("taxon_id"))
        .groupBy("taxon_id")
        .agg(array(words).alias("bits"))
    )


def _count_common_bits(a: Column, b: Column) -> Column:
    counts = zip_with(a, b, lambda x, y: bit_count(x.bitwiseAND(y)))
    return or_zero(aggregate(counts, lit(0), lambda acc, count: acc + count))


def _count_pairs(lists: DataFrame) -> DataFrame:
    """Count the lists containing each pair. Map-side aggregation means only counts are shuffled."""
    remaining_taxa = F.slice("taxa", col("pos") + 2, array_size("taxa"))
    return (
        lists.groupBy("taxa")
        .count()
        .transform(fan_out, "taxa")
        .select("count", "taxa", posexplode("taxa").alias("pos", "taxon_a"))
        .select("count", "taxon_a", explode(remaining_taxa).alias("taxon_b"))
        .groupBy("taxon_a", "taxon_b")
        .agg(F.sum("count").alias("on_others"))
    )
