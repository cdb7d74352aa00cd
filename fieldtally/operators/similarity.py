"""Detection of observers with near-duplicate taxon lists, a sign of shared or copied fieldwork."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    md5,
    sequence,
    sort_array,
    unhex,
    xxhash64,
)

from fieldtally.operators.joins import fan_out, join_in_tiles
from fieldtally.operators.taxa import get_observer_taxa
from fieldtally.sources.scratch import checkpoint

# Two lists form a candidate pair when all their MinHash values match in at least one band.
_HASHES_PER_BAND = 5
# Probability of missing a pair exactly at the threshold. It is lower for more similar pairs.
_FALSE_NEGATIVE_RATE = 0.005


def find_similar_observers(
    observations: DataFrame, min_similarity: float = 0.6, min_taxa: int = 10
) -> DataFrame:
    """Find login pairs with at least `min_taxa` taxa each and Jaccard similarity >= the minimum.

    Locality-sensitive hashing generates candidate pairs, which are then verified exactly, so there
    are no false positives and very few false negatives. Identical lists are deduplicated before
    hashing and verification, and expanded to their logins only in the result. List size is bounded
    by the number of taxa, not the number of observations.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    observer_lists = checkpoint(
        get_observer_taxa(observations)
        .groupBy("user_login")
        .agg(sort_array(collect_list("taxon_id")).alias("taxa"))
        .filter(array_size("taxa") >= min_taxa)
        .withColumn("list_id", unhex(md5(col("taxa").cast("string"))))
    )
    taxon_lists = observer_lists.select("list_id", "taxa").distinct()
    intersection_size = array_size(array_intersect("taxa_a", "taxa_b")).cast("bigint")
    union_size = array_size("taxa_a") + array_size("taxa_b") - col("shared_taxa")
    duplicate_lists = observer_lists.groupBy("list_id").count().filter(col("count") > 1)
    similar_pairs = (
        _find_candidate_pairs(taxon_lists, min_similarity)
        .union(duplicate_lists.select("list_id", "list_id"))
        .transform(fan_out, "list_a", "list_b")
        .join(taxon_lists.toDF("list_a", "taxa_a"), "list_a")
        .join(taxon_lists.toDF("list_b", "taxa_b"), "list_b")
        .withColumn("shared_taxa", intersection_size)
        .withColumn("similarity", col("shared_taxa") / union_size)
        .filter(col("similarity") >= min_similarity)
    )
    list_logins = observer_lists.select("list_id", "user_login")
    with_left_login = checkpoint(
        join_in_tiles(similar_pairs, list_logins.toDF("list_a", "one"), ["list_a"])
    )
    # Repartition by login to spread the pairs across all tasks when many logins share a list.
    return (
        join_in_tiles(
            fan_out(with_left_login, "one"),
            list_logins.toDF("list_b", "other"),
            ["list_b"],
        )
        .filter((col("list_a") != col("list_b")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("login_a"),
            greatest("one", "other").alias("login_b"),
            "shared_taxa",
            "similarity",
        )
    )


def _find_candidate_pairs(taxon_lists: DataFrame, min_similarity: float) -> DataFrame:
    """Find pairs of distinct lists in the same LSH bucket with a size ratio >= `min_similarity`."""
    band_miss_rate = max(1 - min_similarity**_HASHES_PER_BAND, _FALSE_NEGATIVE_RATE)
    num_bands = math.ceil(math.log(_FALSE_NEGATIVE_RATE) / math.log(band_miss_rate))
    seed = xxhash64("band", "taxon_id")
    min_hashes = [F.min(xxhash64(seed, lit(i))) for i in range(_HASHES_PER_BAND)]
    # Rows are already partitioned by list, so aggregating after the explode needs no shuffle.
    buckets = checkpoint(
        fan_out(taxon_lists, "list_id")
        .select(
            "list_id",
            array_size("taxa").alias("size"),
            explode("taxa").alias("taxon_id"),
        )
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("list_id", "size", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
        .select("bucket", "list_id", "size")
    )
    size_ratio = least("size_a", "size_b") / greatest("size_a", "size_b")
    return (
        buckets.toDF("bucket", "list_a", "size_a")
        .transform(
            join_in_tiles, buckets.toDF("bucket", "list_b", "size_b"), ["bucket"]
        )
        .filter((col("list_a") < col("list_b")) & (size_ratio >= min_similarity))
        .select("list_a", "list_b")
        .distinct()
    )
