"""Approximate aggregations using mergeable sketches whose size is independent of data volume."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_micros,
)

from fieldtally.functions.points import or_zero
from fieldtally.functions.times import utc_day
from fieldtally.operators.scope import attributed
from fieldtally.operators.trips import join_trips
from fieldtally.sources.scratch import checkpoint

# 2**14 HyperLogLog registers give a standard error of 0.8%. Low cardinalities are nearly exact.
_HLL_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000
# Percentiles are reported in increments of 100 / _PERCENTILE_STEPS.
_PERCENTILE_STEPS = 200
# A frequent-items sketch with _COUNTERS_PER_SHARE / share counters has an error below share / 5.
_COUNTERS_PER_SHARE = 20
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256

LAG_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def estimate_taxa_board(observations: DataFrame) -> DataFrame:
    """Compute each login's exact observation count and approximate distinct taxa in one shuffle."""
    approx_taxa = hll_sketch_estimate(hll_sketch_agg("taxon_id", _HLL_BITS))
    return (
        attributed(observations)
        .groupBy("user_login")
        .agg(count("*").alias("obs_count"), approx_taxa.alias("approx_taxa"))
    )


def day_sketches(observations: DataFrame) -> DataFrame:
    """Compute the exact observation count and HLL sketches of observers and taxa per UTC day."""
    # HLL sketches ignore empty strings, so add a prefix to ensure an empty login is counted.
    prefixed_login = concat(lit("@"), "user_login")
    return (
        observations.filter(col("observed_at").isNotNull())
        .groupBy(utc_day(col("observed_at")).alias("day"))
        .agg(
            count("*").alias("obs_count"),
            hll_sketch_agg(prefixed_login, _HLL_BITS).alias("observers"),
            hll_sketch_agg("taxon_id", _HLL_BITS).alias("taxa"),
        )
    )


def estimate_trip_counts(sketches: DataFrame, trip_windows: DataFrame) -> DataFrame:
    """Roll up `day_sketches` to each trip's observation count and approximate observers and taxa."""
    trip_counts = (
        join_trips(sketches, col("day"), trip_windows)
        .groupBy("trip_key")
        .agg(
            F.sum("obs_count").alias("obs_count"),
            hll_sketch_estimate(hll_union_agg("observers")).alias("approx_observers"),
            hll_sketch_estimate(hll_union_agg("taxa")).alias("approx_taxa"),
        )
    )
    return (
        trip_windows.select("trip_key").join(trip_counts, "trip_key", "left").fillna(0)
    )


def estimate_upload_lag(observations: DataFrame) -> DataFrame:
    """Estimate quantiles of the observation-to-upload lag in seconds, per UTC observation day."""
    lag_seconds = (unix_micros("created_at") - unix_micros("time_observed_at")) / 1e6
    quantiles = percentile_approx(
        lag_seconds, list(LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        observations.dropna(subset=["time_observed_at", "created_at"])
        .groupBy(utc_day(col("time_observed_at")).alias("day"))
        .agg(
            count("*").alias("obs_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
        )
    )


def estimate_frequent_taxa(
    observations: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Estimate counts for all taxa with at least `min_share` of the identified observations.

    The count error is less than a quarter of that share, and taxa below three quarters of it are
    never reported.
    """
    num_counters = math.ceil(_COUNTERS_PER_SHARE / min_share)
    identified = observations.filter(col("taxon_id").isNotNull())
    # Use the midpoint between the share that must be reported and the share that must be excluded.
    min_count = 0.875 * min_share * identified.agg(count("*")).scalar()
    return (
        identified.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k(taxon_id, {num_counters}, {num_counters})").alias(
                "leaders"
            )
        )
        .select(inline("leaders"))
        .groupBy(col("item").alias("taxon_id"))
        .agg(F.sum("count").alias("approx_count"))
        .filter(col("approx_count") >= min_count)
    )


def estimate_points_percentiles(daily_scores: DataFrame) -> DataFrame:
    """Compute each person's exact total and the approximate percentage of people at or below it."""
    totals = checkpoint(
        daily_scores.filter(col("roster_id").isNotNull())
        .groupBy("roster_id")
        .agg(or_zero(F.sum("points")).alias("total_points"))
    )
    probabilities = [
        step / _PERCENTILE_STEPS for step in range(1, _PERCENTILE_STEPS + 1)
    ]
    quantiles = totals.approxQuantile(
        "total_points", probabilities, 1 / _QUANTILE_ACCURACY
    )
    quantile_rank = _count_at_most(quantiles, col("total_points").cast("double"))
    return totals.withColumn("percentile", quantile_rank * (100 / _PERCENTILE_STEPS))


def _count_at_most(quantiles: list[float], value: Column) -> Column:
    quantile_array = from_json(lit(str(quantiles)), "array<double>")
    return array_size(F.filter(quantile_array, lambda quantile: quantile <= value))
