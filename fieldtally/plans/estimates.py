"""Approximate aggregation plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.jobs.trips import store_day_sketches, estimate_trip_distinct_counts
from fieldtally.operators import estimates
from fieldtally.plans import inputs
from fieldtally.schemas import DAILY_SCORES
from fieldtally.sources.warehouse import Warehouse, read_table


def approx_taxa_board(spark: SparkSession, folder: str) -> DataFrame:
    """Build the all-time leaderboard with an approximate distinct taxon count per observer."""
    return estimates.estimate_taxa_board(inputs.observations(spark, folder))


def approx_trip_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct observer and taxon counts per trip from stored daily sketches."""
    warehouse = Warehouse.scratch(spark, folder)
    store_day_sketches(warehouse)
    return estimate_trip_distinct_counts(warehouse)


def approx_upload_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate upload lag quantiles for each observation day."""
    return estimates.estimate_upload_lag(inputs.observations(spark, folder))


def approx_frequent_taxa(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequently observed taxa with approximate counts."""
    return estimates.estimate_frequent_taxa(inputs.observations(spark, folder))


def approx_points_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each participant's points percentile (the share scoring the same or lower)."""
    return estimates.estimate_points_percentiles(
        read_table(spark, folder, DAILY_SCORES)
    )
