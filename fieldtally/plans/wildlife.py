"""Plans for taxonomic and spatial analysis of observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators import cooccurrence, places, taxa
from fieldtally.plans import inputs
from fieldtally.schemas import TRIP_WINDOWS
from fieldtally.sources.warehouse import read_table


def taxon_checklist(spark: SparkSession, folder: str) -> DataFrame:
    """List each recorded taxon with its latest name, counts, observers and time span."""
    return taxa.build_checklist(inputs.observations(spark, folder))


def taxonomy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up observation, taxon and observer counts from genus to the grand total."""
    return taxa.build_taxonomy_rollup(inputs.observations(spark, folder))


def taxon_accumulation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily cumulative count of distinct taxa for each trip."""
    trip_windows = read_table(spark, folder, TRIP_WINDOWS)
    return taxa.compute_accumulation_curves(
        inputs.observations(spark, folder), trip_windows
    )


def taxon_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of taxa frequently recorded by the same observer on the same day."""
    return cooccurrence.find_frequent_pairs(inputs.observations(spark, folder))


def leaf_taxa_board(spark: SparkSession, folder: str) -> DataFrame:
    """Count each observer's leaf taxa, excluding ancestors of other taxa they recorded."""
    observations = inputs.observations(spark, folder)
    return taxa.build_leaf_taxa_board(
        observations, taxa.extract_parent_links(observations)
    )


def observation_field_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count uses of each free-form field value, such as a life stage or habitat."""
    return taxa.field_values(inputs.observations(spark, folder))


def grid_richness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sampling effort, taxon richness and the most frequent taxon per grid cell."""
    return places.compute_grid_richness(inputs.observations(spark, folder))


def hotspot_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Group high-density grid cells into connected regions."""
    return places.find_hotspot_regions(inputs.observations(spark, folder))
