"""Maintenance plans for stored observations: repair, soft deletes and version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.jobs import upkeep
from fieldtally.operators import versions
from fieldtally.plans import inputs
from fieldtally.schemas import OBSERVATIONS
from fieldtally.sources.warehouse import Warehouse


def repair_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing observation fields and return the time, taxonomy and media columns."""
    warehouse = Warehouse.scratch(spark, folder)
    upkeep.repair_observations(warehouse)
    time_cols = ("observed_on", "time_observed_at", "observed_at")
    taxon_cols = (
        f"taxon_{field}"
        for field in ("id", "name", "rank", "kingdom", "family", "genus")
    )
    return warehouse.read(OBSERVATIONS).select(
        "inat_obs_id",
        *time_cols,
        *taxon_cols,
        "is_research",
        "photo_url",
        "photo_count",
        "is_captive",
    )


def soft_delete_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observation's soft-delete status, based on the service's complete listings."""
    warehouse = Warehouse.scratch(spark, folder)
    upkeep.soft_delete(warehouse)
    return warehouse.read(upkeep.OBSERVATION_STATUS)


def observation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each observation with its validity period (SCD Type 2)."""
    return upkeep.record_history(Warehouse.scratch(spark, folder))


def grade_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count quality grade transitions and taxon changes between consecutive versions."""
    return versions.count_grade_transitions(
        inputs.observations(spark, folder), inputs.read_landed_pages(spark, folder)
    )
