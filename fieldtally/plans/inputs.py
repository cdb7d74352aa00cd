"""Input table readers shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally import schemas
from fieldtally.jobs.scoring import read_observations_in_scope
from fieldtally.jobs.upkeep import read_active_observations
from fieldtally.operators.people import get_active_participants
from fieldtally.operators.runs import filter_entries_by_run, get_latest_run_id
from fieldtally.operators.scope import Bounds, get_active_bounds
from fieldtally.sources.tables import spread
from fieldtally.sources.warehouse import Warehouse, read_table


def observations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the observations table."""
    return read_table(spark, folder, schemas.OBSERVATIONS)


def active(spark: SparkSession, folder: str) -> DataFrame:
    """Read the observations that have not been deleted upstream. Only these can earn points."""
    return read_active_observations(Warehouse(spark, folder))


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all landed pages, including duplicates."""
    return read_table(spark, folder, schemas.OBSERVATION_PAGES)


def read_landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all landed pages, including duplicates, partitioned across all cores for parsing."""
    return spread(pages(spark, folder))


def read_bounds(spark: SparkSession, folder: str) -> Bounds:
    """Read the configured date range and bounding box."""
    return get_active_bounds(read_table(spark, folder, schemas.CONFIG_FILTERS))


def read_in_scope_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the observations that are eligible for scoring."""
    return read_observations_in_scope(Warehouse(spark, folder))


def run_id(spark: SparkSession, folder: str) -> str | None:
    """Return the id of the latest run."""
    return get_latest_run_id(read_table(spark, folder, schemas.SCORE_RUNS))


def read_latest_run_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the observations in scope for the latest run; empty if no run exists."""
    in_scope = read_in_scope_observations(spark, folder)
    return in_scope.limit(0) if run_id(spark, folder) is None else in_scope


def read_latest_entries(
    spark: SparkSession,
    folder: str,
    entries_table: schemas.Table = schemas.SCORE_ENTRIES,
) -> DataFrame:
    """Read the latest run's legacy entries from the input table or a rebuilt one."""
    return filter_entries_by_run(
        read_table(spark, folder, entries_table), run_id(spark, folder)
    )


def read_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Read the roster participants, with one row per active identity."""
    return get_active_participants(
        read_table(spark, folder, schemas.ROSTER),
        read_table(spark, folder, schemas.STUDENT_IDENTITIES),
    )
