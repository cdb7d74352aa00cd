"""Maintenance jobs for stored observations: repair, version history and soft deletes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit

from fieldtally import schemas
from fieldtally.jobs.reports import JobReport
from fieldtally.operators import listings
from fieldtally.operators.upkeep import repair
from fieldtally.operators.versions import build_version_history
from fieldtally.schemas import OBSERVATION_PAGES, OBSERVATIONS, Table
from fieldtally.sources.scratch import checkpoint, staged
from fieldtally.sources.tables import spread
from fieldtally.sources.warehouse import Warehouse

OBSERVATION_HISTORY = Table(
    "observation_history",
    {
        "inat_obs_id": "bigint",
        "version_no": "int",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "is_current": "boolean",
        "taxon_id": "bigint",
        "quality_grade": "string",
    },
    key=("inat_obs_id", "version_no"),
)

# Stored separately so that status changes never rewrite the wide observations table.
OBSERVATION_STATUS = Table(
    "observation_status",
    {
        "inat_obs_id": "bigint",
        "is_active": "boolean",
        "last_listed_at": "timestamp",
        "deactivated_at": "timestamp",
    },
    key=("inat_obs_id",),
)


@dataclass(frozen=True)
class RepairReport(JobReport):
    """Counts of rows backfilled from their document, assigned a timestamp, or still incomplete."""

    refilled: int
    dated: int
    beyond_repair: int


@dataclass(frozen=True)
class SoftDeleteReport(JobReport):
    """Counts of complete listings and currently inactive observations."""

    complete_listings: int
    inactive: int


def repair_observations(warehouse: Warehouse) -> RepairReport:
    """Backfill columns that a loader left null, rewriting only the affected partitions."""
    table = warehouse.existing(schemas.TRACKED_OBSERVATIONS)
    incomplete_rows = table.read().filter(isnull("is_research") | isnull("observed_at"))
    with staged(repair(incomplete_rows)) as repair_results:
        [counts] = repair_results.agg(
            *map(count_if, ("refilled", "dated", "beyond_repair"))
        ).collect()
        report = RepairReport(*counts)
        if report.refilled or report.dated:
            repaired_rows = repair_results.filter(col("refilled") | col("dated"))
            table.around(repaired_rows).upsert(repaired_rows)
    return report.logged()


def record_history(warehouse: Warehouse) -> DataFrame:
    """Publish every version of each observation with its validity interval (SCD Type 2)."""
    pages = spread(warehouse.read(OBSERVATION_PAGES))
    history = build_version_history(warehouse.read(OBSERVATIONS), pages)
    return warehouse.table(OBSERVATION_HISTORY).publish(history)


def soft_delete(warehouse: Warehouse) -> SoftDeleteReport:
    """Deactivate observations that are missing from a complete listing of their scope.

    Inactive rows are retained but not scored, and a later listing or update reactivates them.
    Statuses are derived only from the landed listings, so the job is idempotent.
    """
    listed_ids = checkpoint(
        listings.extract_listed_ids(spread(warehouse.read(schemas.LISTING_PAGES)))
    )
    complete_listings = checkpoint(
        listings.filter_complete_listings(warehouse.read(schemas.LISTINGS), listed_ids)
    )
    computed_statuses = listings.compute_observation_statuses(
        warehouse.read(OBSERVATIONS), complete_listings, listed_ids
    )
    statuses = warehouse.table(OBSERVATION_STATUS).publish(computed_statuses)
    return SoftDeleteReport(
        complete_listings.count(), statuses.filter(~col("is_active")).count()
    ).logged()


def with_active_status(warehouse: Warehouse, observations: DataFrame) -> DataFrame:
    """Add an `is_active` column. All observations are active before the first soft delete."""
    status_table = warehouse.table(OBSERVATION_STATUS)
    if not status_table.exists():
        return observations.withColumn("is_active", lit(True))
    return listings.with_is_active(observations, status_table.read())


def only_active(warehouse: Warehouse, observations: DataFrame) -> DataFrame:
    """Filter out soft-deleted observations."""
    return (
        with_active_status(warehouse, observations)
        .filter("is_active")
        .drop("is_active")
    )


def read_active_observations(warehouse: Warehouse) -> DataFrame:
    """Read the active observations, which are the input to all scoring."""
    return only_active(warehouse, warehouse.read(OBSERVATIONS))
