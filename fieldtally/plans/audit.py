"""Plans for table data quality checks and fairness audits of uploaded observations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldtally.jobs import audit as audit_job
from fieldtally.operators import audit, confirmations, duplicates, similarity
from fieldtally.plans import inputs
from fieldtally.schemas import IDENTIFICATIONS
from fieldtally.sources.warehouse import Warehouse, read_table


def audit_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Check for blank or duplicate emails, missing documents, and null or duplicate keys.

    An empty result means all checks passed.
    """
    return audit_job.audit_tables(Warehouse.scratch(spark, folder)).findings


def json_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the table audit findings as a single JSON array."""
    return audit.build_json_report(
        audit.findings(audit.run_checks(partial(read_table, spark, folder)))
    )


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys with no matching person, run or signup.

    The leaderboards silently drop rows with these keys.
    """
    return audit.find_orphan_references(partial(read_table, spark, folder))


def duplicate_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Find sightings that appear to have been uploaded more than once."""
    return duplicates.find_duplicate_sightings(inputs.observations(spark, folder))


def similar_observers(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of observers with highly similar taxon lists."""
    return similarity.find_similar_observers(inputs.observations(spark, folder))


def confirmation_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Find rings of observers who repeatedly confirm each other's observations.

    Also counts the bonuses that depend solely on confirmations from within the ring.
    """
    identifications = read_table(spark, folder, IDENTIFICATIONS)
    return confirmations.find_confirmation_rings(
        inputs.observations(spark, folder), identifications
    )
