"""Plans that select participants and match them to observer identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators import people
from fieldtally.operators.scoring import SCORING_COLUMNS
from fieldtally.plans import inputs
from fieldtally.schemas import ROSTER, STUDENT_IDENTITIES
from fieldtally.sources.warehouse import read_table


def active_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Return roster members with an active identity on the observation service."""
    return inputs.read_participants(spark, folder)


def filter_eligible(spark: SparkSession, folder: str) -> DataFrame:
    """Return active participants who are not excluded from scoring."""
    roster, identities = _read_roster_and_identities(spark, folder)
    return people.get_active_participants(people.filter_competitors(roster), identities)


def distinct_run_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct logins of competitors with an entry in the latest legacy run."""
    entries = inputs.read_latest_entries(spark, folder)
    return people.get_entrant_logins(entries, read_table(spark, folder, ROSTER))


def semi_join_run_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return observations by competitors with an entry in the latest legacy run."""
    logins = distinct_run_users(spark, folder)
    return people.filter_by_logins(inputs.observations(spark, folder), logins).select(
        *SCORING_COLUMNS
    )


def unmatched_observers(spark: SparkSession, folder: str) -> DataFrame:
    """Return observers who match no active identity, with suggested roster matches."""
    return people.find_unmatched_observers(
        inputs.observations(spark, folder), *_read_roster_and_identities(spark, folder)
    )


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster roster members by shared or renamed logins to detect possible double counting."""
    return people.cluster_identities(
        *_read_roster_and_identities(spark, folder), inputs.observations(spark, folder)
    )


def _read_roster_and_identities(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, ROSTER), read_table(
        spark, folder, STUDENT_IDENTITIES
    )
