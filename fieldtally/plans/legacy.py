"""Plans for scoring runs and the legacy per-student score entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators import legacy, runs
from fieldtally.plans import inputs
from fieldtally.schemas import (
    DAILY_SCORES,
    ROSTER,
    SCORE_ENTRIES,
    SCORE_RUNS,
    STUDENT_IDENTITIES,
    Table,
)
from fieldtally.sources.warehouse import read_table


def run_headcount(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return the most recent runs with their timestamps, entry counts and student counts."""
    entries = read_table(spark, folder, SCORE_ENTRIES)
    return runs.summarize_recent_runs(
        read_table(spark, folder, SCORE_RUNS), entries, count
    )


def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest run, which the leaderboards use, with its entry and student counts."""
    return run_headcount(spark, folder, count=1).drop("recency")


def latest_run_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries of the latest run."""
    return inputs.read_latest_entries(spark, folder)


def join_entries_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Join each entry's total points to the matching roster record."""
    entries = read_table(spark, folder, SCORE_ENTRIES).drop("breakdown_json")
    return legacy.join_roster(entries, read_table(spark, folder, ROSTER))


def json_field(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each entry's breakdown JSON into typed columns."""
    return legacy.parse_breakdowns(read_table(spark, folder, SCORE_ENTRIES))


def sum_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each student's points and breakdown metrics across all runs."""
    return legacy.aggregate_student_totals(read_table(spark, folder, SCORE_ENTRIES))


def breakdown_board(
    spark: SparkSession, folder: str, entries: Table = SCORE_ENTRIES
) -> DataFrame:
    """Aggregate the latest run's totals and breakdowns by roster login."""
    return legacy.sort_by_total_points(
        _build_breakdown_rows(spark, folder, entries), "user_login"
    )


def identity_breakdown_board(
    spark: SparkSession, folder: str, entries: Table = SCORE_ENTRIES
) -> DataFrame:
    """Aggregate the latest run's totals and breakdowns by active identity."""
    breakdowns = legacy.aggregate_breakdowns_by_identity(
        inputs.read_latest_entries(spark, folder, entries),
        read_table(spark, folder, ROSTER),
        read_table(spark, folder, STUDENT_IDENTITIES),
    )
    return legacy.sort_by_total_points(breakdowns, "inat_login")


def any_adult(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each aggregated row of the breakdown leaderboard includes an adult."""
    return _build_breakdown_rows(spark, folder).select(
        "user_login", "display_name", "is_adult"
    )


def adult_student_split(
    spark: SparkSession, folder: str, entries: Table = SCORE_ENTRIES
) -> DataFrame:
    """Summarize the latest run's headcount and points by status: adult, student or unknown."""
    return legacy.summarize_by_adult_status(
        _build_breakdown_rows(spark, folder, entries)
    )


def run_over_run_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each student's total points between the latest and previous runs."""
    recent_run_ids = runs.get_latest_run_ids(read_table(spark, folder, SCORE_RUNS), 2)
    latest_id, previous_id = [*recent_run_ids, None, None][:2]
    return legacy.compare_runs(
        read_table(spark, folder, SCORE_ENTRIES), latest_id, previous_id
    )


def score_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each person's legacy, daily and per-observation point totals."""
    return legacy.reconcile_points(
        read_table(spark, folder, ROSTER),
        inputs.read_latest_entries(spark, folder),
        read_table(spark, folder, DAILY_SCORES),
        inputs.read_in_scope_observations(spark, folder),
    )


def compute_legacy_breakdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Derive legacy entries from observations, with grade counts, novelty, rarity and assists."""
    return legacy.derive_entries(
        inputs.active(spark, folder),
        read_table(spark, folder, ROSTER),
        inputs.run_id(spark, folder),
    )


def _build_breakdown_rows(
    spark: SparkSession, folder: str, entries: Table = SCORE_ENTRIES
) -> DataFrame:
    latest_entries = inputs.read_latest_entries(spark, folder, entries)
    return legacy.aggregate_breakdowns_by_login(
        latest_entries, read_table(spark, folder, ROSTER)
    )
