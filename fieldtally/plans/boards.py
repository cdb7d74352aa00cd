"""Observer leaderboard plans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldtally.functions.points import ScoringWeights
from fieldtally.functions.times import utc_day
from fieldtally.jobs import boards as board_jobs
from fieldtally.jobs.scoring import compute_scores
from fieldtally.operators import boards, people
from fieldtally.operators.runs import get_latest_run_ids
from fieldtally.operators.scope import attributed
from fieldtally.operators.trips import join_trips
from fieldtally.operators.versions import get_project_observations
from fieldtally.plans import contest, inputs
from fieldtally.schemas import (
    DAILY_BOARD,
    OVERALL_BOARD,
    ROSTER,
    SCORE_RUNS,
    TRIP_WINDOWS,
)
from fieldtally.sources.warehouse import Warehouse, read_table


def points_board(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the top observers by points in the latest run."""
    return boards.points_board(
        inputs.read_latest_run_observations(spark, folder), count
    )


def overall_board(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute per-observer statistics for the latest run."""
    return boards.overall_board(inputs.read_latest_run_observations(spark, folder))


def daily_board(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute daily per-observer statistics for the latest run."""
    return boards.daily_board(inputs.read_latest_run_observations(spark, folder))


def refresh_overall_board(spark: SparkSession, folder: str) -> DataFrame:
    """Score the latest run, then refresh and return the stored overall leaderboard."""
    warehouse = Warehouse.scratch(spark, folder)
    return board_jobs.refresh_overall_board(warehouse, compute_scores(warehouse).run_id)


def refresh_daily_board(spark: SparkSession, folder: str) -> DataFrame:
    """Score the latest run, then refresh and return the stored daily leaderboard."""
    warehouse = Warehouse.scratch(spark, folder)
    return board_jobs.refresh_daily_board(warehouse, compute_scores(warehouse).run_id)


def materialize_boards(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh both stored leaderboards and join each daily row to its observer's overall totals."""
    warehouse = Warehouse.scratch(spark, folder)
    board_jobs.refresh_boards(warehouse, compute_scores(warehouse).run_id)
    overall = warehouse.read(OVERALL_BOARD).select(
        "user_login",
        col("obs_count").alias("overall_obs_count"),
        col("distinct_taxa").alias("overall_distinct_taxa"),
    )
    return warehouse.read(DAILY_BOARD).join(overall, "user_login")


def stored_run_board(
    spark: SparkSession,
    folder: str,
    weights: Sequence[ScoringWeights] = contest.RECENT_RUN_WEIGHTS,
) -> DataFrame:
    """Score each of the latest runs with its own weights and rank observers by stored points."""
    warehouse = Warehouse.scratch(spark, folder)
    run_ids = get_latest_run_ids(warehouse.read(SCORE_RUNS), len(weights))
    for run_id, run_weights in zip(run_ids, weights):
        compute_scores(warehouse, run_id, weights=run_weights)
    return board_jobs.run_board(warehouse, run_ids)


def all_time_board(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-observer statistics with no date or location filter."""
    return boards.overall_board(attributed(inputs.observations(spark, folder)))


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observer's all-time observation count."""
    return all_time_board(spark, folder).select("user_login", "obs_count")


def count_distinct_taxa(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observer's all-time count of distinct taxa."""
    return all_time_board(spark, folder).select("user_login", "distinct_taxa")


def observed_span(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observer's first and last observation timestamps."""
    return all_time_board(spark, folder).drop("obs_count", "distinct_taxa")


def top_k(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the top observers by observation count in the latest run."""
    return boards.get_top_observers(overall_board(spark, folder), count)


def top_daily_lines(spark: SparkSession, folder: str, count: int = 20) -> DataFrame:
    """Return the latest run's top daily rows, by most recent day and then observation count."""
    return boards.get_top_daily_rows(daily_board(spark, folder), count)


def participant_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return the all-time leaderboard for competitors with an entry in the latest legacy run."""
    logins = people.get_entrant_logins(
        inputs.read_latest_entries(spark, folder), read_table(spark, folder, ROSTER)
    )
    return people.filter_by_logins(all_time_board(spark, folder), logins)


def student_points_board(spark: SparkSession, folder: str) -> DataFrame:
    """Rank only students by observation points, with one row per student."""
    roster = read_table(spark, folder, ROSTER)
    return boards.build_student_points_board(
        inputs.read_in_scope_observations(spark, folder), roster
    )


def weighted_points_board(
    spark: SparkSession,
    folder: str,
    rules: Mapping[str, ScoringWeights] = contest.RULES,
    baseline: str = contest.CURRENT_RULE,
) -> DataFrame:
    """Compare the rankings under each scoring rule with those under the baseline rule."""
    return boards.compare_rules(
        inputs.read_in_scope_observations(spark, folder), rules, baseline
    )


def score_all_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Score and rank observers within each trip window."""
    trip_observations = join_trips(
        attributed(inputs.active(spark, folder)),
        utc_day(col("observed_at")),
        read_table(spark, folder, TRIP_WINDOWS),
    )
    return boards.rank_by_points(trip_observations, ["trip_key"])


def project_boards(spark: SparkSession, folder: str) -> DataFrame:
    """Score and rank observers within each project, reading directly from the landed pages."""
    observations = attributed(
        get_project_observations(inputs.read_landed_pages(spark, folder))
    )
    return boards.rank_by_points(observations, ["project_slug"]).drop("distinct_taxa")


def first_finder_board(spark: SparkSession, folder: str) -> DataFrame:
    """Count each observer's distinct taxa, taxa they observed first and taxa only they observed."""
    return boards.build_first_finder_board(
        inputs.read_in_scope_observations(spark, folder)
    )


def observer_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each observer's active day count and longest streak of consecutive days."""
    return boards.compute_observer_streaks(inputs.observations(spark, folder))
