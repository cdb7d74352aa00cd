"""Plans for standings built from the awarded daily scores, and their intermediate steps.

The daily and trip leaderboards accept an alternative daily points table via `scores`, such as the
one that the scoring job rebuilds from the observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldtally.functions.points import whole_points
from fieldtally.operators import standings
from fieldtally.operators.standings import BY_DAY
from fieldtally.operators.trips import join_trips
from fieldtally.plans import contest, inputs
from fieldtally.schemas import ACCOUNTS, DAILY_SCORES, TRIP_WINDOWS, Table
from fieldtally.sources.warehouse import read_table


def day_scoreboard(
    spark: SparkSession,
    folder: str,
    person_column: str = "roster_id",
    scores: Table = DAILY_SCORES,
) -> DataFrame:
    """Rank participants within each day, listing adults without a rank."""
    participant_totals = join_totals_participants(spark, folder, person_column, scores)
    return standings.build_scoreboard(participant_totals, BY_DAY)


def day_adult_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the footnotes listing adults' points for each daily leaderboard."""
    return standings.adult_notes(join_totals_participants(spark, folder), BY_DAY)


def trip_board(
    spark: SparkSession,
    folder: str,
    trip_key: str = contest.TRIP_KEY,
    person_column: str = "roster_id",
    scores: Table = DAILY_SCORES,
) -> DataFrame:
    """Rank participants over one trip, listing adults without a rank."""
    return standings.build_scoreboard(
        _build_trip_totals(spark, folder, trip_key, person_column, scores)
    )


def trip_adult_notes(
    spark: SparkSession, folder: str, trip_key: str = contest.TRIP_KEY
) -> DataFrame:
    """Build the footnote listing adults' points for a trip leaderboard."""
    return standings.adult_notes(_build_trip_totals(spark, folder, trip_key))


def unified_board(spark: SparkSession, folder: str) -> DataFrame:
    """Rank every account by all-time points, matching scores on any ID column."""
    return standings.build_unified_board(
        read_table(spark, folder, ACCOUNTS), _read_daily_scores(spark, folder)
    )


def gap_filled_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily scores and ranks over a date spine, including days with no scores."""
    return standings.build_gap_filled_board(_read_daily_scores(spark, folder))


def cumulative_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each person's running total, rank and rank change for every scoring day."""
    return standings.compute_cumulative_standings(_read_daily_scores(spark, folder))


def round_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each daily score with its points rounded to an integer for display."""
    rounded = whole_points(col("points")).alias("whole_points")
    return _read_daily_scores(spark, folder).select(
        "score_date", "roster_id", "points", rounded
    )


def sum_points(
    spark: SparkSession, folder: str, person_column: str = "roster_id"
) -> DataFrame:
    """Sum points per person and day, rounding each total to an integer."""
    return standings.sum_points(
        _read_daily_scores(spark, folder), BY_DAY, person_column
    )


def join_totals_participants(
    spark: SparkSession,
    folder: str,
    person_column: str = "roster_id",
    scores: Table = DAILY_SCORES,
) -> DataFrame:
    """Return daily point totals for active participants, with their display names."""
    participants = inputs.read_participants(spark, folder)
    return standings.aggregate_daily_points(
        read_table(spark, folder, scores), participants, person_column
    )


def join_trip_window(spark: SparkSession, folder: str) -> DataFrame:
    """Join each daily score to every trip window that contains its date."""
    trip_windows = read_table(spark, folder, TRIP_WINDOWS)
    return join_trips(
        _read_daily_scores(spark, folder), col("score_date"), trip_windows
    )


def student_rank_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily leaderboard rows with student ranks, unsorted."""
    return standings.rank_students(join_totals_participants(spark, folder), BY_DAY)


def student_rank_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Return participants with their all-time points and student ranks, unsorted."""
    return standings.rank_students(_build_overall_totals(spark, folder))


def order_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return the all-time leaderboard in display order: students by rank, then adults by points."""
    return standings.build_scoreboard(_build_overall_totals(spark, folder))


def format_note(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's adult footnotes as numbered rows, supporting any number of adults."""
    return standings.number_adult_notes(join_totals_participants(spark, folder), BY_DAY)


def ordered_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted adult footnotes for every trip."""
    group_keys = ["trip_key"]
    totals = standings.sum_points(join_trip_window(spark, folder), group_keys)
    participant_totals = standings.join_participants(
        totals, inputs.read_participants(spark, folder)
    )
    return standings.adult_notes(participant_totals, group_keys)


def join_any_id(spark: SparkSession, folder: str) -> DataFrame:
    """Left join accounts to daily scores, matching on any ID column."""
    return standings.join_account_scores(
        read_table(spark, folder, ACCOUNTS), _read_daily_scores(spark, folder)
    )


def score_rank_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Return every account's unrounded all-time total and rank."""
    accounts = read_table(spark, folder, ACCOUNTS).select("user_id")
    return standings.rank_accounts(accounts, _read_daily_scores(spark, folder))


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Generate one row per day from the earliest to the latest score date."""
    return standings.build_date_spine(_read_daily_scores(spark, folder))


def join_date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Return scores per person and day, with a placeholder row for each day with no scores."""
    return standings.build_gap_filled_totals(_read_daily_scores(spark, folder))


def score_rank_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Dense-rank each person's total within each day, so ties share a rank."""
    return standings.rank_daily_totals(
        standings.aggregate_daily_totals(_read_daily_scores(spark, folder))
    )


def _read_daily_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DAILY_SCORES)


def _build_overall_totals(spark: SparkSession, folder: str) -> DataFrame:
    totals = standings.sum_points(_read_daily_scores(spark, folder))
    return standings.join_participants(totals, inputs.read_participants(spark, folder))


def _build_trip_totals(
    spark: SparkSession,
    folder: str,
    trip_key: str,
    person_column: str = "roster_id",
    scores: Table = DAILY_SCORES,
) -> DataFrame:
    return standings.aggregate_trip_points(
        read_table(spark, folder, scores),
        inputs.read_participants(spark, folder),
        read_table(spark, folder, TRIP_WINDOWS),
        trip_key,
        person_column,
    )
