"""Leaderboard refresh jobs and the top-N queries that serve the front page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, desc

from fieldtally import schemas
from fieldtally.jobs.scoring import REBUILT_DAILY_SCORES, read_run_scores
from fieldtally.operators import boards, scoring, standings
from fieldtally.operators.joins import union_all
from fieldtally.operators.people import get_active_participants
from fieldtally.schemas import DAILY_BOARD, OBSERVATION_SCORES, OVERALL_BOARD, Table
from fieldtally.sources.tables import empty_table
from fieldtally.sources.warehouse import Warehouse

# The day and trip leaderboards share one table so that they are updated atomically.
SCOREBOARDS = Table(
    "scoreboards",
    {
        "board": "string",
        "trip_key": "string",
        "score_date": "date",
        "roster_id": "string",
        "display_name": "string",
        "points": "bigint",
        "student_rank": "bigint",
        "is_adult": "boolean",
    },
)


def refresh_overall_board(warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
    """Rebuild the overall leaderboard from a run's stored scores (default: latest run)."""
    board_df = boards.overall_board(read_run_scores(warehouse, run_id))
    return warehouse.table(OVERALL_BOARD).publish(board_df)


def refresh_daily_board(warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
    """Rebuild the daily leaderboard from a run's stored scores (default: latest run)."""
    return publish_unique(
        warehouse, DAILY_BOARD, boards.daily_board(read_run_scores(warehouse, run_id))
    )


def refresh_boards(warehouse: Warehouse, run_id: str | None = None) -> None:
    """Rebuild the overall and daily leaderboards."""
    refresh_overall_board(warehouse, run_id)
    refresh_daily_board(warehouse, run_id)


def refresh_scoreboards(
    warehouse: Warehouse, scores_table: Table = REBUILT_DAILY_SCORES
) -> DataFrame:
    """Rebuild the participant rankings for every day and trip from a table of daily points."""
    participant_dfs = warehouse.read(schemas.ROSTER), warehouse.read(
        schemas.STUDENT_IDENTITIES
    )
    scoreboards_df = standings.build_day_and_trip_boards(
        warehouse.read(scores_table),
        get_active_participants(*participant_dfs),
        warehouse.read(schemas.TRIP_WINDOWS),
    )
    return warehouse.table(SCOREBOARDS).publish(scoreboards_df)


def publish_unique(warehouse: Warehouse, table_def: Table, df: DataFrame) -> DataFrame:
    """Publish `df`, failing the write before it is committed if there are duplicate keys."""
    is_unique = F.count("*").over(Window.partitionBy(*table_def.key)) == 1
    uniqueness_check = assert_true("is_unique", f"{table_def.name} would repeat a key")
    validated_df = df.withColumn("is_unique", is_unique).filter(
        uniqueness_check.isNull()
    )
    return warehouse.table(table_def).publish(validated_df)


def top_observers(warehouse: Warehouse, count: int = 10) -> DataFrame:
    """Return the top `count` rows of the stored overall leaderboard."""
    return boards.get_top_observers(warehouse.read(OVERALL_BOARD), count)


def top_days(warehouse: Warehouse, count: int = 20) -> DataFrame:
    """Return the top `count` rows of the stored daily leaderboard."""
    return boards.get_top_daily_rows(warehouse.read(DAILY_BOARD), count)


def run_board(warehouse: Warehouse, run_ids: Sequence[str] | None = None) -> DataFrame:
    """Rank all observers by their stored points in each of the given runs (default: latest run)."""
    unique_run_ids = [None] if run_ids is None else dict.fromkeys(run_ids)
    score_dfs = [read_run_scores(warehouse, run_id) for run_id in unique_run_ids]
    return boards.run_board(
        union_all([empty_table(warehouse.spark, OBSERVATION_SCORES), *score_dfs])
    )


def top_points(
    warehouse: Warehouse, run_id: str | None = None, count: int = 10
) -> DataFrame:
    """Return the observers with the most stored points in a run (default: latest run)."""
    totals_df = boards.aggregate_run_totals(read_run_scores(warehouse, run_id))
    return totals_df.orderBy(desc("total_points"), "user_login").limit(count)


def top_entries(
    warehouse: Warehouse, run_id: str | None = None, count: int = 20
) -> DataFrame:
    """Return a run's top stored scores by points and recency (default: latest run)."""
    return scoring.get_top_entries(read_run_scores(warehouse, run_id), count)
