"""Scoring jobs. Each run is a partition of the score table and is overwritten independently."""

from __future__ import annotations

from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from fieldtally import schemas
from fieldtally.functions.points import DEFAULT_WEIGHTS, ScoringWeights
from fieldtally.functions.times import timestamp_literal
from fieldtally.jobs.reports import JobReport
from fieldtally.jobs.upkeep import read_active_observations
from fieldtally.operators.legacy import derive_entries
from fieldtally.operators.people import daily_points
from fieldtally.operators.runs import get_latest_run_id, run_id_literal
from fieldtally.operators.scope import (
    BOUND_COLUMNS,
    Bounds,
    get_active_bounds,
    scored_rows,
)
from fieldtally.operators.scoring import score_observations
from fieldtally.operators.upsert import upsert
from fieldtally.schemas import OBSERVATION_SCORES, POINTS_TYPE, SCORE_RUNS, Table
from fieldtally.sources.tables import empty_table
from fieldtally.sources.warehouse import Warehouse

REBUILT_DAILY_SCORES = Table(
    "rebuilt_daily_scores",
    {
        "score_date": "date",
        "roster_id": "string",
        "obs_count": "bigint",
        "points": POINTS_TYPE,
    },
    key=("score_date", "roster_id"),
)
REBUILT_SCORE_ENTRIES = schemas.SCORE_ENTRIES.renamed("rebuilt_score_entries")


@dataclass(frozen=True)
class ScoringReport(JobReport):
    """The id of the scored run (None if no run exists) and its row count."""

    run_id: str | None
    rows: int


def compute_scores(
    warehouse: Warehouse,
    run_id: str | None = None,
    bounds: Bounds | None = None,
    weights: ScoringWeights = DEFAULT_WEIGHTS,
) -> ScoringReport:
    """Score the observations and overwrite the run's partition with the results.

    Defaults to the latest recorded run and the configured bounds. Nothing is written if there
    is no run.
    """
    run_id = _resolve_run_id(warehouse, run_id)
    if run_id is None:
        return ScoringReport(None, 0).logged()
    scores = score_observations(
        read_observations_in_scope(warehouse, bounds), weights
    ).withColumns({"run_id": run_id_literal(run_id), "created_at": current_timestamp()})
    published_scores = warehouse.part(OBSERVATION_SCORES, run_id).publish(scores)
    return ScoringReport(run_id, published_scores.count()).logged()


def read_observations_in_scope(
    warehouse: Warehouse, bounds: Bounds | None = None
) -> DataFrame:
    """Read observations eligible for scoring within `bounds` (default: the configured bounds)."""
    bounds = bounds or get_active_bounds(warehouse.read(schemas.CONFIG_FILTERS))
    return scored_rows(read_active_observations(warehouse), bounds)


def read_run_scores(warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
    """Read the scores of a run (default: the latest), scanning only that run's files."""
    run_id = _resolve_run_id(warehouse, run_id)
    if run_id is None:
        return empty_table(warehouse.spark, OBSERVATION_SCORES)
    return warehouse.part(OBSERVATION_SCORES, run_id).read()


def set_scope(warehouse: Warehouse, bounds: Bounds) -> None:
    """Save `bounds` as the active configuration. Stored scores are unchanged until recomputed."""
    bounds.require_sensible()
    table_def = schemas.CONFIG_FILTERS
    bound_columns = [
        lit(bound).cast(table_def.columns[name]).alias(name)
        for name, bound in zip(BOUND_COLUMNS, astuple(bounds))
    ]
    active_config = warehouse.spark.range(1).select(
        lit(True).alias("id"), *bound_columns
    )
    table = warehouse.table(table_def)
    table.publish(upsert(table.read(), active_config, table_def.key))


def record_run(
    warehouse: Warehouse,
    run_id: str,
    started_at: datetime,
    ended_at: datetime | None = None,
    ingested_count: int | None = None,
) -> None:
    """Upsert a run into the runs table. The latest run is determined by `started_at`."""
    run_record = warehouse.spark.range(1).select(
        run_id_literal(run_id).alias("id"),
        timestamp_literal(started_at).alias("started_at"),
        timestamp_literal(ended_at).alias("ended_at"),
        lit(ingested_count).cast("bigint").alias("ingested_count"),
    )
    runs_table = warehouse.table(SCORE_RUNS)
    runs_table.publish(upsert(runs_table.read(), run_record, SCORE_RUNS.key))


def rebuild_daily_scores(warehouse: Warehouse) -> DataFrame:
    """Publish daily points per person from observations, separately from the awarded daily scores."""
    return _publish_daily_scores(
        warehouse, score_observations(read_observations_in_scope(warehouse))
    )


def daily_scores_of_run(warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
    """Publish the rebuilt daily scores table from a run's stored scores (default: the latest run)."""
    return _publish_daily_scores(warehouse, read_run_scores(warehouse, run_id))


def rebuild_score_entries(warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
    """Publish legacy entries derived from observations, separately from the input legacy table."""
    observations = read_active_observations(warehouse)
    roster = warehouse.read(schemas.ROSTER)
    entries = derive_entries(observations, roster, _resolve_run_id(warehouse, run_id))
    return warehouse.table(REBUILT_SCORE_ENTRIES).publish(entries)


def _publish_daily_scores(warehouse: Warehouse, scores: DataFrame) -> DataFrame:
    roster_and_identities = warehouse.read(schemas.ROSTER), warehouse.read(
        schemas.STUDENT_IDENTITIES
    )
    return warehouse.table(REBUILT_DAILY_SCORES).publish(
        daily_points(scores, *roster_and_identities)
    )


def _resolve_run_id(warehouse: Warehouse, run_id: str | None) -> str | None:
    return get_latest_run_id(warehouse.read(SCORE_RUNS)) if run_id is None else run_id
