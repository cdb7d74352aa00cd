"""Plans that filter observations to the scoring scope and compute their points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fieldtally.functions import times
from fieldtally.jobs import scoring as scoring_jobs
from fieldtally.jobs.upkeep import with_active_status
from fieldtally.operators import scope, scoring
from fieldtally.operators.runs import run_id_literal
from fieldtally.plans import contest, inputs
from fieldtally.schemas import CONFIG_FILTERS, OBSERVATION_SCORES
from fieldtally.sources.warehouse import Warehouse, read_table


def active_config(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active configuration row, if any, with its in-scope observation count."""
    in_scope_count = (
        inputs.read_in_scope_observations(spark, folder).agg(F.count("*")).scalar()
    )
    config = read_table(spark, folder, CONFIG_FILTERS).filter("id").drop("id")
    return config.withColumn("scored_rows", in_scope_count)


def filter_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Filter observations to the configured date range."""
    in_date_range = inputs.read_bounds(spark, folder).holds_time(col("observed_at"))
    return (
        inputs.observations(spark, folder)
        .filter(in_date_range)
        .select(*scoring.SCORING_COLUMNS)
    )


def filter_bbox(spark: SparkSession, folder: str) -> DataFrame:
    """Filter observations to the configured bounding box."""
    in_bbox = inputs.read_bounds(spark, folder).holds_position()
    return (
        inputs.observations(spark, folder)
        .filter(in_bbox)
        .select(*scoring.SCORING_COLUMNS)
    )


def filter_attributed(spark: SparkSession, folder: str) -> DataFrame:
    """Return observations with a non-null observer login."""
    return scope.attributed(inputs.observations(spark, folder)).select(
        *scoring.SCORING_COLUMNS
    )


def scope_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Count each observer's observations by outcome: scored, or the reason for exclusion."""
    observations = with_active_status(
        Warehouse(spark, folder), inputs.observations(spark, folder)
    )
    return scope.count_scope_outcomes(observations, inputs.read_bounds(spark, folder))


def utc_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observation's contest day (its UTC date)."""
    day = times.utc_day(col("observed_at")).alias("day_utc")
    return inputs.observations(spark, folder).select("inat_obs_id", "observed_at", day)


def first_taxon_number(spark: SparkSession, folder: str) -> DataFrame:
    """Number the in-scope observations chronologically per observer and taxon."""
    return scoring.number_sightings(inputs.read_in_scope_observations(spark, folder))


def observation_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute points for every in-scope observation without writing them."""
    return scoring.score_observations(inputs.read_in_scope_observations(spark, folder))


def compute_scores(
    spark: SparkSession, folder: str, run_id: str | None = None
) -> DataFrame:
    """Score a run (the latest by default) and return its stored scores."""
    warehouse = Warehouse.scratch(spark, folder)
    report = scoring_jobs.compute_scores(warehouse, run_id)
    return scoring_jobs.read_run_scores(warehouse, report.run_id).drop("created_at")


def replace_run(spark: SparkSession, folder: str) -> DataFrame:
    """Score three unbounded runs, rescore and overwrite two, and return the score table.

    The second run is rescored with the configured bounds, the third with an empty date range.
    """
    warehouse = Warehouse.scratch(spark, folder)
    for run_id in ("run_a", "run_b", "run_c"):
        scoring_jobs.compute_scores(warehouse, run_id, scope.UNBOUNDED)
    scoring_jobs.compute_scores(warehouse, "run_b")
    empty_bounds = scope.Bounds(
        first_day=contest.TRIP.last_day, last_day=contest.TRIP.first_day
    )
    scoring_jobs.compute_scores(warehouse, "run_c", empty_bounds)
    return warehouse.read_parts(OBSERVATION_SCORES).drop("created_at")


def top_score_entries(spark: SparkSession, folder: str, count: int = 20) -> DataFrame:
    """Return the latest run's top `count` observations, ordered by points, then recency."""
    run_id = run_id_literal(inputs.run_id(spark, folder))
    scores = observation_points(spark, folder).filter(run_id.isNotNull())
    return scoring.get_top_entries(scores.select(run_id.alias("run_id"), "*"), count)


def rebuild_daily_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild points per roster member and day from the scored observations."""
    return scoring_jobs.rebuild_daily_scores(Warehouse.scratch(spark, folder))
