"""Ingestion of pages into the observations table: full loads, incremental syncs and previews."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from fieldtally.functions.times import timestamp_literal
from fieldtally.jobs import sync as sync_jobs
from fieldtally.jobs.boards import SCOREBOARDS
from fieldtally.jobs.ingest import (
    IngestRequest,
    ingest,
    ingest_as_asked,
    deduplicate_by_arrival,
    with_load_actions,
)
from fieldtally.jobs.load_log import LOAD_LOG, run_loads
from fieldtally.jobs.loading import submission_totals
from fieldtally.jobs.scoring import read_run_scores
from fieldtally.jobs.upkeep import only_active
from fieldtally.operators import sync
from fieldtally.operators.normalize import NARROW_COLUMNS, narrow_rows, wide_rows
from fieldtally.operators.scope import Bounds, updated_since
from fieldtally.operators.upsert import upsert
from fieldtally.plans import contest, inputs
from fieldtally.schemas import OBSERVATIONS, OVERALL_BOARD
from fieldtally.sources.pages import accepted, flatten_unique_pages
from fieldtally.sources.scratch import checkpoint
from fieldtally.sources.warehouse import Warehouse

_PAYLOAD_COLUMNS = ("ofvs", "raw_json")
_PREVIEW_COLUMNS = (
    "page_id",
    "pos",
    "inat_obs_id",
    "user_login",
    "observed_on",
    "updated_at",
    "latitude",
    "longitude",
)


def ingest_trip(
    spark: SparkSession, folder: str, trip: Bounds = contest.TRIP
) -> DataFrame:
    """Run a full load of a trip and return all observations with their load actions."""
    return _run_ingest(spark, folder, IngestRequest(trip=trip))


def ingest_project(
    spark: SparkSession, folder: str, slug: str = contest.PROJECT_SLUG
) -> DataFrame:
    """Run a full load of a project and return all observations with their load actions."""
    return _run_ingest(spark, folder, IngestRequest(project_slug=slug))


def ingest_user(
    spark: SparkSession,
    folder: str,
    login: str = contest.STATION_LOGIN,
    since: datetime | None = contest.LAST_TRIP_DAY_START,
) -> DataFrame:
    """Reload one observer's recent changes and return all observations with their load actions."""
    return _run_ingest(spark, folder, IngestRequest(user_login=login, since=since))


def upsert_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the observations after upserting all landed documents, regardless of scope."""
    changes = checkpoint(
        deduplicate_by_arrival(
            accepted(wide_rows(inputs.read_landed_pages(spark, folder)))
        )
    )
    return upsert(inputs.observations(spark, folder), changes, OBSERVATIONS.key)


def scope_user(
    spark: SparkSession, folder: str, login: str = contest.STATION_LOGIN
) -> DataFrame:
    """Preview the documents that would be loaded for one observer."""
    return _preview_load(spark, folder, IngestRequest(user_login=login))


def scope_project(
    spark: SparkSession, folder: str, slug: str = contest.PROJECT_SLUG
) -> DataFrame:
    """Preview the documents that would be loaded for one project."""
    return _preview_load(spark, folder, IngestRequest(project_slug=slug))


def scope_trip(
    spark: SparkSession, folder: str, trip: Bounds = contest.TRIP
) -> DataFrame:
    """Preview the documents that would be loaded for one trip."""
    return _preview_load(spark, folder, IngestRequest(trip=trip))


def filter_updated_since(
    spark: SparkSession, folder: str, since: datetime = contest.LAST_TRIP_DAY_START
) -> DataFrame:
    """Preview a load of all documents updated at or after `since`."""
    return _preview_load(spark, folder, IngestRequest(since=since))


def sync_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cursor timestamp that the next sync will poll from."""
    cursor = sync.cursor_expr(col("updated_at")).alias("updated_since")
    return inputs.observations(spark, folder).agg(cursor)


def ingest_summary(
    spark: SparkSession, folder: str, slug: str = contest.PROJECT_SLUG
) -> DataFrame:
    """Preview the document count, page count and high-water mark of one project's sync."""
    cursor = sync.read_cursor(inputs.observations(spark, folder))
    return submission_totals(_poll_documents(spark, folder, slug, cursor)).select(
        col("documents").alias("upserted"),
        "pages",
        greatest(timestamp_literal(cursor), "max_updated_at").alias(
            "max_seen_updated_at"
        ),
    )


def sync_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the document count, page count and high-water mark of each project's sync."""
    cursor = sync.read_cursor(inputs.observations(spark, folder))
    return sync.summarize_sync(inputs.read_landed_pages(spark, folder), cursor)


def incremental_sync(
    spark: SparkSession, folder: str, slug: str = contest.PROJECT_SLUG
) -> DataFrame:
    """Run a sync and return the synced observation columns plus some it does not modify."""
    warehouse = Warehouse.scratch(spark, folder)
    sync_jobs.incremental_sync(warehouse, slug)
    untouched_columns = ("taxon_name", "is_research", "photo_count")
    return (
        warehouse.read(OBSERVATIONS)
        .select(*NARROW_COLUMNS, *untouched_columns)
        .drop(*_PAYLOAD_COLUMNS)
    )


def sync_score_refresh(
    spark: SparkSession, folder: str, slug: str = contest.PROJECT_SLUG
) -> DataFrame:
    """Sync, score and refresh, then return the overall leaderboard with stored points per login."""
    warehouse = Warehouse.scratch(spark, folder)
    report = sync_jobs.sync_score_refresh(warehouse, slug)
    scores = read_run_scores(warehouse, report.run_id)
    points_by_login = scores.groupBy("user_login").agg(
        F.sum("points").alias("total_points")
    )
    return warehouse.read(OVERALL_BOARD).join(points_by_login, "user_login")


def sync_to_scoreboards(
    spark: SparkSession, folder: str, slug: str = contest.PROJECT_SLUG
) -> DataFrame:
    """Sync, deactivate deleted observations and score; return participants' day and trip boards."""
    warehouse = Warehouse.scratch(spark, folder)
    sync_jobs.sync_to_scoreboards(warehouse, slug)
    return warehouse.read(SCOREBOARDS)


def load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run five loads (sync, trip, rejected trip, observer, sync) and return the load log."""
    warehouse = Warehouse.scratch(spark, folder)
    run_sync = partial(sync_jobs.incremental_sync, warehouse, contest.PROJECT_SLUG)
    load = partial(ingest_as_asked, warehouse)
    load_user = partial(
        load, user_login=contest.STATION_LOGIN, since=contest.LAST_TRIP_DAY_START
    )
    run_loads(
        warehouse,
        "catch-up",
        [run_sync, partial(load, trip=contest.TRIP), load, load_user, run_sync],
    )
    return warehouse.read_parts(LOAD_LOG).drop(
        "load_id", "started_at", "ended_at", "error"
    )


def missed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find late-arriving changes that predate the cursor and that no sync will pick up."""
    stored = inputs.observations(spark, folder)
    return sync.find_missed_changes(
        stored, inputs.read_landed_pages(spark, folder), sync.read_cursor(stored)
    )


def score_changes_after_sync(
    spark: SparkSession, folder: str, slug: str = contest.PROJECT_SLUG
) -> DataFrame:
    """Preview the scores that a sync would add, remove or change."""
    stored = inputs.observations(spark, folder)
    changes = sync.get_latest_versions(
        _poll_documents(spark, folder, slug, sync.read_cursor(stored))
    )
    filter_active = partial(only_active, Warehouse(spark, folder))
    return sync.compute_score_changes(
        filter_active(stored), filter_active(changes), inputs.read_bounds(spark, folder)
    )


def _run_ingest(spark: SparkSession, folder: str, request: IngestRequest) -> DataFrame:
    warehouse = Warehouse.scratch(spark, folder)
    ingest(warehouse, request)
    return with_load_actions(warehouse).drop(*_PAYLOAD_COLUMNS)


def _preview_load(
    spark: SparkSession, folder: str, request: IngestRequest
) -> DataFrame:
    def extract_documents(pages: DataFrame) -> DataFrame:
        documents = accepted(wide_rows(pages, request.wants_row))
        return documents.filter(request.wants_row()).select(*_PREVIEW_COLUMNS)

    return flatten_unique_pages(
        request.pages_in(inputs.pages(spark, folder)), extract_documents
    )


def _poll_documents(
    spark: SparkSession, folder: str, slug: str, cursor: datetime | None
) -> DataFrame:
    pages = sync.filter_by_project(inputs.read_landed_pages(spark, folder), slug)
    return accepted(narrow_rows(pages)).filter(updated_since(cursor))
