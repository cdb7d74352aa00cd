"""Plans that run each streaming query over all available input and return its output table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldtally.schemas import ACCOUNTS, DAILY_BOARD, OBSERVATIONS
from fieldtally.sources.warehouse import Warehouse
from fieldtally.streaming import accounts, activity, feeds, observations


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert observations from incoming pages."""
    warehouse = _run_stream_to_completion(spark, folder, observations.stream_ingest)
    return warehouse.table(OBSERVATIONS).read().drop("ofvs", "raw_json")


def stream_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Update per-observation scores as pages arrive."""
    warehouse = _run_stream_to_completion(spark, folder, observations.stream_scores)
    return warehouse.table(observations.LIVE_SCORES).read()


def stream_boards(spark: SparkSession, folder: str) -> DataFrame:
    """Update the daily leaderboard, accounting for late-arriving and edited observations."""
    return (
        _run_stream_to_completion(spark, folder, observations.stream_boards)
        .table(DAILY_BOARD)
        .read()
    )


def stream_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Create accounts for incoming signups in a new, empty table."""
    target = ACCOUNTS.renamed("signup_accounts")
    warehouse = _run_stream_to_completion(
        spark, folder, partial(accounts.stream_accounts, table_name=target.name)
    )
    return warehouse.table(target).read().select("user_id", "email", "provider")


def stream_new_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Emit each observation version to the change feed exactly once."""
    warehouse = _run_stream_to_completion(spark, folder, feeds.stream_new_versions)
    return warehouse.read_parts(feeds.NEW_VERSIONS).drop("announced_at")


def stream_ingest_health(spark: SparkSession, folder: str) -> DataFrame:
    """Track freshness and page, failed-response and document counts per project and hour."""
    return (
        _run_stream_to_completion(spark, folder, feeds.stream_ingest_health)
        .table(feeds.INGEST_HEALTH)
        .read()
    )


def stream_trip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Update totals per person and trip window as daily scores arrive."""
    return (
        _run_stream_to_completion(spark, folder, activity.stream_trip_totals)
        .table(activity.TRIP_TOTALS)
        .read()
    )


def stream_field_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each observer's sightings, merging sessions as new sightings arrive."""
    warehouse = _run_stream_to_completion(spark, folder, activity.stream_field_sessions)
    return warehouse.table(activity.FIELD_SESSIONS).read()


def _run_stream_to_completion(
    spark: SparkSession,
    folder: str,
    start_stream: Callable[[Warehouse], StreamingQuery],
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, folder)
    start_stream(warehouse).awaitTermination()
    return warehouse
