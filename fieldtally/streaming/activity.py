"""Streaming aggregations of user activity: trip totals and field sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from fieldtally.functions.points import whole_points
from fieldtally.operators.joins import get_distinct_keys
from fieldtally.operators.sessions import (
    MAX_GAP_SECONDS,
    merge_sessions,
    to_singleton_sessions,
)
from fieldtally.operators.trips import join_trips
from fieldtally.schemas import DAILY_SCORES, OBSERVATIONS, TRIP_WINDOWS, Table
from fieldtally.sources.warehouse import Warehouse
from fieldtally.streaming.runner import AVAILABLE_NOW, Pace, read_input_stream, start

TRIP_TOTALS = Table(
    "trip_totals",
    {
        "trip_key": "string",
        "roster_id": "string",
        "score_rows": "bigint",
        "points": "bigint",
    },
    key=("trip_key", "roster_id"),
    partition_by=("roster_id",),
)

FIELD_SESSIONS = Table(
    "field_sessions",
    {
        "user_login": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "obs_count": "bigint",
        "research_count": "bigint",
    },
    key=("user_login", "session_start"),
    partition_by=("user_login",),
)


def stream_trip_totals(
    warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain running totals per person and trip window in `TRIP_TOTALS`.

    The state store holds exact sums. Trip windows are read at startup and apply only to rows
    processed from then on.
    """
    scores = read_input_stream(warehouse, DAILY_SCORES, pace).filter(
        col("roster_id").isNotNull()
    )
    totals = (
        join_trips(scores, col("score_date"), warehouse.read(TRIP_WINDOWS))
        .groupBy(*TRIP_TOTALS.key)
        .agg(
            count("*").alias("score_rows"),
            whole_points(F.sum("points")).alias("points"),
        )
    )
    return start(
        warehouse,
        "stream_trip_totals",
        totals,
        warehouse.table(TRIP_TOTALS).upsert,
        pace,
    )


def stream_field_sessions(
    warehouse: Warehouse,
    pace: Pace = AVAILABLE_NOW,
    max_pause_seconds: int = MAX_GAP_SECONDS,
) -> StreamingQuery:
    """Sessionize observations into `FIELD_SESSIONS`, merging sessions bridged by a late arrival.

    Spark's session windows require either a watermark or complete output mode, so the stored
    sessions serve as the state, and each batch re-merges only the sessions of its own logins.
    """
    table = warehouse.table(FIELD_SESSIONS)

    def apply_batch(observations: DataFrame, label: str) -> None:
        last_applied = table.label()
        incoming = to_singleton_sessions(observations)
        if last_applied is None:
            table.publish(merge_sessions(incoming, max_pause_seconds), label)
        elif last_applied != label:
            table_slice = table.around(incoming)
            logins = get_distinct_keys(incoming, ["user_login"])
            existing = table_slice.rows.join(logins, "user_login", "left_semi")
            merged = merge_sessions(existing.unionByName(incoming), max_pause_seconds)
            table_slice.replace(logins, merged, label)

    stream_df = read_input_stream(warehouse, OBSERVATIONS, pace).select(
        "user_login", "time_observed_at", "quality_grade"
    )
    return start(warehouse, "stream_field_sessions", stream_df, apply_batch, pace)
