"""Sessionization of each observer's sightings by inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros

from fieldtally.functions.points import is_research
from fieldtally.functions.times import time_bucket_index

MAX_GAP_SECONDS = 3_600


def to_singleton_sessions(observations: DataFrame) -> DataFrame:
    """Convert each observation that has a login and a timestamp into its own session."""
    return observations.dropna(subset=["user_login", "time_observed_at"]).select(
        "user_login",
        col("time_observed_at").alias("session_start"),
        col("time_observed_at").alias("session_end"),
        lit(1).cast("bigint").alias("obs_count"),
        is_research(col("quality_grade")).cast("bigint").alias("research_count"),
    )


def merge_sessions(
    sessions: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Merge each login's sessions that overlap or are at most `max_gap_seconds` apart.

    Merging is associative, so stored sessions can be merged incrementally with new sightings.
    Sessions starting in the same `max_gap_seconds` time bucket always merge. Pre-aggregating them
    limits the window input to one row per bucket, regardless of how active the login is.
    """
    start = col("session_start")
    end = col("session_end")
    bucketed = _aggregate_sessions(
        sessions.groupBy("user_login", time_bucket_index(start, max_gap_seconds))
    )
    login_window = Window.partitionBy("user_login").orderBy(start)
    previous_end = F.max(end).over(
        login_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros(start) - unix_micros(previous_end)
    numbered = bucketed.withColumn(
        "opens", gap_micros > max_gap_seconds * 1_000_000
    ).withColumn("session_no", count_if("opens").over(login_window))
    return _aggregate_sessions(numbered.groupBy("user_login", "session_no"))


def _aggregate_sessions(grouped: GroupedData) -> DataFrame:
    aggregations = {
        "session_start": F.min,
        "session_end": F.max,
        "obs_count": F.sum,
        "research_count": F.sum,
    }
    aggregated = grouped.agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )
    return aggregated.select("user_login", *aggregations)
