"""Queries over the scoring run history, and filters for a run's entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
)


def get_latest_run_ids(score_runs: DataFrame, limit: int) -> list[str]:
    """Return the ids of the latest `limit` runs, newest first, including unfinished runs."""
    sorted_runs = score_runs.orderBy(desc_nulls_last("started_at"), desc("id"))
    return [row.id for row in sorted_runs.select("id").take(limit)]


def get_latest_run_id(score_runs: DataFrame) -> str | None:
    """Return the id of the latest run, or None if there are no runs."""
    return next(iter(get_latest_run_ids(score_runs, 1)), None)


def run_id_literal(run_id: str | None) -> Column:
    """Return a run id as a string literal column. None becomes null, which matches no rows."""
    return lit(run_id).cast("string")


def filter_entries_by_run(score_entries: DataFrame, run_id: str | None) -> DataFrame:
    """Return the legacy entries for one run. Using a literal id enables predicate pushdown."""
    return score_entries.filter(col("score_run_id") == run_id_literal(run_id))


def summarize_recent_runs(
    score_runs: DataFrame, score_entries: DataFrame, limit: int
) -> DataFrame:
    """Return the latest `limit` runs with their `recency` rank, entry count and student count."""
    run_ids = get_latest_run_ids(score_runs, limit)
    counts_by_run = (
        score_entries.filter(col("score_run_id").isin(run_ids))
        .groupBy(col("score_run_id").alias("run_id"))
        .agg(
            count("*").alias("entry_count"),
            count_distinct("student_id").alias("student_count"),
        )
    )
    recency = array_position(lit(run_ids).cast("array<string>"), col("id"))
    runs = score_runs.filter(col("id").isin(run_ids)).select(
        col("id").alias("run_id"),
        recency.cast("int").alias("recency"),
        "started_at",
        "ended_at",
        "ingested_count",
    )
    return runs.join(counts_by_run, "run_id", "left").fillna(
        0, ["entry_count", "student_count"]
    )
