"""Incremental sync: cursor tracking, polled changes and detection of missed updates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    col,
    count_if,
    greatest,
    lit,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
)

from fieldtally.functions.points import or_zero
from fieldtally.functions.times import from_micros, timestamp_literal, parse_instant
from fieldtally.operators.joins import (
    broadcast_if_small,
    get_distinct_keys,
    null_safe_join,
)
from fieldtally.operators.normalize import NARROW_COLUMNS
from fieldtally.operators.scope import Bounds, scored_rows
from fieldtally.operators.scoring import (
    BONUS_GROUP,
    SCORING_COLUMNS,
    diff_scores,
    score_observations,
)
from fieldtally.operators.upsert import get_latest_per_key, replace_groups
from fieldtally.operators.versions import extract_update_times
from fieldtally.schemas import ARRIVAL_COLUMNS, OBSERVATIONS, document_fields
from fieldtally.sources.pages import filter_documents, parse_pages
from fieldtally.sources.scratch import checkpoint

# How far a poll looks back from the latest stored update, to catch late-arriving changes.
CURSOR_OVERLAP = timedelta(seconds=30)


def cursor_expr(updated_at: Column, overlap: timedelta = CURSOR_OVERLAP) -> Column:
    """Build the aggregate for the next poll's start time: the max `updated_at` minus `overlap`.

    The result is null if there are no timestamps, which signals a full load.
    """
    return timestamp_micros(
        unix_micros(F.max(updated_at)) - overlap // timedelta.resolution
    )


def read_cursor(
    observations: DataFrame, overlap: timedelta = CURSOR_OVERLAP
) -> datetime | None:
    """Return the sync cursor for the stored observations."""
    [(micros,)] = observations.agg(
        unix_micros(cursor_expr(col("updated_at"), overlap))
    ).collect()
    return from_micros(micros)


def filter_by_project(pages: DataFrame, project_slug: str) -> DataFrame:
    """Return the pages received for one project."""
    return pages.filter(col("project_slug") == project_slug)


def deduplicate_documents(
    documents: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest document per ID by `order_by`, returning `columns` and `arrival`."""
    candidates = documents.select(*columns, struct(*ARRIVAL_COLUMNS).alias("arrival"))
    return get_latest_per_key(candidates, OBSERVATIONS.key, order_by)


def get_latest_versions(documents: DataFrame) -> DataFrame:
    """Return the narrow columns of the latest document per ID, breaking ties by latest arrival."""
    return deduplicate_documents(documents, NARROW_COLUMNS, ["updated_at", "arrival"])


def summarize_pages(pages: DataFrame, since: datetime | None = None) -> DataFrame:
    """Add `status`, `documents`, `rejected` and `max_updated_at` to each landed page.

    If `since` is set, `documents` and `max_updated_at` cover only documents updated at or after it.
    """
    update_times = transform(
        filter_documents(col("results"))["updated_at"], parse_instant
    )
    included_times = col("times")
    if since is not None:
        included_times = F.filter(
            included_times, lambda ts: ts >= timestamp_literal(since)
        )
    return (
        parse_pages(pages, document_fields("updated_at"))
        .withColumn("times", update_times)
        .select(
            *pages.columns,
            "status",
            or_zero(array_size(included_times)).alias("documents"),
            or_zero(array_size("results") - array_size("times")).alias("rejected"),
            array_max(included_times).alias("max_updated_at"),
        )
    )


def summarize_sync(pages: DataFrame, cursor: datetime | None) -> DataFrame:
    """Return a poll's document count, page count and high-water mark for each project."""
    start = timestamp_literal(cursor)
    return (
        summarize_pages(pages.filter(col("project_slug").isNotNull()), cursor)
        .select("page_id", "project_slug", "documents", "max_updated_at")
        .distinct()
        .groupBy("project_slug")
        .agg(
            start.alias("updated_since"),
            F.sum("documents").alias("upserted"),
            count_if(col("documents") > 0).alias("pages"),
            greatest(start, F.max("max_updated_at")).alias("max_seen_updated_at"),
        )
    )


def find_missed_changes(
    observations: DataFrame, pages: DataFrame, cursor: datetime | None
) -> DataFrame:
    """Find missing or stale observations whose latest source version predates the cursor."""
    source_ts = col("source_updated_at")
    stored_ts = col("stored_updated_at")
    before_cursor = (
        extract_update_times(pages)
        .groupBy("inat_obs_id")
        .agg(F.max("updated_at").alias("source_updated_at"))
        .filter(source_ts < timestamp_literal(cursor))
    )
    stored = observations.select(
        "inat_obs_id",
        col("updated_at").alias("stored_updated_at"),
        lit("outdated").alias("reason"),
    )
    return (
        before_cursor.join(stored, "inat_obs_id", "left")
        .filter(stored_ts.isNull() | (stored_ts < source_ts))
        .fillna("absent", ["reason"])
        .select("inat_obs_id", "reason", source_ts, stored_ts)
    )


def compute_score_changes(
    observations: DataFrame, changes: DataFrame, bounds: Bounds
) -> DataFrame:
    """Return scores added, removed or updated by upserting `changes`, including reassigned bonuses.

    Only the bonus groups that a changed observation leaves or enters are rescored.
    """
    changes = checkpoint(changes.select(*SCORING_COLUMNS))
    changed_ids = broadcast_if_small(changes.select("inat_obs_id"))
    stored = scored_rows(observations, bounds).select(*SCORING_COLUMNS)
    new_rows = scored_rows(changes, bounds)
    old_rows = stored.join(changed_ids, "inat_obs_id", "left_semi")
    affected_groups = get_distinct_keys(old_rows.unionByName(new_rows), BONUS_GROUP)
    before = checkpoint(
        null_safe_join(stored, affected_groups, BONUS_GROUP, "left_semi")
    )
    after = replace_groups(before, changed_ids, new_rows)
    return diff_scores(score_observations(before), score_observations(after))
