"""The incremental sync job and the scheduled pipelines that start with it."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from fieldtally.jobs.boards import refresh_boards, refresh_scoreboards
from fieldtally.jobs.load_log import logged_load
from fieldtally.jobs.loading import DEFAULT_TARGET, LoadTarget, admitted
from fieldtally.jobs.page_index import PageIndex
from fieldtally.jobs.reports import JobReport
from fieldtally.jobs.scoring import compute_scores, daily_scores_of_run, record_run
from fieldtally.jobs.upkeep import soft_delete
from fieldtally.operators.normalize import narrow_rows
from fieldtally.operators.scope import UNBOUNDED, Bounds, updated_since
from fieldtally.operators.sync import CURSOR_OVERLAP, get_latest_versions, read_cursor
from fieldtally.sources.warehouse import Warehouse


@dataclass(frozen=True)
class SyncReport(JobReport):
    """Sync metrics: starting cursor, submitted documents and pages, and latest update time seen."""

    project_slug: str
    updated_since: datetime | None
    upserted: int
    pages: int
    max_seen_updated_at: datetime | None


@dataclass(frozen=True)
class CycleReport(JobReport):
    """Pipeline metrics: documents synced, scoring run id, and rows scored."""

    upserted: int
    run_id: str | None
    scored: int


def incremental_sync(
    warehouse: Warehouse,
    project_slug: str,
    trip: Bounds = UNBOUNDED,
    overlap: timedelta = CURSOR_OVERLAP,
    target: LoadTarget = DEFAULT_TARGET,
    load_id: str | None = None,
) -> SyncReport:
    """Upsert the scoring columns of a project's documents that changed since the cursor.

    The cursor is read from the target table, which is published atomically. An interrupted sync
    therefore does not advance the cursor, and an empty table triggers a full load. Only pages that
    are new or may have updates since the cursor are parsed, and only changed partitions are written.
    """
    with logged_load(warehouse, target.layout, "sync", load_id) as log_entry:
        if not project_slug:
            raise ValueError("a sync needs a project slug")
        trip.require_sensible()
        cursor = read_cursor(target.read(warehouse), overlap)
        is_recent = partial(updated_since, cursor)
        page_index = PageIndex(warehouse, project_slug, cursor)
        rows = page_index.without_old_rejects(narrow_rows(page_index.due, is_recent))
        with admitted(
            warehouse, rows, is_recent(), page_index.name
        ) as recent_documents:
            page_index.record(recent_documents)
            trip_documents = recent_documents.filter(trip.holds_observation())
            target.merge(
                log_entry, trip_documents, get_latest_versions(trip_documents), cursor
            )
    counts = log_entry.counts
    return SyncReport(
        project_slug,
        cursor,
        counts.ingested_count,
        counts.pages,
        counts.max_seen_updated_at,
    ).logged()


def sync_score_refresh(
    warehouse: Warehouse,
    project_slug: str,
    trip: Bounds = UNBOUNDED,
    new_run_id: str | None = None,
) -> CycleReport:
    """Sync a project, rescore the latest run, then refresh the overall and daily leaderboards.

    A failing stage raises and leaves the previous leaderboards intact. Every stage overwrites its
    output, so rerun the whole job to recover. If `new_run_id` is given, the scores go to a new run
    instead, which is added to the runs table only after they are written.
    """
    started_at = datetime.now(UTC)
    sync_report = incremental_sync(warehouse, project_slug, trip)
    scoring_report = compute_scores(warehouse, new_run_id)
    if new_run_id is not None:
        record_run(
            warehouse, new_run_id, started_at, datetime.now(UTC), sync_report.upserted
        )
    refresh_boards(warehouse, scoring_report.run_id)
    return CycleReport(
        sync_report.upserted, scoring_report.run_id, scoring_report.rows
    ).logged()


def sync_to_scoreboards(
    warehouse: Warehouse, project_slug: str, trip: Bounds = UNBOUNDED
) -> CycleReport:
    """Sync, apply soft deletes, rescore, aggregate daily points and refresh the scoreboards.

    Each stage reads the previous stage's stored output and overwrites its own. A failing stage
    raises and leaves the previous day and trip scoreboards intact; rerun the job to recover.
    """
    sync_report = incremental_sync(warehouse, project_slug, trip)
    soft_delete(warehouse)
    scoring_report = compute_scores(warehouse)
    daily_scores_of_run(warehouse, scoring_report.run_id)
    refresh_scoreboards(warehouse)
    return CycleReport(
        sync_report.upserted, scoring_report.run_id, scoring_report.rows
    ).logged()
