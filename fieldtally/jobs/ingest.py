"""Full load job: flatten the raw documents of a user, project or trip and upsert them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fieldtally.jobs.load_log import logged_load
from fieldtally.jobs.loading import DEFAULT_TARGET, LOAD_ACTIONS, LoadTarget, admitted
from fieldtally.jobs.reports import JobReport
from fieldtally.operators.joins import broadcast_if_small
from fieldtally.operators.normalize import WIDE_COLUMNS, wide_rows
from fieldtally.operators.scope import UNBOUNDED, Bounds, ColumnResolver, updated_since
from fieldtally.operators.sync import deduplicate_documents, filter_by_project
from fieldtally.schemas import OBSERVATION_PAGES
from fieldtally.sources.tables import spread
from fieldtally.sources.warehouse import Warehouse


class IngestMode(StrEnum):
    """Whether a load selects documents by user, project or trip."""

    USER = "user"
    PROJECT = "project"
    TRIP = "trip"


@dataclass(frozen=True)
class IngestRequest:
    """Filters for a load. Only the selected mode's filter applies, plus `since` in every mode.

    The mode is resolved in order of precedence: user login, `explicit_mode`, project, then trip.
    """

    user_login: str | None = None
    explicit_mode: str | None = None
    project_slug: str | None = None
    trip: Bounds = UNBOUNDED
    since: datetime | None = None

    def __post_init__(self) -> None:
        self.trip.require_sensible()
        if self.mode is IngestMode.USER and not self.user_login:
            raise ValueError("user mode needs a user login")
        if self.mode is IngestMode.PROJECT and not self.project_slug:
            raise ValueError("project mode needs a project slug")
        if (
            self.mode is IngestMode.TRIP
            and self.trip == UNBOUNDED
            and self.since is None
        ):
            raise ValueError(
                "a trip needs a box, dates or a since-time, or it loads everything"
            )

    @property
    def mode(self) -> IngestMode:
        """The resolved ingest mode."""
        return IngestMode(
            _resolve_mode_name(self.user_login, self.explicit_mode, self.project_slug)
        )

    @property
    def name(self) -> str:
        """The name under which this load's rejected records are quarantined."""
        identifier = {
            IngestMode.USER: self.user_login,
            IngestMode.PROJECT: self.project_slug,
        }.get(self.mode)
        return (
            f"ingest-{self.mode}-{identifier}" if identifier else f"ingest-{self.mode}"
        )

    def pages_in(self, pages: DataFrame) -> DataFrame:
        """Return the pages to parse: the project's pages in project mode, otherwise all pages."""
        return (
            filter_by_project(pages, self.project_slug)
            if self.mode is IngestMode.PROJECT
            else pages
        )

    def wants_row(self, resolve_column: ColumnResolver = col) -> Column:
        """Build the predicate that selects the wide rows in scope for this load."""
        predicate = updated_since(self.since, resolve_column)
        if self.mode is IngestMode.USER:
            predicate &= resolve_column("user_login") == self.user_login
        if self.mode is IngestMode.TRIP:
            predicate &= self.trip.holds_day(
                resolve_column("observed_on")
            ) & self.trip.holds_position(resolve_column)
        return predicate


@dataclass(frozen=True)
class IngestReport(JobReport):
    """Ingest metrics. `submitted` counts all documents in scope, even unchanged or duplicate ones."""

    mode: IngestMode
    table: str
    submitted: int


def deduplicate_by_arrival(documents: DataFrame) -> DataFrame:
    """Return the wide columns of the last document received per id, even if it is an older version."""
    return deduplicate_documents(documents, WIDE_COLUMNS, ["arrival"])


def ingest(
    warehouse: Warehouse,
    request: IngestRequest,
    target: LoadTarget = DEFAULT_TARGET,
    load_id: str | None = None,
) -> IngestReport:
    """Upsert the requested documents, quarantine malformed records, and log the load."""
    with logged_load(warehouse, target.layout, str(request.mode), load_id) as log_entry:
        pages = spread(request.pages_in(warehouse.read(OBSERVATION_PAGES)))
        rows = wide_rows(pages, request.wants_row)
        with admitted(warehouse, rows, request.wants_row(), request.name) as documents:
            actions = target.merge(
                log_entry, documents, deduplicate_by_arrival(documents), request.since
            )
    warehouse.part(LOAD_ACTIONS, target.table).publish(actions)
    return IngestReport(
        request.mode, target.table, log_entry.counts.ingested_count
    ).logged()


def ingest_as_asked(
    warehouse: Warehouse,
    target: LoadTarget = DEFAULT_TARGET,
    load_id: str | None = None,
    **options,
) -> IngestReport:
    """Run `ingest` from `IngestRequest` options, logging an invalid request as a failed load."""
    try:
        request = IngestRequest(**options)
    except ValueError:
        mode = _resolve_mode_name(
            *map(options.get, ("user_login", "explicit_mode", "project_slug"))
        )
        with logged_load(warehouse, target.layout, mode, load_id):
            raise
    return ingest(warehouse, request, target, load_id)


def with_load_actions(
    warehouse: Warehouse, target: LoadTarget = DEFAULT_TARGET
) -> DataFrame:
    """Read the target with each row's `action` in the last full load: inserted, updated or kept."""
    actions = broadcast_if_small(warehouse.part(LOAD_ACTIONS, target.table).read())
    return (
        target.read(warehouse)
        .join(actions, "inat_obs_id", "left")
        .fillna("kept", ["action"])
    )


def _resolve_mode_name(
    user_login: str | None, explicit_mode: str | None, project_slug: str | None
) -> str:
    candidates = (user_login and "user", explicit_mode, project_slug and "project")
    return next(filter(None, candidates), "trip").lower()
