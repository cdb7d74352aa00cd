"""Audit log with exactly one row per load, whether it succeeds or fails.

Each row is stored in its own partition, keyed by load id. It is written with status `running` and
the load's counts just before the target table is written, and again when the load ends. The table
version is also labeled with the id, so a retry with the same id can detect an earlier commit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql.functions import current_timestamp, lit

from fieldtally.functions.times import timestamp_literal
from fieldtally.jobs.reports import LOG
from fieldtally.schemas import OBSERVATIONS, Table
from fieldtally.sources.warehouse import Warehouse

RUNNING, OK, FAILED = "running", "ok", "failed"

LOAD_LOG = Table(
    "load_log",
    {
        "load_id": "string",
        "load_no": "int",
        "mode": "string",
        "status": "string",
        "updated_since": "timestamp",
        "ingested_count": "bigint",
        "pages": "bigint",
        "inserted": "bigint",
        "max_seen_updated_at": "timestamp",
        "table_rows": "bigint",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "error": "string",
    },
    key=("load_id",),
)


@dataclass(frozen=True)
class LoadCounts:
    """Load metrics, including the starting cursor, documents and pages in scope, and inserts."""

    updated_since: datetime | None = None
    ingested_count: int = 0
    pages: int = 0
    inserted: int = 0
    max_seen_updated_at: datetime | None = None
    table_rows: int | None = None


@dataclass
class LoadLogEntry:
    """The audit log entry for a load in progress."""

    warehouse: Warehouse
    load_id: str
    mode: str
    counts: LoadCounts = LoadCounts()
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def announce(self, counts: LoadCounts) -> None:
        """Log the counts with status `running` before the target table is written."""
        self.counts = counts
        self.store(RUNNING)

    def store(self, status: str, error: str | None = None) -> None:
        """Write the entry, overwriting any previous entry for this load."""
        log_partition = self.warehouse.part(LOAD_LOG, self.load_id)
        other_partitions = [
            part
            for part in self.warehouse.parts(LOAD_LOG)
            if part.folder != log_partition.folder
        ]
        values = asdict(self.counts) | {
            "load_id": self.load_id,
            "load_no": len(other_partitions) + 1,
            "mode": self.mode,
            "status": status,
            "started_at": self.started_at,
            "ended_at": None if status == RUNNING else datetime.now(UTC),
            "error": error,
        }
        columns = [
            (
                timestamp_literal(value) if isinstance(value, datetime) else lit(value)
            ).alias(name)
            for name, value in values.items()
        ]
        log_partition.publish(
            self.warehouse.spark.range(0, 1, 1, 1).select(columns), label=status
        )


@contextmanager
def logged_load(
    warehouse: Warehouse, layout: Table, mode: str, load_id: str | None = None
) -> Iterator[LoadLogEntry]:
    """Record the enclosed table load in the audit log. Exceptions are logged and re-raised."""
    log_entry = LoadLogEntry(warehouse, load_id or uuid4().hex, mode)
    try:
        yield log_entry
    except Exception as error:
        log_entry.counts = LoadCounts(log_entry.counts.updated_since)
        try:
            table_row_count = warehouse.row_count(warehouse.table(layout))
            log_entry.counts = LoadCounts(
                log_entry.counts.updated_since, table_rows=table_row_count
            )
        finally:
            log_entry.store(FAILED, f"{type(error).__name__}: {error}")
        raise
    log_entry.store(OK)


def run_loads(
    warehouse: Warehouse,
    series: str,
    loads: Sequence[Callable[..., object]],
    layout: Table = OBSERVATIONS,
) -> None:
    """Run one table's loads in order, passing each its `load_id` and continuing past failed loads.

    Rerunning with the same `series` name resumes after the last committed load.
    """
    for load_number, load in enumerate(loads, 1):
        load_id = f"{series}-{load_number}"
        log_partition = warehouse.part(LOAD_LOG, load_id)
        if (
            log_partition.label() == RUNNING
            and warehouse.table(layout).label() == load_id
        ):
            completion_columns = {"status": lit(OK), "ended_at": current_timestamp()}
            log_partition.publish(
                log_partition.read().withColumns(completion_columns), label=OK
            )
        elif log_partition.label() in (None, RUNNING):
            try:
                load(load_id=load_id)
            except Exception as error:
                if log_partition.label() != FAILED:
                    raise
                LOG.warning("load %s failed: %s", load_id, error)
