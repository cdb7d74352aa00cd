"""Helpers for starting streaming queries whose micro-batches update warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldtally.schemas import Table
from fieldtally.sources import files
from fieldtally.sources.tables import stream_table
from fieldtally.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size for a streaming query.

    With an `interval` such as "1 minute", the query runs until stopped. Without one, it processes
    all available files and terminates, which suits scheduled runs.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def read_input_stream(warehouse: Warehouse, table: Table, pace: Pace) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    return stream_table(warehouse.spark, warehouse.inputs, table, pace.files_per_batch)


def has_pending_first_batch(warehouse: Warehouse, name: str, table: Table) -> bool:
    """Return whether a stream has input files but no checkpoint, which guarantees a first batch."""
    is_first_run = not files.exists(warehouse.spark, _checkpoint_path(warehouse, name))
    return is_first_run and bool(warehouse.table(table).read().inputFiles())


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, str], object],
    pace: Pace,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows and label to `apply_batch`.

    After a restart, the last batch may be replayed with the same rows and label.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: apply_batch(batch_df, f"{name}-{batch_id:010d}")
        )
        .option("checkpointLocation", _checkpoint_path(warehouse, name))
        .trigger(**trigger)
        .start()
    )


def _checkpoint_path(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/_streams/{name}"
