"""Steps shared by all page loaders."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    unix_micros,
)

from fieldtally.functions.points import or_zero
from fieldtally.functions.times import from_micros, timestamp_literal
from fieldtally.jobs.load_log import LoadCounts, LoadLogEntry
from fieldtally.operators.joins import KeySet
from fieldtally.operators.upsert import get_changed_rows
from fieldtally.schemas import OBSERVATIONS, QUARANTINE, TRACKED_OBSERVATIONS, Table
from fieldtally.sources.pages import accepted, rejected
from fieldtally.sources.scratch import checkpoint, staged
from fieldtally.sources.warehouse import Warehouse

# Rows inserted or updated by the last full load, with one partition per target table.
LOAD_ACTIONS = Table("load_actions", {"inat_obs_id": "bigint", "action": "string"})


@dataclass(frozen=True)
class LoadTarget:
    """The target table of a load and the names of its key and update timestamp columns."""

    table: str = OBSERVATIONS.name
    key_column: str = "inat_obs_id"
    updated_column: str = "updated_at"

    @property
    def layout(self) -> Table:
        """The table definition with the target's table and column names."""
        return TRACKED_OBSERVATIONS.renamed(self.table, **self._stored_names())

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the table with canonical column names. The result is empty before the first load."""
        observations = (
            warehouse.table(self.layout).read().toDF(*TRACKED_OBSERVATIONS.columns)
        )
        return observations.select(*OBSERVATIONS.columns)

    def merge(
        self,
        log_entry: LoadLogEntry,
        documents: DataFrame,
        updates: DataFrame,
        since: datetime | None,
    ) -> DataFrame:
        """Upsert `updates`, the load's deduplicated `documents`, and return each id's `action`.

        Only partitions that contain a changed id are read and rewritten.
        """
        table = log_entry.warehouse.table(self.layout)
        column_mapping = self._stored_names()
        merge_keys = documents.select(col("inat_obs_id").alias(self.key_column))
        merge_keys = KeySet(checkpoint(merge_keys.distinct()))
        affected_partitions = table.around(merge_keys.rows)
        changed_rows = checkpoint(
            get_changed_rows(
                affected_partitions.rows,
                updates.withColumnsRenamed(column_mapping),
                merge_keys,
            )
        )

        inserted_count = changed_rows.agg(
            count_if(col("action") == "inserted")
        ).scalar()
        max_updated_micros = unix_micros(
            greatest(timestamp_literal(since), "max_updated_at")
        )
        totals = submission_totals(documents).select(
            "documents", "pages", inserted_count, max_updated_micros
        )
        [(document_count, page_count, inserted_count, max_updated_micros)] = (
            totals.collect()
        )
        table_row_count = log_entry.warehouse.row_count(table) + inserted_count
        log_entry.announce(
            LoadCounts(
                since,
                document_count,
                page_count,
                inserted_count,
                from_micros(max_updated_micros),
                table_row_count,
            )
        )
        if document_count or not table.exists():
            affected_partitions.replace(
                merge_keys, changed_rows, label=log_entry.load_id
            )
            log_entry.warehouse.note_row_count(table, table_row_count)
        return changed_rows.select(col(self.key_column).alias("inat_obs_id"), "action")

    def _stored_names(self) -> dict[str, str]:
        return {"inat_obs_id": self.key_column, "updated_at": self.updated_column}


DEFAULT_TARGET = LoadTarget()


@contextmanager
def admitted(
    warehouse: Warehouse, rows: DataFrame, wanted: Column, load_name: str
) -> Iterator[DataFrame]:
    """Parse flattened rows once, quarantine rejects, and yield valid documents matching `wanted`.

    Rejects overwrite those of any earlier load with the same name, so reruns add no duplicates.
    """
    is_rejected = col("rejection").isNotNull()
    with staged(rows.filter(is_rejected | wanted)) as parsed_rows:
        quarantine = warehouse.part(QUARANTINE, load_name)
        if quarantine.exists() or not parsed_rows.filter(is_rejected).isEmpty():
            quarantine.publish(rejected(parsed_rows))
        yield accepted(parsed_rows)


def submission_totals(documents: DataFrame) -> DataFrame:
    """Return one row of `documents`, `pages` and `max_updated_at`, counting duplicate pages once."""
    page_totals = documents.groupBy("page_id").agg(
        array_size(collect_set("pos")).alias("documents"),
        F.max("updated_at").alias("max_updated_at"),
    )
    return page_totals.agg(
        or_zero(F.sum("documents")).alias("documents"),
        count("*").alias("pages"),
        F.max("max_updated_at").alias("max_updated_at"),
    )
