"""Data-skipping index that lets a sync avoid reparsing a project's historical pages.

A page's fetch time does not bound its documents' timestamps, so a page must be parsed to tell
whether it predates the cursor. The index stores an upper bound on those timestamps for each page.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from fieldtally.functions.times import timestamp_literal
from fieldtally.operators.joins import broadcast_if_small
from fieldtally.operators.sync import filter_by_project
from fieldtally.schemas import OBSERVATION_PAGES, Table
from fieldtally.sources.scratch import checkpoint
from fieldtally.sources.tables import spread
from fieldtally.sources.warehouse import Warehouse

PAGE_INDEX = Table("page_index", {"page_id": "bigint", "changed_until": "timestamp"})

_FILE_NAME_COLUMN = "_metadata.file_name"


class PageIndex:
    """Tracks a project's `due` pages: those that are new or may have updates at or after the cursor."""

    def __init__(
        self, warehouse: Warehouse, project_slug: str, cursor: datetime | None
    ) -> None:
        self._stored = warehouse.part(PAGE_INDEX, project_slug)
        self._cursor = cursor
        # The name changes only when the index does, so a retry of an interrupted sync reuses it.
        self.name = f"sync-{project_slug}-{self._stored.state()}"
        pages = filter_by_project(warehouse.read(OBSERVATION_PAGES), project_slug)
        if self._stored.exists():
            self._entries = checkpoint(self._due_entries(pages))
            self.due = _filter_pages_by_index(pages, self._entries)
        else:
            self._entries = pages.select("page_id")
            self.due = spread(pages)

    def without_old_rejects(self, rows: DataFrame) -> DataFrame:
        """Drop already quarantined rejects from the rows parsed from the `due` pages."""
        if "known" not in self._entries.columns:
            return rows
        is_quarantined = (col("page_id") == col("known")) & col("rejection").isNotNull()
        indexed_page_ids = broadcast_if_small(self._entries.select("known").dropna())
        return rows.join(indexed_page_ids, is_quarantined, "left_anti")

    def record(self, documents: DataFrame) -> None:
        """Upsert the `due` pages into the index, given all their documents at or after the cursor."""
        before_cursor = timestamp_literal(
            self._cursor and self._cursor - timedelta.resolution
        )
        new_entries = self._entries.select(
            "page_id", before_cursor.alias("changed_until")
        )
        new_entries = new_entries.union(documents.select("page_id", "updated_at"))
        entries = new_entries.withColumn("is_new", lit(True)).union(
            self._stored.read().withColumn("is_new", lit(False))
        )
        upper_bound = F.max(struct("is_new", "changed_until")).changed_until
        self._stored.publish(
            entries.groupBy("page_id").agg(upper_bound.alias("changed_until"))
        )

    def _due_entries(self, pages: DataFrame) -> DataFrame:
        """Return `page_id` and `file` for each page to parse, with `known` set to its id if indexed."""
        indexed_pages = (
            self._stored.read().withColumn("known", col("page_id")).hint("merge")
        )
        page_files = pages.select(
            "page_id", col(_FILE_NAME_COLUMN).alias("file")
        ).distinct()
        entries = page_files.join(indexed_pages, "page_id", "left")
        if self._cursor is None:
            return entries
        may_have_updates = col("changed_until") >= timestamp_literal(self._cursor)
        return entries.filter(isnull("known") | may_have_updates)


def _filter_pages_by_index(pages: DataFrame, entries: DataFrame) -> DataFrame:
    # The collect is bounded by the scan's file listing. Page bodies in other files are not read.
    file_names = [name for (name,) in entries.select("file").distinct().collect()]
    page_ids = broadcast_if_small(entries.select("page_id"))
    return spread(pages.filter(col(_FILE_NAME_COLUMN).isin(file_names))).join(
        page_ids, "page_id", "left_semi"
    )
