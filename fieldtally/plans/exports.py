"""Full and paginated exports of the stored observations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators import paging
from fieldtally.operators.scoring import SCORING_COLUMNS
from fieldtally.plans import contest, inputs

_EXPORT_COLUMNS = (*SCORING_COLUMNS, "updated_at")


def table_scan(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = _EXPORT_COLUMNS,
    limit: int | None = None,
) -> DataFrame:
    """Read only the given observation columns, with an optional row limit."""
    df = inputs.observations(spark, folder).select(*columns)
    return df if limit is None else df.limit(limit)


def keyset_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Build a keyset pagination index by descending id, with the cursor for each page."""
    return paging.build_keyset_index(inputs.observations(spark, folder))


def keyset_slice(
    spark: SparkSession, folder: str, id_below: int | None = None
) -> DataFrame:
    """Return one export page using keyset pagination by descending id."""
    return paging.get_keyset_page(table_scan(spark, folder), id_below)


def change_feed_pages(
    spark: SparkSession, folder: str, since: datetime = contest.TRIP_START
) -> DataFrame:
    """Assign a page and slot to observations updated at or after `since`, oldest update first."""
    return paging.build_change_feed(
        table_scan(spark, folder, ["inat_obs_id", "updated_at"]), since
    )


def updated_slice(
    spark: SparkSession,
    folder: str,
    since: datetime = contest.TRIP_START,
    page_no: int = 1,
) -> DataFrame:
    """Return page `page_no` of the observations updated at or after `since`."""
    return paging.get_change_feed_page(table_scan(spark, folder), since, page_no)
