"""Pagination of stored observations for resumable exports and change feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from fieldtally.operators.ranking import number_rows
from fieldtally.operators.scope import updated_since

KEYSET_PAGE_SIZE = 100
FEED_PAGE_SIZE = 200

# A top-k query holds all skipped rows in one task, so larger offsets use row numbers instead.
MAX_SKIPPED_ROWS = 10_000

_FEED_ORDER = ("updated_at", "inat_obs_id")


def get_keyset_page(
    observations: DataFrame, id_below: int | None = None, size: int = KEYSET_PAGE_SIZE
) -> DataFrame:
    """Return the `size` observations with the highest ids below the cursor, newest first."""
    if id_below is not None:
        observations = observations.filter(col("inat_obs_id") < id_below)
    return observations.orderBy(desc("inat_obs_id")).limit(size)


def build_keyset_index(
    observations: DataFrame, size: int = KEYSET_PAGE_SIZE
) -> DataFrame:
    """Return one row per page of `get_keyset_page`, with the `id_below` cursor that fetches it."""
    obs_id = col("inat_obs_id")
    is_cursor = col("pages_ahead") == 1
    numbered = number_rows(observations.select(obs_id), [obs_id.desc()], "row_no")
    # Duplicate the last row of each full page into the next page to serve as its cursor.
    pages_ahead = sequence(lit(0), (_position_in_page(size) == size).cast("int"))
    page_obs_id = when(~is_cursor, obs_id)
    return (
        numbered.withColumn("pages_ahead", explode(pages_ahead))
        .groupBy((_page_no(size) + col("pages_ahead")).alias("page_no"))
        .agg(
            F.max(when(is_cursor, obs_id)).alias("id_below"),
            F.max(page_obs_id).alias("first_id"),
            F.min(page_obs_id).alias("last_id"),
            count(page_obs_id).alias("row_count"),
        )
        .filter(col("row_count") > 0)
    )


def build_change_feed(
    observations: DataFrame, since: datetime | None, size: int = FEED_PAGE_SIZE
) -> DataFrame:
    """Assign `page_no` and `slot` to observations updated at or after `since`, oldest first."""
    changed = observations.filter(updated_since(since))
    numbered = number_rows(changed, list(map(col, _FEED_ORDER)), "row_no")
    return numbered.withColumns(
        {"page_no": _page_no(size), "slot": _position_in_page(size)}
    ).drop("row_no")


def get_change_feed_page(
    observations: DataFrame,
    since: datetime | None,
    page_no: int,
    size: int = FEED_PAGE_SIZE,
) -> DataFrame:
    """Return the observations on one page of the change feed, in feed order."""
    if page_no < 1:
        raise ValueError("pages are numbered from 1")
    offset = (page_no - 1) * size
    if offset <= MAX_SKIPPED_ROWS:
        changed = observations.filter(updated_since(since))
        return changed.orderBy(*_FEED_ORDER).offset(offset).limit(size)
    feed = build_change_feed(observations.select(*_FEED_ORDER), since, size)
    page_obs_ids = feed.filter(col("page_no") == page_no).select("inat_obs_id")
    page = observations.join(broadcast(page_obs_ids), "inat_obs_id", "left_semi")
    return page.select(*observations.columns).orderBy(*_FEED_ORDER).limit(size)


def _page_no(size: int) -> Column:
    return expr(f"(row_no - 1) div {size:d} + 1")


def _position_in_page(size: int) -> Column:
    return ((col("row_no") - 1) % size + 1).cast("int")
