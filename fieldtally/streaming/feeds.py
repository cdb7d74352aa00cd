"""Streaming jobs that monitor incoming pages without modifying the observations table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from fieldtally.functions.times import utc_hour
from fieldtally.operators.joins import null_safe_join
from fieldtally.operators.sync import summarize_pages
from fieldtally.operators.versions import VERSION_KEY, extract_update_times
from fieldtally.schemas import OBSERVATION_PAGES, Table
from fieldtally.sources.pages import STATUS_NO_RESULTS, STATUS_UNREADABLE
from fieldtally.sources.scratch import checkpoint
from fieldtally.sources.warehouse import Warehouse
from fieldtally.streaming.runner import AVAILABLE_NOW, Pace, read_input_stream, start

NEW_VERSIONS = Table(
    "new_versions",
    {
        "inat_obs_id": "bigint",
        "updated_at": "timestamp",
        "page_id": "bigint",
        "announced_at": "timestamp",
    },
    key=VERSION_KEY,
)

INGEST_HEALTH = Table(
    "ingest_health",
    {
        "project_slug": "string",
        "hour_start": "timestamp",
        "pages": "bigint",
        "bad_pages": "bigint",
        "documents": "bigint",
        "max_updated_at": "timestamp",
    },
    key=("project_slug", "hour_start"),
    partition_by=("hour_start",),
)


def stream_new_versions(
    warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each version of an observation to `NEW_VERSIONS` once, however often it is polled."""

    def apply_batch(versions: DataFrame, label: str) -> None:
        warehouse.part(NEW_VERSIONS, label).publish(versions)

    polled_versions = extract_update_times(
        read_input_stream(warehouse, OBSERVATION_PAGES, pace)
    )
    new_versions = _deduplicate_stream(
        polled_versions, VERSION_KEY, F.min("page_id").alias("page_id")
    )
    return start(warehouse, "stream_new_versions", new_versions, apply_batch, pace)


def stream_ingest_health(
    warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Track pages, failures, documents and freshness per project and hour in `INGEST_HEALTH`."""
    table = warehouse.table(INGEST_HEALTH)

    def apply_batch(pages: DataFrame, label: str) -> None:
        # Evaluate the batch even if it was already applied, to rebuild the streaming state.
        hourly_metrics = checkpoint(_aggregate_health_metrics(pages))
        if table.label() != label:
            table_slice = table.around(hourly_metrics)
            existing = null_safe_join(
                table_slice.rows, hourly_metrics, INGEST_HEALTH.key, "left_semi"
            )
            table_slice.upsert(
                _aggregate_health_metrics(existing.unionByName(hourly_metrics)), label
            )

    page_metrics = summarize_pages(
        read_input_stream(warehouse, OBSERVATION_PAGES, pace)
    ).select(
        "page_id",
        "project_slug",
        utc_hour(col("fetched_at")).alias("hour_start"),
        lit(1).alias("pages"),
        col("status")
        .isin(STATUS_UNREADABLE, STATUS_NO_RESULTS)
        .cast("int")
        .alias("bad_pages"),
        "documents",
        "max_updated_at",
    )
    new_pages = _deduplicate_stream(page_metrics, page_metrics.columns)
    return start(warehouse, "stream_ingest_health", new_pages, apply_batch, pace)


def _deduplicate_stream(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the micro-batch where it first appears, adding `announced_at`.

    A key is new if all its occurrences are in one micro-batch. Unlike `dropDuplicates`, an
    aggregation combines duplicates map-side, before the shuffle.
    """
    return (
        df.withColumn("batch_time", current_timestamp())
        .groupBy(*key_cols)
        .agg(
            *aggregates,
            F.min("batch_time").alias("announced_at"),
            F.max("batch_time").alias("last_delivered_at"),
        )
        .filter(col("announced_at") == col("last_delivered_at"))
    )


def _aggregate_health_metrics(df: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in ("pages", "bad_pages", "documents"))
    max_updated_at = F.max("max_updated_at").alias("max_updated_at")
    return df.groupBy(*INGEST_HEALTH.key).agg(*counts, max_updated_at)
