"""Jobs that land raw pages, validate them, and archive their documents in a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from fieldtally.operators.normalize import ARCHIVED_FIELDS, requested_fields
from fieldtally.operators.sync import summarize_pages
from fieldtally.schemas import OBSERVATION_PAGES, QUARANTINE, Table, document_fields
from fieldtally.sources.pages import (
    STATUS_EMPTY,
    STATUS_OK,
    accepted,
    flatten_unique_pages,
    read_response_files,
    rejected,
    scan_elements,
)
from fieldtally.sources.scratch import checkpoint
from fieldtally.sources.tables import spread, table_path
from fieldtally.sources.warehouse import Warehouse

_DOCUMENT_KEY_COLUMNS = {"page_id": "bigint", "pos": "int"}

ACCEPTED_DOCUMENTS = Table(
    "accepted_documents",
    {**_DOCUMENT_KEY_COLUMNS, "raw_json": "string"},
    tuple(_DOCUMENT_KEY_COLUMNS),
)
DOCUMENT_ARCHIVE = Table(
    "document_archive",
    {**_DOCUMENT_KEY_COLUMNS, **ARCHIVED_FIELDS},
    tuple(_DOCUMENT_KEY_COLUMNS),
)


def land_responses(
    warehouse: Warehouse, source_dir: str, project_slug: str | None = None
) -> None:
    """Append saved responses to the pages table. Reloading a file only adds a duplicate page."""
    pages = read_response_files(warehouse.spark, source_dir, project_slug)
    pages.write.mode("append").parquet(table_path(warehouse.inputs, OBSERVATION_PAGES))


def validate_pages(warehouse: Warehouse) -> DataFrame:
    """Publish valid documents as raw JSON, quarantine rejects, and return a per-page report."""
    pages = warehouse.read(OBSERVATION_PAGES)
    has_errors = ~col("status").isin(STATUS_OK, STATUS_EMPTY) | (col("rejected") > 0)
    report = checkpoint(
        summarize_pages(spread(pages))
        .withColumn("body", when(has_errors, col("body")))
        .groupBy(*pages.columns, "status", "documents", "rejected")
        .agg(count("*").alias("copies"))
    )
    pages_with_errors = report.filter(has_errors).select(*pages.columns)
    id_only_fields = document_fields()
    warehouse.part(QUARANTINE, "validate").publish(
        rejected(scan_elements(pages_with_errors, id_only_fields))
    )
    documents = flatten_unique_pages(
        pages,
        lambda unique_pages: accepted(
            scan_elements(unique_pages, id_only_fields)
        ).select(*_DOCUMENT_KEY_COLUMNS, "raw_json"),
    )
    warehouse.table(ACCEPTED_DOCUMENTS).publish(documents)
    return report.select("page_id", "copies", "status", "documents", "rejected")


def archive_documents(warehouse: Warehouse) -> DataFrame:
    """Publish the requested fields of every document so downstream jobs need not parse pages."""
    documents = flatten_unique_pages(
        warehouse.read(OBSERVATION_PAGES), requested_fields
    )
    return warehouse.table(DOCUMENT_ARCHIVE).publish(documents)
