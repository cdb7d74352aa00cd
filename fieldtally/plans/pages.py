"""Plans that parse landed pages and flatten their documents into all or selected columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldtally.jobs import pages as page_jobs
from fieldtally.operators import normalize
from fieldtally.plans import inputs
from fieldtally.schemas import RANK_COLUMNS, document_fields
from fieldtally.sources.pages import (
    accepted,
    flatten_unique_pages,
    scan_documents,
    scan_elements,
)
from fieldtally.sources.warehouse import Warehouse


def page_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's raw JSON with its page ID and position in the page."""

    def extract_documents(pages: DataFrame) -> DataFrame:
        valid_docs = accepted(scan_elements(pages, document_fields()))
        return valid_docs.select(
            "page_id", "pos", col("doc.id").alias("inat_obs_id"), "raw_json"
        )

    return flatten_unique_pages(inputs.pages(spark, folder), extract_documents)


def validate_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store valid documents, quarantine the rest, and return each page's status and counts."""
    return page_jobs.validate_pages(Warehouse.scratch(spark, folder))


def select_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Archive each document's requested fields as typed columns and return the archive."""
    return page_jobs.archive_documents(Warehouse.scratch(spark, folder))


def normalize_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each document to the wide schema used for full loads."""
    return _select_normalized(
        spark, folder, normalize.wide_rows, normalize.WIDE_COLUMNS
    )


def normalize_narrow(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each document to the narrow schema used for scoring."""
    return _select_normalized(
        spark, folder, normalize.narrow_rows, normalize.NARROW_COLUMNS
    )


def coordinates_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Extract coordinates for a full load from GeoJSON, falling back to the location string."""
    return _select_wide(spark, folder, "latitude", "longitude")


def coordinates_narrow(spark: SparkSession, folder: str) -> DataFrame:
    """Extract coordinates for a sync from GeoJSON, falling back to top-level fields per axis."""
    return _select_narrow(spark, folder, "latitude", "longitude")


def ancestor_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's taxonomic lineage from kingdom to genus."""
    return _select_wide(spark, folder, *RANK_COLUMNS)


def photo_url(spark: SparkSession, folder: str) -> DataFrame:
    """Return the URL of each document's first photo at medium size."""
    return _select_wide(spark, folder, "photo_url")


def media_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's photo and sound counts."""
    return _select_wide(spark, folder, "photo_count", "sound_count")


def value_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's observer, taxon, counts and flags with full-load defaults applied."""
    count_columns = ("votes", "faves", "ident_agreements", "ident_disagreements")
    id_columns = ("user_id", "user_login", "taxon_id")
    return _select_wide(
        spark, folder, *id_columns, *count_columns, "is_research", "is_captive"
    )


def normalize_times(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each document's timestamps to UTC."""
    return _select_narrow(spark, folder, "observed_at", "created_at", "updated_at")


def json_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the JSON columns a full load stores: observation field values and the raw document."""
    return _select_normalized(
        spark, folder, normalize.wide_rows, ("inat_obs_id", "ofvs", "raw_json")
    )


def _select_normalized(
    spark: SparkSession, folder: str, flatten: Callable, columns: Sequence[str]
) -> DataFrame:
    return flatten_unique_pages(
        inputs.pages(spark, folder),
        lambda pages: accepted(flatten(pages)).select("page_id", "pos", *columns),
    )


def _select_mapped_columns(
    fields: Mapping[str, str],
    mapping: Callable,
    spark: SparkSession,
    folder: str,
    *columns: str,
) -> DataFrame:
    def flatten_documents(pages: DataFrame) -> DataFrame:
        flattened_docs = scan_documents(pages, fields).withColumns(mapping(col("doc")))
        return flattened_docs.select("page_id", "pos", "inat_obs_id", *columns)

    return flatten_unique_pages(inputs.pages(spark, folder), flatten_documents)


_select_wide = partial(
    _select_mapped_columns, normalize.WIDE_FIELDS, normalize.wide_mapping
)
_select_narrow = partial(
    _select_mapped_columns, normalize.NARROW_FIELDS, normalize.narrow_mapping
)
