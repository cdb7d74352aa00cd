"""Observation version history, which upserts do not preserve."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
)

from fieldtally.functions.times import parse_instant
from fieldtally.operators.joins import get_distinct_keys
from fieldtally.operators.ranking import chain
from fieldtally.operators.upsert import get_latest_per_key
from fieldtally.schemas import ARRIVAL_COLUMNS, document_fields
from fieldtally.sources.pages import scan_documents
from fieldtally.sources.scratch import checkpoint

VERSION_KEY = ("inat_obs_id", "updated_at")

_TRACKED_COLUMNS = ("taxon_id", "quality_grade")
_VERSION_FIELDS = document_fields(
    "updated_at",
    "quality_grade",
    taxon="struct<id:bigint>",
    user="struct<login:string>",
)


def extract_update_times(pages: DataFrame) -> DataFrame:
    """Extract the ID, `updated_at` and `page_id` of every document in `pages`."""
    return scan_documents(pages, document_fields("updated_at")).select(
        col("doc.id").alias("inat_obs_id"),
        parse_instant(col("doc.updated_at")).alias("updated_at"),
        "page_id",
    )


def extract_versions(pages: DataFrame) -> DataFrame:
    """Extract each document's ID, update time, observer, taxon, grade, project and arrival order."""
    return scan_documents(pages, _VERSION_FIELDS).select(
        col("doc.id").alias("inat_obs_id"),
        parse_instant(col("doc.updated_at")).alias("updated_at"),
        col("doc.user.login").alias("user_login"),
        col("doc.taxon.id").alias("taxon_id"),
        "doc.quality_grade",
        "project_slug",
        *ARRIVAL_COLUMNS,
    )


def get_project_observations(pages: DataFrame) -> DataFrame:
    """Return the current version of each observation, once per project it has ever appeared in."""
    order_by = ("updated_at", *ARRIVAL_COLUMNS)
    # Deduplicate repeated deliveries to one row per ID and project.
    latest_per_project = get_latest_per_key(
        extract_versions(pages), ["inat_obs_id", "project_slug"], order_by
    )
    current = max_by(struct("user_login", *_TRACKED_COLUMNS), struct(*order_by))
    return (
        latest_per_project.withColumn(
            "current", current.over(Window.partitionBy("inat_obs_id"))
        )
        .filter(col("project_slug").isNotNull())
        .select("project_slug", "inat_obs_id", "current.*")
    )


def build_version_history(observations: DataFrame, pages: DataFrame) -> DataFrame:
    """Build a numbered SCD Type 2 history of all timestamped stored and incoming versions."""
    return _sequence_versions(observations, pages).select(
        "inat_obs_id",
        col("version_no").cast("int"),
        col("updated_at").alias("valid_from"),
        col("next.updated_at").alias("valid_to"),
        col("next").isNull().alias("is_current"),
        *_TRACKED_COLUMNS,
    )


def count_grade_transitions(observations: DataFrame, pages: DataFrame) -> DataFrame:
    """Count grade transitions between consecutive versions, and how many also change the taxon."""
    taxon_changed = ~col("taxon_id").eqNullSafe(col("next.taxon_id"))
    return (
        _sequence_versions(observations, pages)
        .filter(col("next").isNotNull())
        .groupBy(
            col("quality_grade").alias("from_grade"),
            col("next.quality_grade").alias("to_grade"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("inat_obs_id").alias("obs_count"),
            count_if(taxon_changed).alias("taxon_changes"),
        )
    )


def _sequence_versions(observations: DataFrame, pages: DataFrame) -> DataFrame:
    """Add `version_no` and `next` to timestamped versions. IDs not in `pages` skip the shuffles."""
    has_timestamp = col("updated_at").isNotNull()
    stored = observations.select(*VERSION_KEY, *_TRACKED_COLUMNS).filter(has_timestamp)
    incoming = checkpoint(
        extract_versions(pages).select(*stored.columns, *ARRIVAL_COLUMNS)
    ).filter(has_timestamp)
    incoming_ids = get_distinct_keys(incoming, ["inat_obs_id"])
    # Stored rows have null arrival columns, so a document with the same timestamp takes precedence.
    candidates = incoming.unionByName(
        stored.join(incoming_ids, "inat_obs_id", "left_semi"), allowMissingColumns=True
    )
    versions = get_latest_per_key(candidates, VERSION_KEY, ARRIVAL_COLUMNS).drop(
        *ARRIVAL_COLUMNS
    )
    sequenced = chain(
        versions, ["updated_at", *_TRACKED_COLUMNS], ["inat_obs_id"], "version_no"
    )
    unchanged = stored.join(incoming_ids, "inat_obs_id", "left_anti").withColumn(
        "version_no", lit(1)
    )
    return sequenced.unionByName(unchanged, allowMissingColumns=True)
