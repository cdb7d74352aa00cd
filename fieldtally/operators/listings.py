"""Detect upstream deletions by comparing stored observations with the service's listings.

A listing is a paginated request for all observations in a scope, ending at the first partial page.
The service does not report deletions, so they can only be inferred from absence in a listing that
is verified as complete. An incorrect deactivation costs a user points, while a delayed one has
little impact, so rows stay active whenever the evidence is inconclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    forall,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    xxhash64,
)

from fieldtally.functions.times import utc_day
from fieldtally.operators.joins import attach, broadcast_if_small
from fieldtally.operators.scope import BOUND_COLUMNS
from fieldtally.schemas import document_fields
from fieldtally.sources.pages import parse_pages
from fieldtally.sources.scratch import checkpoint

_DAYS_PER_BLOCK = 32


def extract_listed_ids(pages: DataFrame) -> DataFrame:
    """Extract each page's element `ids`, including nulls. `ids` is null without a results array."""
    parsed = parse_pages(pages, document_fields())
    return parsed.select(
        "listing_id", "page_no", "fetched_at", col("results.id").alias("ids")
    )


def filter_complete_listings(listings: DataFrame, listed_ids: DataFrame) -> DataFrame:
    """Return listings with a valid copy of every page up to and including the first partial page.

    A page is invalid if an element has no ID, since that element could be any observation.
    Listings with `updated_since` are incremental feeds and are never considered complete.
    """
    valid_pages = (
        listed_ids.filter(forall("ids", isnotnull) & (col("page_no") > 0))
        .groupBy("listing_id", "page_no")
        .agg(F.max(array_size("ids")).alias("elements"))
    )
    # The crawler stops after a few hundred pages, which bounds the size of these arrays.
    sorted_pages = sort_array(collect_list(struct("page_no", "elements")))
    is_partial = transform("pages", lambda page: page.elements < col("per_page"))
    last_page_position = array_position(is_partial, True).cast("int")
    return (
        listings.filter(isnull("updated_since"))
        .join(
            valid_pages.groupBy("listing_id").agg(sorted_pages.alias("pages")),
            "listing_id",
        )
        .filter(get("pages", last_page_position - 1).page_no == last_page_position)
        .drop("pages")
    )


def compute_observation_statuses(
    observations: DataFrame, complete_listings: DataFrame, listed_ids: DataFrame
) -> DataFrame:
    """Compute `is_active`, `last_listed_at` and `deactivated_at` for each observation.

    An observation is inactive if a complete listing covering it started after it was last seen:
    the latest of its upload, its last update, and the fetch of any parseable page containing it.
    `deactivated_at` is the start of the latest such listing. Any later appearance reactivates it.
    """
    day = coalesce("observed_on", utc_day(col("observed_at")))
    changed_at = greatest("created_at", "updated_at")
    stored = observations.withColumns({"day": day, "changed_at": changed_at})
    fetched_ids = listed_ids.select(explode("ids").alias("inat_obs_id"), "fetched_at")
    events = (
        stored.select("inat_obs_id", "changed_at", lit(True).alias("is_stored"))
        .unionByName(fetched_ids, allowMissingColumns=True)
        .unionByName(
            _match_listing_scopes(stored, complete_listings), allowMissingColumns=True
        )
    )
    last_expected_at = F.max("started_at")
    last_listed_at = F.max("fetched_at")
    last_seen_at = greatest(F.max("changed_at"), last_listed_at)
    deactivated_at = when(
        last_seen_at.isNull() | (last_seen_at < last_expected_at), last_expected_at
    )
    return (
        events.groupBy("inat_obs_id")
        .agg(
            F.max("is_stored").alias("is_stored"),
            deactivated_at.isNull().alias("is_active"),
            last_listed_at.alias("last_listed_at"),
            deactivated_at.alias("deactivated_at"),
        )
        .filter("is_stored")
        .drop("is_stored")
    )


def with_is_active(observations: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add `is_active`, which is true unless an observation has been deactivated."""
    inactive = statuses.filter(~col("is_active")).select("inat_obs_id", "is_active")
    joined = observations.join(broadcast_if_small(inactive), "inat_obs_id", "left")
    return joined.fillna(True, ["is_active"])


def _match_listing_scopes(
    observations: DataFrame, complete_listings: DataFrame
) -> DataFrame:
    """Pair each observation with the latest `started_at` of every listing scope that covers it.

    The join key is a hash of the scope's login or, if it has none, of each date block it spans.
    """
    scopes = checkpoint(
        complete_listings.groupBy(col("user_login").alias("asked"), *BOUND_COLUMNS).agg(
            F.max("started_at").alias("started_at")
        )
    )
    [(min_block, max_block)] = observations.agg(
        F.min(_block("day")), F.max(_block("day"))
    ).collect()
    min_block = greatest(_block("d1"), lit(min_block or 0))
    max_block = least(_block("d2"), lit(max_block or 0))
    blocks = when(min_block <= max_block, sequence(min_block, max_block)).otherwise(
        array()
    )
    # Undated observations fall in the null block and only match scopes without date bounds.
    blocks = array_append(blocks, lit(None).cast("bigint"))
    block_keys = transform(blocks, lambda block: xxhash64(block))
    scope_keys = when(isnull("asked"), block_keys).otherwise(array(xxhash64("asked")))

    observation_keys = array(xxhash64("user_login"), xxhash64(_block("day")))
    scope_columns = ("user_login", "day", "latitude", "longitude")
    keyed_observations = observations.select(
        "inat_obs_id", *scope_columns, explode(observation_keys).alias("key")
    )
    return (
        attach(
            keyed_observations,
            scopes.withColumn("key", explode(scope_keys)),
            ["key"],
            "inner",
        )
        .filter(isnull("asked") | (col("asked") == col("user_login")))
        .filter(_within_bounds("day", "d1", "d2"))
        .filter(
            _within_bounds("latitude", "swlat", "nelat")
            & _within_bounds("longitude", "swlng", "nelng")
        )
        .select("inat_obs_id", "started_at")
    )


def _block(date_column: str) -> Column:
    return floor(unix_date(date_column) / _DAYS_PER_BLOCK)


def _within_bounds(column: str, min_column: str, max_column: str) -> Column:
    meets_min = col(column) >= col(min_column)
    meets_max = col(column) <= col(max_column)
    return (isnull(min_column) | meets_min) & (isnull(max_column) | meets_max)
