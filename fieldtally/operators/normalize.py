"""Wide and narrow mappings from an observation document to columns of the observations table.

The wide mapping is used for full loads and populates every column except `observed_at`. The narrow
mapping is used for frequent syncs and populates only what scoring needs. They differ intentionally:
the wide mapping converts 0 and '' in user and taxon fields to null; the narrow one preserves them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from fieldtally.functions.documents import (
    ancestor_name,
    media_count,
    medium_photo_url,
    null_if,
)
from fieldtally.functions.geo import (
    Coordinates,
    coordinates_from_point_or_fields,
    coordinates_from_point_or_location,
)
from fieldtally.functions.points import is_research, or_zero
from fieldtally.functions.times import parse_date, parse_instant, scoring_time
from fieldtally.operators.scope import ColumnResolver
from fieldtally.schemas import (
    DOCUMENT_FIELD_TYPES,
    OBSERVATIONS,
    TAXON_RANKS,
    document_fields,
)
from fieldtally.sources.pages import PAGE_COLUMNS, scan_documents, scan_elements

WIDE_COLUMNS = tuple(name for name in OBSERVATIONS.columns if name != "observed_at")
NARROW_COLUMNS = (
    "inat_obs_id",
    "user_id",
    "user_login",
    "taxon_id",
    "observed_at",
    "updated_at",
    "latitude",
    "longitude",
    "quality_grade",
    "created_at",
    "raw_json",
)

_NARROW_ONLY_FIELDS = ("observed_on_details", "latitude", "longitude")
REQUESTED_FIELDS = {
    name: DOCUMENT_FIELD_TYPES[name]
    for name in DOCUMENT_FIELD_TYPES
    if name not in _NARROW_ONLY_FIELDS
}
ARCHIVED_FIELDS = {
    "observer" if name == "user" else name: dtype
    for name, dtype in REQUESTED_FIELDS.items()
}
# Read `ofvs` as a string to preserve any extra keys in its elements.
WIDE_FIELDS = {**REQUESTED_FIELDS, "ofvs": "string"}
NARROW_FIELDS = document_fields(
    "created_at",
    "updated_at",
    "time_observed_at",
    "user",
    "quality_grade",
    "geojson",
    *_NARROW_ONLY_FIELDS,
    taxon="struct<id:bigint>",
)


def wide_mapping(doc: Column) -> dict[str, Column]:
    """Map a struct of `WIDE_FIELDS` to the wide columns, excluding `raw_json`."""
    user, taxon = doc["user"], doc["taxon"]
    created_at = parse_instant(doc["created_at"])
    coordinates = coordinates_from_point_or_location(
        doc["geojson"]["coordinates"], doc["location"]
    )
    return {
        "inat_obs_id": doc["id"],
        "user_id": null_if(user["id"], 0),
        "user_login": null_if(user["login"], ""),
        "observed_on": parse_date(doc["observed_on"]),
        "time_observed_at": parse_instant(doc["time_observed_at"]),
        "created_at": created_at,
        "updated_at": coalesce(parse_instant(doc["updated_at"]), created_at),
        **coordinates._asdict(),
        "taxon_id": null_if(taxon["id"], 0),
        "taxon_name": null_if(taxon["name"], ""),
        "taxon_rank": null_if(taxon["rank"], ""),
        "taxon_rank_level": null_if(taxon["rank_level"], 0),
        **{
            f"taxon_{rank}": ancestor_name(taxon["ancestors"], rank)
            for rank in TAXON_RANKS
        },
        "quality_grade": doc["quality_grade"],
        "is_research": is_research(doc["quality_grade"]),
        "votes": or_zero(doc["cached_votes_total"]),
        "faves": or_zero(doc["faves_count"]),
        "ident_agreements": or_zero(doc["num_identification_agreements"]),
        "ident_disagreements": or_zero(doc["num_identification_disagreements"]),
        "photo_url": medium_photo_url(doc["photos"]),
        "photo_count": media_count(doc["photos"]),
        "sound_count": media_count(doc["sounds"]),
        "is_captive": coalesce(doc["captive"], lit(False)),
        "ofvs": coalesce(doc["ofvs"], lit("[]")),
    }


def narrow_mapping(doc: Column) -> dict[str, Column]:
    """Map a struct of `NARROW_FIELDS` to the narrow columns, excluding `raw_json`."""
    local_day = parse_date(doc["observed_on_details"]["date"])
    top_level_coords = Coordinates(doc["latitude"], doc["longitude"])
    return {
        "inat_obs_id": doc["id"],
        "user_id": doc["user"]["id"],
        "user_login": doc["user"]["login"],
        "taxon_id": doc["taxon"]["id"],
        "observed_at": scoring_time(local_day, parse_instant(doc["time_observed_at"])),
        "updated_at": parse_instant(doc["updated_at"]),
        **coordinates_from_point_or_fields(
            doc["geojson"]["coordinates"], top_level_coords
        )._asdict(),
        "quality_grade": doc["quality_grade"],
        "created_at": parse_instant(doc["created_at"]),
    }


def wide_rows(
    pages: DataFrame, wanted: Callable[[ColumnResolver], Column] | None = None
) -> DataFrame:
    """Scan page elements and flatten each `doc` into the wide columns.

    Callers that filter the result can pass the predicate as `wanted`. Non-matching rows may then
    lack `raw_json`.
    """
    return _flatten(pages, WIDE_FIELDS, wide_mapping, wanted)


def narrow_rows(
    pages: DataFrame, wanted: Callable[[ColumnResolver], Column] | None = None
) -> DataFrame:
    """Scan page elements and flatten each `doc` into the narrow columns. See `wide_rows`."""
    return _flatten(pages, NARROW_FIELDS, narrow_mapping, wanted)


def requested_fields(pages: DataFrame) -> DataFrame:
    """Extract the requested document fields, typed but uncleaned, renaming `user` to `observer`."""
    documents = scan_documents(pages, REQUESTED_FIELDS)
    return documents.select("page_id", "pos", "doc.*").toDF(
        "page_id", "pos", *ARCHIVED_FIELDS
    )


def _flatten(
    pages: DataFrame,
    field_types: Mapping[str, str],
    mapping: Callable[[Column], dict[str, Column]],
    wanted: Callable[[ColumnResolver], Column] | None,
) -> DataFrame:
    elements = scan_elements(
        pages, field_types, wanted and (lambda doc: wanted(mapping(doc).get))
    )
    columns = (value.alias(name) for name, value in mapping(col("doc")).items())
    return elements.select(*PAGE_COLUMNS, "pos", *columns, "raw_json", "rejection")
