"""Explicit document and table schemas. Schemas are never inferred from data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

POINTS_TYPE = "decimal(18,6)"
POINT_TOTAL_TYPE = "decimal(28,6)"

TAXON_RANKS = ("kingdom", "phylum", "class", "order", "family", "genus")
RANK_COLUMNS = tuple(f"taxon_{rank}" for rank in TAXON_RANKS)

# Sort key for ordering documents by arrival.
ARRIVAL_COLUMNS = ("fetched_at", "page_id", "pos")


def ddl(columns: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Table:
    """A table definition: name, ordered columns and intended primary key.

    Incrementally updated tables are either hash-partitioned on the `partition_by` columns or
    range-partitioned on a single such column, with ranges of size `range_width`.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    range_width: int | None = None

    @property
    def ddl(self) -> str:
        return ddl(self.columns)

    def with_columns(self, **columns: str) -> Table:
        """Return a copy with additional columns, which read as null from files that lack them."""
        return replace(self, columns={**self.columns, **columns})

    def partitioned(self, *columns: str) -> Table:
        """Return a copy that is hash-partitioned on the given columns."""
        return replace(self, partition_by=columns)

    def renamed(self, name: str, /, **columns: str) -> Table:
        """Return a copy with a new table name and the given columns renamed."""
        return Table(
            name,
            {
                columns.get(column, column): data_type
                for column, data_type in self.columns.items()
            },
            tuple(columns.get(column, column) for column in self.key),
            tuple(columns.get(column, column) for column in self.partition_by),
            self.range_width,
        )


# Schema of an observation document as returned by the observation service.
DOCUMENT_FIELD_TYPES = {
    "id": "bigint",
    "created_at": "string",
    "updated_at": "string",
    "observed_on": "string",
    "observed_on_details": "struct<date:string>",
    "time_observed_at": "string",
    "user": "struct<id:bigint,login:string>",
    "taxon": (
        "struct<id:bigint,name:string,rank:string,rank_level:double,"
        "ancestors:array<struct<id:bigint,rank:string,name:string>>>"
    ),
    "quality_grade": "string",
    "location": "string",
    "geojson": "struct<coordinates:array<double>>",
    "latitude": "double",
    "longitude": "double",
    "cached_votes_total": "int",
    "faves_count": "int",
    "num_identification_agreements": "int",
    "num_identification_disagreements": "int",
    "captive": "boolean",
    "photos": "array<struct<url:string>>",
    "sounds": "array<string>",
    "ofvs": "array<struct<field_id:bigint,name:string,value:string>>",
}


def document_fields(*names: str, **overrides: str) -> dict[str, str]:
    """Return the types of `id` and the named fields; `overrides` adds fields with custom types.

    The JSON parser skips fields outside the schema, so jobs should request only those they use.
    """
    return {
        **{name: DOCUMENT_FIELD_TYPES[name] for name in ("id", *names)},
        **overrides,
    }


# Input tables

OBSERVATION_PAGES = Table(
    "observation_pages",
    {
        "page_id": "bigint",
        "fetched_at": "timestamp",
        "project_slug": "string",
        "body": "string",
    },
)

OBSERVATIONS = Table(
    "observations",
    {
        "inat_obs_id": "bigint",
        "user_id": "bigint",
        "user_login": "string",
        "observed_on": "date",
        "time_observed_at": "timestamp",
        "observed_at": "timestamp",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "latitude": "double",
        "longitude": "double",
        "taxon_id": "bigint",
        "taxon_name": "string",
        "taxon_rank": "string",
        "taxon_rank_level": "double",
        **dict.fromkeys(RANK_COLUMNS, "string"),
        "quality_grade": "string",
        "is_research": "boolean",
        "votes": "int",
        "faves": "int",
        "ident_agreements": "int",
        "ident_disagreements": "int",
        "photo_url": "string",
        "photo_count": "int",
        "sound_count": "int",
        "is_captive": "boolean",
        "ofvs": "string",
        "raw_json": "string",
    },
    key=("inat_obs_id",),
    # IDs increase with upload time, and most updates affect recent uploads.
    partition_by=("inat_obs_id",),
    range_width=2**22,
)

# The schema used by all writers. Each row tracks its source document, so micro-batches can
# arrive out of order or be replayed, even after other jobs have run.
TRACKED_OBSERVATIONS = OBSERVATIONS.with_columns(
    arrival="struct<fetched_at:timestamp,page_id:bigint,pos:int>"
)

CONFIG_FILTERS = Table(
    "config_filters",
    {
        "id": "boolean",
        "mode": "string",
        "d1": "date",
        "d2": "date",
        "swlat": "double",
        "swlng": "double",
        "nelat": "double",
        "nelng": "double",
    },
    key=("id",),
)

SCORE_RUNS = Table(
    "score_runs",
    {
        "id": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "ingested_count": "bigint",
        "assignment_id": "string",
    },
    key=("id",),
)

TRIP_WINDOWS = Table(
    "trip_windows",
    {"trip_key": "string", "start_date": "date", "end_date": "date"},
    key=("trip_key",),
)

ROSTER = Table(
    "roster",
    {
        "id": "string",
        "display_name": "string",
        "inat_login": "string",
        "is_adult": "boolean",
        "exclude_from_scoring": "boolean",
    },
    key=("id",),
)

STUDENT_IDENTITIES = Table(
    "student_identities",
    {
        "user_id": "string",
        "provider": "string",
        "provider_uid": "string",
        "active": "boolean",
    },
)

DAILY_SCORES = Table(
    "daily_scores",
    {
        "score_date": "date",
        "roster_id": "string",
        "student_id": "string",
        "person_id": "string",
        "points": POINTS_TYPE,
    },
)

SCORE_ENTRIES = Table(
    "score_entries",
    {
        "score_run_id": "string",
        "student_id": "string",
        "total_points": POINTS_TYPE,
        "breakdown_json": "string",
    },
    key=("score_run_id", "student_id"),
)

SIGNUPS = Table(
    "signups",
    {
        "id": "string",
        "email": "string",
        "raw_user_meta_data": "string",
        "created_at": "timestamp",
    },
    key=("id",),
)

ACCOUNTS = Table(
    "accounts",
    {
        "user_id": "string",
        "email": "string",
        "provider": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=("user_id",),
)

ACCOUNT_UPDATES = Table(
    "account_updates",
    {
        "update_id": "bigint",
        "user_id": "string",
        "email": "string",
        "provider": "string",
        "called_at": "timestamp",
    },
)

LISTINGS = Table(
    "listings",
    {
        "listing_id": "bigint",
        "started_at": "timestamp",
        "per_page": "int",
        "user_login": "string",
        "d1": "date",
        "d2": "date",
        "swlat": "double",
        "swlng": "double",
        "nelat": "double",
        "nelng": "double",
        "updated_since": "timestamp",
    },
    key=("listing_id",),
)

LISTING_PAGES = Table(
    "listing_pages",
    {
        "page_id": "bigint",
        "listing_id": "bigint",
        "page_no": "int",
        "fetched_at": "timestamp",
        "body": "string",
    },
)

IDENTIFICATIONS = Table(
    "identifications",
    {
        "identification_id": "bigint",
        "inat_obs_id": "bigint",
        "user_login": "string",
        "taxon_id": "bigint",
        "is_current": "boolean",
        "created_at": "timestamp",
    },
)

TAXON_RECORDS = Table(
    "taxon_records",
    {
        "record_id": "bigint",
        "taxon_id": "bigint",
        "recorded_on": "date",
        "latitude": "double",
        "longitude": "double",
    },
)

INPUT_TABLES = (
    OBSERVATION_PAGES,
    OBSERVATIONS,
    CONFIG_FILTERS,
    SCORE_RUNS,
    TRIP_WINDOWS,
    ROSTER,
    STUDENT_IDENTITIES,
    DAILY_SCORES,
    SCORE_ENTRIES,
    SIGNUPS,
    ACCOUNTS,
    ACCOUNT_UPDATES,
    LISTINGS,
    LISTING_PAGES,
    IDENTIFICATIONS,
    TAXON_RECORDS,
)


# Output tables shared by several jobs. Tables written by a single job are declared with that job.

QUARANTINE = Table(
    "quarantine",
    {"page_id": "bigint", "pos": "int", "reason": "string", "content": "string"},
    key=("page_id", "pos"),
)

OBSERVATION_SCORES = Table(
    "observation_scores",
    {
        "run_id": "string",
        "user_login": "string",
        "inat_obs_id": "bigint",
        "taxon_id": "bigint",
        "points": POINTS_TYPE,
        "observed_at": "timestamp",
        "created_at": "timestamp",
    },
    key=("run_id", "inat_obs_id"),
)

OVERALL_BOARD = Table(
    "overall_board",
    {
        "user_login": "string",
        "obs_count": "bigint",
        "distinct_taxa": "bigint",
        "first_observed_at": "timestamp",
        "last_observed_at": "timestamp",
    },
    key=("user_login",),
)

DAILY_BOARD = Table(
    "daily_board",
    {
        "user_login": "string",
        "day_utc": "date",
        "obs_count": "bigint",
        "distinct_taxa": "bigint",
    },
    key=("user_login", "day_utc"),
)

REFUSED_ACCOUNTS = Table(
    "refused_accounts",
    {
        "user_id": "string",
        "email": "string",
        "provider": "string",
        "requested_at": "timestamp",
        "update_id": "bigint",
        "reason": "string",
    },
)
