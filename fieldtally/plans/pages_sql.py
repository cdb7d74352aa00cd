"""DuckDB SQL equivalents of the page plans."""

from fieldtally.plans.inputs_sql import (
    DOCUMENTS,
    NARROW_DOCUMENTS,
    PARSED_PAGES,
    WIDE_DOCUMENTS,
)

_DOCUMENT_KEY_COLUMNS = "page_id, pos, inat_obs_id"

PAGE_SCAN = f"SELECT {_DOCUMENT_KEY_COLUMNS}, doc::VARCHAR AS raw_json FROM {DOCUMENTS}"

VALIDATE_PAGES = f"""
SELECT page_id, copies,
    CASE WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN results IS NULL THEN 'no_results'
        WHEN len(results) = 0 THEN 'empty'
        ELSE 'ok' END AS status,
    coalesce(found, 0)::INT AS documents,
    (coalesce(len(results), 0) - coalesce(found, 0))::INT AS rejected
FROM {PARSED_PAGES}
JOIN (SELECT page_id, count(*) AS copies FROM observation_pages GROUP BY ALL) USING (page_id)
LEFT JOIN (SELECT page_id, count(*) AS found FROM {DOCUMENTS} GROUP BY ALL) USING (page_id)
"""

_REQUESTED_FIELDS = """{
    "id": "BIGINT", "created_at": "VARCHAR", "updated_at": "VARCHAR", "observed_on": "VARCHAR",
    "time_observed_at": "VARCHAR", "user": {"id": "BIGINT", "login": "VARCHAR"},
    "taxon": {"id": "BIGINT", "name": "VARCHAR", "rank": "VARCHAR", "rank_level": "DOUBLE",
        "ancestors": [{"id": "BIGINT", "rank": "VARCHAR", "name": "VARCHAR"}]},
    "quality_grade": "VARCHAR", "location": "VARCHAR", "geojson": {"coordinates": ["DOUBLE"]},
    "cached_votes_total": "INT", "faves_count": "INT", "num_identification_agreements": "INT",
    "num_identification_disagreements": "INT", "captive": "BOOLEAN",
    "photos": [{"url": "VARCHAR"}], "sounds": ["VARCHAR"],
    "ofvs": [{"field_id": "BIGINT", "name": "VARCHAR", "value": "VARCHAR"}]
}"""

SELECT_FIELDS = f"""
SELECT * RENAME ("user" AS observer) FROM (
    SELECT page_id, pos, unnest(from_json(doc, '{_REQUESTED_FIELDS}')) FROM {DOCUMENTS}
)
"""

NORMALIZE_WIDE = f"SELECT * EXCLUDE (fetched_at, project_slug) FROM {WIDE_DOCUMENTS}"

NORMALIZE_NARROW = (
    f"SELECT * EXCLUDE (fetched_at, project_slug) FROM {NARROW_DOCUMENTS}"
)

COORDINATES_WIDE = (
    f"SELECT {_DOCUMENT_KEY_COLUMNS}, latitude, longitude FROM {WIDE_DOCUMENTS}"
)

COORDINATES_NARROW = (
    f"SELECT {_DOCUMENT_KEY_COLUMNS}, latitude, longitude FROM {NARROW_DOCUMENTS}"
)

ANCESTOR_RANK = f"""
SELECT {_DOCUMENT_KEY_COLUMNS}, taxon_kingdom, taxon_phylum, taxon_class, taxon_order, taxon_family, taxon_genus
FROM {WIDE_DOCUMENTS}
"""

PHOTO_URL = f"SELECT {_DOCUMENT_KEY_COLUMNS}, photo_url FROM {WIDE_DOCUMENTS}"

MEDIA_COUNTS = (
    f"SELECT {_DOCUMENT_KEY_COLUMNS}, photo_count, sound_count FROM {WIDE_DOCUMENTS}"
)

VALUE_DEFAULTS = f"""
SELECT {_DOCUMENT_KEY_COLUMNS}, user_id, user_login, taxon_id, votes, faves, ident_agreements,
    ident_disagreements, is_research, is_captive
FROM {WIDE_DOCUMENTS}
"""

NORMALIZE_TIMES = f"SELECT {_DOCUMENT_KEY_COLUMNS}, observed_at, created_at, updated_at FROM {NARROW_DOCUMENTS}"

JSON_PAYLOADS = f"SELECT {_DOCUMENT_KEY_COLUMNS}, ofvs, raw_json FROM {WIDE_DOCUMENTS}"
