"""DuckDB subqueries shared by the plans' reference queries.

All queries expect a UTC session with the input tables registered as views of the same name. They
are written for clarity, with plain windows and joins, as an independent check of the Spark code.
"""

UNIQUE_PAGES = "(SELECT DISTINCT * FROM observation_pages)"

PARSED_PAGES = f"""(
    SELECT page_id, fetched_at, project_slug, parsed,
        CASE WHEN json_type(parsed, '$.results') = 'ARRAY'
            THEN json_extract(parsed, '$.results[*]') END AS results
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS parsed FROM {UNIQUE_PAGES})
)"""

DOCUMENTS = f"""(
    SELECT page_id, fetched_at, project_slug, pos, doc,
        (doc ->> '$.id')::BIGINT AS inat_obs_id,
        try_cast(doc ->> '$.created_at' AS TIMESTAMPTZ) AS created_at,
        try_cast(doc ->> '$.updated_at' AS TIMESTAMPTZ) AS updated_at,
        try_cast(doc ->> '$.time_observed_at' AS TIMESTAMPTZ) AS time_observed_at,
        (doc ->> '$.user.id')::BIGINT AS user_id,
        doc ->> '$.user.login' AS user_login,
        (doc ->> '$.taxon.id')::BIGINT AS taxon_id,
        doc ->> '$.quality_grade' AS quality_grade
    FROM (
        SELECT page_id, fetched_at, project_slug, unnest(results) AS doc,
            unnest(range(len(results)))::INT AS pos
        FROM {PARSED_PAGES}
    )
    WHERE json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT')
)"""

_LEADING_NUMBER = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)"

WIDE_DOCUMENTS = f"""(
    WITH unpacked AS (
        SELECT *,
            from_json(doc -> '$.geojson.coordinates', '["DOUBLE"]') AS point,
            [try_cast(regexp_extract(piece, '{_LEADING_NUMBER}', 1) AS DOUBLE)
                FOR piece IN string_split(doc ->> '$.location', ',')] AS pieces,
            from_json(doc -> '$.taxon.ancestors', '[{{"rank":"VARCHAR","name":"VARCHAR"}}]') AS line
        FROM {DOCUMENTS}
    ), located AS (
        SELECT *,
            CASE WHEN len(point) = 2 THEN point[2] WHEN len(pieces) = 2 THEN pieces[1] END AS lat,
            CASE WHEN len(point) = 2 THEN point[1] WHEN len(pieces) = 2 THEN pieces[2] END AS lng
        FROM unpacked
    )
    SELECT fetched_at, project_slug, page_id, pos, inat_obs_id,
        nullif(user_id, 0) AS user_id,
        nullif(user_login, '') AS user_login,
        try_cast(doc ->> '$.observed_on' AS DATE) AS observed_on,
        time_observed_at,
        created_at,
        coalesce(updated_at, created_at) AS updated_at,
        CASE WHEN isfinite(lat) THEN lat END AS latitude,
        CASE WHEN isfinite(lng) THEN lng END AS longitude,
        nullif(taxon_id, 0) AS taxon_id,
        nullif(doc ->> '$.taxon.name', '') AS taxon_name,
        nullif(doc ->> '$.taxon.rank', '') AS taxon_rank,
        nullif((doc ->> '$.taxon.rank_level')::DOUBLE, 0) AS taxon_rank_level,
        [a.name FOR a IN line IF a.rank = 'kingdom'][1] AS taxon_kingdom,
        [a.name FOR a IN line IF a.rank = 'phylum'][1] AS taxon_phylum,
        [a.name FOR a IN line IF a.rank = 'class'][1] AS taxon_class,
        [a.name FOR a IN line IF a.rank = 'order'][1] AS taxon_order,
        [a.name FOR a IN line IF a.rank = 'family'][1] AS taxon_family,
        [a.name FOR a IN line IF a.rank = 'genus'][1] AS taxon_genus,
        quality_grade,
        coalesce(quality_grade = 'research', false) AS is_research,
        coalesce((doc ->> '$.cached_votes_total')::INT, 0) AS votes,
        coalesce((doc ->> '$.faves_count')::INT, 0) AS faves,
        coalesce((doc ->> '$.num_identification_agreements')::INT, 0) AS ident_agreements,
        coalesce((doc ->> '$.num_identification_disagreements')::INT, 0) AS ident_disagreements,
        regexp_replace(doc ->> '$.photos[0].url', '/square[.]', '/medium.') AS photo_url,
        coalesce(json_array_length(doc, '$.photos'), 0)::INT AS photo_count,
        coalesce(json_array_length(doc, '$.sounds'), 0)::INT AS sound_count,
        coalesce((doc ->> '$.captive')::BOOLEAN, false) AS is_captive,
        coalesce(doc ->> '$.ofvs', '[]') AS ofvs,
        doc::VARCHAR AS raw_json
    FROM located
)"""

NARROW_DOCUMENTS = f"""(
    SELECT fetched_at, project_slug, page_id, pos, inat_obs_id, user_id, user_login, taxon_id,
        coalesce(
            try_cast(doc ->> '$.observed_on_details.date' AS DATE)::TIMESTAMPTZ, time_observed_at
        ) AS observed_at,
        updated_at,
        coalesce(doc ->> '$.geojson.coordinates[1]', doc ->> '$.latitude')::DOUBLE AS latitude,
        coalesce(doc ->> '$.geojson.coordinates[0]', doc ->> '$.longitude')::DOUBLE AS longitude,
        quality_grade, created_at, doc::VARCHAR AS raw_json
    FROM {DOCUMENTS}
)"""

LAST_ARRIVAL_FIRST = "fetched_at DESC NULLS LAST, page_id DESC, pos DESC"

CURSOR = "(SELECT max(updated_at) - INTERVAL 30 SECOND FROM observations)"

LATEST_RUN = (
    "(SELECT id FROM score_runs ORDER BY started_at DESC NULLS LAST, id DESC LIMIT 1)"
)

LATEST_ENTRIES = f"(SELECT * FROM score_entries WHERE score_run_id = {LATEST_RUN})"

# Always returns one row; all values are null if there is no active configuration.
BOUNDS = """(
    SELECT max(d1) AS d1, max(d2) AS d2, max(swlat) AS swlat, max(swlng) AS swlng,
        max(nelat) AS nelat, max(nelng) AS nelng
    FROM config_filters WHERE id
)"""
IN_DATES = "(d1 IS NULL OR observed_at::DATE >= d1) AND (d2 IS NULL OR observed_at::DATE <= d2)"
IN_BOX = """(swlat IS NULL OR latitude >= swlat) AND (nelat IS NULL OR latitude <= nelat)
    AND (swlng IS NULL OR longitude >= swlng) AND (nelng IS NULL OR longitude <= nelng)"""

PARTICIPANTS = """(
    SELECT id AS roster_id, display_name, is_adult IS TRUE AS is_adult, provider_uid AS inat_login
    FROM roster JOIN student_identities ON user_id = id
    WHERE provider = 'inat' AND active IS NOT FALSE
)"""

ENTRANT_LOGINS = f"""(
    SELECT DISTINCT inat_login FROM roster
    WHERE exclude_from_scoring IS NOT TRUE AND id IN (SELECT student_id FROM {LATEST_ENTRIES})
)"""

EARLIEST_FIRST = "observed_at NULLS LAST, created_at NULLS LAST, inat_obs_id"


def in_scope_sql(source: str = "observations") -> str:
    """Build a subquery that filters `source` to scorable rows within the configured bounds."""
    return f"""(
        SELECT o.* FROM {source} o, {BOUNDS}
        WHERE user_login IS NOT NULL AND {IN_DATES} AND {IN_BOX}
    )"""


def with_points_sql(source: str, partition_by: str = "user_login") -> str:
    """Build a subquery that adds `points`, awarding the first-of-taxon bonus per `partition_by`."""
    return f"""(
        SELECT *, (
            1 + (quality_grade IS NOT DISTINCT FROM 'research')::INT
            + (inat_obs_id = first(inat_obs_id) OVER bonus_group)::INT
        )::DECIMAL(18, 6) AS points
        FROM {source}
        WINDOW bonus_group AS (PARTITION BY {partition_by}, taxon_id ORDER BY {EARLIEST_FIRST})
    )"""


SCORES = with_points_sql(in_scope_sql())

RUN_SCORES = f"""(
    SELECT run.id AS run_id, user_login, inat_obs_id, taxon_id, points, observed_at
    FROM {SCORES}, {LATEST_RUN} run
)"""

OBSERVER_COUNTS = "count(*) AS obs_count, count(DISTINCT taxon_id) AS distinct_taxa"
TIME_SPAN = (
    "min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at"
)


def json_text_sql(column: str, key: str) -> str:
    """Build SQL to extract a top-level JSON value as text; null for a missing key or invalid JSON."""
    return f"(CASE WHEN json_valid({column}) THEN {column} ->> '$.{key}' END)"


def observation_statuses_sql(source: str) -> str:
    """Build a subquery that derives each `source` observation's active status from the listings."""
    return f"""(
        WITH pages AS (
            SELECT listing_id, page_no, fetched_at,
                [(e ->> '$.id')::BIGINT FOR e IN json_extract(parsed, '$.results[*]')] AS ids
            FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS parsed FROM listing_pages)
            WHERE json_type(parsed, '$.results') = 'ARRAY'
        ), sound AS (
            SELECT listing_id, page_no, max(len(ids)) AS elements,
                count(*) OVER (PARTITION BY listing_id ORDER BY page_no) AS pages_so_far
            FROM pages WHERE list_count(ids) = len(ids) AND page_no > 0 GROUP BY listing_id, page_no
        ), complete AS (
            SELECT DISTINCT listings.* FROM listings JOIN sound USING (listing_id)
            WHERE updated_since IS NULL AND elements < per_page AND pages_so_far = page_no
        ), stored AS (
            SELECT *, coalesce(observed_on, observed_at::DATE) AS day FROM {source}
        ), expected AS (
            SELECT inat_obs_id, max(started_at) AS expected_at FROM stored, complete
            WHERE (complete.user_login IS NULL OR complete.user_login = stored.user_login)
                AND (d1 IS NULL OR day >= d1) AND (d2 IS NULL OR day <= d2) AND {IN_BOX}
            GROUP BY ALL
        ), listed AS (
            SELECT inat_obs_id, max(fetched_at) AS last_listed_at
            FROM (SELECT unnest(ids) AS inat_obs_id, fetched_at FROM pages) GROUP BY ALL
        )
        SELECT inat_obs_id,
            expected_at IS NULL
                OR (greatest(created_at, updated_at, last_listed_at) >= expected_at) IS TRUE
                AS is_active,
            last_listed_at, if(is_active, NULL, expected_at) AS deactivated_at
        FROM stored LEFT JOIN expected USING (inat_obs_id) LEFT JOIN listed USING (inat_obs_id)
    )"""
