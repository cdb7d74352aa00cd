"""DuckDB reference queries for the ingest plans."""

from fieldtally.plans.inputs_sql import (
    CURSOR,
    DOCUMENTS,
    LAST_ARRIVAL_FIRST,
    LATEST_RUN,
    NARROW_DOCUMENTS,
    OBSERVER_COUNTS,
    PARTICIPANTS,
    SCORES,
    TIME_SPAN,
    WIDE_DOCUMENTS,
    in_scope_sql,
    observation_statuses_sql,
    with_points_sql,
)

_TRIP_FILTER = """observed_on BETWEEN '2025-11-09' AND '2025-11-16'
    AND latitude BETWEEN 9.70 AND 10.00 AND longitude BETWEEN -84.20 AND -83.50"""
_PROJECT_FILTER = "project_slug = 'ridge-survey'"
_STATION_FILTER = "user_login = 'field_station'"
_UPDATED_SINCE_FILTER = "updated_at >= TIMESTAMPTZ '2025-11-16 00:00:00+00'"
_CURSOR_FILTER = f"({CURSOR} IS NULL OR updated_at >= {CURSOR})"


def _load_sql(condition: str) -> str:
    return f"""(
        WITH winners AS (
            SELECT DISTINCT ON (inat_obs_id) * EXCLUDE (fetched_at, project_slug, page_id, pos)
            FROM {WIDE_DOCUMENTS} WHERE {condition} ORDER BY {LAST_ARRIVAL_FIRST}
        )
        SELECT *, 'kept' AS action FROM observations ANTI JOIN winners USING (inat_obs_id)
        UNION ALL BY NAME
        SELECT winners.*, stored.observed_at,
            if(stored.inat_obs_id IS NULL, 'inserted', 'updated') AS action
        FROM winners LEFT JOIN observations stored ON stored.inat_obs_id = winners.inat_obs_id
    )"""


def _preview_load_sql(condition: str) -> str:
    return f"""
    SELECT page_id, pos, inat_obs_id, user_login, observed_on, updated_at, latitude, longitude
    FROM {WIDE_DOCUMENTS} WHERE {condition}
    """


INGEST_TRIP = f"SELECT * EXCLUDE (ofvs, raw_json) FROM {_load_sql(_TRIP_FILTER)}"

INGEST_PROJECT = f"SELECT * EXCLUDE (ofvs, raw_json) FROM {_load_sql(_PROJECT_FILTER)}"

INGEST_USER = f"SELECT * EXCLUDE (ofvs, raw_json) FROM {_load_sql(f'{_STATION_FILTER} AND {_UPDATED_SINCE_FILTER}')}"

UPSERT_OBSERVATIONS = f"SELECT * EXCLUDE (action) FROM {_load_sql('true')}"

SCOPE_USER = _preview_load_sql(_STATION_FILTER)

SCOPE_PROJECT = _preview_load_sql(_PROJECT_FILTER)

SCOPE_TRIP = _preview_load_sql(_TRIP_FILTER)

FILTER_UPDATED_SINCE = _preview_load_sql(_UPDATED_SINCE_FILTER)

SYNC_CURSOR = f"SELECT {CURSOR} AS updated_since"

_SUBMISSION = f"""count(pos) AS upserted, count(DISTINCT page_id) AS pages,
    greatest({CURSOR}, max(updated_at)) AS max_seen_updated_at"""

INGEST_SUMMARY = f"SELECT {_SUBMISSION} FROM {DOCUMENTS} WHERE {_PROJECT_FILTER} AND {_CURSOR_FILTER}"

SYNC_SUMMARY = f"""
SELECT project_slug, {CURSOR} AS updated_since, {_SUBMISSION}
FROM (SELECT DISTINCT project_slug FROM observation_pages WHERE project_slug IS NOT NULL)
LEFT JOIN (SELECT * FROM {DOCUMENTS} WHERE {_CURSOR_FILTER}) USING (project_slug)
GROUP BY project_slug
"""

_SYNCED_COLUMNS = """inat_obs_id, user_id, user_login, taxon_id, observed_at, updated_at,
    latitude, longitude, quality_grade, created_at"""
_UNTOUCHED_COLUMNS = "taxon_name, is_research, photo_count"

INCREMENTAL_SYNC = f"""
WITH winners AS (
    SELECT DISTINCT ON (inat_obs_id) {_SYNCED_COLUMNS}
    FROM {NARROW_DOCUMENTS} WHERE {_PROJECT_FILTER} AND {_CURSOR_FILTER}
    ORDER BY updated_at DESC NULLS LAST, {LAST_ARRIVAL_FIRST}
)
SELECT * FROM (
    SELECT * FROM winners
    UNION ALL
    SELECT {_SYNCED_COLUMNS} FROM observations ANTI JOIN winners USING (inat_obs_id)
)
LEFT JOIN (SELECT inat_obs_id, {_UNTOUCHED_COLUMNS} FROM observations) USING (inat_obs_id)
"""

_SCORES_AFTER_SYNC = with_points_sql(in_scope_sql(f"({INCREMENTAL_SYNC})"))

SYNC_SCORE_REFRESH = f"""
SELECT user_login, {OBSERVER_COUNTS}, {TIME_SPAN}, sum(points)::DECIMAL(28, 6) AS total_points
FROM {_SCORES_AFTER_SYNC}, {LATEST_RUN} GROUP BY user_login
"""

SYNC_TO_SCOREBOARDS = f"""
WITH merged AS MATERIALIZED (
    SELECT synced.*, observed_on FROM ({INCREMENTAL_SYNC}) synced
    LEFT JOIN observations USING (inat_obs_id)
), active AS (
    SELECT merged.* FROM merged JOIN {observation_statuses_sql("merged")} USING (inat_obs_id) WHERE is_active
), daily AS (
    SELECT observed_at::DATE AS score_date, roster_id, sum(points) AS points
    FROM {with_points_sql(in_scope_sql("active"))}
    JOIN (SELECT DISTINCT roster_id, inat_login FROM {PARTICIPANTS}) ON user_login = inat_login
    WHERE EXISTS {LATEST_RUN} GROUP BY ALL
), totals AS (
    SELECT 'day' AS board, NULL::VARCHAR AS trip_key, * FROM daily
    UNION ALL
    SELECT 'trip', trip_key, NULL, roster_id, sum(points)
    FROM daily JOIN trip_windows ON score_date BETWEEN start_date AND end_date GROUP BY ALL
)
SELECT board, trip_key, score_date, roster_id, display_name, points::BIGINT AS points,
    if(is_adult, NULL, dense_rank() OVER (
        PARTITION BY board, trip_key, score_date ORDER BY points DESC, display_name NULLS LAST
    )) AS student_rank,
    is_adult
FROM totals JOIN {PARTICIPANTS} USING (roster_id)
"""


def _logged_load_ctes(
    load_no: int, mode: str, since: str, condition: str, status: str = "ok"
) -> str:
    """Build the CTEs for a load's `log` row and the resulting `table` state."""
    documents = NARROW_DOCUMENTS if mode == "sync" else WIDE_DOCUMENTS
    version_order = "updated_at DESC NULLS LAST," if mode == "sync" else ""
    before_cte = f"table{load_no - 1}"
    batch_cte = f"taken{load_no}"
    after_cte = f"table{load_no}"
    return f"""{batch_cte} AS MATERIALIZED (
        FROM {documents} WHERE {condition} AND ({since} IS NULL OR updated_at >= {since})
    ), {after_cte} AS MATERIALIZED (
        (SELECT DISTINCT ON (inat_obs_id) inat_obs_id, updated_at FROM {batch_cte}
            ORDER BY {version_order} {LAST_ARRIVAL_FIRST})
        UNION ALL FROM {before_cte} ANTI JOIN {batch_cte} USING (inat_obs_id)
    ), log{load_no} AS (
        SELECT {load_no} AS load_no, '{mode}' AS mode, '{status}' AS status,
            {since} AS updated_since, count(*) AS ingested_count, count(DISTINCT page_id) AS pages,
            (SELECT count(*) FROM {after_cte}) - (SELECT count(*) FROM {before_cte}) AS inserted,
            greatest({since}, max(updated_at)) AS max_seen_updated_at,
            (SELECT count(*) FROM {after_cte}) AS table_rows
        FROM {batch_cte}
    )"""


_NULL_TIMESTAMP = "NULL::TIMESTAMPTZ"

LOAD_LOG = f"""
WITH table0 AS (SELECT inat_obs_id, updated_at FROM observations),
    {_logged_load_ctes(1, "sync", CURSOR, _PROJECT_FILTER)},
    {_logged_load_ctes(2, "trip", _NULL_TIMESTAMP, _TRIP_FILTER)},
    {_logged_load_ctes(3, "trip", _NULL_TIMESTAMP, "false", status="failed")},
    {_logged_load_ctes(4, "user", "TIMESTAMPTZ '2025-11-16 00:00:00+00'", _STATION_FILTER)},
    {_logged_load_ctes(5, "sync", CURSOR.replace("observations", "table4"), _PROJECT_FILTER)}
FROM log1 UNION ALL FROM log2 UNION ALL FROM log3 UNION ALL FROM log4 UNION ALL FROM log5
"""

MISSED_CHANGES = f"""
SELECT delivered.inat_obs_id, if(stored.inat_obs_id IS NULL, 'absent', 'outdated') AS reason,
    source_updated_at, stored.updated_at AS stored_updated_at
FROM (
    SELECT inat_obs_id, max(updated_at) AS source_updated_at FROM {DOCUMENTS} GROUP BY ALL
) delivered
LEFT JOIN observations stored ON stored.inat_obs_id = delivered.inat_obs_id
WHERE source_updated_at < {CURSOR} AND (stored.updated_at >= source_updated_at) IS NOT TRUE
"""

SCORE_CHANGES_AFTER_SYNC = f"""
SELECT inat_obs_id,
    CASE WHEN a.points IS NULL THEN 'added' WHEN b.points IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type,
    a.user_login AS old_login, b.user_login AS new_login,
    a.points::INT AS old_points, b.points::INT AS new_points
FROM {SCORES} a FULL JOIN {_SCORES_AFTER_SYNC} b USING (inat_obs_id)
WHERE a.user_login IS DISTINCT FROM b.user_login OR a.points IS DISTINCT FROM b.points
"""
