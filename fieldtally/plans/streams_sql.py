"""DuckDB SQL for the final output tables of the streaming jobs."""

from fieldtally.plans.accounts_sql import SIGNUP_REQUESTS
from fieldtally.plans.ingest_sql import UPSERT_OBSERVATIONS
from fieldtally.plans.inputs_sql import (
    DOCUMENTS,
    LAST_ARRIVAL_FIRST,
    NARROW_DOCUMENTS,
    OBSERVER_COUNTS,
    PARSED_PAGES,
    in_scope_sql,
    with_points_sql,
)
from fieldtally.plans.standings_sql import JOIN_TRIP_WINDOW

STREAM_INGEST = f"SELECT * EXCLUDE (ofvs, raw_json) FROM ({UPSERT_OBSERVATIONS})"

_NEWEST_IN_SCOPE = in_scope_sql(f"""(
    SELECT DISTINCT ON (inat_obs_id) *
    FROM (SELECT * FROM {NARROW_DOCUMENTS} UNION ALL BY NAME SELECT * FROM observations)
    ORDER BY updated_at DESC NULLS LAST, {LAST_ARRIVAL_FIRST}
)""")

STREAM_SCORES = f"""
SELECT inat_obs_id, user_login, taxon_id, points, observed_at FROM {with_points_sql(_NEWEST_IN_SCOPE)}
"""

STREAM_BOARDS = f"""
SELECT user_login, observed_at::DATE AS day_utc, {OBSERVER_COUNTS}
FROM {_NEWEST_IN_SCOPE} GROUP BY ALL
"""

STREAM_ACCOUNTS = f"""
SELECT user_id, email, provider FROM {SIGNUP_REQUESTS}
QUALIFY email_key IS NULL OR turn = min(turn) OVER (PARTITION BY email_key)
"""

# The stream takes the minimum page_id in the first micro-batch that contains a version.
# This query takes the minimum across all pages.
STREAM_NEW_VERSIONS = f"""
SELECT inat_obs_id, updated_at, min(page_id) AS page_id FROM {DOCUMENTS} GROUP BY ALL
"""

STREAM_INGEST_HEALTH = f"""
SELECT project_slug, date_trunc('hour', fetched_at) AS hour_start,
    count(DISTINCT page_id) AS pages, count(DISTINCT page_id) FILTER (is_bad) AS bad_pages,
    count(pos) AS documents, max(updated_at) AS max_updated_at
FROM (SELECT page_id, project_slug, fetched_at, results IS NULL AS is_bad FROM {PARSED_PAGES})
LEFT JOIN (SELECT page_id, pos, updated_at FROM {DOCUMENTS}) USING (page_id)
GROUP BY ALL
"""

STREAM_TRIP_TOTALS = f"""
SELECT trip_key, roster_id, count(*) AS score_rows, round(sum(points))::BIGINT AS points
FROM ({JOIN_TRIP_WINDOW}) WHERE roster_id IS NOT NULL GROUP BY ALL
"""

STREAM_FIELD_SESSIONS = """
WITH paused AS (
    SELECT *, epoch_us(time_observed_at) - epoch_us(lag(time_observed_at) OVER in_time) AS pause
    FROM observations WHERE user_login IS NOT NULL AND time_observed_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_login ORDER BY time_observed_at)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 3600000000) OVER in_time AS session_no FROM paused
    WINDOW in_time AS (PARTITION BY user_login ORDER BY time_observed_at)
)
SELECT user_login, min(time_observed_at) AS session_start, max(time_observed_at) AS session_end,
    count(*) AS obs_count, count(*) FILTER (quality_grade = 'research') AS research_count
FROM numbered GROUP BY user_login, session_no
"""
