"""DuckDB SQL equivalents of the scoring plans."""

from fieldtally.plans.inputs_sql import (
    BOUNDS,
    EARLIEST_FIRST,
    IN_BOX,
    IN_DATES,
    PARTICIPANTS,
    RUN_SCORES,
    SCORES,
    in_scope_sql,
    with_points_sql,
)

SCORING_COLUMNS = """inat_obs_id, user_login, taxon_id, observed_at, created_at,
    latitude, longitude, quality_grade"""
_SCORE_COLUMNS = "user_login, inat_obs_id, taxon_id, points, observed_at"

ACTIVE_CONFIG = f"""
SELECT * EXCLUDE (id), (SELECT count(*) FROM {in_scope_sql()}) AS scored_rows
FROM config_filters WHERE id
"""

FILTER_DATES = f"SELECT {SCORING_COLUMNS} FROM observations, {BOUNDS} WHERE {IN_DATES}"

FILTER_BBOX = f"SELECT {SCORING_COLUMNS} FROM observations, {BOUNDS} WHERE {IN_BOX}"

FILTER_ATTRIBUTED = (
    f"SELECT {SCORING_COLUMNS} FROM observations WHERE user_login IS NOT NULL"
)

SCOPE_EXCLUSIONS = f"""
SELECT user_login,
    CASE WHEN user_login IS NULL THEN 'no_observer'
        WHEN coalesce(d1, d2) IS NOT NULL AND observed_at IS NULL THEN 'no_time'
        WHEN NOT ({IN_DATES}) THEN 'outside_dates'
        WHEN coalesce(swlat, nelat) IS NOT NULL AND latitude IS NULL THEN 'no_position'
        WHEN coalesce(swlng, nelng) IS NOT NULL AND longitude IS NULL THEN 'no_position'
        WHEN NOT ({IN_BOX}) THEN 'outside_box'
        ELSE 'scored' END AS outcome,
    count(*) AS obs_count
FROM observations, {BOUNDS} GROUP BY ALL
"""

UTC_DAY = (
    "SELECT inat_obs_id, observed_at, observed_at::DATE AS day_utc FROM observations"
)

FIRST_TAXON_NUMBER = f"""
SELECT inat_obs_id, user_login, taxon_id, observed_at, created_at,
    row_number() OVER (PARTITION BY user_login, taxon_id ORDER BY {EARLIEST_FIRST}) AS sighting_no
FROM {in_scope_sql()}
"""

OBSERVATION_POINTS = f"SELECT {_SCORE_COLUMNS} FROM {SCORES}"

COMPUTE_SCORES = f"SELECT * FROM {RUN_SCORES}"

REPLACE_RUN = f"""
SELECT 'run_a' AS run_id, {_SCORE_COLUMNS} FROM {with_points_sql(f"({FILTER_ATTRIBUTED})")}
UNION ALL
SELECT 'run_b', {_SCORE_COLUMNS} FROM {SCORES}
"""

TOP_SCORE_ENTRIES = f"""
SELECT * FROM {RUN_SCORES} ORDER BY points DESC, observed_at DESC NULLS FIRST, inat_obs_id LIMIT 20
"""

REBUILD_DAILY_SCORES = f"""
SELECT observed_at::DATE AS score_date, roster_id, count(*) AS obs_count,
    sum(points)::DECIMAL(18, 6) AS points
FROM {SCORES}
JOIN (SELECT DISTINCT roster_id, inat_login FROM {PARTICIPANTS}) ON user_login = inat_login
GROUP BY ALL
"""
