"""DuckDB reference queries for the export plans."""

from fieldtally.plans.scoring_sql import SCORING_COLUMNS

_UPDATED_SINCE_CLAUSE = "WHERE updated_at >= TIMESTAMPTZ '2025-11-09 00:00:00+00'"

TABLE_SCAN = f"SELECT {SCORING_COLUMNS}, updated_at FROM observations"

KEYSET_PAGES = """
SELECT page_no, lag(min(inat_obs_id)) OVER (ORDER BY page_no) AS id_below,
    max(inat_obs_id) AS first_id, min(inat_obs_id) AS last_id, count(*) AS row_count
FROM (
    SELECT inat_obs_id, (row_number() OVER (ORDER BY inat_obs_id DESC) + 99) // 100 AS page_no
    FROM observations
)
GROUP BY page_no
"""

KEYSET_SLICE = f"{TABLE_SCAN} ORDER BY inat_obs_id DESC LIMIT 100"

CHANGE_FEED_PAGES = f"""
SELECT inat_obs_id, updated_at, earlier // 200 + 1 AS page_no, (earlier % 200 + 1)::INT AS slot
FROM (
    SELECT *, row_number() OVER (ORDER BY updated_at, inat_obs_id) - 1 AS earlier
    FROM observations {_UPDATED_SINCE_CLAUSE}
)
"""

UPDATED_SLICE = (
    f"{TABLE_SCAN} {_UPDATED_SINCE_CLAUSE} ORDER BY updated_at, inat_obs_id LIMIT 200"
)
