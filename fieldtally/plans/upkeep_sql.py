"""DuckDB SQL equivalents of the maintenance plans in `upkeep`."""

from fieldtally.plans.inputs_sql import (
    DOCUMENTS,
    LAST_ARRIVAL_FIRST,
    observation_statuses_sql,
)

REPAIR_OBSERVATIONS = """
WITH parsed AS (
    SELECT *, CASE WHEN is_research IS NULL AND json_valid(raw_json) THEN raw_json::JSON END AS doc,
        (json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT')) IS TRUE AS refill,
        from_json(doc -> '$.taxon.ancestors', '[{"rank":"VARCHAR","name":"VARCHAR"}]') AS line
    FROM observations
), refilled AS (
    SELECT inat_obs_id, observed_on, time_observed_at, observed_at, taxon_id, taxon_name,
        taxon_rank, taxon_kingdom, taxon_family, taxon_genus, is_research, photo_url, photo_count,
        is_captive
    FROM parsed WHERE NOT refill
    UNION ALL
    SELECT inat_obs_id, try_cast(doc ->> '$.observed_on' AS DATE),
        try_cast(doc ->> '$.time_observed_at' AS TIMESTAMPTZ), observed_at, taxon_id,
        nullif(doc ->> '$.taxon.name', ''), nullif(doc ->> '$.taxon.rank', ''),
        [a.name FOR a IN line IF a.rank = 'kingdom'][1],
        [a.name FOR a IN line IF a.rank = 'family'][1],
        [a.name FOR a IN line IF a.rank = 'genus'][1],
        ((doc ->> '$.quality_grade') = 'research') IS TRUE,
        regexp_replace(doc ->> '$.photos[0].url', '/square[.]', '/medium.'),
        coalesce(json_array_length(doc, '$.photos'), 0)::INT,
        (doc ->> '$.captive')::BOOLEAN IS TRUE
    FROM parsed WHERE refill
)
SELECT * REPLACE (coalesce(observed_at, observed_on::TIMESTAMPTZ, time_observed_at) AS observed_at)
FROM refilled
"""

SOFT_DELETE_OBSERVATIONS = f"SELECT * FROM {observation_statuses_sql('observations')}"

_VERSIONS = f"""(
    SELECT DISTINCT ON (inat_obs_id, updated_at) inat_obs_id, updated_at, taxon_id, quality_grade
    FROM (SELECT * FROM {DOCUMENTS} UNION ALL BY NAME SELECT * FROM observations)
    WHERE updated_at IS NOT NULL ORDER BY {LAST_ARRIVAL_FIRST}
)"""
_VERSION_WINDOW = "WINDOW in_time AS (PARTITION BY inat_obs_id ORDER BY updated_at)"

OBSERVATION_HISTORY = f"""
SELECT inat_obs_id, (row_number() OVER in_time)::INT AS version_no, updated_at AS valid_from,
    lead(updated_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current,
    taxon_id, quality_grade
FROM {_VERSIONS} {_VERSION_WINDOW}
"""

GRADE_TRANSITIONS = f"""
WITH history AS ({OBSERVATION_HISTORY})
SELECT a.quality_grade AS from_grade, b.quality_grade AS to_grade, count(*) AS transitions,
    count(DISTINCT a.inat_obs_id) AS obs_count,
    count(*) FILTER (a.taxon_id IS DISTINCT FROM b.taxon_id) AS taxon_changes
FROM history a JOIN history b ON a.inat_obs_id = b.inat_obs_id AND a.version_no + 1 = b.version_no
GROUP BY ALL
"""
