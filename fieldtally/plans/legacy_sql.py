"""DuckDB SQL equivalents of the legacy plans."""

from fieldtally.plans.inputs_sql import (
    EARLIEST_FIRST,
    LATEST_ENTRIES,
    PARTICIPANTS,
    SCORES,
    json_text_sql,
    with_points_sql,
)

_RUNS = """(
    SELECT *, (row_number() OVER (ORDER BY started_at DESC NULLS LAST, id DESC))::INT AS recency
    FROM score_runs
)"""

RUN_HEADCOUNT = f"""
SELECT id AS run_id, recency, started_at, ended_at, ingested_count,
    count(score_run_id) AS entry_count, count(DISTINCT student_id) AS student_count
FROM {_RUNS} LEFT JOIN score_entries ON score_run_id = id WHERE recency <= 5 GROUP BY ALL
"""

LATEST_RUN = f"SELECT * EXCLUDE (recency) FROM ({RUN_HEADCOUNT}) WHERE recency = 1"

LATEST_RUN_ENTRIES = f"SELECT * FROM {LATEST_ENTRIES}"

JOIN_ENTRIES_ROSTER = """
SELECT student_id, score_run_id, total_points, roster.* EXCLUDE (id)
FROM score_entries JOIN roster ON id = student_id
"""


def _number(key: str, sql_type: str = "BIGINT") -> str:
    return f'{json_text_sql("breakdown_json", key)}::{sql_type} AS "{key}"'


def _parsed_entries_sql(source: str) -> str:
    return f"""(
        SELECT score_run_id, student_id, total_points,
            {_number("D")}, {_number("O")}, {_number("U")}, {_number("RG")},
            {_number("novelty_sum", "DECIMAL(28, 12)")}, {_number("rarity_sum", "DECIMAL(28, 12)")},
            {_number("assists_count")}
        FROM {source}
    )"""


def _breakdown_sums_sql(decimal_type: str = "DECIMAL(28, 6)") -> str:
    return f"""sum(total_points)::DECIMAL(28, 6) AS total_points,
        coalesce(sum(list_sum([D, O, U, RG])), 0)::BIGINT AS obs_count,
        coalesce(sum(novelty_sum), 0)::{decimal_type} AS novelty_sum,
        coalesce(sum(rarity_sum), 0)::{decimal_type} AS rarity_sum,
        coalesce(sum(assists_count), 0)::BIGINT AS assists_count"""


JSON_FIELD = f"SELECT * FROM {_parsed_entries_sql('score_entries')}"

SUM_BREAKDOWN = f"""
SELECT student_id, {_breakdown_sums_sql("DECIMAL(38, 12)")}
FROM {_parsed_entries_sql("score_entries")} GROUP BY student_id
"""

BREAKDOWN_BOARD = f"""
SELECT inat_login AS user_login, display_name, {_breakdown_sums_sql()}, max(is_adult) AS is_adult
FROM {_parsed_entries_sql(LATEST_ENTRIES)} JOIN roster ON id = student_id
WHERE exclude_from_scoring IS NOT TRUE GROUP BY inat_login, display_name
"""

IDENTITY_BREAKDOWN_BOARD = f"""
SELECT inat_login, display_name, {_breakdown_sums_sql()}
FROM {_parsed_entries_sql(LATEST_ENTRIES)} JOIN {PARTICIPANTS} ON roster_id = student_id
GROUP BY inat_login, display_name
"""

ANY_ADULT = f"SELECT user_login, display_name, is_adult FROM ({BREAKDOWN_BOARD})"

ADULT_STUDENT_SPLIT = f"""
SELECT is_adult, count(*) AS people, sum(total_points) AS total_points
FROM ({BREAKDOWN_BOARD}) GROUP BY is_adult
"""

RUN_OVER_RUN_CHANGES = f"""
WITH totals AS (
    SELECT student_id,
        (sum(coalesce(total_points, 0)) FILTER (recency = 2))::DECIMAL(28, 6) AS previous_points,
        (sum(coalesce(total_points, 0)) FILTER (recency = 1))::DECIMAL(28, 6) AS latest_points
    FROM score_entries JOIN {_RUNS} ON id = score_run_id
    WHERE recency <= 2 AND student_id IS NOT NULL GROUP BY student_id
)
SELECT *, (coalesce(latest_points, 0) - coalesce(previous_points, 0))::DECIMAL(29, 6) AS delta,
    CASE WHEN previous_points IS NULL THEN 'new' WHEN latest_points IS NULL THEN 'dropped'
        WHEN delta > 0 THEN 'up' WHEN delta < 0 THEN 'down' ELSE 'same' END AS status
FROM totals
"""


def _sum_subquery(column: str, source: str) -> str:
    return f"(SELECT coalesce(sum({column}), 0)::DECIMAL(28, 6) FROM {source})"


SCORE_RECONCILIATION = f"""
WITH totals AS (
    SELECT id AS roster_id,
        {_sum_subquery("total_points", f"{LATEST_ENTRIES} WHERE student_id = r.id")} AS legacy_points,
        {_sum_subquery("points", "daily_scores d WHERE d.roster_id = r.id")} AS daily_points,
        {_sum_subquery("points", f"{SCORES} WHERE user_login = r.inat_login")} AS observation_points
    FROM roster r
)
SELECT *, (greatest(legacy_points, daily_points, observation_points)
    - least(legacy_points, daily_points, observation_points))::DECIMAL(29, 6) AS spread
FROM totals
"""

COMPUTE_LEGACY_BREAKDOWNS = f"""
WITH sightings AS (
    SELECT *, first(user_login) OVER finds AS finder,
        observed_at::DATE - (first(observed_at) OVER finds)::DATE AS days_behind,
        count(DISTINCT user_login) OVER (PARTITION BY taxon_id) AS observers,
        bool_or(quality_grade = 'research') OVER own AS confirmed,
        taxon_id IS NOT NULL AND row_number() OVER (own ORDER BY {EARLIEST_FIRST}) = 1 AS is_new
    FROM {with_points_sql("observations")} WHERE user_login IS NOT NULL
    WINDOW finds AS (PARTITION BY taxon_id ORDER BY {EARLIEST_FIRST}),
        own AS (PARTITION BY user_login, taxon_id)
), breakdowns AS (
    SELECT id AS student_id, coalesce(sum(points), 0) AS base_points, count(points) AS obs_count,
        count(*) FILTER (quality_grade = 'casual') AS D,
        count(*) FILTER (quality_grade = 'needs_id') AS O,
        count(*) FILTER (quality_grade = 'research') AS RG,
        obs_count - D - O - RG AS U,
        coalesce(sum((1 / (1 + days_behind))::DECIMAL(13, 12)) FILTER (is_new), 0)::DECIMAL(18, 6)
            AS novelty_sum,
        coalesce(sum((1 / observers)::DECIMAL(13, 12)) FILTER (is_new), 0)::DECIMAL(18, 6)
            AS rarity_sum,
        count(*) FILTER (is_new AND confirmed AND finder <> user_login) AS assists_count
    FROM roster LEFT JOIN sightings ON inat_login = user_login
    WHERE exclude_from_scoring IS NOT TRUE GROUP BY id
)
SELECT id AS score_run_id, student_id,
    (base_points + novelty_sum + rarity_sum + assists_count)::DECIMAL(18, 6) AS total_points,
    obs_count, D, O, U, RG, novelty_sum, rarity_sum, assists_count,
    printf(
        '{{"D":%d,"O":%d,"U":%d,"RG":%d,"novelty_sum":%s,"rarity_sum":%s,"assists_count":%d}}',
        D, O, U, RG, novelty_sum::VARCHAR, rarity_sum::VARCHAR, assists_count
    ) AS breakdown_json
FROM breakdowns, {_RUNS} WHERE recency = 1
"""
