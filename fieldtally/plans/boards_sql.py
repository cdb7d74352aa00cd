"""DuckDB reference queries for the leaderboard plans."""

from fieldtally.plans.inputs_sql import (
    DOCUMENTS,
    EARLIEST_FIRST,
    ENTRANT_LOGINS,
    LAST_ARRIVAL_FIRST,
    OBSERVER_COUNTS,
    RUN_SCORES,
    SCORES,
    TIME_SPAN,
    in_scope_sql,
    with_points_sql,
)

POINTS_BOARD = f"""
SELECT user_login, count(*) AS obs_count, sum(points)::DECIMAL(28, 6) AS total_points,
    count(DISTINCT taxon_id) AS distinct_taxa
FROM {RUN_SCORES} GROUP BY ALL ORDER BY total_points DESC, user_login LIMIT 10
"""

OVERALL_BOARD = (
    f"SELECT user_login, {OBSERVER_COUNTS}, {TIME_SPAN} FROM {RUN_SCORES} GROUP BY ALL"
)

DAILY_BOARD = f"""
SELECT user_login, observed_at::DATE AS day_utc, {OBSERVER_COUNTS} FROM {RUN_SCORES} GROUP BY ALL
"""

REFRESH_OVERALL_BOARD = OVERALL_BOARD

REFRESH_DAILY_BOARD = DAILY_BOARD

MATERIALIZE_BOARDS = f"""
SELECT daily.*, overall.obs_count AS overall_obs_count,
    overall.distinct_taxa AS overall_distinct_taxa
FROM ({DAILY_BOARD}) daily JOIN ({OVERALL_BOARD}) overall USING (user_login)
"""

STORED_RUN_BOARD = f"""
WITH runs AS (
    SELECT id AS run_id, row_number() OVER (ORDER BY started_at DESC NULLS LAST, id DESC) AS recency
    FROM score_runs QUALIFY recency <= 2
), stored AS (
    SELECT * REPLACE (points + if(recency = 1 AND quality_grade = 'research', 2, 0) AS points)
    FROM {SCORES}, runs
)
SELECT run_id, user_login, {OBSERVER_COUNTS}, sum(points)::DECIMAL(28, 6) AS total_points,
    dense_rank() OVER (PARTITION BY run_id ORDER BY sum(points) DESC) AS rank,
    first(inat_obs_id ORDER BY points DESC, observed_at DESC NULLS FIRST, inat_obs_id)
        AS best_obs_id,
    max(points)::DECIMAL(18, 6) AS best_points
FROM stored GROUP BY run_id, user_login
"""

ALL_TIME_BOARD = f"""
SELECT user_login, {OBSERVER_COUNTS}, {TIME_SPAN}
FROM observations WHERE user_login IS NOT NULL GROUP BY ALL
"""

COUNT_ROWS = f"SELECT user_login, obs_count FROM ({ALL_TIME_BOARD})"

COUNT_DISTINCT_TAXA = f"SELECT user_login, distinct_taxa FROM ({ALL_TIME_BOARD})"

OBSERVED_SPAN = (
    f"SELECT user_login, first_observed_at, last_observed_at FROM ({ALL_TIME_BOARD})"
)

TOP_K = f"{OVERALL_BOARD} ORDER BY obs_count DESC, user_login LIMIT 10"

TOP_DAILY_LINES = f"""
{DAILY_BOARD} ORDER BY day_utc DESC NULLS FIRST, obs_count DESC, user_login LIMIT 20
"""

PARTICIPANT_BOARD = (
    f"SELECT * FROM ({ALL_TIME_BOARD}) WHERE user_login IN {ENTRANT_LOGINS}"
)

STUDENT_POINTS_BOARD = f"""
SELECT *, dense_rank() OVER (ORDER BY total_points DESC) AS rank FROM (
    SELECT id AS roster_id, display_name, count(points) AS obs_count,
        coalesce(sum(points), 0)::BIGINT AS total_points
    FROM roster LEFT JOIN {SCORES} ON inat_login = user_login
    WHERE is_adult IS NOT TRUE AND exclude_from_scoring IS NOT TRUE GROUP BY ALL
)
"""

WEIGHTED_POINTS_BOARD = f"""
WITH rules (rule_name, per_row, per_research, per_taxon) AS (
    VALUES ('standard', 1, 1, 1), ('quality', 1, 3, 1), ('variety', 0, 1, 4)
), ranked AS (
    SELECT rule_name, user_login,
        per_row * count(*) + per_research * count(*) FILTER (quality_grade = 'research')
            + per_taxon * count(DISTINCT [taxon_id]) AS total_points,
        dense_rank() OVER (PARTITION BY rule_name ORDER BY total_points DESC) AS rank
    FROM {in_scope_sql()}, rules GROUP BY rule_name, per_row, per_research, per_taxon, user_login
)
SELECT ranked.*, baseline.rank - ranked.rank AS rank_gain
FROM ranked JOIN ranked baseline USING (user_login) WHERE baseline.rule_name = 'standard'
"""


def _rank_by_points_sql(partition_col: str, source: str) -> str:
    return f"""
    SELECT {partition_col}, user_login, {OBSERVER_COUNTS}, sum(points)::BIGINT AS total_points,
        dense_rank() OVER (PARTITION BY {partition_col} ORDER BY total_points DESC) AS rank
    FROM {with_points_sql(source, f"{partition_col}, user_login")}
    WHERE user_login IS NOT NULL GROUP BY {partition_col}, user_login
    """


_TRIP_OBSERVATIONS = """(
    SELECT * FROM observations
    JOIN trip_windows ON observed_at::DATE BETWEEN start_date AND end_date
)"""

SCORE_ALL_TRIPS = _rank_by_points_sql("trip_key", _TRIP_OBSERVATIONS)

_PROJECT_OBSERVATIONS = f"""(
    WITH documents AS {DOCUMENTS}
    SELECT * FROM (
        SELECT DISTINCT ON (inat_obs_id) inat_obs_id, user_login, taxon_id, quality_grade,
            created_at, time_observed_at AS observed_at
        FROM documents ORDER BY updated_at DESC NULLS LAST, {LAST_ARRIVAL_FIRST}
    )
    JOIN (SELECT DISTINCT inat_obs_id, project_slug FROM documents) USING (inat_obs_id)
    WHERE project_slug IS NOT NULL
)"""

PROJECT_BOARDS = f"""
SELECT * EXCLUDE (distinct_taxa) FROM ({_rank_by_points_sql("project_slug", _PROJECT_OBSERVATIONS)})
"""

FIRST_FINDER_BOARD = f"""
SELECT user_login, count(DISTINCT taxon_id) AS distinct_taxa,
    count(*) FILTER (place = 1) AS first_finds,
    count(*) FILTER (place = 1 AND observers = 1) AS sole_finds
FROM (
    SELECT *, row_number() OVER (PARTITION BY taxon_id ORDER BY {EARLIEST_FIRST}) AS place,
        count(DISTINCT user_login) OVER (PARTITION BY taxon_id) AS observers
    FROM {in_scope_sql()} WHERE taxon_id IS NOT NULL
)
GROUP BY ALL
"""

OBSERVER_STREAKS = """
WITH days AS (
    SELECT DISTINCT user_login, observed_at::DATE AS day FROM observations
    WHERE user_login IS NOT NULL AND observed_at IS NOT NULL
), openings AS (
    SELECT *, if(lag(day) OVER in_time = day - 1, NULL, day) AS opening FROM days
    WINDOW in_time AS (PARTITION BY user_login ORDER BY day)
), runs AS (
    SELECT user_login, first_day, count(*) AS length FROM (
        SELECT *, max(opening) OVER (PARTITION BY user_login ORDER BY day) AS first_day
        FROM openings
    ) GROUP BY ALL
)
SELECT user_login, sum(length)::BIGINT AS active_days, count(*) AS streaks,
    max(length) AS longest_days, first(first_day ORDER BY length DESC, first_day) AS longest_start
FROM runs GROUP BY ALL
"""
