"""DuckDB SQL equivalents of the standings plans."""

from fieldtally.plans.inputs_sql import PARTICIPANTS

_ROUNDED_POINTS = "round(sum(points))::BIGINT"
_ORDER_BY_POINTS_DESC = "ORDER BY points DESC NULLS FIRST, display_name NULLS LAST"
_NOTE = "concat(display_name, ' — ', points, ' pts')"
_NOTES = f"list({_NOTE} {_ORDER_BY_POINTS_DESC}) AS adult_notes"

JOIN_TRIP_WINDOW = """
SELECT trip_key, daily_scores.*
FROM daily_scores JOIN trip_windows ON score_date BETWEEN start_date AND end_date
"""


def _participant_totals_sql(group_keys: str, source: str = "daily_scores") -> str:
    return f"""(
        SELECT totals.*, display_name, is_adult
        FROM (SELECT {group_keys}, {_ROUNDED_POINTS} AS points FROM {source} GROUP BY ALL) totals
        JOIN {PARTICIPANTS} USING (roster_id)
    )"""


def _ranked_columns_sql(partition_clause: str = "") -> str:
    rank_sql = f"if(is_adult, NULL, dense_rank() OVER ({partition_clause} {_ORDER_BY_POINTS_DESC}))"
    return f"roster_id, display_name, points, {rank_sql} AS student_rank, is_adult"


_DAILY_PARTICIPANT_TOTALS = _participant_totals_sql("score_date, roster_id")
_TRIP_PARTICIPANT_TOTALS = _participant_totals_sql(
    "roster_id", f"({JOIN_TRIP_WINDOW} WHERE trip_key = 'main')"
)

DAY_SCOREBOARD = f"SELECT score_date, {_ranked_columns_sql('PARTITION BY score_date')} FROM {_DAILY_PARTICIPANT_TOTALS}"

STUDENT_RANK_BY_DAY = DAY_SCOREBOARD

DAY_ADULT_NOTES = f"SELECT score_date, {_NOTES} FROM {_DAILY_PARTICIPANT_TOTALS} WHERE is_adult GROUP BY ALL"

TRIP_BOARD = f"SELECT {_ranked_columns_sql()} FROM {_TRIP_PARTICIPANT_TOTALS}"

TRIP_ADULT_NOTES = f"SELECT {_NOTES} FROM {_TRIP_PARTICIPANT_TOTALS} WHERE is_adult"

ROUND_POINTS = """
SELECT score_date, roster_id, points, round(points)::BIGINT AS whole_points FROM daily_scores
"""

SUM_POINTS = f"""
SELECT score_date, roster_id, {_ROUNDED_POINTS} AS points FROM daily_scores GROUP BY ALL
"""

JOIN_TOTALS_PARTICIPANTS = f"SELECT * FROM {_DAILY_PARTICIPANT_TOTALS}"

STUDENT_RANK_OVERALL = (
    f"SELECT {_ranked_columns_sql()} FROM {_participant_totals_sql('roster_id')}"
)

ORDER_BOARD = STUDENT_RANK_OVERALL

FORMAT_NOTE = f"""
SELECT score_date, row_number() OVER (PARTITION BY score_date {_ORDER_BY_POINTS_DESC}) AS note_no,
    {_NOTE} AS note, count(*) AS copies
FROM {_DAILY_PARTICIPANT_TOTALS} WHERE is_adult GROUP BY score_date, display_name, points
"""

ORDERED_NOTES = f"""
SELECT trip_key, {_NOTES} FROM {_participant_totals_sql("trip_key, roster_id", f"({JOIN_TRIP_WINDOW})")}
WHERE is_adult GROUP BY ALL
"""

JOIN_ANY_ID = """
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM daily_scores),
named AS (
    SELECT row_no, roster_id AS user_id, score_date, points FROM numbered
    UNION SELECT row_no, student_id, score_date, points FROM numbered
    UNION SELECT row_no, person_id, score_date, points FROM numbered
)
SELECT user_id, score_date, points FROM accounts LEFT JOIN named USING (user_id)
"""

SCORE_RANK_OVERALL = f"""
SELECT user_id, coalesce(sum(points), 0)::DECIMAL(28, 6) AS total,
    dense_rank() OVER (ORDER BY total DESC) AS rank
FROM ({JOIN_ANY_ID}) GROUP BY user_id
"""

UNIFIED_BOARD = f"""
SELECT user_id, email, provider, round(total)::BIGINT AS total_score, rank
FROM accounts JOIN ({SCORE_RANK_OVERALL}) USING (user_id)
"""

DATE_SPINE = """
SELECT min(score_date) + unnest(range(max(score_date) - min(score_date) + 1))::INT AS day
FROM daily_scores
"""

_DAY_TOTALS = f"""(
    SELECT score_date AS day, roster_id AS user_id, coalesce({_ROUNDED_POINTS}, 0) AS score,
        count(*) AS observation_count
    FROM daily_scores WHERE score_date IS NOT NULL GROUP BY ALL
)"""
_DAILY_RANK = "dense_rank() OVER (PARTITION BY day ORDER BY score DESC) AS daily_rank"

JOIN_DATE_SPINE = f"""
SELECT day, user_id, coalesce(score, 0) AS score,
    coalesce(observation_count, 0) AS observation_count
FROM ({DATE_SPINE}) LEFT JOIN {_DAY_TOTALS} USING (day)
"""

SCORE_RANK_BY_DAY = f"SELECT *, {_DAILY_RANK} FROM {_DAY_TOTALS}"

GAP_FILLED_BOARD = f"SELECT *, {_DAILY_RANK} FROM ({JOIN_DATE_SPINE})"

CUMULATIVE_STANDINGS = """
WITH scores AS (
    SELECT * FROM daily_scores WHERE score_date IS NOT NULL AND roster_id IS NOT NULL
), ranked AS (
    SELECT days.score_date, roster_id, coalesce(sum(points), 0) AS running_points,
        dense_rank() OVER (PARTITION BY days.score_date ORDER BY running_points DESC) AS rank
    FROM (SELECT DISTINCT score_date FROM scores) days
    JOIN scores ON scores.score_date <= days.score_date
    GROUP BY days.score_date, roster_id
)
SELECT *, lag(rank) OVER (PARTITION BY roster_id ORDER BY score_date) - rank AS rank_gain
FROM ranked
"""
