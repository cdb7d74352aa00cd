"""DuckDB SQL for the model evaluation datasets and the plausibility flags."""

GRADE_LABELS = """
SELECT inat_obs_id, (quality_grade = 'research')::INT AS label, inat_obs_id % 5 = 0 AS held_out
FROM observations WHERE quality_grade IS NOT NULL ORDER BY inat_obs_id
"""

OBSERVER_TAXA = """
SELECT user_login, taxon_id, min(inat_obs_id) % 5 = 0 AS held_out
FROM observations WHERE user_login IS NOT NULL AND taxon_id IS NOT NULL GROUP BY ALL
"""

_NEAR_ON_GRID = "abs(a.spot[1] - b.spot[1]) <= 1 AND abs(a.spot[2] - b.spot[2]) <= 1"
_NEAR_IN_YEAR = "abs(a.spot - b.spot) IN (0, 1, 11)"

_AXES = """month(day) AS month, abs(latitude) <= 90 AND abs(longitude) <= 180 AS on_globe,
    CASE WHEN on_globe THEN [floor(latitude * 16)::INT, floor(longitude * 16)::INT] END AS cell,
    CASE WHEN on_globe THEN [floor(latitude)::INT, floor(longitude)::INT] END AS region"""


def _plausibility_sql(source: str, axis: str) -> str:
    self_count, count_expr = (
        (1, "DISTINCT [user_login]") if source == "sightings" else (0, "*")
    )
    return f"""(
        WITH counts AS (
            SELECT taxon_id, {axis} AS spot, count({count_expr}) AS records
            FROM {source} WHERE taxon_id IS NOT NULL AND {axis} IS NOT NULL GROUP BY ALL
        ), asked AS (
            SELECT DISTINCT taxon_id, {axis} AS spot FROM sightings
        ), near AS (
            SELECT a.spot, b.spot AS other,
                sum(b.effort) OVER (PARTITION BY a.spot) / (SELECT sum(records) FROM counts)
                    AS effort_share
            FROM (SELECT DISTINCT spot FROM asked) a
            JOIN (SELECT spot, sum(records) AS effort FROM counts GROUP BY spot) b
                ON {_NEAR_IN_YEAR if axis == "month" else _NEAR_ON_GRID}
        )
        SELECT asked.taxon_id, asked.spot AS {axis},
            (coalesce(sum(beside.records), 0) - {self_count} + 1)
                / (coalesce((anywhere - {self_count}) * effort_share, 0) + 1) AS fit
        FROM asked
        LEFT JOIN near USING (spot)
        LEFT JOIN (SELECT taxon_id, sum(records) AS anywhere FROM counts GROUP BY ALL)
            USING (taxon_id)
        LEFT JOIN counts beside ON beside.taxon_id = asked.taxon_id AND beside.spot = other
        GROUP BY asked.taxon_id, asked.spot, effort_share, anywhere
    )"""


FLAG_IMPLAUSIBLE_SIGHTINGS = f"""
WITH sightings AS (
    SELECT *, coalesce(observed_on, observed_at::DATE, time_observed_at::DATE) AS day, {_AXES}
    FROM observations
), archive AS (
    SELECT DISTINCT *, recorded_on AS day, {_AXES} FROM taxon_records
), visits AS (
    SELECT DISTINCT user_login, cell AS spot FROM sightings
), company AS (
    SELECT a.spot AS cell, count(DISTINCT [user_login]) - 1 AS others_nearby
    FROM (SELECT DISTINCT spot FROM visits) a JOIN visits b ON {_NEAR_ON_GRID} GROUP BY ALL
)
SELECT inat_obs_id, user_login, taxon_id, latitude, longitude, day, others_nearby,
    places.fit AS place_fit, ranges.fit AS range_fit, least(seasons.fit, years.fit) AS season_fit,
    CASE WHEN NOT on_globe OR (latitude = 0 AND longitude = 0) THEN 'impossible_position'
        WHEN others_nearby < 1 THEN 'far_from_fieldwork'
        WHEN range_fit < 0.15 THEN 'outside_range'
        WHEN place_fit < 0.15 THEN 'unusual_place'
        WHEN season_fit < 0.15 THEN 'unusual_season' END AS reason
FROM sightings
LEFT JOIN company USING (cell)
LEFT JOIN {_plausibility_sql("sightings", "cell")} places USING (taxon_id, cell)
LEFT JOIN {_plausibility_sql("sightings", "month")} seasons USING (taxon_id, month)
LEFT JOIN {_plausibility_sql("archive", "region")} ranges USING (taxon_id, region)
LEFT JOIN {_plausibility_sql("archive", "month")} years USING (taxon_id, month)
WHERE reason IS NOT NULL
"""
