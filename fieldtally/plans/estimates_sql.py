"""DuckDB reference queries that compute exact results for validating the estimates."""

EXACT_TRIP_REACH = """
SELECT trip_key, count(inat_obs_id) AS obs_count, count(DISTINCT user_login) AS observers,
    count(DISTINCT taxon_id) AS taxa
FROM trip_windows LEFT JOIN observations ON observed_at::DATE BETWEEN start_date AND end_date
GROUP BY trip_key
"""

SORTED_UPLOAD_LAGS = """
SELECT time_observed_at::DATE AS day, list(seconds ORDER BY seconds) AS lags
FROM (
    SELECT *, (epoch_us(created_at) - epoch_us(time_observed_at)) / 1e6 AS seconds FROM observations
)
WHERE seconds IS NOT NULL GROUP BY day
"""

EXACT_TAXON_COUNTS = """
SELECT taxon_id, count(*) AS obs_count FROM observations WHERE taxon_id IS NOT NULL GROUP BY ALL
"""

EXACT_POINTS_PERCENTILES = """
SELECT roster_id, coalesce(sum(points), 0) AS total_points,
    100 * cume_dist() OVER (ORDER BY total_points) AS percentile
FROM daily_scores WHERE roster_id IS NOT NULL GROUP BY roster_id
"""
