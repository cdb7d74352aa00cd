"""DuckDB reference queries for the audit plans."""

from fieldtally.operators.audit import CHECKS


def _check_sql(name: str, table: str, violation_condition: str) -> str:
    severity, message = CHECKS[name]
    return f"""
    SELECT '{name}' AS check_name, '{table}' AS table_name,
        count(*) FILTER (offends) AS violations, count(*) AS table_rows,
        '{severity}' AS severity, '{message}' AS message
    FROM (SELECT {violation_condition} AS offends FROM {table}) HAVING violations > 0
    """


def _key_checks_sql(table: str, *key: str) -> list[str]:
    has_null = " OR ".join(f"{column} IS NULL" for column in key)
    is_duplicate = (
        f"NOT ({has_null}) AND count(*) OVER (PARTITION BY {', '.join(key)}) > 1"
    )
    return [
        _check_sql("null_key", table, has_null),
        _check_sql("duplicate_key", table, is_duplicate),
    ]


_HAS_EMAIL = "coalesce(trim(email, ' ') <> '', false)"
_HAS_DUPLICATE_EMAIL = f"{_HAS_EMAIL} AND count(*) OVER (PARTITION BY lower(email)) > 1"

AUDIT_TABLES = "UNION ALL".join(
    [
        _check_sql("blank_email", "accounts", f"NOT {_HAS_EMAIL}"),
        _check_sql("duplicate_email", "accounts", _HAS_DUPLICATE_EMAIL),
        _check_sql(
            "missing_document", "observations", "coalesce(raw_json, '{}') = '{}'"
        ),
        *_key_checks_sql("accounts", "user_id"),
        *_key_checks_sql("observations", "inat_obs_id"),
        *_key_checks_sql("roster", "id"),
        *_key_checks_sql("score_entries", "score_run_id", "student_id"),
        *_key_checks_sql("trip_windows", "trip_key"),
    ]
)

JSON_REPORT = f"""
SELECT coalesce(to_json(list(finding ORDER BY check_name, table_name))::VARCHAR, '[]') AS report
FROM ({AUDIT_TABLES}) finding
"""


def _orphan_references_sql(table: str, column: str, referenced_table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id,
        count(*) AS row_count
    FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {referenced_table})
    GROUP BY ALL
    """


ORPHAN_REFERENCES = "UNION ALL".join(
    [
        _orphan_references_sql("daily_scores", "roster_id", "roster"),
        _orphan_references_sql("score_entries", "student_id", "roster"),
        _orphan_references_sql("student_identities", "user_id", "roster"),
        _orphan_references_sql("score_entries", "score_run_id", "score_runs"),
        _orphan_references_sql("accounts", "user_id", "signups"),
    ]
)

DUPLICATE_SIGHTINGS = """
WITH sightings AS (
    SELECT inat_obs_id, user_login, taxon_id, epoch_us(time_observed_at) AS micros,
        radians(latitude) AS phi, radians(longitude) AS theta
    FROM observations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT a.inat_obs_id, user_login, taxon_id, min(b.inat_obs_id) AS duplicate_of, count(*) AS matches
FROM sightings a JOIN sightings b USING (user_login, taxon_id)
WHERE b.inat_obs_id < a.inat_obs_id AND abs(a.micros - b.micros) <= 600000000
    AND 2 * 6371000 * asin(least(1, sqrt(
        sin((a.phi - b.phi) / 2) ^ 2 + cos(a.phi) * cos(b.phi) * sin((a.theta - b.theta) / 2) ^ 2
    ))) <= 50
GROUP BY ALL
"""

# Returns every qualifying pair. The plan is approximate, so tests measure its recall against this.
ALL_SIMILAR_OBSERVERS = """
WITH lists AS (
    SELECT *, count(*) OVER (PARTITION BY user_login) AS size
    FROM (SELECT DISTINCT user_login, taxon_id FROM observations WHERE taxon_id IS NOT NULL)
    QUALIFY size >= 10
)
SELECT a.user_login AS login_a, b.user_login AS login_b, count(*) AS shared_taxa,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM lists a JOIN lists b ON a.taxon_id = b.taxon_id AND a.user_login < b.user_login
GROUP BY a.user_login, b.user_login, a.size, b.size HAVING similarity >= 0.6
"""

CONFIRMATION_RINGS = """
WITH RECURSIVE research AS (
    SELECT inat_obs_id, taxon_id, user_login AS owner FROM observations
    WHERE user_login IS NOT NULL AND quality_grade = 'research'
), confirmed AS (
    SELECT DISTINCT inat_obs_id, owner, user_login AS confirmer
    FROM research JOIN identifications USING (inat_obs_id, taxon_id)
    WHERE user_login <> owner AND is_current IS NOT FALSE
), regular AS (
    SELECT owner, confirmer FROM confirmed GROUP BY ALL HAVING count(*) >= 3
), links AS (
    FROM regular INTERSECT SELECT confirmer, owner FROM regular
), reach (user_login, other) AS (
    SELECT owner, confirmer FROM links
    UNION SELECT user_login, confirmer FROM reach JOIN links ON other = owner
), ring_only AS (
    SELECT inat_obs_id, owner FROM confirmed
    LEFT JOIN reach ON user_login = owner AND other = confirmer
    GROUP BY ALL HAVING count(other) = count(*)
)
SELECT user_login, min(other) AS ring_id, count(*) AS ring_size,
    (SELECT count(*) FROM links WHERE owner = user_login) AS partners,
    (SELECT count(*) FROM research WHERE owner = user_login) AS research_count,
    (SELECT count(*) FROM ring_only WHERE owner = user_login) AS ring_only_count
FROM reach GROUP BY user_login
"""
