"""DuckDB SQL equivalents of the people plans."""

from fieldtally.plans.inputs_sql import ENTRANT_LOGINS, PARTICIPANTS
from fieldtally.plans.scoring_sql import SCORING_COLUMNS

ACTIVE_PARTICIPANTS = f"SELECT * FROM {PARTICIPANTS}"

FILTER_ELIGIBLE = f"""
{ACTIVE_PARTICIPANTS} WHERE roster_id NOT IN (SELECT id FROM roster WHERE exclude_from_scoring)
"""

DISTINCT_RUN_USERS = f"SELECT * FROM {ENTRANT_LOGINS}"

SEMI_JOIN_RUN_USERS = f"""
SELECT {SCORING_COLUMNS} FROM observations WHERE user_login IN {ENTRANT_LOGINS}
"""


def _normalized_logins_sql(identity_filter: str) -> str:
    return f"""(
        SELECT DISTINCT id, lower(trim(typed, ' ')) AS login FROM (
            SELECT id, inat_login AS typed FROM roster
            UNION ALL
            SELECT id, provider_uid FROM roster JOIN student_identities ON user_id = id
            WHERE {identity_filter}
        ) WHERE login <> ''
    )"""


UNMATCHED_OBSERVERS = f"""
SELECT user_login, obs_count, count(id) AS candidates, min(id) AS suggested_roster_id
FROM (SELECT user_login, count(*) AS obs_count FROM observations GROUP BY ALL)
ANTI JOIN {PARTICIPANTS} ON user_login = inat_login
LEFT JOIN {_normalized_logins_sql("true")} ON login = lower(trim(user_login, ' '))
WHERE user_login IS NOT NULL GROUP BY ALL
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE typed AS {_normalized_logins_sql("provider = 'inat'")},
used AS (
    SELECT DISTINCT user_id, lower(trim(user_login, ' ')) AS login FROM observations
    WHERE user_id <> 0 AND login <> ''
), links AS (
    SELECT a.login AS here, b.login AS there FROM typed a JOIN typed b USING (id)
    UNION SELECT a.login, b.login FROM used a JOIN used b USING (user_id)
), reached AS (
    SELECT id, login FROM typed
    UNION SELECT id, there FROM reached JOIN links ON login = here
)
SELECT roster.id AS roster_id, coalesce(min(typed.id), roster.id) AS cluster_id,
    greatest(count(DISTINCT typed.id), 1) AS cluster_size
FROM roster LEFT JOIN reached ON reached.id = roster.id
LEFT JOIN typed ON typed.login = reached.login
GROUP BY roster.id
"""
