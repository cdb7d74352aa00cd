"""DuckDB reference queries for the account plans."""

from fieldtally.plans.inputs_sql import json_text_sql

_PLACEHOLDER_EMAIL = "'unknown@accounts.invalid'"


def _clean_requests_sql(requests: str) -> str:
    return f"""(
        SELECT *, nullif(lower(email), {_PLACEHOLDER_EMAIL}) AS email_key FROM (
            SELECT * REPLACE (
                if(trim(email, ' ') <> '', email, {_PLACEHOLDER_EMAIL}) AS email,
                coalesce(provider, 'email') AS provider
            ) FROM ({requests})
        )
    )"""


SIGNUP_REQUESTS = _clean_requests_sql(f"""
    SELECT id AS user_id, coalesce(email, {json_text_sql("raw_user_meta_data", "email")}) AS email,
        {json_text_sql("raw_user_meta_data", "provider")} AS provider,
        TIMESTAMPTZ '2025-12-05 00:00:00+00' AS stamp,
        row_number() OVER (ORDER BY created_at NULLS LAST, id) AS turn
    FROM signups
""")

_CALL_REQUESTS = _clean_requests_sql("""
    SELECT DISTINCT ON (user_id) user_id, email, provider, called_at AS stamp,
        rank() OVER (ORDER BY called_at, update_id) AS turn
    FROM account_updates WHERE user_id IS NOT NULL ORDER BY turn DESC
""")


def _merge_requests_sql(requests: str) -> str:
    return f"""
    WITH requests AS {requests}, accepted AS (
        SELECT * FROM requests r
        WHERE NOT EXISTS (
            SELECT 1 FROM accounts a WHERE lower(a.email) = r.email_key AND a.user_id <> r.user_id
        ) AND NOT EXISTS (
            SELECT 1 FROM requests e WHERE e.email_key = r.email_key AND e.turn < r.turn
        )
    )
    SELECT * FROM accounts ANTI JOIN accepted USING (user_id)
    UNION ALL
    SELECT user_id, accepted.email, accepted.provider, coalesce(created_at, stamp), stamp
    FROM accepted LEFT JOIN accounts USING (user_id)
    """


UPSERT_ACCOUNTS = _merge_requests_sql(_CALL_REQUESTS)

BACKFILL_ACCOUNTS = _merge_requests_sql(SIGNUP_REQUESTS)

CLEAN_EMAIL = f"SELECT user_id, email, provider, email_key FROM {SIGNUP_REQUESTS}"

EMAIL_CONFLICTS = f"""
SELECT email_key, user_id, count(*) OVER (PARTITION BY email_key) AS claimants,
    held.email IS NOT NULL AS in_accounts, wanted.email IS NOT NULL AS in_signups
FROM {_clean_requests_sql("SELECT * FROM accounts")} held
FULL JOIN {SIGNUP_REQUESTS} wanted USING (email_key, user_id)
WHERE email_key IS NOT NULL QUALIFY claimants > 1
"""

VISIBLE_ACCOUNTS = """
SELECT 'authenticated' AS caller_role, signups.id AS caller_id, accounts.* EXCLUDE (updated_at)
FROM accounts JOIN signups ON signups.id = user_id
UNION ALL
SELECT 'service_role', NULL, * EXCLUDE (updated_at) FROM accounts
"""
