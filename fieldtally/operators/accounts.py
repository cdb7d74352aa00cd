"""Build account requests from calls and signups, and enforce case-insensitive email uniqueness.

A request has a `user_id`, a cleaned `email` and `provider`, a `requested_at`, the `update_id` of
its upsert call if any, and a `turn` sort key that orders requests for the same email.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from fieldtally.functions.json_text import extract_text_fields
from fieldtally.functions.ordering import asc_nulls_last_keys
from fieldtally.functions.text import (
    PLACEHOLDER_EMAIL,
    clean_email,
    provider_or_default,
    email_key,
)
from fieldtally.operators.joins import with_group_stats
from fieldtally.operators.upsert import get_latest_per_key, upsert

# Request rejection reasons.
NO_USER = "no_user_id"
EMAIL_TAKEN = "email_taken"

# Caller roles for reading accounts.
ANONYMOUS = "anon"
AUTHENTICATED = "authenticated"
SERVICE_ROLE = "service_role"

_EXPORTED_COLUMNS = ("user_id", "email", "provider", "created_at")


def build_upsert_requests(
    calls: DataFrame, placeholder: str = PLACEHOLDER_EMAIL
) -> DataFrame:
    """Build requests from each user's latest call and each distinct call with a null `user_id`."""
    anonymous_id = when(col("user_id").isNull(), col("update_id"))
    order_by = ("called_at", "update_id")
    latest_calls = get_latest_per_key(
        calls.withColumn("call", anonymous_id), ["user_id", "call"], order_by
    )
    return latest_calls.select(
        "user_id",
        clean_email(col("email"), placeholder).alias("email"),
        provider_or_default(col("provider")).alias("provider"),
        col("called_at").alias("requested_at"),
        "update_id",
        struct(*order_by).alias("turn"),
    )


def build_signup_requests(
    signups: DataFrame, placeholder: str = PLACEHOLDER_EMAIL
) -> DataFrame:
    """Build one request per signup. Null emails fall back to the metadata; blank ones do not."""
    metadata = extract_text_fields(col("raw_user_meta_data"), "email", "provider")
    requests = signups.withColumn("metadata", metadata).select(
        col("id").alias("user_id"),
        clean_email(coalesce("email", "metadata.email"), placeholder).alias("email"),
        provider_or_default(col("metadata.provider")).alias("provider"),
        col("created_at").alias("requested_at"),
        lit(None).cast("bigint").alias("update_id"),
    )
    return requests.withColumn("turn", signup_sort_key())


def signup_sort_key() -> Column:
    """Return a signup's `turn` sort key: `requested_at` ascending, nulls last, then `user_id`."""
    return struct(*asc_nulls_last_keys("requested_at"), "user_id")


def validate_requests(
    requests: DataFrame, accounts: DataFrame, placeholder: str = PLACEHOLDER_EMAIL
) -> DataFrame:
    """Add a rejection `reason` to each request, or null if it is accepted.

    The earliest request for an email is accepted unless another account already uses it. This
    leaves at most one accepted user per email. Results are joined back on `user_id`, so a skewed
    email is only ever a grouping key and never a join key.
    """
    key = email_key(col("email"), placeholder)
    user_id = col("user_id")
    requested_emails = requests.filter(user_id.isNotNull()).select(
        key.alias("key"), struct("turn", user_id).alias("claim")
    )
    existing_emails = accounts.select(key.alias("key"), user_id.alias("holder"))
    first_requester = F.min("claim")["user_id"]
    is_taken = (F.min("holder") != first_requester) | (
        F.max("holder") != first_requester
    )
    first_requests = (
        requested_emails.unionByName(existing_emails, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            first_requester.alias("user_id"), (~is_taken.eqNullSafe(True)).alias("wins")
        )
        .dropna(subset=["user_id"])
    )
    has_conflict = key.isNotNull() & ~col("wins").eqNullSafe(True)
    reason = when(user_id.isNull(), NO_USER).when(has_conflict, EMAIL_TAKEN)
    validated = requests.join(first_requests, "user_id", "left").withColumn(
        "reason", reason
    )
    return validated.drop("wins", "turn")


def upsert_accepted_requests(
    accounts: DataFrame, validated: DataFrame, now: Column
) -> DataFrame:
    """Upsert accepted requests, setting `updated_at` and, for new accounts, `created_at`."""
    accepted = validated.filter(col("reason").isNull()).withColumn("updated_at", now)
    merged = upsert(accounts, accepted, ["user_id"])
    return merged.withColumn("created_at", coalesce("created_at", "updated_at"))


def find_email_conflicts(
    accounts: DataFrame, signups: DataFrame, placeholder: str = PLACEHOLDER_EMAIL
) -> DataFrame:
    """Return users who share an email, flagging whether it is on their account, signup or both."""
    key = email_key(col("email"), placeholder).alias("email_key")
    account_emails = accounts.select(key, "user_id", lit(True).alias("is_account"))
    signup_emails = build_signup_requests(signups, placeholder).select(
        key, "user_id", lit(False)
    )
    user_emails = (
        account_emails.union(signup_emails)
        .groupBy("email_key", "user_id")
        .agg(
            F.max("is_account").alias("in_accounts"),
            (~F.min("is_account")).alias("in_signups"),
        )
        .filter(col("email_key").isNotNull())
    )
    return (
        with_group_stats(user_emails, ["email_key"], claimants=(F.sum, lit(1)))
        .filter(col("claimants") > 1)
        .select("email_key", "user_id", "claimants", "in_accounts", "in_signups")
    )


def filter_visible_accounts(
    accounts: DataFrame, role: str, caller_id: str | None = None
) -> DataFrame:
    """Return the accounts a caller may see: all for the service role, otherwise only their own.

    This only filters an export. It does not protect the table from anyone who can read its files.
    """
    if role not in (ANONYMOUS, AUTHENTICATED, SERVICE_ROLE):
        raise ValueError(f"unknown role {role!r}")
    exported = accounts.select(*_EXPORTED_COLUMNS)
    if role == SERVICE_ROLE:
        return exported
    if role == ANONYMOUS or caller_id is None:
        return exported.limit(0)
    return exported.filter(col("user_id") == caller_id)


def build_account_exports(accounts: DataFrame, signups: DataFrame) -> DataFrame:
    """Build the `filter_visible_accounts` result for every signed-up user and the service role."""

    def build_export(df: DataFrame, role: str, caller_id: Column) -> DataFrame:
        return df.select(
            lit(role).alias("caller_role"),
            caller_id.alias("caller_id"),
            *_EXPORTED_COLUMNS,
        )

    signed_up = accounts.join(
        signups.select(col("id").alias("user_id")), "user_id", "left_semi"
    )
    service_export = build_export(
        filter_visible_accounts(accounts, SERVICE_ROLE), SERVICE_ROLE, lit(None)
    )
    return build_export(signed_up, AUTHENTICATED, col("user_id")).union(service_export)
