"""Streaming job that creates an account for each signup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from fieldtally.functions.text import PLACEHOLDER_EMAIL, email_key
from fieldtally.operators.accounts import (
    upsert_accepted_requests,
    validate_requests,
    build_signup_requests,
    signup_sort_key,
)
from fieldtally.operators.joins import broadcast_if_small, get_distinct_keys
from fieldtally.operators.upsert import get_latest_per_key
from fieldtally.schemas import ACCOUNTS, REFUSED_ACCOUNTS, SIGNUPS, Table
from fieldtally.sources.scratch import checkpoint
from fieldtally.sources.warehouse import StoredTable, Warehouse
from fieldtally.streaming.runner import AVAILABLE_NOW, Pace, read_input_stream, start

# Accounts created by the stream store their signup time, to resolve email conflicts with
# signups that arrive later.
STREAMED_ACCOUNTS = ACCOUNTS.partitioned("user_id").with_columns(
    requested_at="timestamp", opened_by_stream="boolean"
)

# Maps emails to past and present owners. Entries may be stale; the account is the source of truth.
EMAIL_INDEX = Table(
    "email_index",
    {"key": "string", "user_id": "string"},
    ("key", "user_id"),
    partition_by=("key",),
)


def stream_accounts(
    warehouse: Warehouse,
    pace: Pace = AVAILABLE_NOW,
    placeholder: str = PLACEHOLDER_EMAIL,
    table_name: str = ACCOUNTS.name,
) -> StreamingQuery:
    """Upsert incoming signups into an account table, writing rejections to `REFUSED_ACCOUNTS`.

    An email belongs to its earliest signup. If that signup arrives late, the email is reassigned
    and the previous owner's account is removed and recorded as rejected. Accounts not created by
    the stream are never removed, and their emails cannot be claimed.

    A batch reads and writes only the partitions of its own users and the owners of its emails.
    Owners are looked up in an index, which is rebuilt if it is out of sync with the accounts.
    """

    def apply_batch(signups: DataFrame, label: str) -> None:
        table = warehouse.table(STREAMED_ACCOUNTS.renamed(table_name))
        if table.label() == label:
            return
        index = warehouse.table(EMAIL_INDEX.renamed(f"{table_name}_by_email"))
        if index.label() != table.state():
            index.publish(
                _build_index_entries(table.read(), placeholder), table.state()
            )
        requests = checkpoint(build_signup_requests(signups, placeholder))
        owners = _find_email_owners(
            _build_index_entries(requests, placeholder), table, index, placeholder
        )
        resolved = checkpoint(_resolve_account_requests(requests, owners, placeholder))
        rejected = resolved.filter(col("reason").isNotNull())
        warehouse.part(REFUSED_ACCOUNTS, label).publish(rejected)
        revoked_ids = broadcast_if_small(rejected.filter("is_stored").select("user_id"))
        table_slice = table.around(resolved)
        existing = table_slice.rows.fillna(False, ["opened_by_stream"])
        remaining = existing.join(revoked_ids, "user_id", "left_anti")
        incoming = resolved.filter(~col("is_stored"))
        merged = upsert_accepted_requests(remaining, incoming, current_timestamp())
        table_slice.publish(merged.fillna(True, ["opened_by_stream"]), label)
        index.upsert(
            _build_index_entries(incoming.filter(isnull("reason")), placeholder),
            table.state(),
        )

    stream_df = read_input_stream(warehouse, SIGNUPS, pace)
    return start(warehouse, f"stream_{table_name}", stream_df, apply_batch, pace)


def _build_index_entries(accounts: DataFrame, placeholder: str) -> DataFrame:
    return accounts.select(
        email_key(col("email"), placeholder).alias("key"), "user_id"
    ).dropna()


def _find_email_owners(
    requested_emails: DataFrame,
    table: StoredTable,
    index: StoredTable,
    placeholder: str,
) -> DataFrame:
    """Return the accounts that own any email `key` in `requested_emails`."""
    email_keys = get_distinct_keys(requested_emails, ["key"])
    candidates = index.around(requested_emails).rows.join(
        email_keys, "key", "left_semi"
    )
    email_matches = email_key(col("email"), placeholder) == col("key")
    owners = table.around(candidates).rows.join(email_keys, email_matches, "left_semi")
    return owners.fillna(False, ["opened_by_stream"])


def _resolve_account_requests(
    requests: DataFrame, owners: DataFrame, placeholder: str
) -> DataFrame:
    """Validate the requests and revalidate stream-created accounts that own a requested email."""
    existing = (
        owners.filter("opened_by_stream")
        .select("user_id", "email", "provider", "requested_at")
        .withColumns({"turn": signup_sort_key(), "is_stored": lit(True)})
    )
    incoming = requests.withColumn("is_stored", lit(False))
    combined = incoming.unionByName(existing, allowMissingColumns=True)
    deduplicated = get_latest_per_key(combined, ["user_id"], ["is_stored"])
    return validate_requests(
        deduplicated, owners.filter(~col("opened_by_stream")), placeholder
    )
