"""Jobs that write the accounts table.

Applying a batch is not inherently idempotent: the first pass may release an email after rejecting
another user's request for it. Each table version is therefore labelled with a batch id derived from
its requests and update timestamps, and a rerun skips the write if the current label matches.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from fieldtally.functions.text import PLACEHOLDER_EMAIL
from fieldtally.functions.times import timestamp_literal
from fieldtally.jobs.reports import JobReport
from fieldtally.operators.accounts import (
    upsert_accepted_requests,
    build_upsert_requests,
    validate_requests,
    build_signup_requests,
)
from fieldtally.schemas import ACCOUNT_UPDATES, ACCOUNTS, REFUSED_ACCOUNTS, SIGNUPS
from fieldtally.sources.scratch import checkpoint
from fieldtally.sources.warehouse import Warehouse


@dataclass(frozen=True)
class AccountsReport(JobReport):
    """Account job results. `batch` identifies this batch's partition in `REFUSED_ACCOUNTS`."""

    batch: str
    accepted: int
    refused: int


def upsert_accounts(
    warehouse: Warehouse, placeholder: str = PLACEHOLDER_EMAIL
) -> AccountsReport:
    """Apply each user's latest account upsert request and quarantine rejected requests."""
    requests_df = build_upsert_requests(warehouse.read(ACCOUNT_UPDATES), placeholder)
    return _apply_account_requests(
        warehouse, "calls", requests_df, col("requested_at"), placeholder
    )


def backfill_accounts(
    warehouse: Warehouse, run_time: datetime, placeholder: str = PLACEHOLDER_EMAIL
) -> AccountsReport:
    """Upsert an account for every signup and quarantine rejected signups."""
    requests_df = build_signup_requests(warehouse.read(SIGNUPS), placeholder)
    return _apply_account_requests(
        warehouse, "signups", requests_df, timestamp_literal(run_time), placeholder
    )


def _apply_account_requests(
    warehouse: Warehouse,
    request_type: str,
    requests_df: DataFrame,
    updated_at: Column,
    placeholder: str,
) -> AccountsReport:
    table = warehouse.table(ACCOUNTS)
    accounts_df = table.read()
    validated_df = checkpoint(validate_requests(requests_df, accounts_df, placeholder))
    row_hash = xxhash64("user_id", "email", "provider", "requested_at", updated_at)
    [(total_count, rejected_count, digest)] = validated_df.agg(
        count("*"), count("reason"), F.hex(bit_xor(row_hash))
    ).collect()
    batch_id = f"{request_type}-{total_count}-{digest or 0}"
    quarantine_partition = warehouse.part(REFUSED_ACCOUNTS, batch_id)
    if table.label() == batch_id:
        rejected_count = quarantine_partition.read().count()
    else:
        quarantine_partition.publish(validated_df.filter(col("reason").isNotNull()))
        table.publish(
            upsert_accepted_requests(accounts_df, validated_df, updated_at),
            label=batch_id,
        )
    return AccountsReport(
        batch_id, total_count - rejected_count, rejected_count
    ).logged()
