"""Plans for accounts and their email addresses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldtally.functions.text import PLACEHOLDER_EMAIL, email_key
from fieldtally.jobs import accounts as account_jobs
from fieldtally.operators import accounts
from fieldtally.plans import contest
from fieldtally.schemas import ACCOUNTS, SIGNUPS
from fieldtally.sources.warehouse import Warehouse, read_table


def upsert_accounts(
    spark: SparkSession, folder: str, placeholder: str = PLACEHOLDER_EMAIL
) -> DataFrame:
    """Apply the batch of upsert requests and return the resulting accounts table."""
    warehouse = Warehouse.scratch(spark, folder)
    account_jobs.upsert_accounts(warehouse, placeholder)
    return warehouse.read(ACCOUNTS)


def backfill_accounts(
    spark: SparkSession, folder: str, run_time: datetime = contest.BACKFILL_TIME
) -> DataFrame:
    """Insert or update accounts from all signups and return the resulting accounts table."""
    warehouse = Warehouse.scratch(spark, folder)
    account_jobs.backfill_accounts(warehouse, run_time)
    return warehouse.read(ACCOUNTS)


def clean_email(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the account email, provider and email uniqueness key for each signup."""
    return accounts.build_signup_requests(read_table(spark, folder, SIGNUPS)).select(
        "user_id", "email", "provider", email_key(col("email")).alias("email_key")
    )


def email_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find emails used by more than one user across accounts and signups."""
    stored = read_table(spark, folder, ACCOUNTS)
    return accounts.find_email_conflicts(stored, read_table(spark, folder, SIGNUPS))


def visible_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account rows that each caller is authorized to read."""
    stored = read_table(spark, folder, ACCOUNTS)
    return accounts.build_account_exports(stored, read_table(spark, folder, SIGNUPS))
