"""Cleaning and formatting of logins, emails and footnotes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, lower, trim, when

# Defaults for account requests with a missing email or provider.
PLACEHOLDER_EMAIL = "unknown@accounts.invalid"
DEFAULT_PROVIDER = "email"


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or all spaces. Never returns null."""
    return text.isNull() | (trim(text) == "")


def normalize_text(text: Column) -> Column:
    """Trim and lowercase a string so that user-entered values can be compared."""
    return lower(trim(text))


def clean_email(email: Column, placeholder: str = PLACEHOLDER_EMAIL) -> Column:
    """Replace a blank email with the placeholder, leaving other values unchanged."""
    return when(is_blank(email), placeholder).otherwise(email)


def provider_or_default(provider: Column) -> Column:
    """Replace a null provider with the default, leaving other values unchanged."""
    return coalesce(provider, lit(DEFAULT_PROVIDER))


def email_key(email: Column, placeholder: str = PLACEHOLDER_EMAIL) -> Column:
    """Return the lowercased email as a unique account key; null for blanks and the placeholder."""
    key = lower(email)
    return when(~is_blank(email) & (key != placeholder.lower()), key)


def format_note(name: Column, points: Column) -> Column:
    """Format a leaderboard footnote such as `Ana — 12 pts`. Nulls are omitted."""
    return concat_ws("", name, lit(" — "), points.cast("string"), lit(" pts"))
