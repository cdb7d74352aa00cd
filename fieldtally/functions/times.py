"""Timestamp and date helpers that always use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    transform,
    unix_date,
    unix_seconds,
    when,
)

from fieldtally.functions.binding import bind_once

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_OFFSET_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_FULL_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d+)?(?:{_OFFSET_PATTERN})$"
)
_TIMESTAMP_PARTS_PATTERN = (
    rf"^({_DATE_PATTERN})(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?({_OFFSET_PATTERN})?)?$"
)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null if invalid. A missing offset defaults to UTC.

    A plain cast is not enough: it defaults to the session time zone, and it accepts
    fragments like `2025` or `T10:00`.
    """
    normalized = when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        text.rlike(_TIMESTAMP_PARTS_PATTERN), bind_once(text, _normalize_iso_timestamp)
    )
    return normalized.try_cast("timestamp")


def parse_date(text: Column) -> Column:
    """Parse a `YYYY-MM-DD` date, ignoring any time component. Return null if invalid."""
    return when(text.rlike(_TIMESTAMP_PARTS_PATTERN), text.try_cast("date"))


def time_bucket_index(instant: Column, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the epoch."""
    return floor(unix_seconds(instant) / bucket_seconds)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(instant, SECONDS_PER_DAY).cast("int"))


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_seconds(
        time_bucket_index(instant, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_midnight(day: Column) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def scoring_time(local_date: Column, event_time: Column) -> Column:
    """Return the scoring timestamp, preferring the local date so evenings do not shift days."""
    return coalesce(utc_midnight(local_date), event_time)


def date_range(start: Column, end: Column) -> Column:
    """Return the dates from `start` to `end` inclusive; null if either is null or `start > end`."""
    epoch_days = when(start <= end, sequence(unix_date(start), unix_date(end)))
    return transform(epoch_days, date_from_unix_date)


def timestamp_literal(dt: datetime | None) -> Column:
    """Build a timestamp literal. Naive datetimes are treated as UTC, not system local time."""
    if dt is None:
        return lit(None).cast("timestamp")
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return timestamp_micros(lit((aware_dt - _EPOCH) // _MICROSECOND))


def from_micros(micros: int | None) -> datetime | None:
    """Convert a collected `unix_micros` value to a UTC datetime."""
    return None if micros is None else _EPOCH + micros * _MICROSECOND


def _normalize_iso_timestamp(text: Column) -> Column:
    """Fill in any missing time, seconds or offset in an ISO 8601 string."""

    def extract_group(group: int, default: str) -> Column:
        matched = regexp_extract(text, _TIMESTAMP_PARTS_PATTERN, group)
        return when(matched == "", default).otherwise(matched)

    return concat(
        extract_group(1, ""),
        lit("T"),
        extract_group(2, "00:00"),
        extract_group(3, ":00"),
        extract_group(4, "Z"),
    )
