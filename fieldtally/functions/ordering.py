"""Sort keys that encode direction and null ordering for ascending comparison.

Unlike `desc()` and `asc_nulls_last()`, these are plain values, so they also work inside a struct
passed to `min_by` or `max_by`, which select one row per group without sorting the group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def asc_nulls_last_keys(*columns: str) -> list[Column]:
    """Return sort keys that order each column ascending, nulls last."""
    return [key for column in columns for key in (col(column).isNull(), col(column))]


def desc_nulls_first_keys(column: str) -> list[Column]:
    """Return sort keys that order a numeric column descending, nulls first."""
    return [-col(column)]


def observation_sort_keys() -> list[Column]:
    """Return sort keys that order by observation time, upload time and id, earliest first."""
    return [*asc_nulls_last_keys("observed_at", "created_at"), col("inat_obs_id")]
