"""Jobs for trip windows and the daily sketches used to estimate their distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, count_if, isnull

from fieldtally.operators import estimates
from fieldtally.operators.upsert import upsert_rows
from fieldtally.schemas import OBSERVATIONS, TRIP_WINDOWS, Table
from fieldtally.sources.warehouse import Warehouse

DAY_SKETCHES = Table(
    "day_sketches",
    {"day": "date", "obs_count": "bigint", "observers": "binary", "taxa": "binary"},
    key=("day",),
)


def upsert_trip_windows(warehouse: Warehouse, trip_windows: DataFrame) -> DataFrame:
    """Upsert trip windows by key and return the full table.

    Raises ValueError without writing if a key or date is null, or if a key is duplicated.
    """
    is_incomplete = isnull("trip_key") | isnull("start_date") | isnull("end_date")
    [(row_count, distinct_key_count, incomplete_count)] = trip_windows.agg(
        count("*"), count_distinct("trip_key"), count_if(is_incomplete)
    ).collect()
    if incomplete_count:
        raise ValueError("every trip window needs a key, a start date and an end date")
    if distinct_key_count != row_count:
        raise ValueError("a trip key may come only once")
    table = warehouse.table(TRIP_WINDOWS)
    return table.publish(upsert_rows(table.read(), trip_windows, TRIP_WINDOWS.key))


def store_day_sketches(warehouse: Warehouse) -> DataFrame:
    """Publish one row of bounded-size sketches for each day of observations."""
    sketches = estimates.day_sketches(warehouse.read(OBSERVATIONS))
    return warehouse.table(DAY_SKETCHES).publish(sketches)


def estimate_trip_distinct_counts(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct observers and taxa per trip window without scanning the observations."""
    return estimates.estimate_trip_counts(
        warehouse.read(DAY_SKETCHES), warehouse.read(TRIP_WINDOWS)
    )
