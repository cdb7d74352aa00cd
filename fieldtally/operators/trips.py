"""Trip windows: named, inclusive date ranges that may overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, unix_date

from fieldtally.functions.times import date_range
from fieldtally.operators.joins import broadcast_if_small
from fieldtally.operators.scope import Bounds

_DAYS_PER_BLOCK = 32


def filter_by_trip(
    df: DataFrame, day: Column, trip_windows: DataFrame, trip_key: str
) -> DataFrame:
    """Filter rows to one trip window at scan time. An unknown `trip_key` returns no rows."""
    trip = trip_windows.filter(col("trip_key") == trip_key).first()
    if trip is None:
        return df.limit(0)
    return df.filter(Bounds(trip.start_date, trip.end_date).holds_day(day))


def join_trips(df: DataFrame, day: Column, trip_windows: DataFrame) -> DataFrame:
    """Join each row to every trip window that contains its `day`, adding `trip_key`.

    Windows are binned into fixed-size blocks of days so that the range join runs as a hash join
    rather than a nested loop join. `df` may be a streaming DataFrame.
    """
    start = col("start_date")
    end = col("end_date")
    trip_blocks = trip_windows.filter(start <= end).withColumn(
        "block", explode(sequence(_block(start), _block(end)))
    )
    join_condition = (_block(day) == col("block")) & day.between(start, end)
    return df.join(broadcast_if_small(trip_blocks), join_condition).select(
        "trip_key", *df.columns
    )


def explode_trip_days(trip_windows: DataFrame) -> DataFrame:
    """Explode each trip window into one row per `day`. Windows with end < start yield no rows."""
    days = date_range(col("start_date"), col("end_date"))
    return trip_windows.select("trip_key", explode(days).alias("day"))


def compute_trip_coverage(
    trip_windows: DataFrame, daily_scores: DataFrame
) -> DataFrame:
    """Return each trip window with the number of daily score rows it covers."""
    daily_counts = daily_scores.groupBy("score_date").count()
    trip_counts = (
        join_trips(daily_counts, col("score_date"), trip_windows)
        .groupBy("trip_key")
        .agg(F.sum("count").alias("score_rows"))
    )
    return trip_windows.join(trip_counts, "trip_key", "left").fillna(0, ["score_rows"])


def _block(day: Column) -> Column:
    return floor(unix_date(day) / _DAYS_PER_BLOCK)
