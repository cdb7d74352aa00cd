"""A contest's date range and bounding box, and filters for in-scope observations."""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from fieldtally.functions.times import timestamp_literal

# Resolves a field name to a top-level column or to an expression over a nested document.
ColumnResolver = Callable[[str], Column]


@dataclass(frozen=True)
class Bounds:
    """Optional, inclusive date and coordinate bounds. A null value fails any bound set on it.

    Dates are in UTC, and the bounding box does not wrap around the antimeridian.
    """

    first_day: date | None = None
    last_day: date | None = None
    south: float | None = None
    west: float | None = None
    north: float | None = None
    east: float | None = None

    def require_sensible(self) -> None:
        """Raise ValueError for reversed or out-of-range bounds, e.g. from a mistyped request."""
        axes = {
            "days": (date.min, self.first_day, self.last_day, date.max),
            "latitudes": (-90, self.south, self.north, 90),
            "longitudes": (-180, self.west, self.east, 180),
        }
        for name, limits in axes.items():
            if not all(a <= b for a, b in pairwise(x for x in limits if x is not None)):
                raise ValueError(
                    f"the {name} {limits[1]} to {limits[2]} are not a valid range"
                )

    def holds_day(self, day: Column) -> Column:
        """Check whether a date is within the date range."""
        start, end = (
            None if limit is None else lit(limit.isoformat()).cast("date")
            for limit in (self.first_day, self.last_day)
        )
        return _within(day, start, end)

    def holds_time(self, timestamp: Column) -> Column:
        """Check whether a timestamp is in the date range. Supports Parquet predicate pushdown."""
        start, end = (
            (
                None
                if limit is None
                else timestamp_literal(datetime.combine(limit, time_of_day))
            )
            for limit, time_of_day in (
                (self.first_day, time.min),
                (self.last_day, time.max),
            )
        )
        return _within(timestamp, start, end)

    def holds_latitude(self, value: ColumnResolver = col) -> Column:
        """Check whether the row's latitude is within the bounding box."""
        return _within(value("latitude"), self.south, self.north)

    def holds_longitude(self, value: ColumnResolver = col) -> Column:
        """Check whether the row's longitude is within the bounding box."""
        return _within(value("longitude"), self.west, self.east)

    def holds_position(self, value: ColumnResolver = col) -> Column:
        """Check whether the row's coordinates are within the bounding box."""
        return self.holds_latitude(value) & self.holds_longitude(value)

    def holds_observation(self) -> Column:
        """Check whether the row's `observed_at` and coordinates are within all bounds."""
        return self.holds_time(col("observed_at")) & self.holds_position()


UNBOUNDED = Bounds()

# Configuration table columns that map to the fields of `Bounds`, in field order.
BOUND_COLUMNS = ("d1", "d2", "swlat", "swlng", "nelat", "nelng")


def get_active_bounds(config_filters: DataFrame) -> Bounds:
    """Return the bounds from the config row whose id is true, or `UNBOUNDED` if there is none."""
    row = config_filters.filter("id").select(*BOUND_COLUMNS).first()
    return UNBOUNDED if row is None else Bounds(*row)


def updated_since(since: datetime | None, value: ColumnResolver = col) -> Column:
    """Check whether the row was updated at or after `since`. Always true if `since` is None."""
    return _within(
        value("updated_at"), None if since is None else timestamp_literal(since), None
    )


def attributed(observations: DataFrame) -> DataFrame:
    """Return the observations with a non-null `user_login`. An empty string counts as a login."""
    return observations.filter(col("user_login").isNotNull())


def scored_rows(observations: DataFrame, bounds: Bounds) -> DataFrame:
    """Return the observations eligible for scoring: those with an observer and within bounds."""
    return attributed(observations).filter(bounds.holds_observation())


def count_scope_outcomes(observations: DataFrame, bounds: Bounds) -> DataFrame:
    """Count each login's observations by outcome: the first exclusion reason, or `scored`.

    The input must include `is_active`, which is false for observations deleted from the service.
    """
    # Each predicate is null if and only if a bound is set and the value is null.
    in_dates = bounds.holds_time(col("observed_at"))
    in_latitude = bounds.holds_latitude()
    in_longitude = bounds.holds_longitude()
    outcome = (
        when(~col("is_active"), "deleted")
        .when(col("user_login").isNull(), "no_observer")
        .when(in_dates.isNull(), "no_time")
        .when(~in_dates, "outside_dates")
        .when(in_latitude.isNull() | in_longitude.isNull(), "no_position")
        .when(~(in_latitude & in_longitude), "outside_box")
        .otherwise("scored")
    )
    return observations.groupBy("user_login", outcome.alias("outcome")).agg(
        count("*").alias("obs_count")
    )


def _within(
    value: Column, low: Column | float | None, high: Column | float | None
) -> Column:
    limits = ((operator.ge, low), (operator.le, high))
    predicates = [
        compare(value, limit) for compare, limit in limits if limit is not None
    ]
    return reduce(operator.and_, predicates) if predicates else lit(True)
