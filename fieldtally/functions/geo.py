"""Geospatial helpers for coordinate parsing, grid indexing and distance calculations."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    cos,
    floor,
    get,
    radians,
    regexp_extract,
    sin,
    split,
    when,
)

from fieldtally.functions.binding import bind_once

EARTH_RADIUS_METERS = 6_371_000

# Row multiplier for cell ids, large enough that ids from different grid rows never collide.
_ROW_STRIDE = 2**32
_LEADING_NUMBER_PATTERN = (
    r"^[\s\p{Z}\uFEFF]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"
)


class Coordinates(NamedTuple):
    """A pair of coordinate columns, in degrees."""

    latitude: Column
    longitude: Column

    @classmethod
    def of_row(cls, prefix: str = "") -> Coordinates:
        """Return the `latitude` and `longitude` columns, with an optional prefix or table alias."""
        return cls(col(f"{prefix}latitude"), col(f"{prefix}longitude"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def leading_number(text: Column) -> Column:
    """Parse a string's numeric prefix, e.g. `9.9N` as 9.9. Return null if there is none."""
    return regexp_extract(text, _LEADING_NUMBER_PATTERN, 1).try_cast("double")


def coordinates_from_point_or_location(
    coordinates: Column, location: Column
) -> Coordinates:
    """Extract a two-element GeoJSON point, falling back to a `latitude,longitude` string.

    Both axes use the same source: a null element in the point does not trigger the fallback.
    """
    is_point = array_size(coordinates) == 2

    def extract_axis(point_index: int, location_index: int) -> Column:
        def parse_location_part(parts: Column) -> Column:
            return when(
                array_size(parts) == 2, leading_number(get(parts, location_index))
            )

        fallback = bind_once(split(location, ","), parse_location_part)
        return finite_or_null(
            when(is_point, get(coordinates, point_index)).otherwise(fallback)
        )

    return Coordinates(extract_axis(1, 0), extract_axis(0, 1))


def coordinates_from_point_or_fields(
    coordinates: Column, fallback: Coordinates
) -> Coordinates:
    """Extract coordinates from a GeoJSON array of any length, with a separate fallback per axis."""
    return Coordinates(
        coalesce(get(coordinates, 1), fallback.latitude),
        coalesce(get(coordinates, 0), fallback.longitude),
    )


def on_globe(position: Coordinates) -> Column:
    """Check that both coordinates are non-null and in range."""
    return position.latitude.between(-90, 90) & position.longitude.between(-180, 180)


def grid_index(degrees: Column, cells_per_degree: float) -> Column:
    """Return the grid row or column index of a coordinate."""
    return floor(degrees * cells_per_degree).cast("int")


def grid_cell_id(position: Coordinates, cells_per_degree: float) -> Column:
    """Return the grid cell id of a position, or null if the position is invalid."""
    row, column = (grid_index(degrees, cells_per_degree) for degrees in position)
    return when(on_globe(position), encode_cell_id(row, column))


def encode_cell_id(row: Column, column: Column) -> Column:
    """Encode a grid row and column as a single cell id."""
    return row * _ROW_STRIDE + column


def cell_and_neighbours(cell: Column) -> Column:
    """Return the ids of a cell and its eight neighbours, ascending. The grid does not wrap."""
    offsets = (-1, 0, 1)
    return array([cell + (dy * _ROW_STRIDE + dx) for dy in offsets for dx in offsets])


def chord_meters(arc_meters: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return (
        2
        * EARTH_RADIUS_METERS
        * math.sin(min(arc_meters / EARTH_RADIUS_METERS, math.pi) / 2)
    )


def cartesian_meters(position: Coordinates) -> tuple[Column, Column, Column]:
    """Return Earth-centred x, y and z, which are continuous at the poles and the antimeridian."""
    latitude = radians(position.latitude)
    longitude = radians(position.longitude)
    axis_distance = EARTH_RADIUS_METERS * cos(latitude)
    return (
        axis_distance * cos(longitude),
        axis_distance * sin(longitude),
        EARTH_RADIUS_METERS * sin(latitude),
    )
