"""Expressions over the nested fields of an observation document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    get,
    lit,
    regexp_replace,
    when,
)


def null_if(value: Column, sentinel: int | str) -> Column:
    """Replace the API's missing-value sentinel (0 or '') with null."""
    return when(value != sentinel, value)


def ancestor_name(ancestors: Column, rank: str) -> Column:
    """Return the name of the first ancestor with exactly this rank, or null if there is none."""
    position = array_position(ancestors["rank"], rank).cast("int")
    return get(ancestors["name"], position - 1)


def medium_photo_url(photos: Column) -> Column:
    """Return the first photo's URL, rewritten from the thumbnail to the medium size."""
    return regexp_replace(get(photos, 0)["url"], r"(?s)^(.*?)/square\.", "$1/medium.")


def media_count(media: Column) -> Column:
    """Return the number of photos or sounds, or 0 if the array is null."""
    return coalesce(array_size(media), lit(0))
