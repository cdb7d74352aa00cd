"""Detect sightings outside their taxon's usual locations or season.

Scores use records from an optional external archive and from the contest. Contest records are
deduplicated by observer, taxon and cell (or month), so repeated uploads cannot make a sighting
look plausible. Each fit score is a ratio of observed to expected record counts, where 1 is typical
and 0 means no supporting records:

- `place_fit`: the taxon's contest records in the surrounding cells, relative to the count expected
  if its records were distributed in proportion to overall sampling effort.
- `range_fit`: the same ratio for the archive, on a coarser grid.
- `season_fit`: the same ratio for the surrounding months of any year, using the lower of the
  contest and archive scores.

All scores tend to 1 for taxa with too few records. `others_nearby`, the number of other observers
in the surrounding cells, detects positions far from any fieldwork, regardless of taxon or sampling
effort elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, least, lit, when

from fieldtally.functions.geo import (
    Coordinates,
    cell_and_neighbours,
    grid_cell_id,
    on_globe,
)
from fieldtally.functions.points import or_zero
from fieldtally.functions.times import utc_day
from fieldtally.operators.joins import attach
from fieldtally.sources.scratch import checkpoint

MIN_FIT = 0.15
MIN_OTHERS_NEARBY = 1

_CELLS_PER_DEGREE = 16
_REGIONS_PER_DEGREE = 1
# Pseudocount added to both counts, so a score is low only when several records are expected.
_PRIOR_RECORDS = 1

_OUTPUT_COLUMNS = (
    "inat_obs_id",
    "user_login",
    "taxon_id",
    "latitude",
    "longitude",
    "day",
)


def score_plausibility(observations: DataFrame, archive: DataFrame) -> DataFrame:
    """Return each observation's three fit scores and `others_nearby`, null where undefined."""
    day = coalesce("observed_on", utc_day(coalesce("observed_at", "time_observed_at")))
    sightings = checkpoint(
        _with_cell_region_month(
            observations.withColumn("day", day).select(*_OUTPUT_COLUMNS)
        )
    )
    archive_records = checkpoint(
        _with_cell_region_month(
            archive.distinct().withColumnRenamed("recorded_on", "day")
        )
    )

    def compute_contest_fit(dimension: str, output_col: str) -> DataFrame:
        records = sightings.select("user_login", "taxon_id", dimension).distinct()
        return _compute_fit_scores(
            sightings, records, dimension, output_col, own_records=1
        )

    score_tables = [
        (compute_contest_fit("cell", "place_fit"), ["taxon_id", "cell"]),
        (compute_contest_fit("month", "season_fit"), ["taxon_id", "month"]),
        (
            _compute_fit_scores(sightings, archive_records, "region", "range_fit"),
            ["taxon_id", "region"],
        ),
        (
            _compute_fit_scores(sightings, archive_records, "month", "archive_fit"),
            ["taxon_id", "month"],
        ),
        (_count_other_observers_nearby(sightings), ["cell"]),
    ]
    scored = sightings
    for table, join_keys in score_tables:
        scored = attach(scored, table, join_keys, like=sightings)
    season_fit = least("season_fit", "archive_fit").alias("season_fit")
    return scored.select(
        *_OUTPUT_COLUMNS, "others_nearby", "place_fit", "range_fit", season_fit
    )


def flag_implausible(
    observations: DataFrame,
    archive: DataFrame,
    min_fit: float = MIN_FIT,
    min_others_nearby: int = MIN_OTHERS_NEARBY,
) -> DataFrame:
    """Return observations for a leader to review, with scores and the first matching `reason`."""
    position = Coordinates.of_row()
    # Devices without a GPS fix report exactly (0, 0).
    is_unset = (position.latitude == 0) & (position.longitude == 0)
    reason = (
        when(is_unset | ~on_globe(position), "impossible_position")
        .when(col("others_nearby") < min_others_nearby, "far_from_fieldwork")
        .when(col("range_fit") < min_fit, "outside_range")
        .when(col("place_fit") < min_fit, "unusual_place")
        .when(col("season_fit") < min_fit, "unusual_season")
    )
    scored = score_plausibility(observations, archive)
    return scored.withColumn("reason", reason).dropna(subset=["reason"])


def _with_cell_region_month(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "cell": grid_cell_id(Coordinates.of_row(), _CELLS_PER_DEGREE),
            "region": grid_cell_id(Coordinates.of_row(), _REGIONS_PER_DEGREE),
            "month": F.month("day"),
        }
    )


def _count_other_observers_nearby(sightings: DataFrame) -> DataFrame:
    """Count distinct observers in and around each cell, excluding the sighting's own observer."""
    visits = (
        sightings.filter(col("cell").isNotNull())
        .select("user_login", "cell")
        .distinct()
    )
    nearby_cell = explode(cell_and_neighbours(col("cell"))).alias("cell")
    observers = visits.select("user_login", nearby_cell).distinct()
    return observers.groupBy("cell").agg((count("*") - 1).alias("others_nearby"))


def _compute_fit_scores(
    sightings: DataFrame,
    records: DataFrame,
    dimension: str,
    output_col: str,
    own_records: int = 0,
) -> DataFrame:
    """Score each (taxon, `dimension`) pair in `sightings` against `records`.

    Set `own_records` to 1 if `records` includes the sighting itself, to exclude it from the counts.
    """
    keys = ["taxon_id", dimension]
    neighbours_fn = (
        _month_and_neighbours if dimension == "month" else cell_and_neighbours
    )
    counts = checkpoint(records.dropna(subset=keys).groupBy(keys).count())
    exploded_counts = counts.withColumn(
        dimension, explode(neighbours_fn(col(dimension)))
    )
    sighting_keys = sightings.dropna(subset=keys).select(
        *keys, lit(True).alias("is_asked")
    )
    nearby_counts = checkpoint(
        exploded_counts.unionByName(sighting_keys, allowMissingColumns=True)
        .groupBy(keys)
        .agg(F.sum("count").alias("nearby"), F.max("is_asked").alias("is_asked"))
        .filter("is_asked")
    )
    total = counts.agg(F.sum("count")).scalar()
    effort = exploded_counts.groupBy(dimension).agg(F.sum("count").alias("effort"))
    taxon_totals = counts.groupBy("taxon_id").agg(F.sum("count").alias("anywhere"))
    observed = or_zero("nearby") - own_records
    expected = or_zero((col("anywhere") - own_records) * col("effort_share"))
    return (
        attach(
            nearby_counts,
            effort.withColumn("effort_share", col("effort") / total),
            [dimension],
        )
        .transform(attach, taxon_totals, ["taxon_id"], like=nearby_counts)
        .select(
            *keys,
            ((observed + _PRIOR_RECORDS) / (expected + _PRIOR_RECORDS)).alias(
                output_col
            ),
        )
    )


def _month_and_neighbours(month: Column) -> Column:
    return array([(month + offset) % 12 + 1 for offset in (10, 11, 12)])
