"""Detect likely duplicate uploads of the same sighting.

Two sightings match if they have the same observer and taxon and are within a time and distance
tolerance. To avoid comparing all pairs:

- Time and space are divided into blocks, and a sighting only probes blocks within its tolerance.
- It is compared with whole clusters (the `stack` column). A cluster is either the exact duplicates
  at one point or all sightings in a small, dense grid cell.
- A cell that straddles the tolerance boundary is repeatedly split into cells half as wide while
  they remain dense. Only the remaining points near the boundary are compared individually.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    unix_micros,
    when,
    xxhash64,
)

from fieldtally.functions.geo import (
    Coordinates,
    cartesian_meters,
    chord_meters,
    on_globe,
)
from fieldtally.operators.joins import (
    attach,
    broadcast_if_small,
    get_distinct_keys,
    fan_out,
    join_in_tiles,
    union_all,
)
from fieldtally.operators.ranking import with_running_total
from fieldtally.sources.scratch import checkpoint

MAX_SECONDS_APART = 600
MAX_METERS_APART = 50

# A cell with at least this many sightings is dense and is compared as one cluster.
MIN_BURST = 64

# Widths as multiples of the tolerance. Blocks are wide so that few sightings probe more than one.
_BLOCK_WIDTH = 12
_CELL_WIDTHS = [0.5**level for level in range(1, 12)]

_SUBJECT = ("user_login", "taxon_id")
_SPACE = ("x", "y", "z")
_AXES = ("micros", *_SPACE)
_SIGHTING = ("inat_obs_id", *_SUBJECT, *_AXES)


@dataclass(frozen=True)
class _MatchTolerance:
    """Maximum time difference and Euclidean distance between matching sightings."""

    micros: int
    meters: float

    def covers(self, deltas: dict[str, Column]) -> Column:
        squared_distance = sum(deltas[axis] * deltas[axis] for axis in _SPACE)
        return (deltas["micros"] <= self.micros) & (squared_distance <= self.meters**2)

    def interval(self, axis: str, width: float, offset: int = 0) -> Column:
        """Return the row's bin index on `axis`; `width` and `offset` are in units of tolerance."""
        # The extra unit absorbs floating-point error.
        tolerance = (self.micros if axis == "micros" else self.meters) + 1
        return floor((col(axis) + offset * tolerance) / (width * tolerance))


def find_duplicate_sightings(
    observations: DataFrame,
    max_seconds: int = MAX_SECONDS_APART,
    max_meters: float = MAX_METERS_APART,
) -> DataFrame:
    """Return sightings that match lower-id sightings, with the lowest such id and match count."""
    tolerance = _MatchTolerance(max_seconds * 1_000_000, chord_meters(max_meters))
    candidates = _assign_candidate_blocks(observations, tolerance)
    matches, members = _match_coarse_to_fine(candidates, tolerance)
    match_counts = matches.filter(col("stack").isNull())
    interleaved = matches.filter(col("stack").isNotNull())
    if not interleaved.isEmpty():
        match_counts = match_counts.unionByName(
            _count_earlier_members(interleaved, members)
        )
    return match_counts.groupBy("inat_obs_id", *_SUBJECT).agg(
        F.min("first_id").alias("duplicate_of"), F.sum("matches").alias("matches")
    )


def _assign_candidate_blocks(
    observations: DataFrame, tolerance: _MatchTolerance
) -> DataFrame:
    """Explode each sighting into one row per `block` within tolerance, dropping singleton blocks.

    `is_home` marks the block that contains the sighting.
    """
    coordinates = (
        unix_micros("time_observed_at"),
        *cartesian_meters(Coordinates.of_row()),
    )
    sightings = (
        observations.filter(on_globe(Coordinates.of_row()))
        .dropna(subset=[*_SUBJECT, "time_observed_at"])
        .withColumns(dict(zip(_AXES, coordinates)))
    )
    for axis in _AXES:
        first, last = (
            tolerance.interval(axis, _BLOCK_WIDTH, offset) for offset in (-1, 1)
        )
        sightings = sightings.withColumn(
            f"{axis}_block", explode(sequence(first, last))
        )
    block = xxhash64(*_SUBJECT, *(f"{axis}_block" for axis in _AXES))
    own_block = xxhash64(
        *_SUBJECT, *(tolerance.interval(axis, _BLOCK_WIDTH) for axis in _AXES)
    )
    sightings = sightings.select(
        *_SIGHTING, block.alias("block"), (block == own_block).alias("is_home")
    )
    shared_blocks = checkpoint(
        sightings.groupBy("block").count().filter(col("count") > 1)
    )
    candidates = sightings.join(broadcast_if_small(shared_blocks), "block", "left_semi")
    # Repartition by id to spread a skewed block's lookups across all tasks.
    return checkpoint(candidates.repartition("inat_obs_id"))


def _match_coarse_to_fine(
    candidates: DataFrame, tolerance: _MatchTolerance
) -> tuple[DataFrame, DataFrame]:
    """Run `_match_within_blocks` on progressively finer cells.

    Return the resolved matches and the cluster memberships from all passes.
    """
    sightings = candidates
    members = candidates.filter("is_home")
    resolved, memberships = [], []
    # Single-point clusters never straddle the boundary, so the last pass resolves all matches.
    for width in (*_CELL_WIDTHS, None):
        clustered = _assign_clusters(members, tolerance, width)
        matched = _match_within_blocks(
            fan_out(sightings, "inat_obs_id"), clustered, tolerance
        )
        resolved.append(matched.filter(~col("is_on_edge")))
        memberships.append(clustered.select("inat_obs_id", "stack"))
        next_pass_columns = [*_SIGHTING, col("stack").alias("block")]
        sightings = matched.filter("is_on_edge").select(next_pass_columns)
        if sightings.isEmpty():
            break
        blocks = get_distinct_keys(sightings, ["block"])
        members = checkpoint(
            clustered.select(next_pass_columns).join(blocks, "block", "left_semi")
        )
    return union_all(resolved), union_all(memberships)


def _assign_clusters(
    members: DataFrame, tolerance: _MatchTolerance, width: float | None
) -> DataFrame:
    """Add the cluster id `stack`: a hash of the row's grid cell if dense, else of its point."""
    point_key = xxhash64("block", *_AXES)
    if width is None:
        return members.withColumn("stack", point_key)
    cell_key = xxhash64("block", *(tolerance.interval(axis, width) for axis in _AXES))
    with_cells = members.withColumn("cell", cell_key)
    dense_cells = with_cells.groupBy("cell").count().filter(col("count") >= MIN_BURST)
    cluster_id = when(col("count").isNull(), point_key).otherwise(col("cell"))
    return attach(with_cells, dense_cells, ["cell"]).withColumn("stack", cluster_id)


def _match_within_blocks(
    sightings: DataFrame, members: DataFrame, tolerance: _MatchTolerance
) -> DataFrame:
    """Compare each sighting with the clusters in its block whose minimum id is below its own.

    For clusters that are entirely within tolerance and contain no higher id, `matches` is summed
    under a null `stack`. A cluster keeps its own row if it straddles the tolerance boundary
    (`is_on_edge`) or has ids both below and above the sighting's.
    """
    obs_id = col("inat_obs_id")
    last_id = col("last_id")
    clusters = members.groupBy("block", *_SUBJECT, "stack").agg(
        F.min(obs_id).alias("first_id"),
        F.max(obs_id).alias("last_id"),
        count("*").alias("size"),
        *(F.min(axis).alias(f"{axis}_from") for axis in _AXES),
        *(F.max(axis).alias(f"{axis}_to") for axis in _AXES),
    )
    bbox_deltas = {
        axis: (col(f"{axis}_from") - col(axis), col(axis) - col(f"{axis}_to"))
        for axis in _AXES
    }
    min_distances = {
        axis: greatest(*deltas, lit(0)) for axis, deltas in bbox_deltas.items()
    }
    max_distances = {axis: -least(*deltas) for axis, deltas in bbox_deltas.items()}
    unresolved_cluster = when(col("is_on_edge") | (obs_id < last_id), col("stack"))
    match_count = col("size") - (obs_id == last_id).cast("int")
    return checkpoint(
        join_in_tiles(sightings, checkpoint(clusters), ["block", *_SUBJECT])
        .filter((col("first_id") < obs_id) & tolerance.covers(min_distances))
        .withColumn("is_on_edge", ~tolerance.covers(max_distances))
        .groupBy(*_SIGHTING, "is_on_edge", unresolved_cluster.alias("stack"))
        .agg(F.min("first_id").alias("first_id"), F.sum(match_count).alias("matches"))
    )


def _count_earlier_members(interleaved: DataFrame, members: DataFrame) -> DataFrame:
    """Set `matches` to the number of cluster members with a lower id than the sighting."""
    cluster_ids = get_distinct_keys(interleaved, ["stack"])
    member_rows = members.join(cluster_ids, "stack", "left_semi").withColumn(
        "member", lit(1)
    )
    combined = (
        interleaved.drop("matches")
        .withColumn("member", lit(0))
        .unionByName(member_rows, allowMissingColumns=True)
    )
    member_flag = col("member")
    running_counts = with_running_total(
        combined, member_flag, [col("inat_obs_id"), member_flag], ["stack"], "matches"
    )
    return running_counts.filter(member_flag == 0).drop("member")
