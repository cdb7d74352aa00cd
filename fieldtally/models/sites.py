"""Cluster coordinates into the main field sites using k-means with planar distance in degrees."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    floor,
    get,
    lit,
    var_pop,
)

from fieldtally.functions.geo import Coordinates
from fieldtally.sources.scratch import checkpoint

Site = tuple[float, float]

# Caps on grid cell width: in degrees, and as a fraction of the positions' standard deviation.
_MAX_CELL_DEGREES = 0.002
_CELL_SHARE_OF_SPREAD = 0.01
# Skip further restarts once a run leaves at most this fraction of the variance unexplained.
_GOOD_FIT = 0.05
_MAX_STARTS = 5
_MAX_ITERATIONS = 300
# A centroid has converged once it is within this many degrees of the mean of its observations.
_CONVERGENCE_TOLERANCE_DEGREES = 0.002


def fit_sites(positions: DataFrame, max_sites: int = 12) -> list[Site]:
    """Fit up to `max_sites` (latitude, longitude) centroids to rows with valid coordinates.

    K-means runs on the weighted means of small grid cells, whose number depends on the area rather
    than the row count. The centroids are then refined on the full data, usually in one pass.
    """
    sites = _fit_to_cells(positions, max_sites)
    while True:
        per_site = (
            assign_sites(positions, sites)
            .groupBy("site_id")
            .avg("latitude", "longitude")
        )
        means = {site_id: (lat, lon) for site_id, lat, lon in per_site.collect()}
        if all(
            math.dist(sites[site_id], mean) <= _CONVERGENCE_TOLERANCE_DEGREES
            for site_id, mean in means.items()
        ):
            return sites
        sites = sorted(means.values())


def assign_sites(positions: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Add the `site_id`, `site_latitude` and `site_longitude` of each row's nearest site."""
    latitude, longitude = Coordinates.of_row()
    squared_distances = [
        (latitude - lat) ** 2 + (longitude - lon) ** 2 for lat, lon in sites
    ]
    nearest_index = array_position("distances", array_min("distances")) - 1
    coordinates = {
        name: get(lit([site[axis] for site in sites]).cast("array<double>"), "site_id")
        for axis, name in enumerate(("site_latitude", "site_longitude"))
    }
    return (
        positions.withColumn(
            "distances", array(squared_distances).cast("array<double>")
        )
        .withColumn("site_id", nearest_index.cast("int"))
        .withColumns(coordinates)
        .drop("distances")
    )


def _fit_to_cells(positions: DataFrame, max_sites: int) -> list[Site]:
    latitude, longitude = Coordinates.of_row()
    [(count, variance)] = positions.agg(
        F.count("*"), var_pop(latitude) + var_pop(longitude)
    ).collect()
    if not count:
        return []
    cell_width = min(
        _MAX_CELL_DEGREES, max(_CELL_SHARE_OF_SPREAD * math.sqrt(variance), 1e-12)
    )
    cells = checkpoint(
        positions.groupBy(floor(latitude / cell_width), floor(longitude / cell_width))
        .agg(
            array(avg(latitude), avg(longitude)).alias("mean"),
            F.count("*").alias("weight"),
        )
        .select(array_to_vector("mean").alias("features"), "weight")
    )
    first_cells = cells.take(max_sites + 1)
    if len(first_cells) <= max_sites:
        return sorted(tuple(cell.features.toArray().tolist()) for cell in first_cells)
    runs = []
    for seed in range(_MAX_STARTS):
        kmeans = KMeans(k=max_sites, weightCol="weight", seed=seed)
        model = kmeans.setMaxIter(_MAX_ITERATIONS).setTol(cell_width / 2).fit(cells)
        centroids = sorted(
            tuple(centroid.tolist()) for centroid in model.clusterCenters()
        )
        runs.append((model.summary.trainingCost, centroids))
        if min(runs)[0] <= _GOOD_FIT * variance * count:
            break
    return min(runs)[1]
