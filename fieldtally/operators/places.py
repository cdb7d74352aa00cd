"""Spatial aggregation: sampling effort and taxon richness per grid cell, and hotspot regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit, struct, when

from fieldtally.functions.geo import (
    Coordinates,
    cell_and_neighbours,
    grid_index,
    on_globe,
    encode_cell_id,
)
from fieldtally.operators.graph import connected_components
from fieldtally.operators.joins import with_group_stats
from fieldtally.sources.scratch import checkpoint

CELLS_PER_DEGREE = 128
CELL_COLUMNS = ("cell_row", "cell_col")


def with_grid_cells(
    observations: DataFrame, cells_per_degree: float = CELLS_PER_DEGREE
) -> DataFrame:
    """Filter to observations with valid coordinates and add `cell_row` and `cell_col`."""
    position = Coordinates.of_row()
    return observations.filter(on_globe(position)).withColumns(
        {
            name: grid_index(degrees, cells_per_degree)
            for name, degrees in zip(CELL_COLUMNS, position)
        }
    )


def compute_grid_richness(
    observations: DataFrame, cells_per_degree: float = CELLS_PER_DEGREE
) -> DataFrame:
    """Count observations, taxa and observers per non-empty cell and find its most common taxon."""
    gridded = with_grid_cells(observations, cells_per_degree)
    taxon_sort_key = when(
        col("taxon_id").isNotNull(), struct(-col("count"), "taxon_id")
    )
    taxon_stats = (
        gridded.groupBy(*CELL_COLUMNS, "taxon_id")
        .count()
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.sum("count").alias("obs_count"),
            count("taxon_id").alias("distinct_taxa"),
            F.min(taxon_sort_key)["taxon_id"].alias("top_taxon_id"),
        )
    )
    observer_counts = gridded.groupBy(*CELL_COLUMNS).agg(
        count_distinct("user_login").alias("observers")
    )
    return taxon_stats.join(observer_counts, list(CELL_COLUMNS)).select(
        *CELL_COLUMNS, "obs_count", "distinct_taxa", "observers", "top_taxon_id"
    )


def find_hotspot_regions(
    observations: DataFrame,
    cells_per_degree: float = CELLS_PER_DEGREE,
    mean_multiplier: int = 2,
) -> DataFrame:
    """Group adjacent cells with at least `mean_multiplier` times the mean count into regions.

    Each region is identified by its minimum (`cell_row`, `cell_col`).
    """
    gridded = with_grid_cells(observations, cells_per_degree)
    cells = checkpoint(
        gridded.groupBy(*CELL_COLUMNS).agg(count("*").alias("obs_count"))
    )
    [(cell_count, total_obs)] = cells.agg(count("*"), F.sum("obs_count")).collect()
    min_obs_count = -(-mean_multiplier * total_obs // cell_count) if cell_count else 0
    dense_cells = cells.filter(col("obs_count") >= min_obs_count).withColumn(
        "node", encode_cell_id(*map(col, CELL_COLUMNS))
    )
    node = col("node")
    edges = (
        dense_cells.select(
            node.alias("a"), explode(cell_and_neighbours(node)).alias("b")
        )
        .filter(col("a") <= col("b"))
        .join(dense_cells.select(node.alias("b")), "b", "left_semi")
    )
    regions = with_group_stats(
        dense_cells.join(connected_components(edges), "node"),
        ["component"],
        least=(F.min, struct(*CELL_COLUMNS)),
        region_cells=(F.sum, lit(1)),
        region_obs=(F.sum, col("obs_count")),
    )
    return regions.select(
        *CELL_COLUMNS,
        "obs_count",
        col("least.cell_row").alias("region_row"),
        col("least.cell_col").alias("region_col"),
        "region_cells",
        "region_obs",
    )
