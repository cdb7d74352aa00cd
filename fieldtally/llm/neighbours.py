"""Exact top-k inner product search using a Voronoi kNN join (based on Lu et al., 2012).

1. Partition the space into cells using pivots from a bounded sample, and assign each data row and
   query to its nearest pivot.
2. Summarise each cell by its size, its radius and a few representative rows near its pivot.
3. Group the queries of neighbouring cells. The representatives give a lower bound on each query's
   top-k scores, and hence a per-group distance from each pivot below which rows can be pruned.
4. Replicate each row only to the groups whose bound it meets. Score each group by matrix
   multiplication in tiles of bounded size, so a skewed cell is split across many tasks.

The sample affects only pruning efficiency. On unclustered vectors little is pruned, and the join
degrades to a block nested loop over all rows and queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from fieldtally.llm import vectors
from fieldtally.llm.arrays import struct_array
from fieldtally.llm.frames import bounded_sample
from fieldtally.operators.joins import fan_out
from fieldtally.sources.scratch import checkpoint

# Limits the broadcast bounds table, which has at most MAX_PIVOTS ** 2 rows.
MAX_PIVOTS = 1_024
SAMPLE_PER_PIVOT = 16

_TILE_KEY = ("group", "query_slice", "row_slice")
_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def find_nearest_neighbours(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    *,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    pivots: int = 128,
    tile_queries: int = 2_048,
    tile_rows: int = 8_192,
) -> DataFrame:
    """Return each query's top `k` rows by inner product as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need an integer id and an integer vector. The row with the query's own id is
    excluded, and ties go to the smaller id. If fewer than `k` other rows exist, all are returned.

    Rows with a null id, vector or vector component are dropped. Duplicate ids are deduplicated by
    keeping the lexicographically smallest vector. Shorter vectors are zero-padded, and scores are
    clamped to 64 bits. Other columns are ignored, and the result is empty if either input is.
    """
    if min(k, pivots, tile_queries, tile_rows) < 1 or pivots > MAX_PIVOTS:
        raise ValueError(f"sizes must be positive, with at most {MAX_PIVOTS} pivots")
    queries, data = (_prepare_vectors(df, id_col, vector_col) for df in (queries, data))
    tiled_queries, tiled_data = route_to_tiles(
        queries, data, k, pivots, tile_queries, tile_rows
    )

    def score_tile(query_tile: pa.Table, data_tile: pa.Table) -> pa.Table:
        inputs = (*_ids_and_matrix(query_tile), *_ids_and_matrix(data_tile))
        matches = (
            vectors.top_scores(*inputs, k) if len(query_tile) and len(data_tile) else []
        )
        columns = np.hstack([np.empty((3, 0), np.int64), *matches])
        return pa.table(list(columns), names=["query_id", "vec_id", "score"])

    left, right = (
        fan_out(df, *_TILE_KEY).groupBy(*_TILE_KEY)
        for df in (tiled_queries, tiled_data)
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        left.cogroup(right)
        .applyInArrow(score_tile, _SCORES_SCHEMA)
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def route_to_tiles(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    pivots: int,
    tile_queries: int,
    tile_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries and data rows, as `id` and `vector`, to each tile that needs them."""
    spark = data.sparkSession
    centres = _fit_pivots_on_sample(data, pivots)
    queries = _assign_cells(queries, centres)
    data = _assign_cells(data, centres)
    cell_to_group, query_slices = _group_cells(
        _cell_stats(queries, len(centres))[0], tile_queries
    )
    sizes, radii = _cell_stats(data, len(centres))
    bounds = _compute_group_bounds(
        queries, _select_cell_representatives(data, k + 1), centres, cell_to_group, k
    )

    candidate_mask = (bounds <= radii) & (sizes > 0)
    row_slices = np.maximum(np.ceil(candidate_mask @ sizes / tile_rows), 1).astype(int)
    slice_counts = {"query_slices": query_slices, "row_slices": row_slices}

    def assign_groups(df: DataFrame, **routes: np.ndarray) -> DataFrame:
        routes |= {
            name: counts[routes["group"]] for name, counts in slice_counts.items()
        }
        return df.join(broadcast(spark.createDataFrame(pa.table(routes))), "cell")

    group, cell = np.nonzero(candidate_mask)
    routed_queries = assign_groups(
        queries, cell=np.arange(len(centres)), group=cell_to_group
    )
    routed_data = assign_groups(
        data, cell=cell, group=group, bound=bounds[candidate_mask]
    )
    candidates = routed_data.filter(col("distance") >= col("bound"))
    return _replicate_across_tiles(
        routed_queries, "query_slice", "row_slice"
    ), _replicate_across_tiles(candidates, "row_slice", "query_slice")


def _replicate_across_tiles(
    df: DataFrame, hash_axis: str, replica_axis: str
) -> DataFrame:
    """Hash-partition rows on one axis and replicate on the other, so each pair shares one tile."""
    return (
        df.withColumn(hash_axis, pmod(xxhash64("id"), f"{hash_axis}s"))
        .withColumn(
            replica_axis, explode(sequence(lit(0), col(f"{replica_axis}s") - 1))
        )
        .select(*_TILE_KEY, "id", "vector")
    )


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    projected = df.select(
        col(id_col).cast("bigint").alias("id"),
        col(vector_col).cast("array<bigint>").alias("vector"),
    )
    valid_rows = projected.filter(col("id").isNotNull() & forall("vector", isnotnull))
    return checkpoint(valid_rows.groupBy("id").agg(F.min("vector").alias("vector")))


def _ids_and_matrix(batch: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch["id"].to_numpy(), vectors.as_matrix(batch["vector"])


def _fit_pivots_on_sample(data: DataFrame, num_pivots: int) -> np.ndarray:
    sample = vectors.as_matrix(
        bounded_sample(data, ["id"], num_pivots * SAMPLE_PER_PIVOT)["vector"]
    )
    return (
        vectors.choose_pivots(sample, num_pivots) if sample.size else np.zeros((1, 0))
    )


def _assign_cells(df: DataFrame, centres: np.ndarray) -> DataFrame:
    @arrow_udf("cell bigint, distance double")
    def find_cell(batch: pa.Array) -> pa.Array:
        cell, distance = vectors.nearest_pivots(vectors.as_matrix(batch), centres)
        return struct_array(cell=cell, distance=distance)

    return checkpoint(
        df.withColumn("at", find_cell("vector")).select("id", "vector", "at.*")
    )


def _cell_stats(df: DataFrame, num_cells: int) -> np.ndarray:
    """Return the row count and radius of each cell."""
    stats = np.zeros((2, num_cells))
    for cell, *values in (
        df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        stats[:, cell] = values
    return stats


def _select_cell_representatives(
    data: DataFrame, per_cell: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split every cell into `per_cell` hash buckets and pick the row nearest the pivot in each."""
    bucket = pmod(xxhash64("id"), lit(per_cell))
    nearest = F.min(struct("distance", "id", "vector")).alias("row")
    return _ids_and_matrix(
        data.groupBy("cell", bucket).agg(nearest).select("row.*").toArrow()
    )


def _group_cells(
    queries_per_cell: np.ndarray, tile_queries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's group and each group's slice count (1 unless a cell overflows a tile).

    Each extra group may require another copy of the data, so cells are packed until a tile is full.
    """
    cell_to_group, group_sizes = [], [0]
    for count in queries_per_cell:
        if count and group_sizes[-1] and group_sizes[-1] + count > tile_queries:
            group_sizes.append(0)
        group_sizes[-1] += count
        cell_to_group.append(len(group_sizes) - 1)
    slice_counts = np.maximum(np.ceil(np.array(group_sizes) / tile_queries), 1).astype(
        int
    )
    return np.array(cell_to_group), slice_counts


def _compute_group_bounds(
    queries: DataFrame,
    representatives: tuple[np.ndarray, np.ndarray],
    centres: np.ndarray,
    cell_to_group: np.ndarray,
    k: int,
) -> np.ndarray:
    """Compute, per group and cell, the distance from the pivot below which rows can be pruned."""
    shape = (cell_to_group.max() + 1, len(centres))

    def compute_partition_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        min_bounds = np.full(shape, np.inf)
        for batch in batches:
            for block in vectors.row_blocks(len(batch), len(representatives[0])):
                query_block = _ids_and_matrix(batch[block])
                query_bounds = vectors.compute_pruning_bounds(
                    *query_block, *representatives, centres, k
                )
                np.minimum.at(
                    min_bounds,
                    cell_to_group[batch[block]["cell"].to_numpy()],
                    query_bounds,
                )
        group, cell = np.nonzero(min_bounds < np.inf)
        yield pa.record_batch(
            [group, cell, min_bounds[group, cell]], names=["group", "cell", "bound"]
        )

    partial_bounds = queries.mapInArrow(
        compute_partition_bounds, "group bigint, cell bigint, bound double"
    )
    group, cell, bound = (
        partial_bounds.groupBy("group", "cell").min("bound").toArrow().columns
    )
    bounds = np.full(shape, np.inf)
    bounds[group.to_numpy(), cell.to_numpy()] = bound.to_numpy()
    return bounds
