"""Recommend taxa an observer has not yet recorded, ranked by frequency in their home area."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from fieldtally.functions.geo import Coordinates, cell_and_neighbours, grid_cell_id
from fieldtally.functions.ordering import desc_nulls_first_keys
from fieldtally.operators.joins import attach
from fieldtally.operators.ranking import dense_rank
from fieldtally.sources.scratch import checkpoint

# Sentinel area id for the global ranking, which uses only the prior. Never collides with a cell id.
_GLOBAL_AREA_ID = 2**62

_USER_TAXON_KEY = ("user_login", "taxon_id")


@dataclass(frozen=True)
class LocalityConfig:
    """Grid resolution and smoothing for recommendations; see `choose_locality`.

    An area is a grid cell and its eight neighbours. Its counts are smoothed with `prior_records`
    pseudocounts from the global taxon distribution to stabilise sparse areas.
    """

    cells_per_degree: int = 32
    prior_records: int = 3_000


def taxon_records(
    observations: DataFrame, locality: LocalityConfig = LocalityConfig()
) -> DataFrame:
    """Return one row per login, taxon and `cell`, with the minimum id in that cell and overall."""
    cell = grid_cell_id(Coordinates.of_row(), locality.cells_per_degree).alias("cell")
    return (
        observations.dropna(subset=_USER_TAXON_KEY)
        .groupBy(*_USER_TAXON_KEY, cell)
        .agg(F.min("inat_obs_id").alias("first_here"))
        .withColumn(
            "first_anywhere",
            F.min("first_here").over(Window.partitionBy(*_USER_TAXON_KEY)),
        )
    )


def select_training_records(records: DataFrame, num_folds: int = 5) -> DataFrame:
    """Return the training split, holding out one in `num_folds` login-taxon pairs for testing."""
    return records.filter(col("first_anywhere") % num_folds != 0)


def recommend_taxa(
    records: DataFrame, top_k: int = 5, locality: LocalityConfig = LocalityConfig()
) -> DataFrame:
    """Return each observer's `top_k` new taxa from `taxon_records` output, with a 1-based `rank`.

    Taxa are ranked once per area. For an observer with n recorded taxa, the best new ones are in
    the top n + `top_k` of either their home area or the global ranking, so the result is exact
    without a cross join of observers and taxa.
    """
    records = checkpoint(records)
    busiest_cell = F.min(when(col("cell").isNotNull(), struct(-col("taxa"), "cell")))
    observers = checkpoint(
        records.groupBy("user_login", "cell")
        .agg(
            count("*").alias("taxa"),
            count_if(col("first_here") == col("first_anywhere")).alias("new_taxa"),
        )
        .groupBy("user_login")
        .agg(busiest_cell["cell"].alias("home"), F.sum("new_taxa").alias("known"))
    )
    areas = array_compact(array("home", lit(_GLOBAL_AREA_ID)))
    candidate_ranks = observers.withColumn("area", explode(areas)).withColumn(
        "place", explode(sequence(lit(1), col("known") + top_k))
    )
    rank_window = Window.partitionBy("user_login").orderBy(desc("score"), "taxon_id")
    return (
        attach(
            candidate_ranks,
            _rank_taxa_by_area(records, locality),
            ["area", "place"],
            "inner",
        )
        .select(*_USER_TAXON_KEY, "score", lit(False).alias("is_known"))
        .union(records.select(*_USER_TAXON_KEY, lit(None), lit(True)))
        .groupBy(*_USER_TAXON_KEY)
        .agg(F.max("score").alias("score"), F.max("is_known").alias("is_known"))
        .filter(~col("is_known"))
        .select("user_login", row_number().over(rank_window).alias("rank"), "taxon_id")
        .filter(col("rank") <= top_k)
    )


def choose_locality(
    observations: DataFrame, candidates: Sequence[LocalityConfig], num_folds: int = 5
) -> LocalityConfig:
    """Return the candidate with the most hits, validating on one in `num_folds` training pairs.

    The test pairs held out by `select_training_records` are not used.
    """
    is_validation = pmod(xxhash64(*_USER_TAXON_KEY), lit(num_folds)) == 0

    def count_hits(locality: LocalityConfig) -> int:
        records = checkpoint(
            select_training_records(taxon_records(observations, locality), num_folds)
        )
        recommendations = recommend_taxa(
            records.filter(~is_validation), locality=locality
        )
        return recommendations.join(
            records.filter(is_validation), list(_USER_TAXON_KEY), "left_semi"
        ).count()

    return max(candidates, key=count_hits)


def _rank_taxa_by_area(records: DataFrame, locality: LocalityConfig) -> DataFrame:
    """Return each area's taxa with their smoothed `score` and 1-based rank (`place`)."""
    prior_per_record = locality.prior_records / max(records.count(), 1)
    priors = records.groupBy("taxon_id").agg(
        (count("*") * prior_per_record).alias("prior")
    )
    local_scores = (
        records.filter(col("cell").isNotNull())
        .groupBy("cell", "taxon_id")
        .count()
        .select(
            explode(cell_and_neighbours(col("cell"))).alias("area"), "taxon_id", "count"
        )
        .groupBy("area", "taxon_id")
        .agg(F.sum("count").alias("count"))
        .join(priors, "taxon_id")
        .select("area", "taxon_id", (col("count") + col("prior")).alias("score"))
    )
    scores = local_scores.union(
        priors.select(lit(_GLOBAL_AREA_ID), "taxon_id", "prior")
    )
    return dense_rank(
        scores, [*desc_nulls_first_keys("score"), col("taxon_id")], ["area"], "place"
    )
