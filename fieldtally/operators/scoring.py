"""Observation scoring.

An observation earns a point, a bonus if it is research grade, and a bonus if it is its observer's
first of that taxon. All unidentified observations count as one taxon. These functions expect
in-scope rows (`scope.scored_rows`), so "first" means first within the contest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    lit,
    min_by,
    struct,
    when,
)

from fieldtally.functions.ordering import observation_sort_keys
from fieldtally.functions.points import (
    DEFAULT_WEIGHTS,
    ScoringWeights,
    is_research,
    or_zero,
)
from fieldtally.operators.ranking import dense_rank
from fieldtally.schemas import POINTS_TYPE

# Grouping key for the first-of-taxon bonus, which is awarded once per group.
BONUS_GROUP = ("user_login", "taxon_id")
# Observation columns that affect the score.
SCORING_COLUMNS = (
    "inat_obs_id",
    *BONUS_GROUP,
    "observed_at",
    "created_at",
    "latitude",
    "longitude",
    "quality_grade",
)


def score_observations(
    scored: DataFrame, weights: ScoringWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the `points` for each observation, with its login, id, taxon and timestamp.

    First-of-taxon observations are found by aggregation and joined back on the unique id, so
    neither step suffers from skew when one observer accounts for most of the table.
    """
    first_obs_id = min_by("inat_obs_id", struct(*observation_sort_keys()))
    first_observations = (
        scored.groupBy(*BONUS_GROUP)
        .agg(first_obs_id.alias("inat_obs_id"))
        .select("inat_obs_id", lit(1).alias("is_first"))
    )
    research_flag = is_research(col("quality_grade")).cast("int")
    points = weights.total(lit(1), research_flag, or_zero("is_first"))
    return scored.join(first_observations, "inat_obs_id", "left").select(
        "user_login",
        "inat_obs_id",
        "taxon_id",
        points.cast(POINTS_TYPE).alias("points"),
        "observed_at",
    )


def number_sightings(scored: DataFrame) -> DataFrame:
    """Number each observer's sightings of a taxon in `sighting_no`; number 1 earns the bonus."""
    sightings = scored.select("inat_obs_id", *BONUS_GROUP, "observed_at", "created_at")
    return dense_rank(sightings, observation_sort_keys(), BONUS_GROUP, "sighting_no")


def aggregate_observer_counts(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the counts used to compute points, grouped by `group_cols` and login.

    Totals depend only on the number of `firsts`, not on which observation was first, so no sort
    is needed.
    """
    per_taxon = scored.groupBy(*group_cols, *BONUS_GROUP).agg(
        count("*").alias("obs_count"),
        count_if(is_research(col("quality_grade"))).alias("research_count"),
    )
    return per_taxon.groupBy(*group_cols, "user_login").agg(
        F.sum("obs_count").alias("obs_count"),
        F.sum("research_count").alias("research_count"),
        count("*").alias("firsts"),
        count("taxon_id").alias("distinct_taxa"),
    )


def points_from_counts(weights: ScoringWeights = DEFAULT_WEIGHTS) -> Column:
    """Compute the integer point total for a row of `aggregate_observer_counts`."""
    return weights.total(col("obs_count"), col("research_count"), col("firsts"))


def compute_observer_points(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `obs_count`, `distinct_taxa` and `total_points` per login with default weights."""
    return aggregate_observer_counts(scored, group_cols).select(
        *group_cols,
        "user_login",
        "obs_count",
        "distinct_taxa",
        points_from_counts().alias("total_points"),
    )


def get_top_entries(scores: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` observations by points. Ties sort undated first, then newest."""
    sort_exprs = (desc("points"), desc_nulls_first("observed_at"), "inat_obs_id")
    return scores.orderBy(*sort_exprs).limit(limit)


def diff_scores(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return observations whose score was `added`, `removed` or `changed` between two snapshots."""

    def select_with_prefix(scores: DataFrame, prefix: str) -> DataFrame:
        return scores.select(
            "inat_obs_id",
            col("user_login").alias(f"{prefix}_login"),
            col("points").cast("int").alias(f"{prefix}_points"),
        )

    old_login = col("old_login")
    new_login = col("new_login")
    change_type = (
        when(old_login.isNull(), "added")
        .when(new_login.isNull(), "removed")
        .when(
            (old_login != new_login) | (col("old_points") != col("new_points")),
            "changed",
        )
    )
    return (
        select_with_prefix(old_scores, "old")
        .join(select_with_prefix(new_scores, "new"), "inat_obs_id", "full")
        .withColumn("change_type", change_type)
        .filter(col("change_type").isNotNull())
        .select(
            "inat_obs_id",
            "change_type",
            old_login,
            new_login,
            "old_points",
            "new_points",
        )
    )
