"""Detect observers who repeatedly confirm each other's observations, and the bonuses affected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
)

from fieldtally.functions.points import is_research, or_zero
from fieldtally.operators.graph import connected_components
from fieldtally.operators.joins import attach, with_group_stats
from fieldtally.operators.scope import attributed
from fieldtally.sources.scratch import checkpoint

MIN_CONFIRMATIONS = 3


def find_confirmation_rings(
    observations: DataFrame,
    identifications: DataFrame,
    min_confirmations: int = MIN_CONFIRMATIONS,
) -> DataFrame:
    """Return each ring member with its counts, `ring_size` and `ring_id` (the smallest login).

    A confirmation is another user's non-withdrawn identification matching the taxon of a
    research-grade observation. Two logins are `partners` if each confirms at least
    `min_confirmations` of the other's observations, and a ring is a connected component of the
    partner graph. Of a login's `research_count` observations, `ring_only_count` are confirmed
    exclusively by members of its ring.
    """
    research_obs = attributed(observations).filter(is_research(col("quality_grade")))
    confirmations = checkpoint(_get_confirmations(research_obs, identifications))
    edge_key = least("owner", "confirmer").alias("a"), greatest(
        "owner", "confirmer"
    ).alias("b")
    edges = checkpoint(
        confirmations.groupBy("owner", "confirmer")
        .count()
        .filter(col("count") >= min_confirmations)
        .groupBy(*edge_key)
        .count()
        .filter(col("count") == 2)
    )
    members = checkpoint(
        with_group_stats(
            checkpoint(connected_components(edges)).toDF("user_login", "component"),
            ["component"],
            ring_id=(F.min, col("user_login")),
            ring_size=(F.sum, lit(1)),
        ).drop("component")
    )

    def count_by_login(df: DataFrame, output_column: str) -> DataFrame:
        return df.groupBy("user_login").agg(count("*").alias(output_column))

    endpoints = edges.select(explode(array("a", "b")).alias("user_login"))
    return (
        members.join(count_by_login(endpoints, "partners"), "user_login")
        .join(count_by_login(research_obs, "research_count"), "user_login")
        .join(
            count_by_login(
                _find_ring_only_observations(confirmations, members), "ring_only_count"
            ),
            "user_login",
            "left",
        )
        .withColumn("ring_only_count", or_zero("ring_only_count"))
    )


def _get_confirmations(
    research_obs: DataFrame, identifications: DataFrame
) -> DataFrame:
    """Return one row per observation and `confirmer`, with the observation's `owner`."""
    join_keys = ["inat_obs_id", "taxon_id"]
    current_identifications = (
        identifications.filter(~col("is_current").eqNullSafe(False))
        .select(*join_keys, col("user_login").alias("confirmer"))
        .dropna()
    )
    owners = research_obs.select(*join_keys, col("user_login").alias("owner"))
    return (
        attach(current_identifications, owners, join_keys, "inner")
        .filter(col("confirmer") != col("owner"))
        .drop("taxon_id")
        .distinct()
    )


def _find_ring_only_observations(
    confirmations: DataFrame, members: DataFrame
) -> DataFrame:
    """Return observations confirmed only by their owner's ring, with the owner as `user_login`."""
    rings = members.select("user_login", "ring_id")
    with_owner_ring = checkpoint(
        attach(confirmations, rings.toDF("owner", "own_ring"), ["owner"], "inner")
    )
    return (
        attach(with_owner_ring, rings.toDF("confirmer", "ring_id"), ["confirmer"])
        .groupBy("inat_obs_id", col("owner").alias("user_login"))
        .agg(bool_and(col("ring_id").eqNullSafe(col("own_ring"))).alias("ring_only"))
        .filter("ring_only")
    )
