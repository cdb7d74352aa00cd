"""Leaderboards over observations or their per-observation scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    inline,
    lit,
    min_by,
    posexplode_outer,
    struct,
    unix_date,
    unix_micros,
    when,
)

from fieldtally.functions.ordering import desc_nulls_first_keys, observation_sort_keys
from fieldtally.functions.points import ScoringWeights, or_zero
from fieldtally.functions.times import utc_day
from fieldtally.operators.joins import look_up, union_all
from fieldtally.operators.people import filter_competitors, is_adult
from fieldtally.operators.ranking import dense_rank, rank_by_score
from fieldtally.operators.scope import attributed
from fieldtally.operators.scoring import (
    compute_observer_points,
    points_from_counts,
    aggregate_observer_counts,
)
from fieldtally.schemas import POINT_TOTAL_TYPE
from fieldtally.sources.scratch import checkpoint


def overall_board(rows: DataFrame) -> DataFrame:
    """Aggregate observation count, distinct taxa, and first and last timestamps per login."""
    return rows.groupBy("user_login").agg(
        count("*").alias("obs_count"),
        count_distinct("taxon_id").alias("distinct_taxa"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    )


def daily_board(rows: DataFrame) -> DataFrame:
    """Count observations and distinct taxa per login and UTC day; undated rows share a null day."""
    return rows.groupBy("user_login", utc_day(col("observed_at")).alias("day_utc")).agg(
        count("*").alias("obs_count"), count_distinct("taxon_id").alias("distinct_taxa")
    )


def day_summaries(rows: DataFrame) -> DataFrame:
    """Build the daily leaderboard with each row's `taxa` set and first and last timestamps.

    The size of the collected set is bounded by the number of taxa.
    """
    taxa = collect_set("taxon_id")
    return rows.groupBy("user_login", utc_day(col("observed_at")).alias("day_utc")).agg(
        count("*").alias("obs_count"),
        array_size(taxa).alias("distinct_taxa"),
        taxa.alias("taxa"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    )


def overall_from_days(days: DataFrame) -> DataFrame:
    """Roll up `day_summaries` to the overall leaderboard. One row per login and day limits skew."""
    exploded = days.select("*", posexplode_outer("taxa").alias("place", "taxon_id"))
    return exploded.groupBy("user_login").agg(
        F.sum(when(or_zero("place") == 0, col("obs_count"))).alias("obs_count"),
        count_distinct("taxon_id").alias("distinct_taxa"),
        F.min("first_observed_at").alias("first_observed_at"),
        F.max("last_observed_at").alias("last_observed_at"),
    )


def get_top_observers(board: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` rows of an overall leaderboard by observation count."""
    return board.orderBy(desc("obs_count"), "user_login").limit(limit)


def get_top_daily_rows(board: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top `limit` daily rows by latest day (nulls first), then most observations."""
    order_by = (desc_nulls_first("day_utc"), desc("obs_count"), "user_login")
    return board.orderBy(*order_by).limit(limit)


def points_board(scored: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` logins by total points."""
    totals = compute_observer_points(scored).select(
        "user_login",
        "obs_count",
        col("total_points").cast(POINT_TOTAL_TYPE),
        "distinct_taxa",
    )
    return totals.orderBy(desc("total_points"), "user_login").limit(limit)


def aggregate_run_totals(scores: DataFrame) -> DataFrame:
    """Aggregate stored scores per run and login into counts, total points and the best entry.

    Ties on points are broken by latest `observed_at` (nulls first), then by smallest id.
    """
    recency_key = -unix_micros("observed_at")
    best = F.min(
        struct(*desc_nulls_first_keys("points"), recency_key, "inat_obs_id", "points")
    )
    return scores.groupBy("run_id", "user_login").agg(
        count("*").alias("obs_count"),
        count_distinct("taxon_id").alias("distinct_taxa"),
        F.sum("points").cast(POINT_TOTAL_TYPE).alias("total_points"),
        best["inat_obs_id"].alias("best_obs_id"),
        best["points"].alias("best_points"),
    )


def run_board(scores: DataFrame) -> DataFrame:
    """Return `aggregate_run_totals` with each login's `rank` within its run. Ties share a rank."""
    ranked = rank_by_score(
        checkpoint(aggregate_run_totals(scores)), "total_points", ["run_id"]
    )
    best_columns = ("best_obs_id", "best_points")
    return ranked.select(*ranked.drop(*best_columns).columns, *best_columns)


def rank_by_points(scored: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Rank logins by points within each `group_by` group, computing bonuses per group."""
    return rank_by_score(
        checkpoint(compute_observer_points(scored, group_by)), "total_points", group_by
    )


def build_student_points_board(scored: DataFrame, roster: DataFrame) -> DataFrame:
    """Return one row per competing student, ranked by their login's points. Adults are excluded."""
    students = (
        filter_competitors(roster)
        .filter(~is_adult())
        .select(col("id").alias("roster_id"), "display_name", "inat_login")
    )
    totals = (
        look_up(students, "inat_login", compute_observer_points(scored), "user_login")
        .select("roster_id", "display_name", "obs_count", "total_points")
        .fillna(0, ["obs_count", "total_points"])
    )
    return dense_rank(totals, desc_nulls_first_keys("total_points"))


def compare_rules(
    scored: DataFrame, rules: Mapping[str, ScoringWeights], baseline: str
) -> DataFrame:
    """Rank logins under each scoring rule, with their `rank_gain` over the `baseline` rule."""
    if baseline not in rules:
        raise ValueError(
            f"the baseline {baseline!r} is not among the rules {sorted(rules)}"
        )
    points_per_rule = [
        struct(
            lit(name).alias("rule_name"),
            points_from_counts(weights).alias("total_points"),
        )
        for name, weights in rules.items()
    ]
    observer_counts = checkpoint(aggregate_observer_counts(scored))
    totals = observer_counts.select("user_login", inline(array(points_per_rule)))
    ranked = rank_by_score(totals, "total_points", ["rule_name"])
    baseline_rank = F.max(when(col("rule_name") == baseline, col("rank")))
    rank_gain = baseline_rank.over(Window.partitionBy("user_login")) - col("rank")
    return ranked.select(
        "rule_name", "user_login", "total_points", "rank", rank_gain.alias("rank_gain")
    )


def build_first_finder_board(scored: DataFrame) -> DataFrame:
    """Count each login's distinct taxa, those it recorded first, and those only it recorded."""
    identified = scored.filter(col("taxon_id").isNotNull())
    first_finders = identified.groupBy("taxon_id").agg(
        min_by("user_login", struct(*observation_sort_keys())).alias("user_login"),
        (F.min("user_login") == F.max("user_login")).alias("is_sole"),
    )
    combined = union_all(
        [
            identified.select(
                "user_login", "taxon_id", lit(None).alias("is_sole")
            ).distinct(),
            first_finders,
        ]
    )
    return combined.groupBy("user_login").agg(
        count_if(col("is_sole").isNull()).alias("distinct_taxa"),
        count("is_sole").alias("first_finds"),
        count_if("is_sole").alias("sole_finds"),
    )


def compute_observer_streaks(observations: DataFrame) -> DataFrame:
    """Compute each login's active days, daily streaks and longest streak (earliest on ties)."""
    # Deduplication leaves at most one row per login and day, so window partitions stay small.
    active_days = (
        attributed(observations)
        .filter(col("observed_at").isNotNull())
        .select("user_login", utc_day(col("observed_at")).alias("day"))
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("user_login").orderBy("day"))
    streaks = (
        active_days.withColumn("streak", unix_date("day") - row_number)
        .groupBy("user_login", "streak")
        .agg(count("*").alias("days"), F.min("day").alias("start"))
    )
    return streaks.groupBy("user_login").agg(
        F.sum("days").alias("active_days"),
        count("*").alias("streaks"),
        F.max("days").alias("longest_days"),
        min_by("start", struct(-col("days"), "start")).alias("longest_start"),
    )
