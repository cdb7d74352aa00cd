"""Legacy scoring scheme: one entry per student and run, with a total and a JSON breakdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    assert_true,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    desc_nulls_first,
    greatest,
    isnull,
    least,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from fieldtally.functions.json_text import extract_text_fields
from fieldtally.functions.ordering import observation_sort_keys
from fieldtally.functions.points import DEFAULT_WEIGHTS, is_research, or_zero
from fieldtally.functions.times import utc_day
from fieldtally.operators.joins import look_up
from fieldtally.operators.people import filter_active_identities, filter_competitors
from fieldtally.operators.runs import run_id_literal
from fieldtally.operators.scope import attributed
from fieldtally.operators.scoring import compute_observer_points
from fieldtally.schemas import POINT_TOTAL_TYPE, POINTS_TYPE

# Breakdown keys that count observations by quality grade, and the data types of all keys.
GRADE_KEYS = ("D", "O", "U", "RG")
BREAKDOWN_TYPES = {
    **dict.fromkeys(GRADE_KEYS, "bigint"),
    "novelty_sum": "decimal(28,12)",
    "rarity_sum": "decimal(28,12)",
    "assists_count": "bigint",
}

_MALFORMED_NUMBER_ERROR = "breakdown_json holds a malformed number"


def parse_breakdowns(entries: DataFrame) -> DataFrame:
    """Replace `breakdown_json` with one typed column per key, using null for missing keys.

    Fails the job if a value cannot be cast to its key's numeric type.
    """
    is_valid = assert_true(isnull("malformed"), _MALFORMED_NUMBER_ERROR).isNull()
    return _parse_breakdown_columns(entries).filter(is_valid).drop("malformed")


def aggregate_student_totals(entries: DataFrame) -> DataFrame:
    """The summed points and breakdown of each `student_id`. A malformed number fails the job."""
    is_valid = assert_true(
        col("malformed_entries") == 0, _MALFORMED_NUMBER_ERROR
    ).isNull()
    return _sum_by_student(entries).filter(is_valid).drop("malformed_entries")


def join_roster(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Join the roster on `student_id`, dropping rows for unknown students."""
    return df.join(roster.withColumnRenamed("id", "student_id"), "student_id")


def aggregate_breakdowns_by_login(entries: DataFrame, roster: DataFrame) -> DataFrame:
    """The totals of competing people per roster login and name. A malformed number fails."""
    return (
        join_roster(_sum_by_student(entries), filter_competitors(roster))
        .groupBy(col("inat_login").alias("user_login"), "display_name")
        .agg(*_board_sum_exprs(), bool_or("is_adult").alias("is_adult"))
    )


def aggregate_breakdowns_by_identity(
    entries: DataFrame, roster: DataFrame, identities: DataFrame
) -> DataFrame:
    """Aggregate totals by active identity and name, counting each entry once per identity row.

    Both sides are pre-aggregated and then multiplied to avoid a many-to-many join on duplicates.
    """
    login_counts = (
        filter_active_identities(identities)
        .groupBy(
            col("user_id").alias("student_id"), col("provider_uid").alias("inat_login")
        )
        .agg(count("*").alias("repeats"))
    )
    totals = join_roster(_sum_by_student(entries), roster.select("id", "display_name"))
    return (
        look_up(login_counts, "student_id", totals, "student_id", "inner")
        .groupBy("inat_login", "display_name")
        .agg(*_board_sum_exprs(col("repeats")))
    )


def sort_by_total_points(breakdowns: DataFrame, login_column: str) -> DataFrame:
    """Sort breakdown rows by total points descending (nulls first), then by login and name."""
    return breakdowns.orderBy(
        desc_nulls_first("total_points"),
        asc_nulls_last(login_column),
        asc_nulls_last("display_name"),
    )


def summarize_by_adult_status(breakdowns: DataFrame) -> DataFrame:
    """Count breakdown rows and sum their points by `is_adult` (adult, student or unknown)."""
    return breakdowns.groupBy("is_adult").agg(
        count("*").alias("people"), F.sum("total_points").alias("total_points")
    )


def compare_runs(
    entries: DataFrame, latest_id: str | None, previous_id: str | None
) -> DataFrame:
    """Return each student's totals in two runs, with delta and status. Either run may be missing."""
    score_run_id = col("score_run_id")

    def sum_run_points(run_id: str | None) -> Column:
        points = when(score_run_id == run_id_literal(run_id), or_zero("total_points"))
        return F.sum(points).cast(POINT_TOTAL_TYPE)

    delta = or_zero("latest_points") - or_zero("previous_points")
    status = (
        when(col("previous_points").isNull(), "new")
        .when(col("latest_points").isNull(), "dropped")
        .when(delta > 0, "up")
        .when(delta < 0, "down")
        .otherwise("same")
    )
    return (
        entries.filter(
            score_run_id.isin(run_id_literal(latest_id), run_id_literal(previous_id))
        )
        .filter(col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(
            sum_run_points(previous_id).alias("previous_points"),
            sum_run_points(latest_id).alias("latest_points"),
        )
        .withColumns({"delta": delta, "status": status})
    )


def reconcile_points(
    roster: DataFrame,
    entries: DataFrame,
    daily_scores: DataFrame,
    scored_observations: DataFrame,
) -> DataFrame:
    """Return each person's points under the three scoring schemes and their `spread` (max - min)."""
    legacy_totals = entries.groupBy(col("student_id").alias("roster_id")).agg(
        F.sum("total_points").alias("legacy_points")
    )
    daily_totals = daily_scores.groupBy("roster_id").agg(
        F.sum("points").alias("daily_points")
    )
    observation_totals = compute_observer_points(scored_observations).select(
        "user_login", col("total_points").alias("observation_points")
    )
    point_columns = ("legacy_points", "daily_points", "observation_points")
    return (
        roster.select(col("id").alias("roster_id"), "inat_login")
        .transform(look_up, "inat_login", observation_totals, "user_login")
        .join(legacy_totals, "roster_id", "left")
        .join(daily_totals, "roster_id", "left")
        .select(
            "roster_id",
            *(
                or_zero(name).cast(POINT_TOTAL_TYPE).alias(name)
                for name in point_columns
            ),
        )
        .withColumn("spread", greatest(*point_columns) - least(*point_columns))
    )


def derive_entries(
    observations: DataFrame, roster: DataFrame, run_id: str | None
) -> DataFrame:
    """Derive a legacy entry for each competitor from their login's observations.

    - `RG`, `O` and `D` count research-grade, open (`needs_id`) and casual observations. `U` counts
      all other grades.
    - `novelty_sum` sums 1 / (1 + days since the taxon's first observation) over the person's taxa.
    - `rarity_sum` sums 1 / (number of observers of the taxon) over the person's taxa.
    - `assists_count` counts the person's research-grade taxa that someone else observed first.

    `total_points` is the standard observation points plus these three bonuses. Returns no rows if
    `run_id` is None.
    """
    breakdown_columns = [
        or_zero(key).cast(POINTS_TYPE if key.endswith("_sum") else "bigint").alias(key)
        for key in BREAKDOWN_TYPES
    ]
    bonuses = col("novelty_sum") + col("rarity_sum") + col("assists_count")
    return (
        filter_competitors(roster)
        .filter(run_id_literal(run_id).isNotNull())
        .transform(
            look_up, "inat_login", _compute_login_breakdowns(observations), "user_login"
        )
        .select("id", "base_points", *breakdown_columns)
        .select(
            run_id_literal(run_id).alias("score_run_id"),
            col("id").alias("student_id"),
            (or_zero("base_points") + bonuses).cast(POINTS_TYPE).alias("total_points"),
            sum(map(col, GRADE_KEYS)).alias("obs_count"),
            *BREAKDOWN_TYPES,
            to_json(struct(*BREAKDOWN_TYPES)).alias("breakdown_json"),
        )
    )


def _parse_breakdown_columns(entries: DataFrame) -> DataFrame:
    """Parse the breakdown into typed columns, with the first uncastable value in `malformed`."""
    raw_values = {key: col("fields")[key] for key in BREAKDOWN_TYPES}
    typed_values = {
        key: raw_values[key].try_cast(dtype) for key, dtype in BREAKDOWN_TYPES.items()
    }
    malformed = coalesce(
        *(when(typed_values[key].isNull(), raw_values[key]) for key in raw_values)
    )
    return (
        entries.withColumn(
            "fields", extract_text_fields(col("breakdown_json"), *BREAKDOWN_TYPES)
        )
        .withColumns({**typed_values, "malformed": malformed})
        .drop("fields", "breakdown_json")
    )


def _sum_by_student(entries: DataFrame) -> DataFrame:
    """Sum entries per student and count `malformed_entries`, which the caller must check."""
    metrics = {
        "obs_count": sum(map(or_zero, GRADE_KEYS)),
        **{key: or_zero(key) for key in BREAKDOWN_TYPES if key not in GRADE_KEYS},
    }
    return (
        _parse_breakdown_columns(entries)
        .groupBy("student_id")
        .agg(
            F.sum("total_points").alias("total_points"),
            *(F.sum(value).alias(name) for name, value in metrics.items()),
            count("malformed").alias("malformed_entries"),
        )
    )


def _compute_login_breakdowns(observations: DataFrame) -> DataFrame:
    grade = col("quality_grade")
    login_taxon_stats = (
        attributed(observations)
        .groupBy("user_login", "taxon_id")
        .agg(
            count("*").alias("rows"),
            count_if(grade == "casual").alias("D"),
            count_if(grade == "needs_id").alias("O"),
            count_if(is_research(grade)).alias("RG"),
            F.min(struct(*observation_sort_keys())).alias("own_first"),
        )
    )
    taxon_stats = login_taxon_stats.groupBy("taxon_id").agg(
        count("*").alias("observers"), F.min("own_first").alias("first")
    )
    # Unidentified observations have no match in this join, so they earn none of the three bonuses.
    joined = look_up(login_taxon_stats, "taxon_id", taxon_stats, "taxon_id")
    days_since_first = date_diff(
        utc_day(col("own_first.observed_at")), utc_day(col("first.observed_at"))
    )
    is_assist = (col("own_first.inat_obs_id") != col("first.inat_obs_id")) & (
        col("RG") > 0
    )
    return joined.groupBy("user_login").agg(
        *(F.sum(key).alias(key) for key in ("D", "O", "RG")),
        F.sum(col("rows") - col("D") - col("O") - col("RG")).alias("U"),
        F.sum((1 / (1 + days_since_first)).cast("decimal(13,12)")).alias("novelty_sum"),
        F.sum((1 / col("observers")).cast("decimal(13,12)")).alias("rarity_sum"),
        F.sum(is_assist.cast("int")).alias("assists_count"),
        DEFAULT_WEIGHTS.total(F.sum("rows"), F.sum("RG"), count("*")).alias(
            "base_points"
        ),
    )


def _board_sum_exprs(multiplier: Column | int = 1) -> list[Column]:
    """Build the leaderboard sum expressions. Only malformed entries included in a row raise."""

    def weighted_sum(name: str) -> Column:
        return F.sum(col(name) * multiplier)

    error = raise_error(lit("breakdown_json holds a malformed number"))

    def sum_or_raise(name: str) -> Column:
        return when(F.sum("malformed_entries") > 0, error).otherwise(weighted_sum(name))

    return [
        weighted_sum("total_points").cast(POINT_TOTAL_TYPE).alias("total_points"),
        sum_or_raise("obs_count").alias("obs_count"),
        sum_or_raise("novelty_sum").cast(POINT_TOTAL_TYPE).alias("novelty_sum"),
        sum_or_raise("rarity_sum").cast(POINT_TOTAL_TYPE).alias("rarity_sum"),
        sum_or_raise("assists_count").alias("assists_count"),
    ]
