"""Leaderboards built from daily scores, which an external process awards per person and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    desc_nulls_first,
    explode,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from fieldtally.functions.ordering import desc_nulls_first_keys, asc_nulls_last_keys
from fieldtally.functions.points import or_zero, whole_points
from fieldtally.functions.text import format_note
from fieldtally.functions.times import date_range
from fieldtally.operators.joins import attach, broadcast_if_small, fan_out, look_up
from fieldtally.operators.ranking import dense_rank, rank_by_score
from fieldtally.operators.trips import join_trips, filter_by_trip
from fieldtally.sources.scratch import checkpoint

# A daily score may reference a person through any of these columns.
PERSON_COLUMNS = ("roster_id", "student_id", "person_id")

BY_DAY = ("score_date",)


def sum_points(
    daily_scores: DataFrame,
    group_by: Sequence[str] = (),
    person_column: str = "roster_id",
) -> DataFrame:
    """Sum `points` to an integer per person (aliased as `roster_id`) and `group_by` columns.

    The total is null if all points in the group are null.
    """
    return daily_scores.groupBy(*group_by, col(person_column).alias("roster_id")).agg(
        whole_points(F.sum("points")).alias("points")
    )


def join_participants(totals: DataFrame, participants: DataFrame) -> DataFrame:
    """Add `display_name` and `is_adult` to the totals, dropping those with no participant."""
    joined = look_up(participants, "roster_id", totals, "roster_id", "inner")
    return joined.select(*totals.columns, "display_name", "is_adult")


def aggregate_daily_points(
    daily_scores: DataFrame, participants: DataFrame, person_column: str = "roster_id"
) -> DataFrame:
    """Return each participant's unranked point total per day."""
    return join_participants(
        sum_points(daily_scores, BY_DAY, person_column), participants
    )


def aggregate_trip_points(
    daily_scores: DataFrame,
    participants: DataFrame,
    trip_windows: DataFrame,
    trip_key: str,
    person_column: str = "roster_id",
) -> DataFrame:
    """Return each participant's unranked point total for one trip window."""
    trip_scores = filter_by_trip(
        daily_scores, col("score_date"), trip_windows, trip_key
    )
    return join_participants(sum_points(trip_scores, (), person_column), participants)


def rank_students(totals: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add `student_rank` by points, then name. Adults occupy a position but get a null rank."""
    ranked = dense_rank(
        totals,
        [*desc_nulls_first_keys("points"), *asc_nulls_last_keys("display_name")],
        partition_by,
    )
    student_rank = when(~col("is_adult"), col("rank")).alias("student_rank")
    return ranked.select(
        *partition_by, "roster_id", "display_name", "points", student_rank, "is_adult"
    )


def build_scoreboard(totals: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rank and sort for display: latest day first, students by rank, then adults by points."""
    return rank_students(totals, partition_by).orderBy(
        *map(desc_nulls_first, partition_by),
        asc_nulls_last("student_rank"),
        desc_nulls_first("points"),
        asc_nulls_last("display_name"),
        "roster_id",
    )


def build_day_and_trip_boards(
    daily_scores: DataFrame, participants: DataFrame, trip_windows: DataFrame
) -> DataFrame:
    """Rank all daily and trip leaderboards in one pass. The `board` column gives the type."""
    trip_scores = join_trips(daily_scores, col("score_date"), trip_windows)
    daily_totals = sum_points(daily_scores, BY_DAY).withColumn("board", lit("day"))
    trip_totals = sum_points(trip_scores, ["trip_key"]).withColumn("board", lit("trip"))
    totals = join_participants(
        daily_totals.unionByName(trip_totals, allowMissingColumns=True), participants
    )
    return rank_students(totals, ["board", "trip_key", *BY_DAY])


def adult_notes(totals: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Collect the adults' footnotes into one array per leaderboard, by descending points.

    Without `group_by`, the result is always one row, which is null if no adult scored. Each array
    must fit in a single row; `number_adult_notes` returns the same notes for any number of adults.
    """
    sort_keys = [*desc_nulls_first_keys("points"), *asc_nulls_last_keys("display_name")]
    note = format_note(col("display_name"), col("points")).alias("note")
    notes = sort_array(collect_list(struct(*sort_keys, note)))["note"]
    return (
        totals.filter("is_adult")
        .groupBy(*group_by)
        .agg(when(count("*") > 0, notes).alias("adult_notes"))
    )


def number_adult_notes(totals: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return one row per distinct adult footnote, with its `note_no` and count (`copies`)."""
    notes = (
        totals.filter("is_adult")
        .groupBy(*group_by, "display_name", "points")
        .agg(count("*").alias("copies"))
    )
    sort_keys = [*desc_nulls_first_keys("points"), *asc_nulls_last_keys("display_name")]
    note = format_note(col("display_name"), col("points")).alias("note")
    return dense_rank(notes, sort_keys, group_by, "note_no").select(
        *group_by, "note_no", note, "copies"
    )


def explode_scores_by_account(daily_scores: DataFrame) -> DataFrame:
    """Explode each daily score into one row per distinct person ID, aliased as `user_id`.

    This allows an equi-join instead of an OR across three columns, which cannot use a hash join.
    """
    user_id = explode(array_distinct(array(*PERSON_COLUMNS))).alias("user_id")
    return daily_scores.select(user_id, "score_date", "points").filter(
        col("user_id").isNotNull()
    )


def join_account_scores(accounts: DataFrame, daily_scores: DataFrame) -> DataFrame:
    """Join each account's `user_id` to its daily scores, or to one row of nulls if it has none.

    An outer join could not split a skewed key (one person with most of the scores), so unmatched
    accounts are found with an anti join and appended.
    """
    account_ids = accounts.select("user_id")
    scores = explode_scores_by_account(daily_scores)
    unmatched = account_ids.join(
        scores.select("user_id").distinct(), "user_id", "left_anti"
    )
    return attach(scores, account_ids, ["user_id"], "inner").unionByName(
        unmatched, allowMissingColumns=True
    )


def rank_accounts(accounts: DataFrame, daily_scores: DataFrame) -> DataFrame:
    """Add each account's unrounded all-time `total` (0 if it has no points) and its `rank`."""
    totals = (
        explode_scores_by_account(daily_scores)
        .groupBy("user_id")
        .agg(F.sum("points").alias("total"))
    )
    account_totals = accounts.join(totals, "user_id", "left").withColumn(
        "total", or_zero("total")
    )
    return dense_rank(account_totals, desc_nulls_first_keys("total"))


def build_unified_board(accounts: DataFrame, daily_scores: DataFrame) -> DataFrame:
    """Return all accounts with integer scores, ranked by their unrounded totals."""
    columns = ("user_id", "email", "provider")
    total_score = whole_points(col("total")).alias("total_score")
    return rank_accounts(accounts.select(*columns), daily_scores).select(
        *columns, total_score, "rank"
    )


def build_date_spine(daily_scores: DataFrame) -> DataFrame:
    """Return one row per `day` from the earliest score date to the latest."""
    dates = daily_scores.agg(
        date_range(F.min("score_date"), F.max("score_date")).alias("days")
    )
    return dates.select(explode("days").alias("day"))


def aggregate_daily_totals(daily_scores: DataFrame) -> DataFrame:
    """Compute the integer `score` and row count per non-null `day` and `user_id`."""
    return (
        daily_scores.filter(col("score_date").isNotNull())
        .groupBy(col("score_date").alias("day"), col("roster_id").alias("user_id"))
        .agg(
            or_zero(whole_points(F.sum("points"))).alias("score"),
            count("*").alias("observation_count"),
        )
    )


def build_gap_filled_totals(daily_scores: DataFrame) -> DataFrame:
    """Return `aggregate_daily_totals` plus a zero-filled row for each missing day in the range."""
    # Append the missing days to avoid joining the totals on `day`, a low-cardinality key.
    scoring_days = daily_scores.select(col("score_date").alias("day")).distinct()
    missing_days = build_date_spine(daily_scores).join(scoring_days, "day", "left_anti")
    return (
        aggregate_daily_totals(daily_scores)
        .unionByName(missing_days, allowMissingColumns=True)
        .fillna(0, ["score", "observation_count"])
    )


def rank_daily_totals(totals: DataFrame) -> DataFrame:
    """Add `daily_rank` to daily totals. Tied scores share a rank."""
    return rank_by_score(checkpoint(totals), "score", ["day"], "daily_rank")


def build_gap_filled_board(daily_scores: DataFrame) -> DataFrame:
    """Return daily ranks over a continuous date range, latest day first."""
    ranked = rank_daily_totals(build_gap_filled_totals(daily_scores))
    return ranked.orderBy(desc("day"), "daily_rank", "user_id")


def compute_cumulative_standings(daily_scores: DataFrame) -> DataFrame:
    """Compute each person's running total, rank and rank gain per scoring day.

    A person appears on every scoring day from their first score onward.
    """
    scores = daily_scores.dropna(subset=["score_date", "roster_id"])
    # The number of dates bounds the size of this array and of the per-person windows below.
    calendar = scores.agg(sort_array(collect_set("score_date")).alias("days")).select(
        array_size("days").alias("day_count"),
        posexplode("days").alias("day_no", "score_date"),
    )
    calendar = broadcast_if_small(checkpoint(calendar))
    daily_points = (
        scores.groupBy("roster_id", "score_date")
        .agg(or_zero(F.sum("points")).alias("points"))
        .join(calendar, "score_date")
    )
    person_window = Window.partitionBy("roster_id").orderBy("day_no")
    intervals = daily_points.select(
        "roster_id",
        F.sum("points").over(person_window).alias("running_points"),
        col("day_no").alias("since"),
        (coalesce(lead("day_no").over(person_window), "day_count") - 1).alias("until"),
    )
    # Repartition by person before exploding to avoid shuffling the much larger daily output.
    forward_filled = fan_out(checkpoint(intervals), "roster_id").select(
        "roster_id",
        "running_points",
        explode(sequence("since", "until")).alias("day_no"),
    )
    return (
        rank_by_score(forward_filled, "running_points", ["day_no"])
        .withColumn("rank_gain", lag("rank").over(person_window) - col("rank"))
        .join(calendar, "day_no")
        .select("score_date", "roster_id", "running_points", "rank", "rank_gain")
    )
