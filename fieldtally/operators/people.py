"""Roster filters and login-based matching of people to observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit

from fieldtally.functions.text import normalize_text
from fieldtally.functions.times import utc_day
from fieldtally.operators.graph import connected_components
from fieldtally.operators.joins import attach, union_all, with_group_stats
from fieldtally.operators.scope import attributed
from fieldtally.schemas import POINTS_TYPE

# The `provider` value for identities on the observation service.
SERVICE_PROVIDER = "inat"


def is_adult() -> Column:
    """Return the roster's adult flag, treating null as false (student)."""
    return coalesce("is_adult", lit(False))


def filter_competitors(roster: DataFrame) -> DataFrame:
    """Return the roster members who are not excluded from scoring."""
    return roster.filter(~col("exclude_from_scoring").eqNullSafe(True))


def filter_active_identities(identities: DataFrame) -> DataFrame:
    """Return the observation service identities whose `active` flag is true or null."""
    return identities.filter(
        (col("provider") == SERVICE_PROVIDER) & ~col("active").eqNullSafe(False)
    )


def get_active_participants(roster: DataFrame, identities: DataFrame) -> DataFrame:
    """Join the roster to active identities. A person with two identities appears twice."""
    return roster.join(
        filter_active_identities(identities), col("id") == col("user_id")
    ).select(
        col("id").alias("roster_id"),
        "display_name",
        is_adult().alias("is_adult"),
        col("provider_uid").alias("inat_login"),
    )


def get_entrant_logins(entries: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the distinct roster logins of competitors who appear in the legacy `entries`."""
    entrants = entries.select(col("student_id").alias("id")).distinct()
    return (
        filter_competitors(roster)
        .join(entrants, "id", "left_semi")
        .select("inat_login")
        .distinct()
    )


def filter_by_logins(df: DataFrame, logins: DataFrame) -> DataFrame:
    """Keep rows whose `user_login` exactly matches an `inat_login`, without duplicating any."""
    distinct_logins = (
        logins.select(col("inat_login").alias("user_login")).dropna().distinct()
    )
    return attach(df, distinct_logins, ["user_login"], "inner")


def daily_points(
    scores: DataFrame, roster: DataFrame, identities: DataFrame
) -> DataFrame:
    """Aggregate scored observation counts and points per person and UTC day.

    People who share a login each receive full credit.
    """
    per_login = scores.groupBy(
        "user_login", utc_day(col("observed_at")).alias("score_date")
    ).agg(count("*").alias("obs_count"), F.sum("points").alias("points"))
    roster_logins = (
        get_active_participants(roster, identities)
        .select("roster_id", col("inat_login").alias("user_login"))
        .distinct()
    )
    return (
        per_login.join(roster_logins, "user_login")
        .groupBy("score_date", "roster_id")
        .agg(
            F.sum("obs_count").alias("obs_count"),
            F.sum("points").cast(POINTS_TYPE).alias("points"),
        )
    )


def find_unmatched_observers(
    observations: DataFrame, roster: DataFrame, identities: DataFrame
) -> DataFrame:
    """Find logins with no active identity and suggest roster matches, ignoring case and padding."""
    active_logins = (
        get_active_participants(roster, identities).select("inat_login").distinct()
    )
    unmatched = (
        attributed(observations)
        .groupBy("user_login")
        .agg(count("*").alias("obs_count"))
        .join(active_logins, col("user_login") == col("inat_login"), "left_anti")
    )
    suggestions = (
        _get_normalized_logins(roster, identities)
        .groupBy("login")
        .agg(count("*").alias("candidates"), F.min("id").alias("suggested_roster_id"))
    )
    return (
        unmatched.join(
            suggestions, normalize_text(col("user_login")) == col("login"), "left"
        )
        .drop("login")
        .fillna(0, ["candidates"])
    )


def cluster_identities(
    roster: DataFrame, identities: DataFrame, observations: DataFrame
) -> DataFrame:
    """Cluster people who are transitively connected by shared or renamed logins.

    A rename appears as one service account with two logins. People, logins and accounts are all
    graph nodes, so a shared login adds one edge per person rather than one per pair.
    """
    person_node = concat(lit("person "), "id")
    login_node = concat(lit("login "), "login").alias("b")
    account_node = concat(lit("account "), col("user_id").cast("string"))
    registered_logins = _get_normalized_logins(
        roster, identities.filter(col("provider") == SERVICE_PROVIDER)
    )
    observed_logins = (
        observations.filter(col("user_id") != 0)
        .select("user_id", "user_login")
        .distinct()
        .withColumn("login", normalize_text(col("user_login")))
        .filter(col("login") != "")
    )
    edges = registered_logins.select(person_node.alias("a"), login_node).union(
        observed_logins.select(account_node, login_node)
    )
    person_components = (
        roster.select(col("id").alias("roster_id"), person_node.alias("node"))
        .join(connected_components(edges), "node", "left")
        .select("roster_id", coalesce("component", "node").alias("component"))
    )
    return with_group_stats(
        person_components,
        ["component"],
        cluster_id=(F.min, col("roster_id")),
        cluster_size=(F.sum, lit(1)),
    ).drop("component")


def _get_normalized_logins(roster: DataFrame, identities: DataFrame) -> DataFrame:
    """Return distinct pairs of roster `id` and normalized, non-empty `login` from both tables."""
    roster_logins = roster.select(
        "id", normalize_text(col("inat_login")).alias("login")
    )
    identity_logins = (
        identities.select(
            col("user_id").alias("id"),
            normalize_text(col("provider_uid")).alias("login"),
        )
        .distinct()
        .join(roster, "id", "left_semi")
    )
    return (
        union_all([roster_logins, identity_logins])
        .filter(col("login") != "")
        .distinct()
    )
