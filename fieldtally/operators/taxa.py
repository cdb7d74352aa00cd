"""Reports on observed taxa: checklists, rollups, accumulation curves and field values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    array_prepend,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    grouping_id,
    lag,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    row_number,
    struct,
    transform,
    when,
)

from fieldtally.functions.json_text import parse_json, parse_object, extract_text_fields
from fieldtally.functions.points import is_research
from fieldtally.functions.text import normalize_text
from fieldtally.functions.times import utc_day
from fieldtally.operators.graph import transitive_closure
from fieldtally.operators.joins import fan_out, look_up
from fieldtally.operators.trips import join_trips, explode_trip_days
from fieldtally.schemas import RANK_COLUMNS


def get_observer_taxa(observations: DataFrame) -> DataFrame:
    """Return the distinct non-null (`user_login`, `taxon_id`) pairs."""
    return observations.select("user_login", "taxon_id").dropna().distinct()


def build_checklist(observations: DataFrame) -> DataFrame:
    """Return each observed taxon with its latest name, counts, and first and last observed time."""
    identified = observations.filter(col("taxon_id").isNotNull())
    latest_names = (
        identified.filter(col("taxon_name").isNotNull())
        .groupBy("taxon_id")
        .agg(
            max_by("taxon_name", struct("updated_at", "inat_obs_id")).alias(
                "taxon_name"
            )
        )
    )
    counts = identified.groupBy("taxon_id").agg(
        count("*").alias("obs_count"),
        count_if(is_research(col("quality_grade"))).alias("research_count"),
        F.count_distinct("user_login").alias("observers"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    )
    return counts.join(latest_names, "taxon_id", "left").select(
        "taxon_id", "taxon_name", *counts.columns[1:]
    )


def build_taxonomy_rollup(observations: DataFrame) -> DataFrame:
    """Roll up counts at each taxonomy `depth`, from the grand total (0) down to genus (6).

    A rollup with two distinct counts would expand every observation into 21 rows. Instead, each
    distinct value is counted only at its first occurrence in a group, making the counts additive.
    """
    depth = len(RANK_COLUMNS) - bit_count(grouping_id())
    first_occurrences = _count_first_occurrences(observations, "taxon_id").union(
        _count_first_occurrences(observations, "user_login")
    )

    def count_distinct(column: str) -> Column:
        matches_column = col("counted") == column
        counts_by_depth = [
            F.sum(
                when(
                    matches_column & (col("new_from") <= level), col("values")
                ).otherwise(0)
            )
            for level in range(len(RANK_COLUMNS) + 1)
        ]
        return array(counts_by_depth)[depth]

    aggregates = {
        "obs_count": F.sum(when(col("counted") == "taxon_id", col("rows"))),
        "distinct_taxa": count_distinct("taxon_id"),
        "observers": count_distinct("user_login"),
    }
    return (
        first_occurrences.rollup(*RANK_COLUMNS)
        .agg(
            depth.alias("depth"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select("depth", *RANK_COLUMNS, *aggregates)
    )


def _count_first_occurrences(observations: DataFrame, column: str) -> DataFrame:
    """Count the first occurrences of `column` values per taxonomy path and `new_from` depth.

    Each value's paths are sorted, and `new_from` is the first depth at which a path differs from
    the previous one. From that depth down, the row is the value's first occurrence in its group.
    A value has at most one row per path, so the taxonomy size bounds each window partition.
    """
    path_window = Window.partitionBy(column).orderBy(*RANK_COLUMNS)
    new_from = when(row_number().over(path_window) == 1, 0)
    for depth, name in enumerate(RANK_COLUMNS, 1):
        new_from = new_from.when(
            ~lag(name).over(path_window).eqNullSafe(col(name)), depth
        )
    return (
        observations.groupBy(*RANK_COLUMNS, column)
        .count()
        .withColumns({"new_from": new_from, "counted": lit(column)})
        .groupBy(*RANK_COLUMNS, "new_from", "counted")
        .agg(F.sum("count").alias("rows"), count(column).alias("values"))
    )


def compute_accumulation_curves(
    observations: DataFrame, trip_windows: DataFrame
) -> DataFrame:
    """Count observations, new taxa and cumulative taxa for each day of each trip."""
    day = col("day")
    taxon_counts = observations.groupBy(
        utc_day(col("observed_at")).alias("day"), "taxon_id"
    ).count()
    daily_counts = taxon_counts.groupBy("day").agg(F.sum("count").alias("obs_count"))
    new_taxa = (
        join_trips(taxon_counts, day, trip_windows)
        .groupBy("trip_key", "taxon_id")
        .agg(F.min(day).alias("day"))
        .groupBy("trip_key", "day")
        .agg(count("taxon_id").alias("new_taxa"))
    )
    running_total = F.sum("new_taxa").over(
        Window.partitionBy("trip_key").orderBy("day")
    )
    return (
        explode_trip_days(trip_windows)
        .join(daily_counts, "day", "left")
        .join(new_taxa, ["trip_key", "day"], "left")
        .fillna(0, ["obs_count", "new_taxa"])
        .select(
            "trip_key",
            "day",
            "obs_count",
            "new_taxa",
            running_total.alias("cumulative_taxa"),
        )
    )


def extract_parent_links(documents: DataFrame) -> DataFrame:
    """Extract parent (`source`) to child (`target`) edges from the lineage in each `raw_json`."""
    fields = {"taxon": "struct<id:bigint,ancestors:array<struct<id:bigint>>>"}
    ancestors = coalesce("taxon.ancestors.id", array())
    lineage = array_compact(array_append(ancestors, col("taxon.id")))
    return (
        documents.filter(col("raw_json") != "{}")
        .select(parse_object(col("raw_json"), fields)["taxon"].alias("taxon"))
        .select(lineage.alias("lineage"))
        .distinct()
        .select("lineage", posexplode_outer("lineage").alias("step", "target"))
        .filter(col("step") > 0)
        .select(get("lineage", col("step") - 1).alias("source"), "target")
    )


def build_leaf_taxa_board(observations: DataFrame, edges: DataFrame) -> DataFrame:
    """Count each observer's distinct taxa and leaf taxa (not ancestors of their other taxa)."""
    # Only observed ancestors matter. Their number per taxon is bounded by the taxonomy's depth.
    observed_taxa = observations.select(col("taxon_id").alias("source")).distinct()
    ancestors = (
        transitive_closure(edges)
        .join(observed_taxa, "source", "left_semi")
        .groupBy("target")
        .agg(collect_list("source").alias("above"))
    )
    self_and_ancestors = array_prepend(coalesce("above", array()), col("taxon_id"))
    # Repartition by login (at most one row per taxon) first to avoid shuffling the exploded rows.
    return (
        look_up(get_observer_taxa(observations), "taxon_id", ancestors, "target")
        .transform(fan_out, "user_login")
        .select("user_login", posexplode(self_and_ancestors).alias("pos", "taxon_id"))
        .groupBy("user_login", "taxon_id")
        .agg((F.min("pos") == 0).alias("counts"), (F.max("pos") == 0).alias("is_leaf"))
        .groupBy("user_login")
        .agg(
            count_if("counts").alias("distinct_taxa"),
            count_if("is_leaf").alias("leaf_taxa"),
        )
    )


def field_values(observations: DataFrame) -> DataFrame:
    """Count uses of each free-form field and value, ignoring case and surrounding whitespace."""
    ofvs = col("ofvs")
    elements = coalesce(
        parse_json(ofvs, "array<struct<name:string,value:string>>"),
        # Fall back to parsing elements individually if any of them is not a JSON object.
        transform(
            parse_json(ofvs, "array<string>"),
            lambda e: extract_text_fields(e, "name", "value"),
        ),
    )

    def normalize_field(element: Column) -> Column:
        return struct(
            *(
                normalize_text(element[key]).alias(f"field_{key}")
                for key in ("name", "value")
            )
        )

    is_first_occurrence = array_position("fields", col("field")) == col("pos") + 1
    observer_counts = (
        observations.filter(ofvs != "[]")
        .select("user_login", transform(elements, normalize_field).alias("fields"))
        .select(
            "user_login", "fields", posexplode_outer("fields").alias("pos", "field")
        )
        .filter(col("field.field_name").isNotNull())
        .groupBy("field.field_name", "field.field_value", "user_login")
        .agg(count("*").alias("uses"), count_if(is_first_occurrence).alias("obs_count"))
    )
    return observer_counts.groupBy("field_name", "field_value").agg(
        F.sum("uses").alias("uses"),
        F.sum("obs_count").alias("obs_count"),
        count("user_login").alias("observers"),
    )
