"""Tests for size-checked broadcast joins, salted group statistics and upserts."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from fieldtally.operators import joins, upsert
from fieldtally.operators.joins import broadcast_if_small, look_up, with_group_stats
from tests.support import physical_plan, rows, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_broadcasts_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)

    def get_join_plan(text_length):
        right_df = spark.range(10).withColumn("text", repeat(lit("x"), text_length))
        return physical_plan(spark.range(100).join(broadcast_if_small(right_df), "id"))

    assert "Broadcast" in get_join_plan(10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        assert "Broadcast" not in get_join_plan(100)


def test_lookup_splits_skewed_partition_and_does_not_match_null_keys(spark):
    login = when(col("id") % 3 == 0, -1).when(col("id") > 1, col("id"))
    people_df = spark.range(0, 30_000, 1, 8).withColumn("login", login)
    totals_df = people_df.groupBy(col("login").alias("owner")).count()
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        joined_df = look_up(people_df, "login", totals_df, "owner")
        counts = {row.login: row["count"] for row in joined_df.collect()}
        assert "skew=true" in physical_plan(joined_df)
    assert (counts[-1], counts[2], counts[None]) == (10_000, 1, None)


def test_tiled_join_preserves_all_pairs_and_splits_skewed_bucket_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_ROWS", 10)
    bucket = when(col("id") < 100, -1).otherwise(col("id") % 40)
    left_df = spark.range(200).withColumn("bucket", bucket)
    right_df = left_df.toDF("other", "bucket")
    pairs_df = joins.join_in_tiles(left_df, right_df, ["bucket"])
    assert rows(pairs_df) == rows(left_df.join(right_df, "bucket"))
    partition_counts = rows(pairs_df.groupBy(spark_partition_id()).count(), "count")
    assert partition_counts[-1][0] < pairs_df.count() / 3


def test_group_stats_match_window_aggregation(spark):
    team = when(col("id") % 3 == 0, "hot").when(
        col("id") % 3 == 1, F.hex(col("id") % 50)
    )
    df = spark.range(5_000).withColumn("team", team)
    actual_df = with_group_stats(
        df, ["team"], size=(F.sum, lit(1)), least=(F.min, col("id"))
    )
    window = Window.partitionBy("team")
    expected_df = df.select("*", count("*").over(window), F.min("id").over(window))
    assert rows(actual_df) == rows(expected_df)


@pytest.mark.parametrize("max_bytes", [0, 10_000])
def test_upsert_results_match_with_and_without_broadcast(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    stored_df = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", "y")], ["id", "mapped", "own"]
    )
    updates_df = spark.createDataFrame([(2, None), (3, "c")], ["id", "mapped"])
    merged_df = upsert.upsert(stored_df, updates_df, ["id"])
    assert rows(merged_df) == [(1, "a", "x"), (2, None, "y"), (3, "c", None)]
    assert ("Broadcast" in physical_plan(merged_df)) == (max_bytes > 0)
    assert rows(upsert.upsert(merged_df, updates_df, ["id"])) == rows(merged_df)


def test_latest_per_key_treats_nulls_as_lowest(spark):
    values = [(1, None, 9), (1, 5, 1), (1, 5, 2), (2, None, 1), (2, None, 3)]
    df = spark.createDataFrame(values, "id int, version int, arrival int")
    latest_df = upsert.get_latest_per_key(df, ["id"], ["version", "arrival"])
    assert rows(latest_df) == [(1, 5, 2), (2, None, 3)]


def make_skewed_df(spark):
    key = when(col("id") % 3 > 0, col("id"))
    return spark.range(0, 6_000, numPartitions=5).withColumn("key", key)


def test_frequent_key_hashes_are_bounded_and_include_hot_key(spark):
    key_hashes = rows(
        joins.find_frequent_key_hashes(make_skewed_df(spark), ["key"], support=0.1)
    )
    assert len(key_hashes) <= 10
    assert (
        rows(make_skewed_df(spark).filter("id = 0").select(xxhash64("key")))[0]
        in key_hashes
    )


def test_salted_join_preserves_rows_and_spreads_hot_key_across_partitions(spark):
    lookup_df = spark.createDataFrame(
        [(None, "hot"), (1, "one")], "key bigint, value string"
    )
    joined_df = joins.salted_join(make_skewed_df(spark), lookup_df, ["key"], "left")
    value_partitions = rows(joined_df.select("value", spark_partition_id()))
    assert Counter(value for value, _ in value_partitions) == {
        "hot": 2_000,
        "one": 1,
        None: 3_999,
    }
    assert (
        max(
            Counter(
                partition for value, partition in value_partitions if value == "hot"
            ).values()
        )
        < 1_000
    )


def test_broadcast_size_check_includes_nested_values(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    for length, should_fit in ((10, True), (1_000, False)):
        nested_df = spark.sql(
            f"SELECT array(struct(map(1, repeat('x', {length})))) AS value"
        )
        assert joins.fits_broadcast(nested_df) is should_fit
