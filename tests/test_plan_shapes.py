"""Tests for the physical plan properties that jobs need in order to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from fieldtally.jobs.scoring import compute_scores, read_run_scores
from fieldtally.operators.upsert import upsert
from fieldtally.plans import (
    boards,
    exports,
    ingest,
    inputs,
    legacy,
    pages,
    scoring,
    standings,
)
from fieldtally.schemas import ACCOUNTS, DAILY_SCORES, OBSERVATION_PAGES
from fieldtally.sources.warehouse import Warehouse
from tests.support import (
    document,
    page,
    physical_plan,
    rows,
    settings,
    count_shuffled_rows,
)


@pytest.fixture
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


def grep_physical_plan(label: str, df) -> str:
    return "\n".join(re.findall(rf"{label}: .*", physical_plan(df)))


def test_scoring_pushes_down_range_filters_and_prunes_columns(spark, folder):
    scores_df = scoring.observation_points(spark, folder)
    pushed_filters = grep_physical_plan("PushedFilters", scores_df)
    for column in ("observed_at", "latitude", "longitude"):
        assert f"GreaterThanOrEqual({column}," in pushed_filters
        assert f"LessThanOrEqual({column}," in pushed_filters
    assert "raw_json" not in grep_physical_plan("ReadSchema", scores_df)
    assert "Window" not in physical_plan(scores_df)


def test_table_scan_prunes_columns_and_applies_limit(spark, folder):
    scan_df = exports.table_scan(spark, folder, ["taxon_id"], limit=5)
    assert (
        grep_physical_plan("ReadSchema", scan_df)
        == "ReadSchema: struct<taxon_id:bigint>"
    )
    assert scan_df.count() == 5


def test_points_board_uses_top_k_without_a_join(spark, folder):
    plan = physical_plan(boards.points_board(spark, folder))
    assert "TakeOrderedAndProject" in plan
    assert "Join" not in plan


def test_reads_only_the_requested_run(spark, folder):
    board_df = legacy.breakdown_board(spark, folder)
    assert "EqualTo(score_run_id," in grep_physical_plan("PushedFilters", board_df)
    warehouse = Warehouse.scratch(spark, folder)
    for run_id in ("wanted", "other"):
        compute_scores(warehouse, run_id)
    assert all(
        "wanted" in file for file in read_run_scores(warehouse, "wanted").inputFiles()
    )


def test_small_upsert_does_not_shuffle_target_documents(spark, folder):
    target_df = inputs.observations(spark, folder)
    updates_df = spark.createDataFrame(
        [(1, "{}")], "inat_obs_id bigint, raw_json string"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(upsert(target_df, updates_df, ["inat_obs_id"]))
    target_json_attr = re.search(r"raw_json#\d+", physical_plan(target_df))[0]
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert not any(target_json_attr in columns for columns in exchange_inputs)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("plan", [standings.join_any_id, standings.join_trip_window])
def test_range_and_any_of_joins_are_equi_joins(spark, folder, plan):
    assert not re.search("NestedLoop|Cartesian", physical_plan(plan(spark, folder)))


def test_document_filters_do_not_reparse_pages(spark, folder):
    unfiltered_plan = physical_plan(pages.normalize_wide(spark, folder))
    filtered_plan = physical_plan(ingest.scope_trip(spark, folder))
    assert filtered_plan.count("from_json") <= unfiltered_plan.count("from_json")
    assert "from_json" not in grep_physical_plan(
        "Condition ", ingest.scope_trip(spark, folder)
    )
    assert "Python" not in unfiltered_plan


def test_shuffles_body_only_for_duplicate_pages(spark, contest, request):
    landed_pages = [
        page(n, document(n, None))
        for n in range(2 * spark.sparkContext.defaultParallelism)
    ]
    for landed_page in [*landed_pages, landed_pages[0]]:
        contest.add(OBSERVATION_PAGES, [landed_page])
    assert 0 < count_shuffled_rows(contest.run(pages.normalize_wide), "body") <= 2
    request.getfixturevalue("as_if_large")
    media_df = contest.run(pages.media_counts)
    assert (count_shuffled_rows(media_df, "body"), media_df.count()) == (
        0,
        len(landed_pages),
    )


def test_project_filter_is_pushed_down_to_every_scan(spark, folder):
    scans = grep_physical_plan(
        "PushedFilters", ingest.scope_project(spark, folder)
    ).splitlines()
    assert scans and all("EqualTo(project_slug," in scan for scan in scans)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_join_key_is_spread_across_partitions(contest):
    contest.add(ACCOUNTS, [{"user_id": "busy"}, {"user_id": "idle"}])
    contest.add(
        DAILY_SCORES, [{"student_id": "busy", "points": n} for n in range(3_000)]
    )
    partition_counts_df = (
        contest.run(standings.join_any_id)
        .groupBy("user_id", spark_partition_id())
        .count()
    )
    *hot_key_counts, idle_row = rows(partition_counts_df, "user_id", "count")
    assert idle_row == ("idle", 1)
    assert sum(count for _, count in hot_key_counts) == 3_000
    assert len(hot_key_counts) >= 4 and hot_key_counts[-1][1] < 1_550
