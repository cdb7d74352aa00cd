"""Updating a few observations does not shuffle the documents of unchanged rows."""

import json
import random
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest

from fieldtally.jobs.ingest import ingest_as_asked
from fieldtally.operators import joins
from fieldtally.plans.ingest import upsert_observations
from fieldtally.schemas import DAILY_BOARD, OBSERVATION_PAGES, OBSERVATIONS, Table
from fieldtally.sources import partitions
from fieldtally.streaming import observations as streams
from tests.support import (
    at,
    document,
    measure_peak_task_bytes,
    page,
    rows,
    measure_shuffle_bytes,
    sighting,
)

STORED_ROW_COUNT = 400
BYTES_PER_WORD = 64


@pytest.fixture
def table_bytes(spark, contest) -> int:
    """Create a table with a pending update and insert, and return its full shuffle size in bytes."""
    # Use incompressible synthetic payloads so that the documents dominate the shuffle size.
    payloads = (
        json.dumps(random.Random(n).randbytes(2_000).hex())
        for n in range(STORED_ROW_COUNT)
    )
    stored_df = contest.add(
        OBSERVATIONS, [sighting(n, raw_json=text) for n, text in enumerate(payloads)]
    )
    updates = (document(n, "2025-11-21T00:00:00Z", "bo") for n in (7, STORED_ROW_COUNT))
    contest.add(OBSERVATION_PAGES, [page(1, *updates, project="p")])
    return measure_shuffle_bytes(spark, stored_df.repartition(2).toArrow)


@pytest.fixture
def as_if_large(as_if_large):
    """Set the broadcast limit to fit a one-word Bloom filter but not two ids."""
    with patch.object(joins, "MAX_BROADCAST_BYTES", BYTES_PER_WORD):
        yield


def assert_updates_applied(observations_df):
    expected = [
        (n, "bo" if n in (7, STORED_ROW_COUNT) else "ana")
        for n in range(STORED_ROW_COUNT + 1)
    ]
    assert rows(observations_df, "inat_obs_id", "user_login") == expected


def test_load_does_not_shuffle_unchanged_rows(spark, contest, table_bytes):
    def load():
        ingest_as_asked(contest.warehouse, project_slug="p")

    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for _ in range(2):
        assert measure_shuffle_bytes(spark, load) < 0.2 * table_bytes
    assert_updates_applied(contest.warehouse.read(OBSERVATIONS))
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes


def test_upsert_compacts_small_files_in_partition(spark, contest, monkeypatch):
    monkeypatch.setattr(partitions, "MAX_SMALL_FILES", 2)
    layout = Table("ids", {"id": "bigint"}, ("id",), ("id",), 10)
    for row_id in range(3):
        contest.add(layout, [(row_id,)])
    table = contest.warehouse.table(layout)
    for row_id in range(3, 7):
        table.upsert(spark.range(row_id, row_id + 1))
        assert len(list(max(Path(table.folder).iterdir()).glob("*/*.parquet"))) <= 2
    assert rows(table.read()) == [(row_id,) for row_id in range(7)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("words", [1, 100])
def test_semi_and_anti_joins_are_exact_at_any_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", words * BYTES_PER_WORD)
    stored_rows = [(n,) for n in [*range(-200, 200), 199, None]]
    key_rows = [*stored_rows[::3], (None,), (None,), (999,)]
    df = spark.createDataFrame(stored_rows, "id long")
    keys_df = spark.createDataFrame(key_rows, "id int")
    assert rows(joins.semi_join(df, keys_df)) == [
        row for row in stored_rows if row in key_rows
    ]
    assert rows(joins.anti_join(df, keys_df)) == [
        row for row in stored_rows if row not in key_rows
    ]


def measure_stream_shuffle_bytes(contest, start_stream) -> int:
    return measure_shuffle_bytes(
        contest.spark, lambda: start_stream(contest.warehouse).awaitTermination()
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_score_batch_does_not_shuffle_table(contest, table_bytes):
    assert (
        measure_stream_shuffle_bytes(contest, streams.stream_scores) < 0.2 * table_bytes
    )
    assert_updates_applied(contest.warehouse.read(streams.LIVE_SCORES))


@pytest.mark.usefixtures("as_if_large")
def test_large_ingest_batches_do_not_shuffle_table(contest, table_bytes):
    assert (
        measure_stream_shuffle_bytes(contest, streams.stream_ingest) < 0.2 * table_bytes
    )
    contest.add(OBSERVATION_PAGES, [page(2, document(8, None))])
    assert (
        measure_stream_shuffle_bytes(contest, streams.stream_ingest) < 0.2 * table_bytes
    )
    assert_updates_applied(contest.warehouse.read(OBSERVATIONS))


@pytest.mark.usefixtures("as_if_large")
def test_large_board_batch_does_not_shuffle_table(contest, table_bytes):
    assert (
        measure_stream_shuffle_bytes(contest, streams.stream_boards) < 0.2 * table_bytes
    )
    board_df = contest.warehouse.read(DAILY_BOARD)
    assert rows(board_df, "user_login", "obs_count") == [
        ("ana", STORED_ROW_COUNT - 1),
        ("bo", 2),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_large_upsert_does_not_shuffle_unchanged_rows(spark, contest, table_bytes):
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: contest.run(upsert_observations).toArrow()
    )
    assert shuffle_bytes < 0.2 * table_bytes
    assert_updates_applied(contest.run(upsert_observations))


def write_version_files(contest, ids: range) -> int:
    """Write one file per core with a version of every id; return the last file's shuffle bytes."""
    num_cores = contest.spark.sparkContext.defaultParallelism
    for page_id in range(num_cores):
        # Use incompressible synthetic payloads that differ between versions.
        rng, login = random.Random(page_id), (
            "bo" if page_id == num_cores - 1 else "stale"
        )
        versions = (
            document(n, None, login, description=rng.randbytes(2_000).hex())
            for n in ids
        )
        pages_df = contest.add(OBSERVATION_PAGES, [page(page_id, *versions)])
    last_page_df = pages_df.filter(pages_df.page_id == num_cores - 1)
    return measure_shuffle_bytes(contest.spark, last_page_df.repartition(2).toArrow)


def test_ingest_shuffles_only_latest_documents_once(contest):
    contest.add(OBSERVATIONS, [sighting(n) for n in range(100)])
    latest_version_bytes = write_version_files(contest, range(50, 150))
    assert (
        measure_stream_shuffle_bytes(contest, streams.stream_ingest)
        < 1.3 * latest_version_bytes
    )
    stored_rows = rows(
        contest.warehouse.read(OBSERVATIONS), "inat_obs_id", "user_login"
    )
    assert stored_rows == [(n, "ana" if n < 50 else "bo") for n in range(150)]


def test_multi_range_batch_preserves_duplicate_null_and_unchanged_ids(
    contest, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SORT_BYTES", 20_000)
    ids = [*range(100), 50, 51, None, None]
    upserted_ids = range(50, 250, 2)
    contest.add(OBSERVATIONS, [sighting(n) for n in ids])
    input_page = page(1, *(document(n, None, "bo") for n in upserted_ids))
    contest.add(OBSERVATION_PAGES, [input_page, input_page])
    streams.stream_ingest(contest.warehouse).awaitTermination()

    stored_df = contest.warehouse.read(OBSERVATIONS)
    expected = [
        (n, "bo" if n in upserted_ids else "ana") for n in [*ids, *range(100, 250, 2)]
    ]
    assert Counter(rows(stored_df, "inat_obs_id", "user_login")) == Counter(expected)
    assert len(stored_df.inputFiles()) > 3


def test_board_stream_shuffles_only_latest_documents_once(contest):
    newer_row = sighting(99, updated_at=at("2025-11-21"))
    contest.add(OBSERVATIONS, [*(sighting(n, votes=n) for n in range(99)), newer_row])
    latest_version_bytes = write_version_files(contest, range(50, 150))
    assert (
        measure_stream_shuffle_bytes(contest, streams.stream_boards)
        < 1.3 * latest_version_bytes
    )
    board_df = contest.warehouse.read(DAILY_BOARD)
    assert rows(board_df, "user_login", "obs_count") == [("ana", 51), ("bo", 99)]
    votes = rows(contest.warehouse.read(OBSERVATIONS), "inat_obs_id", "votes")
    assert votes == [(n, n if n < 99 else None) for n in range(150)]


def test_board_stream_copies_large_row_group_without_buffering_or_spilling(
    spark, contest
):
    # The synthetic padding is large in memory but compresses into one small row group.
    padding = json.dumps("x" * 10_000)
    row_count = 20_000
    id_step = OBSERVATIONS.range_width // 5_000
    contest.add(
        OBSERVATIONS,
        [sighting(n * id_step, raw_json=padding) for n in range(row_count)],
    )
    updates = [
        document(n * id_step, "2025-11-21T00:00:00Z", "bo")
        for n in range(99, row_count, 5_000)
    ]
    contest.add(OBSERVATION_PAGES, [page(1, *updates)])

    def run_stream():
        streams.stream_boards(contest.warehouse).awaitTermination()

    assert measure_peak_task_bytes(spark, run_stream) < 0.75 * row_count * len(padding)
    board_df = contest.warehouse.read(DAILY_BOARD)
    assert rows(board_df, "user_login", "obs_count") == [
        ("ana", row_count - 4),
        ("bo", 4),
    ]
    stored_df = contest.warehouse.read(OBSERVATIONS)
    assert stored_df.filter(stored_df.raw_json == padding).count() == row_count - 4


@pytest.mark.parametrize("ranges", [3, 70])
def test_unsorted_input_is_fully_copied_into_range_partitions(spark, contest, ranges):
    layout = Table("ids", {"id": "bigint", "is_new": "boolean"}, ("id",), ("id",), 10)
    ids = random.Random(1).sample(range(10 * ranges), 10 * ranges)
    contest.add(layout, [(n, False) for n in ids])
    table = contest.warehouse.table(layout)
    max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    table.upsert(spark.range(0, 10 * ranges, 10).selectExpr("id", "true as is_new"))

    assert rows(table.read()) == [(n, n % 10 == 0) for n in sorted(ids)]
    assert len(list(Path(table.folder).glob("*/*/*.parquet"))) == 2 * ranges
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == max_writers
