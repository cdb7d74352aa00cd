"""Test that loads and streams do not rescan data they have already measured or replaced."""

from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from fieldtally.jobs.ingest import ingest_as_asked
from fieldtally.jobs.load_log import LOAD_LOG
from fieldtally.operators import joins
from fieldtally.operators.upsert import pair_old_and_new
from fieldtally.schemas import (
    DAILY_BOARD,
    OBSERVATION_PAGES,
    OBSERVATIONS,
    TRACKED_OBSERVATIONS,
    Table,
)
from fieldtally.sources.warehouse import TableSlice
from fieldtally.streaming import observations as streams
from tests.support import (
    at,
    document,
    page,
    raw_page,
    rows,
    count_rows_read,
    measure_shuffles,
    sighting,
)

STORED_ROW_COUNT = 2_000
RANGE_PARTITIONED_TABLE = Table(
    "ids", {"id": "bigint", "is_new": "boolean"}, ("id",), ("id",), 10
)


def test_read_skips_source_files_with_fully_replaced_ranges(spark, contest):
    for start_id in (0, 100, 200):
        contest.add(
            RANGE_PARTITIONED_TABLE,
            [(n, False) for n in range(start_id, start_id + 100)],
        )
    table = contest.warehouse.table(RANGE_PARTITIONED_TABLE)
    edited = [*range(0, 100, 10), *range(200, 300, 10)]
    table.upsert(
        spark.createDataFrame([(n, True) for n in edited], RANGE_PARTITIONED_TABLE.ddl)
    )

    assert count_rows_read(spark, table.read().toArrow) == 300
    assert rows(table.read()) == [(n, n in edited) for n in range(300)]


@pytest.mark.parametrize("edited", [[5, 15], range(15, 400, 20)])
def test_read_preserves_null_duplicate_and_wraparound_ids_after_upsert(
    spark, contest, edited
):
    ids_per_file = [
        [*range(400), 15, 20],
        [None, 12],
        [None],
        [-15, -5, 10 * 2**16 + 15, 2**62],
    ]
    for ids in ids_per_file:
        contest.add(RANGE_PARTITIONED_TABLE, [(n, False) for n in ids])
    table = contest.warehouse.table(RANGE_PARTITIONED_TABLE)
    table.upsert(
        spark.createDataFrame([(n, True) for n in edited], RANGE_PARTITIONED_TABLE.ddl)
    )

    unchanged_rows = [
        (n, False) for ids in ids_per_file for n in ids if n not in edited
    ]
    assert Counter(rows(table.read())) == Counter(
        unchanged_rows + [(n, True) for n in edited]
    )


def test_subsequent_loads_log_row_count_without_full_scan(spark, contest):
    contest.add(OBSERVATIONS, map(sighting, range(STORED_ROW_COUNT)))
    contest.add(OBSERVATION_PAGES, [page(1, document(OBSERVATIONS.range_width, None))])
    ingest_as_asked(contest.warehouse, user_login="ana")

    def run_valid_and_invalid_loads():
        ingest_as_asked(contest.warehouse, user_login="ana")
        with pytest.raises(ValueError):
            ingest_as_asked(contest.warehouse)

    assert count_rows_read(spark, run_valid_and_invalid_loads) < STORED_ROW_COUNT
    assert (
        rows(contest.warehouse.read_parts(LOAD_LOG), "table_rows")
        == [(STORED_ROW_COUNT + 1,)] * 3
    )


def test_logged_row_count_handles_edge_case_ids_failures_and_external_writes(
    contest, monkeypatch
):
    warehouse = contest.warehouse
    contest.add(OBSERVATIONS, map(sighting, [1, 1, 2, None, None]))
    contest.add(OBSERVATION_PAGES, [page(1, document(1, None), document(3, None))])
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(TableSlice, "publish", Mock(side_effect=OSError))
        ingest_as_asked(warehouse, user_login="ana")
    for _ in range(2):
        ingest_as_asked(warehouse, user_login="ana")
    contest.add(OBSERVATIONS, [sighting(4)])
    with pytest.raises(ValueError):
        ingest_as_asked(warehouse)
    table = warehouse.table(TRACKED_OBSERVATIONS)
    table.publish(table.read().limit(0))
    with pytest.raises(ValueError):
        ingest_as_asked(warehouse)

    log_rows = rows(warehouse.read_parts(LOAD_LOG), "load_no", "table_rows")
    assert log_rows == [(1, 5), (2, 6), (3, 6), (4, 7), (5, 0)]


def test_large_load_checks_key_size_and_builds_bloom_filter_once(contest, monkeypatch):
    contest.add(OBSERVATIONS, map(sighting, range(10)))
    contest.add(
        OBSERVATION_PAGES, [page(1, *(document(n, None, "bo") for n in (9, 10)))]
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 64)
    for name in ("fits_broadcast", "checkpoint"):
        monkeypatch.setattr(joins, name, Mock(wraps=getattr(joins, name)))
    ingest_as_asked(contest.warehouse, user_login="bo")

    assert (joins.fits_broadcast.call_count, joins.checkpoint.call_count) == (1, 1)
    stored_rows = rows(
        contest.warehouse.read(OBSERVATIONS), "inat_obs_id", "user_login"
    )
    assert stored_rows == [(n, "ana" if n < 9 else "bo") for n in range(11)]


@pytest.mark.parametrize("broadcast_bytes", [0, 128, joins.MAX_BROADCAST_BYTES])
def test_key_set_filters_null_and_duplicate_ids_across_types(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    keys = joins.KeySet(spark.createDataFrame([(1,), (1,), (9,), (None,)], "id int"))
    for id_type in ("long", "int"):
        df = spark.createDataFrame([(1,), (1,), (2,), (None,)], f"id {id_type}")
        assert rows(joins.semi_join(df, keys)) == [(1,), (1,), (None,)]
        assert rows(joins.anti_join(df, keys)) == [(2,)]


def test_stream_boards_looks_up_batch_ids_only_once(spark, contest):
    contest.add(OBSERVATIONS, map(sighting, range(STORED_ROW_COUNT)))
    contest.add(OBSERVATION_PAGES, [page(1, document(7, "2025-11-21T00:00:00Z", "bo"))])
    rows_read = count_rows_read(
        spark, lambda: streams.stream_boards(contest.warehouse).awaitTermination()
    )

    # One scan each: check the id distribution, find updates, copy the rest, score, aggregate by day.
    assert rows_read < 5.5 * STORED_ROW_COUNT
    board_df = contest.warehouse.read(DAILY_BOARD)
    assert rows(board_df, "user_login", "obs_count") == [
        ("ana", STORED_ROW_COUNT - 1),
        ("bo", 1),
    ]


def test_stream_boards_preserves_null_duplicate_and_newer_rows_on_edge_case_batches(
    contest,
):
    newer_row = sighting(2, updated_at=at("2025-11-22"))
    contest.add(OBSERVATIONS, [*map(sighting, [1, 1, 2, None, None]), newer_row])
    update_page = page(
        1, *(document(n, "2025-11-21T00:00:00Z", "bo") for n in (1, 2, 3, 3, None))
    )
    for batch in ([update_page, update_page], [page(2), raw_page(3, None)]):
        contest.add(OBSERVATION_PAGES, batch)
        streams.stream_boards(contest.warehouse).awaitTermination()
        board_df = contest.warehouse.read(DAILY_BOARD)
        assert rows(board_df, "user_login", "obs_count") == [("ana", 3), ("bo", 4)]


def test_stream_ingest_reads_full_parsed_documents_only_once(
    spark, contest, monkeypatch
):
    monkeypatch.setattr(joins, "SORT_BYTES", 500_000)
    ids = range(2_000)
    contest.add(OBSERVATION_PAGES, [page(1, *(document(n, None) for n in ids))])
    rows_read = count_rows_read(
        spark, lambda: streams.stream_ingest(contest.warehouse).awaitTermination()
    )

    # One scan of the ids and timestamps to select the latest versions, and one to write them.
    assert rows_read < 2.5 * len(ids)
    assert rows(contest.warehouse.read(OBSERVATIONS), "inat_obs_id") == [
        (n,) for n in ids
    ]


def paired(spark, old_rows: list[tuple], new_rows: list[tuple]):
    old_df, new_df = (
        spark.createDataFrame(data, "id long, text string")
        for data in (old_rows, new_rows)
    )
    return pair_old_and_new(
        old_df,
        new_df,
        ["id"],
        new_df.select("id", joins.estimate_row_bytes(new_df).alias("bytes")),
    )


@pytest.mark.parametrize("sort_bytes", [300, joins.SORT_BYTES])
def test_null_duplicate_and_extreme_ids_are_paired_in_one_shuffle(
    spark, monkeypatch, sort_bytes
):
    monkeypatch.setattr(joins, "SORT_BYTES", sort_bytes)
    stored_ids = [None, None, -(2**63), 0, 5, 5, 5, 2**63 - 2, 2**63 - 1]
    changed_ids = [-(2**63), 5, 6, 2**63 - 1]
    pairs_df = paired(
        spark, [(n, None) for n in stored_ids], [(n, "new") for n in changed_ids]
    )

    assert len(measure_shuffles(pairs_df)) == 1
    expected = [(None, 6), *((n, n if n in changed_ids else None) for n in stored_ids)]
    assert Counter(rows(pairs_df.selectExpr("old.id as was", "new.id"))) == Counter(
        expected
    )
    assert paired(spark, [], []).isEmpty()


def test_range_partitions_stay_within_sort_limit_with_skewed_row_sizes(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SORT_BYTES", 200_000)
    old_rows = [(n, "x" * (5_000 if n < 200 else 1)) for n in range(2_000)]
    new_rows = [(n, "x" * (5_000 if n >= 1_800 else 1)) for n in range(2_000)]
    text_bytes = F.sum(length("old.text") + length("new.text")).alias("bytes")
    sizes_df = (
        paired(spark, old_rows, new_rows).groupBy(spark_partition_id()).agg(text_bytes)
    )

    assert max(size for (size,) in rows(sizes_df, "bytes")) <= joins.SORT_BYTES
