"""Test that streams match batch results regardless of batching, arrival order and restarts."""

import random
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fieldtally import schemas
from fieldtally.jobs.ingest import IngestRequest, ingest
from fieldtally.jobs.upkeep import repair_observations
from fieldtally.operators.boards import day_summaries
from fieldtally.operators.scoring import score_observations
from fieldtally.plans import streams_sql
from fieldtally.schemas import (
    DAILY_BOARD,
    OBSERVATION_PAGES,
    OBSERVATIONS,
    OVERALL_BOARD,
    SIGNUPS,
)
from fieldtally.sources.warehouse import StoredTable
from fieldtally.streaming import accounts, activity, feeds, observations
from fieldtally.streaming.runner import Pace
from tests.odd_data import EdgeCaseGenerator
from tests.support import (
    assert_matches_sql,
    at,
    document,
    read_last_written,
    page,
    raw_page,
    rows,
    run_sql,
    sighting,
)

# Maps each stream to its source table and sink table.
STREAMS = {
    observations.stream_ingest: (OBSERVATION_PAGES, OBSERVATIONS),
    observations.stream_scores: (OBSERVATION_PAGES, observations.LIVE_SCORES),
    observations.stream_boards: (OBSERVATION_PAGES, DAILY_BOARD),
    feeds.stream_new_versions: (OBSERVATION_PAGES, feeds.NEW_VERSIONS),
    feeds.stream_ingest_health: (OBSERVATION_PAGES, feeds.INGEST_HEALTH),
    accounts.stream_accounts: (SIGNUPS, schemas.ACCOUNTS),
    activity.stream_trip_totals: (schemas.DAILY_SCORES, activity.TRIP_TOTALS),
    activity.stream_field_sessions: (OBSERVATIONS, activity.FIELD_SESSIONS),
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def catch_up(contest, stream) -> None:
    stream(contest.warehouse, ONE_FILE_PER_BATCH).awaitTermination()


def delete_last_commit(contest) -> None:
    """Simulate a crash after a micro-batch's writes but before its checkpoint commit."""
    last_commit = max(Path(contest.warehouse.root).glob("_streams/*/commits/[0-9]"))
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_out_of_order_batches_match_sql_after_crash_and_replay(
    contest, monkeypatch, stream
):
    source, sink = STREAMS[stream]
    for table, table_rows in EdgeCaseGenerator(seed=2).tables():
        if table is source:
            source_rows = random.Random(7).sample(table_rows, len(table_rows))
        elif table is not schemas.ACCOUNTS:
            contest.add(table, table_rows)

    for batch_index in range(2):
        contest.add(source, source_rows[batch_index::4])
    catch_up(contest, stream)
    delete_last_commit(contest)

    for batch_index in range(2, 4):
        contest.add(source, source_rows[batch_index::4])
    write_counter = count(1)
    original_write = StoredTable._write

    def crash_on_second_write(*args):
        if next(write_counter) == 2:
            raise RuntimeError("crashed")
        return original_write(*args)

    monkeypatch.setattr(StoredTable, "_write", crash_on_second_write)
    with pytest.raises(StreamingQueryException, match="crashed"):
        catch_up(contest, stream)
    catch_up(contest, stream)

    reference_sql = getattr(streams_sql, stream.__name__.upper())
    if sink is feeds.NEW_VERSIONS:
        result_df = contest.warehouse.read_parts(sink)
        reference_sql = f"SELECT inat_obs_id, updated_at FROM ({reference_sql})"
    else:
        result_df = contest.warehouse.read(sink)
    columns = run_sql(contest.folder, reference_sql).column_names
    assert_matches_sql(result_df.select(columns), contest.folder, reference_sql)


def test_late_and_edited_observations_update_and_retract_scores(contest):
    contest.add(schemas.CONFIG_FILTERS, [{"id": True, "d1": date(2025, 11, 9)}])
    steps = [
        (document(2, "2025-11-12", day="2025-11-12"), [(2, 2)]),
        (document(1, "2025-11-13", day="2025-11-10"), [(1, 2), (2, 1)]),
        (document(1, "2025-11-15", day="2025-11-01"), [(2, 2)]),
        (document(1, "2025-11-14", day="2025-11-10"), [(2, 2)]),
    ]
    query = observations.stream_scores(
        contest.warehouse, Pace(interval="50 milliseconds")
    )
    try:
        for page_number, (doc, expected) in enumerate(steps):
            contest.add(OBSERVATION_PAGES, [page(page_number, doc)])
            query.processAllAvailable()
            scores_df = contest.warehouse.read(observations.LIVE_SCORES)
            assert rows(scores_df, "inat_obs_id", "points") == expected
    finally:
        query.stop()


def test_rescores_only_affected_groups_unless_table_or_bounds_changed(
    contest, monkeypatch
):
    rescored_counts = []

    def spy_score_observations(df):
        rescored_counts.append(df.count())
        return score_observations(df)

    def ingest_observation(obs_id):
        contest.add(
            OBSERVATION_PAGES, [page(obs_id, document(obs_id, None, "ana", taxon=1))]
        )
        catch_up(contest, observations.stream_scores)

    monkeypatch.setattr(observations, "score_observations", spy_score_observations)
    contest.add(OBSERVATIONS, [sighting(n, "ana", taxon=n) for n in range(10)])
    ingest_observation(100)
    ingest_observation(101)
    repair_observations(contest.warehouse)
    ingest_observation(102)
    contest.add(schemas.CONFIG_FILTERS, [{"id": True, "swlat": 0.0}])
    ingest_observation(103)
    # Another job's write or a bounds change triggers a full rescore at startup, before the batch.
    assert rescored_counts == [11, 3, 12, 4, 0, 0]
    assert contest.warehouse.read(observations.LIVE_SCORES).isEmpty()


def test_batch_recomputes_and_writes_only_affected_days_and_partitions(
    contest, monkeypatch
):
    def spy_day_summaries(df):
        recomputed_counts.append(df.count())
        return day_summaries(df)

    width = OBSERVATIONS.range_width
    first_day = at("2025-11-01")
    recomputed_counts = []
    stored_rows = [
        sighting(
            n * width // 10,
            "station",
            n % 3,
            observed_at=first_day + timedelta(days=n // 2),
        )
        for n in range(60)
    ]
    contest.add(
        OBSERVATIONS,
        stored_rows + [sighting(9 * width + n, f"z{n}") for n in range(80)],
    )
    monkeypatch.setattr(observations, "day_summaries", spy_day_summaries)
    catch_up(contest, observations.stream_boards)
    contest.add(
        OBSERVATION_PAGES, [page(1, document(1, None, "station", 9, "2025-11-01"))]
    )
    catch_up(contest, observations.stream_boards)

    assert recomputed_counts == [140, 3]
    assert read_last_written(contest.warehouse.table(OBSERVATIONS)).count() == 11
    assert read_last_written(contest.warehouse.table(DAILY_BOARD)).count() < 30 + 20
    assert read_last_written(contest.warehouse.table(OVERALL_BOARD)).count() < 1 + 20
    daily = rows(contest.warehouse.read(DAILY_BOARD))
    assert (len(daily), daily[0]) == (110, ("station", first_day.date(), 3, 3))
    overall = rows(contest.warehouse.read(OVERALL_BOARD))
    assert (len(overall), overall[0]) == (
        81,
        ("station", 61, 4, first_day, at("2025-11-30")),
    )


def test_scores_and_boards_are_published_before_any_page_arrives(contest):
    contest.add(OBSERVATIONS, [sighting(1), sighting(2)])
    for stream in (observations.stream_scores, observations.stream_boards):
        catch_up(contest, stream)
    assert rows(contest.warehouse.read(observations.LIVE_SCORES), "points") == [
        (1,),
        (2,),
    ]
    assert rows(contest.warehouse.read(DAILY_BOARD)) == [("ana", None, 2, 1)]

    contest.add(OBSERVATIONS, [sighting(3)])
    catch_up(contest, observations.stream_boards)
    assert rows(contest.warehouse.read(DAILY_BOARD)) == [("ana", None, 3, 1)]


def test_late_stale_page_does_not_overwrite_newer_rows_after_batch_jobs(contest):
    newer_page = page(
        2, document(1, None, "new", observed_on="2025-11-10"), document(2, None, "ben")
    )
    contest.add(OBSERVATION_PAGES, [newer_page])
    catch_up(contest, observations.stream_ingest)
    assert repair_observations(contest.warehouse).dated == 1
    ingest(contest.warehouse, IngestRequest(user_login="ben"))
    contest.add(
        OBSERVATION_PAGES, [page(1, document(1, None, "old"), document(2, None, "old"))]
    )
    catch_up(contest, observations.stream_ingest)
    assert rows(contest.warehouse.read(OBSERVATIONS), "user_login") == [
        ("ben",),
        ("new",),
    ]


def test_update_removes_stale_board_rows_and_invalid_pages_are_quarantined(contest):
    contest.add(
        OBSERVATION_PAGES, [page(1, document(1, "2025-11-12", "ana", day="2025-11-10"))]
    )
    contest.add(
        OBSERVATION_PAGES, [page(2, document(1, "2025-11-13", "ben")), raw_page(3, "")]
    )
    catch_up(contest, observations.stream_boards)
    assert rows(contest.warehouse.read(DAILY_BOARD)) == [("ben", None, 1, 1)]
    assert rows(contest.warehouse.read(OVERALL_BOARD)) == [("ben", 1, 1, None, None)]
    assert rows(contest.warehouse.read_parts(schemas.QUARANTINE)) == [
        (3, None, "unreadable", "")
    ]


def test_email_is_reassigned_to_late_arriving_earlier_signup(contest):
    # The email addresses are synthetic test data.
    contest.add(
        SIGNUPS, [("second", "Ana@x.example", None, at("2025-02-02")), ("other", None)]
    )
    catch_up(contest, accounts.stream_accounts)
    [other_before, _] = rows(contest.warehouse.read(schemas.ACCOUNTS))
    contest.add(SIGNUPS, [("first", "ana@x.example", None, at("2025-02-01"))])
    catch_up(contest, accounts.stream_accounts)
    delete_last_commit(contest)
    catch_up(contest, accounts.stream_accounts)

    [first_account, other_after] = rows(contest.warehouse.read(schemas.ACCOUNTS))
    assert first_account[:3] == ("first", "ana@x.example", "email")
    assert first_account[3] == first_account[4] > other_before[3]
    assert other_after == other_before
    rejected_df = contest.warehouse.read_parts(schemas.REFUSED_ACCOUNTS)
    assert rows(rejected_df, "user_id", "reason") == [("second", "email_taken")]


def test_preexisting_accounts_keep_their_emails(contest):
    # The email addresses are synthetic test data.
    created_at = at("2025-01-01")
    contest.add(
        schemas.ACCOUNTS, [("old", "ana@x.example", "sso", created_at, created_at)]
    )
    contest.add(SIGNUPS, [("old", "Ana@x.example", None, at("2025-02-02"))])
    contest.add(SIGNUPS, [("earlier", "ana@x.example", None, at("2025-02-01"))])
    catch_up(contest, accounts.stream_accounts)
    stored_rows = rows(
        contest.warehouse.read(schemas.ACCOUNTS), "user_id", "email", "created_at"
    )
    assert stored_rows == [("old", "Ana@x.example", created_at)]


def test_late_upload_merges_two_sessions(contest):
    def time_at(minutes):
        return at("2025-11-10 08:30") + timedelta(minutes=minutes)

    def upload_and_get_sessions(*minutes):
        contest.add(
            OBSERVATIONS,
            [sighting(int(m), time_observed_at=time_at(m)) for m in minutes],
        )
        catch_up(contest, activity.stream_field_sessions)
        sessions_df = contest.warehouse.read(activity.FIELD_SESSIONS)
        return rows(sessions_df, "session_start", "session_end", "obs_count")

    separate_sessions = [
        (time_at(minutes), time_at(minutes), 1) for minutes in (0, 120, 180.001)
    ]
    assert upload_and_get_sessions(0, 120, 180.001) == separate_sessions
    assert upload_and_get_sessions(60) == [
        (time_at(0), time_at(120), 3),
        separate_sessions[2],
    ]
