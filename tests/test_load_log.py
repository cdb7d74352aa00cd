"""Tests that each load writes exactly one load log row, regardless of outcome."""

from functools import partial

import pytest

from fieldtally.jobs.ingest import ingest_as_asked
from fieldtally.jobs.load_log import LOAD_LOG, OK, LoadLogEntry, run_loads
from fieldtally.jobs.sync import incremental_sync
from fieldtally.schemas import OBSERVATION_PAGES, OBSERVATIONS
from fieldtally.sources.warehouse import TableSlice
from tests.support import at, document, page, collect_records, rows, sighting

NOON = at("2025-11-20 12:00")
NEXT_DAY = at("2025-11-21")
EXPECTED = [
    (1, "sync", "ok", at("2025-11-20 11:59:30"), 3, 1, 1, NEXT_DAY, 2),
    (2, "trip", "failed", None, 0, 0, 0, None, 2),
    (3, "user", "ok", NOON, 0, 0, 0, NOON, 2),
]


class SimulatedKill(BaseException):
    """Simulates a killed process by bypassing the job's exception handlers."""


@pytest.fixture
def run_series(contest):
    contest.add(OBSERVATIONS, [sighting(1, updated_at=NOON)])
    landed_page = page(
        1, *(document(n, "2025-11-21T00:00:00Z") for n in (1, 2, 2)), project="p"
    )
    contest.add(OBSERVATION_PAGES, [landed_page, landed_page])
    load = partial(ingest_as_asked, contest.warehouse)
    loads = [
        partial(incremental_sync, contest.warehouse, "p"),
        load,
        partial(load, user_login="nobody", since=NOON),
    ]
    return partial(run_loads, contest.warehouse, "series", loads)


def logged(contest):
    log_df = contest.warehouse.read_parts(LOAD_LOG)
    return rows(log_df.drop("load_id", "started_at", "ended_at", "error"))


def test_logs_successful_failed_and_empty_loads(contest, run_series):
    run_series()
    run_series()
    assert logged(contest) == EXPECTED
    log_rows = collect_records(
        contest.warehouse.read_parts(LOAD_LOG).orderBy("load_no")
    )
    assert [row["load_id"] for row in log_rows] == ["series-1", "series-2", "series-3"]
    assert all(row["started_at"] <= row["ended_at"] for row in log_rows)
    assert log_rows[0]["error"] is None and "a trip needs" in log_rows[1]["error"]


@pytest.mark.parametrize("table_is_written", [False, True])
def test_restart_logs_each_load_exactly_once(
    contest, run_series, monkeypatch, table_is_written
):
    original_store = LoadLogEntry.store

    def simulate_kill(*args, **kwargs):
        raise SimulatedKill

    def kill_before_logging_success(entry, status):
        (simulate_kill if status == OK else original_store)(entry, status)

    with monkeypatch.context() as patched, pytest.raises(SimulatedKill):
        if table_is_written:
            patched.setattr(LoadLogEntry, "store", kill_before_logging_success)
        else:
            patched.setattr(TableSlice, "publish", simulate_kill)
        run_series()
    assert [row[2] for row in logged(contest)] == ["running"]
    run_series()
    assert logged(contest) == EXPECTED
