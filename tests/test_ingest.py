"""Tests for full loads and incremental sync."""

import json
from datetime import date, timedelta

import pytest

from fieldtally.jobs import sync as sync_jobs
from fieldtally.jobs.ingest import IngestRequest, IngestMode, ingest, with_load_actions
from fieldtally.jobs.loading import LoadTarget
from fieldtally.jobs.sync import incremental_sync, sync_score_refresh
from fieldtally.operators.normalize import narrow_rows
from fieldtally.operators.scope import Bounds
from fieldtally.plans import ingest as plans
from fieldtally.schemas import (
    CONFIG_FILTERS,
    DAILY_BOARD,
    OBSERVATION_PAGES,
    OBSERVATION_SCORES,
    OBSERVATIONS,
    OVERALL_BOARD,
    QUARANTINE,
    SCORE_RUNS,
)
from tests.support import (
    at,
    document,
    read_last_written,
    page,
    raw_page,
    rows,
    sighting,
)

BOUNDING_BOX = Bounds(south=9, west=-85, north=10, east=-84)
PROJECT = IngestRequest(project_slug="p")
NOON = at("2025-11-20 12:00")


@pytest.mark.parametrize(
    ("options", "mode"),
    [
        (
            {"user_login": "ana", "explicit_mode": "TRIP", "project_slug": "p"},
            IngestMode.USER,
        ),
        (
            {"explicit_mode": "TRIP", "project_slug": "p", "trip": BOUNDING_BOX},
            IngestMode.TRIP,
        ),
        (
            {"user_login": "", "project_slug": "p", "trip": BOUNDING_BOX},
            IngestMode.PROJECT,
        ),
        ({"since": NOON}, IngestMode.TRIP),
        ({"trip": Bounds(south=0)}, IngestMode.TRIP),
    ],
)
def test_mode_is_inferred_from_request(options, mode):
    assert IngestRequest(**options).mode is mode


@pytest.mark.parametrize(
    ("mode", "complaint"),
    [
        (None, "box, dates"),
        ("user", "login"),
        ("project", "slug"),
        ("demo", "not a valid Mode"),
    ],
)
def test_rejects_incomplete_requests(mode, complaint):
    with pytest.raises(ValueError, match=complaint):
        IngestRequest(explicit_mode=mode)


@pytest.mark.parametrize(
    "trip",
    [
        Bounds(south=10, north=9),
        Bounds(north=120),
        Bounds(west=float("nan")),
        Bounds(date(2025, 2, 1), date(2025, 1, 1)),
    ],
)
def test_rejects_invalid_bounds(contest, trip):
    with pytest.raises(ValueError, match="valid range"):
        IngestRequest(trip=trip)
    with pytest.raises(ValueError, match="valid range"):
        incremental_sync(contest.warehouse, "p", trip)


def test_last_fetched_version_overwrites_all_mapped_columns(contest):
    stored_values = {
        "observed_at": NOON,
        "taxon_name": "Old",
        "updated_at": at("2030-01-01"),
    }
    contest.add(
        OBSERVATIONS, [sighting(1, **stored_values), sighting(2, **stored_values)]
    )
    newer = "2025-11-22T00:00:00Z"
    older = "2025-11-21T00:00:00Z"
    last_page = page(
        5,
        document(2, older, "x"),
        document(2, older, "last"),
        fetched="2025-12-02",
        project="p",
    )
    earlier_page = page(
        9, document(2, newer, "earlier"), document(3, newer, "new"), None, project="p"
    )
    other_project_page = page(
        10, document(1, newer, "other"), fetched="2025-12-03", project="P"
    )
    contest.add(
        OBSERVATION_PAGES,
        [
            last_page,
            earlier_page,
            earlier_page,
            other_project_page,
            raw_page(11, "", project="p"),
        ],
    )

    report = ingest(contest.warehouse, PROJECT)

    merged_df = contest.warehouse.read(OBSERVATIONS)
    assert rows(
        merged_df, "inat_obs_id", "user_login", "taxon_name", "observed_at"
    ) == [
        (1, "ana", "Old", NOON),
        (2, "last", None, NOON),
        (3, "new", None, None),
    ]
    actions_df = with_load_actions(contest.warehouse)
    assert rows(actions_df, "inat_obs_id", "action") == [
        (1, "kept"),
        (2, "updated"),
        (3, "inserted"),
    ]
    assert json.loads(report.to_json()) == {
        "mode": "project",
        "table": "observations",
        "submitted": 4,
    }

    ingest(contest.warehouse, PROJECT)

    assert rows(contest.warehouse.read(OBSERVATIONS)) == rows(merged_df)
    quarantined_rows = rows(
        contest.warehouse.read_parts(QUARANTINE), "page_id", "reason"
    )
    assert quarantined_rows == [(9, "no_id"), (11, "unreadable")]


def test_ignores_versions_outside_trip_bounds(contest):
    def make_document(obs_id, login, day, location):
        return document(obs_id, None, login, observed_on=day, location=location)

    input_page = page(
        1,
        make_document(1, "inside", "2025-11-09", "9,-85"),
        make_document(1, "moved away", "2025-11-09", "8.99,-85"),
        make_document(2, "far corner", "2025-11-10", "10,-84"),
        make_document(3, "too late", "2025-11-11", "10,-84"),
        make_document(4, "undated", "", "10,-84"),
    )
    contest.add(OBSERVATION_PAGES, [input_page])
    trip = Bounds(date(2025, 11, 9), date(2025, 11, 10), 9, -85, 10, -84)
    assert rows(contest.run(plans.ingest_trip, trip), "user_login", "action") == [
        ("far corner", "inserted"),
        ("inside", "inserted"),
    ]


def test_load_supports_custom_target_table_and_key(contest):
    contest.add(
        OBSERVATION_PAGES, [page(1, document(7, "2025-11-20T12:00:00Z"), project="p")]
    )
    target = LoadTarget("sightings", key_column="id", updated_column="changed_at")
    ingest(contest.warehouse, PROJECT, target)
    report = incremental_sync(contest.warehouse, "p", target=target)
    assert rows(contest.warehouse.read(target.layout), "id", "changed_at") == [
        (7, NOON)
    ]
    assert report.updated_since == at("2025-11-20 11:59:30")
    assert contest.warehouse.read(OBSERVATIONS).isEmpty()


def test_sync_upserts_latest_versions_at_or_after_cursor(contest):
    contest.add(
        OBSERVATIONS, [sighting(1, updated_at=NOON, taxon_name="Kept"), sighting(2)]
    )
    input_page = page(
        1,
        document(1, "2025-11-20T05:59:30-06:00", "on the cursor"),
        document(2, "2025-11-20T11:59:29.999Z", "too old"),
        document(3, "2025-11-21T00:00:00Z", "tied, earlier"),
        document(3, "2025-11-21T01:00:00+01:00", "tied, later"),
        document(3, "2025-11-20T13:00:00Z", "stale"),
        document(4, None, "undated"),
        project="p",
    )
    contest.add(OBSERVATION_PAGES, [input_page, input_page])

    report = incremental_sync(contest.warehouse, "p")

    synced_df = contest.warehouse.read(OBSERVATIONS)
    assert rows(synced_df, "inat_obs_id", "user_login", "taxon_name") == [
        (1, "on the cursor", "Kept"),
        (2, "ana", None),
        (3, "tied, later", None),
    ]
    assert json.loads(report.to_json()) == {
        "project_slug": "p",
        "updated_since": "2025-11-20T11:59:30+00:00",
        "upserted": 4,
        "pages": 1,
        "max_seen_updated_at": "2025-11-21T00:00:00+00:00",
    }
    assert rows(contest.run(plans.missed_changes), "inat_obs_id", "reason") == [
        (2, "outdated")
    ]

    assert incremental_sync(contest.warehouse, "p").upserted == 2
    assert rows(contest.warehouse.read(OBSERVATIONS)) == rows(synced_df)


def test_small_loads_rewrite_only_affected_partitions(contest):
    range_width = OBSERVATIONS.range_width
    ids = [
        partition * range_width + offset for partition in range(3) for offset in (7, 8)
    ]
    contest.add(
        OBSERVATIONS, [sighting(n, updated_at=NOON, taxon_name="Kept") for n in ids]
    )
    updates = [
        document(7, "2025-11-21T00:00:00Z", "ben"),
        document(9, "2025-11-22T00:00:00Z", "ben"),
    ]
    input_pages = [
        page(1, *updates, project="p"),
        page(2, document(range_width + 7, None, "cy")),
    ]
    contest.add(OBSERVATION_PAGES, input_pages)

    def read_written_rows():
        table = contest.warehouse.table(OBSERVATIONS)
        return rows(read_last_written(table), "inat_obs_id", "user_login", "taxon_name")

    incremental_sync(contest.warehouse, "p")
    assert read_written_rows() == [
        (7, "ben", "Kept"),
        (8, "ana", "Kept"),
        (9, "ben", None),
    ]
    ingest(contest.warehouse, IngestRequest(user_login="cy"))
    assert read_written_rows() == [
        (range_width + 7, "cy", None),
        (range_width + 8, "ana", "Kept"),
    ]
    assert contest.warehouse.read(OBSERVATIONS).count() == 7


@pytest.mark.parametrize("stored", [99, 100])
def test_file_added_after_sync_is_read_at_any_table_size(contest, stored):
    contest.add(OBSERVATIONS, [sighting(n, updated_at=NOON) for n in range(stored)])
    contest.add(
        OBSERVATION_PAGES, [page(1, document(0, "2025-11-21T00:00:00Z"), project="p")]
    )
    incremental_sync(contest.warehouse, "p")
    contest.add(OBSERVATIONS, [sighting(500)])
    assert contest.warehouse.read(OBSERVATIONS).count() == stored + 1


def test_later_syncs_parse_only_new_pages_and_pages_with_updates_since_cursor(
    contest, monkeypatch
):
    parsed_page_ids = []

    def spy_narrow_rows(pages_df, predicate):
        parsed_page_ids.append([page_id for (page_id,) in rows(pages_df, "page_id")])
        return narrow_rows(pages_df, predicate)

    def make_page(page_id, day, *extra_documents):
        return page(
            page_id,
            document(page_id, f"2025-11-{day}T00:00:00Z"),
            *extra_documents,
            project="p",
        )

    monkeypatch.setattr(sync_jobs, "narrow_rows", spy_narrow_rows)
    contest.add(OBSERVATIONS, [sighting(0, updated_at=NOON)])
    initial_pages = [
        make_page(1, 19),
        make_page(2, 21),
        make_page(3, 22, None),
        raw_page(4, "", project="p"),
    ]
    for batch in (
        initial_pages,
        [make_page(5, 23), make_page(6, 18, None), initial_pages[0]],
        [],
    ):
        contest.add(OBSERVATION_PAGES, batch)
        incremental_sync(contest.warehouse, "p")
    assert parsed_page_ids == [[1, 2, 3, 4], [3, 5, 6], [5]]
    assert rows(contest.warehouse.read(OBSERVATIONS), "inat_obs_id") == [
        (0,),
        (2,),
        (3,),
        (5,),
    ]
    assert rows(contest.warehouse.read_parts(QUARANTINE), "page_id") == [
        (3,),
        (4,),
        (6,),
    ]

    incremental_sync(contest.warehouse, "p", overlap=timedelta(days=4))
    assert contest.warehouse.read(OBSERVATIONS).filter("inat_obs_id = 1").count() == 1


def test_ingest_user_loads_only_their_recent_changes(contest):
    contest.add(
        OBSERVATIONS, [sighting(1, "old"), sighting(2, "old"), sighting(3, "old")]
    )
    recent = "2025-11-20T12:00:00Z"
    stale = "2025-11-20T11:59:59Z"
    updates = [document(1, recent), document(2, stale), document(3, recent, "Ana")]
    contest.add(
        OBSERVATION_PAGES,
        [page(1, *updates), page(2, document(4, None, created_at=recent))],
    )
    assert rows(
        contest.run(plans.ingest_user, "ana", NOON), "inat_obs_id", "action"
    ) == [
        (1, "updated"),
        (2, "kept"),
        (3, "kept"),
        (4, "inserted"),
    ]


def test_sync_summary_reports_pending_changes_per_project(contest):
    contest.add(OBSERVATIONS, [sighting(1, updated_at=NOON)])
    new_doc = document(1, "2025-11-21T00:00:00Z")
    old_doc = document(2, "2025-11-01T00:00:00Z")
    updated_page = page(1, new_doc, new_doc, old_doc, project="busy")
    input_pages = [
        updated_page,
        updated_page,
        page(2, old_doc, project="busy"),
        page(3, old_doc, project="idle"),
        page(4, new_doc),
    ]
    contest.add(OBSERVATION_PAGES, input_pages)
    cursor = at("2025-11-20 11:59:30")
    assert rows(contest.run(plans.sync_summary)) == [
        ("busy", cursor, 2, 1, at("2025-11-21")),
        ("idle", cursor, 0, 0, cursor),
    ]


def test_empty_table_triggers_full_sync_within_bounding_box(contest):
    inside = {"latitude": 9.5, "longitude": -84.5}
    outside = {"latitude": 0, "longitude": 0}
    input_page = page(
        1, document(1, None, **inside), document(2, None, **outside), project="p"
    )
    contest.add(OBSERVATION_PAGES, [input_page])
    report = incremental_sync(contest.warehouse, "p", BOUNDING_BOX)
    assert (report.updated_since, report.upserted, report.max_seen_updated_at) == (
        None,
        1,
        None,
    )
    assert rows(contest.warehouse.read(OBSERVATIONS), "inat_obs_id") == [(1,)]


def test_sync_requires_project(contest):
    with pytest.raises(ValueError, match="project"):
        incremental_sync(contest.warehouse, "")


def test_sync_reassigns_bonuses_on_unchanged_observations(contest):
    def make_observation(obs_id, login, day):
        return sighting(
            obs_id, login, observed_at=at(f"2025-11-{day}"), updated_at=NOON
        )

    def make_update(obs_id, login, day):
        return document(obs_id, "2025-11-21T00:00:00Z", login, day=f"2025-11-{day}")

    contest.add(CONFIG_FILTERS, [{"id": True, "d1": date(2025, 11, 9)}])
    stored_rows = [
        make_observation(1, "ana", 12),
        make_observation(2, "ben", 10),
        make_observation(3, "ben", 11),
        make_observation(4, "cy", 10),
    ]
    contest.add(OBSERVATIONS, stored_rows)
    updates = [
        make_update(5, "ana", 10),
        make_update(2, "ben", "01"),
        make_update(4, "cy", 11),
    ]
    contest.add(OBSERVATION_PAGES, [page(1, *updates, project="p")])
    assert rows(contest.run(plans.score_changes_after_sync, "p")) == [
        (1, "changed", "ana", "ana", 2, 1),
        (2, "removed", "ben", None, 2, None),
        (3, "changed", "ben", "ben", 1, 2),
        (5, "added", None, "ana", None, 2),
    ]


def test_sync_score_refresh_scores_and_records_new_run(contest):
    contest.add(SCORE_RUNS, [("old", NOON)])
    contest.add(OBSERVATION_PAGES, [page(1, document(1, None), project="p")])
    assert sync_score_refresh(contest.warehouse, "p", new_run_id="new").scored == 1
    [(_, started_at, ended_at, ingested_count, _), _] = rows(
        contest.warehouse.read(SCORE_RUNS)
    )
    assert NOON < started_at < ended_at
    assert ingested_count == 1
    assert sync_score_refresh(contest.warehouse, "p").run_id == "new"


@pytest.mark.parametrize(
    "stage", ["incremental_sync", "compute_scores", "refresh_boards"]
)
def test_failed_stage_preserves_boards_and_retry_succeeds(contest, monkeypatch, stage):
    def fail(*args):
        raise RuntimeError("stopped")

    def read_counts(table):
        return rows(contest.warehouse.read(table), "user_login", "obs_count")

    contest.add(SCORE_RUNS, [{"id": "r"}])
    contest.add(OBSERVATIONS, [sighting(1, updated_at=NOON)])
    sync_score_refresh(contest.warehouse, "p")
    contest.add(
        OBSERVATION_PAGES, [page(1, document(2, "2025-11-21T00:00:00Z"), project="p")]
    )

    with monkeypatch.context() as patcher, pytest.raises(RuntimeError, match="stopped"):
        patcher.setattr(sync_jobs, stage, fail)
        sync_score_refresh(contest.warehouse, "p")
    assert read_counts(OVERALL_BOARD) == read_counts(DAILY_BOARD) == [("ana", 1)]

    assert sync_score_refresh(contest.warehouse, "p").scored == 2
    assert read_counts(OVERALL_BOARD) == read_counts(DAILY_BOARD) == [("ana", 2)]
    assert contest.warehouse.read_parts(OBSERVATION_SCORES).count() == 2
