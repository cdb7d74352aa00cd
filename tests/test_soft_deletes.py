"""Test soft deletes of observations the service no longer lists. Malformed bodies are synthetic."""

from datetime import date

import pytest

from fieldtally import schemas
from fieldtally.jobs import upkeep
from fieldtally.plans import boards, ingest, legacy, scoring
from fieldtally.schemas import LISTING_PAGES, OBSERVATIONS
from fieldtally.sources.warehouse import Warehouse
from tests.support import at, document, listing, page, rows, sighting


def inactive_ids(contest) -> list[int]:
    report = upkeep.soft_delete(contest.warehouse)
    statuses = rows(
        contest.warehouse.read(upkeep.OBSERVATION_STATUS), "inat_obs_id", "is_active"
    )
    deleted_ids = [obs_id for obs_id, is_active in statuses if not is_active]
    assert report.inactive == len(deleted_ids)
    return deleted_ids


def test_delisted_id_is_soft_deleted_and_restored_when_relisted(contest):
    contest.add(OBSERVATIONS, [sighting(1), sighting(2)])
    contest.add_listing(listing(1, "2025-11-01"), [1, 2], [])
    assert inactive_ids(contest) == []
    contest.add_listing(listing(2, "2025-11-08"), [1])
    assert inactive_ids(contest) == [2]
    contest.add_listing(listing(3, "2025-11-09"), [2, 99], None)
    assert inactive_ids(contest) == []


@pytest.mark.usefixtures("as_if_large")
def test_soft_deletes_only_in_scope_rows_older_than_listing(contest):
    in_scope = {"observed_on": date(2025, 11, 2), "latitude": 9.0}
    stored_rows = [
        sighting(1, **in_scope),
        sighting(2, observed_at=at("2025-11-02 23:00"), latitude=9.0),
        sighting(3, "Ana", **in_scope),
        sighting(4, **in_scope | {"observed_on": date(2025, 11, 3)}),
        sighting(5, **in_scope | {"latitude": None}),
        sighting(6, **in_scope, created_at=at("2025-11-08")),
        sighting(7, **in_scope, updated_at=at("2025-11-09")),
        sighting(8, None, observed_on=date(2020, 1, 1)),
        sighting(9, None),
    ]
    contest.add(OBSERVATIONS, stored_rows)
    scope = {
        "user_login": "ana",
        "d1": date(2025, 1, 1),
        "d2": date(2025, 11, 2),
        "swlat": 9.0,
    }
    contest.add_listing(listing(1, "2025-11-08", **scope), [])
    contest.add_listing(listing(2, "2025-11-08", d2=date(2024, 1, 1)), [])
    assert inactive_ids(contest) == [1, 2, 8]


def test_potentially_incomplete_listing_deactivates_nothing(contest):
    contest.add(OBSERVATIONS, [sighting(1)])
    full_page = [7, 8]
    incomplete_listings = [
        [],
        [full_page],
        [full_page, None, []],
        ['{"results":[{"id":1},{"id"'],
        ['{"results":[{"user":{"id":1}}]}'],
        *(
            [full_page, "<html>", *[full_page] * (page_count - 3), []]
            for page_count in (19, 20)
        ),
    ]
    for listing_id, pages in enumerate(incomplete_listings):
        contest.add_listing(listing(listing_id, "2025-11-08"), *pages)
    contest.add_listing(listing(9, "2025-11-08", updated_since=at("2025-11-01")), [])
    assert inactive_ids(contest) == []

    retried_page = (
        99_999,
        len(incomplete_listings) - 1,
        2,
        at("2025-11-08"),
        '{"results":[{"id":5},{"id":6}]}',
    )
    contest.add(LISTING_PAGES, [retried_page])
    assert inactive_ids(contest) == [1]


def test_all_scoring_plans_exclude_inactive_rows(spark, contest):
    day = date(2025, 11, 1)
    contest.add(OBSERVATIONS, [sighting(n, observed_at=at(str(day))) for n in (1, 2)])
    contest.add(schemas.SCORE_RUNS, [{"id": "r"}])
    contest.add(schemas.TRIP_WINDOWS, [("trip", day, day)])
    contest.add(schemas.ROSTER, [{"id": "a", "inat_login": "ana"}])
    contest.add(
        schemas.OBSERVATION_PAGES, [page(1, document(1, None, "ben"), project="p")]
    )
    contest.add_listing(listing(1, "2025-11-08"), [2])
    upkeep.soft_delete(Warehouse(spark, contest.folder))

    assert rows(contest.run(scoring.compute_scores), "inat_obs_id", "points") == [
        (2, 2)
    ]
    outcomes = rows(contest.run(scoring.scope_exclusions))
    assert outcomes == [("ana", "deleted", 1), ("ana", "scored", 1)]
    for plan in (boards.score_all_trips, legacy.compute_legacy_breakdowns):
        assert rows(contest.run(plan), "obs_count") == [(1,)]
    assert rows(contest.run(ingest.score_changes_after_sync, "p")) == []
