"""Test observation repair and version history."""

import json
from datetime import date

from fieldtally.jobs import upkeep
from fieldtally.plans import boards
from fieldtally.plans.upkeep import grade_transitions
from fieldtally.schemas import OBSERVATION_PAGES, OBSERVATIONS
from tests.support import at, document, page, rows, sighting

MORNING = at("2025-11-09 08:00")


def test_repair_backfills_only_wide_columns_of_narrow_schema_rows(contest):
    raw_json = json.dumps(
        {"id": 1, "observed_on": "2025-11-10", "taxon": {"id": 99, "name": "New"}}
    )
    stored_rows = [
        sighting(1, raw_json=raw_json),
        sighting(2, raw_json=raw_json, is_research=True, time_observed_at=MORNING),
        # The truncated JSON document is synthetic test data.
        sighting(
            3, raw_json=raw_json[:-1], observed_at=MORNING, observed_on=date(2020, 1, 1)
        ),
        sighting(4, is_research=False),
    ]
    contest.add(OBSERVATIONS, stored_rows)
    assert upkeep.repair_observations(contest.warehouse) == upkeep.RepairReport(1, 2, 2)
    repaired_df = contest.warehouse.read(OBSERVATIONS)
    assert rows(
        repaired_df, "inat_obs_id", "taxon_id", "taxon_name", "ofvs", "observed_at"
    ) == [
        (1, 1, "New", "[]", at("2025-11-10")),
        (2, 1, None, None, MORNING),
        (3, 1, None, None, MORNING),
        (4, 1, None, None, None),
    ]
    assert upkeep.repair_observations(contest.warehouse) == upkeep.RepairReport(0, 0, 2)
    assert rows(contest.warehouse.read(OBSERVATIONS)) == rows(repaired_df)


def test_history_orders_by_update_time_and_keeps_last_arrival_per_version(contest):
    def make_version(day, grade, taxon=1):
        return document(
            1, day and f"2025-11-{day}T08:00:00Z", taxon=taxon, quality_grade=grade
        )

    contest.add(
        OBSERVATIONS,
        [sighting(1, updated_at=MORNING, quality_grade="old"), sighting(2)],
    )
    first_page = page(
        1,
        make_version("11", "research", None),
        make_version("10", "replaced"),
        make_version(None, "x"),
    )
    second_page = page(2, make_version("10", None), make_version("09", None))
    contest.add(OBSERVATION_PAGES, [first_page, first_page, second_page])
    second_day = at("2025-11-10 08:00")
    third_day = at("2025-11-11 08:00")
    assert rows(upkeep.record_history(contest.warehouse)) == [
        (1, 1, MORNING, second_day, False, 1, None),
        (1, 2, second_day, third_day, False, 1, None),
        (1, 3, third_day, None, True, None, "research"),
    ]
    transitions = rows(contest.run(grade_transitions))
    assert transitions == [(None, "research", 1, 1, 1), (None, None, 1, 1, 0)]


def test_project_boards_rank_latest_version_regardless_of_source_project(contest):
    old_doc = document(1, "2025-11-09", "old")
    new_doc = document(1, "2025-11-10", "new")
    pages = [
        page(1, old_doc, project="p"),
        page(2, new_doc),
        page(3, old_doc, project="q"),
    ]
    contest.add(OBSERVATION_PAGES, pages)
    assert rows(contest.run(boards.project_boards)) == [
        (slug, "new", 1, 2, 1) for slug in "pq"
    ]
