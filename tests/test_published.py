"""Tests for building leaderboards from pages and stored runs, and auditing published tables."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import lit

from fieldtally import schemas
from fieldtally.functions.points import ScoringWeights
from fieldtally.jobs import boards, sync
from fieldtally.jobs.audit import audit_published
from fieldtally.jobs.scoring import (
    REBUILT_DAILY_SCORES,
    compute_scores,
    read_run_scores,
)
from fieldtally.plans import boards as board_plans
from fieldtally.plans import scoring, standings
from fieldtally.schemas import OBSERVATION_SCORES, OBSERVATIONS, SCORE_RUNS, Table
from fieldtally.sources.warehouse import Warehouse
from tests.support import at, document, collect_ordered, listing, page, rows, sighting

MONDAY = date(2025, 11, 10)
TUESDAY = date(2025, 11, 11)


@pytest.fixture
def scored(contest):
    contest.add(
        SCORE_RUNS, [("new", at("2025-11-20")), ("old", at("2025-11-19")), ("x", None)]
    )
    sightings = [
        sighting(1, quality_grade="research", observed_at=at("2025-11-10")),
        sighting(2, "ben", 1, observed_at=at("2025-11-10")),
        sighting(3, "ben", 2, observed_at=at("2025-11-11")),
        sighting(4, "cy", None, observed_at=at("2025-11-11")),
        sighting(5, "cy", 2),
    ]
    contest.add(OBSERVATIONS, sightings)
    return contest


def test_stored_runs_are_ranked_independently(scored):
    assert rows(scored.run(board_plans.stored_run_board)) == [
        ("new", "ana", 1, 1, 5, 1, 1, 5),
        ("new", "ben", 2, 2, 4, 2, 3, 2),
        ("new", "cy", 2, 1, 4, 2, 5, 2),
        ("old", "ana", 1, 1, 3, 2, 1, 3),
        ("old", "ben", 2, 2, 4, 1, 3, 2),
        ("old", "cy", 2, 1, 4, 1, 5, 2),
    ]


def test_top_entries_break_ties_by_date_descending_nulls_first(scored):
    expected = [(1,), (5,), (3,), (4,)]
    assert (
        collect_ordered(scored.run(scoring.top_score_entries, 4), "inat_obs_id")
        == expected
    )
    compute_scores(scored.warehouse, weights=ScoringWeights(1, 3, 1))
    assert (
        collect_ordered(boards.top_entries(scored.warehouse, count=4), "inat_obs_id")
        == expected
    )
    leaders_df = boards.top_points(scored.warehouse, count=2)
    assert collect_ordered(leaders_df, "user_login", "total_points") == [
        ("ana", 5),
        ("ben", 4),
    ]


def test_sync_to_scoreboards_end_to_end(spark, contest, monkeypatch):
    def make_document(obs_id, login, day):
        return document(obs_id, "2025-11-12T00:00:00Z", login, day=str(day))

    def fail(*args):
        raise RuntimeError("stopped")

    warehouse = Warehouse(spark, contest.folder)
    contest.add(SCORE_RUNS, [{"id": "r"}])
    contest.add(schemas.TRIP_WINDOWS, [("main", MONDAY, TUESDAY)])
    contest.add(schemas.ROSTER, [("a", "Ana", None, False), ("b", "Ben", None, True)])
    contest.add(
        schemas.STUDENT_IDENTITIES, [("a", "inat", "ana"), ("b", "inat", "ben")]
    )
    documents = [make_document(1, "ana", MONDAY), make_document(2, "ana", TUESDAY)]
    documents += [make_document(3, "ben", MONDAY), make_document(4, "ben", TUESDAY)]
    contest.add(schemas.OBSERVATION_PAGES, [page(1, *documents, project="p")])
    contest.add_listing(listing(1, "2025-11-13", user_login="ana"), [2])
    expected = [
        ("day", None, MONDAY, "b", "Ben", 2, None, True),
        ("day", None, TUESDAY, "a", "Ana", 2, 1, False),
        ("day", None, TUESDAY, "b", "Ben", 1, None, True),
        ("trip", "main", None, "a", "Ana", 2, 2, False),
        ("trip", "main", None, "b", "Ben", 3, None, True),
    ]
    assert sync.sync_to_scoreboards(warehouse, "p").scored == 3
    assert rows(warehouse.read(boards.SCOREBOARDS)) == expected
    assert warehouse.read(schemas.DAILY_SCORES).isEmpty()
    trip_board_df = contest.run(standings.trip_board, scores=REBUILT_DAILY_SCORES)
    assert rows(trip_board_df) == [row[3:] for row in expected[3:]]
    day_board_df = contest.run(standings.day_scoreboard, scores=REBUILT_DAILY_SCORES)
    assert rows(day_board_df) == [row[2:] for row in expected[:3]]

    contest.add_listing(listing(2, "2025-11-14", user_login="ben"), [])
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(sync, "daily_scores_of_run", fail)
        sync.sync_to_scoreboards(warehouse, "p")
    assert rows(warehouse.read(boards.SCOREBOARDS)) == expected
    sync.sync_to_scoreboards(warehouse, "p")
    assert (
        rows(warehouse.read(boards.SCOREBOARDS), "roster_id", "student_rank")
        == [("a", 1)] * 2
    )


def test_audit_reports_only_injected_corruption(spark, scored):
    def run_audit():
        [(report_json,)] = spark.read.text(
            audit_published(warehouse).location
        ).collect()
        return sorted(tuple(finding.values()) for finding in json.loads(report_json))

    warehouse = scored.warehouse
    compute_scores(warehouse, "old")
    compute_scores(warehouse)
    boards.refresh_boards(warehouse)
    assert run_audit() == []

    valid_df = read_run_scores(warehouse)
    # Inject synthetic corruption: a changed login, null points and a duplicate key.
    overrides = {"user_login": lit("di"), "points": lit(None)}
    modified_df = valid_df.filter("inat_obs_id = 1").withColumns(overrides)
    corrupted_df = (
        valid_df.filter("inat_obs_id > 1")
        .union(modified_df)
        .union(valid_df.filter("inat_obs_id = 5"))
    )
    warehouse.part(OBSERVATION_SCORES, "new").publish(corrupted_df)
    assert run_audit() == [
        ("duplicate_key", "scores", "", 2),
        *(
            (check, board, "", 1)
            for check in ("extra_row", "missing_row")
            for board in ("daily_board", "overall_board")
        ),
        ("null_value", "scores", "points", 1),
        ("stale_row", "daily_board", "", 1),
        ("stale_row", "overall_board", "", 1),
    ]


def test_audit_raises_on_missing_table_or_column(scored):
    warehouse = scored.warehouse
    with pytest.raises(FileNotFoundError, match="observation_scores"):
        audit_published(warehouse)
    compute_scores(warehouse)
    with pytest.raises(FileNotFoundError, match="overall_board"):
        audit_published(warehouse)
    warehouse.table(Table("overall_board", {"user_login": "string"})).publish(
        read_run_scores(warehouse)
    )
    with pytest.raises(ValueError, match="obs_count"):
        audit_published(warehouse)
