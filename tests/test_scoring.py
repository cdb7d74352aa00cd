"""Test the scoring rule, scoring runs and their leaderboards against hand-computed results."""

from datetime import date

import pytest

from fieldtally.functions.points import ScoringWeights
from fieldtally.jobs import boards as board_jobs
from fieldtally.jobs.scoring import compute_scores, record_run, read_run_scores
from fieldtally.operators.scope import Bounds
from fieldtally.plans import boards, scoring
from fieldtally.schemas import (
    CONFIG_FILTERS,
    DAILY_BOARD,
    OBSERVATION_SCORES,
    OBSERVATIONS,
    ROSTER,
    SCORE_RUNS,
    STUDENT_IDENTITIES,
    TRIP_WINDOWS,
)
from tests.support import at, collect_ordered, rows, sighting

TRIP = (True, "TRIP", date(2025, 11, 9), date(2025, 11, 16), 9.7, -84.2, 10.0, -83.5)


def seen(
    obs_id, login, taxon, observed, grade, position=(9.8, -84.0), uploaded="17 00:00"
):
    return sighting(
        obs_id,
        login,
        taxon,
        observed_at=observed and at(f"2025-11-{observed}"),
        created_at=at(f"2025-11-{uploaded}"),
        latitude=position[0],
        longitude=position[1],
        quality_grade=grade,
    )


SIGHTINGS = [
    seen(1, "ana", 10, "08 23:59:59", "research"),
    seen(2, "ana", 10, "09 00:00", "research", (9.7, -84.2)),
    seen(3, "ana", 10, "16 23:59:59.999999", "needs_id", (10.0, -83.5)),
    seen(4, "ana", None, "10 08:00", "Research"),
    seen(5, "ana", None, "10 09:00", None),
    seen(6, "ben", 10, None, "research", uploaded="01 00:00"),
    seen(7, "ben", 10, "11 00:00", "needs_id", uploaded="12 10:00"),
    seen(8, "ben", 10, "11 00:00", "needs_id", uploaded="12 09:00"),
    seen(9, "ben", 10, "11 00:00", "research", uploaded="12 09:00"),
    seen(10, None, 10, "11 00:00", "research"),
    seen(11, "ben", 20, "11 12:00", "research", (None, 0.0)),
    seen(12, "ben", 30, "11 13:00", "casual", (10.01, -84.0)),
]
BOUNDED_POINTS = {2: 3, 3: 1, 4: 2, 5: 1, 7: 1, 8: 2, 9: 2}
UNBOUNDED_POINTS = {**BOUNDED_POINTS, 1: 3, 2: 2, 6: 2, 11: 3, 12: 2}


@pytest.fixture
def contest(contest):
    contest.add(OBSERVATIONS, SIGHTINGS)
    return contest


def points(scores_df) -> dict:
    return dict(rows(scores_df, "inat_obs_id", "points"))


def test_first_observation_bonus_is_computed_within_bounds(contest):
    contest.add(CONFIG_FILTERS, [(False, *TRIP[1:])])
    assert points(contest.run(scoring.observation_points)) == UNBOUNDED_POINTS
    contest.add(CONFIG_FILTERS, [TRIP])
    assert points(contest.run(scoring.observation_points)) == BOUNDED_POINTS


def test_scope_exclusions_assigns_first_matching_outcome(contest):
    contest.add(CONFIG_FILTERS, [TRIP])
    assert rows(contest.run(scoring.scope_exclusions)) == [
        ("ana", "outside_dates", 1),
        ("ana", "scored", 4),
        ("ben", "no_position", 1),
        ("ben", "no_time", 1),
        ("ben", "outside_box", 1),
        ("ben", "scored", 3),
        (None, "no_observer", 1),
    ]


def test_points_board_is_empty_until_run_exists(contest):
    contest.add(CONFIG_FILTERS, [TRIP])
    assert rows(contest.run(boards.points_board)) == []
    contest.add(SCORE_RUNS, [{"id": "r"}])
    assert collect_ordered(contest.run(boards.points_board)) == [
        ("ana", 4, 7, 1),
        ("ben", 3, 5, 1),
    ]


def test_compute_scores_writes_nothing_without_run(contest):
    report = compute_scores(contest.warehouse)
    assert (report.run_id, report.rows) == (None, 0)
    assert contest.warehouse.parts(OBSERVATION_SCORES) == []


def test_latest_run_is_selected_by_start_time_then_id(contest):
    start_times = {
        "a": at("2025-02-02"),
        "b": at("2025-02-02"),
        "c": at("2025-02-01"),
        "d": None,
    }
    contest.add(SCORE_RUNS, start_times.items())
    assert compute_scores(contest.warehouse).run_id == "b"
    record_run(contest.warehouse, "0", at("2025-03-01"))
    assert read_run_scores(contest.warehouse).isEmpty()
    assert compute_scores(contest.warehouse).run_id == "0"


def test_rescoring_overwrites_only_target_run(contest):
    warehouse = contest.warehouse
    assert (
        compute_scores(warehouse, "kept").rows
        == compute_scores(warehouse, "redone").rows
        == 11
    )
    other_run_rows = rows(read_run_scores(warehouse, "kept"))
    assert all(created_at is not None for *_, created_at in other_run_rows)

    compute_scores(warehouse, "redone", Bounds(*TRIP[2:]), ScoringWeights(0, 0, 5))
    assert points(read_run_scores(warehouse, "redone")) == {
        2: 5,
        3: 0,
        4: 5,
        5: 0,
        7: 0,
        8: 5,
        9: 0,
    }

    assert compute_scores(warehouse, "redone", Bounds(south=80)).rows == 0
    assert rows(warehouse.read_parts(OBSERVATION_SCORES)) == other_run_rows


def test_stored_boards_show_only_latest_run(contest):
    warehouse = contest.warehouse
    contest.add(SCORE_RUNS, [{"id": "latest"}])
    compute_scores(warehouse)
    compute_scores(warehouse, "other", Bounds(*TRIP[2:]))
    board_jobs.refresh_boards(warehouse)
    assert collect_ordered(board_jobs.top_observers(warehouse)) == [
        ("ben", 6, 3, at("2025-11-11 00:00"), at("2025-11-11 13:00")),
        ("ana", 5, 1, at("2025-11-08 23:59:59"), at("2025-11-16 23:59:59.999999")),
    ]
    assert collect_ordered(board_jobs.top_days(warehouse, 3)) == [
        ("ben", None, 1, 1),
        ("ana", date(2025, 11, 16), 1, 1),
        ("ben", date(2025, 11, 11), 5, 3),
    ]


def test_board_with_duplicate_key_is_not_published(spark, contest):
    board_df = spark.createDataFrame(
        [("ana", None, 1, 1), ("ana", None, 2, 1)], DAILY_BOARD.ddl
    )
    with pytest.raises(Exception, match="repeat"):
        board_jobs.publish_unique(contest.warehouse, DAILY_BOARD, board_df)
    assert not contest.warehouse.table(DAILY_BOARD).exists()


def test_weighted_points_board_compares_ranks_to_baseline(contest):
    rules = {"count": ScoringWeights(1, 0, 0), "even": ScoringWeights(0, 0, 0)}
    assert rows(contest.run(boards.weighted_points_board, rules, "count")) == [
        ("count", "ana", 5, 2, 0),
        ("count", "ben", 6, 1, 0),
        ("even", "ana", 0, 1, 1),
        ("even", "ben", 0, 1, 0),
    ]
    with pytest.raises(ValueError, match="baseline"):
        contest.run(boards.weighted_points_board, rules, "standard")


def test_first_observation_bonus_resets_per_trip(contest):
    trip_windows = [
        ("open-ended", date(2025, 11, 12), date(9999, 12, 31)),
        ("early", date(2025, 11, 8), date(2025, 11, 9)),
        ("reversed", date(2025, 11, 16), date(2025, 11, 8)),
    ]
    contest.add(TRIP_WINDOWS, trip_windows)
    assert rows(contest.run(boards.score_all_trips)) == [
        ("early", "ana", 2, 1, 5, 1),
        ("open-ended", "ana", 1, 1, 2, 1),
    ]


def test_student_board_ranks_only_eligible_students_with_ties_and_shared_logins(
    contest,
):
    roster = [
        ("adult", "A", "ben", True, None),
        ("excluded", "E", "ben", False, True),
        ("one", "O", "ana", None, None),
        ("twin", "T", "ana", False, False),
        ("mistyped", "M", "Ana", False, False),
    ]
    contest.add(ROSTER, roster)
    board_df = contest.run(boards.student_points_board)
    assert rows(board_df, "roster_id", "total_points", "rank") == [
        ("mistyped", 0, 2),
        ("one", 9, 1),
        ("twin", 9, 1),
    ]


def test_rebuilt_daily_scores_count_once_per_owner(contest):
    contest.add(ROSTER, [{"id": "p"}, {"id": "q"}])
    active_flags = [("p", True), ("p", None), ("q", False)]
    identities = [
        (roster_id, "inat", "ben", is_active) for roster_id, is_active in active_flags
    ]
    contest.add(STUDENT_IDENTITIES, identities)
    assert rows(contest.run(scoring.rebuild_daily_scores)) == [
        (date(2025, 11, 11), "p", 5, 10),
        (None, "p", 1, 2),
    ]


def test_first_finder_board_and_observer_streaks(contest):
    assert rows(contest.run(boards.first_finder_board)) == [
        ("ana", 1, 1, 0),
        ("ben", 3, 2, 2),
    ]
    contest.add(OBSERVATIONS, [seen(13, "ben", 10, "09 23:00", None)])
    assert rows(contest.run(boards.observer_streaks)) == [
        ("ana", 4, 2, 3, date(2025, 11, 8)),
        ("ben", 2, 2, 1, date(2025, 11, 9)),
    ]
