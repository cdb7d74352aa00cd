"""Test leaderboards built from daily scores against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from fieldtally.plans import standings
from fieldtally.schemas import (
    ACCOUNTS,
    DAILY_SCORES,
    ROSTER,
    STUDENT_IDENTITIES,
    TRIP_WINDOWS,
)
from tests.support import collect_ordered, rows

NINTH, TENTH, ELEVENTH = (date(2025, 11, day) for day in (9, 10, 11))

# Name, adult flag, number of active identities and points.
PEOPLE = [
    ("Zed", True, 1, "10"),
    ("Di", False, 0, "9"),
    ("Ben", None, 1, "8.4"),
    ("Ana", False, 1, "7.5"),
    (None, False, 1, "8"),
    ("Yan", True, 1, "6"),
    ("Cy", False, 2, "5"),
    ("Nil", False, 1, None),
]
EXPECTED_BOARD = [
    ("Nil", None, 1),
    ("Ana", 8, 3),
    ("Ben", 8, 4),
    (None, 8, 5),
    ("Cy", 5, 7),
    ("Cy", 5, 7),
    ("Zed", 10, None),
    ("Yan", 6, None),
]
BOARD_COLUMNS = ("display_name", "points", "student_rank")


def score(day, person_id, points, student=None, other_id=None):
    return (day, person_id, student, other_id, points and Decimal(points))


@pytest.fixture
def outing(contest):
    people = {str(index): person for index, person in enumerate(PEOPLE)}
    contest.add(
        ROSTER,
        [(key, name, None, is_adult) for key, (name, is_adult, _, _) in people.items()],
    )
    identities = [
        (key, "inat") for key, person in people.items() for _ in range(person[2])
    ]
    contest.add(STUDENT_IDENTITIES, identities)
    contest.add(
        STUDENT_IDENTITIES, [("1", "INAT", "di", True), ("1", "inat", "di", False)]
    )
    contest.add(
        DAILY_SCORES, [score(NINTH, key, person[3]) for key, person in people.items()]
    )
    contest.add(TRIP_WINDOWS, [("main", NINTH, NINTH), ("Main", TENTH, ELEVENTH)])
    return contest


def test_adults_leave_rank_gaps_and_names_break_ties(outing):
    assert (
        collect_ordered(outing.run(standings.trip_board), *BOARD_COLUMNS)
        == EXPECTED_BOARD
    )


def test_days_are_ranked_independently_and_sorted_newest_first(outing):
    outing.add(DAILY_SCORES, [score(TENTH, "2", "1"), score(None, "3", "-0.5")])
    board_rows = collect_ordered(outing.run(standings.day_scoreboard), *BOARD_COLUMNS)
    assert board_rows == [("Ana", -1, 1), ("Ben", 1, 1), *EXPECTED_BOARD]


def test_person_column_is_configurable(outing):
    outing.add(DAILY_SCORES, [score(NINTH, "2", "4", student="3")])
    board_df = outing.run(standings.trip_board, person_column="student_id")
    assert collect_ordered(board_df, *BOARD_COLUMNS) == [("Ana", 4, 1)]


def test_footnotes_list_adults_by_points_descending(outing):
    notes = ["Zed — 10 pts", "Yan — 6 pts"]
    outing.add(DAILY_SCORES, [score(TENTH, "2", "1")])
    assert rows(outing.run(standings.day_adult_notes)) == [(NINTH, notes)]
    assert rows(outing.run(standings.trip_adult_notes)) == [(notes,)]
    assert rows(outing.run(standings.format_note), "note_no", "note") == list(
        enumerate(notes, 1)
    )


@pytest.mark.parametrize("trip_key", ["Main", "unknown"])
def test_trip_without_scores_has_empty_board_and_null_footnote(outing, trip_key):
    assert rows(outing.run(standings.trip_board, trip_key)) == []
    assert rows(outing.run(standings.trip_adult_notes, trip_key)) == [(None,)]


def test_unified_board_counts_score_once_per_account_and_ranks_before_rounding(contest):
    contest.add(ACCOUNTS, [{"user_id": user_id} for user_id in "abc"])
    scores = [score(None, "a", "2", "a"), score(NINTH, "a", "0.4", None, "b")]
    contest.add(DAILY_SCORES, [*scores, score(None, "b", "1.7")])
    board_rows = rows(
        contest.run(standings.unified_board), "user_id", "total_score", "rank"
    )
    assert board_rows == [("a", 2, 1), ("b", 2, 2), ("c", 0, 3)]


def test_gap_filled_board_adds_placeholder_row_for_day_without_scores(contest):
    scores = [
        score(NINTH, "a", "1.5"),
        score(NINTH, "b", "2.4"),
        score(ELEVENTH, None, None),
    ]
    contest.add(DAILY_SCORES, [*scores, score(None, "a", "9")])
    assert collect_ordered(contest.run(standings.gap_filled_board)) == [
        (ELEVENTH, None, 0, 1, 1),
        (TENTH, None, 0, 0, 1),
        (NINTH, "a", 2, 1, 1),
        (NINTH, "b", 2, 1, 1),
    ]


def test_cumulative_totals_carry_forward_when_person_has_no_score(contest):
    contest.add(DAILY_SCORES, [score(NINTH, "a", "1"), score(ELEVENTH, "b", "2")])
    contest.add(DAILY_SCORES, [score(NINTH, "b", None), score(TENTH, None, "5")])
    assert rows(contest.run(standings.cumulative_standings)) == [
        (NINTH, "a", 1, 1, None),
        (NINTH, "b", 0, 2, None),
        (ELEVENTH, "a", 1, 2, -1),
        (ELEVENTH, "b", 2, 1, 1),
    ]
