"""Tests for the legacy per-student score entries."""

import json
from decimal import Decimal

import pytest

from fieldtally.jobs.scoring import REBUILT_SCORE_ENTRIES, rebuild_score_entries
from fieldtally.operators.legacy import aggregate_breakdowns_by_login
from fieldtally.plans import boards, legacy
from fieldtally.schemas import (
    DAILY_SCORES,
    OBSERVATIONS,
    ROSTER,
    SCORE_ENTRIES,
    SCORE_RUNS,
    STUDENT_IDENTITIES,
)
from fieldtally.sources.warehouse import Warehouse
from tests.support import at, collect_ordered, rows, settings, sighting


@pytest.fixture
def contest(contest):
    contest.add(SCORE_RUNS, [("now", at("2025-02-02")), ("before", at("2025-02-01"))])
    roster = [
        ("a", "Ana", "ana", None, None),
        ("b", "Ben", "ben", True, False),
        ("x", "Ex", "ex", False, True),
    ]
    contest.add(ROSTER, roster)
    return contest


def entry(student_id, points, breakdown=None, run="now"):
    return (run, student_id, None if points is None else Decimal(points), breakdown)


def test_breakdowns_sum_only_case_sensitive_top_level_keys(contest):
    breakdowns = [
        '{"D":1,"RG":"2","novelty_sum":1.5}',
        '{"O":null,"rg":7,"before":{"U":9},"rarity_sum":"0.25","assists_count":3}',
        '[{"D":5}]',
        '{"D":5',
        None,
    ]
    contest.add(SCORE_ENTRIES, [entry("a", 1, breakdown) for breakdown in breakdowns])
    contest.add(
        SCORE_ENTRIES, [entry("b", None), entry("x", 9), entry("a", 9, run="before")]
    )
    assert collect_ordered(contest.run(legacy.breakdown_board)) == [
        ("ben", "Ben", None, 0, 0, 0, 0, True),
        ("ana", "Ana", 5, 3, 1.5, 0.25, 3, None),
    ]
    assert rows(contest.run(legacy.adult_student_split)) == [
        (True, 1, None),
        (None, 1, 5),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "breakdown", ['{"D":1.5}', '{"novelty_sum":"lots"}', '{"U":true}']
)
def test_malformed_number_raises_only_for_included_entries(
    spark, contest, breakdown, ansi
):
    contest.add(
        SCORE_ENTRIES,
        [entry("a", 1), entry("x", 1, breakdown), entry("?", 1, breakdown)],
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert len(contest.run(legacy.breakdown_board).collect()) == 1
        contest.add(SCORE_ENTRIES, [entry("a", 1, breakdown)])
        with pytest.raises(Exception, match="malformed number"):
            contest.run(legacy.breakdown_board).collect()


def test_duplicate_identities_fan_out_entries(contest):
    contest.add(SCORE_ENTRIES, [entry("x", 2, '{"O":1}')] * 2)
    contest.add(STUDENT_IDENTITIES, [("x", "inat", "ex")] * 3 + [("x", "inat", None)])
    board_df = contest.run(legacy.identity_breakdown_board)
    actual = collect_ordered(board_df, "inat_login", "total_points", "obs_count")
    assert actual == [("ex", 12, 6), (None, 4, 2)]


def test_duplicate_entries_and_shared_logins_do_not_fan_out_observations(contest):
    contest.add(ROSTER, [("twin", "Twin", "ana")])
    contest.add(
        SCORE_ENTRIES, [entry(student_id, 1) for student_id in ("a", "a", "twin", "x")]
    )
    contest.add(
        OBSERVATIONS, [sighting(1, "ana"), sighting(2, "ben"), sighting(3, "ex")]
    )
    assert rows(contest.run(boards.participant_board), "user_login", "obs_count") == [
        ("ana", 1)
    ]


def test_run_over_run_changes_and_per_run_counts(contest):
    previous = {"up": 1, "down": 3, "same": None, "dropped": 2}
    current = {"up": 2, "down": -1, "same": 0, "new": None, None: 5}
    contest.add(
        SCORE_ENTRIES, [entry(*item, run="before") for item in previous.items()]
    )
    contest.add(SCORE_ENTRIES, [entry(*item) for item in current.items()])
    contest.add(SCORE_RUNS, [("unstarted", None)])
    assert rows(contest.run(legacy.run_over_run_changes)) == [
        ("down", 3, -1, -4, "down"),
        ("dropped", 2, None, -2, "dropped"),
        ("new", None, 0, 0, "new"),
        ("same", 0, 0, 0, "same"),
        ("up", 1, 2, 1, "up"),
    ]
    counts = rows(
        contest.run(legacy.run_headcount), "recency", "entry_count", "student_count"
    )
    assert counts == [(1, 5, 4), (2, 4, 4), (3, 0, 0)]


def test_derived_entries_match_formulas_and_round_trip(contest):
    def make_sighting(obs_id, login, taxon, day, grade):
        observed_at = day and at(f"2025-11-{day}")
        return sighting(
            obs_id, login, taxon, observed_at=observed_at, quality_grade=grade
        )

    contest.add(ROSTER, [("c", "Cy", None)])
    sightings = [
        make_sighting(1, "ana", 1, "10", "casual"),
        make_sighting(2, "ana", 1, "15", "research"),
        make_sighting(3, "ana", None, "10", None),
        make_sighting(4, "ben", 1, "13", "research"),
        make_sighting(5, "ben", 2, None, "needs_id"),
    ]
    contest.add(OBSERVATIONS, sightings)

    derived = rows(contest.run(legacy.compute_legacy_breakdowns))

    assert [row[:-1] for row in derived] == [
        ("now", "a", 6 + 1 + 0.5, 3, 1, 0, 1, 1, 1, 0.5, 0),
        ("now", "b", 5 + 0.25 + 1.5 + 1, 2, 0, 1, 0, 1, 0.25, 1.5, 1),
        ("now", "c", 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert json.loads(derived[1][-1])["rarity_sum"] == 1.5
    entries_df = rebuild_score_entries(contest.warehouse)
    totals_df = aggregate_breakdowns_by_login(
        entries_df, contest.warehouse.read(ROSTER)
    )
    assert [row[2:7] for row in rows(totals_df)] == [
        (*row[2:4], *row[8:11]) for row in derived
    ]


def test_boards_can_read_rebuilt_entries_instead_of_source_entries(contest):
    contest.add(SCORE_ENTRIES, [entry("a", 99)])
    contest.add(STUDENT_IDENTITIES, [("a", "inat", "ana")])
    contest.add(OBSERVATIONS, [sighting(1), sighting(2, taxon=2)])
    entries_df = rebuild_score_entries(Warehouse(contest.spark, contest.folder))
    rebuilt_points = dict(rows(entries_df, "student_id", "total_points"))["a"]

    assert 0 < rebuilt_points < 99
    for plan in (legacy.breakdown_board, legacy.identity_breakdown_board):
        assert rows(contest.run(plan), "total_points") == [(99,)]
        board_df = contest.run(plan, entries=REBUILT_SCORE_ENTRIES)
        assert collect_ordered(board_df, "total_points")[0] == (rebuilt_points,)


@pytest.mark.parametrize("plan", [legacy.json_field, legacy.sum_breakdown])
def test_malformed_number_raises_in_plans_that_read_all_entries(contest, plan):
    contest.add(
        SCORE_ENTRIES, [{"student_id": "a", "breakdown_json": '{"D":"abc","O":2}'}]
    )
    with pytest.raises(Exception, match="malformed number"):
        contest.run(plan).select("student_id").collect()


def test_reconciliation_compares_three_scoring_schemes(contest):
    contest.add(SCORE_ENTRIES, [("now", "a", 4), ("now", "a", 1), ("before", "a", 90)])
    contest.add(
        DAILY_SCORES,
        [{"roster_id": "a", "points": 7}, {"student_id": "b", "points": 9}],
    )
    contest.add(OBSERVATIONS, [sighting(1), sighting(2)])
    zero_rows = [(roster_id, 0, 0, 0, 0) for roster_id in "bx"]
    assert rows(contest.run(legacy.score_reconciliation)) == [
        ("a", 5, 7, 3, 4),
        *zero_rows,
    ]
