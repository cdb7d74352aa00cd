"""Tests for accounts, email uniqueness and the audit job. All email addresses are fictional."""

import json
from pathlib import Path

import pytest

from fieldtally.functions.text import PLACEHOLDER_EMAIL
from fieldtally.jobs.accounts import backfill_accounts, upsert_accounts
from fieldtally.jobs.audit import audit_tables
from fieldtally.operators.accounts import filter_visible_accounts
from fieldtally.plans import accounts, audit
from fieldtally.schemas import (
    ACCOUNT_UPDATES,
    ACCOUNTS,
    OBSERVATIONS,
    REFUSED_ACCOUNTS,
    ROSTER,
    SCORE_ENTRIES,
    SIGNUPS,
)
from tests.support import at, rows, sighting

OPENED = at("2025-01-01")
MONDAY = at("2025-12-01")
TUESDAY = at("2025-12-02")


def account(user_id, email):
    return (user_id, email, "sso", OPENED, OPENED)


def collect_refused_accounts(contest):
    return rows(contest.warehouse.read_parts(REFUSED_ACCOUNTS), "user_id", "reason")


def test_upsert_applies_latest_update_and_overwrites_with_defaults(contest):
    contest.add(ACCOUNTS, [account("a", "a@x.example"), account("idle", None)])
    updates = [
        (9, "a", "early@x.example", "oauth", MONDAY),
        (1, "a", "tied@x.example", "oauth", TUESDAY),
        (2, "a", "  ", None, TUESDAY),
        (3, "b", None, "", MONDAY),
        (4, None, "nobody@x.example", None, MONDAY),
        (4, None, "nobody@x.example", None, MONDAY),
        (5, "c", "nobody@x.example", None, TUESDAY),
    ]
    contest.add(ACCOUNT_UPDATES, updates)
    report = upsert_accounts(contest.warehouse, placeholder="none@x.example")
    assert rows(contest.warehouse.read(ACCOUNTS)) == [
        ("a", "none@x.example", "email", OPENED, TUESDAY),
        ("b", "none@x.example", "", MONDAY, MONDAY),
        ("c", "nobody@x.example", "email", TUESDAY, TUESDAY),
        account("idle", None),
    ]
    assert (report.accepted, report.refused) == (3, 1)
    assert collect_refused_accounts(contest) == [(None, "no_user_id")]
    assert rows(contest.warehouse.read_parts(REFUSED_ACCOUNTS), "update_id") == [(4,)]


def test_email_uniqueness_is_checked_against_pre_batch_snapshot_even_on_rerun(contest):
    contest.add(ACCOUNTS, [account("a", "éva@x.example"), account("d", "d@x.example")])
    updates = [
        (1, "a", "moved@x.example", None, MONDAY),
        (2, "b", "ÉVA@x.example", None, MONDAY),
        (3, "c", "d@x.example", None, MONDAY),
        (4, "d", "D@x.example", None, MONDAY),
        (5, "e", " d@x.example", None, MONDAY),
    ]
    contest.add(ACCOUNT_UPDATES, updates)
    assert upsert_accounts(contest.warehouse) == upsert_accounts(contest.warehouse)
    assert rows(contest.warehouse.read(ACCOUNTS), "user_id", "email") == [
        ("a", "moved@x.example"),
        ("d", "d@x.example"),
        ("e", " d@x.example"),
    ]
    assert collect_refused_accounts(contest) == [
        (user_id, "email_taken") for user_id in "bcd"
    ]


def test_backfill_falls_back_to_metadata_only_for_null_email(contest):
    metadata = '{"email":"meta@x.example","provider":"oauth"}'
    contest.add(ACCOUNTS, [account("a", "meta@x.example")])
    signups = [
        ("a", None, metadata, MONDAY),
        ("b", "", metadata, MONDAY),
        ("c", None, '{"Email":"c@x.example","profile":{"provider":"sso"}}', None),
        ("0", "META@x.example", "[]", None),
    ]
    contest.add(SIGNUPS, signups)
    assert rows(contest.run(accounts.email_conflicts)) == [
        ("meta@x.example", "0", 2, False, True),
        ("meta@x.example", "a", 2, True, True),
    ]
    assert backfill_accounts(contest.warehouse, TUESDAY).accepted == 3
    assert rows(contest.warehouse.read(ACCOUNTS)) == [
        ("a", "meta@x.example", "oauth", OPENED, TUESDAY),
        ("b", PLACEHOLDER_EMAIL, "oauth", TUESDAY, TUESDAY),
        ("c", PLACEHOLDER_EMAIL, "email", TUESDAY, TUESDAY),
    ]
    assert collect_refused_accounts(contest) == [("0", "email_taken")]


@pytest.mark.parametrize(
    ("role", "caller", "seen"),
    [
        ("service_role", None, ["a", "b"]),
        ("authenticated", "a", ["a"]),
        ("authenticated", None, []),
        ("anon", "a", []),
    ],
)
def test_account_visibility_is_restricted_by_role(contest, role, caller, seen):
    accounts_df = contest.add(
        ACCOUNTS, [account("a", "a@x.example"), account("b", "b@x.example")]
    )
    assert [
        user_id
        for (user_id,) in rows(
            filter_visible_accounts(accounts_df, role, caller), "user_id"
        )
    ] == seen


def published_findings(report) -> list[dict]:
    return json.loads(
        "".join(file.read_text() for file in Path(report.location).glob("part-*"))
    )


def test_clean_audit_publishes_empty_array_and_all_row_counts(contest):
    contest.add(ACCOUNTS, [account("a", "a@x.example")])
    report = audit_tables(contest.warehouse)
    assert published_findings(report) == rows(report.findings) == []
    assert report.table_rows == {
        "accounts": 1,
        **dict.fromkeys(("observations", "roster", "score_entries", "trip_windows"), 0),
    }


def test_audit_reports_each_injected_violation(contest):
    emails = ["A@x.example", "a@x.example", " a@x.example", " ", " ", None]
    contest.add(ACCOUNTS, [account(str(i), email) for i, email in enumerate(emails)])
    contest.add(
        OBSERVATIONS, [sighting(1, raw_json=text) for text in ("{}", None, "{ }")]
    )
    contest.add(SCORE_ENTRIES, [("r", None), ("r", None), ("r", "s"), ("q", "s")])
    report = audit_tables(contest.warehouse)
    expected = [
        ("blank_email", "accounts", 3, 6),
        ("duplicate_email", "accounts", 2, 6),
        ("duplicate_key", "observations", 3, 3),
        ("missing_document", "observations", 2, 3),
        ("null_key", "score_entries", 2, 4),
    ]
    assert [row[:4] for row in rows(report.findings)] == expected
    assert [
        tuple(finding.values())[:4] for finding in published_findings(report)
    ] == expected


def test_counts_orphan_references_ignoring_null_foreign_keys(contest):
    contest.add(ROSTER, [{"id": "s"}])
    contest.add(SCORE_ENTRIES, [(None, "s"), (None, "S"), (None, "S"), ("r", None)])
    assert rows(contest.run(audit.orphan_references)) == [
        ("score_entries", "score_run_id", "r", 1),
        ("score_entries", "student_id", "S", 2),
    ]


def test_later_backfill_sets_updated_at_and_preserves_created_at(contest):
    contest.add(SIGNUPS, [{"id": "a"}])
    for run_date in ("2025-12-01", "2025-12-05"):
        backfill_accounts(contest.warehouse, at(run_date))
    timestamps = rows(contest.warehouse.read(ACCOUNTS), "created_at", "updated_at")
    assert timestamps == [(at("2025-12-01"), at("2025-12-05"))]
