"""End-to-end tests for running a contest through the CLI."""

import json
import re
from datetime import date
from pathlib import Path

import pytest

from fieldtally import cli
from fieldtally.plans import catalog
from fieldtally.schemas import OBSERVATION_PAGES, OBSERVATIONS, SIGNUPS, TRIP_WINDOWS
from fieldtally.sources.warehouse import read_table
from tests.support import document, page, rows, sighting


@pytest.fixture
def run(spark, contest, capsys):
    def run_command(command: str, *args: str, status: int = 0) -> str:
        assert (
            cli.main([*command.split(), *args, "--data", contest.folder], spark)
            == status
        )
        return capsys.readouterr().out

    return run_command


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog())
    assert all(line.endswith(".") for line in lines)


def test_pipeline_builds_leaderboards_from_landed_pages(run, contest, tmp_path):
    observations = [
        document(1, "2025-11-10", quality_grade="research"),
        document(2, "2025-11-11"),
    ]
    contest.add(OBSERVATION_PAGES, [page(1, *observations, project="p")])
    assert json.loads(run("ingest --project p"))["submitted"] == 2
    run("open-run first")

    contest.add(
        OBSERVATION_PAGES, [page(2, document(3, "2025-11-12", "ben"), project="p")]
    )
    assert json.loads(run("cycle --project p")) == {
        "upserted": 2,
        "run_id": "first",
        "scored": 3,
    }
    assert run("top overall").index("ana") < run("top overall").index("ben")

    run("query points_board --format csv --output", str(tmp_path / "board"))
    [csv_file] = (tmp_path / "board").glob("*.csv")
    assert csv_file.read_text().split()[1:] == ["ana,2,4.000000,1", "ben,1,2.000000,1"]

    run("score --run-id trial --weights 100 0 0")
    assert "|300.000000" in run(
        "sql", "SELECT sum(points) FROM observation_scores GROUP BY run_id"
    )
    assert "|200.000000" in run("run-board --run-id trial")
    assert "|4.000000" in run("top points")
    assert json.loads(run("audit-published"))["failed_checks"] == 0
    assert "ben" in run(
        "sql --view all_time_board", "SELECT max(user_login) FROM all_time_board"
    )


def test_contest_bootstraps_from_empty_directory(spark, capsys, tmp_path):
    responses_dir = tmp_path / "responses"
    responses_dir.mkdir()
    dates_by_id = {1: "2025-11-08", 2: "2025-11-09", 3: "2025-11-10"}
    results = [
        document(obs_id, day, day=day, observed_on=day)
        for obs_id, day in dates_by_id.items()
    ]
    (responses_dir / "1.json").write_text(json.dumps({"results": results}))
    commands = [
        ["land", str(responses_dir), "--project", "p"],
        ["ingest", "--project", "p"],
        ["repair"],
        ["set-scope", "--south", "80"],
        ["set-scope", "--first-day", "2025-11-09"],
        ["cycle", "--project", "p", "--new-run", "first"],
    ]
    for command in commands:
        assert cli.main([*command, "--data", str(tmp_path / "data")], spark) == 0
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["scored"] == 2


def test_land_is_idempotent_and_superseded_versions_are_listed(run, contest, tmp_path):
    responses_dir = tmp_path / "responses"
    responses_dir.mkdir()
    (responses_dir / "1.json").write_text(
        json.dumps({"results": [{"id": 1}, {"id": 2}]}, indent=2)
    )
    # Simulate a corrupt response with synthetic bytes.
    (responses_dir / "2.json").write_bytes(b"\xff\xfe<html>")
    for _ in range(2):
        run("land --project p", str(responses_dir))
        assert json.loads(run("ingest --project p"))["submitted"] == 2
    superseded_paths = [
        str(Path(line).relative_to(contest.folder))
        for line in run("superseded").split()
    ]
    assert run("loads").count("|project") == 2
    normalized_paths = [
        re.sub("-[0-9a-f]{32}$", "", path)
        for path in superseded_paths
        if "load_log" not in path
    ]
    assert normalized_paths == [
        "load_actions/part-observations/0000000001-full",
        "observations/0000000001-partial",
        "quarantine/part-ingest-project-p/0000000001-full",
    ]


def test_invalid_request_prints_error_without_traceback(spark, capsys, tmp_path):
    for command, expected_error in (
        ("ingest", "a trip needs"),
        ("repair", "no table observations"),
    ):
        assert cli.main([command, "--data", str(tmp_path)], spark) == 2
        assert expected_error in capsys.readouterr().err


def test_nested_columns_are_written_to_csv_as_json(run, tmp_path):
    run(
        "sql --format csv --output",
        str(tmp_path / "out"),
        "SELECT array(1, 2) AS numbers",
    )
    [csv_file] = (tmp_path / "out").glob("*.csv")
    assert csv_file.read_text().split() == ["numbers", '"[1,2]"']


def test_audit_exits_nonzero_only_when_checks_fail(run, contest):
    assert json.loads(run("audit"))["failed_checks"] == 0
    contest.add(OBSERVATIONS, [sighting(1)])
    assert json.loads(run("audit", status=1))["failed_checks"] == 1


def test_set_trip_upserts_trip_windows(run, spark, contest):
    for window in ("main 2025-01-01 2025-01-02", "Main 2025-01-01 2025-01-02"):
        run(f"set-trip {window}")
    run("set-trip main 2025-03-01 2025-03-02")
    windows = rows(
        read_table(spark, contest.folder, TRIP_WINDOWS), "trip_key", "end_date"
    )
    assert windows == [("Main", date(2025, 1, 2)), ("main", date(2025, 3, 2))]


@pytest.mark.parametrize(
    "command",
    [
        *(f"build {name}" for name in cli.BUILD_JOBS),
        "stream accounts --files-per-batch 1",
        "sync --project p --overlap-seconds 60",
        "soft-delete",
        "scoreboards --project p",
        "upsert-accounts",
        "backfill-accounts",
        "refresh",
        "repair",
    ],
)
def test_job_writes_output_to_data_directory(run, contest, command):
    contest.add(SIGNUPS, [{"id": "a"}])
    contest.add(OBSERVATIONS, [sighting(2, observed_on=date(2025, 11, 9))])
    contest.add(OBSERVATION_PAGES, [page(1, document(1, None), project="p")])
    run(command)
    assert list(Path(contest.folder).rglob("_SUCCESS"))
