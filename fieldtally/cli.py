"""Command-line interface. Jobs print a single-line JSON report; queries print or write rows."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, to_json

from fieldtally.functions.points import ScoringWeights
from fieldtally.functions.text import PLACEHOLDER_EMAIL
from fieldtally.jobs import (
    accounts,
    audit,
    boards,
    ingest,
    pages,
    scoring,
    sync,
    trips,
    upkeep,
)
from fieldtally.jobs.load_log import LOAD_LOG
from fieldtally.jobs.loading import DEFAULT_TARGET, LoadTarget
from fieldtally.jobs.reports import JobReport
from fieldtally.operators.scope import Bounds
from fieldtally.operators.sync import CURSOR_OVERLAP
from fieldtally.plans import catalog
from fieldtally.schemas import TRIP_WINDOWS
from fieldtally.session import build_session
from fieldtally.sources.warehouse import Warehouse
from fieldtally.streaming import activity, feeds, observations
from fieldtally.streaming.accounts import stream_accounts
from fieldtally.streaming.runner import Pace
from fieldtally.views import register_views

Options = dict[str, dict]
CommandResult = JobReport | DataFrame | None

STREAM_JOBS = {
    "ingest": observations.stream_ingest,
    "scores": observations.stream_scores,
    "boards": observations.stream_boards,
    "accounts": stream_accounts,
    "new-versions": feeds.stream_new_versions,
    "ingest-health": feeds.stream_ingest_health,
    "trip-totals": activity.stream_trip_totals,
    "field-sessions": activity.stream_field_sessions,
}

# Jobs that build a derived table and take no options.
BUILD_JOBS = {
    "accepted-documents": pages.validate_pages,
    "document-archive": pages.archive_documents,
    "history": upkeep.record_history,
    "daily-scores": scoring.rebuild_daily_scores,
    "score-entries": scoring.rebuild_score_entries,
    "day-sketches": trips.store_day_sketches,
}

# Top-N queries that serve the front page.
TOP_QUERIES = {
    "overall": boards.top_observers,
    "daily": boards.top_days,
    "points": boards.top_points,
    "entries": boards.top_entries,
}

_BOUNDS_OPTIONS: Options = {
    "--first-day": {"type": date.fromisoformat},
    "--last-day": {"type": date.fromisoformat},
    **{f"--{side}": {"type": float} for side in ("south", "west", "north", "east")},
}
_TARGET_OPTIONS: Options = {
    "--table": {"default": DEFAULT_TARGET.table},
    "--key-column": {"default": DEFAULT_TARGET.key_column},
    "--updated-column": {"default": DEFAULT_TARGET.updated_column},
}
_OUTPUT_OPTIONS: Options = {
    "--output": {"help": "a new folder to write all rows to, instead of showing some"},
    "--format": {"choices": ("parquet", "json", "csv"), "default": "parquet"},
    "--show": {"type": int, "default": 20, "help": "the number of rows to show"},
}
_QUERY_NAME_ARG = {"choices": sorted(catalog()), "metavar": "NAME"}
_PROJECT_OPTIONS: Options = {"--project": {"required": True}}
_RUN_OPTIONS: Options = {
    "--run-id": {"help": "defaults to the latest run in the ledger"}
}
_PLACEHOLDER_OPTIONS: Options = {"--placeholder": {"default": PLACEHOLDER_EMAIL}}


@dataclass(frozen=True)
class _Command:
    run: Callable[[Warehouse, Namespace], CommandResult]
    options: Options


_COMMANDS: dict[str, _Command] = {}


def _register_command(name: str, options: Options | None = None):
    """Register a subcommand, using the handler's docstring as its help text."""

    def decorator(handler):
        _COMMANDS[name] = _Command(handler, options or {})
        return handler

    return decorator


@_register_command("query", {"name": _QUERY_NAME_ARG} | _OUTPUT_OPTIONS)
def _query(warehouse: Warehouse, args: Namespace) -> CommandResult:
    """Run a named query without changing the data folder."""
    return catalog()[args.name](warehouse.spark, warehouse.inputs)


@_register_command(
    "sql",
    {"statement": {}, "--view": {**_QUERY_NAME_ARG, "action": "append", "default": []}}
    | _OUTPUT_OPTIONS,
)
def _sql(warehouse: Warehouse, args: Namespace) -> CommandResult:
    """Run Spark SQL against the tables and any named queries registered with --view."""
    register_views(warehouse.spark, warehouse.inputs, args.view)
    return warehouse.spark.sql(args.statement)


@_register_command("land", {"folder": {}, "--project": {}})
def _land(warehouse: Warehouse, args: Namespace) -> CommandResult:
    """Append a directory of saved API responses, one per file, to the landed pages."""
    return pages.land_responses(warehouse, args.folder, args.project)


_SCOPE_OPTIONS: Options = {
    "--user": {},
    "--mode": {"choices": list(map(str, ingest.IngestMode))},
    "--project": {},
    "--since": {"type": datetime.fromisoformat},
}


@_register_command("ingest", _SCOPE_OPTIONS | _BOUNDS_OPTIONS | _TARGET_OPTIONS)
def _ingest(warehouse: Warehouse, args: Namespace) -> CommandResult:
    """Ingest all document columns for a user, project or trip."""
    return ingest.ingest_as_asked(
        warehouse,
        _target_from_args(args),
        user_login=args.user,
        explicit_mode=args.mode,
        project_slug=args.project,
        trip=_bounds(args),
        since=args.since,
    )


_OVERLAP_OPTIONS: Options = {
    "--overlap-seconds": {"type": float, "default": CURSOR_OVERLAP.total_seconds()}
}


@_register_command(
    "sync", _PROJECT_OPTIONS | _OVERLAP_OPTIONS | _BOUNDS_OPTIONS | _TARGET_OPTIONS
)
def _sync(warehouse: Warehouse, args: Namespace) -> CommandResult:
    """Incrementally load the scoring columns for a project's changes since the last sync."""
    overlap = timedelta(seconds=args.overlap_seconds)
    return sync.incremental_sync(
        warehouse, args.project, _bounds(args), overlap, _target_from_args(args)
    )


@_register_command("set-scope", _BOUNDS_OPTIONS)
def _set_scope(warehouse: Warehouse, args: Namespace) -> CommandResult:
    """Set the date range and bounding box for scoring. Omitted bounds are cleared."""
    return scoring.set_scope(warehouse, _bounds(args))


@_register_command("open-run", {"run_id": {}})
def _open_run(warehouse: Warehouse, args: Namespace) -> CommandResult:
    """Record a run in the ledger as starting now, making it the latest run."""
    return scoring.record_run(warehouse, args.run_id, datetime.now(UTC))


_WEIGHT_OPTIONS: Options = {
    "--weights": {
        "nargs": 3,
        "type": int,
        "default": (),
        "metavar": ("EACH", "RESEARCH", "FIRST"),
    }
}


@_register_command("score", _RUN_OPTIONS | _WEIGHT_OPTIONS)
def _score(warehouse: Warehouse, args: Namespace) -> CommandResult:
    """Score the observations in the configured scope and store the results as a run."""
    return scoring.compute_scores(
        warehouse, args.run_id, weights=ScoringWeights(*args.weights)
    )


@_register_command("refresh", _RUN_OPTIONS)
def _refresh(warehouse: Warehouse, args: Namespace) -> CommandResult:
    """Rebuild the stored overall and daily leaderboards from a run's scores."""
    return boards.refresh_boards(warehouse, args.run_id)


@_register_command(
    "cycle",
    _PROJECT_OPTIONS
    | _BOUNDS_OPTIONS
    | {"--new-run": {"help": "score as a new run with this id"}},
)
def _cycle(warehouse: Warehouse, args: Namespace) -> CommandResult:
    """Sync, score and refresh, in that order."""
    return sync.sync_score_refresh(warehouse, args.project, _bounds(args), args.new_run)


@_register_command("scoreboards", _PROJECT_OPTIONS | _BOUNDS_OPTIONS)
def _scoreboards(warehouse: Warehouse, args: Namespace) -> CommandResult:
    """Sync, soft-delete removed observations, score, and rank participants by day and by trip."""
    return sync.sync_to_scoreboards(warehouse, args.project, _bounds(args))


@_register_command("top", {"board": {"choices": list(TOP_QUERIES)}} | _OUTPUT_OPTIONS)
def _top(warehouse: Warehouse, args: Namespace) -> CommandResult:
    """Read the top rows of a stored leaderboard or of the latest run's stored scores."""
    return TOP_QUERIES[args.board](warehouse)


@_register_command(
    "run-board",
    {"--run-id": {**_RUN_OPTIONS["--run-id"], "action": "append"}} | _OUTPUT_OPTIONS,
)
def _run_board(warehouse: Warehouse, args: Namespace) -> CommandResult:
    """Rank all observers by their stored points in each of the given runs."""
    return boards.run_board(warehouse, args.run_id).orderBy(
        "run_id", "rank", "user_login"
    )


@_register_command("loads", _OUTPUT_OPTIONS)
def _loads(warehouse: Warehouse, args: Namespace) -> CommandResult:
    """Read the log of loads and syncs, newest first."""
    return warehouse.read_parts(LOAD_LOG).orderBy(desc("load_no"))


@_register_command("build", {"name": {"choices": list(BUILD_JOBS)}})
def _build(warehouse: Warehouse, args: Namespace) -> None:
    """Publish a derived table."""
    BUILD_JOBS[args.name](warehouse)


@_register_command("repair")
def _repair(warehouse: Warehouse, args: Namespace) -> CommandResult:
    """Backfill observation columns that one of the loaders left empty."""
    return upkeep.repair_observations(warehouse)


@_register_command("soft-delete")
def _soft_delete(warehouse: Warehouse, args: Namespace) -> CommandResult:
    """Soft-delete observations that are missing from a full snapshot of their scope."""
    return upkeep.soft_delete(warehouse)


_DATE_ARG = {"type": date.fromisoformat}


@_register_command("set-trip", {"key": {}, "start": _DATE_ARG, "end": _DATE_ARG})
def _set_trip(warehouse: Warehouse, args: Namespace) -> None:
    """Insert a trip window or update its dates."""
    trip_window_df = warehouse.spark.createDataFrame(
        [(args.key, args.start, args.end)], TRIP_WINDOWS.ddl
    )
    trips.upsert_trip_windows(warehouse, trip_window_df)


@_register_command("upsert-accounts", _PLACEHOLDER_OPTIONS)
def _upsert_accounts(warehouse: Warehouse, args: Namespace) -> CommandResult:
    """Apply the batch of account upsert requests."""
    return accounts.upsert_accounts(warehouse, args.placeholder)


_RUN_TIME_OPTIONS: Options = {
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "defaults to now; repeat it to restart",
    }
}


@_register_command("backfill-accounts", _PLACEHOLDER_OPTIONS | _RUN_TIME_OPTIONS)
def _backfill_accounts(warehouse: Warehouse, args: Namespace) -> CommandResult:
    """Upsert an account for every signup."""
    run_time = args.run_time or datetime.now(UTC)
    return accounts.backfill_accounts(warehouse, run_time, args.placeholder)


@_register_command("audit")
def _audit(warehouse: Warehouse, args: Namespace) -> CommandResult:
    """Check emails, documents and keys. Exits with 1 if a check fails."""
    return audit.audit_tables(warehouse)


@_register_command("audit-published", _RUN_OPTIONS)
def _audit_published(warehouse: Warehouse, args: Namespace) -> CommandResult:
    """Check required columns and reconcile leaderboards with scores. Exits with 1 on failure."""
    return audit.audit_published(warehouse, args.run_id)


_TRIGGER_OPTIONS: Options = {
    "--interval": {
        "help": 'such as "1 minute"; without it, the stream ends when caught up'
    },
    "--files-per-batch": {"type": int},
}


@_register_command(
    "stream", {"name": {"choices": list(STREAM_JOBS)}} | _TRIGGER_OPTIONS
)
def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Start or resume a stream."""
    STREAM_JOBS[args.name](
        warehouse, Pace(args.interval, args.files_per_batch)
    ).awaitTermination()


@_register_command("superseded")
def _superseded(warehouse: Warehouse, args: Namespace) -> None:
    """List the paths of superseded table versions, which can be expired once no longer in use."""
    for path in warehouse.superseded():
        print(path)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog().items():
            print(f"{name:28}{query.__doc__.splitlines()[0]}")
        return 0
    warehouse = Warehouse(spark or build_session(), args.data)
    try:
        result = _COMMANDS[args.command].run(warehouse, args)
    except (ValueError, FileNotFoundError) as exc:
        print(f"fieldtally {args.command}: error: {exc}", file=sys.stderr)
        return 2
    if isinstance(result, JobReport):
        print(result.to_json())
    elif result is not None:
        _write_or_show(result, args)
    return int(
        isinstance(result, JobReport) and getattr(result, "failed_checks", 0) > 0
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if not args.output:
        df.show(args.show, truncate=False)
        return
    if args.format == "csv":
        nested_columns = [
            name
            for name, dtype in df.dtypes
            if dtype.startswith(("array", "struct", "map"))
        ]
        df = df.withColumns({name: to_json(name) for name in nested_columns})
    df.write.save(args.output, args.format, header=True)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="fieldtally", description="Ingest, score and rank observations."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, command in _COMMANDS.items():
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--data", required=True, help="the contest's data folder"
        )
        for flag, kwargs in command.options.items():
            subparser.add_argument(flag, **kwargs)
    return parser


def _bounds(args: Namespace) -> Bounds:
    return Bounds(
        args.first_day, args.last_day, args.south, args.west, args.north, args.east
    )


def _target_from_args(args: Namespace) -> LoadTarget:
    return LoadTarget(args.table, args.key_column, args.updated_column)
