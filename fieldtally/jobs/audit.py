"""Data quality audits for input and published tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fieldtally import schemas
from fieldtally.jobs.reports import JobReport
from fieldtally.operators import boards, published
from fieldtally.operators.audit import findings, build_json_report, run_checks
from fieldtally.operators.joins import union_all
from fieldtally.operators.runs import get_latest_run_id, run_id_literal
from fieldtally.operators.scope import attributed
from fieldtally.schemas import DAILY_BOARD, OBSERVATION_SCORES, OVERALL_BOARD, Table
from fieldtally.sources.scratch import checkpoint
from fieldtally.sources.warehouse import StoredTable, Warehouse

AUDIT_FINDINGS = Table("audit_findings", {"report": "string"})
PUBLISHED_FINDINGS = AUDIT_FINDINGS.renamed("published_findings")

# Columns that must not contain nulls.
REQUIRED_SCORE_COLUMNS = ("run_id", "user_login", "inat_obs_id", "points")
REQUIRED_INPUT_COLUMNS = (
    (schemas.OBSERVATIONS, ("inat_obs_id", "raw_json")),
    (schemas.ACCOUNTS, tuple(schemas.ACCOUNTS.columns)),
    (schemas.TRIP_WINDOWS, tuple(schemas.TRIP_WINDOWS.columns)),
)

_BOARD_BUILDERS = (
    (OVERALL_BOARD, boards.overall_board),
    (DAILY_BOARD, boards.daily_board),
)


@dataclass(frozen=True)
class AuditReport(JobReport):
    """Input audit results. Findings are written to the `location` directory as one JSON array."""

    failed_checks: int
    table_rows: dict[str, int]
    location: str
    findings: DataFrame = field(repr=False)


@dataclass(frozen=True)
class PublishedAuditReport(JobReport):
    """Audit results for the published tables.

    `checks` contains every check result. Failed checks are written to `location` as one JSON array.
    """

    failed_checks: int
    location: str
    checks: DataFrame = field(repr=False)


def audit_tables(warehouse: Warehouse) -> AuditReport:
    """Validate emails, source documents and keys, and publish the failed checks."""
    checks_df = checkpoint(run_checks(warehouse.read))
    findings_df = findings(checks_df)
    location = warehouse.table(AUDIT_FINDINGS).publish_text(
        build_json_report(findings_df)
    )
    # Safe to collect: there is only one row per table and check.
    results = checks_df.collect()
    row_counts = {result.table_name: result.table_rows for result in results}
    failed_count = sum(result.violations > 0 for result in results)
    return AuditReport(failed_count, row_counts, location, findings_df).logged()


def audit_published(
    warehouse: Warehouse, run_id: str | None = None
) -> PublishedAuditReport:
    """Validate required columns and keys, and reconcile leaderboards with a run's stored scores.

    Defaults to the latest run. Raises an error if a table or required column is missing.
    """
    partitions = [
        partition
        for partition in warehouse.parts(OBSERVATION_SCORES)
        if partition.exists()
    ]
    if not partitions:
        raise FileNotFoundError(
            f"there is no table {OBSERVATION_SCORES.name} in {warehouse.root}"
        )
    scores_df = union_all(
        [
            _read_with_required_columns(partition, REQUIRED_SCORE_COLUMNS)
            for partition in partitions
        ]
    )
    if run_id is None:
        run_id = get_latest_run_id(warehouse.read(schemas.SCORE_RUNS))
    run_scores_df = attributed(scores_df).filter(
        col("run_id") == run_id_literal(run_id)
    )

    results = [
        published.count_nulls(scores_df, "scores", REQUIRED_SCORE_COLUMNS),
        published.count_duplicate_keys(scores_df, "scores", OBSERVATION_SCORES.key),
    ]
    for table_def, required_columns in REQUIRED_INPUT_COLUMNS:
        input_df = _read_with_required_columns(
            warehouse.existing(table_def), required_columns
        )
        results.append(
            published.count_nulls(input_df, table_def.name, required_columns)
        )
    for table_def, build_board in _BOARD_BUILDERS:
        board_df = _read_with_required_columns(
            warehouse.existing(table_def), table_def.columns
        )
        results.append(
            published.count_duplicate_keys(board_df, table_def.name, table_def.key)
        )
        results.append(
            published.count_board_differences(
                board_df, build_board(run_scores_df), table_def
            )
        )

    checks_df = checkpoint(union_all(results))
    failed_df = checks_df.filter(col("violations") > 0)
    location = warehouse.table(PUBLISHED_FINDINGS).publish_text(
        build_json_report(failed_df)
    )
    return PublishedAuditReport(failed_df.count(), location, checks_df).logged()


def _read_with_required_columns(
    table: StoredTable, required_columns: Iterable[str]
) -> DataFrame:
    if missing_columns := sorted(set(required_columns) - table.stored_columns()):
        raise ValueError(f"{table.layout.name} lacks the columns {missing_columns}")
    return table.read()
