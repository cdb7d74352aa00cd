"""Data quality checks for keys and constraints that Parquet cannot enforce."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    lower,
    map_from_arrays,
    sort_array,
    struct,
    to_json,
    when,
)

from fieldtally import schemas
from fieldtally.functions.points import or_zero
from fieldtally.functions.text import is_blank
from fieldtally.operators.joins import union_all
from fieldtally.schemas import Table

Reader = Callable[[Table], DataFrame]

AUDITED_TABLES = (
    schemas.ACCOUNTS,
    schemas.OBSERVATIONS,
    schemas.ROSTER,
    schemas.SCORE_ENTRIES,
    schemas.TRIP_WINDOWS,
)

# Check name -> (severity, message).
CHECKS = {
    "blank_email": ("high", "Some accounts have no email."),
    "duplicate_email": ("high", "Some accounts share an email, ignoring case."),
    "missing_document": ("medium", "Some observations lack their source document."),
    "null_key": ("high", "Some rows have a null in their key."),
    "duplicate_key": ("high", "Some rows share their key."),
}

# (child table, foreign key column, parent table). Each column references the parent's `id`.
FOREIGN_KEYS = (
    (schemas.DAILY_SCORES, "roster_id", schemas.ROSTER),
    (schemas.SCORE_ENTRIES, "student_id", schemas.ROSTER),
    (schemas.STUDENT_IDENTITIES, "user_id", schemas.ROSTER),
    (schemas.SCORE_ENTRIES, "score_run_id", schemas.SCORE_RUNS),
    (schemas.ACCOUNTS, "user_id", schemas.SIGNUPS),
)


def run_checks(read_table: Reader) -> DataFrame:
    """Return `violations` and `table_rows` per table and check, including checks that pass."""
    email = col("email")
    raw_json = col("raw_json")
    emails = read_table(schemas.ACCOUNTS).select(
        when(~is_blank(email), lower(email)).alias("key")
    )
    documents = read_table(schemas.OBSERVATIONS).select(
        "raw_json", lit(1).alias("count")
    )
    document_checks = {"missing_document": raw_json.isNull() | (raw_json == "{}")}
    return union_all(
        [
            *(check_primary_key(read_table(table), table) for table in AUDITED_TABLES),
            _check_unique(emails, schemas.ACCOUNTS, "blank_email", "duplicate_email"),
            _count_violations(documents, schemas.OBSERVATIONS, document_checks),
        ]
    )


def check_primary_key(df: DataFrame, table: Table) -> DataFrame:
    """Count rows with a null in any key column and rows with a duplicate non-null key."""
    return _check_unique(df.select(*table.key), table, "null_key", "duplicate_key")


def findings(checks: DataFrame) -> DataFrame:
    """Return the failed checks with their severity and message. Empty if all checks pass."""
    descriptions = [
        struct(lit(severity).alias("severity"), lit(message).alias("message"))
        for severity, message in CHECKS.values()
    ]
    description = map_from_arrays(lit(list(CHECKS)), array(descriptions))[
        col("check_name")
    ]
    return checks.filter(col("violations") > 0).withColumns(
        {name: description[name] for name in ("severity", "message")}
    )


def build_json_report(failed_checks: DataFrame) -> DataFrame:
    """Serialize the findings (at most one per table and check) to one JSON array; `[]` if none."""
    sorted_findings = sort_array(collect_list(struct(*failed_checks.columns)))
    return failed_checks.agg(to_json(sorted_findings).alias("report"))


def find_orphan_references(read_table: Reader) -> DataFrame:
    """Return foreign key values missing from their parent table, with a row count for each."""

    def find_missing_ids(table: Table, column: str, parent: Table) -> DataFrame:
        id_counts = read_table(table).groupBy(col(column).alias("id")).count().dropna()
        return id_counts.join(read_table(parent), "id", "left_anti").select(
            lit(table.name).alias("table_name"),
            lit(column).alias("column_name"),
            col("id").alias("missing_id"),
            col("count").alias("row_count"),
        )

    return union_all([find_missing_ids(*foreign_key) for foreign_key in FOREIGN_KEYS])


def _check_unique(
    keys: DataFrame, table: Table, null_check: str, duplicate_check: str
) -> DataFrame:
    has_null_key = reduce(operator.or_, (col(name).isNull() for name in keys.columns))
    checks = {
        null_check: has_null_key,
        duplicate_check: ~has_null_key & (col("count") > 1),
    }
    return _count_violations(keys.groupBy(*keys.columns).count(), table, checks)


def _count_violations(
    counts: DataFrame, table: Table, checks: Mapping[str, Column]
) -> DataFrame:
    """Sum `count` over the rows that violate each check, in a single pass."""
    results = [
        struct(
            lit(name).alias("check_name"),
            lit(table.name).alias("table_name"),
            or_zero(F.sum(when(is_violation, col("count")))).alias("violations"),
            or_zero(F.sum("count")).alias("table_rows"),
        )
        for name, is_violation in checks.items()
    ]
    return counts.agg(array(results).alias("results")).select(inline("results"))
