"""Data quality checks for published tables: nulls, duplicate keys and leaderboard reconciliation.

Every check returns rows of `check_name`, `table_name`, `column_name` and `violations`, even when
there are no violations. Table-level checks have an empty `column_name`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, isnull, lit, struct

from fieldtally.functions.points import or_zero
from fieldtally.schemas import Table


def count_nulls(
    df: DataFrame, table_name: str, required_cols: Sequence[str]
) -> DataFrame:
    """Count the nulls in each required column, in one pass."""
    counts = {("null_value", name): count_if(isnull(name)) for name in required_cols}
    return _aggregate_check_results(df, table_name, counts)


def count_duplicate_keys(
    df: DataFrame, table_name: str, key_cols: Sequence[str]
) -> DataFrame:
    """Count all rows with a duplicated key, ignoring keys that contain a null."""
    duplicates = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .count()
        .filter(col("count") > 1)
    )
    return _aggregate_check_results(
        duplicates, table_name, {("duplicate_key", ""): F.sum("count")}
    )


def count_board_differences(
    stored: DataFrame, expected: DataFrame, table: Table
) -> DataFrame:
    """Compare a stored leaderboard with the expected one and count missing, extra and stale keys.

    Comparisons are null-safe for both keys and values.
    """
    values = struct(*(name for name in table.columns if name not in table.key))
    combined = stored.select(*table.key, values.alias("has")).unionByName(
        expected.select(*table.key, values.alias("due")), allowMissingColumns=True
    )
    stored_values = F.min("has")
    expected_values = F.min("due")
    flags_by_key = combined.groupBy(*table.key).agg(
        stored_values.isNull().alias("missing_row"),
        expected_values.isNull().alias("extra_row"),
        ((stored_values != expected_values) | (F.max("has") != expected_values)).alias(
            "stale_row"
        ),
    )
    check_names = flags_by_key.drop(*table.key).columns
    return _aggregate_check_results(
        flags_by_key, table.name, {(name, ""): count_if(name) for name in check_names}
    )


def _aggregate_check_results(
    df: DataFrame, table_name: str, counts: Mapping[tuple, Column]
) -> DataFrame:
    results = [
        struct(
            lit(check).alias("check_name"),
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            or_zero(count).alias("violations"),
        )
        for (check, column), count in counts.items()
    ]
    return df.agg(array(results).alias("results")).select(inline("results"))
