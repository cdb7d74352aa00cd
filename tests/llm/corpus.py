"""Synthetic corpora and helpers for testing the corpus operators."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "id",
    "digest",
    "salt",
    "key_hash",
    "count",
    "class",
    "node",
    "a.b",
)


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame from tuples and a DDL schema."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's intermediate columns."""
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
    )


def generate_text(seed: int, num_words: int = 80, alphabet: str = "aeioulnrst") -> str:
    """Generate random text that shares no word sequence with text from another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def edited(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the word at each given position with `mark` followed by its index."""
    words = text.split()
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(words)
    )


def run_corpus_sql(corpus_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the corpus Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
