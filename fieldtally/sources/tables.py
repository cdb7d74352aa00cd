"""Helpers for input tables, each stored as a Parquet file or folder named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fieldtally.schemas import Table

# Most stored data is JSON text, which this codec compresses much better than Spark's default.
COMPRESSION = "zstd"


def table_path(folder: str, table: Table) -> str:
    """Return the path of an input table."""
    return f"{folder}/{table.name}.parquet"


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a folder, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{folder}/{{{table.name}}}.parquet")


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return a DataFrame with the table's schema that the optimizer recognizes as empty."""
    nulls = [
        lit(None).cast(data_type).alias(name)
        for name, data_type in table.columns.items()
    ]
    return spark.range(1).select(nulls).limit(0)


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits so that expensive parsing uses all cores.

    Compressed JSON is CPU-intensive relative to its size. Large scans are returned unchanged.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if 2 * scan.rdd.getNumPartitions() < parallelism
        else scan
    )
