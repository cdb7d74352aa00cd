"""Hash and range partitioning of Parquet tables, so partitions can be overwritten individually."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from heapq import nlargest
from threading import RLock

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_distinct,
    lit,
    pmod,
    struct,
    xxhash64,
)

from fieldtally.operators.joins import union_all
from fieldtally.schemas import Table
from fieldtally.sources import files

# Range partition IDs wrap around at this limit, so sparse keys cannot create one folder per key.
MAX_RANGES = 2**16

# Maximum number of contiguous partition ranges to skip in a scan, to keep its predicate small.
_MAX_SKIPPED_RUNS = 16

# A partition is compacted at MAX_SMALL_FILES files, plus one for every _BYTES_PER_FILE of data.
MAX_SMALL_FILES = 8
_BYTES_PER_FILE = 8 * 2**20

# A copy task keeps one file open per partition. At the writer limit, it sorts the remaining rows.
_COPY_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    "spark.sql.files.maxPartitionBytes": "16m",
}
_COPY_LOCK = RLock()

# Each open file buffers a row group.
_COPY_ROW_GROUP_BYTES = 4 * 2**20

_FOLDER_NAME = re.compile(r"partition_of_(\d+)=(\d+)")


@dataclass(frozen=True)
class Partitioning:
    """A scheme that splits a table into `count` range or hash partitions on `partition_by`."""

    layout: Table
    count: int

    @classmethod
    def for_delivered(cls, layout: Table) -> Partitioning | None:
        """Return the partitioning of a table no job has written yet; None unless range-based."""
        return cls(layout, MAX_RANGES) if layout.range_width else None

    @classmethod
    def for_new(cls, spark: SparkSession, layout: Table) -> Partitioning | None:
        """Return the partitioning for a full write. Hashing uses the shuffle partition count."""
        hash_partitioning = cls(
            layout, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return cls.for_delivered(layout) or (
            hash_partitioning if layout.partition_by else None
        )

    @staticmethod
    def folders_in(spark: SparkSession, path: str) -> list[tuple[int, int, str]]:
        """List (partition count, partition ID, path) for each partition folder under `path`."""
        matches = filter(None, map(_FOLDER_NAME.fullmatch, files.children(spark, path)))
        return [
            (int(match[1]), int(match[2]), f"{path}/{match[0]}") for match in matches
        ]

    def folder_name(self, partition_id: int) -> str:
        """Return the Hive-style folder name that Spark uses for a partition."""
        return f"{self._column}={partition_id}"

    def numbers_in(self, dfs: Sequence[DataFrame]) -> set[int]:
        """Collect the distinct partition IDs, at most `count`, across the given DataFrames."""
        partition_ids = union_all(
            [df.select(self._number().alias("number")) for df in dfs]
        )
        return {partition_id for (partition_id,) in partition_ids.distinct().collect()}

    def clustered_in(self, scan: DataFrame) -> set[int]:
        """Return the IDs of partitions that span few enough small input splits to be compact."""
        split = struct("_metadata.file_path", "_metadata.file_block_start")
        split_counts = scan.groupBy(self._number()).agg(count_distinct(split))
        with copying(scan.sparkSession):
            return {
                pid for pid, count in split_counts.collect() if count < MAX_SMALL_FILES
            }

    def holds(self, ids: set[int]) -> Column:
        """Build a predicate matching rows in the given partitions."""
        predicate = self._number().isin(sorted(ids))
        if not (ids and (width := self.layout.range_width)):
            return predicate
        # These bounds are redundant, but only simple comparisons push down to skip row groups.
        key = col(self.layout.partition_by[0])
        wraps = key.isNull() | (key < 0) | (key >= width * self.count)
        return predicate & (
            wraps | key.between(min(ids) * width, (max(ids) + 1) * width - 1)
        )

    def outside(self, ids: set[int]) -> Column:
        """Build a predicate matching rows outside the given partitions."""
        predicate = ~self.holds(ids)
        if width := self.layout.range_width:
            # As in `holds`, these comparisons are redundant but enable row group skipping.
            key = col(self.layout.partition_by[0])
            for run in nlargest(_MAX_SKIPPED_RUNS, _consecutive_ranges(ids), key=len):
                predicate &= (
                    key.isNull() | (key < run.start * width) | (key >= run.stop * width)
                )
        return predicate

    def writer(
        self, df: DataFrame, clustered: DataFrame | None = None
    ) -> DataFrameWriter:
        """Return a writer that produces a few key-sorted files per partition, splitting large ones.

        `clustered` holds additional rows that are already colocated and need no shuffle. When
        written inside `copying`, they keep their order and need no sort either.
        """
        rebalanced = df.withColumn(self._column, self._number()).hint(
            "rebalance", self._column
        )
        ordered = rebalanced.sortWithinPartitions(self._column, *self.layout.key)
        if clustered is None:
            return ordered.write.partitionBy(self._column)
        writer = ordered.unionByName(
            clustered.withColumn(self._column, self._number())
        ).write
        return writer.partitionBy(self._column).option(
            "parquet.block.size", _COPY_ROW_GROUP_BYTES
        )

    @property
    def _column(self) -> str:
        return f"partition_of_{self.count}"

    def _number(self) -> Column:
        layout = self.layout
        values = [col(name).cast(layout.columns[name]) for name in layout.partition_by]
        if layout.range_width:
            key = coalesce(values[0], lit(0))
            return pmod(
                call_function("div", key, lit(layout.range_width)), lit(self.count)
            )
        return pmod(xxhash64(*values), lit(self.count))


def is_compact(spark: SparkSession, folder: str) -> bool:
    """Return whether a partition folder's file count is below the compaction threshold."""
    file_count, total_bytes = files.get_disk_usage(spark, folder)
    return file_count < MAX_SMALL_FILES + total_bytes // _BYTES_PER_FILE


@contextmanager
def copying(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure small input splits and partitioned writes without a sort.

    A split is never smaller than a row group, so sorting a split of a large input would spill.
    The settings are session-wide, so a lock serializes access across threads.
    """
    with _COPY_LOCK:
        original_settings = {name: spark.conf.get(name) for name in _COPY_SETTINGS}
        try:
            for name, value in _COPY_SETTINGS.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)


def _consecutive_ranges(numbers: set[int]) -> Iterator[range]:
    """Group a set of integers into ranges of consecutive values."""
    starts = sorted(number for number in numbers if number - 1 not in numbers)
    stops = sorted(number + 1 for number in numbers if number + 1 not in numbers)
    return map(range, starts, stops)
