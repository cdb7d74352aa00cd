"""Storage for a contest's data directory: input tables and the versions published by jobs.

An input table is the Parquet file or directory `<table>.parquet`, whose files are immutable.
Published versions are stored under `<table>/` and supersede the input files present at the time.
An input file that arrives later appends its rows to the table, regardless of earlier publishes.

Plain Parquet has no transactions, so a job never overwrites a table. It writes a new numbered
directory containing the full table or only the changed partitions, and readers resolve each
partition to the latest directory with Spark's `_SUCCESS` marker. Readers therefore see either the
old snapshot or the new one, and an interrupted job leaves the old one intact. Each table must have
a single writer at a time. This module never deletes data; `superseded` lists what can be expired.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterator
from contextlib import nullcontext
from dataclasses import dataclass
from functools import cached_property, reduce
from hashlib import sha256
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fieldtally.operators.joins import (
    KeySet,
    anti_join_parts,
    split_by_bloom_filter,
    union_all,
)
from fieldtally.operators.upsert import replace_groups
from fieldtally.schemas import Table
from fieldtally.sources import files
from fieldtally.sources.partitions import Partitioning, copying, is_compact
from fieldtally.sources.scratch import checkpoint, get_checkpoint_dir
from fieldtally.sources.tables import COMPRESSION, empty_table, table_path

_MAX_NAME_LENGTH = 200
_FULL, _PARTIAL = "full", "partial"
_VERSION_NAME = re.compile(rf"(\d+)-({_FULL}|{_PARTIAL})(?:-(.+))?")

# Manifest in each version directory, listing the input files that the version accounts for.
_DELIVERIES = "_deliveries"


@dataclass(frozen=True)
class _Version:
    path: str
    kind: str
    label: str


@dataclass(frozen=True)
class _TableSnapshot:
    """Paths of a table's published data: one per partition, or a single one keyed by None."""

    folders: dict[int | None, str]
    partitioning: Partitioning | None
    # If False, partitions without a directory are still read from the input files.
    is_complete: bool


@dataclass(frozen=True)
class StoredTable:
    """A table with an optional input path (`delivery`) and version roots (`homes`), newest first.

    Writes go only to the first root. The input files are listed once, so a version published by
    this instance supersedes exactly the files that it read.
    """

    spark: SparkSession
    layout: Table
    homes: tuple[str, ...]
    delivery: str | None = None

    @property
    def folder(self) -> str:
        """The output directory for new versions."""
        return self.homes[0]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later publishes do not affect the returned DataFrame."""
        return self._rows(self._contents(), None)

    def publish(self, df: DataFrame, label: str = "") -> DataFrame:
        """Replace the table with `df`, which may be derived from it, and read the result back."""
        self._write(df, label, Partitioning.for_new(self.spark, self.layout), None)
        return self.read()

    def around(self, keys: DataFrame) -> TableSlice:
        """Return the partitions that `keys` map to, as a slice to read and replace independently.

        If the table is not partitioned yet, the slice covers the whole table.
        """
        snapshot = self._contents()
        if snapshot.partitioning is None:
            return TableSlice(self, self._rows(snapshot, None), None, None)
        # The next write marks late input files as published, so include their partitions too.
        late_dfs = [self._delivered.filter(is_late) for is_late in self._lateness()]
        partition_ids = snapshot.partitioning.numbers_in([keys, *late_dfs])
        compacted_ids, compacted_df = self._settled(snapshot, partition_ids)
        uncompacted_df = self._rows(snapshot, partition_ids - compacted_ids)
        return TableSlice(
            self, uncompacted_df, snapshot.partitioning, partition_ids, compacted_df
        )

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert whole rows by key, rewriting only the affected partitions."""
        df = checkpoint(df)
        self.around(df).upsert(df, label)

    def publish_text(self, lines: DataFrame) -> str:
        """Publish a single string column as plain text files and return their directory."""
        path = self._next_path(_FULL, "")
        lines.write.text(path)
        return path

    def exists(self) -> bool:
        """Return whether the table exists as an input or has a published version."""
        return self._delivered is not None or self.label() is not None

    def label(self) -> str | None:
        """Return the current version's label, or None if nothing has been published."""
        return next((version.label for version in self._versions()), None)

    def state(self) -> str:
        """Return a fingerprint that changes with every publish and every new input file."""
        latest_path = next((version.path for version in self._versions()), None)
        return sha256(repr((latest_path, self._delivered_files)).encode()).hexdigest()[
            :16
        ]

    def stored_columns(self) -> set[str]:
        """Return the declared columns present in the files. `read` fills the rest with nulls."""
        snapshot = self._contents()
        declared = set(self.layout.columns)
        scans = [
            [
                path
                for path in snapshot.folders.values()
                if files.children(self.spark, path)
            ]
        ]
        if self._delivered_files and not snapshot.is_complete:
            scans.append([self.delivery])
        return declared.intersection(
            *(self.spark.read.parquet(*paths).columns for paths in scans if paths)
        )

    def superseded(self) -> list[str]:
        """List the earlier versions, committed or not, that new readers no longer use.

        For a version that is still partly in use, list its replaced partitions instead.
        """
        latest_path = next((version.path for version in self._versions()), "")
        if not latest_path.startswith(f"{self.folder}/"):
            return []
        in_use = set(self._contents().folders.values())
        unused = []
        for path in (
            f"{self.folder}/{name}" for name in self._version_names(self.folder)
        ):
            if path < latest_path and path not in in_use:
                subdirs = {
                    folder for *_, folder in Partitioning.folders_in(self.spark, path)
                }
                is_base = path == next(
                    (v.path for v in self._versions() if v.kind == _FULL), None
                )
                unused += (
                    sorted(subdirs - in_use) if is_base or subdirs & in_use else [path]
                )
        return unused

    @cached_property
    def _delivered(self) -> DataFrame | None:
        input_exists = self.delivery and files.exists(self.spark, self.delivery)
        return self._load(self.delivery) if input_exists else None

    @cached_property
    def _delivered_files(self) -> list[str]:
        input_files = [] if self._delivered is None else self._delivered.inputFiles()
        return sorted(file.rpartition("/")[2] for file in input_files)

    def _lateness(self) -> list[Column]:
        """Return one predicate for rows that arrived since the last publish, or [] if none did."""
        latest_version = next(self._versions(), None)
        if latest_version is None or not self._delivered_files:
            return []
        manifest = files.read_text(self.spark, f"{latest_version.path}/{_DELIVERIES}")
        late_files = sorted(set(self._delivered_files) - set(manifest.splitlines()))
        return [col("_metadata.file_name").isin(late_files)] if late_files else []

    def _rows(
        self, snapshot: _TableSnapshot, partition_ids: set[int] | None
    ) -> DataFrame:
        """Read the given partitions, or the whole table if `partition_ids` is None."""
        selected = (
            snapshot.folders.keys()
            if partition_ids is None
            else snapshot.folders.keys() & partition_ids
        )
        sources = [self._load(*map(snapshot.folders.get, selected))] if selected else []
        if self._delivered is not None:
            if self.label() is None and partition_ids is None:
                return self._delivered
            if predicates := self._still_counting(snapshot, partition_ids):
                sources.append(self._delivered.filter(reduce(operator.or_, predicates)))
        return union_all(sources or [empty_table(self.spark, self.layout)])

    def _settled(
        self, snapshot: _TableSnapshot, partition_ids: set[int]
    ) -> tuple[set[int], DataFrame | None]:
        """Return the given partitions that span few files, and their rows without late arrivals."""
        published = partition_ids & snapshot.folders.keys()
        compacted_ids = {
            pid for pid in published if is_compact(self.spark, snapshot.folders[pid])
        }
        scans = (
            [self._load(*map(snapshot.folders.get, compacted_ids))]
            if compacted_ids
            else []
        )
        if (
            self._delivered_files
            and not snapshot.is_complete
            and partition_ids != published
        ):
            on_time_df = self._delivered.filter(
                ~reduce(operator.or_, self._lateness(), lit(False))
            )
            unpublished_df = on_time_df.filter(
                snapshot.partitioning.holds(partition_ids - published)
            )
            if clustered_ids := snapshot.partitioning.clustered_in(unpublished_df):
                compacted_ids |= clustered_ids
                scans.append(
                    on_time_df.filter(snapshot.partitioning.holds(clustered_ids))
                )
        return compacted_ids, union_all(scans) if scans else None

    def _still_counting(
        self, snapshot: _TableSnapshot, partition_ids: set[int] | None
    ) -> list[Column]:
        """Return predicates, to be ORed, for unpublished input rows of the given partitions."""
        predicates = self._lateness()
        published = set(snapshot.folders)
        if snapshot.is_complete:
            return predicates
        if partition_ids is None:
            return [*predicates, snapshot.partitioning.outside(published)]
        unpublished = partition_ids - published
        return (
            [*predicates, snapshot.partitioning.holds(unpublished)]
            if unpublished
            else predicates
        )

    def _contents(self) -> _TableSnapshot:
        folders = {}
        partitioning = Partitioning.for_delivered(self.layout)
        for version in self._versions():
            for count, partition_id, folder in Partitioning.folders_in(
                self.spark, version.path
            ):
                folders.setdefault(partition_id, folder)
                if self.layout.partition_by:
                    partitioning = Partitioning(self.layout, count)
            if version.kind == _FULL and not folders:
                return _TableSnapshot({None: version.path}, None, is_complete=True)
            if (
                version.kind == _FULL
                or partitioning
                and len(folders) == partitioning.count
            ):
                return _TableSnapshot(folders, partitioning, is_complete=True)
        return _TableSnapshot(folders, partitioning, is_complete=False)

    def _versions(self) -> Iterator[_Version]:
        """Yield committed versions, newest first."""
        for root in self.homes:
            for name in reversed(self._version_names(root)):
                if files.exists(self.spark, f"{root}/{name}/_SUCCESS"):
                    _, kind, label = _VERSION_NAME.fullmatch(name).groups("")
                    yield _Version(f"{root}/{name}", kind, unquote(label))

    def _version_names(self, root: str) -> list[str]:
        return list(filter(_VERSION_NAME.fullmatch, files.children(self.spark, root)))

    def _next_path(self, kind: str, label: str) -> str:
        names = self._version_names(self.folder)
        next_version = int(_VERSION_NAME.fullmatch(names[-1])[1]) + 1 if names else 1
        suffix = f"-{quote(label, safe='')}" if label else ""
        return f"{self.folder}/{next_version:010d}-{kind}{suffix}"

    def _write(
        self,
        df: DataFrame,
        label: str,
        partitioning: Partitioning | None,
        partition_ids: set[int] | None,
        compacted_df: DataFrame | None = None,
    ) -> None:
        path = self._next_path(_FULL if partition_ids is None else _PARTIAL, label)
        if self.delivery:
            files.write_text(
                self.spark, f"{path}/{_DELIVERIES}", "\n".join(self._delivered_files)
            )
        # An emptied partition still needs a directory, or readers would fall back to its old one.
        for partition_id in partition_ids or ():
            files.make_folder(
                self.spark, f"{path}/{partitioning.folder_name(partition_id)}"
            )
        casts = [
            f"cast(`{name}` as {dtype}) as `{name}`"
            for name, dtype in self.layout.columns.items()
        ]
        df = df.selectExpr(*casts)
        compacted_df = None if compacted_df is None else compacted_df.selectExpr(*casts)
        writer = partitioning.writer(df, compacted_df) if partitioning else df.write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with nullcontext() if compacted_df is None else copying(self.spark):
            writer.parquet(path, mode="append", compression=COMPRESSION)

    def _load(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.layout.ddl).parquet(*paths)


@dataclass(frozen=True)
class TableSlice:
    """Some or all of a table's partitions, with their current rows.

    `settled` holds rows already compacted into a few files per partition, so unchanged ones are
    copied without a shuffle. `loose` holds rows that arrived late or span too many files.
    """

    table: StoredTable
    loose: DataFrame
    partitioning: Partitioning | None
    numbers: set[int] | None
    settled: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """All current rows in the slice."""
        return (
            self.loose if self.settled is None else self.loose.unionByName(self.settled)
        )

    def publish(
        self, df: DataFrame, label: str = "", compacted_df: DataFrame | None = None
    ) -> None:
        """Replace these partitions with `df`, whose rows must all belong to them.

        `compacted_df` holds additional rows that need no shuffle, such as unchanged `settled` rows.
        """
        table = self.table
        partitioning = self.partitioning or Partitioning.for_new(
            table.spark, table.layout
        )
        table._write(df, label, partitioning, self.numbers, compacted_df)

    def replace(self, keys: DataFrame | KeySet, df: DataFrame, label: str = "") -> None:
        """Replace the groups of rows matching `keys` with `df`; a group may end up empty."""
        keys = KeySet.of(keys)
        compacted_df, *shuffled_dfs = (
            [None] if self.settled is None else anti_join_parts(self.settled, keys)
        )
        self.publish(
            union_all([replace_groups(self.loose, keys, df), *shuffled_dfs]),
            label,
            compacted_df,
        )

    def rewrite(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        label: str = "",
    ) -> None:
        """Apply `transform` to the rows that may match `keys` and publish the result.

        `transform` must pass Bloom filter false positives through. Its output is written without
        a shuffle, so it should be range-partitioned on the table's partition column.
        """
        if not self.table.layout.range_width:
            raise ValueError(f"{self.table.layout.name} is not stored in ranges")
        df = self.loose.withColumn("_settled", lit(False))
        if self.settled is not None:
            df = df.unionByName(self.settled.withColumn("_settled", lit(True)))
        candidates, unmatched = split_by_bloom_filter(df, keys)
        compacted_df = unmatched.filter("_settled").drop("_settled")
        updated_df = transform(candidates.drop("_settled"))
        self.publish(
            unmatched.filter(~col("_settled")),
            label,
            compacted_df.unionByName(updated_df),
        )

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert whole rows by key. `df` is evaluated several times."""
        self.replace(df.select(*self.table.layout.key), df, label)


class Warehouse:
    """The tables in the `inputs` directory. Jobs publish to `root`, which defaults to `inputs`."""

    def __init__(
        self, spark: SparkSession, inputs: str, root: str | None = None
    ) -> None:
        self.spark = spark
        self.inputs = inputs
        self.root = root or inputs
        self._row_counts: dict[str, tuple[str, int]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, inputs: str) -> Warehouse:
        """Create a dry-run warehouse that publishes to a new path in the shared checkpoint dir."""
        return cls(
            spark,
            inputs,
            files.make_unique_path(get_checkpoint_dir(spark), "warehouse"),
        )

    def table(self, layout: Table) -> StoredTable:
        """Return a handle for reading or publishing a table."""
        roots = (
            f"{folder}/{layout.name}"
            for folder in dict.fromkeys([self.root, self.inputs])
        )
        return StoredTable(
            self.spark, layout, tuple(roots), table_path(self.inputs, layout)
        )

    def existing(self, layout: Table) -> StoredTable:
        """Return a table, raising if it is missing so that a wrong path never reads as empty."""
        table = self.table(layout)
        if not table.exists():
            raise FileNotFoundError(f"there is no table {layout.name} in {self.inputs}")
        return table

    def read(self, layout: Table) -> DataFrame:
        """Read the current rows of a table, raising if it is missing."""
        return self.existing(layout).read()

    def row_count(self, table: StoredTable) -> int:
        """Return a table's row count, scanning only if none is cached for its current state."""
        cached_state, count = self._row_counts.get(table.folder, (None, 0))
        if cached_state != (current_state := table.state()):
            count = table.read().count()
            self._row_counts[table.folder] = current_state, count
        return count

    def note_row_count(self, table: StoredTable, count: int) -> None:
        """Cache the row count of a newly published table until the table next changes."""
        self._row_counts[table.folder] = table.state(), count

    def part(self, layout: Table, name: str) -> StoredTable:
        """Return an independently versioned part of a table, such as one scoring run."""
        safe_name = quote(name, safe="")
        if len(safe_name) > _MAX_NAME_LENGTH:
            safe_name = sha256(name.encode()).hexdigest()
        return StoredTable(
            self.spark, layout, (f"{self.root}/{layout.name}/part-{safe_name}",)
        )

    def parts(self, layout: Table) -> list[StoredTable]:
        """List all parts of a table."""
        folder = f"{self.root}/{layout.name}"
        names = [
            name
            for name in files.children(self.spark, folder)
            if name.startswith("part-")
        ]
        return [
            StoredTable(self.spark, layout, (f"{folder}/{name}",)) for name in names
        ]

    def read_parts(self, layout: Table) -> DataFrame:
        """Read the current rows of all parts of a table in a single scan."""
        latest_versions = (next(part._versions(), None) for part in self.parts(layout))
        paths = [version.path for version in latest_versions if version]
        if not paths:
            return empty_table(self.spark, layout)
        return self.spark.read.schema(layout.ddl).parquet(*paths)

    def superseded(self) -> list[str]:
        """List versions and partitions of all tables and parts that new readers no longer use."""
        paths = []
        for name in files.children(self.spark, self.root):
            if not name.endswith(".parquet"):
                layout = Table(name, {})
                for table in (self.table(layout), *self.parts(layout)):
                    paths += table.superseded()
        return paths


def read_table(spark: SparkSession, folder: str, layout: Table) -> DataFrame:
    """Read a table's current rows from a data directory, using its declared schema."""
    return Warehouse(spark, folder).read(layout)
