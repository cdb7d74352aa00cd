"""Streaming jobs that upsert observations from incoming pages and refresh scores and leaderboards.

A batch reads and writes only the affected partitions. Observations are range-partitioned by id.
Each stream that derives tables from them maintains a narrow copy of the scored observations,
partitioned by its grouping keys, so it can recompute a group without a full table scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct, when
from pyspark.sql.streaming import StreamingQuery

from fieldtally.functions.times import utc_day
from fieldtally.jobs.loading import admitted
from fieldtally.jobs.scoring import read_observations_in_scope
from fieldtally.jobs.upkeep import OBSERVATION_STATUS, only_active
from fieldtally.operators.boards import day_summaries, overall_from_days
from fieldtally.operators.joins import estimate_row_bytes, semi_join, bitmap_semi_join
from fieldtally.operators.normalize import (
    NARROW_COLUMNS,
    WIDE_COLUMNS,
    narrow_rows,
    wide_rows,
)
from fieldtally.operators.scope import Bounds, get_active_bounds, scored_rows
from fieldtally.operators.scoring import BONUS_GROUP, score_observations
from fieldtally.operators.sync import deduplicate_documents
from fieldtally.operators.upsert import pair_old_and_new, replace_groups
from fieldtally.schemas import (
    ARRIVAL_COLUMNS,
    CONFIG_FILTERS,
    DAILY_BOARD,
    OBSERVATION_PAGES,
    OBSERVATIONS,
    OVERALL_BOARD,
    POINTS_TYPE,
    TRACKED_OBSERVATIONS,
    Table,
)
from fieldtally.sources.scratch import checkpoint
from fieldtally.sources.tables import spread
from fieldtally.sources.warehouse import TableSlice, Warehouse
from fieldtally.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_input_stream,
    has_pending_first_batch,
    start,
)

LIVE_SCORES = Table(
    "live_scores",
    {
        "inat_obs_id": "bigint",
        "user_login": "string",
        "taxon_id": "bigint",
        "points": POINTS_TYPE,
        "observed_at": "timestamp",
    },
    key=("inat_obs_id",),
    partition_by=BONUS_GROUP,
)

_SCORED_COLUMNS = {
    "inat_obs_id": "bigint",
    "user_login": "string",
    "taxon_id": "bigint",
    "observed_at": "timestamp",
    "created_at": "timestamp",
    "quality_grade": "string",
    "day_utc": "date",
}

# Daily rows include what the overall leaderboard needs, so it never reads a login's observations.
_LIVE_DAYS = DAILY_BOARD.partitioned("user_login").with_columns(
    taxa="array<bigint>", first_observed_at="timestamp", last_observed_at="timestamp"
)
_LIVE_OVERALL = OVERALL_BOARD.partitioned("user_login")


@dataclass(frozen=True)
class _BatchChanges:
    """The `ids` written by a batch, and the table slice (`section`) from before the write."""

    ids: DataFrame
    section: TableSlice

    def before(self) -> DataFrame:
        """Return the rows for these ids before the batch, if any."""
        return semi_join(self.section.rows, self.ids)

    def after(self) -> DataFrame:
        """Return the current rows for these ids."""
        return semi_join(self.section.table.around(self.ids).rows, self.ids)


@dataclass(frozen=True)
class _Loader:
    """Defines how pages are flattened, which columns they populate, and version precedence."""

    flatten: Callable[[DataFrame], DataFrame]
    columns: Sequence[str]
    precedence: Sequence[str]

    def upsert(
        self, warehouse: Warehouse, pages: DataFrame, label: str
    ) -> _BatchChanges:
        """Upsert a batch of pages into the observations table.

        Deduplication uses only ids and timestamps, so only the latest documents are shuffled in
        full, once. Row sizes are carried with the ids to plan that shuffle without another scan.
        """
        df = self.flatten(spread(pages))
        row_id = monotonically_increasing_id()
        numbered = df.withColumns({"serial": row_id, "bytes": estimate_row_bytes(df)})
        # Read the documents from a staged copy so that their generated row ids are stable.
        with admitted(warehouse, numbered, lit(True), label) as documents:
            time_cols = [name for name in self.precedence if name in self.columns]
            dedup_cols = ["inat_obs_id", *time_cols, "serial", "bytes"]
            latest = checkpoint(
                deduplicate_documents(documents, dedup_cols, self.precedence).drop(
                    "arrival"
                )
            )
            ids = latest.select(*OBSERVATIONS.key)
            sizes = latest.select(*OBSERVATIONS.key, "bytes")
            latest_docs = bitmap_semi_join(documents, latest.select("serial"))
            table_slice = warehouse.table(TRACKED_OBSERVATIONS).around(ids)
            table_slice.rewrite(
                ids, partial(self._survivors, latest_docs, sizes), label
            )
        return _BatchChanges(ids, table_slice)

    def _survivors(
        self, incoming: DataFrame, sizes: DataFrame, existing: DataFrame
    ) -> DataFrame:
        """Merge by id into full rows, keeping existing ones that are newer or have no update."""
        changes = incoming.select(
            *self.columns, struct(*ARRIVAL_COLUMNS).alias("arrival")
        )
        old, new = col("old"), col("new")
        keep_existing = new.isNull() | (self._version(new) < self._version(old))
        columns = (
            (
                when(col("stays"), old[name]).otherwise(new[name]).alias(name)
                if name in changes.columns
                else old[name].alias(name)
            )
            for name in existing.columns
        )
        pairs = pair_old_and_new(existing, changes, OBSERVATIONS.key, sizes)
        return pairs.withColumn("stays", keep_existing).select(*columns)

    def _version(self, row: Column) -> Column:
        return struct(*(row[name].alias(name) for name in self.precedence))


_WIDE = _Loader(wide_rows, WIDE_COLUMNS, ["arrival"])
_NARROW = _Loader(narrow_rows, NARROW_COLUMNS, ["updated_at", "arrival"])


class _DerivedTableStep(NamedTuple):
    """A derived table computed per `group`, with each group read from one source partition."""

    layout: Table
    group: Sequence[str]
    compute: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _DerivedTableUpdater:
    """Maintains a chain of tables derived from the scored rows, each the source of the next.

    Each table is labelled with the state it was computed from. If that matches the state before a
    batch, only the groups that the batch's observations enter or leave are recomputed. Otherwise
    (after an interruption between writes, another job or a change of bounds), all are rebuilt.
    """

    warehouse: Warehouse
    name: str
    chain: Sequence[_DerivedTableStep]

    def start(self, pace: Pace) -> StreamingQuery:
        """Start streaming pages, bringing the tables up to date even if no new page arrives."""
        warehouse, bounds = self.warehouse, self._bounds()
        if not (
            has_pending_first_batch(warehouse, self.name, OBSERVATION_PAGES)
            or self._in_step(bounds)
        ):
            self._rebuild(bounds)
        pages = read_input_stream(warehouse, OBSERVATION_PAGES, pace)
        return start(warehouse, self.name, pages, self._apply_batch, pace)

    @property
    def _copy(self) -> Table:
        partition_cols = tuple(self.chain[0].group)
        return Table(
            f"{self.name}_scored", _SCORED_COLUMNS, OBSERVATIONS.key, partition_cols
        )

    def _apply_batch(self, pages: DataFrame, label: str) -> None:
        bounds = self._bounds()
        was_in_sync = self._in_step(bounds)
        changes = _NARROW.upsert(self.warehouse, pages, label)
        if was_in_sync:
            self._update(changes, bounds)
        else:
            self._rebuild(bounds)

    def _rebuild(self, bounds: Bounds) -> None:
        df = read_observations_in_scope(self.warehouse, bounds)
        state = self._state(bounds)
        df = self.warehouse.table(self._copy).publish(_select_scored_columns(df), state)
        for layout, _, compute in self.chain:
            df = self.warehouse.table(layout).publish(compute(df), state)

    def _update(self, changes: _BatchChanges, bounds: Bounds) -> None:
        state = self._state(bounds)
        before_df = _select_scored_columns(scored_rows(changes.before(), bounds))
        after_df = _select_scored_columns(
            scored_rows(only_active(self.warehouse, changes.after()), bounds)
        )
        affected_groups = checkpoint(
            before_df.union(after_df).select(*self._copy.partition_by).distinct()
        )

        keys, updates = changes.ids, after_df
        table_slice = self.warehouse.table(self._copy).around(affected_groups)
        for layout, group_cols, compute in self.chain:
            table_slice.replace(keys, updates, state)
            current = replace_groups(table_slice.rows, keys, updates)
            keys = affected_groups.select(*group_cols).distinct()
            group_rows = checkpoint(semi_join(current, keys))
            updates = compute(group_rows)
            table_slice = self.warehouse.table(layout).around(affected_groups)
        table_slice.replace(keys, updates, state)

    def _bounds(self) -> Bounds:
        return get_active_bounds(self.warehouse.read(CONFIG_FILTERS))

    def _in_step(self, bounds: Bounds) -> bool:
        layouts = [self._copy, *(step.layout for step in self.chain)]
        return {self.warehouse.table(layout).label() for layout in layouts} == {
            self._state(bounds)
        }

    def _state(self, bounds: Bounds) -> str:
        states = [
            self.warehouse.table(layout).state()
            for layout in (OBSERVATIONS, OBSERVATION_STATUS)
        ]
        return sha256(repr((states, bounds)).encode()).hexdigest()[:16]


def _select_scored_columns(scored: DataFrame) -> DataFrame:
    return scored.withColumn("day_utc", utc_day(col("observed_at"))).select(
        *_SCORED_COLUMNS
    )


def stream_ingest(warehouse: Warehouse, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Upsert all columns of incoming documents, keeping the latest arrival for each id."""
    pages = read_input_stream(warehouse, OBSERVATION_PAGES, pace)
    return start(
        warehouse, "stream_ingest", pages, partial(_WIDE.upsert, warehouse), pace
    )


def stream_scores(warehouse: Warehouse, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Upsert the latest version of incoming documents and keep `LIVE_SCORES` up to date.

    A late or edited observation can reassign the first-of-taxon bonus, and one that moves outside
    the contest's bounds loses its score.
    """
    scores_step = _DerivedTableStep(LIVE_SCORES, BONUS_GROUP, score_observations)
    return _DerivedTableUpdater(warehouse, "stream_scores", [scores_step]).start(pace)


def stream_boards(warehouse: Warehouse, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Upsert the latest version of incoming documents and update daily and overall leaderboards."""
    daily_step = _DerivedTableStep(_LIVE_DAYS, DAILY_BOARD.key, day_summaries)
    overall_step = _DerivedTableStep(
        _LIVE_OVERALL, OVERALL_BOARD.key, overall_from_days
    )
    return _DerivedTableUpdater(
        warehouse, "stream_boards", [daily_step, overall_step]
    ).start(pace)
