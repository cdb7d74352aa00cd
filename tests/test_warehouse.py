"""Test that publishing tables is safe for concurrent readers and reruns."""

import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from fieldtally.schemas import Table
from fieldtally.sources import files, scratch
from fieldtally.sources.warehouse import Warehouse, read_table
from tests.support import read_last_written, rows

NOTES = Table("notes", {"id": "bigint", "note": "string"}, key=("id",))
RANGE_PARTITIONED_NOTES = replace(NOTES, partition_by=("id",), range_width=10)


@pytest.fixture
def notes(spark):
    return lambda *values: spark.createDataFrame(values, NOTES.ddl)


def test_table_initializes_from_source_files_without_modifying_them(contest, notes):
    source_df = contest.add(NOTES, [(1, "delivered")])
    table = contest.warehouse.table(NOTES)
    table.publish(table.read().union(notes((2, "added"))))
    assert rows(table.read()) == [(1, "delivered"), (2, "added")]
    assert rows(source_df) == [(1, "delivered")]


def test_missing_table_raises_for_readers_and_is_empty_for_writers(contest):
    assert rows(contest.warehouse.table(NOTES).read()) == []
    with pytest.raises(FileNotFoundError, match="notes"):
        contest.warehouse.read(NOTES)


def test_open_reader_keeps_its_snapshot_after_publish(contest, notes):
    table = contest.warehouse.table(NOTES)
    table.publish(notes((1, "old")))
    snapshot_df = table.read()
    table.publish(notes((1, "new")))
    assert (rows(snapshot_df), rows(table.read())) == ([(1, "old")], [(1, "new")])


def test_failed_write_preserves_previous_version(contest, notes):
    table = contest.warehouse.table(NOTES)
    table.publish(notes((1, "old")))
    with pytest.raises(Exception, match="lost"):
        table.publish(notes((1, "new")).withColumn("note", raise_error(lit("lost"))))
    assert rows(table.read()) == [(1, "old")]


def test_uncommitted_version_is_ignored_and_superseded(contest, notes):
    table = contest.warehouse.table(NOTES)
    table.publish(notes((1, "old")))
    table.publish(notes((1, "half")), label="stopped")
    next(Path(table.folder).glob("*stopped/_SUCCESS")).unlink()
    assert (rows(table.read()), table.label()) == ([(1, "old")], "")
    table.publish(notes((1, "new")), label="a/b-c")
    assert (rows(table.read()), table.label()) == ([(1, "new")], "a/b-c")
    assert len(table.superseded()) == 2


@pytest.mark.parametrize(
    "layout", [NOTES, RANGE_PARTITIONED_NOTES, NOTES.partitioned("id")]
)
def test_upserts_and_late_files_are_consistent_across_partition_layouts(
    contest, notes, layout
):
    def get_table():
        return contest.warehouse.table(layout)

    contest.add(NOTES, [(1, "a"), (2, "b"), (25, "far"), (None, "keyless")])
    get_table().upsert(notes((2, "B"), (13, "c")))
    contest.add(NOTES, [(3, "late"), (26, "late")])
    assert [note_id for note_id, _ in rows(get_table().read())] == [
        1,
        2,
        3,
        13,
        25,
        26,
        None,
    ]

    get_table().upsert(notes((13, None), (-(2**62), "wraps")))
    get_table().upsert(notes((None, "KEYLESS")))
    expected = [(1, "a"), (2, "B"), (3, "late"), (13, None), (25, "far"), (26, "late")]
    assert rows(get_table().read()) == [
        (-(2**62), "wraps"),
        *expected,
        (None, "KEYLESS"),
    ]

    get_table().publish(notes((2, "whole")))
    contest.add(NOTES, [(40, "later")])
    assert rows(get_table().read()) == [(2, "whole"), (40, "later")]
    get_table().upsert(notes((3, "last")))
    assert rows(get_table().read()) == [(2, "whole"), (3, "last"), (40, "later")]


def test_late_file_with_special_characters_in_name_is_read(contest, notes):
    contest.add(NOTES, [(1, "delivered")])
    contest.warehouse.table(NOTES).publish(notes((2, "published")))
    shutil.copy(
        contest.path(NOTES) / "0000.parquet", contest.path(NOTES) / "50% é [x].parquet"
    )
    assert rows(contest.warehouse.read(NOTES)) == [(1, "delivered"), (2, "published")]


def test_upsert_reads_and_writes_only_affected_partitions(contest, notes):
    table = contest.warehouse.table(RANGE_PARTITIONED_NOTES)
    table.publish(notes(*((note_id, "old") for note_id in range(30))))
    assert [row[0] for row in rows(table.around(notes((15, ""))).rows)] == list(
        range(10, 20)
    )
    table.upsert(notes((15, "new")))
    assert [row[0] for row in rows(read_last_written(table))] == list(range(10, 20))
    assert table.read().count() == 30


def test_emptied_partition_stays_empty_after_deleting_superseded_versions(
    contest, notes
):
    contest.add(NOTES, [(99, "delivered")])
    table = contest.warehouse.table(RANGE_PARTITIONED_NOTES)
    table.publish(notes((1, "a"), (11, "b")))
    for note in ("once", "twice"):
        table.upsert(notes((1, note)))
    deleted_keys_df = notes((11, "")).select("id")
    table.around(deleted_keys_df).replace(deleted_keys_df, notes())
    assert len(table.superseded()) == 3
    for path in table.superseded():
        shutil.rmtree(path)
    assert rows(table.read()) == [(1, "twice")]


def test_parts_with_arbitrary_names_are_overwritten_independently(contest, notes):
    part_names = ["plain", "../up", "a b/c*", "é=1", "50%", "", "long" * 100]
    for note_id, name in enumerate(part_names):
        contest.warehouse.part(NOTES, name).publish(notes((note_id, name)))
    contest.warehouse.part(NOTES, "plain").publish(notes())
    assert rows(contest.warehouse.read_parts(NOTES)) == list(enumerate(part_names))[1:]


def test_dry_run_reads_published_tables_without_modifying_them(spark, contest, notes):
    Warehouse(spark, contest.folder).table(NOTES).publish(notes((1, "published")))
    dry_run = Warehouse.scratch(spark, contest.folder)
    dry_run.table(NOTES).upsert(notes((2, "tried")))
    assert rows(dry_run.read(NOTES)) == [(1, "published"), (2, "tried")]
    assert rows(read_table(spark, contest.folder, NOTES)) == [(1, "published")]
    assert dry_run.root.startswith(scratch.get_checkpoint_dir(spark))


def test_staging_cleans_up_only_its_own_directory(spark, notes):
    with scratch.staged(notes((1, "outer"))) as outer_df:
        with scratch.staged(notes((2, "inner"))) as inner_df:
            [inner_file, *_] = inner_df.inputFiles()
            assert rows(inner_df) == [(2, "inner")]
        assert not files.exists(spark, inner_file)
        assert rows(outer_df) == [(1, "outer")]


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    configured_session = make_stub_session(
        "yarn", {scratch.CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert scratch.get_checkpoint_dir(configured_session) == "hdfs:///shared"
    assert Path(scratch.get_checkpoint_dir(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(make_stub_session("yarn", {}))
