"""Checkpoint and stage intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fieldtally.sources.files import own_subfolder
from fieldtally.sources.tables import COMPRESSION

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory removed on exit.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fieldtally-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` and truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of `rows`, so readers of wide rows can prune columns."""
    spark = rows.sparkSession
    with own_subfolder(spark, get_checkpoint_dir(spark), "stage") as folder:
        rows.write.parquet(f"{folder}/rows", compression=COMPRESSION)
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")
