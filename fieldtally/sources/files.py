"""File and folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def get_disk_usage(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return a folder's recursive file count and total size in bytes."""
    fs, path = _get_fs_and_path(spark, folder)
    summary = fs.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def make_unique_path(parent: str, purpose: str) -> str:
    """Return a unique path under `parent`, using `purpose` as the name prefix."""
    return f"{parent}/{purpose}-{uuid4().hex}"


@contextmanager
def own_subfolder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a temporary folder under `parent` and delete only that folder on exit."""
    folder = make_unique_path(parent, purpose)
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)
