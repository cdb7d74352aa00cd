"""Expose tables and plans as temporary views for Spark SQL queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from fieldtally import schemas
from fieldtally.jobs.boards import SCOREBOARDS
from fieldtally.jobs.load_log import LOAD_LOG
from fieldtally.plans import catalog
from fieldtally.sources.warehouse import Warehouse

_VERSIONED_TABLES = (
    *schemas.INPUT_TABLES,
    schemas.OVERALL_BOARD,
    schemas.DAILY_BOARD,
    SCOREBOARDS,
)
_MULTIPART_TABLES = (
    schemas.OBSERVATION_SCORES,
    schemas.QUARANTINE,
    schemas.REFUSED_ACCOUNTS,
    LOAD_LOG,
)


def register_views(spark: SparkSession, folder: str, plans: Iterable[str] = ()) -> None:
    """Register a data directory's tables and the given plans as temporary views of the same name.

    Each view is pinned to the version that was current when it was registered.
    """
    warehouse = Warehouse(spark, folder)
    for table in map(warehouse.table, _VERSIONED_TABLES):
        if table.exists():
            table.read().createOrReplaceTempView(table.layout.name)
    for layout in _MULTIPART_TABLES:
        warehouse.read_parts(layout).createOrReplaceTempView(layout.name)
    for name in plans:
        catalog()[name](spark, folder).createOrReplaceTempView(name)
