"""Named queries: functions that take a session and a folder of input tables and return a DataFrame.

A plan only wires tables to operators, jobs or streams. Plans that publish tables write to a
scratch warehouse and read the result back, so inputs are never modified. Each module has a matching
`<module>_sql.py` with equivalent DuckDB queries, which the tests use as a reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "pages",
    "ingest",
    "upkeep",
    "scoring",
    "boards",
    "standings",
    "legacy",
    "people",
    "accounts",
    "audit",
    "exports",
    "wildlife",
    "estimates",
    "learning",
    "streams",
)


def catalog() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: plan
        for module in modules
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
