"""Let bindings for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once no matter how often it is referenced.

    Spark also skips codegen for the body of `func`. This is useful for large, rarely taken
    branches that would otherwise push a stage's generated method past the JVM's JIT size limit.
    """
    return get(transform(array(value), func), 0)
