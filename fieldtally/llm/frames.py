"""Hashing, sampling and join helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    sha2,
    shiftrightunsigned,
    unhex,
    xxhash64,
)

from fieldtally.operators.joins import fits_broadcast
from fieldtally.sources.scratch import checkpoint


def content_hash(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 text. Null is treated as empty."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def uniform(*seeds: Column | str) -> Column:
    """Hash the seeds to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)


def bounded_sample(df: DataFrame, key_cols: Sequence[str], size: int) -> pa.Table:
    """Collect a training sample of up to `size` rows with the smallest key hashes, in hash order.

    Rows are pre-filtered because each task would otherwise send its own top `size` rows.
    """
    key_hash = uniform(lit("sample"), *key_cols)
    return (
        df.filter(key_hash * df.count() < 2 * size)
        .orderBy(key_hash)
        .limit(size)
        .toArrow()
    )


def with_join_hint(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and hint it so that joining it to texts never sorts them.

    If its measured size is small enough to broadcast, the texts are not shuffled either.
    """
    df = checkpoint(df)
    return broadcast(df) if fits_broadcast(df) else df.hint("shuffle_hash")


def filter_by_keys(
    docs: DataFrame, keys: DataFrame, key_exprs: Mapping[str, Column], keep: bool
) -> DataFrame:
    """Keep or drop the documents that match `keys`, regardless of their other columns.

    `key_exprs` maps each join key column of `keys` to the expression that derives it from `docs`.
    """
    aliases = {name: f"{name}_{uuid4().hex}" for name in key_exprs}
    lookup = with_join_hint(keys.select(*key_exprs).withColumnsRenamed(aliases))
    conditions = [
        expr.eqNullSafe(col(aliases[name])) for name, expr in key_exprs.items()
    ]
    return docs.join(lookup, conditions, "left_semi" if keep else "left_anti")
