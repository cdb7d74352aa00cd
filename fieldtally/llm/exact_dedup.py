"""Skew-aware exact deduplication that avoids shuffling the most heavily duplicated rows.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
empty. The longest original text in each group is kept, with ties broken by smallest id, nulls last.

A Misra-Gries summary finds candidate heavy-hitter digests, and an exact count confirms them and
selects the row to keep. There are at most 1 / `support` heavy hitters, so they are broadcast and
their rows are resolved map-side. Only the remaining, infrequent digests are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    lower,
    min_by,
    replace,
    struct,
    xxhash64,
)

from fieldtally.llm.frames import content_hash
from fieldtally.operators.joins import SUPPORT, find_frequent_key_hashes, null_safe_join
from fieldtally.sources.scratch import checkpoint

WHITE_SPACE = " \t\n\v\f\r"


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    support: float = SUPPORT,
) -> DataFrame:
    """Return the id, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts are read once, in full, and never shuffled. Identical rows each count towards
    `group_size` and get the same result. Other columns are ignored, and empty input gives empty
    output. `support` affects only the query plan.
    """
    fingerprints = checkpoint(docs.select(_fingerprint_columns(id_col, text_col)))
    heavy_hitters = _find_heavy_hitters(fingerprints, support)
    infrequent_rows = fingerprints.join(heavy_hitters, "digest", "left_anti")
    duplicates = (
        _group_by_digest(infrequent_rows).filter(col("group_size") > 1).hint("merge")
    )
    joined = fingerprints.join(heavy_hitters, "digest").unionByName(
        null_safe_join(infrequent_rows, duplicates, ["digest"], "left")
    )
    winner = coalesce("winner", "claim")
    return joined.select(
        col("claim.id").alias(id_col),
        winner.id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (col("claim") == winner).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    support: float = SUPPORT,
) -> DataFrame:
    """Keep exactly one row per duplicate group, preserving all columns regardless of their names.

    If the selected row is itself duplicated, one copy is kept. Empty input gives empty output.
    """
    rows = docs.select(
        struct("*").alias("row"), *_fingerprint_columns(id_col, text_col)
    )
    heavy_hitters = _find_heavy_hitters(checkpoint(rows.drop("row")), support)
    return (
        rows.join(heavy_hitters, "digest", "left")
        .filter(col("claim") == coalesce("winner", "claim"))
        .groupBy("digest")
        .agg(min_by("row", "claim").alias("row"))
        .select("row.*")
    )


def _fingerprint_columns(id_col: str, text_col: str) -> list[Column]:
    """Build the `digest` and the `claim` sort key. The smallest key per digest is kept."""
    text = coalesce(text_col, lit(""))
    # Literal replacements operate on bytes and are several times faster than a regex.
    normalized = reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)
    sort_key = struct(
        (-length(text)).alias("shortness"),
        isnull(id_col).alias("nameless"),
        col(id_col).alias("id"),
    )
    return [content_hash(normalized).alias("digest"), sort_key.alias("claim")]


def _group_by_digest(fingerprints: DataFrame) -> DataFrame:
    return fingerprints.groupBy("digest").agg(
        F.min("claim").alias("winner"), count("*").alias("group_size")
    )


def _find_heavy_hitters(df: DataFrame, support: float) -> DataFrame:
    """Return the groups whose share of the rows exceeds `support`, with a broadcast hint."""
    candidates = broadcast(find_frequent_key_hashes(df, ["digest"], support))
    candidate_rows = df.join(
        candidates, xxhash64("digest") == col("key_hash"), "left_semi"
    )
    confirmed = _group_by_digest(candidate_rows).filter(
        col("group_size") > support * df.count()
    )
    return broadcast(checkpoint(confirmed))
