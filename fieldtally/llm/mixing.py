"""Resample sources to target mixture weights using Poisson sampling.

A source is upsampled if its target share exceeds its share of the corpus, and downsampled if it is
lower. Its sampling rate is the expected number of copies of each of its documents. Each document
draws its copy count from a Poisson distribution with that mean, seeded by a hash of its key, so
no source needs to be collected, sorted or indexed.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    length,
    lit,
    map_from_arrays,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from fieldtally.llm.frames import uniform
from fieldtally.operators.joins import attach
from fieldtally.sources.scratch import checkpoint


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size_col: str | None = None,
    source_col: str = "source",
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Resample documents to match the source weights in expectation, and shuffle the result.

    `weights` are normalised over the sources present; sources without a weight are dropped. The
    default weight is the source's size raised to `exponent`, which upweights small sources. Size
    is the document count, or the sum of `size_col` (numeric values or string lengths, with nulls
    and values below 1 treated as 1). The expected output size is `epochs` times the input size.

    Preserves all columns and adds or replaces `rate` (the source's sampling rate), `copy_no`
    (1-based) and `shuffle_key` (the partition and sort key). A null source is treated as its own
    source, and empty input returns no rows. Rows with equal `key` columns, including nulls, get the
    same random draw and shuffle keys, so add the text to the key if ids may be null or duplicated.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    size = _document_size(docs, size_col)
    source = col(source_col).alias("source")
    source_sizes = checkpoint(
        docs.groupBy(source).agg(F.sum(size.cast("double")).alias("size"))
    )
    rows = docs.select(struct("*").alias("row"), source, xxhash64(*key).alias("id"))

    num_copies = poisson_quantile(uniform(lit(seed), "id"), col("rate"))
    copies = (
        attach(
            rows,
            _compute_sampling_rates(source_sizes, weights, exponent, epochs),
            ["source"],
            like=rows.drop("row"),
        )
        .withColumn("count", num_copies)
        .withColumn(
            "copy_no", explode(when(col("count") > 0, sequence(lit(1), "count")))
        )
        .withColumn("shuffle_key", xxhash64(lit(seed), "id", "copy_no"))
    )
    added_cols = ["rate", "copy_no", "shuffle_key"]
    input_cols = [
        col("row")[name].alias(name) for name in docs.drop(*added_cols).columns
    ]
    # Partitioning and sorting locally by a random key gives a uniform permutation. A global sort
    # would be no more random, and would scan the corpus again to sample range boundaries.
    shuffled = copies.repartition("shuffle_key").sortWithinPartitions("shuffle_key")
    return shuffled.select(*input_cols, *added_cols)


def poisson_quantile(probability: Column, rate: Column) -> Column:
    """Return the smallest count at which the Poisson CDF with mean `rate` exceeds `probability`.

    Only counts near the mean are evaluated; the tail probabilities are below double precision.
    Terms are computed relative to the first count, since exp(-rate) underflows for large rates.
    """
    half_width = 9 * sqrt(rate) + 12
    min_count = greatest(floor(rate - half_width), lit(0))
    counts = sequence(min_count + 1, ceil(rate + half_width))

    def make_state(count: Column, term: Column, total: Column) -> Column:
        return struct(count.alias("count"), term.alias("term"), total.alias("total"))

    def add_term(acc: Column, count: Column) -> Column:
        term = acc.term * rate / count
        return make_state(count, term, acc.total + term)

    total_mass = aggregate(
        counts, make_state(min_count, lit(1.0), lit(1.0)), add_term
    ).total
    return aggregate(
        counts,
        make_state(min_count, lit(1.0), 1 - probability * total_mass),
        lambda acc, count: when(acc.total > 0, acc).otherwise(add_term(acc, count)),
    )["count"]


def _document_size(docs: DataFrame, size_col: str | None) -> Column:
    if size_col is None:
        return lit(1)
    is_text = isinstance(docs.schema[size_col].dataType, StringType)
    return greatest(length(size_col) if is_text else col(size_col), lit(1))


def _compute_sampling_rates(
    source_sizes: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    epochs: float,
) -> DataFrame:
    if weights is None:
        weight = F.pow("size", exponent)
    else:
        by_source = {
            name: float(value) for name, value in weights.items() if name is not None
        }
        weight_map = map_from_arrays(
            lit(list(by_source)), lit(list(by_source.values()))
        )
        source_weight = weight_map.cast("map<string,double>")[
            col("source").cast("string")
        ]
        weight = coalesce(
            when(isnull("source"), weights.get(None)), source_weight, lit(0.0)
        )
    [(total_size, total_weight)] = source_sizes.agg(
        F.sum("size"), F.sum(weight)
    ).collect()
    scale = epochs * total_size / total_weight if total_weight else 0.0
    return source_sizes.select("source", (weight * scale / col("size")).alias("rate"))
