"""Tests for source mixing by Poisson resampling: inverse CDF, source proportions and shuffling."""

import math
from collections import Counter
from itertools import count, product

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, format_string, spark_partition_id, when

from fieldtally.llm import plans
from fieldtally.llm.mixing import mix_sources, poisson_quantile
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.support import collect_ordered, physical_plan, rows

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, source string, n_chars bigint, text string"


def reference_poisson_quantile(probability, rate):
    cdf = 0.0
    for k in count():
        cdf += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else 1.0
        if cdf > probability:
            return k


@pytest.fixture(scope="module")
def uneven(spark):
    source = when(col("id") < 9_000, "web").when(col("id") < 9_900, "books")
    return spark.range(10_000).select(col("id").alias("doc_id"), source.alias("source"))


def test_poisson_quantile_matches_reference_across_rates(spark):
    cases = list(product((1e-9, 0.2, 0.5, 0.97, 0.999999), (0.0, 0.01, 1.0, 7.5, 5e3)))
    quantiles_df = make_df(spark, cases, "u double, rate double").withColumn(
        "n", poisson_quantile(col("u"), col("rate"))
    )
    assert rows(quantiles_df) == [
        (u, rate, reference_poisson_quantile(u, rate)) for u, rate in cases
    ]


def test_mix_matches_source_weights_and_is_randomly_ordered(uneven):
    mixed_df = mix_sources(
        uneven, {"web": 2, "books": 1, None: 1, "absent": 5}, epochs=2
    )
    assert "Python" not in physical_plan(mixed_df)
    result = collect_ordered(mixed_df, "doc_id", "copy_no", "source")
    source_counts = Counter(source for *_, source in result)
    assert source_counts == pytest.approx(
        {"web": 10_000, "books": 5_000, None: 5_000}, rel=0.05
    )
    assert len(set(result)) == len(result)

    ids = np.array([doc_id for doc_id, *_ in result])
    assert abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.05
    copies_per_doc = np.bincount(ids)[:9_000]
    assert copies_per_doc.var() == pytest.approx(copies_per_doc.mean(), rel=0.1)


def test_default_weights_upsample_small_sources_and_explicit_weights_drop_unlisted(
    uneven,
):
    rates = dict(rows(mix_sources(uneven).select("source", "rate").distinct()))
    assert rates[None] / rates["books"] == pytest.approx(3)
    assert 9_000 * rates["web"] + 900 * rates["books"] + 100 * rates[
        None
    ] == pytest.approx(10_000)
    assert rows(mix_sources(uneven, {"books": 1}).select("source").distinct()) == [
        ("books",)
    ]
    assert rows(mix_sources(uneven, {})) == []


def test_sampling_depends_on_seed_but_not_on_query_plan(uneven, request):
    baseline = rows(mix_sources(uneven), "doc_id", "shuffle_key")
    assert rows(mix_sources(uneven, seed=1), "doc_id", "shuffle_key") != baseline
    request.getfixturevalue("as_if_large")
    assert rows(mix_sources(uneven.repartition(3)), "doc_id", "shuffle_key") == baseline


def test_samples_null_empty_long_and_duplicate_rows(spark):
    edge_cases = [(None, None, None, None), (1, "a", 0, ""), (2, "b", 2, "x" * 10**6)]
    edge_cases += [(3, "c", 1, "")] * 2
    docs = with_conflicting_columns(
        make_df(spark, edge_cases, SOURCE_DOCUMENTS_SCHEMA), "rate", "size"
    )
    mixed_df = mix_sources(docs, epochs=12, size_col="n_chars")
    assert mixed_df.columns == [
        *docs.drop("rate").columns,
        "rate",
        "copy_no",
        "shuffle_key",
    ]
    row_counts = Counter(rows(mixed_df, "doc_id", "copy_no", "count"))
    assert {
        (doc_id, extra, row_count)
        for (doc_id, _, extra), row_count in row_counts.items()
    } == {
        (None, "extra", 1),
        (1, "extra", 1),
        (2, "extra", 1),
        (3, "extra", 2),
    }
    assert rows(mix_sources(make_df(spark, [], SOURCE_DOCUMENTS_SCHEMA))) == []


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("shared_id", [None, 7])
def test_texts_sharing_an_id_are_sampled_independently_without_skew(spark, shared_id):
    docs = spark.range(6_000).select(
        when(col("id") < 2_000, shared_id).otherwise(col("id")).alias("doc_id"),
        floor(col("id") / 2_000).alias("source"),
        format_string("text %04d", "id").alias("text"),
    )
    mixed_df = mix_sources(docs, **plans.MIX_OPTIONS).withColumn(
        "task", spark_partition_id()
    )
    source_counts, partition_sizes = map(
        Counter, zip(*collect_ordered(mixed_df, "source", "task"))
    )
    assert source_counts == pytest.approx({0: 2_000, 1: 2_000, 2: 2_000}, rel=0.1)
    assert max(partition_sizes.values()) < 1.5 * min(partition_sizes.values())


def test_rejects_negative_weights(uneven):
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(uneven, {"web": -1})


def test_sample_corpus_mix_approximately_preserves_row_count(spark, sample):
    documents = plans.read_corpus_table(spark, sample, "documents")
    assert plans.source_mix(spark, sample).count() == pytest.approx(
        documents.count(), rel=0.15
    )
