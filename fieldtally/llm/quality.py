"""Document quality scoring that combines a text classifier with site-level priors.

A classifier trained on labelled rows estimates each text's likelihood ratio of good to bad. This
is combined with a prior from a hierarchical beta-binomial model: a path's rate of good documents
is shrunk towards its host's rate, and the host's towards the corpus rate. The shrinkage strength
is estimated from the between-site variance (empirical Bayes). As a result, borderline texts on
low-quality sites are dropped, and sites with few documents have little influence on the score.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    tanh,
    xxhash64,
)

from fieldtally.llm.arrays import text_udf
from fieldtally.llm.frames import bounded_sample, filter_by_keys
from fieldtally.llm.logistic import fit_logistic
from fieldtally.llm.text_statistics import FEATURE_NAMES, text_statistics
from fieldtally.operators.joins import attach
from fieldtally.sources.scratch import checkpoint

MAX_TRAINING_ROWS = 50_000

# Lower and upper bounds on prior strength, as a pseudo-count of documents.
_LEAST_STRENGTH, _MOST_STRENGTH = 1.0, 1e9


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host_col: str = "host",
    path_col: str = "path",
    *,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return `doc_id`, `text_score`, `host_prior`, `path_prior`, `score` and `kept` for each row.

    `docs` has `doc_id`, `text`, a host, and a path such as a site's top-level folder. `labels` has
    `doc_id` and `quality` (1 for good, 0 for bad). The text classifier is fitted on at most
    `max_training_rows` labelled documents, sampled by hash. Site priors are leave-one-out estimates
    over all documents, using the label where available and `text_score` otherwise. `score` is the
    posterior probability that the document is good, and `kept` is true if it meets `threshold`.

    Null text is treated as empty, and null hosts and paths form their own groups. Labels that are
    null or have a null or unmatched id are ignored; conflicting labels are averaged. With no
    labels, every score is 0.5. Duplicate rows are each counted and get the same result. Texts are
    not truncated, other columns are ignored, and empty input returns no rows.
    """
    scores = _compute_scores(docs, labels, host_col, path_col, max_training_rows)
    return scores.drop("row_hash").withColumn("kept", col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host_col: str = "host",
    path_col: str = "path",
    *,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return the rows that `score_quality` marks as kept, preserving duplicates and all columns."""
    scores = _compute_scores(docs, labels, host_col, path_col, max_training_rows)
    key_exprs = {"doc_id": col("doc_id"), "row_hash": _row_hash(host_col, path_col)}
    return filter_by_keys(
        docs, scores.filter(col("score") < threshold), key_exprs, keep=False
    )


def estimate_prior_strength(sites: DataFrame) -> float:
    """Estimate the parent rate's prior strength, as a pseudo-count, by the method of moments.

    `sites` has each site's document count (`docs`), `good` count and `parent` rate. The good count
    has binomial variance n p (1 - p); between-site variation adds n (n - 1) p (1 - p) / (s + 1).
    """
    count = col("docs").cast("double")
    rate = col("parent")
    binomial_var = count * rate * (1 - rate)
    excess_var = F.sum((col("good") - count * rate) ** 2 - binomial_var)
    [(observed_excess, max_excess)] = sites.agg(
        excess_var, F.sum(binomial_var * (count - 1))
    ).collect()
    if not max_excess or observed_excess <= 0:
        return _MOST_STRENGTH
    return min(max(max_excess / observed_excess - 1, _LEAST_STRENGTH), _MOST_STRENGTH)


def _row_hash(host_col: str, path_col: str) -> Column:
    """Hash the text, host and path to distinguish rows with the same id."""
    columns = ("text", host_col, path_col)
    return xxhash64(*columns, *map(isnull, columns))


def _compute_scores(
    docs: DataFrame,
    labels: DataFrame,
    host_col: str,
    path_col: str,
    max_training_rows: int,
) -> DataFrame:
    doc_features = checkpoint(
        docs.select(
            "doc_id",
            col(host_col).alias("host"),
            col(path_col).alias("path"),
            _row_hash(host_col, path_col).alias("row_hash"),
            text_udf(text_statistics, "array<float>")("text").alias("statistics"),
        )
    )
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("quality").between(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    dataset = checkpoint(attach(doc_features, valid_labels, ["doc_id"]))

    labelled = dataset.filter(col("label").isNotNull())
    sample = bounded_sample(labelled, ["doc_id", "row_hash"], max_training_rows)
    targets = sample["label"].to_numpy()
    features = (
        pc.list_flatten(sample["statistics"]).to_numpy().reshape(-1, len(FEATURE_NAMES))
    )
    log_odds = fit_logistic(features.astype(np.float64), targets).log_odds(
        col("statistics")
    )
    training_log_odds = math.log((targets.sum() + 1) / ((1 - targets).sum() + 1))

    scored_docs = checkpoint(
        dataset.withColumn("odds", log_odds)
        .withColumn("own", coalesce("label", _sigmoid(col("odds"))))
        .drop("statistics", "label")
    )
    prior_log_odds = log(col("path_prior")) - log1p(-col("path_prior"))
    return _with_site_priors(scored_docs).select(
        "doc_id",
        "row_hash",
        _sigmoid(col("odds")).alias("text_score"),
        "host_prior",
        "path_prior",
        _sigmoid(col("odds") - training_log_odds + prior_log_odds).alias("score"),
    )


def _with_site_priors(scored_docs: DataFrame) -> DataFrame:
    """Add `host_prior` and `path_prior` as leave-one-out estimates from the `own` column."""

    def sum_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            F.sum("docs").alias("docs"), F.sum("good").alias("good")
        )

    def shrink_rate(
        good_count: Column, doc_count: Column, parent_rate: Column, strength: float
    ) -> Column:
        rate = (good_count + strength * parent_rate) / (doc_count + strength)
        return least(greatest(rate, lit(1e-12)), lit(1 - 1e-12))

    per_doc_counts = scored_docs.withColumns({"docs": lit(1), "good": col("own")})
    paths = checkpoint(sum_counts(per_doc_counts, ["host", "path"]))
    hosts = checkpoint(sum_counts(paths, ["host"]))
    [(doc_count, good_count)] = sum_counts(hosts, []).fillna(0).collect()
    corpus_rate = lit((good_count + 1) / (doc_count + 2))

    host_strength = estimate_prior_strength(hosts.withColumn("parent", corpus_rate))
    paths = checkpoint(
        attach(paths, hosts.toDF("host", "host_docs", "host_good"), ["host"])
    )
    host_good = col("host_good")
    host_docs = col("host_docs")
    doc_quality = col("own")
    host_rate = shrink_rate(host_good, host_docs, corpus_rate, host_strength)
    path_strength = estimate_prior_strength(paths.withColumn("parent", host_rate))

    host_prior = shrink_rate(
        host_good - doc_quality, host_docs - 1, corpus_rate, host_strength
    )
    path_prior = shrink_rate(
        col("good") - doc_quality, col("docs") - 1, host_prior, path_strength
    )
    priors = {"host_prior": host_prior, "path_prior": path_prior}
    return attach(scored_docs, paths, ["host", "path"]).withColumns(priors)


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * tanh(log_odds / 2)
