"""Tests for the quality classifier: held-out accuracy and the effect of site-level priors."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from fieldtally.llm import plans
from fieldtally.llm.quality import (
    drop_low_quality,
    estimate_prior_strength,
    score_quality,
)
from fieldtally.llm.text_statistics import FEATURE_NAMES, text_statistics
from tests.llm.corpus import make_df, generate_text, with_conflicting_columns
from tests.support import collect_records, rows

WEB_DOCUMENTS_SCHEMA = "doc_id bigint, text string, host string, path string"
LABELS_SCHEMA = "doc_id bigint, quality int"


def make_spam_text(seed):
    return generate_text(seed).upper().replace(" ", "!! ")


def test_text_statistics_for_empty_and_short_texts():
    empty_features, short_features = text_statistics(
        pa.array(["", "Owl owl\nowl owl, #1"])
    ).to_pylist()
    assert empty_features == [0] * len(FEATURE_NAMES)
    char_ratios = [1 / 19] * 5
    assert short_features == pytest.approx(
        [*char_ratios, np.log(6), np.log(4), 4 / 5, 2 / 5, 2 / 5, 0]
    )


def test_held_out_recall_per_class_on_sample_corpus(spark, sample):
    docs, labels = (
        plans.read_corpus_table(spark, sample, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    scores = score_quality(docs, labels.filter(~is_held_out), **plans.SITE_COLUMNS)
    predictions = rows(
        scores.join(labels.filter(is_held_out), "doc_id"), "quality", "kept"
    )
    for quality, min_recall in ((1, 0.98), (0, 0.9)):
        assert (
            np.mean(
                [
                    predicted == quality
                    for label, predicted in predictions
                    if label == quality
                ]
            )
            >= min_recall
        )


def test_estimates_prior_strength_from_simulated_sites(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 4_000)

    def estimate_from_rates(rates):
        sites = list(
            zip(
                doc_counts.tolist(),
                rng.binomial(doc_counts, rates).tolist(),
                [0.75] * 4_000,
            )
        )
        return estimate_prior_strength(
            make_df(spark, sites, "docs int, good int, parent double")
        )

    assert estimate_from_rates(rng.beta(6, 2, 4_000)) == pytest.approx(8, rel=0.15)
    assert estimate_from_rates(0.75) > 300


@pytest.mark.usefixtures("as_if_large")
def test_site_prior_determines_score_when_text_is_uninformative(spark):
    labels_by_site = {
        ("junk", "/"): [0] * 40,
        ("fine", "/news"): [1] * 80,
        ("fine", "/ads"): [0] * 20,
        ("fine", "/new"): [],
        ("tiny", "/"): [0],
        ("unseen", "/"): [],
        **{(f"other{n}", "/"): [1] * 12 + [0] * (n % 4) for n in range(8)},
    }
    train_rows = [
        (site, label)
        for site, site_labels in labels_by_site.items()
        for label in site_labels
    ]
    docs = [(n, "same words", *site) for n, (site, _) in enumerate(train_rows)]
    test_id_by_site = {site: -n for n, site in enumerate(labels_by_site, 1)}
    docs += [(doc_id, "same words", *site) for site, doc_id in test_id_by_site.items()]
    labels = make_df(
        spark, [(n, label) for n, (_, label) in enumerate(train_rows)], LABELS_SCHEMA
    )
    score_by_id = dict(
        rows(
            score_quality(make_df(spark, docs, WEB_DOCUMENTS_SCHEMA), labels),
            "doc_id",
            "score",
        )
    )
    score_by_site = {
        "".join(site): score_by_id[doc_id] for site, doc_id in test_id_by_site.items()
    }
    assert (
        score_by_site["junk/"] < 0.1
        and score_by_site["fine/ads"] < 0.3
        and score_by_site["fine/news"] > 0.9
    )
    assert (
        score_by_site["junk/"]
        < score_by_site["tiny/"]
        < score_by_site["unseen/"]
        < score_by_site["fine/new"]
    )
    assert score_by_site["unseen/"] == pytest.approx(
        np.mean([label for _, label in train_rows]), abs=0.02
    )


def test_handles_edge_case_rows_and_labels(spark):
    train_rows = [
        (n, make_spam_text(n) if n % 2 else generate_text(n), "site", "/")
        for n in range(60)
    ]
    labels = [(n, 1 - n % 2) for n in range(60)] + [
        (0, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    edge_cases = [
        (100, None, None, None),
        (101, "", None, None),
        (102, generate_text(1, 100_000), "site", None),
        *[(103, generate_text(2), None, "/")] * 2,
        (103, make_spam_text(2), None, "/"),
        (None, generate_text(3), "site", "/"),
        (None, make_spam_text(3), "site", "/"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, train_rows + edge_cases, WEB_DOCUMENTS_SCHEMA),
        "score",
        "row_hash",
        "label",
    )
    labels = with_conflicting_columns(
        make_df(spark, labels, LABELS_SCHEMA), "text", "host"
    )
    scores = {
        row["doc_id"]: row["score"]
        for row in collect_records(score_quality(docs, labels))
    }
    assert scores[100] == scores[101] and all(
        0 <= score <= 1 for score in scores.values()
    )

    filtered_df = drop_low_quality(docs, labels)
    assert filtered_df.dtypes == docs.dtypes
    assert rows(filtered_df.filter("text != ''"), "doc_id", "text") == [
        *((n, generate_text(n)) for n in range(0, 60, 2)),
        (102, generate_text(1, 100_000)),
        *[(103, generate_text(2))] * 2,
        (None, generate_text(3)),
    ]


def test_empty_labels_keep_all_documents_and_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [(1, make_spam_text(1), "a", "/")], WEB_DOCUMENTS_SCHEMA)
    labels = make_df(spark, [], LABELS_SCHEMA)
    assert rows(score_quality(docs, labels), "score", "kept") == [(0.5, True)]
    assert rows(score_quality(make_df(spark, [], WEB_DOCUMENTS_SCHEMA), labels)) == []
