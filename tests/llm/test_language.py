"""Tests for bidirectional GRU gradients and language identification."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from fieldtally.llm import plans
from fieldtally.llm.gru import PAD, BidirectionalGRU
from fieldtally.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
    language_spans,
)
from tests.llm.corpus import make_df, generate_text, with_conflicting_columns
from tests.support import physical_plan, collect_records, rows

LABELLED_SCHEMA = "text string, lang string"

# Synthetic languages: two with different alphabets, and two that differ only in character order.
TEXT_GENERATORS = {
    "soft": lambda seed, num_words: generate_text(seed, num_words, "aeilmnö"),
    "hard": lambda seed, num_words: generate_text(seed, num_words, "aukptzx"),
    "up": lambda seed, num_words: "bcd" * (num_words + seed),
    "down": lambda seed, num_words: "dcb" * (num_words + seed),
}


@pytest.fixture(scope="module")
def model(spark):
    train_rows = [
        (generate(seed, 40), lang)
        for lang, generate in TEXT_GENERATORS.items()
        for seed in range(20)
    ]
    train_rows += [
        (None, "none"),
        ("12 34", "digits"),
        ("unlabelled", None),
        *train_rows[:1] * 50,
    ]
    docs = with_conflicting_columns(
        make_df(spark, train_rows, LABELLED_SCHEMA), "texts", "excerpt"
    )
    return fit_language_model(docs, TrainingConfig(steps=80, batch_windows=32))


def make_small_network():
    network = BidirectionalGRU.random(3, 2, np.random.default_rng(0))
    return BidirectionalGRU(*(weights.astype(float) for weights in network))


def test_gradients_match_finite_differences():
    network = make_small_network()
    symbols = np.array([[0, 1], [2, 0], [1, PAD], [0, PAD]])
    labels = np.array([[0, 1], [0, 1], [1, 1], [1, 0]])

    def compute_loss():
        label_probs = np.take_along_axis(
            network.probabilities(symbols), labels[:, None], axis=1
        )[:, 0]
        return -np.log(label_probs[symbols != PAD]).mean()

    for weights, gradient in zip(network, network.gradients(symbols, labels)):
        for index in np.ndindex(weights.shape):
            if weights is network.inputs and 2 < index[2] < PAD:
                continue
            baseline_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_gru_ignores_padding_and_uses_bidirectional_context():
    def predict(*symbols):
        return make_small_network().probabilities(np.array(symbols)[:, None])

    assert np.allclose(predict(1, 2, 3, PAD, PAD)[:3], predict(1, 2, 3))
    assert not np.allclose(predict(1, 2, 3)[1], predict(9, 2, 3)[1])
    assert not np.allclose(predict(1, 2, 3)[1], predict(1, 2, 9)[1])


def test_identifies_language_of_unseen_and_edge_case_texts(spark, model):
    assert model.languages == tuple(sorted(TEXT_GENERATORS))
    mixed_text = (
        TEXT_GENERATORS["soft"](1, 20_000) + " " + TEXT_GENERATORS["hard"](2, 60_000)
    )
    cases = [(generate(99, 12), lang) for lang, generate in TEXT_GENERATORS.items()] * 2
    cases += [(None, "und"), ("", "und"), ("12 + 3 🦉", "und")]
    cases += [("ö", "soft"), (mixed_text, "hard")]
    docs = with_conflicting_columns(make_df(spark, cases, LABELLED_SCHEMA), "score")
    assert physical_plan(identify_languages(docs, model)).count("in_chunks(") == 1
    predictions = collect_records(identify_languages(docs, model))
    assert [row["lang_pred"] for row in predictions] == [lang for _, lang in cases]
    assert [row["score"] for row in predictions if row["lang"] == "und"] == [0, 0, 0]
    assert predictions[-1]["score"] == pytest.approx(0.73, abs=0.04)


def test_spans_detect_language_boundaries(spark, model):
    soft_text = TEXT_GENERATORS["soft"](7, 50)
    hard_text = TEXT_GENERATORS["hard"](8, 50)
    docs = make_df(
        spark, [(1, f"{soft_text} {hard_text}"), (2, None), (3, hard_text)]
    ).coalesce(1)
    mixed_spans, null_spans, monolingual_spans = (
        row["spans"] for row in collect_records(language_spans(docs, model))
    )
    labels = [
        span["lang"] for span in mixed_spans for _ in range(span["start"], span["end"])
    ]
    expected = ["soft"] * len(soft_text) + ["hard"] * (len(hard_text) + 1)
    assert np.mean(np.array(labels) == np.array(expected)) > 0.97
    assert null_spans == [] and (
        monolingual_spans[0]["start"],
        monolingual_spans[-1]["end"],
    ) == (0, len(hard_text))


def test_untrained_model_predicts_undetermined_and_empty_input_returns_no_rows(
    spark, model
):
    untrained_model = fit_language_model(make_df(spark, [], LABELLED_SCHEMA))
    predictions_df = identify_languages(make_df(spark, [(1, "words")]), untrained_model)
    assert rows(predictions_df) == [(1, "words", "und", 0.0)]
    assert rows(identify_languages(make_df(spark, []), model)) == []


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    documents = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    lang_by_id = {document["doc_id"]: document["lang"] for document in documents}
    report = rows(plans.document_languages(spark, sample))
    expected_split = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in sorted(lang_by_id)
    ]
    assert [row[:2] for row in report] == expected_split
    assert (
        np.mean(
            [
                lang == lang_by_id[doc_id]
                for doc_id, is_held_out, lang, _ in report
                if is_held_out
            ]
        )
        >= 0.98
    )
    assert all(0 <= score <= 1 for *_, score in report)
