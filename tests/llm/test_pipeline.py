"""End-to-end tests that check each corpus pipeline stage on synthetic and edge-case rows."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

import corpus_pipeline
from fieldtally.llm import bpe
from fieldtally.llm.plans import load_multilingual_vocabulary
from tests.llm.corpus import edited, make_df, generate_text, with_conflicting_columns
from tests.support import rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"


def run_test_pipeline(spark, corpus_dir, documents, labels):
    docs = with_conflicting_columns(
        make_df(spark, documents, DOCUMENTS_SCHEMA), "rate", "score", "kept", "n_tokens"
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{corpus_dir}/labels.parquet")
    result = corpus_pipeline.run(spark, str(corpus_dir), f"{corpus_dir}/out")
    stages = dict(corpus_pipeline.PIPELINE_STAGES)
    stage_outputs = {
        name: spark.read.parquet(f"{corpus_dir}/out/{name}") for name in stages
    }
    assert all(df.dtypes == docs.dtypes for df in list(stage_outputs.values())[:-1])
    return stage_outputs, result


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    def make_spam_text(seed):
        return generate_text(seed).upper().replace(" ", "!! ")

    texts = {n: generate_text(n) for n in range(200)} | {
        n: make_spam_text(n) for n in range(200, 240)
    }
    texts |= {
        300: generate_text(1) + "\n",
        301: generate_text(2),
        302: edited(generate_text(3), 0),
    }
    texts |= {400: None, 401: "", 402: generate_text(500, 50_000)}
    documents = [
        (n, text, "en", f"s{n % 2}", len(text or "")) for n, text in texts.items()
    ]
    documents += [documents[5], (None, generate_text(600), None, None, None)]
    labels = [(n, int(n < 200)) for n in range(0, 240, 2)] + [
        (400, 1),
        (401, 1),
        (None, None),
    ]
    stage_outputs, result = run_test_pipeline(spark, tmp_path, documents, labels)

    ids_by_stage = {
        name: [n for n, in rows(df, "doc_id")] for name, df in stage_outputs.items()
    }
    assert ids_by_stage["quality"] == [
        *range(6),
        *range(5, 200),
        300,
        301,
        302,
        400,
        401,
        402,
        None,
    ]
    assert ids_by_stage["exact_dedup"] == [0, *range(2, 200), 300, 302, 400, 402, None]
    assert ids_by_stage["near_dedup"] == [0, *range(2, 200), 300, 400, 402, None]
    assert set(ids_by_stage["mix"]) < set(ids_by_stage["near_dedup"])
    assert len(set(ids_by_stage["mix"])) < len(ids_by_stage["mix"])
    chars_before_mix, chars_after_mix = (
        dict(rows(stage_outputs[name].groupBy("source").agg(F.sum(length("text")))))
        for name in ("near_dedup", "mix")
    )
    expected_share = math.sqrt(chars_before_mix["s1"]) / sum(
        map(math.sqrt, chars_before_mix.values())
    )
    assert chars_after_mix["s1"] == pytest.approx(
        expected_share * sum(chars_before_mix.values()), rel=0.2
    )
    assert ids_by_stage["mix"].count(None) < 50
    assert ids_by_stage["tokenize"] == ids_by_stage["mix"]
    decoded = bpe.decode(result, load_multilingual_vocabulary())
    for doc_id, token_ids, num_tokens, text in rows(
        decoded, "doc_id", "token_ids", "n_tokens", "decoded"
    ):
        assert (len(token_ids), text.decode()) == (
            num_tokens,
            texts.get(doc_id, generate_text(600)) or "",
        )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    _, result = run_test_pipeline(spark, tmp_path, [], [])
    assert rows(result) == []
