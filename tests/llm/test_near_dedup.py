"""Tests for DartMinHash signatures and near-duplicate clustering against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldtally.llm import near_dedup, plans
from fieldtally.llm.arrays import count_shingles, split_words
from fieldtally.llm.darts import SimilarityConfig, compute_dart_minhash
from fieldtally.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from tests.llm.corpus import edited, make_df, generate_text, with_conflicting_columns
from tests.support import rows


def bag(text, size=5):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )


def jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(docs):
    shingle_counts = {doc_id: bag(text) for doc_id, text in docs}
    labels = {doc_id: doc_id for doc_id in shingle_counts}
    for a, b in combinations(shingle_counts, 2):
        if (
            labels[a] != labels[b]
            and jaccard(shingle_counts[a], shingle_counts[b]) >= 0.8
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    cluster_sizes = Counter(labels.values())
    return sorted(
        (doc_id, label, cluster_sizes[label], doc_id == label)
        for doc_id, label in labels.items()
    )


@pytest.mark.parametrize("power", [1, 0.5, 0])
def test_signatures_estimate_weighted_jaccard(power):
    texts = pa.array(["a " * 9 + "b c", "a b b b b c d"])
    expected = 3 / (9**power + 4**power + 2)
    config = SimilarityConfig(shingle_words=1, repeat_power=power)
    assert config.similarity(texts[:1], texts[1:])[0].as_py() == pytest.approx(expected)
    shingles = count_shingles(split_words(texts), 1)
    left_signature, right_signature = compute_dart_minhash(
        shingles, shingles.counts ** float(power), 4_096
    )
    assert np.mean(left_signature == right_signature) == pytest.approx(
        expected, abs=0.025
    )


def test_signatures_estimate_jaccard_for_long_texts():
    texts = [
        generate_text(1, 20_000),
        edited(generate_text(1, 20_000), *range(0, 20_000, 40)),
    ]
    shingles = count_shingles(split_words(pa.array(texts)), 5)
    left_signature, right_signature = compute_dart_minhash(
        shingles, shingles.counts * 1.0, 2_048
    )
    assert np.mean(left_signature == right_signature) == pytest.approx(
        jaccard(*map(bag, texts)), abs=0.03
    )


def test_sketch_is_independent_of_batching():
    texts = pa.array(
        [generate_text(1, 3_000), "", generate_text(2, 3), generate_text(3)]
    )
    batch_sketches = SimilarityConfig().sketch(texts).to_pylist()
    assert batch_sketches == [
        SimilarityConfig().sketch(texts[i : i + 1])[0].as_py() for i in range(4)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_clusters_match_brute_force(spark):
    rng = random.Random(0)
    base_text = generate_text(1, 150)
    shared_passage = generate_text(2, 100)
    chain_base = generate_text(3, 150)
    texts = [
        # Variants above and below the similarity threshold; the base text itself is excluded.
        *(
            edited(base_text, *rng.sample(range(150), rng.randint(1, 5)))
            for _ in range(70)
        ),
        *(
            f"{shared_passage} {generate_text(100 + size, size)}"
            for size in range(6, 60, 2)
        ),
        *(edited(chain_base, *range(5, 5 + 12 * step, 6)) for step in range(10)),
        *(generate_text(seed) for seed in range(10, 40)),
    ]
    texts += rng.choices(texts, k=20)
    docs = list(zip(rng.sample(range(1_000), len(texts)), texts))
    assert rows(mark_near_duplicates(make_df(spark, docs))) == brute_force_clusters(
        docs
    )


def test_candidate_pair_count_is_linear_for_large_clusters_and_shared_passages(
    spark, monkeypatch
):
    pair_counts = []
    original_links = near_dedup._links

    def links_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_links(pairs, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    base_text = generate_text(1, 200)
    shared_passage = generate_text(2, 100)
    texts = [edited(base_text, i % 200, mark=f"m{i}-") for i in range(1_000)]
    # These texts have no near-duplicates, although each of their six edits appears in another text.
    for i in range(512):
        text = base_text
        for edit_index in range(6):
            text = edited(text, 10 + 30 * edit_index, mark=f"p{i | 1 << edit_index}-")
        texts.append(text)
    texts += [
        f"{shared_passage} {generate_text(seed, 30)}" for seed in range(10, 1_010)
    ]
    marked_df = mark_near_duplicates(make_df(spark, list(enumerate(texts))))
    assert Counter(rows(marked_df, "class_size")) == {(1_000,): 1_000, (1,): 1_512}
    assert sum(pair_counts) < 10 * len(texts)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = generate_text(1, 15).split()
    long_text = generate_text(2, 100_000)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "two words"),
        (5, "TWO\twords"),
        (6, "two other words"),
        # Prefixes with 10, 8 and 6 shingles: Jaccard 0.8 meets the threshold and 0.75 does not.
        (7, " ".join(words[:14])),
        (8, " ".join(words[:12])),
        (9, " ".join(words[:10])),
        (10, long_text),
        (11, long_text + " more"),
        (12, long_text[: len(long_text) // 2]),
        (13, generate_text(3)),
        (13, generate_text(3)),
        (None, generate_text(3)),
        (None, generate_text(4)),
    ]
    docs = with_conflicting_columns(make_df(spark, edge_cases), "sketch", "kept")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df, "doc_id") == [
        (1,),
        (4,),
        (6,),
        (7,),
        (9,),
        (10,),
        (12,),
        (13,),
        (None,),
    ]
    assert rows(mark_near_duplicates(make_df(spark, edge_cases[-4:]))) == [
        (13, 13, 3, True),
        (13, 13, 3, True),
        (None, 13, 3, False),
        (None, None, 1, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(mark_near_duplicates(make_df(spark, []))) == []


def test_sample_corpus_clusters_match_brute_force(spark, data_root):
    corpus_dir = data_root / "sf0.001"
    documents = pq.read_table(corpus_dir / "documents.parquet").to_pylist()
    expected = brute_force_clusters([(row["doc_id"], row["text"]) for row in documents])
    assert rows(plans.near_duplicates(spark, str(corpus_dir))) == expected
