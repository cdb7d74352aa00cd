"""Tests for bounded sampling and executor-side text processing."""

import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fieldtally.llm.arrays import count_shingles, split_words, text_udf
from fieldtally.llm.frames import bounded_sample
from tests.llm.corpus import make_df, generate_text
from tests.support import rows


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 900, 1, num_partitions), ["id"], 50)
        for num_partitions in (1, 7)
    )
    assert len(first) == 50
    assert first.equals(second)


def test_text_udf_receives_complete_valid_utf8_with_small_chunks(spark):
    texts = make_df(
        spark, [(b"x" * 50,), (None,), (b"ab",), (b"a\xff",)], "raw binary"
    ).coalesce(1)
    length_col = text_udf(pc.utf8_length, "int", chunk_bytes=4)(
        col("raw").cast("string")
    )
    assert rows(texts.select(length_col)) == [(0,), (2,), (2,), (50,)]


@settings(deadline=None)
@given(st.lists(st.text("a\x00é", min_size=1, max_size=26), min_size=1))
def test_word_hashes_are_consistent_and_do_not_collide(words):
    words = [*words, *reversed(words), "a" * 8 + "b" * 8, "b" * 8 + "a" * 8]
    hashes = split_words(pa.array([" ".join(words)])).hashes
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_split_words_excludes_whitespace_at_end_of_chunk():
    # Process many chunks so that some are allocated just before stale bytes from an earlier one.
    rng = random.Random(1)
    for _ in range(3_000):
        texts = [
            "".join(rng.choices("aé \n\u2003", k=rng.randint(0, 30))) for _ in range(3)
        ]
        expected = [len(word.encode()) for text in texts for word in text.split()]
        assert list(split_words(pa.array(texts)).lengths) == expected


def test_split_words_peak_memory_is_bounded_per_word():
    text = pa.array([generate_text(1, 1_000) * 200])
    tracemalloc.start()
    try:
        words = split_words(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 120 * len(words.hashes)


@settings(deadline=None)
@given(
    st.lists(st.text("aAé \n\u2003", max_size=30), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_shingle_counts_match_word_ngram_counts(texts, size):
    shingles = count_shingles(split_words(pa.array(texts)), size)
    for text_index, text in enumerate(texts):
        words = text.lower().split()
        expected = Counter(
            tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
        )
        assert sorted(shingles.counts[shingles.texts == text_index]) == sorted(
            expected.values()
        )
