"""Tests for exact deduplication, covering both frequent (hot key) and infrequent digests."""

from hashlib import sha256

import pytest

from fieldtally.llm import plans, plans_sql
from fieldtally.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import run_corpus_sql, make_df, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, rows, count_shuffled_rows

LONG_TEXT = "word " * 300_000
EDGE_CASE_DOCUMENTS = [
    (1, "ab"),
    (2, "a b"),
    (3, "a\vb"),
    (None, "a\tb"),
    (4, "a\u00a0b"),
    (5, None),
    (6, ""),
    (7, " \r\n\f"),
    (8, LONG_TEXT + "x"),
    (9, LONG_TEXT + "y"),
    (10, "twice"),
    (10, "twice"),
    (None, "nameless"),
]


@pytest.mark.parametrize("support", [0.001, 0.25, 1.0])
def test_keeps_longest_raw_text_and_breaks_ties_by_smallest_id(spark, support):
    docs = with_conflicting_columns(
        make_df(spark, EDGE_CASE_DOCUMENTS), "claim", "winner", "kept"
    )
    marked_df = mark_exact_duplicates(docs, support=support)
    assert rows(marked_df.drop("text_sha256")) == [
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 7, 3, False),
        (6, 7, 3, False),
        (7, 7, 3, True),
        (8, 8, 1, True),
        (9, 9, 1, True),
        (10, 10, 2, True),
        (10, 10, 2, True),
        (None, 2, 4, False),
        (None, None, 1, True),
    ]
    assert rows(marked_df.filter("doc_id = 3"), "text_sha256") == [
        (sha256(b"ab").hexdigest(),)
    ]

    deduplicated_df = drop_exact_duplicates(docs, support=support)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df, "doc_id") == [
        (2,),
        (4,),
        (7,),
        (8,),
        (9,),
        (10,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(mark_exact_duplicates(make_df(spark, []))) == []
    assert rows(drop_exact_duplicates(make_df(spark, []))) == []


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_rows_avoid_shuffle_and_python_udfs(spark):
    docs = make_df(spark, [(n, "hot" if n % 30 else str(n)) for n in range(3_000)])
    marked_df = mark_exact_duplicates(docs, support=0.01)
    assert count_shuffled_rows(marked_df) <= 2 * 100
    assert "Python" not in physical_plan(marked_df) + physical_plan(
        drop_exact_duplicates(docs)
    )


def test_report_matches_reference_sql(spark, sample):
    report = plans.exact_duplicates(spark, sample).toArrow()
    assert_same_rows(report, run_corpus_sql(sample, plans_sql.EXACT_DUPLICATES))
