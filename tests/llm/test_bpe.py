"""Tests for byte-level BPE: round trips and parity with tiktoken and a reference merge loop."""

from hashlib import sha256
from struct import pack

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtally.llm import bpe, plans
from fieldtally.llm.merges import BpeMerger
from tests.llm.corpus import make_df, generate_text, with_conflicting_columns
from tests.support import physical_plan, collect_records, rows

SINGLE_BYTES = [bytes([value]) for value in range(256)]


@pytest.fixture(scope="module")
def vocabulary():
    return plans.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def reference_bpe_merge(piece, ranks):
    parts = [bytes([value]) for value in piece]
    while True:
        pairs = [
            (left + right, i) for i, (left, right) in enumerate(zip(parts, parts[1:]))
        ]
        candidates = [(ranks[pair], i) for pair, i in pairs if pair in ranks]
        if not candidates:
            return [ranks[part] for part in parts]
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=40).map(str.encode)),
    st.lists(st.text("ab", min_size=2, max_size=5).map(str.encode), unique=True),
)
def test_merges_leftmost_lowest_rank_pair_first(pieces, tokens):
    ranks = {token: rank for rank, token in enumerate([*SINGLE_BYTES, *tokens])}
    merger = BpeMerger(ranks)
    reference_ids = [reference_bpe_merge(piece, ranks) for piece in pieces]
    assert list(map(merger.alone, pieces)) == reference_ids
    expected = [
        [ranks[piece]] if piece in ranks else ids
        for piece, ids in zip(pieces, reference_ids)
    ]
    assert merger.token_ids(pa.array(pieces, pa.binary())).to_pylist() == expected


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, expected_ids):
    texts = [
        None,
        "",
        "same",
        "same",
        "I'll  say\t\tit's 2025!\r\n\n  <|endoftext|> ",
        "naïve 你好 🦉 e\u0301 ٣ \x00\x1c\x1f \x85\u00a0\u2028\u200b\ufeff x",
        "a" * 20_001,
        " ".join("ha" * length for length in range(140)),
        generate_text(1, 30_000),
        " ".join(f"a{chr(codepoint)}1" for codepoint in range(0x800)),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    result = bpe.decode(bpe.encode(docs, vocabulary, verify=True), vocabulary)
    assert result.columns == docs.columns
    assert "Exchange" not in physical_plan(result)
    records = collect_records(result)
    assert len(records) == len(texts)
    for row in records:
        assert row["token_ids"] == expected_ids(row["text"] or "")
        assert row["decoded"].decode() == (row["text"] or "")


def test_unicode_pretokenization_matches_tiktoken(spark, vocabulary, expected_ids):
    # `'s` is one pre-token after a letter or number; after a symbol, the apostrophe joins the symbol.
    codepoints = [
        codepoint for codepoint in range(0x40000) if not 0xD800 <= codepoint < 0xE000
    ]
    texts = [
        "".join(f"{chr(codepoint)}'s " for codepoint in codepoints[offset::64])
        for offset in range(64)
    ]
    encoded = rows(
        bpe.encode(make_df(spark, list(enumerate(texts))), vocabulary, verify=True)
    )
    assert [doc_id for doc_id, text, ids in encoded if ids != expected_ids(text)] == []


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    input_rows = list(
        enumerate([[lead_byte_id], [], None, [lead_byte_id, None], [-1], [10**6]])
    )
    decoded = bpe.decode(
        make_df(spark, input_rows, "n int, token_ids array<int>").coalesce(1),
        vocabulary,
    )
    assert [text for _, text in rows(decoded, "n", "decoded")] == [
        b"\xc3",
        b"",
        *[None] * 4,
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        rows(bpe.decode(bpe.encode(make_df(spark, []), vocabulary), vocabulary)) == []
    )


def test_verify_detects_pattern_that_drops_text(spark, vocabulary):
    lossy_vocabulary = bpe.Vocabulary(vocabulary.ranks, pattern=r"\w+")
    with pytest.raises(Exception, match="do not decode"):
        rows(
            bpe.encode(
                make_df(spark, [(1, "two words")]), lossy_vocabulary, verify=True
            )
        )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_report_digests_match_tiktoken(spark, sample, expected_ids):
    expected = []
    for document in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        ids = expected_ids(document["text"])
        digests = (
            sha256(pack(f"<{len(ids)}I", *ids)),
            sha256(document["text"].encode()),
        )
        expected.append(
            (document["doc_id"], len(ids), *(digest.hexdigest() for digest in digests))
        )
    assert rows(plans.token_round_trip(spark, sample)) == sorted(expected)


def test_encode_udf_runs_once_when_token_ids_are_reused(spark, sample):
    assert physical_plan(plans.token_round_trip(spark, sample)).count("in_chunks(") == 1
