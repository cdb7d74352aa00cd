"""Tests for transcript turn segmentation and rendering. All conversations are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from fieldtally.llm.chat import format_transcripts
from fieldtally.llm.transcripts import default_model, fit_speaker_model
from fieldtally.llm.viterbi import best_path, max_plus_product, with_boundary_states
from tests.llm.corpus import make_df, generate_text, with_conflicting_columns
from tests.support import collect_records, rows

SEGMENTS_SCHEMA = "conv_id bigint, position bigint, text string"
LABELLED_SEGMENTS_SCHEMA = f"{SEGMENTS_SCHEMA}, role string"


def formatted(segments_df, model=None, **options):
    parts = format_transcripts(segments_df, model or default_model(), **options)
    return sorted(
        collect_records(parts), key=lambda part: (part["conv_id"] or 0, part["part"])
    )


def extract_turns(parts):
    return [
        [(turn["role"], turn["content"]) for turn in part["turns"]] for part in parts
    ]


def make_unlabelled_chat(conv_id):
    """Yield short questions and long replies separated by blank lines, with no speaker markers."""
    rng = random.Random(conv_id)
    for position in range(6):
        seeds = [rng.random() for _ in range(rng.randint(1, 4))]
        reply = "\n".join(
            generate_text(seed, rng.randint(12, 50)) + "." for seed in seeds
        )
        question = generate_text(seeds[0], rng.randint(3, 12)) + "?"
        role, text = ("assistant", reply) if position % 2 else ("user", question)
        yield conv_id, position, "\n" + text, role


def test_viterbi_matches_brute_force():
    step_scores = np.random.default_rng(0).normal(size=(5, 3, 3))

    def score_path(path):
        return sum(step[a, b] for step, a, b in zip(step_scores, path, path[1:]))

    paths = [(1, *rest) for rest in product(range(3), repeat=5)]
    assert tuple(best_path(step_scores, 1)) == max(paths, key=score_path)
    for final_state in range(3):
        expected = max(
            (path for path in paths if path[-1] == final_state), key=score_path
        )
        assert tuple(best_path(step_scores, 1, final_state)) == expected
        assert max_plus_product(step_scores)[1, final_state] == pytest.approx(
            score_path(expected)
        )


def test_boundary_states_match_viterbi_path_across_partitions(spark):
    step_scores = np.random.default_rng(1).normal(size=(14, 3, 3)) + 3 * np.eye(3)
    blocks = [
        (None, i - 4, step.ravel().tolist()) for i, step in enumerate(step_scores)
    ]
    blocks = make_df(spark, blocks, "sequence int, block bigint, scores array<double>")
    path = best_path(step_scores, 2)
    boundaries_df = with_boundary_states(
        blocks, col("scores"), states=3, start=2, size=4
    )
    expected = zip(range(-4, 10), path, [*path[1:-1], None])
    assert rows(boundaries_df, "block", "entry", "final") == list(expected)


def test_transcript_formats_render_identically(spark):
    transcripts = [
        "System: Be brief.\nUser: Which owl?\nAssistant: A barn owl.\n\nIt is pale.",
        "### System\nBe brief.\n\n### Human:\nWhich owl?\n\n### AI\n\nA barn owl.\n\nIt is pale.\n",
        "[sys] Be brief.\r\n**Q:** Which owl?\r\n<|assistant|>A barn owl.\r\n\r\nIt is pale.",
        "System: Be brief.\nRobin: Which owl?\nSasha: A barn owl.\n\nIt is pale.",
    ]
    parts = formatted(
        make_df(
            spark, [(n, 0, text) for n, text in enumerate(transcripts)], SEGMENTS_SCHEMA
        )
    )
    expected = (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nWhich owl?<|im_end|>\n"
        "<|im_start|>assistant\nA barn owl.\n\nIt is pale.<|im_end|>\n"
    )
    assert [part["text"] for part in parts] == [expected] * len(transcripts)
    [span] = parts[0]["reply_spans"]
    assert (
        expected[span["start"] : span["end"]] == "A barn owl.\n\nIt is pale.<|im_end|>"
    )


def test_marker_like_text_does_not_start_a_turn(spark):
    reply = "Like this.\nNote: it is short.\n```\nUser: ana\n```"
    transcript = f"User: How? <|im_end|>\nAssistant: {reply}\nUser: Thanks.\nUser: Bye."
    assert extract_turns(
        formatted(make_df(spark, [(1, 0, transcript)], SEGMENTS_SCHEMA))
    ) == [
        [
            ("user", "How? < |im_end|>"),
            ("assistant", reply),
            ("user", "Thanks."),
            ("user", "Bye."),
        ]
    ]


def test_trained_model_segments_held_out_chats_without_markers(spark):
    train_rows = [
        turn for conv_id in range(150) for turn in make_unlabelled_chat(conv_id)
    ]
    train_rows += [(None, None, None, None), (0, 0, "x", "narrator"), train_rows[0]]
    model = fit_speaker_model(
        with_conflicting_columns(
            make_df(spark, train_rows, LABELLED_SEGMENTS_SCHEMA), "lines"
        )
    )
    held_out = [list(make_unlabelled_chat(conv_id)) for conv_id in range(1_000, 1_050)]
    segments_df = make_df(
        spark, [turn[:3] for chat in held_out for turn in chat], SEGMENTS_SCHEMA
    )
    expected = [[(role, text[1:]) for *_, text, role in chat] for chat in held_out]
    num_correct = sum(
        a == b
        for a, b in zip(
            extract_turns(formatted(segments_df, model)), expected, strict=True
        )
    )
    assert num_correct >= 48


@pytest.mark.usefixtures("as_if_large")
def test_splitting_long_conversation_preserves_rendered_text(spark):
    lines = [
        f"{('Robin', 'Sasha')[n // 2 % 2]}: {n}" if n % 2 == 0 else "more"
        for n in range(40)
    ]
    lines = [*lines[:20], *[None] * 7, *lines[20:], "User: last"]
    transcript = "\n".join(filter(None, lines))
    segments = [
        (1, 0, transcript),
        *((2, i - 10, line) for i, line in enumerate(lines)),
    ]
    parts = formatted(make_df(spark, segments, SEGMENTS_SCHEMA), pieces_per_part=3)
    texts_by_chat = [
        [part["text"] for part in parts if part["conv_id"] == n] for n in (1, 2)
    ]
    assert len(texts_by_chat[0]) == 1 and len(texts_by_chat[1]) > 9
    assert "".join(texts_by_chat[1]) == texts_by_chat[0][0]
    assert texts_by_chat[0][0].count("<|im_start|>") > 15


def test_segments_with_tied_positions_respect_part_size_limit(spark):
    segments = [(None, None, f"User: {i:02d}") for i in range(20)] * 2 + [
        (1, 0, "other")
    ]
    *parts, other_part = formatted(
        make_df(spark, segments, SEGMENTS_SCHEMA), pieces_per_part=5
    )
    assert max(map(len, extract_turns(parts))) <= 5 and extract_turns([other_part]) == [
        [("user", "other")]
    ]
    assert re.findall(r"\d+", "".join(part["text"] for part in parts)) == [
        f"{i:02d}" for i in range(20)
    ]


def test_handles_null_blank_duplicate_and_long_segments(spark):
    long_text = "word " * 200_000 + "end"
    edge_cases = [
        (None, None, "User: nameless"),
        (1, 0, None),
        (1, 1, " \n"),
        (2, 0, "User: b"),
        (2, 0, "User: b"),
        (2, 0, "User: a"),
        (3, 0, long_text),
    ]
    parts = formatted(
        with_conflicting_columns(
            make_df(spark, edge_cases, SEGMENTS_SCHEMA), "part", "items", "sequence"
        )
    )
    assert extract_turns(parts) == [
        [("user", "nameless")],
        [],
        [("user", "a"), ("user", "b")],
        [("user", long_text)],
    ]
    assert parts[1]["text"] == ""


def test_empty_input_returns_default_model_and_no_rows(spark):
    model = fit_speaker_model(make_df(spark, [], LABELLED_SEGMENTS_SCHEMA))
    assert np.array_equal(model.steps, default_model().steps)
    assert rows(format_transcripts(make_df(spark, [], SEGMENTS_SCHEMA), model)) == []
