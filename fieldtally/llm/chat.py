"""Convert raw transcripts in common layouts to canonical chat turns."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fieldtally.llm.transcripts import (
    ROLES,
    START_STATE,
    NUM_STATES,
    Line,
    SpeakerModel,
    parse_lines,
)
from fieldtally.llm.viterbi import (
    best_path,
    block_index,
    max_plus_product,
    group_into_blocks,
    with_boundary_states,
)
from fieldtally.operators.joins import broadcast_if_small, null_safe_join
from fieldtally.operators.ranking import dense_rank
from fieldtally.sources.scratch import checkpoint

# ChatML control tokens.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

PIECES_PER_PART = 256

_PART_SCHEMA = (
    "turns array<struct<role:string,content:string,continued:boolean>>, text string, "
    "reply_spans array<struct<start:bigint,end:bigint>>"
)


class _Turn(NamedTuple):
    role: str
    content: str
    continued: bool


def format_transcripts(
    pieces: DataFrame, model: SpeakerModel, pieces_per_part: int = PIECES_PER_PART
) -> DataFrame:
    """Segment transcripts into turns with Viterbi decoding and render them as ChatML.

    A transcript consists of the `text` lines of all pieces sharing a `conv_id`, ordered by
    `position`. It may be a single piece or be split at any line boundary, provided blank lines stay
    with the following line and code blocks stay intact. Split points do not affect the model.

    Returns one row per `conv_id` and `part`. Each part covers `pieces_per_part` positions, so a
    conversation does not have to fit in one task. Roles still follow a best path through the whole
    transcript, and concatenating the parts' `text` in order gives the full rendering. `turns` holds
    a part's (role, content, continued) structs. `reply_spans` holds the code point ranges of `text`
    to train on: assistant content and end tokens.

    Null and blank texts have no lines, and a transcript without lines renders as empty. Duplicate
    rows count once, position ties are broken by text, a null position is treated as 0, and a null
    `conv_id` is treated as an ordinary key. Control tokens in the input are escaped to prevent turn
    injection. Other columns are ignored, and empty input gives empty output.
    """
    if pieces_per_part < 2:
        raise ValueError("a part must cover at least two pieces")
    part_type = to_arrow_type(StructType.fromDDL(_PART_SCHEMA))

    def parse_part(texts: pa.ListScalar) -> list[Line]:
        return [line for text in texts.as_py() for line in parse_lines(text)]

    @arrow_udf("array<double>")
    def score_parts(parts: pa.Array) -> pa.Array:
        return pa.array(
            [
                max_plus_product(model.step_scores(parse_part(texts))).ravel()
                for texts in parts
            ]
        )

    @arrow_udf(_PART_SCHEMA)
    def render_parts(
        parts: pa.Array, entry_states: pa.Array, final_states: pa.Array
    ) -> pa.Array:
        results = []
        for texts, entry, final in zip(
            parts, entry_states.to_pylist(), final_states.to_pylist()
        ):
            lines = parse_part(texts)
            path = best_path(model.step_scores(lines), entry, final)
            results.append(
                _render_chatml(_build_turns(lines, path), is_last=final is None)
            )
        return pa.array(results, part_type)

    items = pieces.select(
        col("conv_id").alias("sequence"),
        coalesce(col("position").cast("long"), lit(0)).alias("position"),
        make_valid_utf8(coalesce("text", lit(""))).alias("value"),
    )
    blocks = group_into_blocks(
        _renumber_overflowing_pieces(items, pieces_per_part), pieces_per_part
    )
    blocks = with_boundary_states(
        blocks, score_parts("items.value"), NUM_STATES, START_STATE, pieces_per_part
    )
    return blocks.select(
        col("sequence").alias("conv_id"),
        col("block").alias("part"),
        render_parts("items.value", "entry", "final").alias("rendered"),
    ).select("conv_id", "part", "rendered.*")


def _renumber_overflowing_pieces(items: DataFrame, size: int) -> DataFrame:
    """Renumber the pieces of conversations where tied positions would make a part too large."""
    keys = items.select("sequence", "position")
    oversized = (
        keys.groupBy("sequence", block_index(size))
        .count()
        .where(col("count") > 2 * size)
    )
    skewed_keys = checkpoint(oversized.select("sequence").distinct())
    if skewed_keys.isEmpty():
        return items
    skewed_keys = broadcast_if_small(skewed_keys)
    skewed_items = null_safe_join(items, skewed_keys, ["sequence"], "left_semi")
    ranked = dense_rank(
        skewed_items.distinct(), [col("position"), col("value")], ["sequence"]
    )
    other_items = null_safe_join(items, skewed_keys, ["sequence"], "left_anti")
    return other_items.union(ranked.select("sequence", "rank", "value"))


def _build_turns(lines: list[Line], path: list[int]) -> list[_Turn]:
    """Group a part's lines into turns. The first turn may continue from the previous part."""
    turns = [] if path[0] == START_STATE else [(ROLES[path[0] // 2], [], True)]
    for line, state in zip(lines, path[1:]):
        if state % 2 == 0:
            turns.append((ROLES[state // 2], [line.unmarked], False))
        else:
            turns[-1][1].append("\n" * (1 + line.blank_lines_before) + line.text)

    def build_content(parts: list[str], continued: bool) -> str:
        text = "".join(parts)
        for token in (TURN_START, TURN_END):
            text = text.replace(token, f"< {token[1:]}")
        return text if continued else text.lstrip("\n")

    return [
        _Turn(role, build_content(parts, continued), continued)
        for role, parts, continued in turns
    ]


def _render_chatml(turns: list[_Turn], is_last: bool) -> dict:
    """Render a part's output columns. Unless `is_last`, the final turn is left open to continue."""
    texts, spans, offset = [], [], 0
    for turn_number, (role, content, continued) in enumerate(turns, 1):
        is_closed = is_last or turn_number < len(turns)
        header = "" if continued else f"{TURN_START}{role}\n"
        body = content + TURN_END * is_closed
        if role == "assistant" and body:
            spans.append((offset + len(header), offset + len(header) + len(body)))
        texts.append(header + body + "\n" * is_closed)
        offset += len(texts[-1])
    output_turns = [turn for turn in turns if turn.content or not turn.continued]
    return {"turns": output_turns, "text": "".join(texts), "reply_spans": spans}
