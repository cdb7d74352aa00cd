"""Hidden Markov model for assigning a speaker role to each line of a raw transcript.

A line's hidden state is its speaker role and whether it starts a turn. The observations are its
speaker marker, if any, and a few layout features. Markers are treated as evidence, not labels:
`Note:` in the middle of a reply does not start a turn, roles for `Alice:` and `Bob:` are inferred
from turn order, and a turn with a missing marker can still be detected.
"""

from __future__ import annotations

import re
from bisect import bisect
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    lit,
    posexplode,
)

from fieldtally.llm.arrays import text_udf
from fieldtally.operators.joins import attach
from fieldtally.sources.scratch import checkpoint

# Common speaker labels for each role.
ROLE_ALIASES = {
    "system": ("system", "sys", "developer", "instructions"),
    "user": ("user", "human", "customer", "prompter", "instruction", "question", "q"),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "response",
        "answer",
        "a",
    ),
}
ROLES = tuple(ROLE_ALIASES)

# State 2r starts a turn of role r and 2r + 1 continues it. START_STATE precedes the first line.
START_STATE = 2 * len(ROLES)
NUM_STATES = START_STATE + 1

# The marker feature is either a role index or one of these sentinel values.
_OTHER_NAME = len(ROLES)
_NO_MARKER = len(ROLES) + 1
_ROLE_BY_ALIAS = {
    name: role for role, names in enumerate(ROLE_ALIASES.values()) for name in names
}
_LENGTH_BIN_EDGES = (16, 64, 160, 400)

# Cardinality of each feature: marker, preceding blank line, length bin, ending and line type.
_FEATURE_SIZES = (_NO_MARKER + 1, 2, len(_LENGTH_BIN_EDGES) + 1, 3, 3)

_SPEAKER_NAME_PATTERN = r"([^\W\d]\w{0,19}(?: \w{1,20})?)"
_SPEAKER_MARKER_PATTERN = re.compile(
    rf" {{0,3}}(?:\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:)|\[{_SPEAKER_NAME_PATTERN}\]:?(?!\S)|<\|{_SPEAKER_NAME_PATTERN}\|>|<{_SPEAKER_NAME_PATTERN}>(?!\S)"
    rf"|#{{1,6}} {_SPEAKER_NAME_PATTERN}(?::|$)|{_SPEAKER_NAME_PATTERN}:(?!\S))[ \t]*"
)
# Match a fenced code block as one line so its contents are never parsed as speaker markers.
_LINE_PATTERN = re.compile(r"^```.*\n(?:(?!```).*\n)*+```[ \t]*$|^.*$", re.MULTILINE)
_LIST_ITEM_PATTERN = re.compile(r"\s*(?:[-*>]|\d+[.)]) ")


class Line(NamedTuple):
    """A non-blank line's text, with and without its speaker marker, and its feature values."""

    text: str
    unmarked: str
    blank_lines_before: int
    features: tuple[int, ...]


def parse_lines(text: str) -> list[Line]:
    """Split a full or partial transcript into non-blank lines and extract their features."""
    lines, blank_count = [], 0
    for line in _LINE_PATTERN.findall(text.replace("\r\n", "\n")):
        if not line.strip():
            blank_count += 1
            continue
        marker, unmarked = _NO_MARKER, line
        if marker_match := _SPEAKER_MARKER_PATTERN.match(line):
            marker = _ROLE_BY_ALIAS.get(
                marker_match[marker_match.lastindex].lower(), _OTHER_NAME
            )
            unmarked = line[marker_match.end() :]
        last_char = line.rstrip()[-1]
        ending = 0 if last_char == "?" else 1 if last_char in ".!" else 2
        line_type = (
            0 if line.startswith("```") else 1 if _LIST_ITEM_PATTERN.match(line) else 2
        )
        features = (
            marker,
            min(blank_count, 1),
            bisect(_LENGTH_BIN_EDGES, len(unmarked)),
            ending,
            line_type,
        )
        lines.append(Line(line, unmarked, blank_count, features))
        blank_count = 0
    return lines


@dataclass(frozen=True, eq=False)
class SpeakerModel:
    """HMM transition (`steps`) and emission (`features`) log-probabilities.

    Values are scaled by 1e6 and rounded, so path scores are exact regardless of summation order.
    """

    steps: np.ndarray
    features: tuple[np.ndarray, ...]

    @classmethod
    def from_counts(
        cls, transition_counts: np.ndarray, emission_counts: list[np.ndarray]
    ) -> SpeakerModel:
        """Build a model from transition and emission count matrices with one row per state."""

        def to_log_probs(counts: np.ndarray) -> np.ndarray:
            with np.errstate(divide="ignore"):
                return np.round(
                    1e6 * np.log(counts / counts.sum(axis=1, keepdims=True))
                )

        return cls(
            to_log_probs(transition_counts), tuple(map(to_log_probs, emission_counts))
        )

    def step_scores(self, lines: list[Line]) -> np.ndarray:
        """Return a state-to-state matrix of transition plus emission scores for each line."""
        values = np.array([line.features for line in lines], int).reshape(
            -1, len(self.features)
        )
        emission_scores = sum(
            table.T[column] for table, column in zip(self.features, values.T)
        )
        return self.steps + emission_scores[:, None, :]


def default_model() -> SpeakerModel:
    """Return the prior model, which assumes mostly reliable markers and alternating speakers."""
    return SpeakerModel.from_counts(*_prior_counts())


def fit_speaker_model(turns: DataFrame) -> SpeakerModel:
    """Fit a model by adding counts from the labelled turns to the prior counts.

    `turns` has `conv_id`, a consecutive `position`, the ground-truth `role`, and the raw `text`,
    including its marker and leading blank lines. Empty turns and turns with a null or unknown role
    are skipped, and a turn with no predecessor is treated as the start of a conversation.
    Duplicate rows are each counted, and empty input returns the default model.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        features = [
            [line.features for line in parse_lines(text)] for text in texts.to_pylist()
        ]
        return pa.array(features, pa.list_(pa.list_(pa.int8())))

    opening_state = 2 * (array_position(lit(list(ROLES)), col("role")) - 1)
    line_features = text_udf(extract_features, "array<array<tinyint>>")("text").alias(
        "lines"
    )
    parsed_turns = checkpoint(
        turns.select("conv_id", "position", opening_state.alias("opens"), line_features)
    )
    parsed_turns = parsed_turns.filter((col("opens") >= 0) & (array_size("lines") > 0))

    line_state = col("opens") + (col("line") > 0).cast("int")
    lines = parsed_turns.select("opens", posexplode("lines").alias("line", "values"))
    emissions = lines.select(line_state.alias("state"), posexplode("values"))
    within_turn = lines.filter("line > 0").select(
        (col("opens") + (col("line") > 1).cast("int")).alias("before"),
        line_state.alias("state"),
    )
    prev_turn_states = parsed_turns.groupBy(
        "conv_id", (col("position") + 1).alias("position")
    ).agg(F.min(col("opens") + (array_size("lines") > 1).cast("int")).alias("before"))
    between_turns = attach(
        parsed_turns.drop("lines"), prev_turn_states, ["conv_id", "position"]
    ).select(coalesce("before", lit(START_STATE)), "opens")

    transition_counts, emission_counts = _prior_counts()
    for prev_state, state, count in (
        within_turn.union(between_turns).groupBy(within_turn.columns).count().collect()
    ):
        transition_counts[prev_state, state] += count
    for state, feature, value, count in (
        emissions.groupBy(emissions.columns).count().collect()
    ):
        emission_counts[feature][state, value] += count
    return SpeakerModel.from_counts(transition_counts, emission_counts)


def _prior_counts() -> tuple[np.ndarray, list[np.ndarray]]:
    """Return transition and emission pseudocounts, equivalent to about 100 lines per state."""
    opening_states = slice(0, START_STATE, 2)
    continuation_states = slice(1, START_STATE, 2)
    # Next-speaker counts, with rows for system, user, assistant and the start state.
    role_transitions = np.array([[2, 45, 3], [1, 4, 45], [1, 30, 3], [20, 75, 5]])
    transition_counts = np.zeros((NUM_STATES, NUM_STATES))
    transition_counts[:, opening_states] = role_transitions[np.arange(NUM_STATES) // 2]
    for state in range(START_STATE):
        transition_counts[state, state | 1] = 100 - transition_counts[state].sum()

    emission_counts = [
        np.full((NUM_STATES, size), 100 / size) for size in _FEATURE_SIZES
    ]
    marker_counts, blank_line_counts = emission_counts[:2]
    marker_counts[opening_states] = [0.5] * len(ROLES) + [13, 11]
    np.fill_diagonal(marker_counts[opening_states], 75)
    marker_counts[continuation_states] = [0.2] * len(ROLES) + [2.4, 97]
    blank_line_counts[opening_states], blank_line_counts[continuation_states] = (
        45,
        55,
    ), (75, 25)
    return transition_counts, emission_counts
