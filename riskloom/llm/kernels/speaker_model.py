"""A hidden Markov model that assigns a speaker role to each line of a transcript.

A line's hidden state is its role and whether it starts or continues a turn. Each line emits four
features, which are conditionally independent given the state: its speaker marker, whether a blank
line precedes it, whether it ends with a question mark, and its length.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

import numpy as np

ROLES = ("system", "user", "assistant")
# States 0 to 2 start a turn for each role, and states 3 to 5 continue one.
STATES = 2 * len(ROLES)


class Marker(IntEnum):
    """The type of speaker marker that prefixes a line."""

    SYSTEM, USER, ASSISTANT = range(3)
    # A name that does not identify a role: the first speaker, the second speaker, or anyone else.
    FIRST_NAME, SECOND_NAME, STRAY_NAME = range(3, 6)
    # A marker inside a code fence, or in a different style from the rest of the transcript.
    QUOTED = 6
    # No marker on this line, or no markers anywhere in the transcript, respectively.
    NONE, NONE_ANYWHERE = range(7, 9)


class Gap(IntEnum):
    """Whether a blank line precedes a line, or ``NONE_ANYWHERE`` if the transcript has none."""

    YES, NO, NONE_ANYWHERE = range(3)


# Aliases that transcripts use for each role.
_ROLE_NAMES = {
    **dict.fromkeys(("system", "developer", "instructions"), Marker.SYSTEM),
    **dict.fromkeys(
        ("user", "human", "customer", "client", "question", "q"), Marker.USER
    ),
    **dict.fromkeys(
        ("assistant", "ai", "bot", "agent", "model", "answer", "a"), Marker.ASSISTANT
    ),
}

_NAME = r"([^\W\d_][\w.'-]{0,19}(?: [\w.'-]{1,20})?)"
# Chat template control tokens that start and end a turn.
_TURN_START = r"(?:<\|im_start\|>|<start_of_turn>|<\|start_header_id\|>)"
_TURN_END = re.compile(
    rf"(?:<\|im_end\|>|<end_of_turn>|<\|eot_id\|>)\s*(?={_TURN_START}|$)"
)
# An optional timestamp followed by "**Name:**", "### Name:", "[Name]", a turn-start token and name,
# "<|name|>", "<name>" or "Name:".
_MARKER = re.compile(
    r"(?:[\[(]?\d\d?:\d\d(?::\d\d)?[\])]? )?(?:"
    + "|".join(
        (
            rf"\*\*{_NAME}(?::\*\*|\*\*:)",
            rf"#{{1,4}} {_NAME}(?::|$)",
            rf"\[{_NAME}\]:?",
            rf"{_TURN_START}{_NAME}(?:<\|end_header_id\|>|$)",
            rf"<\|{_NAME}\|>",
            rf"<{_NAME}>",
            rf"{_NAME}:(?!\S)",
        )
    )
    + r") ?"
)
_LENGTH_BIN_EDGES = (40, 120, 300)

# The parameter matrix has one row per state plus a start row. Its columns hold the transitions,
# followed by the emissions for each feature: marker, gap, trailing question mark and length bin.
_WIDTHS = (STATES, len(Marker), len(Gap), 2, len(_LENGTH_BIN_EDGES) + 1)
_COLUMN_OFFSETS = np.cumsum((0, *_WIDTHS[:-1]))
SHAPE = (STATES + 1, sum(_WIDTHS))


class Line(NamedTuple):
    """A non-blank line, its ``content`` after any marker, and the blank lines preceding it."""

    text: str
    content: str
    gap: str
    features: tuple[int, int, int, int]


@dataclass(frozen=True)
class SpeakerModel:
    """Transition and emission log probabilities, stored in a matrix of shape ``SHAPE``."""

    logs: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, prior_strength: float) -> SpeakerModel:
        """Estimate a model from counts, adding ``prior_strength`` pseudo-observations per state."""
        return cls(
            np.log(
                _normalise_weights(
                    counts + prior_strength * _normalise_weights(_build_prior_weights())
                )
            )
        )

    def states(self, lines: list[Line]) -> np.ndarray:
        """Decode the most likely state sequence with Viterbi. Ties go to the lower state index."""
        if not lines:
            return np.zeros(0, np.int64)
        emissions = self.logs[:STATES, _feature_columns(lines)].sum(axis=2).T
        transitions = self.logs[:STATES, :STATES]
        best_scores = self.logs[STATES, :STATES] + emissions[0]
        backpointers = np.zeros((len(lines), STATES), np.int8)
        for i in range(1, len(lines)):
            scores = best_scores[:, None] + transitions
            backpointers[i], best_scores = (
                scores.argmax(axis=0),
                scores.max(axis=0) + emissions[i],
            )
        path = np.full(len(lines), best_scores.argmax())
        for i in range(len(lines) - 1, 0, -1):
            path[i - 1] = backpointers[i, path[i]]
        return path

    def count(self, transcript: str) -> np.ndarray:
        """Count the transitions and emissions along the Viterbi path."""
        counts = np.zeros(SHAPE, np.int64)
        lines = parse_lines(transcript)
        if lines:
            path = self.states(lines)
            np.add.at(counts, (np.r_[STATES, path[:-1]], path), 1)
            np.add.at(counts, (path[:, None], _feature_columns(lines)), 1)
        return counts

    def turns(self, transcript: str) -> list[dict[str, str]]:
        """Return each turn's ``role`` and ``text``, stripping only markers that start a turn."""
        lines, turns = parse_lines(transcript), []
        for line, state in zip(lines, self.states(lines)):
            if state < len(ROLES) or not turns:
                turns.append((ROLES[state % len(ROLES)], [line.content]))
            else:
                turns[-1][1].append(line.gap + line.text)
        return [
            {"role": role, "text": "\n".join(parts).strip()} for role, parts in turns
        ]


def parse_lines(transcript: str) -> list[Line]:
    """Split a transcript into non-blank lines and extract their features."""
    texts = []
    gaps = []
    fenced = []
    num_blank_lines = 0
    in_fence = False
    for text in re.split(r"\r\n?|\n", _strip_turn_end_tokens(transcript.strip())):
        if not text.strip():
            num_blank_lines += 1
            continue
        texts.append(text)
        gaps.append("\n" * num_blank_lines)
        fenced.append(in_fence)
        num_blank_lines = 0
        in_fence = in_fence != (text.count("```") % 2 == 1)

    matches = list(map(_MARKER.match, texts))
    has_gaps = any(gaps)
    lines = []
    for text, gap, match, marker in zip(
        texts, gaps, matches, _markers(matches, fenced)
    ):
        content = text[match.end() :] if marker < Marker.QUOTED else text
        # A blank line after a marker-only line is formatting and does not indicate a new turn.
        is_separated = not lines or (gap and lines[-1].content.strip())
        gap_feature = (
            (Gap.YES if is_separated else Gap.NO) if has_gaps else Gap.NONE_ANYWHERE
        )
        is_question = content.rstrip().endswith("?")
        length_bin = bisect(_LENGTH_BIN_EDGES, len(content))
        lines.append(
            Line(text, content, gap, (marker, gap_feature, is_question, length_bin))
        )
    return lines


def _strip_turn_end_tokens(transcript: str) -> str:
    """Replace end-of-turn tokens with newlines if the transcript uses a chat template."""
    return (
        _TURN_END.sub("\n", transcript)
        if re.match(_TURN_START, transcript)
        else transcript
    )


def _markers(matches: list[re.Match | None], fenced: list[bool]) -> list[Marker]:
    """Classify each line's speaker marker.

    The transcript's marker style comes from its first line, falling back to the most common style.
    """
    unfenced = [
        match for match, is_fenced in zip(matches, fenced) if match and not is_fenced
    ]
    if not unfenced:
        return [Marker.NONE_ANYWHERE] * len(matches)
    style_counts = Counter(match.lastindex for match in unfenced)
    style = matches[0].lastindex if matches[0] else style_counts.most_common(1)[0][0]
    name_counts = Counter(
        match[style].lower() for match in unfenced if match.lastindex == style
    )
    speakers = [name for name in name_counts if _ROLE_NAMES.get(name) != Marker.SYSTEM]
    top_two = sorted(
        speakers, key=lambda name: (name not in _ROLE_NAMES, -name_counts[name])
    )[:2]
    name_markers = dict(
        zip(
            sorted(top_two, key=speakers.index), (Marker.FIRST_NAME, Marker.SECOND_NAME)
        )
    )

    def classify_marker(match: re.Match | None, is_fenced: bool) -> Marker:
        if not match:
            return Marker.NONE
        if is_fenced or match.lastindex != style:
            return Marker.QUOTED
        name = match[style].lower()
        return _ROLE_NAMES.get(name, name_markers.get(name, Marker.STRAY_NAME))

    return list(map(classify_marker, matches, fenced))


def _feature_columns(lines: list[Line]) -> np.ndarray:
    return np.array([line.features for line in lines]) + _COLUMN_OFFSETS[1:]


def _normalise_weights(weights: np.ndarray) -> np.ndarray:
    return weights / np.repeat(
        np.add.reduceat(weights, _COLUMN_OFFSETS, axis=1), _WIDTHS, axis=1
    )


def _build_prior_weights() -> np.ndarray:
    """Build prior weights that assume roles alternate and speaker markers are reliable."""
    weights = np.ones(SHAPE)
    transitions, markers, gaps, endings, _ = np.split(
        weights, _COLUMN_OFFSETS[1:], axis=1
    )
    new_turn_weights = np.array([[1, 38, 1], [0.1, 2, 38], [0.1, 38, 2]])
    transitions[:STATES] = np.tile(
        np.hstack([new_turn_weights, 60 * np.eye(3) + 1e-9]), (2, 1)
    )
    transitions[STATES] = 20, 75, 5, 1e-9, 1e-9, 1e-9

    markers[:] = 0.001
    markers[range(3), [Marker.SYSTEM, Marker.USER, Marker.ASSISTANT]] = 70
    markers[1:3, [Marker.FIRST_NAME, Marker.SECOND_NAME]] = (12, 2), (2, 12)
    markers[:3, [Marker.STRAY_NAME, Marker.NONE]] = 0.1, 3
    markers[3:, [Marker.STRAY_NAME, Marker.QUOTED, Marker.NONE]] = 2, 2, 84
    markers[:, Marker.NONE_ANYWHERE] = 10
    markers[0, Marker.NONE_ANYWHERE] = 1

    gaps[:3], gaps[3:] = (60, 0.5, 40), (6, 54, 40)
    endings[:] = 9, 1
    endings[[1, 4]] = 6, 4
    return weights
