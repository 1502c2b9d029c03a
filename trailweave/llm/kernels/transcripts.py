"""A hidden Markov model over the lines of a chat transcript.

A line's hidden state is the speaker's role and whether the line starts or continues a turn. Its
observations are a few categorical features, assumed conditionally independent given the state.
Known structure, such as the row boundaries in a table of turns, constrains the allowed states.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trailweave.llm.kernels.batches import (
    Batches,
    iter_rows,
    to_batches,
    to_structs,
    to_totals_batch,
    values_of,
)

# Maps each role to the speaker names commonly used for it in transcripts.
ROLE_ALIASES = {
    "system": ("system", "sys", "instructions", "developer", "context"),
    "user": ("user", "human", "customer", "client", "question", "q", "me", "you"),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "answer",
        "a",
        "response",
    ),
}
ROLES = tuple(ROLE_ALIASES)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

CHAT_TYPE = pa.struct(
    {
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "rendered": pa.string(),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int64(), "stop": pa.int64()})
        ),
    }
)
CONVERSATION_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("n_inferred", pa.int64()), *CHAT_TYPE]
)

# State r starts a turn of role r, and state len(ROLES) + r continues one.
_NUM_STATES = 2 * len(ROLES)
_IS_TURN_START = np.arange(_NUM_STATES) < len(ROLES)
# Cardinality of each feature; see ``_extract_features``.
_FEATURE_SIZES = {"marker": 2 + 6 * 4, "layout": 6, "length": 8, "ending": 3}
_FEATURE_OFFSETS = np.cumsum([0, *_FEATURE_SIZES.values()])
# Rows: one per state, plus the start state. Columns: one per next state, then per feature value.
COUNTS_SHAPE = (_NUM_STATES + 1, _NUM_STATES + int(_FEATURE_OFFSETS[-1]))
# Smoothing mass per feature, spread uniformly over its values. Line formatting varies far more
# between chat datasets than the meaning of a marker does.
_SMOOTHING = (0.001, 0.01, 0.1, 0.1)

_ROLE_INDEX_BY_ALIAS = {
    name: ROLES.index(role) for role, names in ROLE_ALIASES.items() for name in names
}
_SPEAKER_PATTERN = r"([^\W\d_][\w-]{0,23}(?: \w{1,16})?)"
_MARKER_STYLES = (
    rf"#{{1,4}} {_SPEAKER_PATTERN}(?::|$)",
    rf"\*\*{_SPEAKER_PATTERN}(?::\*\*|\*\*:)",
    rf"\[{_SPEAKER_PATTERN}\]:?",
    rf"<\|?{_SPEAKER_PATTERN}\|?>",
    rf"{_SPEAKER_PATTERN}:",
)
_MARKER_PATTERN = re.compile(
    rf"(?:\[\d[\d:. /-]{{3,24}}\] )?(?:{'|'.join(_MARKER_STYLES)})(?: |$)"
)
_CODE_FENCE = "```"


class Model(NamedTuple):
    """Transition and emission log probabilities. The last transition row is the start state."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "Model":
        """Estimate a smoothed model from transition and emission counts.

        A turn can only be continued by the same role. Everything else keeps a nonzero probability,
        even if unseen. All states reserve the same mass for unseen feature values, so those values
        do not favour rare states.
        """
        state = np.arange(_NUM_STATES + 1)[:, None]
        is_same_role = (state % len(ROLES) == np.arange(len(ROLES))) & (
            state < _NUM_STATES
        )
        transitions = (counts[:, :_NUM_STATES] + 1) * np.hstack(
            [np.ones_like(is_same_role), is_same_role]
        )
        feature_counts = np.hsplit(
            counts[:_NUM_STATES, _NUM_STATES:], _FEATURE_OFFSETS[1:-1]
        )
        emissions = [
            _normalize_counts(
                _normalize_counts(value_counts) + smoothing / value_counts.shape[1]
            )
            for value_counts, smoothing in zip(feature_counts, _SMOOTHING)
        ]
        with np.errstate(divide="ignore"):
            return cls(
                np.log(_normalize_counts(transitions)), np.log(np.hstack(emissions))
            )

    def viterbi(
        self, observations: np.ndarray, allowed_states: np.ndarray | bool = True
    ) -> list[int]:
        """Return the most likely sequence of allowed states for one or more lines.

        Ties are broken by the lower state index.
        """
        scores = np.where(
            allowed_states, self.emissions.T[observations].sum(axis=1), -np.inf
        )
        best_scores = self.transitions[-1] + scores[0]
        backpointers = np.zeros(scores.shape, np.int8)
        for step in range(1, len(scores)):
            path_scores = best_scores[:, None] + self.transitions[:-1]
            best_scores, backpointers[step] = path_scores.max(axis=0) + scores[
                step
            ], path_scores.argmax(axis=0)
        states = [int(best_scores.argmax())]
        for predecessors in backpointers[:0:-1]:
            states.append(int(predecessors[states[-1]]))
        return states[::-1]


class _Line(NamedTuple):
    """A line with its marker (``seen``), without it (``said``), and its mask of allowed states."""

    seen: str
    said: str
    possible: np.ndarray


def count_events(batches: Batches) -> Batches:
    """Count transitions and emissions in ``text, openings`` rows as per-task ``TOTALS_SCHEMA``."""
    counts = np.zeros(COUNTS_SHAPE)
    for text, turn_starts in iter_rows(batches):
        _count(
            counts,
            _split_lines(text),
            {turn["line"]: turn["role"] for turn in turn_starts or [] if turn},
        )
    yield to_totals_batch(counts)


def count_conversation_events(batches: Batches) -> Batches:
    """Like ``count_events``, but for sorted ``conv_id, turn, role, text`` rows."""
    counts = np.zeros(COUNTS_SHAPE)
    for _, lines in _iter_conversations(batches):
        role_by_start_line = {
            index: ROLES[line.possible.argmax()] if line.possible.sum() == 1 else None
            for index, line in enumerate(lines)
            if line.possible[_IS_TURN_START].any()
        }
        _count(counts, [line.seen for line in lines], role_by_start_line)
    yield to_totals_batch(counts)


def format_conversations(batches: Batches, model: Model) -> Batches:
    """Format sorted ``conv_id, turn, role, text`` rows as ``CONVERSATION_SCHEMA`` batches."""

    def format_conversation(conv_id: int, lines: list[_Line]) -> tuple:
        raw_lines, contents, allowed_states = zip(*lines)
        states = model.viterbi(
            _extract_features(raw_lines, _match_markers(raw_lines)),
            np.array(allowed_states),
        )
        turn_starts = np.flatnonzero(_IS_TURN_START[states]).tolist()
        turns = [
            (
                ROLES[states[start]],
                "\n".join([contents[start], *raw_lines[start + 1 : end]]),
            )
            for start, end in zip(turn_starts, [*turn_starts[1:], None])
        ]
        return (
            conv_id,
            sum(allowed_states[start].sum() > 1 for start in turn_starts),
            turns,
            *render_chatml(turns),
        )

    return to_batches(
        (format_conversation(*conv) for conv in _iter_conversations(batches)),
        CONVERSATION_SCHEMA,
    )


def format_chats(texts: pa.Array, model: Model) -> pa.Array:
    parsed = (parse_turns(text, model) for text in values_of(texts))
    return to_structs(((turns, *render_chatml(turns)) for turns in parsed), CHAT_TYPE)


def parse_turns(text: bytes, model: Model) -> list[tuple[str, str]]:
    """Return each turn's role and text. Markers are stripped only from a turn's first line."""
    if not text.strip():
        return []
    lines, turns = _split_lines(text), []
    markers = _match_markers(lines)
    for line, marker, state in zip(
        lines, markers, model.viterbi(_extract_features(lines, markers))
    ):
        if state < len(ROLES):
            turns.append(
                (ROLES[state], marker, [line[marker.end() :] if marker else line])
            )
        else:
            turns[-1][2].append(line)
    joined_turns = (
        (role, marker, "\n".join(turn_lines).strip())
        for role, marker, turn_lines in turns
    )
    return [
        (role, content) for role, marker, content in joined_turns if marker or content
    ]


def render_chatml(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Return ChatML text and the character spans of assistant messages, including end tokens.

    Control tokens inside a turn are escaped by inserting a space, to prevent turn injection.
    """
    parts, spans, offset = [], [], 0
    for role, text in turns:
        for token in (TURN_START, TURN_END):
            text = text.replace(token, token.replace("|", " |", 1))
        header = f"{TURN_START}{role}\n"
        body = text + TURN_END
        if role == "assistant":
            spans.append((offset + len(header), offset + len(header) + len(body)))
        parts.append(f"{header}{body}\n")
        offset += len(parts[-1])
    return "".join(parts), spans


def _count(
    counts: np.ndarray, lines: list[str], role_by_start_line: dict[int, str | None]
) -> None:
    previous_state, role = _NUM_STATES, None
    for index, features in enumerate(_extract_features(lines, _match_markers(lines))):
        role = role_by_start_line.get(index, role)
        state = None
        if role in ROLES:
            state = ROLES.index(role) + len(ROLES) * (index not in role_by_start_line)
            counts[state, _NUM_STATES + features] += 1
            if previous_state is not None:
                counts[previous_state, state] += 1
        previous_state = state


def _iter_conversations(batches: Batches) -> Iterator[tuple[int, list[_Line]]]:
    distinct_rows = (row for row, _ in groupby(iter_rows(batches)))
    for conv_id, rows in groupby(distinct_rows, itemgetter(0)):
        yield conv_id, [
            line
            for *_, speaker, text in rows
            for line in _parse_row_lines(speaker, text)
        ]


def _parse_row_lines(speaker: str, text: str) -> Iterable[_Line]:
    """Split a row into lines. The first starts a turn and uses the row's speaker as its marker.

    A row without a speaker may be a raw transcript, so any of its lines with a known role marker
    can also start a turn.
    """
    for index, line in enumerate(text.split("\n")):
        allowed_states = ~_IS_TURN_START if index else _IS_TURN_START
        if speaker and not index:
            role_index = _ROLE_INDEX_BY_ALIAS.get(speaker.lower())
            speaker_states = (
                allowed_states
                if role_index is None
                else np.arange(_NUM_STATES) == role_index
            )
            yield _Line(f"{speaker}: {line}", line, speaker_states)
        elif (
            not speaker
            and (marker := _MARKER_PATTERN.match(line))
            and _get_speaker_name(marker) in _ROLE_INDEX_BY_ALIAS
        ):
            yield _Line(line, line[marker.end() :], allowed_states | _IS_TURN_START)
        else:
            yield _Line(line, line, allowed_states)


def _split_lines(text: bytes) -> list[str]:
    return text.decode(errors="replace").replace("\r\n", "\n").split("\n")


def _match_markers(lines: list[str]) -> list[re.Match | None]:
    """Match a candidate speaker marker at each line start. The last group gives style and name."""
    return list(map(_MARKER_PATTERN.match, lines))


def _extract_features(lines: list[str], markers: list[re.Match | None]) -> np.ndarray:
    """Return one row per line, holding the emission column index of each feature value.

    - marker: absent, inside a code fence, or a combination of the speaker (a known role, or the
      first, second or a later unknown name), whether it uses the dominant style, and whether the
      name recurs.
    - layout: blank, after a blank line or after text, and whether blank lines usually precede
      markers in this transcript.
    - length: content length, bucketed by powers of two.
    - ending: final punctuation (other, question mark, or full stop/exclamation mark).
    """
    is_fenced = (
        np.cumsum([line.lstrip().startswith(_CODE_FENCE) for line in lines]) % 2 == 1
    )
    follows_blank = [True, *(not line.strip() for line in lines)]
    unfenced_markers = {
        i: marker for i, marker in enumerate(markers) if marker and not is_fenced[i]
    }
    style_counts = Counter(marker.lastindex for marker in unfenced_markers.values())
    dominant_style = max(style_counts, key=style_counts.get, default=None)
    dominant_style_names = {
        i: _get_speaker_name(marker)
        for i, marker in unfenced_markers.items()
        if marker.lastindex == dominant_style
    }
    name_counts = Counter(dominant_style_names.values())
    unknown_names = [name for name in name_counts if name not in _ROLE_INDEX_BY_ALIAS][
        :2
    ]
    speaker_indices = _ROLE_INDEX_BY_ALIAS | {
        name: len(ROLES) + i for i, name in enumerate(unknown_names)
    }
    is_blank_separated = (
        2 * sum(follows_blank[i] for i in dominant_style_names)
        > len(dominant_style_names) + 1
    )

    def iter_features() -> Iterator[tuple[int, ...]]:
        for i, (line, marker) in enumerate(zip(lines, markers)):
            content = line.rstrip()
            marker_category = int(marker is not None)
            if i in unfenced_markers:
                content = content[marker.end() :]
                name = _get_speaker_name(marker)
                speaker_index = speaker_indices.get(name, len(ROLES) + 2)
                marker_category = (
                    2
                    + 4 * speaker_index
                    + 2 * (i in dominant_style_names)
                    + (name_counts[name] > 1)
                )
            layout = 3 * is_blank_separated + (
                0 if follows_blank[i + 1] else 2 - follows_blank[i]
            )
            length_bucket = min(
                (len(content) // 4).bit_length(), _FEATURE_SIZES["length"] - 1
            )
            yield marker_category, layout, length_bucket, content.endswith(
                "?"
            ) + 2 * content.endswith((".", "!"))

    return np.array(list(iter_features())) + _FEATURE_OFFSETS[:-1]


def _get_speaker_name(marker: re.Match) -> str:
    return marker[marker.lastindex].lower()


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    row_sums = counts.sum(axis=1, keepdims=True)
    return counts / np.where(row_sums, row_sums, 1)
