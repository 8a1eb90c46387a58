"""Parse free-form chat transcripts into canonical turns with a line-level hidden Markov model.

A line's hidden state is its speaker's role and whether it starts a turn. The observed features are
the name and style of its speaker marker (if any), the preceding context and the line's shape. The
model is fitted on labelled transcripts. Viterbi decoding considers the whole sequence, so a quoted
``User:`` does not start a turn, and turns with missing or unknown markers are still detected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, format_string, lit, replace, transform

from starreel.llm.arrays import to_utf8_bytes
from starreel.llm.tasks import (
    Batches,
    Columns,
    make_arrow_udf,
    map_batches,
    iter_text_blocks,
)

ROLES = ("user", "assistant", "system")

# Maps common speaker names to canonical roles.
ROLE_ALIASES = {
    **dict.fromkeys(
        "user human customer client me q question prompt instruction".split(), "user"
    ),
    **dict.fromkeys(
        "assistant ai bot chatbot agent model a answer response".split(), "assistant"
    ),
    **dict.fromkeys("system sys context developer".split(), "system"),
}

# Speaker marker styles: heading, bold, control token, brackets and plain name.
MARKER_PATTERNS = tuple(
    re.compile(
        r"(?:\[\d\d?:\d\d(?::\d\d)?\] )?" + style.format(r"([^\W\d_]\w{0,23}(?: \d)?)")
    )
    for style in (
        r"#{{1,4}} {}(?:: ?|$)",
        r"\*\*{}(?::\*\*|\*\*:) ?",
        r"<\|?{}\|?> ?",
        r"\[{}\]:? ?",
        r"{}:(?: |$)",
    )
)

# State 2 * role continues a turn of that role, and state 2 * role + 1 starts one.
NUM_STATES = 2 * len(ROLES)
FEATURES = {
    "speaker": (
        "none",
        *ROLES,
        "first name",
        "second name",
        "stray",
        "other style",
        "in code",
    ),
    "before": ("start", "text", "text among gaps", "gap"),
    "shape": ("blank", "code", "indented", "question", "short", "long"),
}
SHORT_LINE_CHARS = 80

TURNS_TYPE = "array<struct<role: string, content: string>>"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SYMBOLS = {
    symbol: index
    for index, symbol in enumerate(
        (name, v) for name, values in FEATURES.items() for v in values
    )
}


class Line(NamedTuple):
    """A line's raw text, its content without the speaker marker, and its feature symbol ids."""

    text: str
    said: str
    symbols: list[int]


class SpeakerModel(NamedTuple):
    """HMM log probabilities. The last row of ``transitions`` is the initial state distribution."""

    transitions: np.ndarray
    emissions: np.ndarray

    def decode(self, lines: Sequence[Line]) -> list[int]:
        """Return the most likely state sequence (Viterbi). ``lines`` must not be empty."""
        emission_scores = self.emissions.T[[line.symbols for line in lines]].sum(axis=1)
        scores = self.transitions[NUM_STATES] + emission_scores[0]
        backpointers = []
        for line_scores in emission_scores[1:]:
            path_scores = scores[:, None] + self.transitions[:NUM_STATES]
            backpointers.append(path_scores.argmax(axis=0))
            scores = path_scores.max(axis=0) + line_scores
        states = [int(scores.argmax())]
        for best_previous in reversed(backpointers):
            states.append(int(best_previous[states[-1]]))
        return states[::-1]

    def parse(self, transcript: str) -> list[tuple[str, str]]:
        """Split a transcript into ``(role, content)`` turns."""
        lines = parse_lines(transcript.strip("\r\n"))
        turns = []
        for line, state in zip(lines, self.decode(lines) if transcript.strip() else []):
            if state % 2:
                turns.append((ROLES[state // 2], [line.said]))
            else:
                turns[-1][1].append(line.text)
        return [(role, "\n".join(turn_lines).strip("\n")) for role, turn_lines in turns]


def fit_speaker_model(labelled: DataFrame) -> SpeakerModel:
    """Fit a model from transition and emission counts over all rows of ``text`` and ``openings``.

    ``openings`` lists each turn's zero-based starting ``line`` and its ``role``. Rows with a null,
    an unknown role or no turn on their first line are skipped. Each task emits one small table of
    counts. Without training data, the model parses any transcript as a single user turn.
    """
    counts = np.zeros((NUM_STATES + 1, NUM_STATES + len(_SYMBOLS)))
    partial_counts = map_batches(
        labelled.select("text", "openings"),
        _count_model_statistics,
        "row int, col int, n long",
    )
    for row, column, count in partial_counts.groupBy("row", "col").sum("n").collect():
        counts[row, column] = count

    # Only the same role can continue a turn. The prior favours continuing over starting a new one.
    from_state, to_state = np.ogrid[: NUM_STATES + 1, :NUM_STATES]
    prior = np.where(to_state % 2, 0.5, from_state // 2 == to_state // 2)
    tables = [counts[:, :NUM_STATES] + prior]
    for name, values in FEATURES.items():
        tables.append(
            counts[:NUM_STATES, [NUM_STATES + _SYMBOLS[name, v] for v in values]] + 0.5
        )
    with np.errstate(divide="ignore"):
        transitions, *emissions = (
            np.log(t / t.sum(axis=1, keepdims=True)) for t in tables
        )
    return SpeakerModel(transitions, np.hstack(emissions))


def format_transcripts(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """Parse each ``text`` into a ``turns`` column and add its ChatML rendering as ``chat``.

    Speaker markers and surrounding empty lines are stripped from each turn, and CRLF is normalized
    to LF. Decoding ties are broken by the order of ``ROLES``.

    Null or blank text produces no turns and an empty chat, and long text is never truncated. Rows
    are parsed independently, so duplicates get identical results. Existing ``turns`` and ``chat``
    columns are overwritten, and other columns pass through. Empty input produces an empty result.
    """

    def parse_batch(texts: pa.Array) -> pa.Array:
        turn_type = pa.struct({"role": pa.string(), "content": pa.string()})
        turns = [
            model.parse(text.decode(errors="replace")) for text in to_utf8_bytes(texts)
        ]
        return pa.array(turns, pa.list_(turn_type))

    turns = make_arrow_udf(transcripts.sparkSession, parse_batch, TURNS_TYPE)("text")
    return transcripts.withColumn("turns", turns).withColumn(
        "chat", render_chat("turns")
    )


def render_chat(turns: str | Column) -> Column:
    """Render turns as ChatML, escaping control tokens with a space so they cannot end a turn."""

    def render_turn(turn: Column) -> Column:
        content = replace(turn["content"], lit("<|im_"), lit("< |im_"))
        return format_string(f"{TURN_START}%s\n%s{TURN_END}\n", turn["role"], content)

    return array_join(transform(turns, render_turn), "")


def parse_lines(transcript: str) -> list[Line]:
    """Extract each line and its features. The first marker sets the expected marker style."""
    texts = transcript.replace("\r\n", "\n").split("\n")
    markers = [_parse_marker(text) for text in texts]
    expected_style = next((style for style, _, _ in markers if style is not None), None)
    speakers = [name for style, name, _ in markers if name and style == expected_style]
    # Treat unknown names as speakers only if the transcript does not label speakers by role.
    uses_names = not any(
        ROLE_ALIASES.get(name) in ("user", "assistant") for name in speakers[:2]
    )
    names = [
        name
        for name in dict.fromkeys(speakers)
        if uses_names and name not in ROLE_ALIASES
    ]
    speaker_labels = {**dict(zip(names, ("first name", "second name"))), **ROLE_ALIASES}
    context_after_text = "text" if all(map(str.strip, texts)) else "text among gaps"

    lines, context, in_code = [], "start", False
    for text, (style, name, content) in zip(texts, markers):
        if style is None:
            speaker = "none"
        elif in_code or style != expected_style:
            speaker = "in code" if in_code else "other style"
        else:
            speaker = speaker_labels.get(name, "stray")
        values = (speaker, context, _classify_line_shape(text, in_code))
        symbols = [_SYMBOLS[symbol] for symbol in zip(FEATURES, values)]
        lines.append(Line(text, content if name in speaker_labels else text, symbols))
        context = context_after_text if in_code or text.strip() else "gap"
        in_code ^= content.startswith("```")
    return lines


def _parse_marker(line: str) -> tuple[int | None, str, str]:
    """Return the marker style, the lowercase speaker name and the rest of the line."""
    for style, pattern in enumerate(MARKER_PATTERNS):
        if match := pattern.match(line):
            return style, match[1].lower(), line[match.end() :]
    return None, "", line


def _classify_line_shape(line: str, in_code: bool) -> str:
    if not line.strip():
        return "blank"
    if in_code:
        return "code"
    if line[0] in " \t>":
        return "indented"
    if line.endswith("?"):
        return "question"
    return "short" if len(line) < SHORT_LINE_CHARS else "long"


def _count_model_statistics(batches: Batches) -> Iterator[Columns]:
    counts: Counter[tuple[int, int]] = Counter()
    for block in iter_text_blocks(batches):
        for text, openings in zip(
            to_utf8_bytes(block["text"]), block["openings"].to_pylist()
        ):
            roles = {turn["line"]: turn["role"] for turn in openings or () if turn}
            if (
                not text
                or 0 not in roles
                or None in roles
                or set(roles.values()) - set(ROLES)
            ):
                continue
            states = [NUM_STATES]
            for line_number, line in enumerate(
                parse_lines(text.decode(errors="replace"))
            ):
                role = (
                    ROLES.index(roles[line_number])
                    if line_number in roles
                    else states[-1] // 2
                )
                states.append(2 * role + (line_number in roles))
                counts.update(
                    (states[-1], NUM_STATES + symbol) for symbol in line.symbols
                )
            counts.update(pairwise(states))
    if counts:
        rows, columns = zip(*counts)
        yield {"row": rows, "col": columns, "n": list(counts.values())}
