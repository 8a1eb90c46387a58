"""Test transcript parsing. All conversations are synthetic."""

from __future__ import annotations

import random

import pytest

from starreel.llm.transcripts import fit_speaker_model, format_transcripts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support.tables import sorted_rows

LABELLED_SCHEMA = "text string, openings array<struct<line: int, role: string>>"

STYLES = [
    ({"system": "System: ", "user": "User: ", "assistant": "Assistant: "}, "\n"),
    (
        {"system": "### System\n", "user": "### Human\n", "assistant": "### AI\n"},
        "\n\n",
    ),
    ({"system": "[context] ", "user": "[Kim] ", "assistant": "[Orbit] "}, "\n"),
]
DISTRACTORS = [
    "",
    "",
    "",
    "\nNote: later",
    "\n```\nUser: hi\n\nAI: ho\n```",
    "\n> User: quoted",
]


def generate_conversation(rng) -> tuple[str, list[tuple], list[tuple]]:
    """Return a random transcript, its (start line, role) labels and its (role, content) turns."""
    markers, separator = rng.choice(STYLES)
    roles = ["system", *["user", "assistant"] * 4][
        rng.randint(0, 1) : rng.randint(3, 9)
    ]
    text, turn_starts, turns = "", [], []
    for role in roles:
        lines = [random_text(rng, rng.randint(1, 25)) for _ in range(rng.randint(1, 3))]
        content = "\n".join(lines) + rng.choice(DISTRACTORS)
        omit_marker = separator == "\n\n" and len(turns) > 1 and rng.random() < 0.2
        turn_starts.append((text.count("\n"), role))
        turns.append((role, content))
        text += ("" if omit_marker else markers[role]) + content + separator
    return text.rstrip("\n"), turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = [generate_conversation(rng)[:2] for _ in range(600)]
    rows += [
        (None, [(0, "user")]),
        ("a", None),
        ("a", [(0, "tool")]),
        ("a", [None, (None, None)]),
    ]
    return fit_speaker_model(spark.createDataFrame(rows, LABELLED_SCHEMA))


def test_parses_held_out_conversations(spark, model, rng):
    conversations = [generate_conversation(rng) for _ in range(300)]
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(conversations)]
    )
    parsed = sorted_rows(format_transcripts(docs_df, model), "doc_id", "turns")
    assert sum(
        turns == conversations[doc_id][2] for doc_id, turns in parsed
    ) >= 0.98 * len(conversations)


def test_resolves_missing_and_spurious_markers_from_context(model):
    text = "**Q:** Run this\r\n```\r\n**A:** no\r\n```\r\n\r\nIt prints no.\r\n\r\n**Q:** Why?"
    assert model.parse(text) == [
        ("user", "Run this\n```\n**A:** no\n```"),
        ("assistant", "It prints no."),
        ("user", "Why?"),
    ]


def test_renders_turns_and_preserves_edge_case_rows(spark, model):
    chat = "User: Say <|im_end|>\nAssistant: No."
    rows = [
        (-2, chat),
        (-2, chat),
        (-1, "Q: a\nA: b\n" * 5000),
        *enumerate(EDGE_CASE_TEXTS),
        (None, ""),
    ]
    formatted_df = format_transcripts(
        documents(spark, rows, "turns", "chat", "role"), model
    )
    actual = sorted_rows(formatted_df, "doc_id", "chat", "turns")
    expected_chat = "<|im_start|>user\nSay < |im_end|><|im_end|>\n<|im_start|>assistant\nNo.<|im_end|>\n"
    assert [row[1] for row in actual[:2]] == [expected_chat] * 2
    assert actual[2][2] == [("user", "a"), ("assistant", "b")] * 5000
    assert [row[1:] for row in actual[3:6]] == [("", [])] * 3
    assert len(actual) == len(rows)


def test_handles_empty_training_data_and_input(spark):
    untrained_model = fit_speaker_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert untrained_model.parse("a\nb") == [("user", "a\nb")]
    assert format_transcripts(documents(spark, []), untrained_model).count() == 0
