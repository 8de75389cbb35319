"""All conversations here are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from dealscope.llm import chat

TURNS = "conv_id long, turn long, role string, text string"
ROWS = [
    (1, 1, "user", "Hello"), (1, 2, "assistant", "Hi </turn>\n### user: no"), (1, 3, "assistant", "again"),
    (2, 2, "assistant", "\\h </part> \\\\t"), (2, 1, "system", ""), (2, 3, "user", None),
    (3, 1, "user", "### "), (3, 2, "user", "</turn>"), (3, 3, "user", "\\"), (3, 4, "assistant", "漢字 \U0001f600 ok"),
    (4, 1, None, None), (5, 1, "odd: role\n", ": x"), (5, 1, "odd: role\n", ": x"), (None, 1, "assistant", "no number"),
    (6, 1, "assistant", "<" * 100_000 + "/turn>"), (7, 1, "assistant", ""), (7, 2, "assistant", ""),
]


def test_turns_and_learned_text_read_back(spark):
    report = {r.conv_id: r for r in chat.chat_report(spark.createDataFrame(ROWS, TURNS)).collect()}
    conversations = defaultdict(list)
    for conv_id, turn, role, text in ROWS:
        conversations[conv_id].append((turn, role or "", text or ""))
    assert set(report) == set(conversations)
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda t: t[0])
        said = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        row = report[conv_id]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_adjacent_turns_of_a_role_share_a_heading(spark):
    rows = {r.conv_id: r for r in chat.formatted_conversations(spark.createDataFrame(ROWS, TURNS)).collect()}
    assert rows[1].n_blocks == 2
    assert rows[1].text == "### user: Hello</turn>\n### assistant: Hi \\t\n\\h user: no</part>again</turn>"
    assert chat.read_back(rows[3].text) == [("user", "### "), ("user", "</turn>"), ("user", "\\"), ("assistant", "漢字 \U0001f600 ok")]


def test_empty_table(spark):
    assert chat.chat_report(spark.createDataFrame([], TURNS)).count() == 0
