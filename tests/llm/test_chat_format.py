"""Formatted conversations read back to the same turns.  The chats are made up for the tests."""

import hashlib
import random

import pytest

from shelfwise.llm.chat_format import (
    INSTRUCTION_TEMPLATE, ChatTemplate, RoleMarks, conversation_report, format_conversations,
)

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def expected(rows):
    turns = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    learned = "".join(x for _, r, x in turns if r == "assistant")
    return (len(turns), hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest(),
            len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_odd_conversations_read_back(spark):
    rng = random.Random(3)
    parts = [*INSTRUCTION_TEMPLATE.controls, "\\", "<", "[", "/s>", "INST]", " ", "\n", "é😀", "a", "$1", "{role}"]
    chats = {i: [(rng.choice([0, 1, 2, 3, None]), rng.choice(["user", "assistant", "system", "tool", "[ROLE]", "", None]),
                  rng.choice([None, "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))]))
                 for _ in range(rng.randint(1, 6))] for i in range(300)}
    chats = {i: [(t, r, x) for t, r, x in rows if t is not None] or [(0, "user", "x")] for i, rows in chats.items()}
    chats[0] = [(0, "user", "hi"), (0, "user", "hi")]  # a repeated row
    rows = [(i, *turn, "clash") for i, turns in chats.items() for turn in turns]
    got = conversation_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(chats)
    for r in got:
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == expected(chats[r.conv_id]), chats[r.conv_id]


def test_segments_and_turn_order(spark):
    rows = [(1, 0, "system", "s", ""), (1, 1, "user", "q", ""), (1, 2, "assistant", "a </s>", ""),
            (2, 0, "assistant", "a", ""), (3, 0, "user", "q", "")]
    got = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1].formatted == "[SYS] s [/SYS][INST] q [/INST][OUT] a <\\/s></s>"
    assert [s.text for s in got[1].segments if s.loss] == ["a <\\/s>"]
    assert [got[i].in_order for i in (1, 2, 3)] == [True, False, False]


def test_empty_table(spark):
    assert conversation_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ambiguous_templates_are_refused():
    with pytest.raises(ValueError):
        ChatTemplate({}, RoleMarks("[a[", "b"), ("[a[",), {}, "s", ("s",))
