"""Formatted chats read back exactly; all turns here are made up for the tests."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from barlytics.llm import chat_format

PIECES = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "[TURN]", "[ROLE]", "[/TURN]", "\\", "<", "[", "/", "s>", "a", "\n", "é"]), max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system", ""]), PIECES), PIECES), max_size=4))
def test_any_turns_survive(turns):
    assert chat_format.parse("".join(chat_format.render(r, t) for r, t in turns)) == turns


def test_control_strings_never_stand_in_texts():
    assert chat_format.render("user", "<s>x</s>") == r"[INST]<\s>x<\/s>[/INST]"
    assert chat_format.render("system", "a [ROLE] b") == r"[TURN]system[ROLE]a [\ROLE] b[/TURN]"


def test_digests_of_conversations(spark):
    rows = [
        (1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST] ok"), (1, 2, None, None), (1, 2, None, None),
        (2, None, "assistant", "first"), (2, 5, "assistant", "é🙂"), (2, 5, "assistant", "b"), (None, 1, "user", "x"),
    ]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in chat_format.read_back(chat_format.format_turns(df)).collect()}
    orders = {1: rows[:4], 2: [rows[4], rows[6], rows[5]], None: rows[7:]}
    assert set(got) == set(orders)
    for conv, turns in orders.items():
        everything = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in turns)
        learned = "".join(t for _, _, r, t in turns if r == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(everything.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert r.formatted_chars > len(learned)


def test_no_conversations(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.read_back(chat_format.format_turns(df)).collect() == []
