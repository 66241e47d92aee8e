"""The tree of conversation beginnings against one built turn by turn; all turns are made up for the tests."""

import hashlib
import random

from barlytics.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """The same rows from a dictionary of prefixes; ``conversations`` maps ids to lists of (role, text)."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for prefix, convs in members.items():
        subtree = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in subtree if len(p) == len(prefix) + 1]
        inner = {p[:-1] for p in members if p}
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in subtree if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        rows.add((
            min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), len(children),
            sum(p not in inner for p in subtree), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def as_rows(conversations, rng):
    rows = [(c, 3 * i - 5, r, t, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    return rows


def test_equals_a_tree_built_turn_by_turn(spark, monkeypatch):
    monkeypatch.setattr(trie, "BLOCK", 3)
    monkeypatch.setattr(trie, "SEGMENT", 7)
    rng = random.Random(4)
    for texts, longest in ((["a", "bb", "é🙂"], 12), (["same"], 25)):
        conversations = {c: [(rng.choice(["user", "user", "user", ""]), rng.choice(texts)) for _ in range(rng.randrange(longest))] for c in range(-5, 60)}
        conversations |= {1000 + c: conversations[c] for c in range(10)} | {2000 + c: conversations[3] + [("user", "end")] * c for c in range(9)}
        turns = spark.createDataFrame(as_rows(conversations, rng), SCHEMA)
        ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
        got = [tuple(r) for r in trie.prefix_trie(spark, turns, ids).collect()]
        assert len(got) == len(set(got))
        assert set(got) == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (1, 0, "user", None), (2, None, "", "first"), (2, 7, "user", ""), (None, 1, "user", "x")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = {tuple(r) for r in trie.prefix_trie(spark, turns).collect()}
    assert got == plain_trie({1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first"), ("user", "")]})


def test_no_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert trie.prefix_trie(spark, turns).collect() == []
    ids = spark.createDataFrame([(4,), (3,), (4,)], "conv_id int")
    assert {tuple(r) for r in trie.prefix_trie(spark, turns, ids).collect()} == plain_trie({3: [], 4: []})
