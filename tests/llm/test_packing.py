"""Packing: an exact round trip of every id, and little padding."""

import itertools
import os
import random

import numpy as np
from tokenizers import Tokenizer

from barlytics.llm import packing
from barlytics.llm.tokens import Tokens

ODD = ["", None, " ", "a", "it's  two\n\n spaces \t x", "ünï ñ 日本語 🙂 1234,5.6", "x" * 5000, "a\x1cb \x1f c", "<|endoftext|> in a text", "'ll 've  \xa0z", " lead", "trail  "]


def make_texts():
    rng = random.Random(3)
    long = " ".join(rng.choice(["alpha", "beta.", "gamma", "Δelta!", "12", "\n"]) for _ in range(9000))
    return ODD + [long] + [" ".join(rng.choice(["one", "two", "three."]) for _ in range(rng.randrange(1, 400))) for _ in range(60)]


def expected_ids(text):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return whole.encode(text or "", add_special_tokens=False).ids + [1]


def test_fragments_give_the_tokenizers_ids():
    tokens = Tokens(os.environ["TOKENIZER_DIR"])
    for text in make_texts():
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == expected_ids(text)[:-1]


def check(rows, texts):
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        want = expected_ids(text)
        assert [p.start for p in pieces] == [0, *itertools.accumulate(p.length for p in pieces)][:-1]
        assert np.frombuffer(b"".join(p.tokens for p in pieces), "<u4").tolist() == want
        assert {p.doc_tokens for p in pieces} == {len(want)}
    padded = 0
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == [0, *itertools.accumulate(p.length for p in pieces)][:-1]
        assert sum(p.length for p in pieces) <= packing.LENGTH
        padded += packing.padding(sum(p.length for p in pieces))
    return padded, len(by_sequence)


def test_every_id_lies_in_one_piece(spark, documents, monkeypatch):
    texts = make_texts()
    rows = packing.pack(documents(list(enumerate(texts))).coalesce(1)).collect()
    padded, sequences = check(rows, texts)
    total = sum(len(expected_ids(t)) for t in texts)
    # Only the task's last sequence may be mostly padding.
    assert padded < 0.01 * total + packing.LENGTH
    assert sequences <= 1.02 * total / packing.LENGTH + 1


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(1)
    for _ in range(20):
        at = np.append(0, np.cumsum(rng.integers(1, 900, 9)))
        penalty = rng.integers(0, 40, len(at))
        index = {p: k for k, p in enumerate(at.tolist())}

        def cost(ends):
            starts = [0, *ends[:-1]]
            if any(e - s > packing.LENGTH for s, e in zip(starts, ends)):
                return np.inf
            return sum(packing.padding(e - s) + penalty[index[e]] + packing.SEQUENCE for s, e in zip(starts, ends))

        inner = at[1:-1].tolist()
        best = min(cost([*c, int(at[-1])]) for n in range(len(inner) + 1) for c in itertools.combinations(inner, n))
        assert cost(packing.cuts(at, penalty)) == best


def test_empty_table_and_missing_id(spark, documents):
    assert packing.pack(documents([])).collect() == []
    (row,) = packing.pack(documents([(None, "a")])).collect()
    assert row.doc_id is None and row.length == row.doc_tokens == 2
