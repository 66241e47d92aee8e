"""Rearranged texts against plain slicing, and the wavelet matrix against counting."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from barlytics.llm import fill_in_middle as fim
from barlytics.llm.wavelet import WaveletMatrix

TEXTS = ["", None, "a", "é🙂ü\x00 b", "  two words\n\nline  three\n", "holds <S> itself", "<", "S>", "<P", "word " * 3000, "\U0001F600" * 50, "\n", "<<P<S<M>"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 7), max_size=200))
def test_ranks_and_places(classes):
    matrix = WaveletMatrix(np.array(classes, np.uint8), bits=3)
    at = np.arange(len(classes) + 1)
    for kinds in ([0], [5], [1, 2, 7]):
        inside = np.isin(classes, kinds)
        assert matrix.count(kinds, at).tolist() == np.append(0, np.cumsum(inside)).tolist()
        places = np.flatnonzero(inside).tolist() + [len(classes)]
        assert matrix.locate(kinds, np.arange(len(places))).tolist() == places


def boundaries(text, unit):
    """All places where a text may be cut, by reading it character by character."""
    space = " \t\n\r\x0b\x0c"
    if unit == "characters":
        return list(range(len(text) + 1))
    line = {i for i in range(len(text)) if i == 0 or text[i - 1] == "\n"}
    word = {i for i in range(1, len(text)) if text[i - 1] in space and text[i] not in space}
    return sorted(line | (word if unit == "words" else set())) + [len(text)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab \n\té🙂"), max_size=12), min_size=1, max_size=5), st.integers(0, 1 << 32), st.integers(0, 1 << 32))
def test_cuts_stand_at_unit_boundaries(texts, one, two):
    for unit in fim.UNITS:
        left, right, n = fim.cut([t.encode() for t in texts], np.full(len(texts), one), np.full(len(texts), two), unit)
        for t, a, b, count in zip(texts, left, right, n):
            allowed = boundaries(t, unit) if t else [0]
            assert count == len(allowed) - 1
            expected = sorted([allowed[one % len(allowed)], allowed[two % len(allowed)]])
            assert [len(t.encode()[:x].decode()) for x in (a, b)] == expected


def plain_result(doc_id, text):
    """One document's row, worked out with Python strings."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted([h[0] % (len(text) + 1), h[1] % (len(text) + 1)])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", text, None, None
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", a, b - a
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", a, b - a


def test_documents_match_plain_slicing(spark, documents):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(20 * len(TEXTS))] + [(3, TEXTS[3]), (None, "no id"), (-7, "negative")]
    done = fim.fill_in_middle(documents(rows).selectExpr("*", "'clash' as output", "0 as draw_0"))
    got = sorted(((r.doc_id, r.form, r.output, r.prefix_chars, r.middle_chars) for r in done.collect()), key=str)
    assert got == sorted(((i, *plain_result(i, t)) for i, t in rows), key=str)
    assert {r[1] for r in got} == {"plain", "psm", "spm"}
    back = {(r.doc_id, r.text) for r in done.select("doc_id", fim.restored().alias("text")).collect()}
    assert back == {(i, t or "") for i, t in rows}


def test_query_columns(spark, documents, tmp_path):
    rows = list(enumerate(TEXTS))
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    for r in fim.rearranged_documents(spark, str(tmp_path)).collect():
        text = TEXTS[r.doc_id] or ""
        form, output, *_ = plain_result(r.doc_id, text)
        assert (r.n, r.form, r.restored_sha256) == (len(text), form, hashlib.sha256(text.encode()).hexdigest())
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()


def test_no_documents(documents):
    assert fim.fill_in_middle(documents([]), unit="lines").collect() == []
