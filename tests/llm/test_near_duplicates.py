"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pandas as pd
import pytest

from barlytics.llm.components import connected_components
from barlytics.llm import near_duplicates as module
from barlytics.llm.near_duplicates import near_duplicates, without_near_duplicates
from barlytics.session import run_folder


def shingle_set(text, k):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    ws = re.findall(r"[^ \t\n\r\x0b\x0c]+", lowered)
    if not ws:
        return set()
    return {tuple(ws[i : i + k]) for i in range(len(ws) - k + 1)} or {tuple(ws)}


def brute(rows, k, percent=80):
    sets = {i: shingle_set(t, k) for i, t in rows}
    comp = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if union and both and 100 * both >= percent * union and comp[a] != comp[b]:
                    comp[a] = comp[b] = min(comp[a], comp[b])
                    changed = True
    return {i: (len(sets[i]), comp[i], comp[i] == i) for i in sets}


def result(spark, df, k):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark, df, k).collect()}


def test_groups_equal_brute_force(spark, documents):
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(300)]
    rows, n = [], 0
    for _ in range(12):
        base = [rng.choice(vocab) for _ in range(rng.choice([8, 40, 90]))]
        for _ in range(7):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocab)
            rows.append((n, " ".join(copy)))
            n += 3
    # A chain whose ends share too little for a link of their own.
    words = [f"c{i}" for i in range(100)]
    rows += [(1000 - 10 * i, " ".join(words[6 * i : 6 * i + 60])) for i in range(6)]
    # The edges of the rules: blank texts, single words, letter case and odd spaces.
    rows += [(2001, None), (2002, ""), (2003, " \n"), (2004, "One"), (2005, "one"), (2006, "one two"), (2007, "\tONE\x0btwo "), (2008, "É a"), (2009, "é a"), (2010, "a b c")]
    for k in (2, 5):
        assert result(spark, documents(rows), k) == brute(rows, k)


def test_repeated_rows_extra_columns_and_missing_ids(spark):
    rows = [(1, "a b c d", 1), (1, "a b c d", 1), (7, "A b c D", 2), (None, "a b c d", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id long").selectExpr("*", "1 as signature", "2 as bucket")
    got = near_duplicates(spark, df, 2).collect()
    assert len(got) == 4
    assert {tuple(r) for r in got} == {(1, 3, 1, True), (7, 3, 1, False), (None, 3, None, True)}


def test_empty_table(spark, documents):
    assert near_duplicates(spark, documents([]), 5).collect() == []


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(70, 70), (80, 90), (90, 80)], "a long, b long")
    got = dict(connected_components(spark, links, run_folder(spark, "components-test")).collect())
    assert got == {**{i: 1 for i in range(1, 61)}, 80: 80, 90: 80}


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_links_within_a_bucket_join_what_all_pairs_join(percent):
    rng = np.random.default_rng(percent)
    for _ in range(40):
        common = rng.integers(0, 60, 30)
        sets = [np.unique(np.concatenate([common[: rng.integers(0, 31)], rng.integers(0, 90, rng.integers(1, 12))])) for _ in range(25)]
        ids = np.arange(25) * 3
        frame = pd.DataFrame({"doc_id": ids, "n_shingles": [len(s) for s in sets], "component": ids, "shingles": sets})

        def joined(links):
            component = {int(i): int(i) for i in ids}
            for a, b in links:
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {i: new if c == old else c for i, c in component.items()}
            return component

        def linked(i, j):
            return 100 * len(np.intersect1d(sets[i], sets[j])) >= percent * len(np.union1d(sets[i], sets[j]))

        every = [(int(ids[i]), int(ids[j])) for i in range(25) for j in range(i) if linked(i, j)]
        found = [(int(a), int(b)) for a, b in module._bucket_links(frame, percent).to_numpy()]
        assert joined(found) == joined(every)
        assert all(linked(a // 3, b // 3) for a, b in found)


def test_one_row_stays_for_each_text(spark, documents):
    same, other, third = "a b c d e f", "q r s t u v", "k l m n o p"
    rows = [(1, same), (1, same), (2, same), (3, other), (3, third), (4, third), (5, None), (5, None), (None, same), (6, "x y z")]
    kept = sorted((r.text or "", r.doc_id or 0) for r in without_near_duplicates(spark, documents(rows)).collect())
    assert [t for t, _ in kept] == sorted(["", same, same, other, third, "x y z"])
    assert (same, 0) in kept and (other, 3) in kept
    assert without_near_duplicates(spark, documents([])).collect() == []
