"""Nearest vectors against brute force over all rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from barlytics.llm import vector_graph
from barlytics.llm.nearest_vectors import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, queries, k=10):
    good = {i: np.array(v, np.float32).astype(float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in queries:
        if q in good:
            near = sorted((float(np.sqrt(((good[i] - good[q]) ** 2).sum())), i) for i in good if i != q and len(good[i]) == len(good[q]))
            out[q] = near[:k]
    return out


def test_recall_and_ties(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.standard_normal(16).tolist()) for i in range(600)]
    rows += [(i, rows[20][1]) for i in range(600, 640)]
    rows += [(700, None), (800, [0.0] * 16), (900, [math.nan] * 16), (1000, [None] + [1.0] * 15), (1100, [math.inf] * 16), (1200, [1.0, 2.0]), (1300, [1.0, 2.5]), (None, [1.0] * 16), (1400, [])]
    df = spark.createDataFrame([(*r, "x") for r in rows + rows[:50]], SCHEMA)
    got = {}
    for r in nearest(spark, df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    want = brute(rows, range(0, 1500, 20))
    assert set(got) == {q for q, near in want.items() if near}
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in got)
    assert hits >= 0.98 * sum(map(len, want.values()))
    assert [i for _, i in got[20]] == list(range(600, 610)) and got[20][0][0] == 0
    assert [i for _, i in got[1200]] == [1300]


def test_graph_finds_neighbours_in_clusters():
    rng = np.random.default_rng(8)
    vectors = (rng.standard_normal((20, 32))[rng.integers(0, 20, 3000)] + 0.1 * rng.standard_normal((3000, 32))).astype(np.float32)
    edges, entry = vector_graph.build(vectors)
    points = vectors[:200]
    found, _ = vector_graph.search(vectors, edges, entry, points)
    exact = np.argsort(((points[:, None] - vectors[None]) ** 2).sum(axis=2), axis=1)[:, :10]
    assert np.mean([len(set(a[:10]) & set(b)) / 10 for a, b in zip(found, exact)]) >= 0.95


def test_no_vectors(spark):
    assert nearest(spark, spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
