"""Suspicious prices, phases, regimes, intervals and weights against plain versions of the same rules."""

import tracemalloc
from datetime import date, timedelta
from itertools import combinations, product
from statistics import median

import numpy as np
import pytest

from barlytics import schemas
from barlytics.operators import least_risk, quality
from tests.helpers import bar_rows, bars


def test_single_wrong_prices_are_suspicious(spark):
    rng = np.random.default_rng(1)
    closes = (100 * np.exp(np.cumsum(rng.normal(0, 0.01, 300)))).tolist()
    closes[50] *= 10
    closes[120] = 0.01
    closes[200:] = [c * 0.5 for c in closes[200:]]  # a fall that lasts
    closes[30] = closes[51] = None
    got = {r.date for r in quality.with_suspicion(bars(spark, closes)).where("suspicious").collect()}
    known = [(i, c) for i, c in enumerate(closes) if c is not None]
    want = set()
    for k, (i, c) in enumerate(known):
        near = [x for _, x in known[max(0, k - 5) : k + 6]]
        m = median(near)
        if abs(c - m) > max(10 * median(abs(x - m) for x in near), 0.2 * m):
            want.add(date(2024, 1, 1) + timedelta(i))
    assert got == want == {date(2024, 1, 1) + timedelta(i) for i in (50, 120)}


def _plain_turns(closes):
    """Turning points, by looking through the whole phase again at every close."""
    turns, begin, confirmed, rising = [], 0, -1, True
    while True:
        for i in range(max(begin, confirmed) + 1, len(closes)):
            seen = closes[begin:i]
            best = max(seen) if rising else min(seen)
            if closes[i] <= 0.8 * best if rising else closes[i] >= 1.2 * best:
                turns.append(begin + seen.index(best))
                begin, confirmed, rising = turns[-1] + 1, i, not rising
                break
        else:
            return turns


def test_least_risk_weights():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 30):
        factor = rng.normal(size=(252, 1))
        x = factor * rng.uniform(0, 2, n) + rng.normal(size=(252, n)) * rng.uniform(0.2, 2, n)
        c = np.atleast_2d(np.cov(x, rowvar=False))
        w = least_risk.least_risk(c)
        assert w.min() >= 0 and w.sum() == pytest.approx(1)
        tried = np.vstack([rng.dirichlet(np.full(n, 0.3), 5000), np.eye(n)])
        assert w @ c @ w <= np.einsum("ij,jk,ik->i", tried, c, tried).min() * (1 + 1e-6)


def test_many_stocks_need_no_matrix_of_all_pairs():
    rng = np.random.default_rng(5)
    x = (rng.uniform(0, 2, (1500, 1)) * rng.normal(size=252) + rng.normal(size=(1500, 252)) * rng.uniform(0.2, 2, (1500, 1))) / 100
    tracemalloc.start()
    w = least_risk.shrunk_weights(x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * 1500 * 1500
    c = np.cov(x)
    c = (c + np.diag(np.diag(c))) / 2
    best = least_risk.least_risk(c)
    assert w.min() >= 0 and w.sum() == pytest.approx(1)
    assert w @ c @ w <= best @ c @ best * (1 + 1e-6)


def test_later_days_never_change_weights(spark):
    rng = np.random.default_rng(4)
    walk = lambda t, n: bar_rows(100 * np.exp(np.cumsum(rng.normal(0, 0.01, n))), t)
    rows = walk("IDX", 400) + walk("A", 400) + walk("B", 400) + walk("LATE", 50) + bar_rows([5.0] * 400, "FLAT")
    stocks = spark.createDataFrame([("A",), ("B",), ("B",), ("LATE",), ("FLAT",), ("NONE",)], "ticker string")
    solve = lambda r: {(x.month, x.ticker): x.weight for x in least_risk.least_risk_portfolio(spark.createDataFrame(r, schemas.PRICES), stocks, "IDX").collect()}
    whole = solve(rows)
    assert {t for _, t in whole} == {"A", "B"} and min(m for m, _ in whole) == date(2024, 10, 1)
    cut = date(2024, 12, 1)
    part = solve([r for r in rows if r[1] < cut + timedelta(1)])
    assert part == {k: w for k, w in whole.items() if k[0] <= cut}
