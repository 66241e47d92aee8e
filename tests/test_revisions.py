"""Past knowledge and adjusted prices against plain replays of made-up landings."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.operators import metrics, revisions

START = date(2024, 1, 1)


@pytest.fixture(scope="module")
def landings():
    """Downloads of a few days each, with splits, dividends, gaps, corrections and a replayed file."""
    rng = random.Random(3)
    rows, log = [], []
    for batch in range(40):
        asked = START + timedelta(rng.randrange(3, 40))
        ticker = rng.choice("AAB")
        if batch % 9:
            landed = datetime(asked.year, asked.month, asked.day, 9) + timedelta(days=rng.choice([0, 0, 3]))
            log.append((batch, ticker, "5d", datetime(asked.year, asked.month, asked.day, 8), landed, "ok", 5, None))
        for day in range(rng.randrange(1, 12), 0, -1):
            for _ in range(rng.choice([1, 1, 1, 2])):
                close = rng.choice([None, float("nan"), 0.0] + [rng.uniform(5, 50) for _ in range(20)])
                paid, split = rng.choice([0.0] * 5 + [1.0, 60.0, None]), rng.choice([0.0] * 6 + [2.0, 0.5])
                stamp = datetime(asked.year, asked.month, asked.day, rng.choice([0, 16])) - timedelta(days=day)
                rows.append((ticker, stamp, close, close, close, close, rng.choice([None, 100]), paid, split, len(rows), batch))
    return rows + rows[:20], log


def _tables(spark, landings):
    return spark.createDataFrame(landings[0], schemas.VENDOR_BARS), spark.createDataFrame(landings[1], schemas.FETCH_LOG)


def _kept(rows):
    """The row with the highest seq per ticker and day."""
    best = {}
    for r in sorted(rows, key=lambda r: r[9]):
        best[r[0], r[1].date()] = r
    return best


def _clean(x):
    return None if x is None or x != x else x


def test_known_bars_equal_a_replay(spark, landings):
    rows, log = landings
    runs = [(t, START + timedelta(d)) for t in ("A", "B", "C") for d in range(0, 50, 5)]
    final = _kept(rows)
    replayed, counts = [], {}
    for t, day in runs:
        known = {r[0] for r in log if r[4].date() < day}
        bars = {k: r for k, r in _kept([r for r in rows if r[10] in known]).items() if k[0] == t}
        replayed += [(f"{t} {day}", d, None, None, None, _clean(r[5]), None) for (_, d), r in bars.items()]
        revised = sum(_clean(r[5]) != _clean(final[k][5]) for k, r in bars.items())
        counts[t, day] = (len(bars), max((d for _, d in bars), default=None), revised)
    measured = {r[0]: r for r in metrics.ticker_metrics(spark.createDataFrame(replayed, schemas.PRICES)).collect()}
    asked = spark.createDataFrame([(*r, 1.0) for r in runs], "ticker string, run_date date, total_return double")
    got = revisions.metrics_as_known(asked, *_tables(spark, landings)).collect()
    assert len(got) == len(runs) and any(r.n_revised for r in got)
    for r in got:
        assert (r.n_bars, r.latest_date, r.n_revised) == counts[r.ticker, r.run_date]
        want = measured.get(f"{r.ticker} {r.run_date}")
        for name, source in (("total_return", "total_return"), ("daily_volatility", "volatility"), ("sharpe_ratio", "sharpe_ratio"), ("max_drawdown", "max_drawdown")):
            assert r[name] == pytest.approx(want[source] if want else None)


def test_adjusted_prices_equal_plain_loops(spark, landings):
    rows, log = landings
    asked = {r[0]: r[3].date() for r in log}
    rows = [r for r in rows if r[10] in asked]
    best = _kept(rows)
    finite = lambda x: x is not None and 0 < x < float("inf")
    want = {}
    for (t, day), w in best.items():
        price = shares = 1.0
        for (other, at), e in best.items():
            if other != t or at <= day or at < asked[w[10]]:
                continue
            if finite(e[8]):
                price, shares = price / e[8], shares * e[8]
            before = [r for r in rows if r[0] == t and r[10] == e[10] and r[1].date() < at and finite(r[5])]
            c = max(before, key=lambda r: (r[1].date(), r[9]))[5] if before else e[5]
            if finite(e[7]) and finite(c) and c > e[7]:
                price *= 1 - e[7] / c
        want[t, day] = (None if _clean(w[5]) is None else w[5] * price, None if w[6] is None else w[6] * shares)
    got = {(r.ticker, r.date): (r.close, r.volume) for r in revisions.adjusted_history(*_tables(spark, landings)).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values)


def test_a_split_leaves_no_jump(spark):
    # The first download came before the split on the third, the second after it.
    stamp = lambda d: datetime(2024, 1, d)
    rows = [("A", stamp(d), 100.0, 100.0, 100.0, 100.0, 10, 0.0, 0.0, d, 1) for d in (1, 2)]
    rows += [("A", stamp(d), 50.0, 50.0, 50.0, 50.0, 20, 0.0, 2.0 if d == 3 else 0.0, d, 2) for d in (3, 4)]
    log = [(1, "A", "5d", stamp(3), stamp(3), "ok", 2, None), (2, "A", "5d", stamp(5), stamp(5), "ok", 2, None)]
    got = revisions.adjusted_history(*_tables(spark, (rows, log))).orderBy("date").select("close", "volume").collect()
    assert [tuple(r) for r in got] == [(50.0, 20.0)] * 4
