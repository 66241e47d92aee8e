"""Strategy studies: hand-worked cases, plain loops over random walks, and reference SQL on the tables."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from barlytics.operators import seamless
from barlytics.plans import models, studies_sql
from barlytics.plans import studies as jobs
from tests.helpers import approx, bar_rows, bars, collect
from tests.oracle import assert_same_rows


def _landed(spark, rows):
    return spark.createDataFrame(rows, "ticker string, batch_id long, day string, Close double, seq long").select(
        "ticker", "batch_id", F.col("day").cast("timestamp_ntz").alias("Date"), "Close", "seq"
    )


def test_returns_never_cross_downloads(spark):
    rows = [
        ("A", 1, "2024-01-01", 100.0, 1), ("A", 1, "2024-01-02", 110.0, 2), ("A", 1, "2024-01-02 16:00:00", 120.0, 3),
        # A split halved the prices of the second download.
        ("A", 2, "2024-01-02", 60.0, 4), ("A", 2, "2024-01-03", 66.0, 5), ("A", 2, "2024-01-04", float("nan"), 6),
        # The third download doesn't reach back to the bar before its first.
        ("A", 3, "2024-01-05", 7.0, 7), ("A", 3, "2024-01-08", 14.0, 8),
    ]
    out = collect(seamless.seamless_history(_landed(spark, rows)), "date", "batch_id", "daily_return", "cumulative")
    assert [(r[0].day, r[1]) for r in out] == [(1, None), (2, 1), (3, 2), (5, None), (8, 3)]
    assert approx([r[2] for r in out]) == [None, 0.2, 0.1, None, 1.0]
    assert approx([r[3] for r in out]) == [None, 1.2, 1.32, None, 2.64]


def test_the_newest_download_with_both_bars_counts(spark):
    rows = [
        ("A", 1, "2024-01-01", 10.0, 1), ("A", 1, "2024-01-02", 11.0, 2),
        ("A", 2, "2024-01-01", 10.0, 3), ("A", 2, "2024-01-02", 12.0, 4),
        ("A", 3, "2024-01-02", 50.0, 5),
    ]
    out = collect(seamless.seamless_history(_landed(spark, rows)), "batch_id", "daily_return")
    assert out[1][0] == 2 and round(out[1][1], 6) == 0.2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.seamless_history, studies_sql.SEAMLESS_HISTORY_SQL), (jobs.portfolio_backtest, studies_sql.PORTFOLIO_BACKTEST_SQL)])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(job(spark, base), sql, base)


def _walk(ticker, n, seed, drift=0.0):
    steps = np.random.default_rng(seed).normal(drift, 0.01, n)
    return bar_rows(100 * np.exp(np.cumsum(steps)), ticker, start=date(2018, 1, 1), volumes=[100 + i % 7 for i in range(n)])
