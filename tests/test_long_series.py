"""Series worked out in segments equal those worked out in one piece."""

import pytest
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.operators.long_series import return_series_in_segments
from barlytics.operators.metrics import ticker_metrics
from barlytics.operators.series import return_series
from tests.helpers import approx, bar_rows

#: Made-up closes: gaps, a worthless stretch, a peak early on, a lone bar, nothing known at all, negative prices.
CLOSES = {
    "gaps": [None, None, 10, 12, None, None, None, 9, 15, None, 14, 3, None, 4],
    "worthless": [5, 6, 0, 0, 7, 8, 2],
    "early peak": [10, 40, 30, 20, 25, 12, 39, 38, 10],
    "lone": [3],
    "unknown": [None, None, None],
    "negative": [20, 30, -10, -15, 5, 40, 60, 10],
}
COLUMNS = ("daily_return", "cumulative", "drawdown")


@pytest.fixture(scope="module")
def history(spark):
    rows = [row for ticker, closes in CLOSES.items() for row in bar_rows(closes, ticker)]
    rows += bar_rows([1, 2, 1, 3], "missing")
    return spark.createDataFrame(rows, schemas.PRICES).withColumn("ticker", F.expr("nullif(ticker, 'missing')")).persist()


def _values(df):
    return {(r["ticker"], r["date"]): approx([r[c] for c in COLUMNS], 9) for r in df.collect()}


@pytest.mark.parametrize("days", [1, 2, 3, 5, 100])
def test_any_cut_gives_the_same_series(history, days):
    cut = F.floor(F.datediff("date", F.lit("2023-12-31")) / days)
    segmented = return_series_in_segments(history, cut)
    assert segmented.columns == return_series(history).columns
    assert _values(segmented) == _values(return_series(history))


def test_metrics_can_be_taken_from_segments(history):
    cut = F.col("date") >= "2024-01-05"
    rounded = lambda df: sorted((str(r[0]), approx(r[1:], 9)) for r in df.collect())
    assert rounded(ticker_metrics(history, return_series_in_segments(history, cut))) == rounded(ticker_metrics(history))


def test_no_bars_give_no_rows(spark):
    assert return_series_in_segments(spark.createDataFrame([], schemas.PRICES)).count() == 0
