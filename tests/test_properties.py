"""Properties that hold for any series: order and partitioning do not matter, bounds hold."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.operators import crossover, metrics, series
from tests.helpers import bar_rows

closes = st.lists(
    st.one_of(st.none(), st.floats(min_value=0.5, max_value=500, allow_nan=False)), min_size=2, max_size=60
)
PROPERTY = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _ticker(row):
    return row["ticker"]


def _rows(values):
    return bar_rows(values, "A") + bar_rows(list(reversed(values)), "B")


@PROPERTY
@given(values=closes, seed=st.integers(0, 1000))
def test_metrics_ignore_row_order_and_partitioning(spark, values, seed):
    rows = _rows(values)
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    a = metrics.ticker_metrics(spark.createDataFrame(rows, schemas.PRICES).coalesce(1))
    b = metrics.ticker_metrics(spark.createDataFrame(shuffled, schemas.PRICES).repartition(5))
    for x, y in zip(sorted(a.collect(), key=_ticker), sorted(b.collect(), key=_ticker)):
        for c in metrics.METRIC_COLUMNS:
            assert (x[c] is None and y[c] is None) or abs(x[c] - y[c]) <= 1e-9 * max(1.0, abs(x[c]))


@PROPERTY
@given(values=closes)
def test_one_ticker_does_not_change_another(spark, values):
    alone = metrics.ticker_metrics(spark.createDataFrame(bar_rows(values, "A"), schemas.PRICES)).first()
    mixed = metrics.ticker_metrics(spark.createDataFrame(_rows(values), schemas.PRICES)).where("ticker = 'A'").first()
    assert alone.asDict() == mixed.asDict()


@PROPERTY
@given(values=closes)
def test_drawdown_lies_between_minus_100_and_0(spark, values):
    row = metrics.ticker_metrics(spark.createDataFrame(bar_rows(values), schemas.PRICES)).first()
    assert row["max_drawdown"] is None or -100.0 - 1e-9 <= row["max_drawdown"] <= 0.0


@PROPERTY
@given(values=closes)
def test_always_in_the_market_equals_buy_and_hold(spark, values):
    b = series.with_cumulative(series.with_daily_return(spark.createDataFrame(bar_rows(values), schemas.PRICES)))
    out = crossover.with_strategy(b.withColumn("signal", F.lit(1))).collect()
    for r in out[1:]:
        assert (r["strategy_growth"] is None) == (r["cumulative"] is None)
        if r["cumulative"] is not None:
            assert abs(r["strategy_growth"] - r["cumulative"]) <= 1e-12 * max(1.0, abs(r["cumulative"]))


@PROPERTY
@given(values=st.lists(st.floats(min_value=1, max_value=100, allow_nan=False), min_size=60, max_size=90), tail=st.floats(1, 100))
def test_later_bars_never_change_earlier_signals(spark, values, tail):
    base = crossover.crossover_backtest(spark.createDataFrame(bar_rows(values), schemas.PRICES), fast=5, slow=20)
    more = crossover.crossover_backtest(spark.createDataFrame(bar_rows(values + [tail, tail * 1.5]), schemas.PRICES), fast=5, slow=20)
    first = [r["signal"] for r in base.orderBy("date").collect()]
    second = [r["signal"] for r in more.orderBy("date").collect()][: len(first)]
    assert first == second
