"""Hand-worked cases for returns, metrics, crossover, features and folds."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from barlytics.operators import crossover, features, folds, metrics, series
from barlytics.plans.bars import aligned_backtest_from
from tests.helpers import approx, bar_rows, bars, collect

BASIC = [100, 110, 99, 99, 118.8]


def _metrics(spark, closes, **kwargs):
    row = metrics.ticker_metrics(bars(spark, closes, **kwargs)).first()
    return [row[c] for c in metrics.METRIC_COLUMNS]


def test_basic_returns_growth_and_labels(spark):
    s = series.return_series(bars(spark, BASIC))
    assert approx([r[0] for r in collect(s, "daily_return")]) == [None, 0.1, -0.1, 0.0, 0.2]
    assert approx([r[0] for r in collect(s, "cumulative")]) == [None, 1.1, 0.99, 0.99, 1.188]
    labels = features.next_day_label(bars(spark, BASIC))
    assert [r[0] for r in collect(labels, "target")] == [1, 0, 0, 1]


def test_basic_metrics(spark):
    assert approx(_metrics(spark, BASIC)) == [18.8, 5.0, 12.909944, 6.14817, -10.0]


def test_benchmark_flags_are_strict(spark):
    rows = bar_rows(BASIC, "A") + bar_rows([100, 101, 102, 103, 104], "B")
    m = metrics.ticker_metrics(spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, close double, volume bigint"))
    out = metrics.benchmark_comparison(m, "B").first()
    assert round(out["benchmark_return"], 6) == 4.0
    assert round(out["benchmark_sharpe"], 6) == 1247.933224
    assert out["beats_return"] is True and out["beats_sharpe"] is False
    tie = metrics.benchmark_comparison(m.unionByName(m.where("ticker = 'B'").withColumn("ticker", F.lit("C"))), "B")
    assert tie.where("ticker = 'C'").first()["beats_return"] is False


def test_missing_benchmark_gives_null_and_false(spark):
    m = metrics.ticker_metrics(bars(spark, BASIC))
    out = metrics.benchmark_comparison(m, "NONE").first()
    assert out["benchmark_return"] is None and out["beats_return"] is False


def test_first_price_never_sets_the_peak(spark):
    assert approx(_metrics(spark, [100, 90, 95]))[0] == -5.0
    assert approx(_metrics(spark, [100, 90, 95]))[4] == 0.0


def test_one_bar(spark):
    assert _metrics(spark, [100]) == [0.0, None, None, None, None]


def test_flat_series_has_no_signal_and_no_sharpe(spark):
    closes = [33.33] * 250
    bt = crossover.crossover_backtest(bars(spark, closes))
    assert {r[0] for r in collect(bt, "signal")} == {0}
    m = _metrics(spark, closes)
    assert m[2] == 0.0 and m[3] is None


def test_null_close_is_carried_for_returns_but_blanks_means(spark):
    b = bars(spark, [10, None, 12])
    s = series.with_daily_return(b)
    assert approx([r[0] for r in collect(s, "daily_return")]) == [None, 0.0, 0.2]
    means = crossover.with_moving_averages(b, fast=2, slow=2)
    assert [r[0] for r in collect(means, "sma_50")] == [None, None, None]


def test_total_return_takes_literal_first_and_last(spark):
    assert _metrics(spark, [None, 10, 12])[0] is None
    assert _metrics(spark, [0, 10, 12])[0] is None


def test_zero_volume_blanks_next_change(spark):
    out = features.with_volume_change(bars(spark, [1, 1, 1, 1], volumes=[5, 0, 0, 7]))
    assert approx([r[0] for r in collect(out, "volume_change")]) == [None, -1.0, None, None]


def test_close_of_zero(spark):
    s = series.return_series(bars(spark, [10, 0, 5, 6]))
    assert approx([r[0] for r in collect(s, "daily_return")]) == [None, -1.0, None, 0.2]
    assert approx([r[0] for r in collect(s, "cumulative")]) == [None, 0.0, None, 0.0]


CROSS = [10, 10, 10, 12, 15, 12, 9, 9]


def test_cross_signals_returns_and_summary(spark):
    bt = crossover.crossover_backtest(bars(spark, CROSS), fast=2, slow=3)
    assert [r[0] for r in collect(bt, "signal")] == [0, 0, 0, 1, 1, 1, 0, 0]
    assert approx([r[0] for r in collect(bt, "strategy_return")]) == [None, 0, 0, 0, 0.25, -0.2, -0.25, 0]
    assert approx([r[0] for r in collect(bt, "strategy_growth")]) == [None, 1, 1, 1, 1.25, 1, 0.75, 0.75]
    s = crossover.strategy_summary(bt).first()
    assert (round(s["strategy"], 6), round(s["buy_and_hold"], 6), s["beats"], s["exposure"], s["n_days"]) == (
        0.75, 0.9, False, 0.5, 6
    )


def test_cross_trimmed_trades_on_the_signal_before_the_window(spark):
    bt = crossover.crossover_backtest(bars(spark, CROSS), fast=2, slow=3)
    s = crossover.strategy_summary(bt, start_date=date(2024, 1, 5)).first()
    assert (round(s["strategy"], 6), s["exposure"], s["n_days"]) == (0.75, 0.5, 4)


def test_loader_filters_before_deriving(spark):
    b = bars(spark, BASIC).where(F.col("date") >= F.lit("2024-01-03").cast("date"))
    s = series.return_series(b)
    assert approx([r[0] for r in collect(s, "daily_return")]) == [None, 0.0, 0.2]


@pytest.mark.parametrize(
    "n_bars, with_slow, n_features, n_predicted, n_folds",
    [(199, 0, 0, 0, 0), (700, 501, 500, 0, 0), (701, 502, 501, 1, 1), (702, 503, 502, 2, 1), (1255, 1056, 1055, 555, 56)],
)
def test_history_lengths(spark, n_bars, with_slow, n_features, n_predicted, n_folds):
    b = bars(spark, [100 + i for i in range(n_bars)])
    bt = crossover.crossover_backtest(b)
    assert bt.where("sma_200 IS NOT NULL").count() == with_slow
    ft = features.feature_table(series.with_daily_return(b))
    assert ft.count() == n_features
    fr = folds.walk_forward_folds(ft)
    assert fr.where("fold IS NOT NULL").count() == n_predicted
    assert fr.where("fold IS NOT NULL").select("fold").distinct().count() == n_folds
    summary = crossover.strategy_summary(bt).collect()
    if with_slow:
        aligned = aligned_backtest_from(b).first()
        assert aligned["n_days"] == (n_predicted + 1 if n_predicted else with_slow)
    else:
        assert summary == []
