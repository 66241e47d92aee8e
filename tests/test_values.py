"""Values worked out by hand for features, folds, signals, the store's coverage and chart data."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.operators import crossover, features, folds
from barlytics.plans import analysis
from barlytics.plans import bars as jobs
from tests.helpers import approx, bars, collect

DAY = date(2024, 1, 1)


def _column(df, name):
    return approx([r[0] for r in collect(df, name)])


def test_means_relative_to_the_close(spark):
    out = features.with_ma_ratios(crossover.with_moving_averages(bars(spark, [10, 20, 30]), fast=2, slow=3))
    assert _column(out, "ma50_ratio") == [None, 0.75, 0.833333]
    assert _column(out, "ma200_ratio") == [None, None, 0.666667]


def test_momentum_over_five_and_ten_bars(spark):
    out = features.with_momentum(bars(spark, range(1, 13)))
    assert _column(out, "momentum_5")[4:7] == [None, 5.0, 2.5]
    assert _column(out, "momentum_10")[9:] == [None, 10.0, 5.0]


def test_volatility_needs_ten_returns(spark):
    rows = [("A", DAY + timedelta(i), None if i == 0 else 0.2 * (i % 2)) for i in range(11)]
    out = features.with_rolling_volatility(spark.createDataFrame(rows, "ticker string, date date, daily_return double"))
    assert _column(out, "volatility_10") == [None] * 10 + [0.105409]


def test_folds_train_on_all_rows_before_them(spark):
    values, targets = [1, 1, 3, 3, 5, 7, 4], [0, 0, 0, 0, 1, 0, 1]
    rows = [("A", DAY + timedelta(i), float(v), t) for i, (v, t) in enumerate(zip(values, targets))]
    table = spark.createDataFrame(rows, "ticker string, date date, x double, target int").withColumns({c: F.col("x") for c in schemas.FEATURES})
    numbered = folds.walk_forward_folds(table, initial_train=4, retrain_every=2)
    assert _column(numbered, "fold") == [None, None, None, None, 0, 0, 1]
    assert folds.eligible_tickers(numbered, 4).collect() == [("A", 7)]
    assert folds.eligible_tickers(numbered, 7).collect() == []
    assert approx(folds.base_rate(numbered).first()[1:]) == [0.666667]
    sets = folds.fold_training_sets(numbered, 4, 2).orderBy("fold").collect()
    assert [(r.train_rows, r.train_first_date, r.train_last_date, r.test_rows) for r in sets] == [
        (4, DAY, DAY + timedelta(3), 2), (6, DAY, DAY + timedelta(5), 1)
    ]
    # The first four values have mean 2 and deviation 1.
    assert _column(folds.fold_scaling(numbered, 4, 2), "z_momentum_5") == [3.0, 5.0, 0.312348]


def test_a_rising_stock_is_held_over_the_aligned_window(spark):
    # Bars 199 to 700 are usable, so bar 699 is the first predicted one, and bar 701 has no next day.
    prices = bars(spark, range(100, 802))
    aligned = jobs.aligned_backtest_from(prices).first()
    assert approx([aligned.strategy, aligned.buy_and_hold, aligned.exposure]) == approx([801 / 798, 801 / 798, 1])
    assert (aligned.n_days, aligned.start_date, aligned.beats) == (3, DAY + timedelta(699), False)


def test_chart_data(spark):
    prices = bars(spark, [100, 110, 99, 99, 118.8])
    watchlist = spark.createDataFrame([("A", "stock", None), ("B", "stock", None)], schemas.WATCHLIST)
    assert _column(analysis.growth_comparison(prices, watchlist), "cumulative") == [None, 1.1, 0.99, 0.99, 1.188]
    risks = {r.metric: round(r.value, 6) for r in analysis.risk_comparison(prices, watchlist).collect()}
    assert risks == {"volatility": 12.909944, "max_drawdown": -10.0}
