"""Jobs over the stored bars: returns, metrics, crossover backtest and features.

Each job takes a session and the folder holding the tables, and returns a
DataFrame. All of them start from one scan of ``price_store`` and one shuffle
by ticker; Catalyst prunes the columns and window expressions a job does not
select.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.functions.columns import running
from barlytics.operators import crossover, features, folds, long_series, metrics, series
from barlytics.schemas import DATE, TICKER
from barlytics.sources.tables import read_prices

BENCHMARK = "IDXW"  # the benchmark ticker of the stored universe


def _prices(spark: SparkSession, base: str) -> DataFrame:
    return read_prices(spark, base)


def daily_return(spark: SparkSession, base: str) -> DataFrame:
    """Daily simple return of every stored bar, the last known close carried over gaps."""
    return series.with_daily_return(_prices(spark, base)).select(TICKER, DATE, "daily_return")


def cumulative_growth(spark: SparkSession, base: str) -> DataFrame:
    """Running growth multiple of each ticker, NULL on bars without a return."""
    return series.return_series(_prices(spark, base)).select(TICKER, DATE, "cumulative")


def drawdown_series(spark: SparkSession, base: str) -> DataFrame:
    """How far each bar's growth multiple sits below its running peak."""
    return series.return_series(_prices(spark, base)).select(TICKER, DATE, "drawdown")


def segmented_series(spark: SparkSession, base: str) -> DataFrame:
    """Return, growth and drawdown of every bar, with each year of a ticker as a task's work."""
    return long_series.return_series_in_segments(_prices(spark, base)).select(TICKER, DATE, "daily_return", "cumulative", "drawdown")


def ticker_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The five return and risk metrics of every stored ticker."""
    return metrics.ticker_metrics(_prices(spark, base))


def _one_metric(name: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return ticker_metrics(spark, base).select(TICKER, name)

    job.__name__ = name
    job.__doc__ = f"Per-ticker {name.replace('_', ' ')}, one column of ticker_metrics."
    return job


total_return = _one_metric("total_return")
avg_daily_return = _one_metric("avg_daily_return")
volatility = _one_metric("volatility")
sharpe_ratio = _one_metric("sharpe_ratio")
max_drawdown = _one_metric("max_drawdown")


def benchmark_comparison(spark: SparkSession, base: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Each ticker's total return and Sharpe ratio against the benchmark's, with strict wins."""
    return metrics.benchmark_comparison(ticker_metrics(spark, base), benchmark)


def crossover_backtest(spark: SparkSession, base: str) -> DataFrame:
    """The crossover's daily table over each ticker's whole stored history."""
    return crossover.crossover_backtest(_prices(spark, base)).select(
        TICKER, DATE, "daily_return", "sma_50", "sma_200", "signal", "strategy_return", "strategy_growth"
    )


def sma_50(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 50-bar mean of the close, over full frames only."""
    return crossover.with_moving_averages(_prices(spark, base)).select(TICKER, DATE, "sma_50")


def sma_200(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 200-bar mean of the close, over full frames only."""
    return crossover.with_moving_averages(_prices(spark, base)).select(TICKER, DATE, "sma_200")


def crossover_signal(spark: SparkSession, base: str) -> DataFrame:
    """The 50/200 crossover state per bar."""
    return crossover_backtest(spark, base).select(TICKER, DATE, "signal")


def strategy_return(spark: SparkSession, base: str) -> DataFrame:
    """Return earned per bar by trading the previous bar's crossover signal."""
    return crossover_backtest(spark, base).select(TICKER, DATE, "strategy_return")


def strategy_growth(spark: SparkSession, base: str) -> DataFrame:
    """Running growth multiple of the crossover strategy."""
    return crossover_backtest(spark, base).select(TICKER, DATE, "strategy_growth")


def evaluation_window(spark: SparkSession, base: str, start_date: date = date(2025, 1, 2)) -> DataFrame:
    """Crossover rows after the warm-up and from ``start_date`` on, values not recomputed."""
    bt = crossover.crossover_backtest(_prices(spark, base))
    return crossover.evaluation_window(bt, start_date).select(TICKER, DATE, "daily_return", "signal", "strategy_return")


def exposure(spark: SparkSession, base: str) -> DataFrame:
    """Share of post-warm-up bars in the market, per ticker."""
    return strategy_summary(spark, base).select(TICKER, "exposure")


def strategy_summary(spark: SparkSession, base: str) -> DataFrame:
    """Crossover against buy-and-hold over the whole post-warm-up window."""
    return crossover.strategy_summary(crossover.crossover_backtest(_prices(spark, base)))


def ma_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Each bar's 50- and 200-bar means relative to its close."""
    return features.with_ma_ratios(_prices(spark, base)).select(TICKER, DATE, "ma50_ratio", "ma200_ratio")


def momentum(spark: SparkSession, base: str) -> DataFrame:
    """Five- and ten-bar change of the carried-forward close."""
    return features.with_momentum(_prices(spark, base)).select(TICKER, DATE, "momentum_5", "momentum_10")


def rolling_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Ten-bar sample deviation of daily returns, over full frames only."""
    return features.with_rolling_volatility(series.with_daily_return(_prices(spark, base))).select(
        TICKER, DATE, "volatility_10"
    )


def volume_change(spark: SparkSession, base: str) -> DataFrame:
    """Relative change of the carried-forward volume."""
    return features.with_volume_change(_prices(spark, base)).select(TICKER, DATE, "volume_change")


def next_day_label(spark: SparkSession, base: str) -> DataFrame:
    """1 where the next bar closes strictly higher, else 0; each ticker's last bar is absent."""
    return features.next_day_label(_prices(spark, base))


def feature_table(spark: SparkSession, base: str) -> DataFrame:
    """Six features and the label for every usable bar."""
    return features.feature_table(series.with_daily_return(_prices(spark, base)))


def walk_forward_fold_table(spark: SparkSession, base: str) -> DataFrame:
    """The feature table with row_idx and fold."""
    return folds.walk_forward_folds(feature_table(spark, base))


def walk_forward_folds(spark: SparkSession, base: str) -> DataFrame:
    """Row numbers and walk-forward test blocks of the feature rows."""
    return walk_forward_fold_table(spark, base).select(TICKER, DATE, "row_idx", "fold")


def eligible_tickers(spark: SparkSession, base: str) -> DataFrame:
    """Tickers with enough feature rows for walk-forward modelling."""
    return folds.eligible_tickers(feature_table(spark, base))


def ml_start_dates(spark: SparkSession, base: str) -> DataFrame:
    """First out-of-sample date and number of predicted rows per eligible ticker."""
    return folds.ml_start_dates(walk_forward_fold_table(spark, base))


def base_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of predicted rows followed by an up day."""
    return folds.base_rate(walk_forward_fold_table(spark, base))


def fold_training_sets(spark: SparkSession, base: str) -> DataFrame:
    """Training range and test block of every ticker and fold."""
    return folds.fold_training_sets(walk_forward_fold_table(spark, base))


def fold_scaling(spark: SparkSession, base: str) -> DataFrame:
    """Predicted rows' features z-scored with their fold's training statistics."""
    return folds.fold_scaling(walk_forward_fold_table(spark, base))


def fold_table_from(prices: DataFrame) -> DataFrame:
    """Feature rows of ``prices`` with row_idx and fold."""
    return folds.walk_forward_folds(features.feature_table(series.with_daily_return(prices)))


def marked_backtest(prices: DataFrame) -> DataFrame:
    """The crossover table with features, and ``_row_idx`` on usable feature rows.

    ``_row_idx`` is a running count of usable rows, the same numbering as the
    fold table's, so walk-forward windows can be marked on the full history
    in the same windowed pass, with no second pipeline and no join.
    """
    bars = features.with_features(crossover.crossover_backtest(prices))
    usable = features.usable_row(bars)
    count = F.sum(F.when(usable, 1)).over(running()) - 1
    return bars.withColumn("_row_idx", F.when(usable, count))


def aligned_backtest_from(prices: DataFrame) -> DataFrame:
    """Crossover summary of ``prices`` trimmed per ticker to its walk-forward start date."""
    bars = marked_backtest(prices)
    first_predicted = F.min(F.when(F.col("_row_idx") >= folds.INITIAL_TRAIN, F.col(DATE))).over(Window.partitionBy(TICKER))
    bars = bars.withColumn("_start", first_predicted)
    return crossover.summarize_window(bars, crossover.in_evaluation_window(F.col("_start")))


def aligned_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Crossover summary trimmed per ticker to its walk-forward start date."""
    return aligned_backtest_from(_prices(spark, base))


def aligned_backtest_exact(spark: SparkSession, base: str) -> DataFrame:
    """Crossover summary over exactly the days on which a lagged model signal trades.

    Those are the predicted rows after the first: usable feature rows from
    row ``initial_train + 1`` on.
    """
    bars = marked_backtest(_prices(spark, base))
    return crossover.summarize_window(bars, F.col("_row_idx") >= folds.INITIAL_TRAIN + 1)
