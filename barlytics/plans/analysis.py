"""The full analysis run and the report it produces.

A run refreshes the price store, measures every requested stock and the
benchmark, backtests the crossover (and, with models on, both walk-forward
classifiers on one aligned start), upserts metrics and strategy rows for the
run date, writes the summary rows and reads back the leaderboard, the
strategy averages and the window consistency check. Every table it changes
is written as a new version under the run's folder; the inputs are only read.

The per-bar table (returns, growth, drawdown, means, signal) is computed once
per run and persisted, because metrics, crossover summaries and features all
read it. Model predictions are written to the run folder before they are
used, so a lost executor never refits a model.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.functions import formats as fmt
from barlytics.functions.columns import strictly_greater
from barlytics.operators import crossover, features, folds, metrics, results, series, walkforward
from barlytics.plans.bars import BENCHMARK
from barlytics.plans.models import BACKTEST_INPUTS, model_summary
from barlytics.plans.refresh import refresh_prices
from barlytics.plans.store import AS_OF, RUN_DATE_DEFAULT, metric_rows
from barlytics.schemas import (
    LOGISTIC_REGRESSION,
    METRICS_KEY,
    RANDOM_FOREST,
    RESULTS_KEY,
    TICKER,
)
from barlytics.session import run_folder
from barlytics.sources import universe
from barlytics.sources.store import read_latest, upsert, write_version
from barlytics.sources.tables import read_metrics, read_prices, read_results, read_vendor_bars, read_watchlist

REPORT_COLUMNS = (
    TICKER,
    "total_return",
    "avg_daily_return",
    "volatility",
    "sharpe_ratio",
    "max_drawdown",
    "beats_benchmark_return",
    "beats_benchmark_sharpe",
    "n_days",
    "start_date",
    "buy_and_hold",
    "ma_crossover",
    "exposure",
)
MODEL_COLUMNS = ("lr_return", "rf_return", "lr_exposure", "rf_exposure", "base_rate", "ml_n_days", "ml_start_date")


def bar_table(prices: DataFrame) -> DataFrame:
    """Per-bar returns, growth, drawdown and the crossover columns, in one windowed pass."""
    with_returns = series.with_drawdown(series.with_cumulative(series.with_daily_return(prices)))
    with_means = crossover.with_moving_averages(with_returns)
    return crossover.with_strategy(with_means.withColumn("signal", crossover.signal_column()))


def stock_bars(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Bars of the distinct tickers requested with role 'stock', matched exactly."""
    stocks = watchlist.where(F.col("role") == "stock").select(TICKER).distinct()
    return prices.join(stocks, TICKER, "left_semi")


def report_rows(bars: DataFrame, benchmark_bars: DataFrame, benchmark: str, in_window: F.Column) -> DataFrame:
    """One row per stock in ``bars``: metrics, benchmark flags and the crossover window summary.

    Metrics and the window summary are one grouped pass over the stocks'
    bars, which reuses the windows' partitioning by ticker. The benchmark's
    return and Sharpe come from ``benchmark_bars`` as scalar subqueries.
    """
    per_ticker = bars.groupBy(TICKER).agg(*metrics.metric_columns(bars), *crossover.window_columns(in_window))
    bench_return, bench_sharpe = metrics.benchmark_values(metrics.ticker_metrics(None, benchmark_bars), benchmark)
    is_stock = F.col(TICKER) != benchmark
    has_window = F.col("n_days") > 0
    return per_ticker.select(
        *REPORT_COLUMNS[:6],
        (is_stock & strictly_greater("total_return", bench_return)).alias("beats_benchmark_return"),
        (is_stock & strictly_greater("sharpe_ratio", bench_sharpe)).alias("beats_benchmark_sharpe"),
        F.when(has_window, F.col("n_days")).alias("n_days"),
        F.when(has_window, F.col("start_date")).alias("start_date"),
        F.when(has_window, F.col("buy_and_hold")).alias("buy_and_hold"),
        F.when(has_window, F.col("strategy")).alias("ma_crossover"),
        F.when(has_window, F.col("exposure")).alias("exposure"),
    )


def summary_report(prices: DataFrame, watchlist: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """The report's rows for every requested stock, with no start date trimming the crossover."""
    bars = bar_table(stock_bars(prices, watchlist))
    benchmark_bars = bar_table(prices.where(F.col(TICKER) == benchmark))
    return report_rows(bars, benchmark_bars, benchmark, crossover.in_evaluation_window())


def growth_comparison(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each requested stock's growth multiple by date, in long form."""
    bars = stock_bars(prices, watchlist)
    return series.with_cumulative(series.with_daily_return(bars)).select(TICKER, "date", "cumulative")


def risk_comparison(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Volatility and max drawdown per requested stock, one row per metric."""
    measured = metrics.ticker_metrics(stock_bars(prices, watchlist))
    return measured.unpivot(TICKER, ["volatility", "max_drawdown"], "metric", "value")


@dataclass
class AnalysisRun:
    """Where a run wrote its tables; each folder holds numbered versions."""

    root: str
    prices: str
    metrics: str
    results: str
    summary: str
    predictions: str
    leaderboard: str
    averages: str
    consistency: str

    @classmethod
    def under(cls, root: str) -> AnalysisRun:
        names = ("prices", "metrics", "results", "summary", "predictions", "leaderboard", "averages", "consistency")
        return cls(root, *[f"{root}/{n}" for n in names])


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def run_analysis(
    prices: DataFrame,
    watchlist: DataFrame,
    vendor_bars: DataFrame,
    stored_metrics: DataFrame,
    stored_results: DataFrame,
    run: AnalysisRun,
    as_of: datetime,
    run_date: date,
    with_models: bool,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Run the whole job and return the summary rows as written.

    Steps: refresh stale requested tickers into the store; measure the stocks
    and the benchmark; summarise the crossover (trimmed to each modelled
    stock's first out-of-sample date when models run); upsert metrics and
    strategy rows for ``run_date``; write the summary; read back the
    leaderboard, the averages and the consistency check.
    """
    spark = prices.sparkSession
    refreshed = refresh_prices(prices, watchlist, vendor_bars, as_of, run.prices)
    bars = bar_table(stock_bars(refreshed, watchlist)).persist(StorageLevel.MEMORY_AND_DISK)
    benchmark_bars = bar_table(refreshed.where(F.col(TICKER) == benchmark))

    model_rows = None
    if with_models:
        fold_rows = folds.walk_forward_folds(features.feature_table(bars.where(F.col(TICKER) != benchmark)))
        predictions_path = write_version(walkforward.walk_forward_predictions(fold_rows, carry=BACKTEST_INPUTS), run.predictions)
        predictions = _read(spark, predictions_path)
        model_rows = model_summary(predictions)
        window_bars = crossover.with_starts(bars, folds.ml_start_dates(fold_rows))
        in_window = crossover.in_evaluation_window(F.col("_start"))
    else:
        window_bars, in_window = bars, crossover.in_evaluation_window()

    report = report_rows(window_bars, benchmark_bars, benchmark, in_window)
    if model_rows is not None:
        ml = model_rows.select(
            TICKER,
            "lr_return",
            "rf_return",
            "lr_exposure",
            "rf_exposure",
            "base_rate",
            F.col("n_days").alias("ml_n_days"),
            F.col("start_date").alias("ml_start_date"),
        )
        report = report.join(ml, TICKER, "left").select(*REPORT_COLUMNS, *MODEL_COLUMNS)
    summary = _read(spark, write_version(report, run.summary))

    stock_metrics = summary.where(F.col(TICKER) != benchmark).select(
        TICKER, "total_return", F.col("volatility"), "sharpe_ratio", "max_drawdown"
    )
    upsert(stored_metrics, metric_rows(stock_metrics, run_date), METRICS_KEY, run.metrics)

    crossover_rows = summary.where(F.col("n_days").isNotNull() & (F.col(TICKER) != benchmark)).select(
        TICKER, F.col("ma_crossover").alias("strategy"), "buy_and_hold", "exposure", "n_days", "start_date"
    )
    new_results = results.crossover_result_rows(crossover_rows, run_date)
    if model_rows is not None:
        modelled = summary.where(F.col("ml_n_days").isNotNull() & (F.col(TICKER) != benchmark))
        new_results = new_results.unionByName(
            results.stack_strategies(
                modelled,
                run_date,
                {LOGISTIC_REGRESSION: ("lr_return", "lr_exposure"), RANDOM_FOREST: ("rf_return", "rf_exposure")},
                days="ml_n_days",
                start="ml_start_date",
            )
        )
    stored = upsert(stored_results, new_results, RESULTS_KEY, run.results)

    write_version(results.strategy_leaderboard(stored), run.leaderboard)
    write_version(results.strategy_averages(stored), run.averages, sort_by=("strategy_name",))
    write_version(results.window_consistency(universe.requested_tickers(watchlist), stored), run.consistency)
    bars.unpersist()
    return summary


def full_analysis(spark: SparkSession, base: str, with_models: bool = True, as_of: datetime = AS_OF, run_date: date = RUN_DATE_DEFAULT, run: AnalysisRun | None = None) -> DataFrame:
    """The whole run over the tables in ``base``, writing under ``run`` or a new run folder."""
    return run_analysis(
        read_prices(spark, base),
        read_watchlist(spark, base),
        read_vendor_bars(spark, base),
        read_metrics(spark, base),
        read_results(spark, base),
        run or AnalysisRun.under(run_folder(spark, "analysis")),
        as_of,
        run_date,
        with_models,
    )


def full_analysis_no_ml(spark: SparkSession, base: str) -> DataFrame:
    """The whole run with models switched off."""
    return full_analysis(spark, base, with_models=False)


def summary_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Report rows for the requested stocks over the stored prices."""
    return summary_report(read_prices(spark, base), read_watchlist(spark, base))


def growth_comparison_job(spark: SparkSession, base: str) -> DataFrame:
    """Growth-chart data for the requested stocks."""
    return growth_comparison(read_prices(spark, base), read_watchlist(spark, base))


def risk_comparison_job(spark: SparkSession, base: str) -> DataFrame:
    """Risk-chart data for the requested stocks."""
    return risk_comparison(read_prices(spark, base), read_watchlist(spark, base))


def run_readback(spark: SparkSession, base: str, with_models: bool = True) -> DataFrame:
    """Run the whole job, then rank and average the results that it has stored."""
    run = AnalysisRun.under(run_folder(spark, "analysis"))
    full_analysis(spark, base, with_models, run=run)
    return results.run_readback(read_latest(spark, run.results, read_results(spark, base).schema), RUN_DATE_DEFAULT)


def stored_periods(prices: DataFrame) -> DataFrame:
    """First and last bar date of every ticker."""
    return prices.groupBy(TICKER).agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def report_text(summary: DataFrame, periods: DataFrame) -> DataFrame:
    """Each stock's report as three texts of several lines: measures, backtest and models.

    ``backtest`` is NULL without a crossover window, and ``models`` without model
    results. The total return names the period that it covers.
    """
    col = F.col
    day = lambda c: F.date_format(c, "yyyy-MM-dd")
    in_market = lambda value, share: F.concat(fmt.multiple(col(value)), F.lit(" (in market "), fmt.fraction_percent(col(share)), F.lit(")"))
    period = F.concat(F.lit("Total Return ("), day("first_date"), F.lit(" to "), day("last_date"), F.lit("): "))
    sections = {
        "measures": [
            F.concat(period, fmt.percent_points(col("total_return"))),
            F.concat(F.lit("Avg Daily Return: "), fmt.percent_points(col("avg_daily_return"))),
            F.concat(F.lit("Daily Volatility: "), fmt.percent_points(col("volatility"))),
            F.concat(F.lit("Sharpe Ratio (ann.): "), fmt.fixed(col("sharpe_ratio"), 2)),
            F.concat(F.lit("Max Drawdown: "), fmt.percent_points(col("max_drawdown"))),
            F.concat(F.lit("Beats benchmark return: "), fmt.flag(col("beats_benchmark_return"))),
            F.concat(F.lit("Beats benchmark Sharpe: "), fmt.flag(col("beats_benchmark_sharpe"))),
        ],
        "backtest": [
            F.concat(F.lit("Backtest window: "), col("n_days").cast("string"), F.lit(" days from "), day("start_date")),
            F.concat(F.lit("Buy and hold: "), fmt.multiple(col("buy_and_hold"))),
            F.concat(F.lit("MA crossover: "), in_market("ma_crossover", "exposure")),
        ],
        "models": [],
    }
    if "ml_n_days" in summary.columns:
        sections["models"] = [
            F.concat(F.lit("Random forest: "), in_market("rf_return", "rf_exposure")),
            F.concat(F.lit("Logistic regression: "), in_market("lr_return", "lr_exposure")),
            F.concat(F.lit("Actual up days: "), fmt.fraction_percent(col("base_rate"))),
        ]
    text = {name: F.concat_ws("\n", *lines) if lines else F.lit(None).cast("string") for name, lines in sections.items()}
    text["backtest"] = F.when(col("n_days").isNotNull(), text["backtest"])
    if sections["models"]:
        text["models"] = F.when(col("ml_n_days").isNotNull(), text["models"])
    return summary.join(periods, TICKER, "left").select(TICKER, *[text[name].alias(name) for name in sections])


def report_lines(texts: DataFrame) -> DataFrame:
    """The report's texts as one row per stock and line, numbered from 1."""
    lines = F.split(F.concat_ws("\n", "measures", "backtest", "models"), "\n")
    return texts.select(TICKER, F.posexplode(lines).alias("line_no", "text")).withColumn("line_no", F.col("line_no") + 1)


def report_lines_job(spark: SparkSession, base: str) -> DataFrame:
    """The report's text lines for the requested stocks over the stored prices."""
    return report_lines(report_text(summary_report_job(spark, base), stored_periods(read_prices(spark, base))))


def full_report(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole job with models, and write each stock's report from its results."""
    run = AnalysisRun.under(run_folder(spark, "analysis"))
    summary = full_analysis(spark, base, run=run)
    return report_text(summary, stored_periods(read_latest(spark, run.prices, read_prices(spark, base).schema)))
