"""Per-ticker return and risk metrics, and the comparison with a benchmark.

The metrics are one grouped aggregate over the return series. Because the
series' windows already hash-partition the bars by ticker, the aggregate
reuses that partitioning and adds no exchange. The benchmark's figures enter
as scalar subqueries, so comparing every ticker with it needs no join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.columns import ratio, strictly_greater
from barlytics.operators.series import return_series
from barlytics.schemas import DATE, TICKER

TRADING_DAYS = 252  # periods per year used to annualise the Sharpe ratio

METRIC_COLUMNS = ("total_return", "avg_daily_return", "volatility", "sharpe_ratio", "max_drawdown")


def metric_columns(series: DataFrame) -> list:
    """Aggregate expressions of the five metrics over a ticker's return series."""
    r = F.col("daily_return")
    first_close = F.min_by("close", DATE)
    last_close = F.max_by("close", DATE)
    return [
        (ratio(last_close - first_close, first_close) * 100).alias("total_return"),
        (F.avg(r) * 100).alias("avg_daily_return"),
        (F.stddev_samp(r) * 100).alias("volatility"),
        (ratio(F.avg(r), F.stddev_samp(r)) * math.sqrt(TRADING_DAYS)).alias("sharpe_ratio"),
        (F.min("drawdown") * 100).alias("max_drawdown"),
    ]


def ticker_metrics(bars: DataFrame, series: DataFrame | None = None) -> DataFrame:
    """One row per ticker: total return, mean daily return, volatility, Sharpe, max drawdown.

    Percent, except Sharpe. Each ticker is measured over its own bars only.
    """
    series = series if series is not None else return_series(bars)
    return series.groupBy(TICKER).agg(*metric_columns(series))


def benchmark_values(metrics: DataFrame, benchmark: str) -> tuple:
    """The benchmark's total return and Sharpe ratio from one scalar subquery (NULL if absent).

    A scalar subquery is planned on its own, with the ticker filter pushed to
    the scan, so it reads only the benchmark's bars and needs no join.
    """
    bench = metrics.where(F.col(TICKER) == benchmark).select(F.struct("total_return", "sharpe_ratio")).scalar()
    return bench.getField("total_return"), bench.getField("sharpe_ratio")


def benchmark_comparison(metrics: DataFrame, benchmark: str) -> DataFrame:
    """Each non-benchmark ticker's return and Sharpe against the benchmark's, with strict-win flags."""
    bench_return, bench_sharpe = benchmark_values(metrics, benchmark)
    return metrics.where(F.col(TICKER) != benchmark).select(
        TICKER,
        F.col("total_return").alias("stock_return"),
        F.col("sharpe_ratio").alias("stock_sharpe"),
        bench_return.alias("benchmark_return"),
        bench_sharpe.alias("benchmark_sharpe"),
        strictly_greater("total_return", bench_return).alias("beats_return"),
        strictly_greater("sharpe_ratio", bench_sharpe).alias("beats_sharpe"),
    )
