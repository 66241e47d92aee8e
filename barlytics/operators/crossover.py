"""Moving-average crossover backtest and the summary of any strategy window.

The crossover signal is a state (1 while the fast mean is above the slow
mean), traded with a one-bar lag: today's return times yesterday's signal,
long or in cash earning nothing, with no costs. Every column is computed over
the ticker's whole history first; windows that trim the history afterwards do
not recompute anything, so the first trimmed row still trades on the signal of
the bar before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.columns import (
    as_date,
    by_ticker,
    compounded,
    full_frame_mean,
    strictly_greater,
)
from barlytics.operators.series import with_daily_return
from barlytics.schemas import DATE, TICKER

FAST = 50  # rows in the fast moving average
SLOW = 200  # rows in the slow moving average
# Relative gap the fast mean must exceed; it keeps a flat series out of the
# market despite rounding in the two means.
SIGNAL_TOLERANCE = 1e-12


def with_moving_averages(bars: DataFrame, fast: int = FAST, slow: int = SLOW) -> DataFrame:
    """Add sma_50 and sma_200 (named after the defaults): means over full frames of closes only."""
    return bars.withColumn("sma_50", full_frame_mean("close", fast)).withColumn(
        "sma_200", full_frame_mean("close", slow)
    )


def signal_column(fast: str = "sma_50", slow: str = "sma_200") -> F.Column:
    """1 while the fast mean is above the slow one by more than the tolerance, else 0."""
    f, s = F.col(fast), F.col(slow)
    above = f.isNotNull() & s.isNotNull() & ((f - s) > F.lit(SIGNAL_TOLERANCE) * F.abs(s))
    return F.when(above, 1).otherwise(0).cast("int")


def with_strategy(bars: DataFrame, signal: str = "signal", returns: str = "daily_return", prefix: str = "strategy") -> DataFrame:
    """Add ``<prefix>_return`` (return times the previous row's signal) and its growth."""
    out = f"{prefix}_return"
    return bars.withColumn(out, F.col(returns) * F.lag(signal).over(by_ticker())).withColumn(
        f"{prefix}_growth", compounded(out)
    )


def crossover_backtest(bars: DataFrame, fast: int = FAST, slow: int = SLOW) -> DataFrame:
    """The daily crossover table: return, both means, signal, strategy return and growth."""
    with_means = with_moving_averages(with_daily_return(bars), fast, slow)
    return with_strategy(with_means.withColumn("signal", signal_column()))


def evaluation_window(backtest: DataFrame, start_date=None) -> DataFrame:
    """Rows after the slow-mean warm-up, from an optional inclusive start date on."""
    rows = backtest.where(F.col("sma_200").isNotNull())
    if start_date is not None:
        rows = rows.where(F.col(DATE) >= as_date(start_date))
    return rows


def window_columns(in_window: Column) -> list[Column]:
    """Aggregates of the strategy summary over the rows where ``in_window`` holds.

    Multiples skip NULL returns; exposure is the mean signal, including the
    last one, which is never traded. Rows outside the window contribute
    nothing, so the summary can share one grouped pass with other per-ticker
    aggregates.
    """
    w = in_window
    return [
        F.product(F.when(w, F.lit(1.0) + F.col("strategy_return"))).alias("strategy"),
        F.product(F.when(w, F.lit(1.0) + F.col("daily_return"))).alias("buy_and_hold"),
        F.avg(F.when(w, F.col("signal"))).alias("exposure"),
        F.count(F.when(w, F.lit(1))).alias("n_days"),
        F.min(F.when(w, F.col(DATE))).alias("start_date"),
    ]


SUMMARY_COLUMNS = ("strategy", "buy_and_hold", "beats", "exposure", "n_days", "start_date")


def with_beats(summary: DataFrame) -> DataFrame:
    """Add the strict win flag after ``window_columns``; false when either multiple is NULL."""
    return summary.withColumn("beats", strictly_greater("strategy", "buy_and_hold"))


def summarize_window(bars: DataFrame, in_window: Column) -> DataFrame:
    """One row per ticker with a non-empty window: multiples, win flag, exposure, days, start."""
    summary = bars.groupBy(TICKER).agg(*window_columns(in_window)).where(F.col("n_days") > 0)
    return with_beats(summary).select(TICKER, *SUMMARY_COLUMNS)


def in_evaluation_window(start: Column | None = None) -> Column:
    """After the slow-mean warm-up and, when ``start`` is not NULL, on or after it."""
    warm = F.col("sma_200").isNotNull()
    return warm if start is None else warm & (start.isNull() | (F.col(DATE) >= start))


def strategy_summary(backtest: DataFrame, start_date=None) -> DataFrame:
    """Crossover against buy-and-hold over the post-warm-up window, optionally from a start date."""
    start = None if start_date is None else as_date(start_date)
    return summarize_window(backtest, in_evaluation_window(start))


def with_starts(backtest: DataFrame, starts: DataFrame) -> DataFrame:
    """Attach each ticker's start date as ``_start`` (NULL where it has none).

    ``starts`` holds at most one row per ticker; both sides are partitioned by
    ticker, so the join adds no shuffle of the bars.
    """
    return backtest.join(starts.select(TICKER, F.col("start_date").alias("_start")), TICKER, "left")
