"""Per-bar return series: daily return, growth multiple and drawdown.

All three are window expressions over one ticker's bars in date order, so the
whole set costs one shuffle by ticker and one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.columns import by_ticker, carried_forward, change, compounded, ratio, running


def with_daily_return(bars: DataFrame, price: str = "close", out: str = "daily_return") -> DataFrame:
    """Add ``close / previous close - 1`` with the last known close carried over gaps.

    NULL on a ticker's first bar, where no close is known yet, and where the
    previous carried close is 0. A close of 0 gives -1 on its own bar.
    """
    carried = f"_{price}_carried"
    return (
        bars.withColumn(carried, carried_forward(price))
        .withColumn(out, change(F.col(carried), F.lag(carried).over(by_ticker())))
        .drop(carried)
    )


def with_cumulative(bars: DataFrame, returns: str = "daily_return", out: str = "cumulative") -> DataFrame:
    """Add the running growth multiple of ``1 + return``; NULL on rows without a return."""
    return bars.withColumn(out, compounded(returns))


def with_drawdown(bars: DataFrame, growth: str = "cumulative", out: str = "drawdown") -> DataFrame:
    """Add ``(growth - running peak) / running peak``.

    The first bar has no growth, so the first price never sets the peak.
    """
    peak = F.max(growth).over(running())
    return bars.withColumn(out, ratio(F.col(growth) - peak, peak))


def return_series(bars: DataFrame) -> DataFrame:
    """Bars with daily_return, cumulative and drawdown."""
    return with_drawdown(with_cumulative(with_daily_return(bars)))
