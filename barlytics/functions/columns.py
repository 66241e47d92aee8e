"""Column expressions shared by the operators.

Frames count rows, never calendar days: a ticker's bars are its rows in date
order. Every window is partitioned by ticker, so one ticker's series is the
unit of work and tickers never mix.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from barlytics.schemas import DATE, TICKER


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def by_ticker(order: str = DATE) -> WindowSpec:
    """Each ticker's rows in date order."""
    return Window.partitionBy(TICKER).orderBy(order)


def running(order: str = DATE) -> WindowSpec:
    """From a ticker's first row up to and including the current one."""
    return by_ticker(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing(n: int, order: str = DATE) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return by_ticker(order).rowsBetween(-(n - 1), Window.currentRow)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator``; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(col(numerator), col(denominator))


def change(current: str | Column, earlier: str | Column) -> Column:
    """Relative change ``current / earlier - 1``; NULL where the ratio is undefined."""
    return ratio(current, earlier) - F.lit(1.0)


def carried_forward(c: str | Column, order: str = DATE) -> Column:
    """The latest non-NULL value at or before each row."""
    return F.last(col(c), ignorenulls=True).over(running(order))


def full_frame_mean(c: str | Column, n: int) -> Column:
    """Mean of the last ``n`` values, only when all ``n`` of them are non-NULL."""
    frame = trailing(n)
    return F.when(F.count(col(c)).over(frame) == n, F.avg(col(c)).over(frame))


def full_frame_stddev(c: str | Column, n: int) -> Column:
    """Sample standard deviation of the last ``n`` values, only when all are non-NULL."""
    frame = trailing(n)
    return F.when(F.count(col(c)).over(frame) == n, F.stddev_samp(col(c)).over(frame))


def compounded(returns: str | Column, order: str = DATE) -> Column:
    """Running product of ``1 + return`` skipping NULLs; NULL where the row's return is NULL."""
    r = col(returns)
    return F.when(r.isNotNull(), F.product(F.lit(1.0) + r).over(running(order)))


def nan_to_null(c: str | Column) -> Column:
    """Map NaN to NULL so that comparisons and aggregates skip it."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def strictly_greater(a: str | Column, b: str | Column) -> Column:
    """``a > b``, false on ties and when either side is NULL."""
    return F.coalesce(col(a) > col(b), F.lit(False))


def as_timestamp(value) -> Column:
    """A literal timestamp without time zone, from a datetime or ISO text."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def as_date(value) -> Column:
    """A literal date from a date or ISO text."""
    text = value.isoformat() if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("date")
