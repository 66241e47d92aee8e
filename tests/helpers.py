"""Small bar tables built by the tests themselves."""

from __future__ import annotations

from datetime import date, timedelta

from barlytics import schemas


def bar_rows(closes, ticker="A", start=date(2024, 1, 1), volumes=None, opens="close"):
    """One bar per consecutive day; open, high and low equal the close unless given."""
    rows = []
    for i, value in enumerate(closes):
        close = None if value is None else float(value)
        volume = 100 if volumes is None else volumes[i]
        open_ = close if opens == "close" else opens[i]
        rows.append((ticker, start + timedelta(days=i), open_, close, close, close, volume))
    return rows


def bars(spark, closes, **kwargs):
    return spark.createDataFrame(bar_rows(closes, **kwargs), schemas.PRICES)


def collect(df, *columns, order=("ticker", "date")):
    return [tuple(r) for r in df.orderBy(*order).select(*columns).collect()]


def approx(values, digits=6):
    return [None if v is None else round(float(v), digits) for v in values]
