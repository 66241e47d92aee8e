"""Refreshing the price store, on rows worked out by hand."""

from datetime import date, datetime, timedelta

import pytest

from barlytics import schemas
from barlytics.plans import store
from tests.helpers import approx, bar_rows

NEWEST = date(2027, 1, 8)  # the last trading day before the jobs' clock
LANDED = "ticker string, Date timestamp_ntz, Open double, High double, Low double, Close double, Volume bigint, Dividends double, Splits double, seq bigint, batch_id bigint"


def _landed(ticker, day, close, seq):
    return (ticker, datetime(day.year, day.month, day.day), close, close, close, close, 100, 0.0, 0.0, seq, seq)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """FRESH is up to date, OLD ends too early, SHORT has few bars, NEW has none, and nobody asks for OTHER."""
    folder = str(tmp_path_factory.mktemp("refresh"))
    stored = bar_rows([5] * 200, "FRESH", NEWEST - timedelta(days=199))
    stored += bar_rows([8] * 200, "OLD", date(2026, 1, 1))
    stored += bar_rows([10, 20], "SHORT", date(2027, 1, 7))
    stored += bar_rows([1, 2], "OTHER", date(2027, 1, 7))
    spark.createDataFrame(stored, schemas.PRICES).write.parquet(f"{folder}/price_store.parquet")
    landed = [_landed(t, NEWEST, 99.0, 1) for t in ("FRESH", "OTHER")]
    landed += [_landed("OLD", NEWEST, 4.0, 2)]
    landed += [_landed("SHORT", NEWEST, 30.0, 4), _landed("SHORT", NEWEST, 25.0, 5), _landed("SHORT", date(2027, 1, 6), 5.0, 3)]
    landed += [_landed("NEW", date(2027, 1, 7), 2.0, 6), _landed("NEW", NEWEST, 3.0, 7)]
    spark.createDataFrame(landed, LANDED).write.parquet(f"{folder}/vendor_bars.parquet")
    asked = [(t, "stock", datetime(2026, 1, 1)) for t in ("FRESH", "OLD", "SHORT", "SHORT", "NEW", "NOWHERE")]
    spark.createDataFrame(asked, "ticker string, role string, added_at timestamp_ntz").write.parquet(f"{folder}/watchlist.parquet")
    return folder


def _bars(df, ticker, *columns):
    return [(r["date"].day, *approx([r[c] for c in columns])) for r in df.where(df.ticker == ticker).orderBy("date").collect()]


def test_stale_tickers_take_their_newest_landings(spark, tables):
    prices = store.refresh_prices(spark, tables).persist()
    assert _bars(prices, "SHORT", "close") == [(6, 5.0), (7, 10.0), (8, 25.0)]
    assert _bars(prices, "NEW", "close") == [(7, 2.0), (8, 3.0)]
    assert _bars(prices, "OTHER", "close") == [(7, 1.0), (8, 2.0)]
    assert _bars(prices, "OLD", "close")[-1] == (8, 4.0)
    assert {close for _, close in _bars(prices, "FRESH", "close")} == {5.0}
    assert prices.count() == 200 + 201 + 3 + 2 + 2


def test_decisions_name_the_first_reason(spark, tables):
    rows = {r["ticker"]: (r["n_rows"], r["source"], r["reason"], r["landed_days"]) for r in store.refresh_decisions(spark, tables).collect()}
    assert rows == {
        "FRESH": (200, "stored", None, 0),
        "OLD": (200, "landed", "newest stored bar too old", 1),
        "SHORT": (2, "landed", "too few stored bars", 2),
        "NEW": (0, "landed", "no stored bars", 2),
        "NOWHERE": (0, "landed", "no stored bars", 0),
    }


def test_fetched_series_run_across_stored_and_landed_bars(spark, tables):
    fetched = store.fetch_prices(spark, tables).persist()
    assert _bars(fetched, "SHORT", "close", "daily_return", "cumulative") == [(6, 5.0, None, None), (7, 10.0, 1.0, 2.0), (8, 25.0, 1.5, 5.0)]
    assert _bars(fetched, "OLD", "daily_return", "cumulative")[-1] == (8, -0.5, 0.5)
    assert {r["ticker"] for r in fetched.select("ticker").distinct().collect()} == {"FRESH", "OLD", "SHORT", "NEW"}
    assert fetched.count() == 200 + 201 + 3 + 2
