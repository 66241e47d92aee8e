"""barlytics: daily price-series analytics on Spark.

One long table of daily OHLCV bars keyed by ``(ticker, date)`` feeds return and
risk metrics, a moving-average crossover backtest, model features, walk-forward
classifier signals, and keyed result tables with freshness, leaderboard and
consistency queries. Every per-ticker computation is a window or a grouping on
``ticker``, so the work spreads over as many tasks as there are tickers.
"""

__all__ = ["schemas", "session"]
