"""Reference SQL (DuckDB dialect) for the jobs in ``studies`` whose results SQL can state."""

from barlytics.plans.bars_sql import _BARS

# Every download that holds both a bar and the ticker's previous one, found by self-join.
SEAMLESS_HISTORY_SQL = """
WITH landed AS (
  SELECT ticker, batch_id, CAST("Date" AS DATE) AS date, arg_max("Close", seq) AS close, max(seq) AS seq
  FROM vendor_bars WHERE "Close" > 0 AND CAST("Close" AS VARCHAR) NOT IN ('nan', 'inf')
  GROUP BY ALL
), days AS (
  SELECT ticker, date, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS previous
  FROM (SELECT DISTINCT ticker, date FROM landed)
), steps AS (
  SELECT d.ticker, d.date, arg_max(b.batch_id, b.seq) AS batch_id, arg_max(b.close / a.close - 1, b.seq) AS daily_return
  FROM days d JOIN landed b ON b.ticker = d.ticker AND b.date = d.date
  JOIN landed a ON a.ticker = b.ticker AND a.batch_id = b.batch_id AND a.date = d.previous
  GROUP BY ALL
)
SELECT ticker, date, batch_id, daily_return,
  CASE WHEN daily_return IS NOT NULL THEN product(1 + daily_return) OVER (PARTITION BY ticker ORDER BY date) END AS cumulative
FROM days LEFT JOIN steps USING (ticker, date)
"""

PORTFOLIO_BACKTEST_SQL = _BARS + """
, held AS (
  SELECT date, avg(daily_return) AS buy_and_hold, avg(strategy_return) AS ma_crossover FROM backtest
  WHERE ticker IN (SELECT ticker FROM watchlist WHERE role = 'stock') AND sma_200 IS NOT NULL AND strategy_return IS NOT NULL
  GROUP BY date
), days AS (
  SELECT date, h.buy_and_hold, h.ma_crossover, b.daily_return AS benchmark
  FROM held h JOIN backtest b USING (date) WHERE b.ticker = 'IDXW' AND b.daily_return IS NOT NULL
), daily AS (
  UNPIVOT days ON buy_and_hold, ma_crossover, benchmark INTO NAME portfolio VALUE r
), growth AS (
  SELECT *, product(1 + r) OVER (PARTITION BY portfolio ORDER BY date) AS growth FROM daily
), peaks AS (
  SELECT *, max(growth) OVER (PARTITION BY portfolio ORDER BY date) AS peak FROM growth
)
SELECT portfolio, (arg_max(growth, date) - 1) * 100 AS total_return, avg(r) * 100 AS avg_daily_return,
  stddev_samp(r) * 100 AS volatility, avg(r) / NULLIF(stddev_samp(r), 0) * sqrt(252) AS sharpe_ratio,
  min((growth - peak) / NULLIF(peak, 0)) * 100 AS max_drawdown, count(*) AS n_days, min(date) AS start_date
FROM peaks GROUP BY portfolio
"""
