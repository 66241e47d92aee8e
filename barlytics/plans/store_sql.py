"""Reference SQL (DuckDB dialect) for the jobs in ``store``.

The tables are registered as views under their own names. The clock of the
stored sample tables is 2027-01-09 12:00:00.
"""

from barlytics.plans.bars_sql import _BARS, _summary

# NaN prices become NULL. The test goes through text because a numeric NaN
# test on a raw Parquet column can be folded away from column statistics,
# which leave NaN out.
_LANDED = """
landed AS (
  SELECT ticker, date, open, high, low, close, volume FROM (
    SELECT ticker, CAST("Date" AS DATE) AS date,
      CASE WHEN CAST("Open" AS VARCHAR) = 'nan' THEN NULL ELSE "Open" END AS open,
      CASE WHEN CAST("High" AS VARCHAR) = 'nan' THEN NULL ELSE "High" END AS high,
      CASE WHEN CAST("Low" AS VARCHAR) = 'nan' THEN NULL ELSE "Low" END AS low,
      CASE WHEN CAST("Close" AS VARCHAR) = 'nan' THEN NULL ELSE "Close" END AS close,
      "Volume" AS volume,
      row_number() OVER (PARTITION BY ticker, CAST("Date" AS DATE) ORDER BY seq DESC) AS rn
    FROM vendor_bars) WHERE rn = 1
)"""

_REQUESTED = "requested AS (SELECT DISTINCT ticker FROM watchlist)"

_COVERAGE = """
coverage AS (
  SELECT r.ticker, coalesce(p.n, 0) AS n_rows, p.latest_date
  FROM requested r LEFT JOIN
    (SELECT ticker, count(*) AS n, max(date) AS latest_date FROM price_store GROUP BY ticker) p USING (ticker)
), status AS (
  SELECT *, coalesce(n_rows >= 200 AND CAST(latest_date AS TIMESTAMP) >= TIMESTAMP '2027-01-04 12:00:00', false) AS fresh
  FROM coverage
)"""

INGEST_VENDOR_BARS_SQL = f"WITH {_LANDED} SELECT * FROM landed"

UPSERT_PRICES_SQL = f"""
WITH {_LANDED}
SELECT * FROM landed
UNION ALL
SELECT p.* FROM price_store p ANTI JOIN landed USING (ticker, date)
"""

REFRESH_PRICES_SQL = f"""
WITH {_LANDED}, {_REQUESTED}, {_COVERAGE},
batch AS (SELECT l.* FROM landed l SEMI JOIN (SELECT ticker FROM status WHERE NOT fresh) s USING (ticker))
SELECT * FROM batch
UNION ALL
SELECT p.* FROM price_store p ANTI JOIN batch USING (ticker, date)
"""

REFRESH_DECISIONS_SQL = f"""
WITH {_REQUESTED}, {_COVERAGE},
days AS (
  SELECT ticker, count(DISTINCT CAST("Date" AS DATE)) AS d FROM vendor_bars
  SEMI JOIN (SELECT ticker FROM status WHERE NOT fresh) s USING (ticker) GROUP BY ticker
)
SELECT s.ticker, s.n_rows, s.latest_date, s.fresh,
  CASE WHEN s.fresh THEN 'stored' ELSE 'landed' END AS source,
  CASE WHEN s.fresh THEN NULL WHEN s.n_rows = 0 THEN 'no stored bars'
       WHEN s.n_rows < 200 THEN 'too few stored bars' ELSE 'newest stored bar too old' END AS reason,
  CASE WHEN s.fresh THEN 0 ELSE coalesce(d.d, 0) END AS landed_days
FROM status s LEFT JOIN days d USING (ticker)
"""

BATCH_LANDING_AUDIT_SQL = """
SELECT f.batch_id, f.ticker, f.status, f.n_rows,
  coalesce(v.landed, 0) AS landed_rows,
  coalesce(v.distinct_rows, 0) AS distinct_rows,
  coalesce(v.landed, 0) - coalesce(v.distinct_rows, 0) AS duplicate_rows,
  CASE WHEN f.n_rows IS NULL THEN NULL ELSE greatest(f.n_rows - coalesce(v.distinct_rows, 0), 0) END AS shortfall
FROM fetch_log f LEFT JOIN
  (SELECT batch_id, count(*) AS landed, count(DISTINCT seq) AS distinct_rows FROM vendor_bars GROUP BY batch_id) v
  USING (batch_id)
"""

VALIDATE_KEYS_SQL = """
SELECT 'price_store' AS table_name,
  coalesce(ticker, '') || '|' || coalesce(strftime(date, '%Y-%m-%d'), '') AS key_text, count(*) AS n_rows
FROM price_store GROUP BY ticker, date HAVING count(*) > 1 OR ticker IS NULL OR date IS NULL
UNION ALL
SELECT 'stored_metrics', coalesce(ticker, '') || '|' || coalesce(strftime(run_date, '%Y-%m-%d'), ''), count(*)
FROM stored_metrics GROUP BY ticker, run_date HAVING count(*) > 1 OR ticker IS NULL OR run_date IS NULL
UNION ALL
SELECT 'stored_results',
  coalesce(ticker, '') || '|' || coalesce(strftime(run_date, '%Y-%m-%d'), '') || '|' || coalesce(strategy_name, ''),
  count(*)
FROM stored_results GROUP BY ticker, run_date, strategy_name
HAVING count(*) > 1 OR ticker IS NULL OR run_date IS NULL OR strategy_name IS NULL
"""

RESOLVE_UNIVERSE_SQL = """
SELECT w.ticker, w.role, count(*) AS n_requests,
  bool_or(s.ticker IS NOT NULL) AS in_store, bool_or(v.ticker IS NOT NULL) AS in_feed
FROM watchlist w
LEFT JOIN (SELECT DISTINCT ticker FROM price_store) s USING (ticker)
LEFT JOIN (SELECT DISTINCT ticker FROM vendor_bars) v USING (ticker)
GROUP BY w.ticker, w.role
"""

LOAD_PRICES_SQL = f"""
WITH {_REQUESTED},
loaded AS (
  SELECT p.* FROM price_store p SEMI JOIN requested USING (ticker) WHERE date >= DATE '2025-01-01'
), carried AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f FROM loaded
), ret AS (
  SELECT *, f / NULLIF(lag(f) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS daily_return FROM carried
)
SELECT ticker, date, open, high, low, close, volume, daily_return,
  CASE WHEN daily_return IS NOT NULL THEN product(1 + daily_return) OVER (PARTITION BY ticker ORDER BY date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cumulative
FROM ret
"""

TRAILING_PERIOD_SQL = f"""
WITH {_REQUESTED}
SELECT p.* FROM price_store p SEMI JOIN requested USING (ticker)
WHERE date BETWEEN DATE '2022-01-09' AND DATE '2027-01-09'
"""

PRICE_ROW_COUNT_SQL = f"WITH {_REQUESTED}, {_COVERAGE} SELECT ticker, n_rows FROM coverage"
LATEST_STORED_DATE_SQL = f"WITH {_REQUESTED}, {_COVERAGE} SELECT ticker, latest_date FROM coverage"
FRESHNESS_SQL = f"WITH {_REQUESTED}, {_COVERAGE} SELECT ticker, n_rows, latest_date, fresh FROM status"

_LATEST_PER_TICKER = """
latest AS (
  SELECT r.* FROM stored_results r
  SEMI JOIN (SELECT ticker, max(run_date) AS run_date FROM stored_results GROUP BY ticker) m USING (ticker, run_date)
)"""

LATEST_RUN_PER_TICKER_SQL = f"WITH {_LATEST_PER_TICKER} SELECT * FROM latest"
LATEST_RUN_GLOBAL_SQL = "SELECT * FROM stored_results WHERE run_date = (SELECT max(run_date) FROM stored_results)"
STRATEGY_LEADERBOARD_SQL = f"""
WITH {_LATEST_PER_TICKER}
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY cumulative_return DESC NULLS LAST, strategy_name) AS rank
FROM latest
"""
STRATEGY_AVERAGES_SQL = """
SELECT strategy_name, avg(cumulative_return) AS avg_return, avg(pct_days_in_market) AS avg_exposure,
  count(*) AS n_tickers,
  row_number() OVER (ORDER BY avg(cumulative_return) DESC NULLS LAST, strategy_name) AS rank
FROM stored_results WHERE run_date = (SELECT max(run_date) FROM stored_results)
GROUP BY strategy_name
"""
WINDOW_CONSISTENCY_SQL = f"""
WITH {_LATEST_PER_TICKER}, {_REQUESTED},
spans AS (SELECT ticker, count(DISTINCT n_days) AS l, count(DISTINCT window_start) AS s FROM latest GROUP BY ticker)
SELECT r.ticker, coalesce(l, 0) AS distinct_lengths, coalesce(s, 0) AS distinct_starts,
  coalesce(l, 0) <= 1 AND coalesce(s, 0) <= 1 AS consistent
FROM requested r LEFT JOIN spans USING (ticker)
"""


UPSERT_METRICS_SQL = _BARS + """
, new_rows AS (
  SELECT ticker, DATE '2026-12-01' AS run_date, total_return, volatility AS daily_volatility,
    sharpe_ratio, max_drawdown
  FROM metrics WHERE ticker <> 'IDXW'
)
SELECT * FROM new_rows
UNION ALL
SELECT m.* FROM stored_metrics m ANTI JOIN new_rows USING (ticker, run_date)
"""

UPSERT_RESULTS_SQL = _BARS + f"""
, summ AS ({_summary("SELECT * FROM backtest WHERE sma_200 IS NOT NULL")})
, new_rows AS (
  SELECT ticker, DATE '2026-12-01' AS run_date, 'buy_and_hold' AS strategy_name,
    buy_and_hold AS cumulative_return, 1.0 AS pct_days_in_market, n_days, start_date AS window_start
  FROM summ WHERE ticker <> 'IDXW'
  UNION ALL
  SELECT ticker, DATE '2026-12-01', 'ma_crossover', strategy, exposure, n_days, start_date
  FROM summ WHERE ticker <> 'IDXW'
)
SELECT * FROM new_rows
UNION ALL
SELECT r.* FROM stored_results r ANTI JOIN new_rows USING (ticker, run_date, strategy_name)
"""
