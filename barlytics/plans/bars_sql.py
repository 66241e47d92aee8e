"""Reference SQL (DuckDB dialect) for the jobs in ``bars``.

Each constant states in plain SQL what the matching job returns, over the
tables registered as views under their own names. Tests run both and compare
the rows. The shared text below builds the per-bar columns once.
"""

# Per-bar columns over a price relation: carried close and volume, return,
# growth, drawdown, moving averages, crossover, features and label.
_BAR_CTES = """
carried AS (
  SELECT *,
    last_value(close IGNORE NULLS) OVER run AS f,
    last_value(volume IGNORE NULLS) OVER run AS g,
    count(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS n50,
    avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS a50,
    count(close) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS n200,
    avg(close) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS a200,
    lead(close) OVER w AS next_close,
    lead(date) OVER w AS next_date
  FROM {source}
  WINDOW w AS (PARTITION BY ticker ORDER BY date),
         run AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), ret AS (
  SELECT *,
    f / NULLIF(lag(f) OVER w, 0) - 1 AS daily_return,
    f / NULLIF(lag(f, 5) OVER w, 0) - 1 AS momentum_5,
    f / NULLIF(lag(f, 10) OVER w, 0) - 1 AS momentum_10,
    CAST(g AS DOUBLE) / NULLIF(lag(g) OVER w, 0) - 1 AS volume_change,
    CASE WHEN n50 = 50 THEN a50 END AS sma_50,
    CASE WHEN n200 = 200 THEN a200 END AS sma_200,
    CASE WHEN next_close > close THEN 1 ELSE 0 END AS target
  FROM carried
  WINDOW w AS (PARTITION BY ticker ORDER BY date)
), grow AS (
  SELECT *,
    CASE WHEN daily_return IS NOT NULL THEN product(1 + daily_return) OVER run END AS cumulative,
    CASE WHEN sma_50 IS NOT NULL AND sma_200 IS NOT NULL
          AND sma_50 - sma_200 > 1e-12 * abs(sma_200) THEN 1 ELSE 0 END AS signal,
    CASE WHEN count(daily_return) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10
         THEN stddev_samp(daily_return) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS volatility_10,
    sma_50 / NULLIF(close, 0) AS ma50_ratio,
    sma_200 / NULLIF(close, 0) AS ma200_ratio
  FROM ret
  WINDOW w AS (PARTITION BY ticker ORDER BY date),
         run AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), bars AS (
  SELECT *,
    (cumulative - max(cumulative) OVER run) / NULLIF(max(cumulative) OVER run, 0) AS drawdown,
    daily_return * lag(signal) OVER w AS strategy_return
  FROM grow
  WINDOW w AS (PARTITION BY ticker ORDER BY date),
         run AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), backtest AS (
  SELECT *,
    CASE WHEN strategy_return IS NOT NULL THEN product(1 + strategy_return) OVER run END AS strategy_growth
  FROM bars
  WINDOW run AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), metrics AS (
  SELECT ticker,
    (arg_max_null(close, date) - arg_min_null(close, date)) / NULLIF(arg_min_null(close, date), 0) * 100 AS total_return,
    avg(daily_return) * 100 AS avg_daily_return,
    stddev_samp(daily_return) * 100 AS volatility,
    avg(daily_return) / NULLIF(stddev_samp(daily_return), 0) * sqrt(252) AS sharpe_ratio,
    min(drawdown) * 100 AS max_drawdown
  FROM backtest GROUP BY ticker
), features AS (
  SELECT ticker, date, daily_return, ma50_ratio, ma200_ratio, momentum_5, momentum_10,
         volatility_10, volume_change, target, signal, strategy_return
  FROM backtest
  WHERE next_date IS NOT NULL
    AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL AND daily_return IS NOT NULL AND ma50_ratio IS NOT NULL
    AND ma200_ratio IS NOT NULL AND momentum_5 IS NOT NULL AND momentum_10 IS NOT NULL
    AND volatility_10 IS NOT NULL AND volume_change IS NOT NULL
), folds AS (
  SELECT *,
    row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS row_idx
  FROM features
), numbered AS (
  SELECT *, CASE WHEN row_idx >= 500 THEN (row_idx - 500) // 10 END AS fold FROM folds
)
"""


def bar_ctes(source: str = "price_store") -> str:
    """The per-bar CTEs over ``source``, without the leading WITH."""
    return _BAR_CTES.replace("{source}", source)


_BARS = "WITH " + bar_ctes()


def _summary(rows: str) -> str:
    return f"""
SELECT ticker,
  product(1 + strategy_return) AS strategy,
  product(1 + daily_return) AS buy_and_hold,
  coalesce(product(1 + strategy_return) > product(1 + daily_return), false) AS beats,
  avg(signal) AS exposure,
  count(*) AS n_days,
  min(date) AS start_date
FROM ({rows}) GROUP BY ticker
"""


DAILY_RETURN_SQL = _BARS + "SELECT ticker, date, daily_return FROM backtest"
CUMULATIVE_GROWTH_SQL = _BARS + "SELECT ticker, date, cumulative FROM backtest"
DRAWDOWN_SERIES_SQL = _BARS + "SELECT ticker, date, drawdown FROM backtest"
SEGMENTED_SERIES_SQL = _BARS + "SELECT ticker, date, daily_return, cumulative, drawdown FROM backtest"
TICKER_METRICS_SQL = _BARS + "SELECT * FROM metrics"
TOTAL_RETURN_SQL = _BARS + "SELECT ticker, total_return FROM metrics"
AVG_DAILY_RETURN_SQL = _BARS + "SELECT ticker, avg_daily_return FROM metrics"
VOLATILITY_SQL = _BARS + "SELECT ticker, volatility FROM metrics"
SHARPE_RATIO_SQL = _BARS + "SELECT ticker, sharpe_ratio FROM metrics"
MAX_DRAWDOWN_SQL = _BARS + "SELECT ticker, max_drawdown FROM metrics"
BENCHMARK_COMPARISON_SQL = _BARS + """
SELECT s.ticker, s.total_return AS stock_return, s.sharpe_ratio AS stock_sharpe,
  b.total_return AS benchmark_return, b.sharpe_ratio AS benchmark_sharpe,
  coalesce(s.total_return > b.total_return, false) AS beats_return,
  coalesce(s.sharpe_ratio > b.sharpe_ratio, false) AS beats_sharpe
FROM metrics s LEFT JOIN (SELECT * FROM metrics WHERE ticker = 'IDXW') b ON true
WHERE s.ticker <> 'IDXW'
"""
SMA_50_SQL = _BARS + "SELECT ticker, date, sma_50 FROM backtest"
SMA_200_SQL = _BARS + "SELECT ticker, date, sma_200 FROM backtest"
CROSSOVER_SIGNAL_SQL = _BARS + "SELECT ticker, date, signal FROM backtest"
STRATEGY_RETURN_SQL = _BARS + "SELECT ticker, date, strategy_return FROM backtest"
STRATEGY_GROWTH_SQL = _BARS + "SELECT ticker, date, strategy_growth FROM backtest"
CROSSOVER_BACKTEST_SQL = _BARS + (
    "SELECT ticker, date, daily_return, sma_50, sma_200, signal, strategy_return, strategy_growth FROM backtest"
)
EVALUATION_WINDOW_SQL = _BARS + (
    "SELECT ticker, date, daily_return, signal, strategy_return FROM backtest "
    "WHERE sma_200 IS NOT NULL AND date >= DATE '2025-01-02'"
)
STRATEGY_SUMMARY_SQL = _BARS + _summary("SELECT * FROM backtest WHERE sma_200 IS NOT NULL")
EXPOSURE_SQL = _BARS + "SELECT ticker, avg(signal) AS exposure FROM backtest WHERE sma_200 IS NOT NULL GROUP BY ticker"
MA_RATIOS_SQL = _BARS + "SELECT ticker, date, ma50_ratio, ma200_ratio FROM backtest"
MOMENTUM_SQL = _BARS + "SELECT ticker, date, momentum_5, momentum_10 FROM backtest"
ROLLING_VOLATILITY_SQL = _BARS + "SELECT ticker, date, volatility_10 FROM backtest"
VOLUME_CHANGE_SQL = _BARS + "SELECT ticker, date, volume_change FROM backtest"
NEXT_DAY_LABEL_SQL = _BARS + "SELECT ticker, date, target FROM backtest WHERE next_date IS NOT NULL"
FEATURE_TABLE_SQL = _BARS + (
    "SELECT ticker, date, daily_return, ma50_ratio, ma200_ratio, momentum_5, momentum_10, "
    "volatility_10, volume_change, target FROM features"
)
WALK_FORWARD_FOLDS_SQL = _BARS + "SELECT ticker, date, row_idx, fold FROM numbered"
ELIGIBLE_TICKERS_SQL = _BARS + (
    "SELECT ticker, count(*) AS n_feature_rows FROM features GROUP BY ticker HAVING count(*) > 500"
)
ML_START_DATES_SQL = _BARS + (
    "SELECT ticker, min(date) AS start_date, count(*) AS n_predicted FROM numbered "
    "WHERE fold IS NOT NULL GROUP BY ticker"
)
BASE_RATE_SQL = _BARS + "SELECT ticker, avg(target) AS base_rate FROM numbered WHERE fold IS NOT NULL GROUP BY ticker"
FOLD_TRAINING_SETS_SQL = _BARS + """
, firsts AS (SELECT ticker, min(date) AS train_first_date FROM numbered GROUP BY ticker)
, prev AS (SELECT *, lag(date) OVER (PARTITION BY ticker ORDER BY row_idx) AS prev_date FROM numbered)
SELECT p.ticker, p.fold, min(p.row_idx) AS train_rows, any_value(f.train_first_date) AS train_first_date,
  arg_min(p.prev_date, p.row_idx) AS train_last_date, count(*) AS test_rows,
  min(p.date) AS test_first_date, max(p.date) AS test_last_date
FROM prev p JOIN firsts f USING (ticker)
WHERE p.fold IS NOT NULL GROUP BY p.ticker, p.fold
"""
FOLD_SCALING_SQL = _BARS + """
, stats AS (
  SELECT n.ticker, n.fold,
    avg(t.ma50_ratio) AS m1, stddev_pop(t.ma50_ratio) AS s1,
    avg(t.ma200_ratio) AS m2, stddev_pop(t.ma200_ratio) AS s2,
    avg(t.momentum_5) AS m3, stddev_pop(t.momentum_5) AS s3,
    avg(t.momentum_10) AS m4, stddev_pop(t.momentum_10) AS s4,
    avg(t.volatility_10) AS m5, stddev_pop(t.volatility_10) AS s5,
    avg(t.volume_change) AS m6, stddev_pop(t.volume_change) AS s6
  FROM (SELECT DISTINCT ticker, fold FROM numbered WHERE fold IS NOT NULL) n
  JOIN numbered t ON t.ticker = n.ticker AND t.row_idx < 500 + 10 * n.fold
  GROUP BY n.ticker, n.fold
)
SELECT r.ticker, r.date, r.fold,
  (r.ma50_ratio - m1) / CASE WHEN s1 = 0 THEN 1 ELSE s1 END AS z_ma50_ratio,
  (r.ma200_ratio - m2) / CASE WHEN s2 = 0 THEN 1 ELSE s2 END AS z_ma200_ratio,
  (r.momentum_5 - m3) / CASE WHEN s3 = 0 THEN 1 ELSE s3 END AS z_momentum_5,
  (r.momentum_10 - m4) / CASE WHEN s4 = 0 THEN 1 ELSE s4 END AS z_momentum_10,
  (r.volatility_10 - m5) / CASE WHEN s5 = 0 THEN 1 ELSE s5 END AS z_volatility_10,
  (r.volume_change - m6) / CASE WHEN s6 = 0 THEN 1 ELSE s6 END AS z_volume_change
FROM numbered r JOIN stats USING (ticker, fold)
"""
ALIGNED_BACKTEST_SQL = _BARS + _summary(
    "SELECT b.* FROM backtest b LEFT JOIN "
    "(SELECT ticker, min(date) AS start FROM numbered WHERE fold IS NOT NULL GROUP BY ticker) s USING (ticker) "
    "WHERE b.sma_200 IS NOT NULL AND (s.start IS NULL OR b.date >= s.start)"
)
ALIGNED_BACKTEST_EXACT_SQL = _BARS + _summary(
    "SELECT b.* FROM backtest b SEMI JOIN (SELECT ticker, date FROM numbered WHERE row_idx >= 501) n "
    "USING (ticker, date)"
)
