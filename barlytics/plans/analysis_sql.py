"""Reference SQL (DuckDB dialect) for the report, chart data and the run without models."""

from barlytics.plans.bars_sql import _summary, bar_ctes
from barlytics.plans.store_sql import _COVERAGE, _LANDED, _REQUESTED


def _report(source: str) -> str:
    return f"""
, stocks AS (
  SELECT DISTINCT w.ticker FROM watchlist w SEMI JOIN {source} p USING (ticker) WHERE w.role = 'stock'
), summ AS ({_summary("SELECT * FROM backtest WHERE sma_200 IS NOT NULL")}
), bench AS (SELECT * FROM metrics WHERE ticker = 'IDXW')
SELECT s.ticker, m.total_return, m.avg_daily_return, m.volatility, m.sharpe_ratio, m.max_drawdown,
  coalesce(m.total_return > b.total_return AND s.ticker <> 'IDXW', false) AS beats_benchmark_return,
  coalesce(m.sharpe_ratio > b.sharpe_ratio AND s.ticker <> 'IDXW', false) AS beats_benchmark_sharpe,
  x.n_days, x.start_date, x.buy_and_hold, x.strategy AS ma_crossover, x.exposure
FROM stocks s JOIN metrics m USING (ticker) LEFT JOIN bench b ON true LEFT JOIN summ x USING (ticker)
"""


SUMMARY_REPORT_SQL = "WITH " + bar_ctes() + _report("price_store")

_REFRESHED = f"""
{_LANDED}, {_REQUESTED}, {_COVERAGE},
batch AS (SELECT l.* FROM landed l SEMI JOIN (SELECT ticker FROM status WHERE NOT fresh) s USING (ticker)),
refreshed AS (
  SELECT * FROM batch UNION ALL SELECT p.* FROM price_store p ANTI JOIN batch USING (ticker, date)
)"""

FULL_ANALYSIS_NO_ML_SQL = "WITH " + _REFRESHED + ", " + bar_ctes("refreshed") + _report("refreshed")

GROWTH_COMPARISON_SQL = "WITH " + bar_ctes() + """
, stocks AS (
  SELECT DISTINCT w.ticker FROM watchlist w SEMI JOIN price_store p USING (ticker) WHERE w.role = 'stock'
)
SELECT b.ticker, b.date, b.cumulative FROM backtest b SEMI JOIN stocks USING (ticker)
"""

RISK_COMPARISON_SQL = "WITH " + bar_ctes() + """
, stocks AS (
  SELECT DISTINCT w.ticker FROM watchlist w SEMI JOIN price_store p USING (ticker) WHERE w.role = 'stock'
)
SELECT ticker, 'volatility' AS metric, volatility AS value FROM metrics SEMI JOIN stocks USING (ticker)
UNION ALL
SELECT ticker, 'max_drawdown', max_drawdown FROM metrics SEMI JOIN stocks USING (ticker)
"""
