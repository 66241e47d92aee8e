"""Every bar job agrees with its reference SQL on the sample tables and the odd ones."""

import pytest

from barlytics.plans import bars, bars_sql

JOBS = [
    "daily_return", "cumulative_growth", "drawdown_series", "segmented_series", "ticker_metrics", "total_return",
    "avg_daily_return", "volatility", "sharpe_ratio", "max_drawdown", "benchmark_comparison",
    "sma_50", "sma_200", "crossover_signal", "strategy_return", "strategy_growth",
    "crossover_backtest", "evaluation_window", "strategy_summary", "exposure", "ma_ratios",
    "momentum", "rolling_volatility", "volume_change", "next_day_label", "feature_table",
    "walk_forward_folds", "eligible_tickers", "ml_start_dates", "base_rate",
    "fold_training_sets", "fold_scaling", "aligned_backtest", "aligned_backtest_exact",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables, name):
    from tests.oracle import assert_same_rows

    base = request.getfixturevalue(tables)
    job = getattr(bars, name)
    sql = getattr(bars_sql, f"{name.upper()}_SQL")
    assert assert_same_rows(job(spark, base), sql, base) >= 0
