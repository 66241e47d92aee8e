"""Physical plans: one shuffle by ticker, no Python in the bar jobs, pruned and pushed-down scans."""

import pytest

from barlytics.operators import crossover, metrics
from barlytics.plans import analysis, bars
from barlytics.sources.tables import read_prices


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning") + plan.count("Exchange SinglePartition")


@pytest.mark.parametrize("job", ["ticker_metrics", "crossover_backtest", "strategy_summary", "feature_table", "fold_scaling"])
def test_bar_jobs_shuffle_once_and_stay_in_the_jvm(spark, sf001, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(getattr(bars, job)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert _exchanges(plan) == 1, plan
    assert "hashpartitioning(ticker" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_metrics_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(metrics.ticker_metrics(read_prices(spark, sf001)))
    schema_line = next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert "close" in schema_line and "open" not in schema_line and "volume" not in schema_line


def test_ticker_filter_reaches_the_scan(spark, sf001):
    df = crossover.crossover_backtest(read_prices(spark, sf001)).where("ticker = 'IDXW'")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(ticker), EqualTo(ticker,IDXW)]" in plan


def test_report_joins_broadcast_small_sides(spark, sf001):
    plan = _plan(analysis.summary_report_job(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("job", ["aligned_backtest", "aligned_backtest_exact", "benchmark_comparison"])
def test_window_trims_and_benchmark_reuse_one_pass(spark, sf001, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(getattr(bars, job)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The benchmark's figures come from a scalar subquery over its own bars.
    assert _exchanges(plan) <= 2, plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_report_is_one_pass_over_the_stocks(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(analysis.summary_report_job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning(ticker") == 3, plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
