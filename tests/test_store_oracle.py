"""Store jobs agree with their reference SQL on the sample tables and the odd ones."""

import pytest

from barlytics.plans import store, store_sql

JOBS = [
    "ingest_vendor_bars", "upsert_prices", "refresh_prices", "refresh_decisions", "batch_landing_audit", "validate_keys",
    "resolve_universe", "load_prices", "trailing_period", "price_row_count", "latest_stored_date",
    "freshness", "latest_run_per_ticker", "latest_run_global", "strategy_leaderboard",
    "strategy_averages", "window_consistency", "upsert_metrics", "upsert_results",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables, name):
    from tests.oracle import assert_same_rows

    base = request.getfixturevalue(tables)
    job = getattr(store, name)
    sql = getattr(store_sql, f"{name.upper()}_SQL")
    assert assert_same_rows(job(spark, base), sql, base) >= 0
