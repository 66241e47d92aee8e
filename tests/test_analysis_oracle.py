"""The report, the chart data and the run without models agree with their reference SQL."""

import pytest

from barlytics.plans import analysis, analysis_sql

JOBS = {
    "summary_report": (analysis.summary_report_job, analysis_sql.SUMMARY_REPORT_SQL),
    "growth_comparison": (analysis.growth_comparison_job, analysis_sql.GROWTH_COMPARISON_SQL),
    "risk_comparison": (analysis.risk_comparison_job, analysis_sql.RISK_COMPARISON_SQL),
    "full_analysis_no_ml": (analysis.full_analysis_no_ml, analysis_sql.FULL_ANALYSIS_NO_ML_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables, name):
    from tests.oracle import assert_same_rows

    base = request.getfixturevalue(tables)
    job, sql = JOBS[name]
    assert assert_same_rows(job(spark, base), sql, base) > 0
