"""Reading back a stored run, loading whole histories, and the plans of upserts and rankings."""

import os
import re
from datetime import date
from barlytics.plans import store as jobs
from barlytics.sources import store

RUN, OLD = date(2027, 1, 9), date(2026, 12, 1)


def test_no_start_date_loads_the_whole_history(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    everything = jobs.load_prices(spark, base, None)
    early = jobs.load_prices(spark, base, date(1900, 1, 1))
    assert sorted(everything.collect(), key=str) == sorted(early.collect(), key=str)
    assert everything.count() > jobs.load_prices(spark, base).count()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_merge_reads_new_rows_once_and_shuffles_once(spark, tmp_path):
    spark.range(5).selectExpr("string(id) ticker", "date'2024-01-01' date", "1.0D value").write.parquet(f"{tmp_path}/new")
    spark.range(9).selectExpr("string(id) ticker", "date'2024-01-01' date", "2.0D value").write.parquet(f"{tmp_path}/old")
    current, new = spark.read.parquet(f"{tmp_path}/old"), spark.read.parquet(f"{tmp_path}/new")
    merged = store.merge_by_key(current, new, ("ticker", "date"))
    assert len(re.findall("FileScan", _plan(merged))) == 2
    assert len(re.findall(r"Exchange hashpartitioning", _plan(merged))) == 1
    assert sorted((r.ticker, r.value) for r in merged.collect()) == [(str(i), 1.0 if i < 5 else 2.0) for i in range(9)]
