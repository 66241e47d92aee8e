"""Upserts on versioned tables, and the stored-result queries on a two-run table."""

import os
from datetime import date

import pytest

from barlytics import schemas
from barlytics.sources import store


def _prices(spark, rows):
    return spark.createDataFrame(rows, schemas.PRICES)


def _row(d, close):
    return ("A", d, close, close, close, close, 100)


def test_upsert_last_write_wins_and_is_idempotent(spark, tmp_path):
    d1, d2, d3 = date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 3)
    current = _prices(spark, [_row(d1, 10.0), _row(d2, 11.0)])
    landed = spark.createDataFrame(
        [(*_row(d2, 12.0), 1), (*_row(d2, 13.0), 2), (*_row(d3, 14.0), 3)],
        "ticker string, date date, open double, high double, low double, close double, volume bigint, seq bigint",
    )
    batch = store.last_per_key(landed, schemas.PRICE_KEY, "seq")
    root = str(tmp_path / "prices")
    once = store.upsert(current, batch, schemas.PRICE_KEY, root)
    assert sorted((r["date"], r["close"]) for r in once.collect()) == [(d1, 10.0), (d2, 13.0), (d3, 14.0)]
    twice = store.upsert(once, batch, schemas.PRICE_KEY, root)
    assert sorted(once.collect()) == sorted(twice.collect())
    versions = sorted(os.listdir(root))
    assert versions == ["version=000001", "version=000002"]
    assert store.latest_version(spark, root).endswith("version=000002")


def test_unfinished_version_is_ignored(spark, tmp_path):
    root = tmp_path / "t"
    (root / "version=000001").mkdir(parents=True)
    assert store.latest_version(spark, str(root)) is None
    path = store.write_version(_prices(spark, [_row(date(2024, 1, 1), 1.0)]), str(root))
    assert path.endswith("version=000002")
    assert store.latest_version(spark, str(root)) == path


RUNS = [
    ("A", date(2024, 1, 1), "buy_and_hold", 9.0, 1.0, 100, date(2023, 1, 2)),
    ("A", date(2024, 2, 1), "buy_and_hold", 1.5, 1.0, 556, date(2021, 11, 1)),
    ("A", date(2024, 2, 1), "random_forest", 1.6, 0.8, 554, date(2021, 11, 1)),
    ("B", date(2024, 2, 1), "buy_and_hold", 2.5, 1.0, 556, date(2021, 11, 1)),
    ("B", date(2024, 2, 1), "random_forest", None, 0.6, 556, date(2021, 11, 1)),
    ("C", date(2024, 1, 1), "buy_and_hold", 3.0, 1.0, 100, date(2023, 1, 2)),
]


@pytest.fixture
def two_runs(spark):
    return spark.createDataFrame(RUNS, schemas.RESULTS)


def test_read_latest_takes_the_newest_complete_version(spark, tmp_path):
    root = str(tmp_path / "t")
    store.write_version(_prices(spark, [_row(date(2024, 1, 1), 1.0)]), root)
    store.write_version(_prices(spark, [_row(date(2024, 1, 1), 2.0)]), root)
    (tmp_path / "t" / "version=000003").mkdir()
    assert [r["close"] for r in store.read_latest(spark, root, schemas.PRICES).collect()] == [2.0]
