"""Streaming ingest: any arrival order and grouping, restarts, and the batch upsert's result."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.operators.metrics import ticker_metrics
from barlytics.sources import store
from barlytics.streaming.landings import LandingStream, read_landings, stream_ingest


def _landing_rows():
    # Made-up vendor downloads: repeated days, a corrected close with a higher
    # seq, an exact replay, a NaN row and a late low-seq landing.
    day = datetime(2024, 1, 1)
    rows = []
    seq = 0
    for batch in range(6):
        for i in range(5):
            seq += 1
            d = day + timedelta(days=i + batch)
            close = 10.0 + batch + i
            rows.append(("A", d, close, close, close, close, 100 + batch, 0.0, 0.0, seq, batch))
    rows.append(("A", day + timedelta(days=3, hours=16), 99.0, 99.0, 99.0, 99.0, 7, 0.0, 0.0, seq + 1, 6))
    rows.append(("B", day, float("nan"), float("nan"), float("nan"), float("nan"), 0, 0.0, 0.0, seq + 2, 7))
    rows.append(("A", day + timedelta(days=3), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, 1, 8))
    return rows


def _write_landings(spark, rows, folder, groups):
    df = spark.createDataFrame(rows, schemas.VENDOR_BARS)
    for g in range(groups):
        part = df.where(F.col("seq") % groups == g)
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{g:02d}")


@pytest.fixture
def initial(spark):
    rows = [("A", datetime(2023, 12, 31).date(), 5.0, 5.0, 5.0, 5.0, 50), ("A", datetime(2024, 1, 2).date(), 6.0, 6.0, 6.0, 6.0, 60)]
    return spark.createDataFrame(rows, schemas.PRICES)


class _FailingOnce(LandingStream):
    failed = False

    def write_batch(self, batch, batch_id):
        super().write_batch(batch, batch_id)
        if batch_id == 1 and not _FailingOnce.failed:
            _FailingOnce.failed = True
            raise RuntimeError("made-up failure after a batch was written")


def test_a_late_older_landing_loses_after_the_log_was_folded(spark, initial, tmp_path):
    # Made-up closes: seq 9 lands first, then seq 3 for the same day and seq 10 for the next.
    def landing(day, close, seq):
        return ("A", datetime(2024, 1, day), close, close, close, close, 1, 0.0, 0.0, seq, 0)

    folder, run = tmp_path / "landing", str(tmp_path / "run")
    _write_landings(spark, [landing(5, 50.0, 9)], str(folder / "first"), groups=1)
    stream_ingest(initial, read_landings(spark, str(folder)), run)
    # A folded batch isn't read again, so what it holds by now has no effect.
    wrong = spark.createDataFrame([("A", datetime(2024, 1, 5).date(), 0.0, 0.0, 0.0, 0.0, 0, 99)], "ticker string, date date, open double, high double, low double, close double, volume long, seq long")
    wrong.write.mode("overwrite").parquet(f"{run}/changes/batch_id=0")
    _write_landings(spark, [landing(5, 1.0, 3), landing(6, 60.0, 10)], str(folder / "second"), groups=1)
    out = stream_ingest(initial, read_landings(spark, str(folder)), run)
    assert {r.date.day: r.close for r in out.where("date >= '2024-01-05'").collect()} == {5: 50.0, 6: 60.0}
