"""Return and risk metrics that are kept current while vendor bars stream in.

Bars and metrics are tables in parts. Each micro-batch is merged into the parts
of its tickers, the highest ``seq`` of a day winning whenever it came, and only
those tickers are measured again. All writes can be repeated, so a batch that
was stopped half-way is simply processed once more after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlytics import schemas
from barlytics.operators.metrics import METRIC_COLUMNS, metric_columns
from barlytics.operators.series import return_series
from barlytics.schemas import DATE, PRICE_KEY, TICKER
from barlytics.sources.parts import PartedTable
from barlytics.sources.vendor import clean_vendor_rows, latest_landing

BARS = T.StructType([*schemas.PRICES.fields, T.StructField("seq", T.LongType())])
LIVE = T.StructType(
    [T.StructField(TICKER, T.StringType()), T.StructField("n_bars", T.LongType()), T.StructField("latest_date", T.DateType())]
    + [T.StructField(name, T.DoubleType()) for name in METRIC_COLUMNS]
)
BEFORE_ALL = -(1 << 63)  # the seq of stored bars, which any landed one replaces


class LiveMetrics:
    """Metrics of ``initial`` and of all bars that land, kept below ``root``, which a restart passes again."""

    def __init__(self, initial: DataFrame, root: str):
        self.root = root.rstrip("/")
        self.bars = PartedTable(initial.sparkSession, f"{self.root}/bars", BARS, PRICE_KEY, latest="seq")
        self.metrics = PartedTable(initial.sparkSession, f"{self.root}/metrics", LIVE, (TICKER,))
        if not self.bars.newest():
            self.bars.upsert(initial.withColumn("seq", F.lit(BEFORE_ALL)))
        if not self.metrics.newest():
            self._measure(self.bars.read())

    def _measure(self, bars: DataFrame) -> None:
        series = return_series(bars)
        counts = [F.count(F.lit(1)).alias("n_bars"), F.max(DATE).alias("latest_date")]
        self.metrics.upsert(series.groupBy(TICKER).agg(*counts, *metric_columns(series)))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch and measure its tickers."""
        landed = latest_landing(clean_vendor_rows(batch), keep_seq=True).persist()
        parts = self.bars.upsert(landed)
        if parts:
            self._measure(self.bars.read(parts).join(landed.select(TICKER).distinct(), TICKER, "left_semi"))
        landed.unpersist()

    def run(self, landings: DataFrame, available_now: bool = True):
        """Start the stream over ``landings`` (a streaming DataFrame) and return the query."""
        writer = landings.writeStream.foreachBatch(self.apply).option("checkpointLocation", f"{self.root}/checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
