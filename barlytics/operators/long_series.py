"""Return, growth and drawdown of series that are too long for one task.

A ticker's history is cut into segments that follow each other, and each task
works on one of them. Little rows sum the segments up: the last close, the
growth across the segment, and its highest and lowest point. Run through in
order, they say what every segment starts from, so the values equal those of
``return_series`` up to rounding, wherever the cuts lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.columns import change, ratio
from barlytics.schemas import DATE, TICKER

SEGMENT = "_segment"
PARTS = [TICKER, SEGMENT]


def _beside(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """Every row with what its segment starts from; missing tickers and dates match each other."""
    keyed = starts.withColumnsRenamed({c: f"{c}_start" for c in PARTS})
    same = [F.col(c).eqNullSafe(F.col(f"{c}_start")) for c in PARTS]
    return rows.join(keyed, same).drop(*(f"{c}_start" for c in PARTS))


def return_series_in_segments(bars: DataFrame, segment: Column | None = None) -> DataFrame:
    """Bars with daily_return, cumulative and drawdown, each segment of a ticker being the work of one task.

    ``segment`` must never fall as the date rises; by default it is the bar's
    year. Only one row per ticker and segment is ever ordered by itself.
    """
    rows = bars.withColumn(SEGMENT, F.year(DATE) if segment is None else segment)
    inside = Window.partitionBy(*PARTS).orderBy(DATE)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(TICKER).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)

    known_date = F.when(F.col("close").isNotNull(), F.col(DATE))
    closes = rows.groupBy(*PARTS).agg(F.max_by("close", known_date).alias("_close"))
    closes = closes.select(*PARTS, F.last("_close", ignorenulls=True).over(earlier).alias("_close_before"))
    carried = F.coalesce(F.last("close", ignorenulls=True).over(so_far), "_close_before")
    previous = F.coalesce(F.lag("_carried").over(inside), "_close_before")
    multiple = F.lit(1.0) + F.col("daily_return")
    local = (
        _beside(rows, closes)
        .withColumn("_carried", carried)
        .withColumn("daily_return", change("_carried", previous))
        .withColumn("_growth", F.when(F.col("daily_return").isNotNull(), F.product(multiple).over(so_far)))
    )

    # A fall below zero turns highest and lowest around, so both go along.
    before = F.col("_growth_before")
    highest = lambda high, low: F.greatest(before * high, before * low)
    sums = local.groupBy(*PARTS).agg(F.product(multiple).alias("_product"), F.max("_growth").alias("_high"), F.min("_growth").alias("_low"))
    starts = (
        sums.withColumn("_growth_before", F.coalesce(F.product("_product").over(earlier), F.lit(1.0)))
        .withColumn("_peak_before", F.max(highest(F.col("_high"), F.col("_low"))).over(earlier))
        .select(*PARTS, "_growth_before", "_peak_before")
    )
    peak = F.greatest("_peak_before", highest(F.max("_growth").over(so_far), F.min("_growth").over(so_far)))
    return (
        _beside(local, starts)
        .withColumn("cumulative", before * F.col("_growth"))
        .withColumn("_peak", peak)
        .withColumn("drawdown", ratio(F.col("cumulative") - F.col("_peak"), "_peak"))
        .select(*bars.columns, "daily_return", "cumulative", "drawdown")
    )
