"""Growth from returns within single downloads.

A vendor adjusts a whole download for the splits and dividends known when it
was requested, so closes are comparable within a download only. Each bar's
return is therefore taken inside one download that also holds the bar before
it, and the returns are chained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.columns import by_ticker, compounded
from barlytics.schemas import DATE, TICKER


def seamless_history(landed: DataFrame) -> DataFrame:
    """One row per ticker and day landed in ``landed`` with batch_id, daily_return and cumulative.

    Rows without a finite close above 0 are ignored, and the highest ``seq``
    wins within a download. Among the downloads that hold both a bar and the
    ticker's previous one, that with the highest ``seq`` gives the return; it is
    NULL where there is none.

    A download holds at most one ticker's calendar, so the first two steps share
    one shuffle into small groups however often a ticker was downloaded. What
    goes on to the ticker is one row per day.
    """
    close = F.col("Close")
    usable = close.isNotNull() & ~F.isnan(close) & (close > 0) & (close < float("inf"))
    rows = landed.where(usable).select(TICKER, "batch_id", F.to_date("Date").alias(DATE), close.alias("close"), "seq")
    downloads = rows.repartition(TICKER, "batch_id").groupBy(TICKER, "batch_id", DATE).agg(F.max_by("close", "seq").alias("close"), F.max("seq").alias("seq"))

    within = Window.partitionBy(TICKER, "batch_id").orderBy(DATE)
    steps = downloads.select(
        TICKER,
        DATE,
        "seq",
        F.lag(DATE).over(within).alias("since"),
        F.struct("batch_id", (F.col("close") / F.lag("close").over(within) - 1).alias("daily_return")).alias("step"),
    )
    # No download can know a later previous bar than the ticker has, so the latest one known
    # is the ticker's own previous bar if any download holds it.
    started = F.col("since").isNotNull()
    newest = F.when(started, F.struct("since", "seq"))
    days = steps.groupBy(TICKER, DATE).agg(F.max_by(F.when(started, F.struct("since", "step")), newest).alias("best"))
    joined = F.col("best.since") == F.lag(DATE).over(by_ticker())
    returns = days.withColumn("step", F.when(joined, F.col("best.step"))).select(TICKER, DATE, "step.*")
    return returns.withColumn("cumulative", compounded("daily_return"))
