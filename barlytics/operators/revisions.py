"""Landed bars as they were known at a past instant, and on one common basis of splits and dividends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.columns import nan_to_null
from barlytics.operators import metrics, series
from barlytics.schemas import DATE, RUN_DATE, TICKER
from barlytics.sources.vendor import PRICE_FIELDS


def known_closes(landed: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every close that was ever the newest known of its ticker and day, and while it was.

    Returns ticker, date, close, ``known_from`` and ``known_until`` (NULL: still),
    and ``final_close``, the newest of all landings. A row replaces those with a
    lower ``seq`` once its download has landed. Rows whose download isn't logged
    are never known, but count for ``final_close``.
    """
    day = F.to_date("Date").alias(DATE)
    rows = landed.select(TICKER, day, "batch_id", "seq", nan_to_null("Close").alias("close"))
    # Rows of one download land together; only its newest counts.
    versions = rows.groupBy(TICKER, DATE, "batch_id").agg(F.max_by(F.struct("close"), "seq").alias("bar"), F.max("seq").alias("seq"))
    versions = versions.join(fetches.select("batch_id", "landed_at"), "batch_id", "left")
    newer = Window.partitionBy(TICKER, DATE).orderBy(F.desc("seq"))
    known = versions.select(
        TICKER,
        DATE,
        F.col("bar.close").alias("close"),
        F.col("landed_at").alias("known_from"),
        F.min("landed_at").over(newer.rowsBetween(Window.unboundedPreceding, -1)).alias("known_until"),
        F.first("bar.close").over(newer).alias("final_close"),
    )
    return known.where(F.col("known_from").isNotNull() & (F.col("known_until").isNull() | (F.col("known_until") > F.col("known_from"))))


def metrics_as_known(runs: DataFrame, landed: DataFrame, fetches: DataFrame) -> DataFrame:
    """Metrics of each run (ticker, run_date) on the bars that had landed before its day.

    ``n_revised`` counts bars whose close has changed since. A run without
    bars has counts of 0 and no metrics.
    """
    day = F.col(RUN_DATE).cast("timestamp_ntz")
    asked = runs.select(TICKER, RUN_DATE)
    seen = asked.join(known_closes(landed, fetches), TICKER).where((F.col("known_from") < day) & (F.col("known_until").isNull() | (F.col("known_until") >= day)))
    # Each run has a series of its own, like a ticker.
    bars = series.return_series(seen.select(F.struct(TICKER, RUN_DATE).alias(TICKER), DATE, "close", "final_close"))
    measured = bars.groupBy(TICKER).agg(
        *metrics.metric_columns(bars),
        F.count(F.lit(1)).alias("n_bars"),
        F.max(DATE).alias("latest_date"),
        F.count_if(~F.col("close").eqNullSafe(F.col("final_close"))).alias("n_revised"),
    )
    measured = measured.select(f"{TICKER}.*", *[c for c in measured.columns if c != TICKER])
    return asked.join(measured, [TICKER, RUN_DATE], "left").select(
        TICKER,
        RUN_DATE,
        F.coalesce("n_bars", F.lit(0)).alias("n_bars"),
        "latest_date",
        "total_return",
        F.col("volatility").alias("daily_volatility"),
        "sharpe_ratio",
        "max_drawdown",
        F.coalesce("n_revised", F.lit(0)).alias("n_revised"),
    )


def adjusted_history(landed: DataFrame, fetches: DataFrame) -> DataFrame:
    """The newest landed bar of each ticker and day, adjusted for the splits and dividends that its download didn't know.

    A download allows for events before the day it was requested. A split
    divides earlier prices and multiplies volumes. A dividend lowers earlier
    prices by its share of the close before it, as the same download gives it.
    A ticker's newest bar stays as landed.
    """
    close = F.col("Close")
    valid = (close > 0) & ~F.isnan(close) & (close < float("inf"))
    rows = landed.join(fetches.select("batch_id", F.to_date("requested_at").alias("requested")), "batch_id").withColumn(DATE, F.to_date("Date"))
    values = [*(src for src, _ in PRICE_FIELDS), "Volume", "Dividends", "Splits", "requested"]
    downloads = rows.groupBy(TICKER, "batch_id", DATE).agg(
        F.max_by(F.struct(*values), "seq").alias("bar"), F.max("seq").alias("seq"), F.max_by("Close", F.when(valid, F.col("seq"))).alias("close")
    )
    earlier = Window.partitionBy(TICKER, "batch_id").orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
    downloads = downloads.withColumn("before", F.last("close", ignorenulls=True).over(earlier))
    newest = downloads.groupBy(TICKER, DATE).agg(F.max_by(F.struct("bar.*", "before"), "seq").alias("bar")).select(TICKER, DATE, "bar.*")

    split, paid = F.col("Splits"), F.col("Dividends")
    base = F.coalesce("before", "Close")
    splits = F.when((split > 0) & ~F.isnan(split), split).otherwise(1.0)
    left = F.when((paid > 0) & ~F.isnan(paid) & (base > paid) & ~F.isnan(base) & (base < float("inf")), 1 - paid / base).otherwise(1.0)
    # A bar takes the product of all events from a day on, so both run through one series, the latest first.
    event = F.struct(F.col(DATE).alias("day"), F.lit(0).alias("asks"), (left / splits).alias("price"), splits.alias("shares"))
    asked = F.struct(F.greatest(F.date_add(DATE, 1), "requested").alias("day"), F.lit(1).alias("asks"), F.lit(1.0).alias("price"), F.lit(1.0).alias("shares"))
    happened = (splits != 1) | (left != 1)
    entries = newest.select("*", F.explode(F.when(happened, F.array(event, asked)).otherwise(F.array(asked))).alias("at"))
    since = Window.partitionBy(TICKER).orderBy(F.desc("at.day"), "at.asks").rowsBetween(Window.unboundedPreceding, 0)
    entries = entries.withColumns({"price_factor": F.product("at.price").over(since), "share_factor": F.product("at.shares").over(since)})
    return entries.where("at.asks = 1").select(
        TICKER,
        DATE,
        *((nan_to_null(src) * F.col("price_factor")).alias(name) for src, name in PRICE_FIELDS),
        (F.col("Volume") * F.col("share_factor")).alias("volume"),
    )
