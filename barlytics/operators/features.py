"""Model features and the next-day direction label.

Six features per bar: the 50- and 200-row means over the close, the 5- and
10-row momentum, the 10-row volatility of daily returns and the change in
volume. The label says whether the next bar closes strictly higher. All are
computed on the full series before any row is dropped, so a dropped row never
shifts another row's features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.columns import by_ticker, carried_forward, change, full_frame_stddev, ratio
from barlytics.operators.crossover import with_moving_averages
from barlytics.schemas import DATE, FEATURES, TICKER

MOMENTUM_SHORT = 5  # rows in the short momentum
MOMENTUM_LONG = 10  # rows in the long momentum
VOLATILITY_ROWS = 10  # rows in the rolling volatility


def with_ma_ratios(bars: DataFrame) -> DataFrame:
    """Add ma50_ratio and ma200_ratio: each moving average divided by the close."""
    if "sma_200" not in bars.columns:
        bars = with_moving_averages(bars)
    return bars.withColumn("ma50_ratio", ratio("sma_50", "close")).withColumn(
        "ma200_ratio", ratio("sma_200", "close")
    )


def with_momentum(bars: DataFrame) -> DataFrame:
    """Add momentum_5 and momentum_10 over the carried-forward close."""
    w = by_ticker()
    return (
        bars.withColumn("_close_carried", carried_forward("close"))
        .withColumn("momentum_5", change(F.col("_close_carried"), F.lag("_close_carried", MOMENTUM_SHORT).over(w)))
        .withColumn("momentum_10", change(F.col("_close_carried"), F.lag("_close_carried", MOMENTUM_LONG).over(w)))
        .drop("_close_carried")
    )


def with_rolling_volatility(bars: DataFrame, returns: str = "daily_return") -> DataFrame:
    """Add volatility_10: sample deviation of the last 10 returns, when all 10 exist."""
    return bars.withColumn("volatility_10", full_frame_stddev(returns, VOLATILITY_ROWS))


def with_volume_change(bars: DataFrame) -> DataFrame:
    """Add volume_change over the carried-forward volume; a zero volume blanks the next change."""
    return (
        bars.withColumn("_volume_carried", carried_forward("volume"))
        .withColumn(
            "volume_change",
            change(F.col("_volume_carried").cast("double"), F.lag("_volume_carried").over(by_ticker()).cast("double")),
        )
        .drop("_volume_carried")
    )


def with_next_day_label(bars: DataFrame) -> DataFrame:
    """Add target (1 if the next close is strictly higher, else 0) and _has_next."""
    w = by_ticker()
    next_close = F.lead("close").over(w)
    return bars.withColumn("target", F.when(next_close > F.col("close"), 1).otherwise(0).cast("int")).withColumn(
        "_has_next", F.lead(DATE).over(w).isNotNull()
    )


def next_day_label(bars: DataFrame) -> DataFrame:
    """One row per bar except each ticker's last, with the next-day label."""
    return with_next_day_label(bars).where("_has_next").select(TICKER, DATE, "target")


def with_features(series: DataFrame) -> DataFrame:
    """All six features and the label on bars that already carry daily_return."""
    return with_next_day_label(
        with_volume_change(with_rolling_volatility(with_momentum(with_ma_ratios(series))))
    )


def usable_row(bars: DataFrame) -> F.Column:
    """True on bars that are not their ticker's last and have every input and feature.

    The check covers open, high, low, close and volume too, so a bar with a
    missing open is not usable although no feature reads it.
    """
    required = ["open", "high", "low", "close", "volume", "daily_return", *FEATURES]
    complete = F.col("_has_next")
    for c in required:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return complete


def feature_table(series: DataFrame) -> DataFrame:
    """Usable model rows: six features and the label, computed on the full series first."""
    rows = with_features(series)
    return rows.where(usable_row(rows)).select(TICKER, DATE, "daily_return", *FEATURES, "target")
