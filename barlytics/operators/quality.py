"""Suspicious prices: single closes far from their neighbours', set aside before anything is measured."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.schemas import DATE, TICKER

NEIGHBOURS = 5  # closes on either side that a close is compared with
DEVIATIONS = 10  # how many times the usual distance from the median is too far
LEAST_SHARE = 0.2  # and at least this share of the median


def _median(values: Column) -> Column:
    """Median of an array; the mean of the middle two of an even number."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def with_suspicion(prices: DataFrame) -> DataFrame:
    """Add ``suspicious``: whether a close stands alone, far from the median of its neighbours.

    Only bars with a close are compared. A fall or rise that lasts moves the
    median along, so it isn't suspicious.
    """
    has_close = F.col("close").isNotNull()
    near = Window.partitionBy(TICKER, "_has_close").orderBy(DATE).rowsBetween(-NEIGHBOURS, NEIGHBOURS)
    rows = prices.repartition(TICKER).withColumn("_has_close", has_close).withColumn("_near", F.collect_list("close").over(near))
    rows = rows.withColumn("_median", _median(F.col("_near")))
    usual = _median(F.transform("_near", lambda x: F.abs(x - F.col("_median"))))
    distance = F.abs(F.col("close") - F.col("_median"))
    odd = (distance > DEVIATIONS * usual) & (distance > LEAST_SHARE * F.col("_median"))
    return rows.withColumn("suspicious", F.coalesce(has_close & odd, F.lit(False))).drop("_has_close", "_near", "_median")
