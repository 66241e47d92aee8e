"""Monthly weights of the least risky portfolio, from the returns of the year before each month."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.operators.series import with_daily_return
from barlytics.schemas import DATE, TICKER

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOOK_BACK = 252  # benchmark days before a month that its weights are taken from
LEAST_RETURNS = 240  # days of them on which a stock must have a return
SHRINK = 0.5  # covariances between stocks count this much, as they are the least certain
TOLERANCE = 1e-9


def least_risk(c: np.ndarray) -> np.ndarray:
    """Weights from 0 that sum to 1 and minimise w'Cw.

    They are those of the x from 0 that minimises x'Cx / 2 - sum(x), scaled to a
    sum of 1. Stocks are improved one after the other until the risk is proven
    to be within TOLERANCE of the least.
    """
    x = 1 / np.diag(c)
    product = c @ x
    while True:
        w = x / x.sum()
        slope = c @ w
        risk = w @ slope
        if 2 * (risk - slope.min()) <= TOLERANCE * risk:
            return w
        for i in range(len(x)):
            new = max(0.0, x[i] + (1 - product[i]) / c[i, i])
            if new != x[i]:
                product += (new - x[i]) * c[i]
                x[i] = new


def least_risk_of_many(factors: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Weights as in ``least_risk`` for C = FF' + diag(own), without building C.

    ``factors`` (F) has a row per stock and ``own`` is above 0. With u = F'x, the x
    sought is max(0, 1 - Fu) / own, and u minimises |u|^2 / 2 + own * x^2 / 2
    summed over the stocks. Newton steps find it, with one unknown per column of F.
    """
    u = np.zeros(factors.shape[1])
    free = np.ones(len(own))
    value = np.sum(free * free / own) / 2
    while True:
        x = free / own
        w = x / x.sum()
        slope = factors @ (w @ factors) + own * w
        risk = w @ slope
        if 2 * (risk - slope.min()) <= TOLERANCE * risk:
            return w
        held = free > 0
        f = factors[held]
        gradient = u - x[held] @ f
        step = np.linalg.solve(np.eye(len(u)) + f.T @ (f / own[held, None]), gradient)
        t = 1.0
        while True:
            after = u - t * step
            free = np.maximum(0.0, 1 - factors @ after)
            new = (after @ after + np.sum(free * free / own)) / 2
            if free.any() and new <= value - 1e-4 * t * (gradient @ step) + 1e-13 * value:
                break
            t /= 2
        u, value = after, new


def shrunk_weights(returns: np.ndarray) -> np.ndarray:
    """Least risky weights of stocks, one row of daily returns each, with covariances counting SHRINK."""
    stocks, days = returns.shape
    if stocks <= days:
        c = np.atleast_2d(np.cov(returns))
        return least_risk(SHRINK * c + (1 - SHRINK) * np.diag(np.diag(c)))
    centred = returns - returns.mean(axis=1, keepdims=True)
    variance = np.einsum("ij,ij->i", centred, centred) / (days - 1)
    # Weights stay the same if all returns are scaled; a typical variance of 1 suits the solver.
    scale = variance.mean()
    centred *= np.sqrt(SHRINK / (days - 1) / scale)
    return least_risk_of_many(centred, (1 - SHRINK) * variance / scale)


def least_risk_portfolio(prices: DataFrame, stocks: DataFrame, benchmark: str) -> DataFrame:
    """Per month and stock: its weight, and what it returned in that month.

    A month's solver gets one row of LOOK_BACK returns per stock of ``stocks``
    (ticker), and its memory grows with their number, not with its square.
    Months are solved side by side. A month needs LOOK_BACK earlier days of the
    benchmark, and a stock LEAST_RETURNS returns on them.
    """
    returns = with_daily_return(prices.join(stocks.select(TICKER).distinct(), TICKER, "left_semi"))
    returns = returns.where(F.col("daily_return").isNotNull()).select(TICKER, DATE, "daily_return")
    of = F.trunc(DATE, "month")

    # The benchmark's days are one row per trading day, whatever the number of tickers.
    days = prices.where(F.col(TICKER) == benchmark).select(DATE).distinct()
    numbered = days.withColumn("number", F.row_number().over(Window.orderBy(DATE)))
    months = numbered.groupBy(of.alias("month")).agg(F.min("number").alias("first")).where(F.col("first") > LOOK_BACK)

    # Each stock's returns by the benchmark's day number, with NULL on days without one.
    on_days = returns.join(F.broadcast(numbered), DATE)
    gap = F.col("number") - F.lag("number", 1, 0).over(Window.partitionBy(TICKER).orderBy("number")) - 1
    gap = F.when(gap >= 0, gap).otherwise(F.raise_error(F.lit("a ticker has two bars on one day")).cast("int"))
    up_to_day = F.concat(F.array_repeat(F.lit(None).cast("double"), gap), F.array("daily_return"))
    pieces = on_days.select(TICKER, F.struct("number", up_to_day.alias("returns")).alias("piece"))
    series = pieces.groupBy(TICKER).agg(F.flatten(F.sort_array(F.collect_list("piece"))["returns"]).alias("series"))
    looked_back = F.slice("series", F.col("first") - LOOK_BACK, LOOK_BACK)
    windows = series.crossJoin(F.broadcast(months)).select("month", TICKER, looked_back.alias("returns"))
    windows = windows.where(F.size(F.array_compact("returns")) >= LEAST_RETURNS)

    def weights(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(TICKER)
        table = np.full((len(rows), LOOK_BACK), np.nan)
        for line, known in zip(table, rows["returns"]):
            line[: len(known)] = known
        missing = np.isnan(table)
        table[missing] = 0.0
        part = (LOOK_BACK - missing.sum(axis=1) >= LEAST_RETURNS) & (table.max(axis=1) > table.min(axis=1))
        out = rows.loc[part, ["month", TICKER]].assign(weight=0.0)
        if len(out):
            out["weight"] = shrunk_weights(table[part])
        return out

    chosen = windows.groupBy("month").applyInPandas(weights, "month date, ticker string, weight double")
    earned = returns.groupBy(of.alias("month"), TICKER).agg((F.product(1 + F.col("daily_return")) - 1).alias("month_return"))
    return chosen.join(earned, ["month", TICKER], "left")
