"""Model jobs: walk-forward signals per ticker and fold, their backtest, and a pooled fit."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators import pooled, signals, walkforward
from barlytics.operators.resumed import update_predictions
from barlytics.plans.bars import feature_table, walk_forward_fold_table
from barlytics.plans.store import upsert_prices
from barlytics.schemas import DATE, TICKER
from barlytics.session import run_folder
from barlytics.sources.tables import read_prices

MODEL_SIGNALS = {"lr": "lr_signal", "rf": "rf_signal"}
BACKTEST_INPUTS = ("daily_return", "target")


def logistic_signal(spark: SparkSession, base: str) -> DataFrame:
    """Walk-forward L2 logistic regression signal for every predicted row."""
    preds = walkforward.walk_forward_predictions(walk_forward_fold_table(spark, base), models=("lr",))
    return preds.select(TICKER, DATE, "fold", "lr_signal")


def forest_signal(spark: SparkSession, base: str) -> DataFrame:
    """Walk-forward random forest signal for every predicted row."""
    preds = walkforward.walk_forward_predictions(walk_forward_fold_table(spark, base), models=("rf",))
    return preds.select(TICKER, DATE, "fold", "rf_signal")


def walk_forward_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Both walk-forward signals for every predicted row of every eligible ticker."""
    return walkforward.walk_forward_predictions(walk_forward_fold_table(spark, base))


def resumed_walk_forward(spark: SparkSession, base: str) -> DataFrame:
    """Both signals after new bars have landed: stored ones where nothing changed, and new fits elsewhere."""
    root = run_folder(spark, "walk_forward")
    update_predictions(read_prices(spark, base), root)
    return update_predictions(upsert_prices(spark, base), root).drop("history")


def model_summary(predictions: DataFrame) -> DataFrame:
    """Per ticker summary of both model signals; predictions carry BACKTEST_INPUTS."""
    backtest = signals.signal_backtest(predictions, MODEL_SIGNALS)
    summary = signals.signal_summary(backtest, MODEL_SIGNALS, count_prefix="lr")
    return summary.select(
        TICKER,
        F.col("lr_multiple").alias("lr_return"),
        F.col("rf_multiple").alias("rf_return"),
        F.col("buy_hold_multiple").alias("buy_hold_return"),
        "lr_exposure",
        "rf_exposure",
        "base_rate",
        "n_days",
        "start_date",
    )


def walk_forward_ml_run(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-sample multiples and exposures of both classifiers against buy-and-hold."""
    fold_rows = walk_forward_fold_table(spark, base)
    return model_summary(walkforward.walk_forward_predictions(fold_rows, carry=BACKTEST_INPUTS))


def fit_and_score(spark: SparkSession, base: str, split_date: date = date(2025, 1, 1)) -> DataFrame:
    """One pooled fit on rows before ``split_date``, scoring every ticker's later rows."""
    return pooled.fit_and_score(feature_table(spark, base), split_date)
