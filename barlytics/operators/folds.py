"""Walk-forward folds over the feature table.

Feature rows are numbered per ticker in date order (``row_idx``, from 0, with
no gaps where rows were dropped). From row ``initial_train`` on, the rows form
test blocks of ``retrain_every`` rows; fold ``k`` is trained on every row
before its first row, so training sets expand and never see a test row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.columns import ratio
from barlytics.schemas import DATE, FEATURES, TICKER

INITIAL_TRAIN = 500  # feature rows before the first prediction
RETRAIN_EVERY = 10  # rows in each test block


def _by_row():
    return Window.partitionBy(TICKER).orderBy("row_idx")


def walk_forward_folds(features: DataFrame, initial_train: int = INITIAL_TRAIN, retrain_every: int = RETRAIN_EVERY) -> DataFrame:
    """Add row_idx and fold (NULL before ``initial_train``) to the feature rows."""
    numbered = features.withColumn("row_idx", (F.row_number().over(Window.partitionBy(TICKER).orderBy(DATE)) - 1).cast("long"))
    fold = F.when(
        F.col("row_idx") >= initial_train,
        F.floor((F.col("row_idx") - initial_train) / retrain_every),
    ).cast("long")
    return numbered.withColumn("fold", fold)


def eligible_tickers(folds: DataFrame, initial_train: int = INITIAL_TRAIN) -> DataFrame:
    """Tickers with more than ``initial_train`` feature rows, with that count."""
    counts = folds.groupBy(TICKER).agg(F.count(F.lit(1)).alias("n_feature_rows"))
    return counts.where(F.col("n_feature_rows") > initial_train)


def predicted_rows(folds: DataFrame) -> DataFrame:
    """Feature rows that belong to a fold, i.e. the rows that get a prediction."""
    return folds.where(F.col("fold").isNotNull())


def ml_start_dates(folds: DataFrame, initial_train: int = INITIAL_TRAIN) -> DataFrame:
    """Each eligible ticker's first predicted date and its number of predicted rows."""
    return predicted_rows(folds).groupBy(TICKER).agg(
        F.min(DATE).alias("start_date"),
        F.count(F.lit(1)).alias("n_predicted"),
    )


def base_rate(folds: DataFrame) -> DataFrame:
    """Share of predicted rows followed by an up day, per eligible ticker."""
    return predicted_rows(folds).groupBy(TICKER).agg(F.avg("target").alias("base_rate"))


def fold_training_sets(folds: DataFrame, initial_train: int = INITIAL_TRAIN, retrain_every: int = RETRAIN_EVERY) -> DataFrame:
    """One row per ticker and fold: the expanding training range and the test block."""
    w = _by_row()
    marked = folds.withColumn("_prev_date", F.lag(DATE).over(w)).withColumn(
        "_first_date", F.min(DATE).over(Window.partitionBy(TICKER))
    )
    blocks = predicted_rows(marked).groupBy(TICKER, "fold").agg(
        F.min("row_idx").alias("_start"),
        F.min_by("_prev_date", "row_idx").alias("train_last_date"),
        F.first("_first_date").alias("train_first_date"),
        F.count(F.lit(1)).alias("test_rows"),
        F.min(DATE).alias("test_first_date"),
        F.max(DATE).alias("test_last_date"),
    )
    return blocks.select(
        TICKER,
        "fold",
        F.col("_start").alias("train_rows"),
        "train_first_date",
        "train_last_date",
        "test_rows",
        "test_first_date",
        "test_last_date",
    )


def fold_scaling(folds: DataFrame, initial_train: int = INITIAL_TRAIN, retrain_every: int = RETRAIN_EVERY) -> DataFrame:
    """z-score each predicted row's features with its fold's training statistics only.

    Statistics are running aggregates over the rows strictly before each row;
    read at the fold's first row they cover exactly the training set, and are
    then carried over the rest of the block. A deviation of 0 becomes 1.
    """
    w = _by_row()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = (F.col("fold").isNotNull()) & ((F.col("row_idx") - initial_train) % retrain_every == 0)
    out = folds
    for x in FEATURES:
        mean_at_start = F.when(starts, F.avg(x).over(before))
        sd_at_start = F.when(starts, F.stddev_pop(x).over(before))
        out = out.withColumn(f"_m_{x}", mean_at_start).withColumn(f"_s_{x}", sd_at_start)
    for x in FEATURES:
        m = F.last(f"_m_{x}", ignorenulls=True).over(upto)
        s = F.last(f"_s_{x}", ignorenulls=True).over(upto)
        s = F.when(s == 0, F.lit(1.0)).otherwise(s)
        out = out.withColumn(f"z_{x}", ratio(F.col(x) - m, s))
    return predicted_rows(out).select(TICKER, DATE, "fold", *[f"z_{x}" for x in FEATURES])
