"""One pooled fit of the scaler and both classifiers with Spark MLlib.

Where one model serves every ticker, the training table is large and MLlib
fits it as a distributed job. Features are z-scored with the training rows'
mean and population deviation (a deviation of 0 becomes 1), computed as one
aggregate row that both sides read through a scalar subquery. The logistic objective is the
summed log-loss plus half the squared weights, which MLlib states as its mean
log-loss with ``regParam = 1 / n``, unstandardised. The forest takes 2 of the
6 features per split (``"sqrt"`` would round up to 3).
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.columns import as_date, ratio
from barlytics.schemas import DATE, FEATURES, TICKER


def _scaled(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """z-scored features as one vector column; ``stats`` is the one-row training aggregate.

    The statistics enter as one scalar subquery, so no row of ``rows`` is
    joined to anything.
    """
    s = stats.select(F.struct(*stats.columns)).scalar()
    out = rows
    for x in FEATURES:
        sd = s.getField(f"_s_{x}")
        sd = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
        out = out.withColumn(f"z_{x}", ratio(F.col(x) - s.getField(f"_m_{x}"), sd))
    return VectorAssembler(inputCols=[f"z_{x}" for x in FEATURES], outputCol="features").transform(out)


def fit_and_score(features: DataFrame, split_date: date, seed: int = 42, n_trees: int = 100, max_depth: int = 3, max_bins: int = 4096) -> DataFrame:
    """Fit on feature rows dated before ``split_date``; score the rows on or after it.

    The forest is fitted on all executors at once, which needs binned features:
    it tries up to ``max_bins`` - 1 thresholds per feature.
    """
    split = as_date(split_date)
    train = features.where(F.col(DATE) < split)
    score = features.where(F.col(DATE) >= split)
    stat_cols = []
    for x in FEATURES:
        stat_cols += [F.avg(x).alias(f"_m_{x}"), F.stddev_pop(x).alias(f"_s_{x}")]
    stats = train.agg(*stat_cols, F.count(F.lit(1)).alias("_n"))
    n_train = stats.select("_n").first()[0]
    train_v = _scaled(train, stats.drop("_n")).select("features", F.col("target").cast("double").alias("label")).cache()
    score_v = _scaled(score, stats.drop("_n"))
    logistic = LogisticRegression(
        regParam=1.0 / max(n_train, 1), elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12
    ).fit(train_v)
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="2", maxBins=max_bins, impurity="gini", seed=seed, subsamplingRate=1.0, bootstrap=True
    ).fit(train_v)
    scored = logistic.transform(score_v).select(TICKER, DATE, "features", F.col("prediction").cast("int").alias("lr_signal"))
    scored = forest.transform(scored).select(TICKER, DATE, "lr_signal", F.col("prediction").cast("int").alias("rf_signal"))
    train_v.unpersist()
    return scored
