"""Small helpers that the operators share: size-checked broadcasts and written intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A side of a join may be copied to every executor up to this many narrow rows (some 16 MB of ids).
BROADCAST_ROWS = 1_000_000

#: Whole texts that go to a Python worker at once. Spark's default of 10,000 takes over 60 MB more in each worker.
BATCH_TEXTS = 1000
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def short_batches(spark: SparkSession) -> None:
    """Send fewer rows to Python workers at once from now on, unless the session has a setting other than Spark's default."""
    if spark.conf.get(_BATCH) == "10000":
        spark.conf.set(_BATCH, str(BATCH_TEXTS))


def broadcast_if_small(df: DataFrame, rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if its counted ``rows`` are within the limit, else as it is."""
    return F.broadcast(df) if rows <= limit else df


def written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` below a job's own run folder and read it back: later steps survive lost executors."""
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the corpus tables, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
