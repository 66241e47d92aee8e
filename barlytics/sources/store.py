"""Keyed tables on plain Parquet, written as numbered versions.

A table is a folder of versions ``version=000001``, ``version=000002``, ...;
a version is complete once its ``_SUCCESS`` marker exists, and readers take
the newest complete one. An upsert never writes over the version it reads: it
writes the merged rows as the next version. The merge itself is a set-based
anti join plus union, so it is idempotent: merging the same batch again gives
the same rows. A single writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlytics.schemas import TICKER

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            number = int(name[len(VERSION_PREFIX):])
            path = f"{root.rstrip('/')}/{name}"
            done = fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS"))
            found.append((number, path, done))
    return sorted(found)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version, or None."""
    complete = [path for _, path, done in _versions(spark, root) if done]
    return complete[-1] if complete else None


def write_version(df: DataFrame, root: str, sort_by: Sequence[str] = (TICKER,), clustered: bool = False) -> str:
    """Write ``df`` as the next version of the table at ``root`` and return its path.

    Rows are clustered by ticker and sorted by the key, so that files carry
    tight ticker ranges and a ticker filter skips most row groups. A
    ``clustered`` table is not shuffled again.
    """
    spark = df.sparkSession
    versions = _versions(spark, root)
    number = versions[-1][0] + 1 if versions else 1
    path = f"{root.rstrip('/')}/{VERSION_PREFIX}{number:06d}"
    cluster = [c for c in sort_by if c in df.columns][:1] or list(sort_by)[:1]
    rows = df if clustered else df.repartition(*cluster)
    rows.sortWithinPartitions(*sort_by).write.mode("errorifexists").parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.schema(schema).parquet(path)


def last_per_key(batch: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Within one batch, keep the row with the highest ``order`` value per key."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return batch.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank", order)


def merge_by_key(current: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` replace whole rows of ``current`` with the same key; others stay.

    ``batch`` must hold one row per key. Both sides are read once and shuffled
    once, by the key's first column, and the result stays clustered by it.
    """
    values = [c for c in current.columns if c not in keys]
    rows = current.withColumn("_new", F.lit(0)).unionByName(batch.select(*current.columns).withColumn("_new", F.lit(1)))
    latest = rows.repartition(keys[0]).groupBy(*keys).agg(F.max_by(F.struct(*values), "_new").alias("_row"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in current.columns])


def upsert(current: DataFrame, batch: DataFrame, keys: Sequence[str], root: str) -> DataFrame:
    """Merge ``batch`` into ``current`` by key, write the next version under ``root``, read it back."""
    merged = merge_by_key(current, batch, keys)
    path = write_version(merged, root, sort_by=keys, clustered=True)
    return current.sparkSession.read.schema(current.schema).parquet(path)
