"""Readers for the stored and landed tables, each with its declared schema.

A table lives at ``<base>/<name>.parquet`` (a file or a folder of files).
Reading with a declared schema keeps the plan's columns fixed whatever the
writer added, and lets Catalyst prune unused columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barlytics import schemas


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # Parquet readers treat every column as nullable; the key constraints are
    # checked by validate_keys rather than trusted from the file.
    return spark.read.schema(_nullable(schema)).parquet(path)


def read_prices(spark: SparkSession, base: str, name: str = "price_store") -> DataFrame:
    return read_parquet(spark, table_path(base, name), schemas.PRICES)


def read_metrics(spark: SparkSession, base: str, name: str = "stored_metrics") -> DataFrame:
    return read_parquet(spark, table_path(base, name), schemas.METRICS)


def read_results(spark: SparkSession, base: str, name: str = "stored_results") -> DataFrame:
    return read_parquet(spark, table_path(base, name), schemas.RESULTS)


def read_vendor_bars(spark: SparkSession, base: str, name: str = "vendor_bars") -> DataFrame:
    return read_parquet(spark, table_path(base, name), schemas.VENDOR_BARS)


def read_fetch_log(spark: SparkSession, base: str, name: str = "fetch_log") -> DataFrame:
    return read_parquet(spark, table_path(base, name), schemas.FETCH_LOG)


def read_watchlist(spark: SparkSession, base: str, name: str = "watchlist") -> DataFrame:
    return read_parquet(spark, table_path(base, name), schemas.WATCHLIST)
