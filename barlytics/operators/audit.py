"""Data-quality checks: landed downloads against the fetch log, and declared keys.

Both are grouped aggregates. The per-batch counts are computed before they
meet the fetch log, and the key check groups each table by its own key, so
neither collects more than one key's rows in a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_landing_audit(fetch_log: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Per logged download: landed rows, distinct rows, duplicates from replays, shortfall."""
    landed = vendor_bars.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_landed"),
        F.count_distinct("seq").alias("_distinct"),
    )
    joined = fetch_log.select("batch_id", "ticker", "status", "n_rows").join(landed, "batch_id", "left")
    landed_rows = F.coalesce("_landed", F.lit(0)).cast("long")
    distinct_rows = F.coalesce("_distinct", F.lit(0)).cast("long")
    shortfall = F.when(F.col("n_rows").isNotNull(), F.greatest(F.col("n_rows") - distinct_rows, F.lit(0)))
    return joined.select(
        "batch_id",
        "ticker",
        "status",
        "n_rows",
        landed_rows.alias("landed_rows"),
        distinct_rows.alias("distinct_rows"),
        (landed_rows - distinct_rows).alias("duplicate_rows"),
        shortfall.cast("long").alias("shortfall"),
    )


def _key_part(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    c = F.col(name)
    text = F.date_format(c, "yyyy-MM-dd") if isinstance(dtype, T.DateType) else c.cast("string")
    return F.coalesce(text, F.lit(""))


def key_violations(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Key values of one table that have a NULL part or occur in more than one row."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    bad = counts.where(any_null | (F.col("n_rows") > 1))
    return bad.select(
        F.lit(table_name).alias("table_name"),
        F.concat_ws("|", *[_key_part(df, k) for k in keys]).alias("key_text"),
        F.col("n_rows").cast("long"),
    )


def validate_keys(tables: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Union of the key violations of each (name, table, key columns)."""
    parts = [key_violations(df, name, keys) for name, df, keys in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
