"""Compare a Spark result with the rows of reference SQL run in DuckDB."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("price_store", "vendor_bars", "fetch_log", "stored_metrics", "stored_results", "watchlist")


def duck_frame(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(frame: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = frame[columns].copy()
    for c in columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].dt.date
        out[c] = out[c].astype(object).where(out[c].notna(), None)
    keys = [c for c in columns if not pd.api.types.is_float_dtype(frame[c])]
    return out.sort_values(keys, key=lambda s: s.map(lambda v: (v is None, str(v)))).reset_index(drop=True)


def assert_same_rows(spark_df, sql: str, base: str, rtol: float = 1e-9, atol: float = 1e-9) -> int:
    """Assert that the Spark DataFrame and the SQL give the same rows; return the row count."""
    got = spark_df.toPandas()
    want = duck_frame(sql, base)
    columns = list(got.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    for c in columns:
        if pd.api.types.is_float_dtype(want[c]) and not pd.api.types.is_float_dtype(got[c]):
            got[c] = got[c].astype(float)
        if pd.api.types.is_float_dtype(got[c]) and not pd.api.types.is_float_dtype(want[c]):
            want[c] = want[c].astype(float)
    g = _normalise(got, columns)
    w = _normalise(want[columns], columns)
    for c in columns:
        a, b = g[c].tolist(), w[c].tolist()
        if pd.api.types.is_float_dtype(got[c]):
            an = np.array([np.nan if v is None else v for v in a], dtype=float)
            bn = np.array([np.nan if v is None else v for v in b], dtype=float)
            bad = ~np.isclose(an, bn, rtol=rtol, atol=atol, equal_nan=True)
            assert not bad.any(), (c, int(bad.sum()), g[bad].head(), w[bad].head())
        else:
            bad = [i for i, (x, y) in enumerate(zip(a, b)) if str(x) != str(y)]
            assert not bad, (c, len(bad), g.iloc[bad[:5]], w.iloc[bad[:5]])
    return len(got)
