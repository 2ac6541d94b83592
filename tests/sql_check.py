"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _is_number(s: pd.Series) -> bool:
    return pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_bool_dtype(s)


def _normalise(df: pd.DataFrame, floats: set[str]) -> pd.DataFrame:
    """Comparable dtypes: UTC-naive microsecond times, exact integers, doubles, objects."""
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif _is_number(s) and c in floats:
            out[c] = s.astype("float64")
        elif _is_number(s):
            out[c] = s.astype("Int64")
        else:
            out[c] = s.astype(object).where(s.notna(), None)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    floats = {c for c in actual.columns
              if pd.api.types.is_float_dtype(actual[c]) or pd.api.types.is_float_dtype(expected[c])}
    a, e = _normalise(actual, floats), _normalise(expected, floats)
    keys = list(a.columns)
    a = a.sort_values(keys, na_position="first", kind="stable").reset_index(drop=True)
    e = e.sort_values(keys, na_position="first", kind="stable").reset_index(drop=True)
    for c in keys:
        if c in floats and a[c].dtype == "float64":
            x, y = a[c].to_numpy(), e[c].to_numpy()
            both_nan = np.isnan(x) & np.isnan(y)
            close = np.isclose(x, y, rtol=rel, atol=1e-9) | both_nan
            assert close.all(), (c, x[~close][:5], y[~close][:5])
        else:
            assert a[c].tolist() == e[c].tolist(), c
