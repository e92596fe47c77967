"""Comparing Spark results with DuckDB over the same parquet tables."""

from __future__ import annotations

import glob
import os
from datetime import date

import duckdb
import pandas as pd


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every parquet table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for column in df.columns:
        kind = str(df[column].dtype)
        values = df[column].dropna()
        if kind == "object" and len(values) and isinstance(values.iloc[0], date):
            df[column] = pd.to_datetime(df[column]).astype("datetime64[us]")
        elif kind == "object" and len(values) and not isinstance(values.iloc[0], str):
            df[column] = df[column].apply(lambda v: None if v is None else [int(x) for x in v])
            df[column] = df[column].apply(lambda v: None if v is None else tuple(v))
        elif kind in ("Int32", "Int64", "int32", "int64", "Float64", "float32"):
            df[column] = df[column].astype("float64")
        elif kind == "boolean":
            df[column] = df[column].astype(bool)
        elif "datetime" in kind:
            if getattr(df[column].dt, "tz", None) is not None:
                df[column] = df[column].dt.tz_convert("UTC").dt.tz_localize(None)
            df[column] = df[column].astype("datetime64[us]")
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Same columns in the same order and the same multiset of rows."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    pd.testing.assert_frame_equal(_normalise(actual), _normalise(expected), check_dtype=False)
