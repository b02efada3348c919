"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime

import duckdb
import numpy as np
import pandas as pd


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return round(float(v), digits)
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_canon(x, digits) for x in v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if type(v) is date:
        return datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int = 9) -> Counter:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return Counter(tuple(_canon(v, digits) for v in row) for row in pdf.itertuples(index=False, name=None))


def duckdb_result(sql: str, tables: dict[str, str]) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each table name viewing its parquet file."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def diff(got: pd.DataFrame, expected: pd.DataFrame, digits: int = 9) -> str:
    """Empty when both frames hold the same multiset of rows; else a summary."""
    if list(got.columns) != list(expected.columns):
        return f"columns differ: {list(got.columns)} vs {list(expected.columns)}"
    cols = list(got.columns)
    a, b = rows_of(got, cols, digits), rows_of(expected, cols, digits)
    if a == b:
        return ""
    extra, missing = a - b, b - a
    return (
        f"{sum(a.values())} rows vs {sum(b.values())} expected; "
        f"unexpected {list(extra.items())[:3]}; missing {list(missing.items())[:3]}"
    )
