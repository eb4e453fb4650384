"""Comparing a Spark result with a reference result as multisets of rows.

Used by the test suite: values are normalised (dates as ISO text, doubles
to a fixed number of significant digits, NaN as NULL) and both sides are
sorted before comparison, since row order is not part of a table's value.
"""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

RAW_VIEWS = ("review_rows", "product_catalog", "review_feed")


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.{digits}g}")
    if isinstance(value, (datetime.datetime, pd.Timestamp)):
        return pd.Timestamp(value).tz_localize(None).isoformat() if pd.Timestamp(value).tzinfo else pd.Timestamp(value).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def normalised_rows(rows, digits: int = 9) -> list[tuple]:
    """Rows with comparable values, sorted so that order does not matter."""
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df: DataFrame, digits: int = 9) -> list[tuple]:
    """A DataFrame's rows, normalised and sorted."""
    return normalised_rows([tuple(r) for r in df.collect()], digits)


def duckdb_rows(sql: str, data_dir: str, digits: int = 9) -> tuple[list[str], list[tuple]]:
    """Column names and normalised rows of SQL run in DuckDB over a folder's raw tables."""
    con = duckdb.connect()
    for view in RAW_VIEWS:
        con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{data_dir}/{view}.parquet')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    rows = [tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in row) for row in result.fetchall()]
    return names, normalised_rows(rows, digits)


def first_difference(left: list[tuple], right: list[tuple]) -> str | None:
    """A short description of how two sorted row lists differ, or None if equal."""
    if left == right:
        return None
    left_set, right_set = set(left), set(right)
    only_left = [r for r in left if r not in right_set][:5]
    only_right = [r for r in right if r not in left_set][:5]
    return f"{len(left)} vs {len(right)} rows; only left {only_left}; only right {only_right}"
