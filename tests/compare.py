"""Row-multiset comparison of a Spark result with DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``<name>.parquet`` of ``table_dir`` as view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(table_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{table_dir}/{f}')")
    return con


def norm(v):
    """A comparable, hashable form of one value (floats rounded, times as text, lists as tuples)."""
    if v is None:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else round(float(v), 6)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, columns: list[str]) -> list[tuple]:
    rows = df.select(*columns).collect()
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Assert the DataFrame holds exactly the SQL result's rows (on the SQL's columns); returns the count."""
    cols, expected = sql_rows(con, sql)
    missing = [c for c in cols if c not in df.columns]
    assert not missing, f"columns missing from the result: {missing}"
    got = spark_rows(df, cols)
    if got != expected:
        extra = sorted(set(got) - set(expected), key=repr)[:5]
        lost = sorted(set(expected) - set(got), key=repr)[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; unexpected {extra}; missing {lost}")
    return len(got)
