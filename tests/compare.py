"""Exact multiset comparison of Spark rows with DuckDB rows.

Rows are compared as collected Python values, so NaN and null stay apart.
Floats match within a relative 1e-9, timestamps as UTC instants, decimals
as floats.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("transaction_records", "customer_records", "transaction_messages")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float) and math.isnan(v):
        return (1, "")
    if isinstance(v, bool):
        return (2, str(int(v)))
    if isinstance(v, (int, float)):
        return (3, f"{float(v):.9e}" if math.isfinite(float(v)) else str(v))
    return (4, str(v))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual_rows, expected_rows, columns=None, ordered=False) -> None:
    actual = [tuple(_norm(v) for v in r) for r in actual_rows]
    expected = [tuple(_norm(v) for v in r) for r in expected_rows]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=lambda r: tuple(_key(v) for v in r))
        expected = sorted(expected, key=lambda r: tuple(_key(v) for v in r))
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {len(a)} columns, expected {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            name = columns[j] if columns else j
            assert _same(x, y), f"row {i} column {name}: {x!r} != {y!r}\n  actual {a}\n  expected {e}"


def assert_matches_sql(df, sql: str, data_dir: str, ordered: bool = False) -> None:
    con = duck(data_dir)
    cur = con.execute(sql)
    expected_cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert df.columns == expected_cols, f"columns {df.columns} != {expected_cols}"
    assert_same_rows(df.collect(), expected, df.columns, ordered=ordered)
