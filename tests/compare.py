"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("deliveries", "trip_rows", "trip_rows_legacy", "arrival_log", "catalog_events", "fetch_manifest",
          "fetch_replies")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, [tuple(r) for r in cur.fetchall()]
    finally:
        con.close()


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v + 0.0
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, tuple):
            out.append((1, str(v)))
        elif isinstance(v, (int, float)):
            out.append((2, round(v, 6)))
        elif isinstance(v, dt.datetime):
            out.append((3, v.isoformat()))
        else:
            out.append((4, str(v)))
    return out


def _close(a, b, tol):
    if a == b:
        return True
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return False
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, tol: float = 1e-9, money_tol: float = 0.0):
    """Both row lists hold the same multiset of rows (floats within ``tol``).

    ``money_tol`` absorbs a 0.01 rounding difference of means at a half.
    """
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for a, b in zip(left, right):
        ok = all(
            _close(x, y, tol) or (money_tol and isinstance(x, float) and isinstance(y, float) and not math.isinf(x) and not math.isinf(y) and abs(x - y) <= money_tol + 1e-9)
            for x, y in zip(a, b)
        )
        assert ok, f"rows differ:\n spark  {a}\n duckdb {b}"
