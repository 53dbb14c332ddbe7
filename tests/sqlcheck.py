"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["data_collector", "data_collector2", "hourly_aggregator", "daily_aggregator", "minute_requests"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, round(v, 6))
    if isinstance(v, decimal.Decimal):
        return (3, round(float(v), 6))
    if isinstance(v, int):
        return (3, v)
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    if isinstance(v, dict):
        return (6, str(sorted((str(k), str(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        if all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return (6, str(sorted((str(k), str(x)) for k, x in v)))
        return (7, str([_norm(x) for x in v]))
    return (8, str(v))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(r.asDict(recursive=True)[c] for c in df.columns) for r in df.collect()]
    return list(df.columns), rows


def assert_same(df, root: str, sql: str, float_tol: float = 1e-6) -> int:
    cols_s, rows_s = spark_rows(df)
    cols_d, rows_d = duckdb_rows(root, sql)
    assert cols_s == cols_d, f"columns differ: {cols_s} vs {cols_d}"
    a = sorted(tuple(_norm(v) for v in r) for r in rows_s)
    b = sorted(tuple(_norm(v) for v in r) for r in rows_d)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            for u, v in zip(x, y):
                if u[0] == 3 and v[0] == 3 and isinstance(u[1], float | int) and isinstance(v[1], float | int):
                    assert abs(u[1] - v[1]) <= float_tol * max(1.0, abs(v[1])), (x, y)
                else:
                    assert u == v, (x, y)
    return len(a)
