"""Compare a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["profiles", "friends", "access_logs", "landing_lines", "points", "initial_centroids",
          "attendees", "illness_reports", "customers", "purchases", "visit_feed", "upload_lines"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, decimal.Decimal):
        return (2, f"{v:.6f}")
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, f"{decimal.Decimal(repr(v)):.6f}")
    if isinstance(v, int):
        return (2, f"{decimal.Decimal(v):.6f}")
    if isinstance(v, dt.datetime):
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    return (5, str(v))


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def same_multiset(spark_rows, duck_rows, float_tol: float = 0.0):
    a = sorted(tuple(_norm(v) for v in r) for r in spark_rows)
    b = sorted(tuple(_norm(v) for v in r) for r in duck_rows)
    if float_tol == 0.0 or len(a) != len(b):
        return a == b
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if va == vb:
                continue
            try:
                if abs(float(va[1]) - float(vb[1])) > float_tol * max(1.0, abs(float(vb[1]))):
                    return False
            except ValueError:
                return False
    return True


def check(df, folder: str, sql: str, float_tol: float = 0.0):
    cols, expected = duck(folder, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = rows_of(df)
    assert len(got) == len(expected), (len(got), len(expected))
    assert same_multiset(got, expected, float_tol)
