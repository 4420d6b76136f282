"""Run DuckDB check SQL in DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            fa, fb = float(a), float(b)
            if math.isnan(fa) or math.isnan(fb):
                return math.isnan(fa) and math.isnan(fb)
            return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
        return False
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, data_dir: str, sql: str, tol: float = 1e-6):
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck(data_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    s_sorted = sorted(s_rows, key=lambda r: _key(_norm(r)))
    d_sorted = sorted(d_rows, key=lambda r: _key(_norm(r)))
    for a, b in zip(s_sorted, d_sorted):
        assert all(_close(x, y, tol) for x, y in zip(a, b)), f"row differs:\n spark {a}\n duck  {b}"
