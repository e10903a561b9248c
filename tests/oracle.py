"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("campaigns", "campaign_csv_lines", "text_lines", "cover_train", "cover_test")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.12g}") + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if digits is not None else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def spark_rows(df, digits=9):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def duck_rows(con, sql, digits=9):
    return [tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(df, sql, tables_dir, ordered=False, digits=9):
    got = spark_rows(df, digits)
    con = duck(tables_dir)
    want = duck_rows(con, sql, digits)
    cols = [d[0] for d in con.execute(sql).description]
    assert list(df.columns) == cols, (df.columns, cols)
    if ordered:
        assert got == want
    else:
        g, w = Counter(got), Counter(want)
        missing = list((w - g).items())[:5]
        extra = list((g - w).items())[:5]
        assert g == w, f"missing {missing} extra {extra} (got {len(got)} want {len(want)})"
