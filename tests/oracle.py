"""Compare a Spark result with DuckDB SQL over the same Parquet tables, ignoring row order.

Doubles are compared to ten significant digits, since the two engines sum in different orders.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["teams", "seasons", "seeds", "slots", "regular_games", "tourney_games", "backtest_template",
          "submission_template", "entries"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    return v


def rows_of(df, digits=10):
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def sql_rows(folder: str, sql: str, digits=10):
    con = duck(folder)
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, folder: str, sql: str, digits=10):
    con = duck(folder)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = Counter(tuple(_norm(v, digits) for v in r) for r in rel.fetchall())
    assert df.columns == names, (df.columns, names)
    got = rows_of(df, digits)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")
