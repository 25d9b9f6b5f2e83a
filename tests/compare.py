"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["fare_taps", "tap_pages", "fetch_runs", "device_registry", "card_accounts"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, tables_dir: str, sql: str) -> int:
    cols, expected = duckdb_rows(tables_dir, sql)
    got = [tuple(r) for r in df.select(*cols).collect()]
    a, b = normalise(got), normalise(expected)
    if a != b:
        missing = list((b - a).elements())[:5]
        extra = list((a - b).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs reference {len(expected)}\nmissing {missing}\nextra {extra}"
        )
    return len(got)
