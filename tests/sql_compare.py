"""Run reference SQL in DuckDB over a folder of tables and compare with a DataFrame."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb

TABLES = ("trip_messages", "replay_messages", "stream_progress", "taxi_zones")


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("f", float(f"{v:.12g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return v


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


def compare(df, folder: str, sql: str) -> tuple[collections.Counter, collections.Counter]:
    got = multiset(tuple(r) for r in df.collect())
    want = multiset(duckdb_rows(folder, sql))
    return got - want, want - got
