"""Comparison helpers for the tests."""

from __future__ import annotations

import collections
import datetime
import math

import duckdb

TABLES = [
    "event_docs", "account_docs", "dictionary_items", "device_profiles",
    "device_snapshots", "sync_commits", "device_changes", "staged_profiles",
    "behaviour_rows", "legacy_actions",
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(
            f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')"
        )
    return con


def sql_rows(folder: str, sql: str):
    cur = duck(folder).execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(df, folder: str, sql: str) -> None:
    cols, rows = sql_rows(folder, sql)
    assert df.columns == cols
    got, want = bag(df.collect()), bag(rows)
    assert got == want, (
        f"only ours: {list((got - want).items())[:3]} only SQL: {list((want - got).items())[:3]}"
    )
