"""Comparing a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "web_clicks",
    "web_orders",
    "web_payments",
    "topic_messages",
    "changelog_records",
    "metric_samples",
    "otlp_points",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def _key(r):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in r)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def same_rows(got: list[tuple], want: list[tuple]) -> bool:
    return len(got) == len(want) and all(
        len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)) for g, w in zip(got, want)
    )


def assert_matches_sql(df, folder: str, sql: str, ordered: bool = False) -> None:
    got = normalise(df.collect())
    want = normalise(duck(folder).sql(sql).fetchall())
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    if not same_rows(got, want):
        only_got = [r for r in got if r not in set(want)][:5]
        only_want = [r for r in want if r not in set(got)][:5]
        raise AssertionError(f"rows differ; only in Spark: {only_got}; only in SQL: {only_want}")
