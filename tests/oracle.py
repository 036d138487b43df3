"""Compares a Spark result with the same result stated in SQL and run on DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("doc_lines", "freq_lines", "basket_lines", "reviews", "stations", "readings")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(base_dir: str, sql: str) -> list[tuple]:
    con = duck(base_dir)
    out = con.execute(sql).fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in out), key=repr)


def assert_matches_sql(df, base_dir: str, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_sql(base_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"first differences: {diff[:5]}"
