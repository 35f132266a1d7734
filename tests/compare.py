"""Helpers to compare a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = [
    "taxi_services", "taxi_stands", "parishes", "towns", "roads", "voting_areas",
    "pubs", "hospitals", "films", "actors", "film_actors", "documents", "benchmark",
]


def _norm(v, digits: int):
    if isinstance(v, Row):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "is_integer") or type(v).__name__ == "Decimal":
        return round(float(v), digits)
    return v


def normalize(rows, digits: int = 6) -> list:
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=repr)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(df: DataFrame, data_dir: str, sql: str, digits: int = 6) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = normalize(df.collect(), digits)
    want = normalize(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, bad[:5]
