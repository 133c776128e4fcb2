"""Multiset comparison of a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb


def _norm(v):
    if isinstance(v, Decimal):
        return ("dec", v.normalize() if v == v else str(v))
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(tables_dir: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    for p in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for row in rel.fetchall():
        d = dict(zip(names, row))
        out[tuple(_norm(d[c]) for c in columns)] += 1
    return out


def spark_rows(df, columns: list[str]) -> Counter:
    out = Counter()
    for row in df.select(*columns).collect():
        d = row.asDict(recursive=False)
        out[tuple(_norm(d[c]) for c in columns)] += 1
    return out


def assert_same(df, tables_dir: str, sql: str, columns: list[str] | None = None) -> None:
    cols = columns or df.columns
    got = spark_rows(df, cols)
    want = duckdb_rows(tables_dir, sql, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
