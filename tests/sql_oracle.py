"""Runs a SQL statement over the Parquet tables of a folder with DuckDB and compares rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["deal_feed", "deal_book", "filter_presets", "deal_lookups"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _order(row):
    return tuple((x is None, str(x)) for x in row)


def sql_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_order)


def frame_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_order)


def assert_same(df, tables_dir: str, sql: str) -> None:
    got_cols, got = frame_rows(df)
    want_cols, want = sql_rows(tables_dir, sql)
    assert got_cols == want_cols
    assert len(got) == len(want)
    assert got == want
