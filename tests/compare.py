"""Row-multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

FEEDS = ["ratings_feed", "movies_feed", "tags_feed", "file_arrivals"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(v)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same_rows(df, con, sql: str, digits: int = 9, ordered: bool = False):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if ordered:
        g = [tuple(_norm(v, digits) for v in r) for r in got]
        w = [tuple(_norm(v, digits) for v in r) for r in want]
        assert g == w, f"ordered rows differ:\n got {g[:10]}\nwant {w[:10]}"
        return
    g, w = normalise(got, digits), normalise(want, digits)
    if g != w:
        extra = list((g - w).items())[:5]
        missing = list((w - g).items())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(want)}; "
                             f"unexpected {extra}; missing {missing}")


def duck_columns(con, sql: str) -> list[str]:
    return [d[0] for d in con.execute(sql).description]
