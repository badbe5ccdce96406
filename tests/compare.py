"""Multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("reviews", "stop_words", "review_lines", "vector_requests")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value, unordered: bool = False, places: int = 6):
    """A hashable, rounding-tolerant form of a result value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        r = round(value, places)
        return 0.0 if r == 0 else r
    if isinstance(value, dict):
        return tuple(canon(v, False, places) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(canon(v, False, places) for v in value)
    if isinstance(value, (list, tuple)):
        items = [canon(v, False, places) for v in value]
        if unordered:
            items.sort(key=repr)
        return tuple(items)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def rows(records, columns, unordered=()):
    out = []
    for rec in records:
        out.append(tuple(canon(v, c in unordered) for v, c in zip(rec, columns)))
    return Counter(out)


def compare(spark_df, con, sql: str, unordered=()):
    """Return (missing_from_spark, extra_in_spark) as Counters."""
    cols = spark_df.columns
    got = rows(spark_df.collect(), cols, unordered)
    want = rows(con.execute(sql).fetchall(), cols, unordered)
    return want - got, got - want
