"""Run a SQL statement in DuckDB over the tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def spark_rows(df):
    return Counter(tuple(norm(x) for x in row) for row in df.collect())


def duck_rows(root: str, sql: str):
    return Counter(tuple(norm(x) for x in row) for row in duck(root).execute(sql).fetchall())


def assert_same(df, root: str, sql: str):
    got, want = spark_rows(df), duck_rows(root, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; "
            f"only in spark {extra}; only in sql {missing}")
