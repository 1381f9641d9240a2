"""Bag-of-rows comparison of Spark results with DuckDB expected-result SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def _split(row):
    key = tuple(None if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return key, floats


def close_bags(left: Counter, right: Counter, rel: float = 1e-9) -> bool:
    """Bags equal up to a relative tolerance on float columns."""
    if sum(left.values()) != sum(right.values()):
        return False
    groups: dict = {}
    for side, b in ((0, left), (1, right)):
        for row, n in b.items():
            key, floats = _split(row)
            groups.setdefault(key, ([], []))[side].extend([floats] * n)
    for a, b in groups.values():
        if len(a) != len(b):
            return False
        for x, y in zip(sorted(a, key=str), sorted(b, key=str)):
            for u, v in zip(x, y):
                if u == v or (isinstance(u, float) and isinstance(v, float) and math.isclose(u, v, rel_tol=rel, abs_tol=1e-9)):
                    continue
                return False
    return True


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> str:
    """Empty string when both bags are equal (floats up to a relative 1e-9); else a short report."""
    left = bag(spark_rows(spark_df))
    right = bag(con.execute(sql).fetchall())
    if left == right or close_bags(left, right):
        return ""
    only_l = list((left - right).items())[:limit]
    only_r = list((right - left).items())[:limit]
    return (
        f"spark rows {sum(left.values())}, sql rows {sum(right.values())}\n"
        f"only in spark: {only_l}\nonly in sql: {only_r}"
    )
