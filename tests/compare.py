"""Comparing a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

RAW_TABLES = ["customers", "auto_parts", "service", "service_parts", "sales_order",
              "sales_order_parts", "sales_order_services", "order_changes", "order_feed",
              "order_part_feed", "order_service_feed", "customer_feed"]


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(df, sql: str, source_dir: str, ordered: bool = False,
                ignore: tuple[str, ...] = ()) -> None:
    cols, expected = duckdb_rows(sql, source_dir)
    assert df.columns == cols, (df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = [tuple(_norm(r[i]) for i in keep) for r in df.collect()]
    exp = [tuple(_norm(r[i]) for i in keep) for r in expected]
    if not ordered:
        got.sort(key=_key)
        exp.sort(key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
