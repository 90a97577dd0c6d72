"""Comparing jobs with plain SQL run in DuckDB over the same files."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

STORE_TABLES = ["shop_customers", "shop_products", "shop_orders", "shop_order_items",
                "stock_events", "stock_event_warehouses", "inbound_customers", "inbound_products", "inbound_orders",
                "inbound_order_items", "inbound_stock_events"]


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in STORE_TABLES:
        p = os.path.join(path, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.0001"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(path: str, sql: str) -> list[tuple]:
    con = duck(path)
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)


def assert_same(df, path: str, sql: str):
    got = rows_of(df)
    want = sql_rows(path, sql)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
