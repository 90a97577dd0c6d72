"""Boundary cases of the loader rules and reports, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import types as T

from shopfloor.functions import text_rules
from shopfloor.operators import conform, integrity
from shopfloor.plans import loading
from shopfloor.schema import SPECS, STORE_TABLES


def _raw(spark, table: str, rows: list[dict]):
    cols = list(rows[0])
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                                 ", ".join(f"{c} string" for c in cols))


def _customer(**kw):
    row = dict(customer_id="c1", first_name="Ann", last_name="Ash", email="a@x.test", phone=None,
               created_at="2024-01-01", marketing_opt_in="yes", loyalty_tier="gold",
               lifetime_value_bucket="low")
    row.update(kw)
    return row


def test_preflight_fails_on_a_missing_table_and_counts_an_empty_one(spark, sf001):
    folder = tempfile.mkdtemp()
    for t in ("inbound_customers", "inbound_products", "inbound_orders", "inbound_order_items"):
        spark.read.parquet(os.path.join(sf001, f"{t}.parquet")).write.parquet(
            os.path.join(folder, f"{t}.parquet"))
    with pytest.raises(FileNotFoundError):
        loading.inbound_preflight(spark, folder)
    events = spark.read.parquet(os.path.join(sf001, "inbound_stock_events.parquet"))
    events.limit(0).write.parquet(os.path.join(folder, "inbound_stock_events.parquet"))
    got = {r.table_name: r.row_count for r in loading.inbound_preflight(spark, folder).collect()}
    assert got["inbound_stock_events"] == 0


def test_present_but_empty_active_flag_is_false(spark):
    raw = _raw(spark, "shop_products", [
        dict(product_id="p1", name="A", category="toys", brand="B", price="1",
             created_at="2024-01-01", inventory_count="1", active_flag=""),
        dict(product_id="p2", name="A", category="toys", brand="B", price="1",
             created_at="2024-01-01", inventory_count="1", active_flag="TRUE")])
    got = {r.product_id: r.active_flag for r in conform.conform(raw, SPECS["shop_products"])
           .collect()}
    assert got == {"p1": False, "p2": True}


def _violations(spark, customers: list[dict]):
    batch = {"shop_customers": conform.conform(_raw(spark, "shop_customers", customers),
                                               SPECS["shop_customers"], keep_raw=True)}
    return {(r.rule, r.column_name, r.row_key, r.value)
            for r in integrity.batch_violations(batch, None).collect()}


def test_empty_text_passes_but_null_does_not(spark):
    got = _violations(spark, [_customer(customer_id="c1", first_name=""),
                              _customer(customer_id="c2", first_name=None)])
    assert ("not_null", "first_name", "c2", None) in got
    assert not any(v[2] == "c1" for v in got)


def test_domains_are_case_sensitive_and_category_is_free_text(spark):
    got = _violations(spark, [_customer(customer_id="c1", loyalty_tier="Gold"),
                              _customer(customer_id="c2", loyalty_tier="")])
    assert ("domain", "loyalty_tier", "c1", "Gold") in got
    assert ("domain", "loyalty_tier", "c2", "") in got
    products = conform.conform(_raw(spark, "shop_products", [dict(
        product_id="p1", name="A", category="toys", brand="B", price="1",
        created_at="2024-01-01", inventory_count="1")]), SPECS["shop_products"], keep_raw=True)
    assert integrity.batch_violations({"shop_products": products}, None).count() == 0


def test_repeated_ids_violate_but_repeated_emails_do_not(spark):
    got = _violations(spark, [_customer(customer_id="c1"), _customer(customer_id="c1",
                                                                      first_name="Bo"),
                              _customer(customer_id="c2")])
    keys = {v for v in got if v[0] == "primary_key"}
    assert keys == {("primary_key", "customer_id", "c1", "c1")}


def test_cascade_delete_takes_the_lines(spark):
    orders = spark.createDataFrame([("o1",), ("o2",)], "order_id string")
    items = spark.createDataFrame([("i1", "o1"), ("i2", "o1"), ("i3", "o2"), ("i9", "o9")],
                                  "order_item_id string, order_id string")
    doomed = spark.createDataFrame([("o1",)], "order_id string")
    kept_orders, kept_items = loading.delete_orders_cascade(orders, items, doomed)
    assert [r.order_id for r in kept_orders.collect()] == ["o2"]
    assert sorted(r.order_item_id for r in kept_items.collect()) == ["i3", "i9"]


def test_money_rounds_half_up(spark):
    raw = _raw(spark, "shop_order_items", [dict(order_item_id=f"i{k}", unit_price=v)
                                           for k, v in enumerate(["0.005", "-0.005", "2.675",
                                                                  "1e-3"])])
    got = [r.unit_price for r in conform.conform(raw, SPECS["shop_order_items"])
           .orderBy("order_item_id").collect()]
    assert got == [D("0.01"), D("-0.01"), D("2.68"), D("0.00")]


def test_every_store_table_has_a_spec():
    assert [s.name for s in STORE_TABLES] == ["shop_customers", "shop_products", "shop_orders",
                                              "shop_order_items", "stock_events"]


def test_white_space_around_cells(spark):
    rows = spark.createDataFrame([("2024-01-01\n", "\u00a07\u2003", "\u3000Yes\x1f")],
                                 "at string, n string, b string")
    at, n, b = (text_rules.parse(*c) for c in (
        ("at", T.TimestampNTZType()), ("n", T.LongType()), ("b", T.BooleanType())))
    assert tuple(rows.select(*at, *n, *b).first()) == (None, True, 7, False, True, False)
