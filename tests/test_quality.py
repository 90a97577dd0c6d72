"""Typing rules and integrity checks against DuckDB SQL and hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from shopfloor.operators import conform, integrity
from shopfloor.schema import ORDER_ITEMS, PRODUCTS, SPECS


def _typed(spark, spec, rows, cols):
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    return {r[0]: r for r in
            conform.conform(raw, spec).select(spec.key, *[c for c in cols if c != spec.key],
                                              "bad_columns").collect()}


def test_number_and_bool_rules(spark):
    rows = [("a", "", "3.9"), ("b", "1e2", "-3.9"), ("c", "abc", ""), ("d", " ", " 2"),
            ("e", "12,50", "1e1"), ("f", "NaN", "two"), ("g", "\t7.005\n", None),
            ("h", "1_0", "inf")]
    got = _typed(spark, ORDER_ITEMS, rows, ["order_item_id", "unit_price", "quantity"])
    assert got["a"][1:] == (D("0.00"), 3, [])
    assert got["b"][1:] == (D("100.00"), -3, [])
    assert got["c"][1:] == (None, 0, ["unit_price"])
    assert got["d"][1:] == (None, 2, ["unit_price"])
    assert got["e"][1:] == (None, 10, ["unit_price"])
    assert got["f"][1:] == (None, None, ["quantity", "unit_price"])
    assert got["g"][1:] == (D("7.01"), 0, [])
    assert got["h"][1:] == (None, None, ["quantity", "unit_price"])


def test_absent_active_flag_is_true_and_timestamps(spark):
    rows = [("p1", "2024-01-02"), ("p2", "2024-01-02T03:04:05.123456"), ("p3", "02/01/2024"),
            ("p4", ""), ("p5", None), ("p6", "2024-01-02 03:04:05")]
    raw = spark.createDataFrame(rows, "product_id string, created_at string")
    got = {r.product_id: r for r in conform.conform(raw, PRODUCTS).collect()}
    assert all(r.active_flag is True for r in got.values())
    assert got["p1"].created_at == dt.datetime(2024, 1, 2)
    assert got["p2"].created_at == dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    assert got["p3"].created_at is None and "created_at" in got["p3"].bad_columns
    assert got["p4"].created_at is None and "created_at" in got["p4"].bad_columns
    assert got["p5"].created_at is None and "created_at" not in got["p5"].bad_columns
    assert got["p6"].created_at == dt.datetime(2024, 1, 2, 3, 4, 5)


def test_bool_rule(spark):
    spec = SPECS["shop_customers"]
    words = ["true", "TRUE", "yes", " t ", "1", "1.0", "0", "y", "False", "", None, "\tyes\t"]
    rows = [(str(i), w) for i, w in enumerate(words)]
    got = _typed(spark, spec, rows, ["customer_id", "marketing_opt_in"])
    flags = [got[str(i)][1] for i in range(len(words))]
    assert flags == [True, True, True, True, True, False, False, False, False, False, False,
                     True]


def test_order_total_tolerance(spark):
    rows = [("o1", D("10.00"), D("0.00"), D("0.00"), D("11.00")),
            ("o2", D("10.00"), D("0.00"), D("0.00"), D("11.01")),
            ("o3", D("10.00"), D("1.00"), D("0.50"), D("9.49"))]
    df = spark.createDataFrame(rows, "order_id string, subtotal decimal(18,2), "
                                     "shipping_cost decimal(18,2), tax_amount decimal(18,2), "
                                     "total_amount decimal(18,2)")
    got = {r.order_id: r.gap for r in integrity.order_total_violations(df).collect()}
    assert got == {"o2": D("-1.01"), "o3": D("2.01")}
