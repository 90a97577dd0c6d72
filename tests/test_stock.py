"""Stock against demand, compared with SQL that pairs every row, and at the edges of time."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from store_checks import assert_same, duck

from shopfloor.operators import derive, stock
from shopfloor.plans import analysis, reporting

CASES = [
    (analysis.orders_beyond_stock, stock.ORDERS_BEYOND_STOCK_SQL),
    (analysis.sales_after_restock, stock.SALES_AFTER_RESTOCK_SQL),
    (analysis.inventory_aging, stock.INVENTORY_AGING_SQL),
    (analysis.stock_value_by_category, stock.STOCK_VALUE_BY_CATEGORY_SQL),
]
ITEMS = "order_id string, product_id string, quantity bigint, line_total decimal(18,2)"
ORDERS = "order_id string, customer_id string, order_date timestamp_ntz, order_status string"
EVENTS = "event_id string, product_id string, event_type string, quantity_change bigint, event_timestamp timestamp_ntz"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    path = request.getfixturevalue(scale)
    assert_same(job(spark, path), path, sql)


def day(number: float) -> dt.datetime:
    return dt.datetime(2024, 3, 1) + dt.timedelta(days=number)


def made_up_store(spark, placed: list[float]):
    """One order of 2 for each of ``placed``, all of product p."""
    orders = [(f"o{n}", "c", day(at), "shipped") for n, at in enumerate(placed)]
    items = [(f"o{n}", "p", 1, Decimal(5)) for n in range(len(placed)) for _ in range(2)]
    return spark.createDataFrame(orders, ORDERS), spark.createDataFrame(items, ITEMS)


def test_sales_at_the_edges_of_a_restock(spark):
    orders, items = made_up_store(spark, [-14.001, -14, -0.001, 0, 13.999, 14])
    events = spark.createDataFrame([("r", "p", "restock", 9, day(0)), ("s", "p", "sale", -1, day(0)),
                                    ("q", "other", "restock", 4, day(0))], EVENTS)
    got = {r.event_id: tuple(r)[3:] for r in stock.sales_after_restock(orders, items, events).collect()}
    assert got == {"r": (9, 4, 4, Decimal(20)), "q": (4, 0, 0, Decimal(0))}


def test_stock_counts_events_up_to_the_order(spark):
    orders, items = made_up_store(spark, [-1, 0, 1, 2])
    events = spark.createDataFrame([("a", "p", "restock", 1, day(0)), ("b", "p", "restock", 5, day(1)),
                                    ("c", "p", "sale", -9, day(1.5))], EVENTS)
    got = {r.order_id: (r.stock_at_order, r.units_short)
           for r in stock.orders_beyond_stock(orders, items, events).collect()}
    assert got == {"o0": (0, 2), "o1": (1, 1), "o3": (-3, 2)}


def test_demand_and_stock_meet_without_pairing(spark, sf001):
    for job in (analysis.orders_beyond_stock, analysis.sales_after_restock):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_tier_history(spark, request, scale):
    path = request.getfixturevalue(scale)
    con, got = duck(path), {}
    for r in analysis.loyalty_tier_history(spark, path).orderBy("customer_id", "period").collect():
        got.setdefault(r.customer_id, []).append(tuple(r)[1:])
    orders = con.sql("SELECT customer_id, order_date, sum(total_amount) FROM shop_orders GROUP BY ALL "
                     "ORDER BY order_date").fetchall()
    spent: dict[str, list] = {}
    for customer, at, amount in orders:
        spent.setdefault(customer, []).append((at, amount))
    for customer, stored in con.sql("SELECT customer_id, loyalty_tier FROM shop_customers").fetchall():
        periods, spend = [(stored, None, Decimal(0))], Decimal(0)
        for at, amount in spent.get(customer, []):
            spend += amount
            tier = ("platinum" if spend > 4000 else "gold" if spend > 2000 else
                    "silver" if spend > 1000 else stored)
            if tier != periods[-1][0]:
                periods.append((tier, at, spend))
        ends = [start for _, start, _ in periods[1:]] + [None]
        assert got.pop(customer) == [(n, tier, start, end, spend) for n, ((tier, start, spend), end)
                                     in enumerate(zip(periods, ends), 1)]
    assert not got


def test_last_tier_is_the_current_one(spark, sf001):
    last = {r.customer_id: r.loyalty_tier for r in
            analysis.loyalty_tier_history(spark, sf001).where("valid_to is null").collect()}
    assert last == {r.customer_id: r.loyalty_tier for r in analysis.segment_customers(spark, sf001).collect()}


def test_kpis_of_a_period(spark, sf001):
    every = reporting.customer_kpis_for_period(spark, sf001, dt.datetime(1990, 1, 1), dt.datetime(2090, 1, 1))
    assert sorted(every.collect()) == sorted(reporting.customer_kpis(spark, sf001).collect())
    got = {r.customer_id: r for r in reporting.customer_kpis_for_period(spark, sf001).collect()}
    want = duck(sf001).sql("""
        SELECT customer_id, count(DISTINCT order_id), sum(discount_amount), min(order_date)
        FROM shop_orders JOIN shop_order_items USING (order_id)
        WHERE order_date >= '2025-01-01' AND order_date < '2025-07-01' GROUP BY customer_id""").fetchall()
    assert len(want) > 5 and all(tuple(got[c])[1:3] + (got[c].discount_total,) == (n, first, discount)
                                 for c, n, discount, first in want)
    assert sum(r.total_orders for r in got.values()) == sum(w[1] for w in want)
