"""Recommendations, distinct buyers of any period, and lines stored with their orders."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from store_checks import assert_same, duck

from shopfloor.operators import buyers
from shopfloor.plans import analysis, loading


def test_recommendations_of_a_store(spark, sf001):
    got = analysis.recommend_products(spark, sf001)
    customers = {r[0] for r in duck(sf001).sql(
        "SELECT DISTINCT customer_id FROM shop_orders JOIN shop_order_items USING (order_id)").fetchall()}
    ranks: dict[str, list[int]] = {}
    for r in got.collect():
        ranks.setdefault(r.customer_id, []).append(r["rank"])
    assert set(ranks) <= customers and all(sorted(r) == list(range(1, len(r) + 1)) for r in ranks.values())


def test_distinct_buyers_of_periods(spark, sf01):
    folder = tempfile.mkdtemp(prefix="buyers-") + "/days"
    got = {r.day: tuple(r)[1:] for r in analysis.rolling_active_buyers(spark, sf01, folder).collect()}
    rows = duck(sf01).sql("SELECT DISTINCT order_date::DATE, customer_id FROM shop_orders").fetchall()
    days = sorted({day for day, _ in rows})
    assert set(got) == {days[0] + dt.timedelta(n) for n in range((days[-1] - days[0]).days + 1)}
    for last in random.Random(2).sample(sorted(got), 60):
        for estimate, length in zip(got[last], buyers.PERIODS):
            exact = len({c for day, c in rows if last - dt.timedelta(length) < day <= last})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)
    # Summaries of the same orders again, and other periods, from the summaries alone.
    buyers.add_days(spark.read.parquet(f"{sf01}/shop_orders.parquet").limit(500), folder)
    other = buyers.distinct_buyers(spark.read.parquet(folder), (7, 100)).collect()
    assert {r.day: r.buyers_7d for r in other} == {day: counts[0] for day, counts in got.items()}
    exact = len({c for day, c in rows if days[-1] - dt.timedelta(100) < day})
    assert max(other).buyers_100d == pytest.approx(exact, rel=0.05)


def test_no_orders_have_no_days(spark, sf001):
    none = spark.read.parquet(f"{sf001}/shop_orders.parquet").where("false")
    assert buyers.distinct_buyers(buyers.daily_buyers(none)).count() == 0


def test_stored_lines_join_without_moving(spark, sf001):
    for _ in range(2):
        lines = loading.order_line_store(spark, sf001)
        assert_same(lines, sf001, """
            SELECT order_item_id, order_id, customer_id, order_date, order_status, acquisition_channel,
                   product_id, quantity, line_total FROM shop_order_items JOIN shop_orders USING (order_id)""")
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "SortMergeJoin" in plan
