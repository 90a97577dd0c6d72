"""Reports and KPIs against plain join-then-aggregate SQL run in DuckDB."""

from __future__ import annotations

import pytest
from shopfloor.plans import reporting


def test_order_grain_agrees_with_kpis(spark, sf01):
    act = {r.customer_id: r for r in reporting.customer_activity_by_order(spark, sf01).collect()}
    kp = {r.customer_id: r for r in reporting.customer_kpis(spark, sf01).collect()}
    assert act
    for cid, a in act.items():
        k = kp[cid]
        assert (a.total_orders, a.first_order_date, a.last_order_date, a.gross_revenue,
                a.discount_total, a.net_revenue) == (
            k.total_orders, k.first_order_date, k.last_order_date, k.gross_revenue,
            k.discount_total, k.net_revenue)
        assert a.avg_order_value == pytest.approx(k.avg_order_value)


def test_channel_shares_sum_to_one(spark, sf01):
    df = reporting.channel_mix(spark, sf01)
    sums = df.groupBy("customer_id").sum("channel_share").collect()
    assert sums and all(abs(r[1] - 1.0) < 1e-9 for r in sums)


def test_category_revenue_sums_to_line_total(spark, sf01):
    from store_checks import duck
    got = sum(r.revenue for r in reporting.category_contribution(spark, sf01).collect())
    want = duck(sf01).sql(
        "SELECT SUM(line_total) FROM shop_order_items oi "
        "JOIN shop_products p USING (product_id) JOIN shop_orders o USING (order_id)"
    ).fetchall()[0][0]
    assert got == want


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
