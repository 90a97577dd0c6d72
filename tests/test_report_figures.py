"""Reports worked out again with pandas from what each figure means."""

from __future__ import annotations

import pytest
from store_checks import duck

from shopfloor.plans import reporting


@pytest.fixture(scope="module")
def store(sf001):
    con = duck(sf001)
    return {t: con.sql(f"SELECT * FROM {t}").df() for t in (
        "shop_customers", "shop_orders", "shop_order_items", "shop_products", "stock_events")}


def as_dict(df, key: str) -> dict:
    return {r[key]: r for r in df.collect()}


def test_activity_counts_a_subtotal_per_line_or_per_order(spark, sf001, store):
    lines = store["shop_order_items"].merge(store["shop_orders"], on="order_id")
    by_line = as_dict(reporting.customer_activity(spark, sf001), "customer_id")
    by_order = as_dict(reporting.customer_activity_by_order(spark, sf001), "customer_id")
    assert set(by_line) == set(by_order) == set(lines.customer_id)
    for customer, mine in lines.groupby("customer_id"):
        once = mine.drop_duplicates("order_id")
        for got, gross in ((by_line[customer], mine.subtotal.sum()),
                           (by_order[customer], once.subtotal.sum())):
            assert got.total_orders == len(once)
            assert float(got.gross_revenue) == pytest.approx(float(gross))
            assert float(got.net_revenue) == pytest.approx(float(gross - mine.discount_amount.sum()))


def test_leaderboard_has_the_highest_net_revenues(spark, sf001):
    every = sorted((r.net_revenue for r in reporting.customer_activity(spark, sf001).collect()),
                   reverse=True)
    board = [r.net_revenue for r in reporting.ltv_leaderboard(spark, sf001).collect()]
    assert board == every[:50]


def test_last_order_is_the_newest(spark, sf001, store):
    newest = store["shop_orders"].sort_values(["order_date", "order_id"]).groupby("customer_id").last()
    got = as_dict(reporting.last_order(spark, sf001), "customer_id")
    assert {k: r.order_status for k, r in got.items()} == newest.order_status.to_dict()


def test_pressure_is_mean_sale_over_mean_restock(spark, sf001, store):
    events = store["stock_events"].groupby("product_id")
    totals = events.apply(lambda e: [
        -e.quantity_change[e.event_type == "sale"].sum(), (e.event_type == "sale").sum(),
        e.quantity_change[e.event_type == "restock"].sum(), (e.event_type == "restock").sum()],
        include_groups=False).to_dict()
    lines = store["shop_order_items"].merge(store["shop_orders"], on="order_id")
    got = as_dict(reporting.inventory_pressure(spark, sf001), "customer_id")
    for customer, products in lines.groupby("customer_id").product_id:
        sold, sales, added, restocks = map(sum, zip(*(totals.get(p, [0] * 4) for p in products)))
        if sales and restocks:
            assert got[customer].inventory_pressure_score == pytest.approx((sold / sales) / (added / restocks), rel=1e-3)


def test_category_revenue_adds_up_lines(spark, sf001, store):
    lines = store["shop_order_items"].merge(store["shop_products"], on="product_id")
    want = lines.groupby("category").line_total.sum()
    got = as_dict(reporting.category_contribution(spark, sf001), "category")
    assert {k: float(r.revenue) for k, r in got.items()} == pytest.approx(
        {k: float(v) for k, v in want.items()})


def test_order_figures(spark, sf001, store):
    lines = store["shop_order_items"].groupby("order_id").agg(
        discount_total=("discount_amount", "sum"), line_count=("quantity", "size"), item_count=("quantity", "sum"))
    orders = store["shop_orders"].set_index("order_id")
    got = as_dict(reporting.order_fact(spark, sf001), "order_id")
    assert set(got) == set(lines.index)
    for order, row in got.items():
        want, own = orders.loc[order], lines.loc[order]
        assert (row.customer_id, row.order_status, row.acquisition_channel, row.customer_sentiment) == (
            want.customer_id, want.order_status, want.acquisition_channel, want.customer_sentiment)
        assert (float(row.subtotal), float(row.discount_total)) == pytest.approx(
            (float(want.subtotal), float(own.discount_total)))
        assert (row.line_count, row.item_count) == (own.line_count, own.item_count)


def test_channels_and_sentiment_of_all_orders(spark, sf001, store):
    points = {"positive": 1, "neutral": 0, "negative": -1}
    shares = {(r.customer_id, r.acquisition_channel): (r.channel_orders, r.channel_share)
              for r in reporting.channel_mix(spark, sf001).collect()}
    top = as_dict(reporting.dominant_channel(spark, sf001), "customer_id")
    score = as_dict(reporting.customer_sentiment_score(spark, sf001), "customer_id")
    for customer, own in store["shop_orders"].groupby("customer_id"):
        counts = own.acquisition_channel.value_counts().to_dict()
        for channel, n in counts.items():
            assert shares.pop((customer, channel)) == (n, pytest.approx(n / len(own)))
        best = min(counts, key=lambda channel: (-counts[channel], channel))
        assert (top[customer].dominant_channel, top[customer].channel_orders) == (best, counts[best])
        assert score[customer].sentiment_score == pytest.approx(own.customer_sentiment.map(points).mean())
    assert not shares


def test_category_orders_and_discounts(spark, sf001, store):
    lines = store["shop_order_items"].merge(store["shop_products"], on="product_id")
    got = as_dict(reporting.category_contribution(spark, sf001), "category")
    for category, own in lines.groupby("category"):
        assert got[category].orders == own.order_id.nunique()
        assert got[category].avg_discount == pytest.approx(float(own.discount_amount.sum()) / len(own))


def test_stock_summaries(spark, sf001, store):
    moved: dict[str, dict] = {p: {"restock": 0, "sale": 0, "last": None} for p in store["shop_products"].product_id}
    for e in store["stock_events"].sort_values("event_timestamp").itertuples():
        if e.product_id in moved and e.event_type in ("restock", "sale"):
            moved[e.product_id][e.event_type] += e.quantity_change
            if e.event_type == "restock":
                moved[e.product_id]["last"] = e.event_timestamp
    about = store["shop_products"].set_index("product_id")
    net = sorted((m["restock"] + m["sale"], p) for p, m in moved.items())[:25]
    assert [tuple(r) for r in reporting.inventory_health_summary(spark, sf001).collect()] == [
        (p, about.loc[p, "name"], about.loc[p, "category"], n, moved[p]["last"]) for n, p in net]
    assert [tuple(r) for r in reporting.inventory_deltas(spark, sf001).collect()] == [
        (p, about.loc[p, "name"], moved[p]["restock"], moved[p]["sale"]) for p in sorted(moved)[:5]]
