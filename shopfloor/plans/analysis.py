"""Derivation and analytics jobs over a store folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import (analytics, approx, buyers, derive, graph, models, recommend,
                                 spend_forecast, stock, warehouses)
from shopfloor.session import work_dir
from shopfloor.sources.store import read_tables


def price_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines re-priced from the catalogue, with whether stored price and total agree."""
    i, p = read_tables(spark, path, "shop_order_items", "shop_products")
    return derive.price_order_lines(i, p)


def recompute_order_totals(spark: SparkSession, path: str) -> DataFrame:
    """Each order's subtotal, flat 8.25% tax and total recomputed from its lines."""
    o, i = read_tables(spark, path, "shop_orders", "shop_order_items")
    return derive.recompute_order_totals(o, i)


def running_sentiment(spark: SparkSession, path: str) -> DataFrame:
    """Each order's sentiment from the customer's running share of bad outcomes."""
    (o,) = read_tables(spark, path, "shop_orders")
    return derive.running_sentiment(o)


def customer_spend(spark: SparkSession, path: str) -> DataFrame:
    """Lifetime spend, order count and cancelled-or-returned count per customer."""
    c, o = read_tables(spark, path, "shop_customers", "shop_orders")
    return derive.customer_spend(c, o)


def segment_customers(spark: SparkSession, path: str) -> DataFrame:
    """Lifetime-value bucket and loyalty tier of every customer from spend."""
    c, o = read_tables(spark, path, "shop_customers", "shop_orders")
    return derive.segment_customers(c, o)


def product_units_sold(spark: SparkSession, path: str) -> DataFrame:
    """Units and lines ordered per product, zero if never ordered."""
    p, i = read_tables(spark, path, "shop_products", "shop_order_items")
    return derive.product_units_sold(p, i)


def dominant_category(spark: SparkSession, path: str) -> DataFrame:
    """Each buying customer's most frequent category by lines."""
    o, i, p = read_tables(spark, path, "shop_orders", "shop_order_items", "shop_products")
    return analytics.dominant_category(o, i, p)


def customer_recency(spark: SparkSession, path: str) -> DataFrame:
    """Days from each customer's last order to the as-of date."""
    c, o = read_tables(spark, path, "shop_customers", "shop_orders")
    return analytics.customer_recency(c, o)


def restock_recency(spark: SparkSession, path: str) -> DataFrame:
    """Days from each product's last restock to the as-of date."""
    p, e = read_tables(spark, path, "shop_products", "stock_events")
    return analytics.restock_recency(p, e)


def order_line_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Orders whose stored subtotal differs from their line totals."""
    o, i = read_tables(spark, path, "shop_orders", "shop_order_items")
    return analytics.order_line_reconciliation(o, i)


def stock_count_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Each product's stored stock count against its net movements."""
    p, e = read_tables(spark, path, "shop_products", "stock_events")
    return analytics.stock_count_reconciliation(p, e)


def table_time_profile(spark: SparkSession, path: str) -> DataFrame:
    """Rows, time range and orphans of each stored table."""
    tables = read_tables(spark, path, "shop_customers", "shop_products", "shop_orders",
                         "shop_order_items", "stock_events")
    return analytics.table_time_profile(*tables)


def duplicate_emails(spark: SparkSession, path: str) -> DataFrame:
    """Emails shared by several customers, ignoring case and outer spaces."""
    (c,) = read_tables(spark, path, "shop_customers")
    return analytics.duplicate_emails(c)


def chronology_violations(spark: SparkSession, path: str) -> DataFrame:
    """Orders before their customer existed, lines before their product existed."""
    c, p, o, i = read_tables(spark, path, "shop_customers", "shop_products", "shop_orders",
                             "shop_order_items")
    return analytics.chronology_violations(c, p, o, i)


def order_value_outliers(spark: SparkSession, path: str) -> DataFrame:
    """Orders above the exact 99th percentile of subtotal."""
    (o,) = read_tables(spark, path, "shop_orders")
    return analytics.order_value_outliers(o)


def spend_distribution(spark: SparkSession, path: str) -> DataFrame:
    """Exact percentiles of lifetime spend over all customers."""
    c, o = read_tables(spark, path, "shop_customers", "shop_orders")
    return analytics.spend_distribution(c, o)


def monthly_revenue_trend(spark: SparkSession, path: str) -> DataFrame:
    """Orders and subtotal revenue per month with month-on-month growth."""
    (o,) = read_tables(spark, path, "shop_orders")
    return analytics.monthly_revenue_trend(o)


def cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    """Share of each first-order-month cohort ordering in later months."""
    (o,) = read_tables(spark, path, "shop_orders")
    return analytics.cohort_retention(o)


def rfm_segments(spark: SparkSession, path: str) -> DataFrame:
    """Recency, frequency and monetary scores for every ordering customer."""
    (o,) = read_tables(spark, path, "shop_orders")
    return analytics.rfm_segments(o)


def stock_level_timeline(spark: SparkSession, path: str) -> DataFrame:
    """Running stock of each product after every movement."""
    (e,) = read_tables(spark, path, "stock_events")
    return analytics.stock_level_timeline(e)


def stockout_periods(spark: SparkSession, path: str) -> DataFrame:
    """Periods of zero or negative running stock per product."""
    (e,) = read_tables(spark, path, "stock_events")
    return analytics.stockout_periods(e)


def customer_order_gaps(spark: SparkSession, path: str) -> DataFrame:
    """Shortest, longest and mean days between a repeat customer's orders."""
    (o,) = read_tables(spark, path, "shop_orders")
    return analytics.customer_order_gaps(o)


def coupon_performance(spark: SparkSession, path: str) -> DataFrame:
    """Orders, mean subtotal and bad-outcome rate per coupon code."""
    (o,) = read_tables(spark, path, "shop_orders")
    return analytics.coupon_performance(o)


def geo_revenue_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Order totals by country and state with subtotals and a grand total."""
    (o,) = read_tables(spark, path, "shop_orders")
    return analytics.geo_revenue_rollup(o)


def channel_status_cube(spark: SparkSession, path: str) -> DataFrame:
    """Orders and revenue for every channel and status combination and subtotal."""
    (o,) = read_tables(spark, path, "shop_orders")
    return analytics.channel_status_cube(o)


def repeat_purchase_rate(spark: SparkSession, path: str) -> DataFrame:
    """Share of customers ordering again, by first-order channel."""
    (o,) = read_tables(spark, path, "shop_orders")
    return analytics.repeat_purchase_rate(o)


def channel_share_pivot(spark: SparkSession, path: str) -> DataFrame:
    """Each customer's share of orders from each of the six channels."""
    (o,) = read_tables(spark, path, "shop_orders")
    return analytics.channel_share_pivot(o)


def approx_distinct_buyers(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct buyers per product."""
    o, i = read_tables(spark, path, "shop_orders", "shop_order_items")
    return approx.approx_distinct_buyers(o, i)


def approx_heavy_products(spark: SparkSession, path: str) -> DataFrame:
    """Products on at least 1% of all order lines."""
    (i,) = read_tables(spark, path, "shop_order_items")
    return approx.approx_heavy_products(i)


def approx_subtotal_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate quantiles of order subtotal."""
    (o,) = read_tables(spark, path, "shop_orders")
    return approx.approx_subtotal_quantiles(o)


def sampled_order_audit(spark: SparkSession, path: str) -> DataFrame:
    """A one-percent random sample of orders per status."""
    (o,) = read_tables(spark, path, "shop_orders")
    return approx.sampled_order_audit(o)


def household_links(spark: SparkSession, path: str) -> DataFrame:
    """Households of customers linked by shared email or address."""
    c, o = read_tables(spark, path, "shop_customers", "shop_orders")
    return graph.household_links(c, o)


def product_pair_affinity(spark: SparkSession, path: str) -> DataFrame:
    """Product pairs bought together in at least three orders, with lift."""
    (i,) = read_tables(spark, path, "shop_order_items")
    return graph.product_pair_affinity(i)


def co_purchase_rank(spark: SparkSession, path: str) -> DataFrame:
    """PageRank of products in the co-purchase graph, with degree."""
    (i,) = read_tables(spark, path, "shop_order_items")
    return graph.co_purchase_rank(i)


def return_risk_model(spark: SparkSession, path: str) -> DataFrame:
    """Risk that each open order ends cancelled or returned."""
    o, i, c, p = read_tables(spark, path, "shop_orders", "shop_order_items", "shop_customers",
                             "shop_products")
    return models.return_risk_scores(o, i, c, p)


def weekly_demand_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Units per category forecast for the next eight weeks."""
    o, i, p = read_tables(spark, path, "shop_orders", "shop_order_items", "shop_products")
    return models.weekly_demand_forecast(o, i, p)


def customer_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Behavioural segments of ordering customers."""
    c, o, i, p = read_tables(spark, path, "shop_customers", "shop_orders", "shop_order_items",
                             "shop_products")
    return models.customer_clusters(c, o, i, p)


def category_alias_audit(spark: SparkSession, path: str) -> DataFrame:
    """Category spellings that differ only by case or outer spaces."""
    p, i = read_tables(spark, path, "shop_products", "shop_order_items")
    return analytics.category_alias_audit(p, i)


def price_drift(spark: SparkSession, path: str) -> DataFrame:
    """Lines sold off the catalogue price, per product and month."""
    i, p, o = read_tables(spark, path, "shop_order_items", "shop_products", "shop_orders")
    return analytics.price_drift(i, p, o)


def loyalty_tier_history(spark: SparkSession, path: str) -> DataFrame:
    """The periods during which each customer held each loyalty tier."""
    c, o = read_tables(spark, path, "shop_customers", "shop_orders")
    return derive.loyalty_tier_history(c, o)


def orders_beyond_stock(spark: SparkSession, path: str) -> DataFrame:
    """Ordered products that the stock on hand at the moment of the order couldn't cover."""
    o, i, e = read_tables(spark, path, "shop_orders", "shop_order_items", "stock_events")
    return stock.orders_beyond_stock(o, i, e)


def sales_after_restock(spark: SparkSession, path: str) -> DataFrame:
    """Units ordered in the 14 days before and after each restock."""
    o, i, e = read_tables(spark, path, "shop_orders", "shop_order_items", "stock_events")
    return stock.sales_after_restock(o, i, e)


def inventory_aging(spark: SparkSession, path: str) -> DataFrame:
    """Age and value of the units on hand by receipt, first in, first out."""
    e, p = read_tables(spark, path, "stock_events", "shop_products")
    return stock.inventory_aging(e, p, analytics.AS_OF)


def stock_value_by_category(spark: SparkSession, path: str) -> DataFrame:
    """Units on hand per category, valued at catalogue price."""
    p, e = read_tables(spark, path, "shop_products", "stock_events")
    return stock.stock_value_by_category(p, e)


def warehouse_stock_report(spark: SparkSession, path: str) -> DataFrame:
    """Stock, lowest stock and stock-outs of every product at each warehouse."""
    e, w = read_tables(spark, path, "stock_events", "stock_event_warehouses")
    return warehouses.warehouse_stock_report(e, w)


def plan_stock_transfers(spark: SparkSession, path: str) -> DataFrame:
    """Units to move from the warehouses that hold a product to those that are short of it."""
    e, w = read_tables(spark, path, "stock_events", "stock_event_warehouses")
    return warehouses.plan_stock_transfers(e, w)


def recommend_products(spark: SparkSession, path: str) -> DataFrame:
    """Ten active products for each buying customer that they haven't bought yet."""
    o, i, p = read_tables(spark, path, "shop_orders", "shop_order_items", "shop_products")
    return recommend.recommend_products(recommend.purchases(o, i), p)


def predict_customer_value(spark: SparkSession, path: str, cut_off: dt.datetime = dt.datetime(2026, 4, 1),
                           folder: str | None = None) -> DataFrame:
    """Each customer's predicted spend in the quarter from ``cut_off``, next to what they spent.

    ``folder`` gets the trained ``model`` and its ``errors`` beside those of a simple prediction."""
    (o,) = read_tables(spark, path, "shop_orders")
    folder = folder or work_dir(spark, "spend-forecast")
    rows = spend_forecast.quarters(o, cut_off)
    spend_forecast.fit(rows.where(F.col("cut") < F.lit(cut_off))).write.parquet(f"{folder}/model")
    predicted = spend_forecast.predict(rows.where(F.col("cut") == F.lit(cut_off)),
                                       spark.read.parquet(f"{folder}/model"))
    spend_forecast.errors(predicted).write.parquet(f"{folder}/errors")
    return predicted.select("customer_id", "predicted_spend", F.col("spend").alias("actual_spend"))


def rolling_active_buyers(spark: SparkSession, path: str, summaries: str | None = None) -> DataFrame:
    """Different customers in the week, month and year up to each day, from stored summaries."""
    (o,) = read_tables(spark, path, "shop_orders")
    folder = summaries or work_dir(spark, "daily-buyers")
    buyers.add_days(o, folder)
    return buyers.distinct_buyers(spark.read.parquet(folder))
