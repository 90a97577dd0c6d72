"""Report jobs over a store folder.

Each job takes a session and the folder holding the store's Parquet tables,
reads only the tables it needs and returns a lazy DataFrame.  Column pruning
and filter push-down reach the Parquet scans because every step is a
DataFrame expression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import kpis, reports
from shopfloor.sources.store import read_tables

# The half-open order-date range of the period leaderboard.
PERIOD_START = dt.datetime(2025, 1, 1)
PERIOD_END = dt.datetime(2025, 7, 1)


def ltv_leaderboard(spark: SparkSession, path: str) -> DataFrame:
    """Top 50 customers by net revenue at line grain, with mix, pressure and last order."""
    c, o, i, e = read_tables(spark, path, "shop_customers", "shop_orders", "shop_order_items",
                             "stock_events")
    return reports.ltv_leaderboard(c, o, i, e, limit=50, grain="line")


def ltv_leaderboard_by_order(spark: SparkSession, path: str) -> DataFrame:
    """The leaderboard with each order's subtotal counted once."""
    c, o, i, e = read_tables(spark, path, "shop_customers", "shop_orders", "shop_order_items",
                             "stock_events")
    return reports.ltv_leaderboard(c, o, i, e, limit=50, grain="order")


def placed_between(orders: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Orders from ``start`` on and before ``end``."""
    return orders.where((F.col("order_date") >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))
                        & (F.col("order_date") < F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")))


def customer_kpis_for_period(spark: SparkSession, path: str, start: dt.datetime = PERIOD_START,
                             end: dt.datetime = PERIOD_END) -> DataFrame:
    """The customer KPI table as if only orders placed in ``[start, end)`` existed."""
    c, o, i = read_tables(spark, path, "shop_customers", "shop_orders", "shop_order_items")
    return kpis.customer_kpis(c, placed_between(o, start, end), i)


def leaderboard_for_period(spark: SparkSession, path: str,
                           start: dt.datetime = PERIOD_START,
                           end: dt.datetime = PERIOD_END) -> DataFrame:
    """The line-grain leaderboard over orders placed in ``[start, end)`` only."""
    c, o, i, e = read_tables(spark, path, "shop_customers", "shop_orders", "shop_order_items",
                             "stock_events")
    return reports.ltv_leaderboard(c, placed_between(o, start, end), i, e, limit=50, grain="line")


def customer_activity(spark: SparkSession, path: str) -> DataFrame:
    """Per customer with lines: activity figures at line grain and last order."""
    c, o, i = read_tables(spark, path, "shop_customers", "shop_orders", "shop_order_items")
    return reports.customer_activity(c, o, i, grain="line")


def customer_activity_by_order(spark: SparkSession, path: str) -> DataFrame:
    """The activity figures with each order's subtotal counted once."""
    c, o, i = read_tables(spark, path, "shop_customers", "shop_orders", "shop_order_items")
    return reports.customer_activity(c, o, i, grain="order")


def order_fact(spark: SparkSession, path: str) -> DataFrame:
    """One fact row per order that has lines."""
    o, i = read_tables(spark, path, "shop_orders", "shop_order_items")
    return kpis.order_fact(o, i)


def last_order(spark: SparkSession, path: str) -> DataFrame:
    """Each customer's newest order, its status and sentiment."""
    (o,) = read_tables(spark, path, "shop_orders")
    return kpis.last_order(o)


def channel_mix(spark: SparkSession, path: str) -> DataFrame:
    """Orders and share per customer and channel."""
    (o,) = read_tables(spark, path, "shop_orders")
    return kpis.channel_mix(o)


def organic_paid_mix(spark: SparkSession, path: str) -> DataFrame:
    """Each customer's organic and other-channel shares of orders."""
    (o,) = read_tables(spark, path, "shop_orders")
    return kpis.organic_paid_mix(o)


def dominant_channel(spark: SparkSession, path: str) -> DataFrame:
    """Each ordering customer's most frequent channel."""
    (o,) = read_tables(spark, path, "shop_orders")
    return kpis.dominant_channel(o)


def customer_sentiment_score(spark: SparkSession, path: str) -> DataFrame:
    """Mean sentiment score of each customer's orders."""
    (o,) = read_tables(spark, path, "shop_orders")
    return kpis.customer_sentiment_score(o)


def customer_kpis(spark: SparkSession, path: str) -> DataFrame:
    """The KPI table computed over the store (not written; see the load jobs)."""
    c, o, i = read_tables(spark, path, "shop_customers", "shop_orders", "shop_order_items")
    return kpis.customer_kpis(c, o, i)


def inventory_pressure(spark: SparkSession, path: str) -> DataFrame:
    """Mean sale over mean restock size across each customer's line-event pairs."""
    o, i, e = read_tables(spark, path, "shop_orders", "shop_order_items", "stock_events")
    return reports.inventory_pressure(o, i, e)


def event_ratio_pressure(spark: SparkSession, path: str) -> DataFrame:
    """Sale pairs over restock pairs across each customer's bought products."""
    o, i, e = read_tables(spark, path, "shop_orders", "shop_order_items", "stock_events")
    return reports.event_ratio_pressure(o, i, e)


def order_status_summary(spark: SparkSession, path: str) -> DataFrame:
    """Revenue by status at line grain; orders counts lines."""
    o, i = read_tables(spark, path, "shop_orders", "shop_order_items")
    return reports.order_status_summary(o, i, grain="line")


def order_status_summary_by_order(spark: SparkSession, path: str) -> DataFrame:
    """Revenue by status with each order counted once."""
    o, i = read_tables(spark, path, "shop_orders", "shop_order_items")
    return reports.order_status_summary(o, i, grain="order")


def category_contribution(spark: SparkSession, path: str) -> DataFrame:
    """Orders, revenue and mean discount per category sold."""
    i, p, o = read_tables(spark, path, "shop_order_items", "shop_products", "shop_orders")
    return reports.category_contribution(i, p, o)


def category_revenue_share(spark: SparkSession, path: str) -> DataFrame:
    """Each category's share of line revenue."""
    i, p = read_tables(spark, path, "shop_order_items", "shop_products")
    return reports.category_revenue_share(i, p)


def inventory_health_summary(spark: SparkSession, path: str) -> DataFrame:
    """The 25 products with the lowest net stock change."""
    p, e = read_tables(spark, path, "shop_products", "stock_events")
    return reports.inventory_health_summary(p, e, limit=25)


def inventory_deltas(spark: SparkSession, path: str) -> DataFrame:
    """Restocked and sold totals of the first five products by id."""
    p, e = read_tables(spark, path, "shop_products", "stock_events")
    return reports.inventory_deltas(p, e, limit=5)
