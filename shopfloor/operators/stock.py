"""Stock against demand: cover at order time, sales around restocks, age and value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.as_of import totals_at
from shopfloor.functions.ranking import running_sum
from shopfloor.operators.kpis import total

RESTOCK_WINDOW = dt.timedelta(days=14)


def orders_beyond_stock(orders: DataFrame, items: DataFrame, events: DataFrame) -> DataFrame:
    """Ordered products that the stock at the moment of the order didn't cover.

    Several lines of an order with the same product are one demand.  Stock is the net of
    the product's movements up to and including the order's time; orders don't use it up
    for one another.  Negative stock covers nothing, like none.
    """
    demand = items.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("units_ordered"), total(F.sum("line_total")).alias("revenue"))
    placed = demand.join(orders.select("order_id", "customer_id", "order_date", "order_status"),
                         "order_id").withColumn("at", F.col("order_date"))
    moves = events.select("product_id", F.col("event_timestamp").alias("at"),
                          F.col("quantity_change").alias("stock_at_order"))
    short = F.col("units_ordered") - F.greatest("stock_at_order", F.lit(0))
    return (totals_at(placed, moves, "product_id", "at", ["stock_at_order"])
            .withColumn("units_short", short).where("units_short > 0")
            .select("order_id", "product_id", "customer_id", "order_date", "order_status",
                    "units_ordered", "stock_at_order", "units_short", "revenue"))


def sales_after_restock(orders: DataFrame, items: DataFrame, events: DataFrame,
                        window: dt.timedelta = RESTOCK_WINDOW) -> DataFrame:
    """What customers ordered of a product in the time before and after each restock.

    An order at the very moment of the restock is after it.  An order counts for every
    restock that is near enough.  What was ordered between two moments is the difference of
    the totals ordered before each, so overlapping windows cost no more than separate ones.
    """
    sales = (items.join(orders.select("order_id", "order_date"), "order_id")
             .groupBy("product_id", F.col("order_date").alias("at"))
             .agg(F.sum("quantity").alias("units"), total(F.sum("line_total")).alias("revenue")))
    restocks = events.where("event_type = 'restock'").select(
        "event_id", "product_id", F.col("event_timestamp").alias("restocked_at"),
        F.col("quantity_change").alias("units_restocked"))
    moments = restocks.withColumn("side", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn(
        "at", F.col("restocked_at") + F.col("side") * F.lit(window))
    ordered = totals_at(moments, sales, "product_id", "at", ["units", "revenue"], inclusive=False)

    def until(side: int, column: str):
        return F.sum(F.when(F.col("side") == side, F.col(column)))

    return ordered.groupBy("event_id", "product_id", "restocked_at", "units_restocked").agg(
        (until(0, "units") - until(-1, "units")).alias("units_before"),
        (until(1, "units") - until(0, "units")).alias("units_after"),
        total(until(1, "revenue") - until(0, "revenue")).alias("revenue_after"))


def inventory_aging(events: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """The units on hand by the receipt they came from, first in, first out.

    Every movement that adds units is a receipt.  Outgoing units use up the earliest
    receipts, whenever they left, so a receipt keeps what its product received up to then
    beyond all that ever went out.
    """
    change = F.col("quantity_change")
    gone = events.groupBy("product_id").agg(
        F.sum(F.when(change < 0, -change).otherwise(0)).alias("units_gone"))
    receipts = running_sum(events.where(change > 0), ["product_id"], ["event_timestamp", "event_id"],
                           F.to_date("event_timestamp"), {"received": change})
    left = F.least(F.col("received") - F.col("units_gone"), change)
    return (receipts.join(gone, "product_id").withColumn("units_left", left).where("units_left > 0")
            .join(products.select("product_id", "price"), "product_id", "left")
            .select("event_id", "product_id", F.col("event_timestamp").alias("received_at"),
                    change.alias("units_received"), "units_left",
                    F.datediff(F.lit(as_of), F.to_date("event_timestamp")).alias("days_on_hand"),
                    total(F.col("units_left") * F.col("price")).alias("stock_value")))


def stock_value_by_category(products: DataFrame, events: DataFrame) -> DataFrame:
    """Units on hand per category at catalogue price, and the units that negative stock is short."""
    stock = events.groupBy("product_id").agg(F.sum("quantity_change").alias("stock"))
    on_hand = F.greatest(F.coalesce("stock", F.lit(0)), F.lit(0))
    return (products.select("product_id", "category", "price").join(stock, "product_id", "left")
            .groupBy("category").agg(
                F.count("*").alias("products"), F.sum(on_hand).alias("units_on_hand"),
                total(F.sum(on_hand * F.col("price"))).alias("stock_value"),
                F.sum(F.greatest(-F.coalesce("stock", F.lit(0)), F.lit(0))).alias("units_short")))


ORDERS_BEYOND_STOCK_SQL = """
SELECT * EXCLUDE revenue, units_ordered - greatest(stock_at_order, 0) AS units_short, revenue
FROM (SELECT o.order_id, i.product_id, o.customer_id, o.order_date, o.order_status,
             sum(i.quantity)::BIGINT AS units_ordered,
             coalesce((SELECT sum(e.quantity_change) FROM stock_events e
                       WHERE e.product_id = i.product_id AND e.event_timestamp <= o.order_date),
                      0)::BIGINT AS stock_at_order,
             sum(i.line_total)::DECIMAL(38,2) AS revenue
      FROM shop_orders o JOIN shop_order_items i USING (order_id)
      GROUP BY o.order_id, i.product_id, o.customer_id, o.order_date, o.order_status)
WHERE units_ordered > greatest(stock_at_order, 0)
"""

SALES_AFTER_RESTOCK_SQL = """
SELECT r.event_id, r.product_id, r.event_timestamp AS restocked_at, r.quantity_change AS units_restocked,
       coalesce(sum(s.quantity) FILTER (s.order_date < r.event_timestamp), 0)::BIGINT AS units_before,
       coalesce(sum(s.quantity) FILTER (s.order_date >= r.event_timestamp), 0)::BIGINT AS units_after,
       coalesce(sum(s.line_total) FILTER (s.order_date >= r.event_timestamp), 0)::DECIMAL(38,2)
FROM stock_events r
LEFT JOIN (SELECT * FROM shop_order_items JOIN shop_orders USING (order_id)) s
  ON s.product_id = r.product_id AND s.order_date >= r.event_timestamp - INTERVAL 14 DAY
 AND s.order_date < r.event_timestamp + INTERVAL 14 DAY
WHERE r.event_type = 'restock' GROUP BY ALL
"""

INVENTORY_AGING_SQL = """
WITH receipts AS (
  SELECT *, sum(quantity_change) OVER (PARTITION BY product_id ORDER BY event_timestamp DESC, event_id DESC)
            - quantity_change AS later
  FROM stock_events WHERE quantity_change > 0),
stock AS (SELECT product_id, sum(quantity_change) AS units FROM stock_events GROUP BY product_id)
SELECT event_id, r.product_id, event_timestamp, quantity_change,
       least(quantity_change, units - later)::BIGINT AS units_left,
       date_diff('day', event_timestamp::DATE, DATE '2026-07-01')::INT AS days_on_hand,
       (least(quantity_change, units - later) * price)::DECIMAL(38,2) AS stock_value
FROM receipts r JOIN stock USING (product_id) LEFT JOIN shop_products p ON p.product_id = r.product_id
WHERE units > later
"""

STOCK_VALUE_BY_CATEGORY_SQL = """
SELECT category, count(*) AS products, sum(greatest(stock, 0))::BIGINT AS units_on_hand,
       sum(greatest(stock, 0) * price)::DECIMAL(38,2) AS stock_value,
       -sum(least(stock, 0))::BIGINT AS units_short
FROM (SELECT p.product_id, category, price, coalesce(sum(quantity_change), 0) AS stock
      FROM shop_products p LEFT JOIN stock_events e ON e.product_id = p.product_id GROUP BY ALL)
GROUP BY category
"""
