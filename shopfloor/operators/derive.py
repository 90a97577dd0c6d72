"""Business rules: pricing, order totals, running sentiment, spend and segments.

The rules that produce pricing, totals, sentiment and loyalty segments, as
operators over any tables of the store's shape, so they can re-derive or
audit stored values as well as generate them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.ranking import running_sum
from shopfloor.operators.kpis import total
from shopfloor.schema import NEGATIVE_STATUSES

FLAT_TAX_RATE = Decimal("0.0825")

# Sentiment from the running share of cancelled or returned orders.
NEGATIVE_SHARE_ABOVE = 0.25
NEUTRAL_SHARE_ABOVE = 0.1

# Lifetime-value bucket: spend below 500 is low, below 2000 medium, else high.
BUCKET_LOW_BELOW = 500
BUCKET_MEDIUM_BELOW = 2000
# Loyalty tier from spend: over 4000 platinum, over 2000 gold, over 1000 silver.
TIER_PLATINUM_OVER = 4000
TIER_GOLD_OVER = 2000
TIER_SILVER_OVER = 1000


def price_order_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Re-price lines from the catalogue.

    ``priced_total = round(quantity * (catalogue_price - discount_amount), 2)``
    with the line's own per-unit discount; ``matches`` says whether the stored
    unit price and line total agree.  Lines whose product is missing drop out.
    """
    cat = products.select("product_id", F.col("price").alias("catalogue_price"))
    priced = F.round(F.col("quantity") * (F.col("catalogue_price") - F.col("discount_amount")),
                     2).cast("decimal(38,2)")
    return (items.join(cat, "product_id", "inner")
            .select("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                    "line_total", "catalogue_price", priced.alias("priced_total"))
            .withColumn("matches",
                        F.coalesce((F.col("unit_price") == F.col("catalogue_price"))
                                   & (F.col("line_total") == F.col("priced_total")),
                                   F.lit(False))))


def recompute_order_totals(orders: DataFrame, items: DataFrame,
                           tax_rate: Decimal = FLAT_TAX_RATE) -> DataFrame:
    """Subtotal from the lines, flat-rate tax rounded half-up, total with shipping.

    The lines' own ``tax_rate`` is not used.  ``changed`` flags orders where any
    of the three differs from the stored value.
    """
    sums = items.groupBy("order_id").agg(F.sum("line_total").alias("lines_total"))
    sub = total(F.coalesce(F.col("lines_total"), F.lit(0)))
    tax = F.round(F.col("new_subtotal") * F.lit(tax_rate), 2).cast("decimal(38,2)")
    out = (orders.select("order_id", "subtotal", "shipping_cost", "tax_amount", "total_amount")
           .join(sums, "order_id", "left")
           .withColumn("new_subtotal", sub)
           .withColumn("new_tax", tax)
           .withColumn("new_total",
                       total(F.col("new_subtotal") + F.col("shipping_cost") + F.col("new_tax"))))
    changed = (~F.col("new_subtotal").eqNullSafe(F.col("subtotal"))
               | ~F.col("new_tax").eqNullSafe(F.col("tax_amount"))
               | ~F.col("new_total").eqNullSafe(F.col("total_amount")))
    return out.select("order_id", F.col("new_subtotal").alias("subtotal"),
                      F.col("new_tax").alias("tax_amount"),
                      F.col("new_total").alias("total_amount"), changed.alias("changed"))


def is_negative_status():
    return F.col("order_status").isin(*NEGATIVE_STATUSES)


def running_sentiment(orders: DataFrame, order_by: tuple[str, str] = ("order_date", "order_id"),
                      bucket=None) -> DataFrame:
    """Per order, the customer's orders so far and how many were cancelled or returned.

    Share above 0.25 is ``negative``, above 0.1 ``neutral``, else ``positive``.
    Orders are taken per customer in ``order_by`` order.  The running counts are
    split by day of ``order_date`` (see :func:`running_sum`), so a customer with
    a large share of all orders does not end up in a single task.
    """
    bucket = bucket if bucket is not None else F.to_date(order_by[0])
    base = orders.select("order_id", "customer_id", *[c for c in order_by
                                                      if c not in ("order_id", "customer_id")],
                         "order_status")
    runs = running_sum(base, ["customer_id"], list(order_by), bucket,
                       {"orders_so_far": F.lit(1).cast("bigint"),
                        "bad_so_far": is_negative_status().cast("bigint")})
    share = F.col("bad_so_far") / F.col("orders_so_far")
    label = (F.when(share > NEGATIVE_SHARE_ABOVE, "negative")
             .when(share > NEUTRAL_SHARE_ABOVE, "neutral").otherwise("positive"))
    return runs.select("order_id", "customer_id", "orders_so_far", "bad_so_far",
                       label.alias("derived_sentiment"))


def customer_spend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Lifetime spend (sum of total_amount), order count and bad-outcome count per customer."""
    per = orders.groupBy("customer_id").agg(
        total(F.sum("total_amount")).alias("spend"),
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(is_negative_status()).alias("negative_orders"))
    return (customers.select("customer_id").join(per, "customer_id", "left")
            .select("customer_id", F.coalesce("spend", F.lit(0).cast("decimal(38,2)")).alias("spend"),
                    F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count"),
                    F.coalesce("negative_orders", F.lit(0).cast("bigint"))
                    .alias("negative_orders")))


def loyalty_tier(spend: Column) -> Column:
    """The tier for a spend; up to 1000 it is the stored ``loyalty_tier``."""
    return (F.when(spend > TIER_PLATINUM_OVER, "platinum").when(spend > TIER_GOLD_OVER, "gold")
            .when(spend > TIER_SILVER_OVER, "silver").otherwise(F.col("loyalty_tier")))


def segment_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Lifetime-value bucket and loyalty tier from spend.

    Spend of exactly 2000 is ``high`` but only ``silver``; at or below 1000 the
    stored tier is kept, and any spend over 1000 overwrites it, so a stored
    ``platinum`` can be demoted.
    """
    spend = customer_spend(customers, orders).select("customer_id", "spend")
    s = F.col("spend")
    bucket = (F.when(s < BUCKET_LOW_BELOW, "low").when(s < BUCKET_MEDIUM_BELOW, "medium")
              .otherwise("high"))
    return (customers.select("customer_id", "loyalty_tier").join(spend, "customer_id")
            .select("customer_id", "spend", bucket.alias("lifetime_value_bucket"),
                    loyalty_tier(s).alias("loyalty_tier")))


def loyalty_tier_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The periods in which each customer held each tier, as their running spend grew.

    Orders at the same instant take effect together.  A change of tier shows in the spend
    before and after an instant alone, so only changes, a few for each customer, are put in
    line; the orders of a customer with very many are summed in day-sized stretches.
    """
    instants = orders.groupBy("customer_id", "order_date").agg(F.sum("total_amount").alias("amount"))
    spend = running_sum(instants, ["customer_id"], ["order_date"], F.to_date("order_date"),
                        {"spend": F.col("amount")})
    stored = customers.select("customer_id", "loyalty_tier")
    changes = spend.join(stored, "customer_id").where(
        loyalty_tier(F.col("spend")) != loyalty_tier(F.col("spend") - F.col("amount")))
    starts = changes.select("customer_id", loyalty_tier(F.col("spend")).alias("loyalty_tier"),
                            F.col("order_date").alias("valid_from"), total("spend").alias("spend_at_start"))
    first = stored.select("*", F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                          total(F.lit(0)).alias("spend_at_start"))
    line = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("valid_from"))
    return first.unionByName(starts).select(
        "customer_id", F.row_number().over(line).alias("period"), "loyalty_tier", "valid_from",
        F.lead("valid_from").over(line).alias("valid_to"), "spend_at_start")


def product_units_sold(products: DataFrame, items: DataFrame) -> DataFrame:
    """Units ordered and line count per product, 0 for products never ordered."""
    per = items.groupBy("product_id").agg(F.sum("quantity").alias("units_sold"),
                                          F.count(F.lit(1)).alias("lines"))
    return (products.select("product_id").join(per, "product_id", "left")
            .select("product_id",
                    F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


PRICE_ORDER_LINES_SQL = """
SELECT oi.order_item_id, oi.order_id, oi.product_id, oi.quantity, oi.unit_price, oi.line_total,
       p.price AS catalogue_price,
       CAST(ROUND(oi.quantity * (p.price - oi.discount_amount), 2) AS DECIMAL(38,2))
           AS priced_total,
       COALESCE(oi.unit_price = p.price
                AND oi.line_total = ROUND(oi.quantity * (p.price - oi.discount_amount), 2),
                false) AS matches
FROM shop_order_items oi JOIN shop_products p ON p.product_id = oi.product_id
"""

RECOMPUTE_ORDER_TOTALS_SQL = """
WITH s AS (SELECT o.order_id, o.shipping_cost, o.subtotal AS old_sub, o.tax_amount AS old_tax,
                  o.total_amount AS old_total,
                  CAST(COALESCE((SELECT SUM(line_total) FROM shop_order_items oi
                                 WHERE oi.order_id = o.order_id), 0) AS DECIMAL(38,2)) AS sub
           FROM shop_orders o),
t AS (SELECT *, CAST(ROUND(sub * 0.0825, 2) AS DECIMAL(38,2)) AS tax FROM s)
SELECT order_id, sub AS subtotal, tax AS tax_amount,
       CAST(sub + shipping_cost + tax AS DECIMAL(38,2)) AS total_amount,
       (sub IS DISTINCT FROM old_sub OR tax IS DISTINCT FROM old_tax
        OR CAST(sub + shipping_cost + tax AS DECIMAL(38,2)) IS DISTINCT FROM old_total) AS changed
FROM t
"""

RUNNING_SENTIMENT_SQL = """
WITH r AS (
  SELECT order_id, customer_id,
         COUNT(*) OVER w AS orders_so_far,
         SUM(CASE WHEN order_status IN ('cancelled', 'returned') THEN 1 ELSE 0 END) OVER w
             AS bad_so_far
  FROM shop_orders
  WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT order_id, customer_id, CAST(orders_so_far AS BIGINT) AS orders_so_far,
       CAST(bad_so_far AS BIGINT) AS bad_so_far,
       CASE WHEN bad_so_far * 1.0 / orders_so_far > 0.25 THEN 'negative'
            WHEN bad_so_far * 1.0 / orders_so_far > 0.1 THEN 'neutral'
            ELSE 'positive' END AS derived_sentiment
FROM r
"""

CUSTOMER_SPEND_SQL = """
SELECT c.customer_id, CAST(COALESCE(SUM(o.total_amount), 0) AS DECIMAL(38,2)) AS spend,
       CAST(COUNT(o.order_id) AS BIGINT) AS order_count,
       CAST(COUNT(*) FILTER (WHERE o.order_status IN ('cancelled', 'returned')) AS BIGINT)
           AS negative_orders
FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id
"""

SEGMENT_CUSTOMERS_SQL = """
WITH s AS (SELECT c.customer_id, c.loyalty_tier,
                  CAST(COALESCE(SUM(o.total_amount), 0) AS DECIMAL(38,2)) AS spend
           FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
           GROUP BY c.customer_id, c.loyalty_tier)
SELECT customer_id, spend,
       CASE WHEN spend < 500 THEN 'low' WHEN spend < 2000 THEN 'medium' ELSE 'high' END
           AS lifetime_value_bucket,
       CASE WHEN spend > 4000 THEN 'platinum' WHEN spend > 2000 THEN 'gold'
            WHEN spend > 1000 THEN 'silver' ELSE loyalty_tier END AS loyalty_tier
FROM s
"""

PRODUCT_UNITS_SOLD_SQL = """
SELECT p.product_id, CAST(COALESCE(SUM(oi.quantity), 0) AS BIGINT) AS units_sold,
       CAST(COUNT(oi.order_item_id) AS BIGINT) AS lines
FROM shop_products p LEFT JOIN shop_order_items oi ON oi.product_id = p.product_id
GROUP BY p.product_id
"""
