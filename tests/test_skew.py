"""Jobs stay right when one customer and one product hold a third of all rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from store_checks import assert_same
from pyspark.sql import functions as F

from shopfloor.operators import analytics, derive
from shopfloor.plans import analysis, reporting
from shopfloor.schema import SPECS


@pytest.fixture(scope="module")
def skewed_store(spark) -> str:
    """A made-up store: customer C0 places a third of the orders, product P0 is on a
    third of the lines and has a third of the stock events."""
    folder = tempfile.mkdtemp(prefix="skewed-")
    n_orders, n_lines, n_events = 6000, 15000, 9000
    base = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    customers = spark.range(300).select(
        F.format_string("C%d", "id").alias("customer_id"), F.lit("Ann").alias("first_name"),
        F.format_string("L%d", "id").alias("last_name"),
        F.format_string("c%d@x.test", "id").alias("email"), F.lit(None).cast("string")
        .alias("phone"), base.alias("created_at"), F.lit(True).alias("marketing_opt_in"),
        F.lit("bronze").alias("loyalty_tier"), F.lit("low").alias("lifetime_value_bucket"))
    products = spark.range(50).select(
        F.format_string("P%d", "id").alias("product_id"), F.lit("Thing").alias("name"),
        F.format_string("cat%d", F.col("id") % 4).alias("category"), F.lit("B").alias("brand"),
        (F.col("id") + 5).cast("decimal(18,2)").alias("price"), base.alias("created_at"),
        F.lit(100).cast("bigint").alias("inventory_count"), F.lit(True).alias("active_flag"))
    cust = F.when(F.col("id") % 3 == 0, F.lit("C0")).otherwise(
        F.format_string("C%d", F.col("id") % 299 + 1))
    statuses = F.array(*[F.lit(s) for s in ("pending", "shipped", "delivered", "cancelled",
                                            "returned")])
    channels = F.array(*[F.lit(c) for c in ("email", "sms", "social", "organic")])
    orders = spark.range(n_orders).select(
        F.format_string("O%05d", "id").alias("order_id"), cust.alias("customer_id"),
        (base + F.make_dt_interval(F.col("id") % 700, F.col("id") % 24)).alias("order_date"),
        F.element_at(statuses, (F.col("id") % 5 + 1).cast("int")).alias("order_status"),
        F.lit("1 Road").alias("shipping_address"), F.lit("Town").alias("shipping_city"),
        F.lit("ST").alias("shipping_state"), F.lit("01234").alias("shipping_postal_code"),
        F.lit("US").alias("shipping_country"),
        ((F.col("id") % 97) + 3).cast("decimal(18,2)").alias("subtotal"),
        F.lit(1).cast("decimal(18,2)").alias("shipping_cost"),
        F.lit(0).cast("decimal(18,2)").alias("tax_amount"),
        ((F.col("id") % 97) + 4).cast("decimal(18,2)").alias("total_amount"),
        F.lit("").alias("coupon_code"),
        F.element_at(channels, (F.col("id") % 4 + 1).cast("int")).alias("acquisition_channel"),
        F.lit("positive").alias("customer_sentiment"))
    prod = F.when(F.col("id") % 3 == 0, F.lit("P0")).otherwise(
        F.format_string("P%d", F.col("id") % 49 + 1))
    items = spark.range(n_lines).select(
        F.format_string("I%06d", "id").alias("order_item_id"),
        F.format_string("O%05d", F.col("id") % n_orders).alias("order_id"),
        prod.alias("product_id"), (F.col("id") % 4 + 1).alias("quantity"),
        F.lit(5).cast("decimal(18,2)").alias("unit_price"),
        (F.col("id") % 2).cast("decimal(18,2)").alias("discount_amount"),
        F.lit(9).cast("decimal(18,2)").alias("line_total"),
        F.lit("0.0800").cast("decimal(6,4)").alias("tax_rate"))
    kinds = F.array(*[F.lit(k) for k in ("restock", "sale", "sale", "return", "adjustment")])
    events = spark.range(n_events).select(
        F.format_string("E%06d", "id").alias("event_id"),
        F.when(F.col("id") % 3 == 0, F.lit("P0"))
        .otherwise(F.format_string("P%d", F.col("id") % 49 + 1)).alias("product_id"),
        F.element_at(kinds, (F.col("id") % 5 + 1).cast("int")).alias("event_type"),
        (F.col("id") % 11 - 5).alias("quantity_change"),
        (base + F.make_dt_interval(F.col("id") % 900, F.col("id") % 24, F.col("id") % 60))
        .alias("event_timestamp"),
        F.lit(None).cast("string").alias("note"), F.lit("system").alias("actor"))
    for name, df in (("shop_customers", customers), ("shop_products", products),
                     ("shop_orders", orders), ("shop_order_items", items),
                     ("stock_events", events)):
        df.select(*SPECS[name].columns).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


CASES = [
    (analysis.running_sentiment, derive.RUNNING_SENTIMENT_SQL),
    (analysis.stock_level_timeline, analytics.STOCK_LEVEL_TIMELINE_SQL),
    (analysis.stockout_periods, analytics.STOCKOUT_PERIODS_SQL),
    (analysis.customer_order_gaps, analytics.CUSTOMER_ORDER_GAPS_SQL),
    (analysis.spend_distribution, analytics.SPEND_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_skewed_store(spark, skewed_store, job, sql):
    assert_same(job(spark, skewed_store), skewed_store, sql)
