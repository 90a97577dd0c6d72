"""Customer, order and stock analytics beyond the core report.

Everything here is built from aggregates, equi-joins, bounded windows and the
skew-safe helpers in :mod:`shopfloor.functions.ranking`.  No step sorts a
whole table into one task: global percentiles and ranks use the
range-partitioned position helper, and per-key running totals are split by
day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.clock import epoch_seconds
from shopfloor.functions.ranking import (count_below_in_small_domain, nearest_rank, rank_below,
                                        running_sum)
from shopfloor.operators.derive import customer_spend, is_negative_status
from shopfloor.operators.kpis import total
from shopfloor.schema import CHANNELS

AS_OF = dt.date(2026, 7, 1)
SPEND_PERCENTILES = [0.10, 0.25, 0.50, 0.75, 0.90, 0.99]


def _date(d: dt.date) -> Column:
    return F.lit(d.isoformat()).cast("date")


def dominant_category(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Each buying customer's most frequent product category by lines; ties alphabetical."""
    lines = (items.select("order_id", "product_id")
             .join(orders.select("order_id", "customer_id"), "order_id")
             .join(products.select("product_id", "category"), "product_id"))
    per = lines.groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("n"))
    pick = F.min(F.struct((-F.col("n")).alias("neg"), F.col("category").alias("category")))
    return (per.groupBy("customer_id").agg(pick.alias("w"), F.sum("n").alias("lines"))
            .select("customer_id", F.col("w.category").alias("dominant_category"),
                    (-F.col("w.neg")).alias("category_lines"), "lines"))


def customer_recency(customers: DataFrame, orders: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Days from each customer's last order date to ``as_of`` (null without orders)."""
    last = orders.groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))
    return (customers.select("customer_id").join(last, "customer_id", "left")
            .select("customer_id", "last_order_date",
                    F.datediff(_date(as_of), F.to_date("last_order_date"))
                    .alias("days_since_last_order")))


def restock_recency(products: DataFrame, events: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Days since each product's last restock event (null if never restocked)."""
    last = (events.filter(F.col("event_type") == "restock").groupBy("product_id")
            .agg(F.max("event_timestamp").alias("last_restock")))
    return (products.select("product_id", "active_flag").join(last, "product_id", "left")
            .select("product_id", "active_flag", "last_restock",
                    F.datediff(_date(as_of), F.to_date("last_restock"))
                    .alias("days_since_restock")))


def order_line_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored subtotal differs from the sum of their line totals."""
    sums = items.groupBy("order_id").agg(F.sum("line_total").alias("lines_total"),
                                         F.count(F.lit(1)).alias("line_count"))
    lt = total(F.coalesce(F.col("lines_total"), F.lit(0)))
    return (orders.select("order_id", "subtotal").join(sums, "order_id", "left")
            .select("order_id", "subtotal", lt.alias("lines_total"),
                    F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"))
            .withColumn("difference", total(F.col("subtotal") - F.col("lines_total")))
            .filter(~F.col("subtotal").eqNullSafe(F.col("lines_total"))))


def stock_count_reconciliation(products: DataFrame, events: DataFrame) -> DataFrame:
    """Stored inventory count against the net of every stock movement, per product."""
    net = events.groupBy("product_id").agg(F.sum("quantity_change").alias("event_net"),
                                           F.count(F.lit(1)).alias("events"))
    return (products.select("product_id", "inventory_count").join(net, "product_id", "left")
            .select("product_id", "inventory_count",
                    F.coalesce("event_net", F.lit(0)).cast("bigint").alias("event_net"),
                    F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))
            .withColumn("difference", F.col("inventory_count") - F.col("event_net")))


def _keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).distinct().withColumn(f"_has_{key}", F.lit(True))


def table_time_profile(customers: DataFrame, products: DataFrame, orders: DataFrame,
                       items: DataFrame, events: DataFrame) -> DataFrame:
    """Rows, time range and orphaned references of each stored table."""
    def profile(name: str, df: DataFrame, time_col: str | None, orphan: Column | None):
        t = F.col(time_col) if time_col else F.lit(None).cast("timestamp_ntz")
        o = F.count_if(orphan) if orphan is not None else F.lit(0).cast("bigint")
        return df.agg(F.count(F.lit(1)).alias("rows"), F.min(t).alias("min_time"),
                      F.max(t).alias("max_time"), o.alias("orphans")).select(
            F.lit(name).alias("table_name"), "rows", "min_time", "max_time", "orphans")

    o2 = orders.join(_keys(customers, "customer_id"), "customer_id", "left")
    i2 = (items.join(_keys(orders, "order_id"), "order_id", "left")
          .join(_keys(products, "product_id"), "product_id", "left"))
    e2 = events.join(_keys(products, "product_id"), "product_id", "left")
    return (profile("shop_customers", customers, "created_at", None)
            .unionByName(profile("shop_products", products, "created_at", None))
            .unionByName(profile("shop_orders", o2, "order_date",
                                 F.col("_has_customer_id").isNull()))
            .unionByName(profile("shop_order_items", i2, None,
                                 F.col("_has_order_id").isNull()
                                 | F.col("_has_product_id").isNull()))
            .unionByName(profile("stock_events", e2, "event_timestamp",
                                 F.col("_has_product_id").isNull())))


def normalise_email(col: Column) -> Column:
    """Lower-cased, with leading and trailing white space (any Unicode kind) removed."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def duplicate_emails(customers: DataFrame) -> DataFrame:
    """Normalised emails held by two or more distinct customers, with their sorted ids."""
    pairs = customers.select(normalise_email(F.col("email")).alias("email"),
                             "customer_id").filter(F.col("email").isNotNull()).distinct()
    counts = pairs.groupBy("email").agg(F.count(F.lit(1)).alias("customers"))
    shared = pairs.join(counts.filter(F.col("customers") > 1), "email")
    return shared.groupBy("email", "customers").agg(
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))


def chronology_violations(customers: DataFrame, products: DataFrame, orders: DataFrame,
                          items: DataFrame) -> DataFrame:
    """Orders placed before their customer existed and lines before their product existed."""
    early_orders = (orders.select("order_id", "customer_id", "order_date")
                    .join(customers.select("customer_id", "created_at"), "customer_id")
                    .filter(F.col("order_date") < F.col("created_at"))
                    .select(F.lit("shop_orders").alias("table_name"),
                            F.col("order_id").alias("row_key"),
                            F.lit("order_before_customer").alias("issue"),
                            F.col("order_date").alias("event_time"),
                            F.col("created_at").alias("reference_time")))
    early_lines = (items.select("order_item_id", "order_id", "product_id")
                   .join(orders.select("order_id", "order_date"), "order_id")
                   .join(products.select("product_id", "created_at"), "product_id")
                   .filter(F.col("order_date") < F.col("created_at"))
                   .select(F.lit("shop_order_items").alias("table_name"),
                           F.col("order_item_id").alias("row_key"),
                           F.lit("line_before_product").alias("issue"),
                           F.col("order_date").alias("event_time"),
                           F.col("created_at").alias("reference_time")))
    return early_orders.unionByName(early_lines)


def order_value_outliers(orders: DataFrame, p: float = 0.99) -> DataFrame:
    """Orders with a subtotal strictly above the exact nearest-rank ``p`` percentile."""
    cut = nearest_rank(orders.select("subtotal"), "subtotal", [p]).select("value").scalar()
    return (orders.select("order_id", "customer_id", "subtotal",
                          cut.cast("decimal(18,2)").alias("p99"))
            .filter(F.col("subtotal") > F.col("p99")))


def spend_distribution(customers: DataFrame, orders: DataFrame,
                       ps: list[float] = SPEND_PERCENTILES) -> DataFrame:
    """Exact nearest-rank percentiles of lifetime spend over all customers."""
    spend = customer_spend(customers, orders).select("spend")
    return (nearest_rank(spend, "spend", ps)
            .select("percentile", F.col("value").alias("spend"),
                    F.col("n").alias("customers")))


def monthly_revenue_trend(orders: DataFrame) -> DataFrame:
    """Orders and subtotal revenue per calendar month, with growth over the month before."""
    per = (orders.groupBy(F.trunc(F.col("order_date"), "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("orders"), total(F.sum("subtotal")).alias("revenue")))
    prev = per.select(F.add_months("month", 1).alias("month"),
                      F.col("revenue").alias("prev_revenue"))
    growth = ((F.col("revenue") - F.col("prev_revenue")).cast("double")
              / F.nullif(F.col("prev_revenue").cast("double"), F.lit(0.0)))
    return (per.join(prev, "month", "left")
            .select("month", "orders", "revenue", "prev_revenue", growth.alias("growth")))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort active in each later month."""
    month = F.trunc(F.col("order_date"), "month")
    active = orders.select("customer_id", month.alias("month")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = F.months_between("month", "cohort_month").cast("int")
    per = (active.join(cohort, "customer_id")
           .groupBy("cohort_month", offset.alias("month_offset"))
           .agg(F.count(F.lit(1)).alias("active_customers")))
    return (per.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def rfm_segments(orders: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 from the share of strictly worse customers."""
    per = orders.groupBy("customer_id").agg(
        F.datediff(_date(as_of), F.to_date(F.max("order_date"))).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        total(F.sum("total_amount")).alias("monetary"))
    n = F.col("_n")
    # Worse recency = more days; worse frequency and monetary = smaller values.
    # Recency (days in the calendar span) and frequency (distinct order counts)
    # have few distinct values; monetary needs the distributed rank.
    ranked = count_below_in_small_domain(per, "recency_days", "w_r", descending=True)
    ranked = count_below_in_small_domain(ranked, "frequency", "w_f")
    ranked = rank_below(ranked, "monetary", "w_m")
    counted = ranked.withColumn("_n", per.agg(F.count(F.lit(1))).scalar())

    def score(w: str) -> Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(w) / n)).cast("int")

    return counted.select("customer_id", "recency_days", "frequency", "monetary",
                          score("w_r").alias("r_score"), score("w_f").alias("f_score"),
                          score("w_m").alias("m_score"))


def stock_level_timeline(events: DataFrame) -> DataFrame:
    """Running stock of each product after every movement, in event-time order."""
    runs = running_sum(events.select("event_id", "product_id", "event_timestamp",
                                     "quantity_change"),
                       ["product_id"], ["event_timestamp", "event_id"],
                       F.to_date("event_timestamp"),
                       {"stock_after": F.col("quantity_change").cast("bigint")})
    return runs


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """Shortest, longest and mean days between consecutive orders of repeat customers.

    The mean is ``(last - first) / (orders - 1)``; the shortest and longest gap
    need each order's predecessor, found with a ``lag`` over the customer's
    orders split by month so that one busy customer is spread over many tasks,
    plus one boundary row per month taken from the month before.
    """
    secs = epoch_seconds("order_date")
    base = orders.select("customer_id", "order_id", "order_date", secs.alias("t"),
                         F.trunc(F.col("order_date"), "month").alias("m"))
    w = Window.partitionBy("customer_id", "m").orderBy("order_date", "order_id")
    inner = base.select("customer_id", "m", "t", (F.col("t") - F.lag("t").over(w)).alias("gap"))
    # The first order of a month follows the customer's last order of an earlier month.
    bounds = base.groupBy("customer_id", "m").agg(F.min("t").alias("first_t"),
                                                  F.max("t").alias("last_t"))
    prev = Window.partitionBy("customer_id").orderBy("m")
    cross = bounds.select("customer_id",
                          (F.col("first_t") - F.lag("last_t").over(prev)).alias("gap"))
    gaps = inner.select("customer_id", "gap").unionByName(cross).filter(F.col("gap").isNotNull())
    stats = gaps.groupBy("customer_id").agg(F.min("gap").alias("g_min"),
                                            F.max("gap").alias("g_max"))
    span = base.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"),
                                           F.min("t").alias("t0"), F.max("t").alias("t1"))
    return (span.filter(F.col("orders") >= 2).join(stats, "customer_id")
            .select("customer_id", "orders",
                    (F.col("g_min") / 86400.0).alias("min_gap_days"),
                    (F.col("g_max") / 86400.0).alias("max_gap_days"),
                    ((F.col("t1") - F.col("t0")) / 86400.0 / (F.col("orders") - 1))
                    .alias("mean_gap_days")))


def coupon_performance(orders: DataFrame) -> DataFrame:
    """Orders, mean subtotal and bad-outcome rate per coupon; null and '' are one group."""
    code = F.when(F.col("coupon_code") == "", F.lit(None)).otherwise(F.col("coupon_code"))
    return (orders.groupBy(code.alias("coupon_code"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 (F.sum("subtotal").cast("double") / F.count(F.lit(1))).alias("avg_subtotal"),
                 (F.count_if(is_negative_status()) / F.count(F.lit(1))).alias("bad_rate")))


def geo_revenue_rollup(orders: DataFrame) -> DataFrame:
    """Orders and total revenue per (country, state), per country and overall."""
    g = orders.rollup("shipping_country", "shipping_state").agg(
        F.count(F.lit(1)).alias("orders"), total(F.sum("total_amount")).alias("revenue"),
        F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return g.select("shipping_country", "shipping_state", level.cast("int").alias("level"),
                    "orders", "revenue")


def channel_status_cube(orders: DataFrame) -> DataFrame:
    """Order counts and subtotal revenue for every channel x status combination and subtotal."""
    g = orders.cube("acquisition_channel", "order_status").agg(
        F.count(F.lit(1)).alias("orders"), total(F.sum("subtotal")).alias("revenue"),
        F.grouping("acquisition_channel").alias("g1"), F.grouping("order_status").alias("g2"))
    return g.select("acquisition_channel", "order_status",
                    (F.col("g1") + F.col("g2")).cast("int").alias("grouping_level"),
                    "orders", "revenue")


def repeat_purchase_rate(orders: DataFrame) -> DataFrame:
    """Share of customers ordering again, by the channel of their first order."""
    first = F.min(F.struct("order_date", "order_id", "acquisition_channel"))
    per = orders.groupBy("customer_id").agg(first.alias("f"), F.count(F.lit(1)).alias("n"))
    return (per.groupBy(F.col("f.acquisition_channel").alias("first_channel"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("n") >= 2).alias("repeat_customers"))
            .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers")))


def channel_share_pivot(orders: DataFrame) -> DataFrame:
    """One row per customer with the share of orders from each of the six channels."""
    n = F.count(F.lit(1))
    return orders.groupBy("customer_id").agg(*[
        (F.count_if(F.col("acquisition_channel") == c) / n).alias(f"{c}_share")
        for c in CHANNELS])


def stockout_periods(events: DataFrame) -> DataFrame:
    """Periods with running stock at or below zero, from the emptying to the refilling event.

    One pass gives each event the stock before and after it and its number.  Only events
    that empty or refill a product go on; each period is an emptying event and the
    refilling one after it, if any.  Both steps are summed in day-sized stretches, so no
    product is handled by a single task.
    """
    after, before = F.col("stock_after"), F.col("stock_after") - F.col("quantity_change")
    runs = running_sum(events.select("event_id", "product_id", "event_timestamp", "quantity_change"),
                       ["product_id"], ["event_timestamp", "event_id"], F.to_date("event_timestamp"),
                       {"stock_after": F.col("quantity_change"), "seq": F.lit(1)})
    first = F.col("seq") == 1
    switches = (runs.withColumn("empties", (after <= 0) & ((before > 0) | first))
                .where(F.col("empties") | ((after > 0) & (before <= 0) & ~first)))
    periods = running_sum(switches, ["product_id"], ["seq"], F.to_date("event_timestamp"),
                          {"period": F.col("empties").cast("int")})

    def at(empties: bool, column: str) -> Column:
        return F.max(F.when(F.col("empties") == empties, F.col(column)))

    counts = events.groupBy("product_id").agg(F.count("*").alias("events"))
    return (periods.groupBy("product_id", "period").agg(
                at(True, "event_id").alias("start_event_id"), at(True, "event_timestamp").alias("started_at"),
                at(False, "event_timestamp").alias("ended_at"), at(True, "seq").alias("start"),
                at(False, "seq").alias("end"))
            .join(counts, "product_id")
            .select("product_id", "start_event_id", "started_at", "ended_at",
                    (F.coalesce("end", F.col("events") + 1) - F.col("start")).alias("events_in_period")))


DOMINANT_CATEGORY_SQL = """
WITH per AS (
  SELECT o.customer_id, p.category, COUNT(*) AS n
  FROM shop_order_items oi JOIN shop_orders o ON o.order_id = oi.order_id
  JOIN shop_products p ON p.product_id = oi.product_id
  GROUP BY o.customer_id, p.category),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY n DESC, category) AS rn,
             SUM(n) OVER (PARTITION BY customer_id) AS lines FROM per)
SELECT customer_id, category AS dominant_category, CAST(n AS BIGINT) AS category_lines,
       CAST(lines AS BIGINT) AS lines
FROM r WHERE rn = 1
"""

CUSTOMER_RECENCY_SQL = """
SELECT c.customer_id, MAX(o.order_date) AS last_order_date,
       CAST(date_diff('day', CAST(MAX(o.order_date) AS DATE), DATE '2026-07-01') AS INTEGER)
           AS days_since_last_order
FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id
"""

RESTOCK_RECENCY_SQL = """
SELECT p.product_id, p.active_flag, MAX(e.event_timestamp) AS last_restock,
       CAST(date_diff('day', CAST(MAX(e.event_timestamp) AS DATE), DATE '2026-07-01') AS INTEGER)
           AS days_since_restock
FROM shop_products p
LEFT JOIN stock_events e ON e.product_id = p.product_id AND e.event_type = 'restock'
GROUP BY p.product_id, p.active_flag
"""

ORDER_LINE_RECONCILIATION_SQL = """
WITH s AS (
  SELECT o.order_id, o.subtotal,
         CAST(COALESCE(SUM(oi.line_total), 0) AS DECIMAL(38,2)) AS lines_total,
         CAST(COUNT(oi.order_item_id) AS BIGINT) AS line_count
  FROM shop_orders o LEFT JOIN shop_order_items oi ON oi.order_id = o.order_id
  GROUP BY o.order_id, o.subtotal)
SELECT order_id, subtotal, lines_total, line_count,
       CAST(subtotal - lines_total AS DECIMAL(38,2)) AS difference
FROM s WHERE subtotal IS DISTINCT FROM lines_total
"""

STOCK_COUNT_RECONCILIATION_SQL = """
SELECT p.product_id, p.inventory_count,
       CAST(COALESCE(SUM(e.quantity_change), 0) AS BIGINT) AS event_net,
       CAST(COUNT(e.event_id) AS BIGINT) AS events,
       CAST(p.inventory_count - COALESCE(SUM(e.quantity_change), 0) AS BIGINT) AS difference
FROM shop_products p LEFT JOIN stock_events e ON e.product_id = p.product_id
GROUP BY p.product_id, p.inventory_count
"""

TABLE_TIME_PROFILE_SQL = """
SELECT 'shop_customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       MIN(created_at) AS min_time, MAX(created_at) AS max_time, CAST(0 AS BIGINT) AS orphans
FROM shop_customers
UNION ALL
SELECT 'shop_products', COUNT(*), MIN(created_at), MAX(created_at), 0 FROM shop_products
UNION ALL
SELECT 'shop_orders', COUNT(*), MIN(order_date), MAX(order_date),
       COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM shop_customers))
FROM shop_orders
UNION ALL
SELECT 'shop_order_items', COUNT(*), NULL, NULL,
       COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
                        OR product_id NOT IN (SELECT product_id FROM shop_products))
FROM shop_order_items
UNION ALL
SELECT 'stock_events', COUNT(*), MIN(event_timestamp), MAX(event_timestamp),
       COUNT(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM shop_products))
FROM stock_events
"""

DUPLICATE_EMAILS_SQL = """
WITH e AS (SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email,
                           customer_id
           FROM shop_customers WHERE email IS NOT NULL)
SELECT email, CAST(COUNT(*) AS BIGINT) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM e GROUP BY email HAVING COUNT(*) > 1
"""

CHRONOLOGY_VIOLATIONS_SQL = """
SELECT 'shop_orders' AS table_name, o.order_id AS row_key, 'order_before_customer' AS issue,
       o.order_date AS event_time, c.created_at AS reference_time
FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
WHERE o.order_date < c.created_at
UNION ALL
SELECT 'shop_order_items', oi.order_item_id, 'line_before_product', o.order_date, p.created_at
FROM shop_order_items oi JOIN shop_orders o ON o.order_id = oi.order_id
JOIN shop_products p ON p.product_id = oi.product_id
WHERE o.order_date < p.created_at
"""

ORDER_VALUE_OUTLIERS_SQL = """
WITH r AS (SELECT subtotal, ROW_NUMBER() OVER (ORDER BY subtotal) AS k, COUNT(*) OVER () AS n
           FROM shop_orders),
p AS (SELECT subtotal AS p99 FROM r WHERE k = CAST(CEIL(0.99 * n) AS BIGINT))
SELECT o.order_id, o.customer_id, o.subtotal, p.p99
FROM shop_orders o, p WHERE o.subtotal > p.p99
"""

SPEND_DISTRIBUTION_SQL = """
WITH s AS (SELECT c.customer_id, CAST(COALESCE(SUM(o.total_amount), 0) AS DECIMAL(38,2)) AS spend
           FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
           GROUP BY c.customer_id),
r AS (SELECT spend, ROW_NUMBER() OVER (ORDER BY spend) AS k, COUNT(*) OVER () AS n FROM s),
ps AS (SELECT unnest([0.10, 0.25, 0.50, 0.75, 0.90, 0.99])::DOUBLE AS percentile)
SELECT ps.percentile, r.spend, CAST(r.n AS BIGINT) AS customers
FROM ps JOIN r ON r.k = GREATEST(CAST(CEIL(ps.percentile * r.n) AS BIGINT), 1)
"""

MONTHLY_REVENUE_TREND_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
                  CAST(COUNT(*) AS BIGINT) AS orders,
                  CAST(SUM(subtotal) AS DECIMAL(38,2)) AS revenue
           FROM shop_orders GROUP BY 1)
SELECT m.month, m.orders, m.revenue, p.revenue AS prev_revenue,
       CAST(m.revenue - p.revenue AS DOUBLE) / NULLIF(CAST(p.revenue AS DOUBLE), 0) AS growth
FROM m LEFT JOIN m p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""

COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM shop_orders),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
       CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(COUNT(*) AS BIGINT) AS active_customers,
       CAST(COUNT(*) AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, a.month, s.cohort_size
"""

RFM_SEGMENTS_SQL = """
WITH p AS (
  SELECT customer_id,
         CAST(date_diff('day', CAST(MAX(order_date) AS DATE), DATE '2026-07-01') AS INTEGER)
             AS recency_days,
         CAST(COUNT(*) AS BIGINT) AS frequency,
         CAST(SUM(total_amount) AS DECIMAL(38,2)) AS monetary
  FROM shop_orders GROUP BY customer_id),
n AS (SELECT COUNT(*) AS n FROM p)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + FLOOR(5.0 * (RANK() OVER (ORDER BY recency_days DESC) - 1) / n.n) AS INTEGER)
           AS r_score,
       CAST(1 + FLOOR(5.0 * (RANK() OVER (ORDER BY frequency) - 1) / n.n) AS INTEGER) AS f_score,
       CAST(1 + FLOOR(5.0 * (RANK() OVER (ORDER BY monetary) - 1) / n.n) AS INTEGER) AS m_score
FROM p, n
"""

STOCK_LEVEL_TIMELINE_SQL = """
SELECT event_id, product_id, event_timestamp, quantity_change,
       CAST(SUM(quantity_change) OVER (PARTITION BY product_id ORDER BY event_timestamp, event_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS stock_after
FROM stock_events
"""

CUSTOMER_ORDER_GAPS_SQL = """
WITH g AS (
  SELECT customer_id,
         (epoch_us(order_date) - LAG(epoch_us(order_date)) OVER (
              PARTITION BY customer_id ORDER BY order_date, order_id)) / 1e6 / 86400.0 AS gap,
         COUNT(*) OVER (PARTITION BY customer_id) AS n,
         (epoch_us(MAX(order_date) OVER (PARTITION BY customer_id))
          - epoch_us(MIN(order_date) OVER (PARTITION BY customer_id))) / 1e6 / 86400.0 AS span
  FROM shop_orders)
SELECT customer_id, CAST(MAX(n) AS BIGINT) AS orders, MIN(gap) AS min_gap_days,
       MAX(gap) AS max_gap_days, MAX(span) / (MAX(n) - 1) AS mean_gap_days
FROM g GROUP BY customer_id HAVING MAX(n) >= 2
"""

COUPON_PERFORMANCE_SQL = """
SELECT NULLIF(coupon_code, '') AS coupon_code, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(subtotal) AS DOUBLE) / COUNT(*) AS avg_subtotal,
       CAST(COUNT(*) FILTER (WHERE order_status IN ('cancelled', 'returned')) AS DOUBLE)
           / COUNT(*) AS bad_rate
FROM shop_orders GROUP BY NULLIF(coupon_code, '')
"""

GEO_REVENUE_ROLLUP_SQL = """
SELECT shipping_country, shipping_state,
       CAST(2 - GROUPING(shipping_country) - GROUPING(shipping_state) AS INTEGER) AS level,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue
FROM shop_orders GROUP BY ROLLUP (shipping_country, shipping_state)
"""

CHANNEL_STATUS_CUBE_SQL = """
SELECT acquisition_channel, order_status,
       CAST(GROUPING(acquisition_channel) + GROUPING(order_status) AS INTEGER) AS grouping_level,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(subtotal) AS DECIMAL(38,2)) AS revenue
FROM shop_orders GROUP BY CUBE (acquisition_channel, order_status)
"""

REPEAT_PURCHASE_RATE_SQL = """
WITH f AS (SELECT customer_id, acquisition_channel,
                  ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS rn,
                  COUNT(*) OVER (PARTITION BY customer_id) AS n
           FROM shop_orders)
SELECT acquisition_channel AS first_channel, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS DOUBLE) / COUNT(*) AS repeat_rate
FROM f WHERE rn = 1 GROUP BY acquisition_channel
"""

CHANNEL_SHARE_PIVOT_SQL = "SELECT customer_id, " + ", ".join(
    f"CAST(COUNT(*) FILTER (WHERE acquisition_channel = '{c}') AS DOUBLE) / COUNT(*) AS {c}_share"
    for c in CHANNELS) + " FROM shop_orders GROUP BY customer_id"

STOCKOUT_PERIODS_SQL = """
WITH t AS (
  SELECT product_id, event_id, event_timestamp,
         ROW_NUMBER() OVER w AS seq,
         SUM(quantity_change) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM stock_events WINDOW w AS (PARTITION BY product_id ORDER BY event_timestamp, event_id)),
f AS (SELECT *, s <= 0 AS empty,
             LAG(s <= 0) OVER (PARTITION BY product_id ORDER BY seq) AS prev_empty,
             MAX(seq) OVER (PARTITION BY product_id) AS last_seq FROM t),
starts AS (SELECT * FROM f WHERE empty AND NOT COALESCE(prev_empty, false)),
ends AS (SELECT * FROM f WHERE NOT empty AND COALESCE(prev_empty, false))
SELECT s.product_id, s.event_id AS start_event_id, s.event_timestamp AS started_at,
       (SELECT e.event_timestamp FROM ends e WHERE e.product_id = s.product_id AND e.seq > s.seq
        ORDER BY e.seq LIMIT 1) AS ended_at,
       CAST(COALESCE((SELECT MIN(e.seq) FROM ends e
                      WHERE e.product_id = s.product_id AND e.seq > s.seq), s.last_seq + 1)
            - s.seq AS BIGINT) AS events_in_period
FROM starts s
"""


def category_alias_audit(products: DataFrame, items: DataFrame) -> DataFrame:
    """Category spellings that collapse to the same name once trimmed and lower-cased.

    One row per normalised category with more than one stored spelling: the
    spellings (sorted), the number of products and order lines under each
    normalised name.  It shows which rows a category clean-up would merge
    before the category reports group by exact text.
    """
    norm = F.lower(F.regexp_replace(F.col("category"), r"^\s+|\s+$", ""))
    cats = products.select("product_id", "category", norm.alias("normalised")) \
        .filter(F.col("category").isNotNull())
    lines = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    per_spelling = (cats.join(lines, "product_id", "left")
                    .groupBy("normalised", "category")
                    .agg(F.count(F.lit(1)).alias("products"),
                         F.coalesce(F.sum("lines"), F.lit(0)).alias("lines")))
    return (per_spelling.groupBy("normalised")
            .agg(F.sort_array(F.collect_list("category")).alias("spellings"),
                 F.sum("products").cast("bigint").alias("products"),
                 F.sum("lines").cast("bigint").alias("lines"))
            .filter(F.size("spellings") > 1))


def price_drift(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines sold at a unit price other than the catalogue price, per product and month.

    One row per (product, month of order date) with at least one such line:
    how many lines, and the mean and largest absolute gap between the line's
    unit price and the catalogue price.
    """
    lines = (items.select("order_id", "product_id", "unit_price")
             .join(products.select("product_id", "price"), "product_id")
             .filter(F.col("unit_price") != F.col("price"))
             .join(orders.select("order_id", F.trunc(F.col("order_date"), "month").alias("month")),
                   "order_id"))
    gap = F.abs(F.col("unit_price") - F.col("price"))
    return lines.groupBy("product_id", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.sum(gap).cast("double") / F.count(F.lit(1))).alias("mean_gap"),
        F.max(gap).cast("decimal(18,2)").alias("max_gap"))


CATEGORY_ALIAS_AUDIT_SQL = """
WITH c AS (SELECT product_id, category,
                  lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS normalised
           FROM shop_products WHERE category IS NOT NULL),
l AS (SELECT product_id, COUNT(*) AS lines FROM shop_order_items GROUP BY product_id),
s AS (SELECT normalised, category, COUNT(*) AS products, COALESCE(SUM(l.lines), 0) AS lines
      FROM c LEFT JOIN l USING (product_id) GROUP BY normalised, category)
SELECT normalised, list_sort(list(category)) AS spellings, CAST(SUM(products) AS BIGINT) AS products,
       CAST(SUM(lines) AS BIGINT) AS lines
FROM s GROUP BY normalised HAVING COUNT(*) > 1
"""

PRICE_DRIFT_SQL = """
SELECT oi.product_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(ABS(oi.unit_price - p.price)) AS DOUBLE) / COUNT(*) AS mean_gap,
       CAST(MAX(ABS(oi.unit_price - p.price)) AS DECIMAL(18,2)) AS max_gap
FROM shop_order_items oi JOIN shop_products p ON p.product_id = oi.product_id
JOIN shop_orders o ON o.order_id = oi.order_id
WHERE oi.unit_price <> p.price
GROUP BY 1, 2
"""
