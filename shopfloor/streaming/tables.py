"""Streaming jobs bound to a store folder.

Each job streams a table of the folder (``<path>/<table>.parquet``) from the
start and returns the table its sink holds once everything present has been
processed.  Checkpoints and sinks go to a fresh folder under the cluster's
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.session import work_dir
from shopfloor.sources.store import read_table, table_path
from shopfloor.streaming import jobs, stock_watch


def _paths(spark: SparkSession, label: str) -> jobs.StreamPaths:
    return jobs.StreamPaths(work_dir(spark, f"stream-{label}"))


def stream_stock_levels(spark: SparkSession, path: str) -> DataFrame:
    """Net stock, event count and latest movement per product, from the event stream."""
    return jobs.stock_levels(spark, table_path(path, "stock_events"), _paths(spark, "levels"))


def stream_hourly_category_sales(spark: SparkSession, path: str) -> DataFrame:
    """Units sold per category in one-hour event-time windows."""
    products = read_table(spark, path, "shop_products")
    return jobs.hourly_category_sales(spark, table_path(path, "stock_events"), products,
                                      _paths(spark, "hourly"))


def stream_stock_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Alerts where a product's running stock falls to zero or below."""
    return jobs.stock_alerts(spark, table_path(path, "stock_events"), _paths(spark, "alerts"))


def stream_daily_order_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Orders, revenue and distinct customers per day of order date."""
    return jobs.daily_order_revenue(spark, table_path(path, "shop_orders"),
                                    _paths(spark, "daily"))


def stream_customer_totals_upsert(spark: SparkSession, path: str) -> DataFrame:
    """Per-customer order count, spend and latest order, upserted."""
    return jobs.customer_totals(spark, table_path(path, "shop_orders"), _paths(spark, "totals"))


def stream_purchase_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Buying sessions: runs of a customer's orders at most 30 days apart."""
    return jobs.purchase_sessions(spark, table_path(path, "shop_orders"),
                                  _paths(spark, "sessions"))


def stream_dedup_inbound_events(spark: SparkSession, path: str) -> DataFrame:
    """Inbound stock events with redeliveries removed, first arrival kept."""
    return jobs.dedup_inbound_events(spark, table_path(path, "inbound_stock_events"),
                                     _paths(spark, "dedup"))


def stream_inbound_order_intake(spark: SparkSession, path: str) -> DataFrame:
    """Clean typed inbound orders; failing rows go to quarantine."""
    return jobs.inbound_order_intake(spark, table_path(path, "inbound_orders"),
                                     _paths(spark, "intake"))


def stream_match_orders_to_sales(spark: SparkSession, path: str) -> DataFrame:
    """Each ordered product with its stock sales in the 48 hours from the order."""
    return stock_watch.match_orders_to_sales(
        spark, table_path(path, "shop_orders"), table_path(path, "stock_events"),
        read_table(spark, path, "shop_order_items"), _paths(spark, "matches"))


def stream_idle_product_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Alerts for products that haven't sold for 30 days."""
    return stock_watch.idle_product_alerts(spark, table_path(path, "stock_events"), _paths(spark, "idle"))


# Reference SQL (DuckDB) for the final tables, computed over the whole table at once.
STREAM_STOCK_LEVELS_SQL = """
SELECT product_id, CAST(SUM(quantity_change) AS BIGINT) AS net_stock,
       CAST(COUNT(*) AS BIGINT) AS events, MAX(event_timestamp) AS last_event_time
FROM stock_events GROUP BY product_id
"""

STREAM_HOURLY_CATEGORY_SALES_SQL = """
SELECT date_trunc('hour', e.event_timestamp) AS window_start,
       date_trunc('hour', e.event_timestamp) + INTERVAL 1 HOUR AS window_end,
       p.category, CAST(-SUM(e.quantity_change) AS BIGINT) AS units_sold,
       CAST(COUNT(*) AS BIGINT) AS sale_events
FROM stock_events e JOIN shop_products p ON p.product_id = e.product_id
WHERE e.event_type = 'sale'
GROUP BY 1, 2, 3
"""

STREAM_DAILY_ORDER_REVENUE_SQL = """
SELECT CAST(order_date AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS distinct_customers
FROM shop_orders GROUP BY 1
"""

STREAM_CUSTOMER_TOTALS_UPSERT_SQL = """
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS spend, MAX(order_date) AS last_order_date
FROM shop_orders GROUP BY customer_id
"""

STREAM_PURCHASE_SESSIONS_SQL = """
WITH o AS (
  SELECT customer_id, order_date, total_amount,
         MAX(order_date) OVER (PARTITION BY customer_id ORDER BY order_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM shop_orders),
s AS (SELECT *, SUM(CASE WHEN reach IS NULL OR order_date - reach > INTERVAL 30 DAY
                         THEN 1 ELSE 0 END)
                OVER (PARTITION BY customer_id ORDER BY order_date
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM o)
SELECT customer_id, MIN(order_date) AS session_start, MAX(order_date) AS session_end,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue
FROM s GROUP BY customer_id, sid
"""


def _intake_sql() -> str:
    from shopfloor.operators.conform import conform_sql
    from shopfloor.schema import ORDERS
    typed = conform_sql("shop_orders", "inbound_orders")
    conds = ["len(bad_columns) = 0"]
    conds += [f"{c} IS NOT NULL" for c in ORDERS.columns if c != "coupon_code"]
    conds += [f"{c} IN ({', '.join(repr(v) for v in dom)})" for c, dom in ORDERS.domains.items()]
    conds.append("ABS(subtotal + shipping_cost + tax_amount - total_amount) <= 1.00")
    return (f"SELECT {', '.join(ORDERS.columns)} FROM ({typed}) t "
            f"WHERE COALESCE({' AND '.join(conds)}, false)")


STREAM_INBOUND_ORDER_INTAKE_SQL = _intake_sql()
