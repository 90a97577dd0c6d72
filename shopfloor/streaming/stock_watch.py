"""Watching sales as they stream in: orders whose goods never left, products that stopped selling.

Rows can arrive however late, so nothing is ever closed.  Each micro-batch works out anew
only what its rows can have changed, and writes rows that differ from the table so far.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.schema import ORDERS, STOCK_EVENTS
from shopfloor.streaming.jobs import COMPACT_EVERY, StreamPaths, read_stream, run
from shopfloor.streaming.sink import BatchLog

SALE_WINDOW = dt.timedelta(hours=48)
QUIET = dt.timedelta(days=30)


def sales_after_orders(demand: DataFrame, sales: DataFrame, window: dt.timedelta = SALE_WINDOW) -> DataFrame:
    """``demand`` (``product_id``, ``at`` and others) with the sales from ``at`` until ``window`` later.

    ``sales`` has a row per ``product_id`` and ``at``, with ``sale_events``, ``units_sold`` and
    ``new_sales``.  Time is cut into stretches of days, no shorter than the window, so an order needs the
    sales of its own stretch and the next one: sales are laid in both, orders move once.
    What was sold in between is the difference of two running totals along the stretch, so no
    order is paired with all of its sales.
    """
    sums = ["sale_events", "units_sold", "new_sales"]
    seconds = int(window.total_seconds())
    stretch = F.floor(F.unix_date(F.to_date("at")) / -(-seconds // 86_400))
    sold = sales.where("product_id is not null").select(
        "product_id", "at", F.explode(F.array(stretch, stretch - 1)).alias("stretch"), *sums,
        F.col("at").alias("sold_at"), F.lit(None).cast(demand.schema).alias("demand"))
    asked = demand.select("product_id", "at", stretch.alias("stretch"), F.struct("*").alias("demand"))
    line = "partition by product_id, stretch order by at"
    until = f"range between unbounded preceding and interval '{seconds - 1}.999999' second following"
    before = "range between unbounded preceding and interval '0.000001' second preceding"
    found = sold.unionByName(asked, allowMissingColumns=True).select(
        "demand", *[F.expr(f"coalesce(sum({c}) over ({line} {until}), 0) - coalesce(sum({c}) over ({line} {before}), 0)")
                    .alias(c) for c in sums],
        F.expr(f"min(sold_at) over ({line} desc range between unbounded preceding and current row)").alias("next_sale_at"))
    return found.where("demand is not null").select(
        "demand.*", *sums, F.when(F.col("sale_events") > 0, F.col("next_sale_at")).alias("first_sale_at"))


ARRIVALS = T.StructType([T.StructField("order_id", T.StringType()),  # null for sales
                         T.StructField("product_id", T.StringType()),
                         T.StructField("at", T.TimestampNTZType()),
                         T.StructField("units", T.LongType())])
MATCHES = T.StructType([T.StructField("order_id", T.StringType()),
                        T.StructField("product_id", T.StringType()),
                        T.StructField("order_date", T.TimestampNTZType()),
                        T.StructField("units_ordered", T.LongType()),
                        T.StructField("sale_events", T.LongType()),
                        T.StructField("units_sold", T.LongType()),
                        T.StructField("first_sale_at", T.TimestampNTZType())])


def match_orders_to_sales(spark: SparkSession, orders: str, events: str, items: DataFrame, paths: StreamPaths,
                          max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Each ordered product with its stock sales in the 48 hours from the order.

    Orders and sales are one stream of arrivals, kept in a log.  A batch reads from the log
    only the times that its rows can reach, so its work depends on how late rows come and
    not on the length of the history.  It writes the orders that are new or have new sales.
    """
    placed = read_stream(spark, orders, ORDERS.schema, max_files_per_trigger).select(
        "order_id", F.col("order_date").alias("at"))
    demand = items.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("units"))
    sold = (read_stream(spark, events, STOCK_EVENTS.schema, max_files_per_trigger)
            .where("event_type = 'sale'")
            .select(F.lit(None).cast("string").alias("order_id"), "product_id",
                    F.col("event_timestamp").alias("at"), (-F.col("quantity_change")).alias("units")))
    arrivals = placed.join(demand, "order_id").select(*ARRIVALS.fieldNames()).unionByName(sold)
    log, matches = BatchLog(spark, paths.sink("arrivals"), ARRIVALS), BatchLog(spark, paths.sink(), MATCHES)
    keys = ["order_id", "product_id"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        known = log.read(before=batch_id + 1)
        first, last = known.where(F.col("batch_id") == batch_id).agg(F.min("at"), F.max("at")).first()
        if first is None:
            return
        near = known.where(F.col("at").between(first - SALE_WINDOW, last + SALE_WINDOW)).withColumn(
            "new", (F.col("batch_id") == batch_id).cast("int"))
        sales = near.where("order_id is null").groupBy("product_id", "at").agg(
            F.count("*").alias("sale_events"), F.sum("units").alias("units_sold"), F.sum("new").alias("new_sales"))
        asked = near.where(F.col("order_id").isNotNull() & (F.col("at") <= last)).select(
            "order_id", "product_id", "at", F.col("units").alias("units_ordered"), "new")
        matches.write(sales_after_orders(asked, sales).where("new = 1 or new_sales > 0")
                      .withColumnRenamed("at", "order_date"), batch_id)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            matches.compact(keys, batch_id)

    run(arrivals, handle, paths, "append", trigger)
    return matches.latest(keys)


SALE_DAYS = T.StructType([T.StructField("product_id", T.StringType()), T.StructField("day", T.DateType()),
                          *[T.StructField(c, T.TimestampNTZType()) for c in
                            ("first_event", "last_event", "first_sale", "last_sale")]])
IDLE_ALERTS = T.StructType([T.StructField("product_id", T.StringType()),
                            *[T.StructField(c, T.TimestampNTZType()) for c in
                              ("quiet_since", "alert_at", "sold_again_at")],
                            T.StructField("withdrawn", T.BooleanType())])


def idle_products(days: DataFrame, quiet: dt.timedelta = QUIET) -> DataFrame:
    """The times at which products had not sold for ``quiet``, a day at least, up to the newest event.

    ``days`` has the first and last event and sale of each product and day.  Sales of one
    day can't be far enough apart, so only a day's last sale can start a quiet time and only
    a later day's first sale can end it.  A product that never sold counts from its first event.
    """
    line = Window.partitionBy("product_id").orderBy("day")
    start = F.coalesce("last_sale", F.when(F.row_number().over(line) == 1, F.col("first_event")))
    again = F.min("first_sale").over(line.rowsBetween(1, Window.unboundedFollowing))
    return (days.select("product_id", start.alias("quiet_since"), again.alias("sold_again_at"))
            .withColumn("alert_at", F.col("quiet_since") + F.lit(quiet))
            .withColumn("now", days.agg(F.max("last_event")).scalar())
            .where("alert_at <= now and (sold_again_at is null or sold_again_at > alert_at)")
            .select("product_id", "quiet_since", "alert_at", "sold_again_at"))


def idle_product_alerts(spark: SparkSession, source: str, paths: StreamPaths,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """An alert for each time that a product hasn't sold for 30 days.

    The newest event of any product is the clock, so an alert needs no further event of its
    own product.  Spark's state keeps four times per product and day.  After each batch the
    alerts now due are compared with those raised: new and changed ones are written, and
    those that a late event disproves are withdrawn.
    """
    at, sale = F.col("event_timestamp"), F.when(F.col("event_type") == "sale", F.col("event_timestamp"))
    days = (read_stream(spark, source, STOCK_EVENTS.schema, max_files_per_trigger)
            .groupBy("product_id", F.to_date("event_timestamp").alias("day"))
            .agg(F.min(at).alias("first_event"), F.max(at).alias("last_event"),
                 F.min(sale).alias("first_sale"), F.max(sale).alias("last_sale")))
    log, alerts = BatchLog(spark, paths.sink("days"), SALE_DAYS), BatchLog(spark, paths.sink(), IDLE_ALERTS)
    day_keys, keys = ["product_id", "day"], ["product_id", "quiet_since"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        due = idle_products(log.latest(day_keys, before=batch_id + 1))
        raised = alerts.latest(keys, deleted="withdrawn", before=batch_id)
        alerts.write(due.exceptAll(raised).withColumn("withdrawn", F.lit(False)).unionByName(
            raised.join(due, keys, "left_anti").withColumn("withdrawn", F.lit(True))), batch_id)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            log.compact(day_keys, batch_id)
            alerts.compact(keys, batch_id)

    run(days, handle, paths, "update", trigger)
    return alerts.latest(keys, deleted="withdrawn")


MATCH_ORDERS_TO_SALES_SQL = """
WITH demand AS (
  SELECT order_id, product_id, order_date, sum(quantity)::BIGINT AS units_ordered
  FROM shop_order_items JOIN shop_orders USING (order_id) GROUP BY ALL)
SELECT d.*, count(e.event_id) AS sale_events, coalesce(-sum(e.quantity_change), 0)::BIGINT AS units_sold,
       min(e.event_timestamp) AS first_sale_at
FROM demand d LEFT JOIN stock_events e
  ON e.product_id = d.product_id AND e.event_type = 'sale' AND e.event_timestamp >= d.order_date
 AND e.event_timestamp < d.order_date + INTERVAL 48 HOUR
GROUP BY ALL
"""

IDLE_PRODUCT_ALERTS_SQL = """
WITH starts AS (
  SELECT product_id, min(event_timestamp) AS quiet_since FROM stock_events GROUP BY product_id
  UNION SELECT product_id, event_timestamp FROM stock_events WHERE event_type = 'sale'),
sold AS (
  SELECT s.*, (SELECT min(e.event_timestamp) FROM stock_events e WHERE e.product_id = s.product_id
               AND e.event_type = 'sale' AND e.event_timestamp > s.quiet_since) AS sold_again_at
  FROM starts s)
SELECT product_id, quiet_since, quiet_since + INTERVAL 30 DAY AS alert_at, sold_again_at
FROM sold WHERE quiet_since + INTERVAL 30 DAY <= (SELECT max(event_timestamp) FROM stock_events)
  AND (sold_again_at IS NULL OR sold_again_at > quiet_since + INTERVAL 30 DAY)
"""
