"""Structured Streaming jobs over the store's event-like tables.

Each job reads a folder (or file) of Parquet as a stream, keeps its state in
Spark's checkpointed state store (the session job keeps it in its own sink),
and writes through a :class:`BatchLog` so that a restart neither loses nor
double-counts a row.  ``run`` starts the
query with ``availableNow`` by default, which processes everything present
and stops; pass ``trigger={"processingTime": "1 minute"}`` to keep it running.
Each job returns the table its sink currently holds.

Late rows: aggregations run in update mode, so a row that arrives after its
window was first emitted still updates that window as long as it is within
the watermark delay; the sink keeps the newest value per key.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from shopfloor.operators import conform
from shopfloor.operators.integrity import rejection_reasons
from shopfloor.schema import ORDERS, SPECS, STOCK_EVENTS
from shopfloor.streaming.sink import BatchLog

SESSION_GAP = dt.timedelta(days=30)


@dataclass
class StreamPaths:
    """Where a job keeps its checkpoint and its sink; both must be on shared storage."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/_checkpoint"

    def sink(self, name: str = "out") -> str:
        return f"{self.root.rstrip('/')}/{name}"


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``source`` (a folder, or a single file).

    Spark's file stream source watches folders; a table stored as a single
    file is streamed from its parent folder with a filter on its file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = source.rstrip("/")
    files = spark.read.schema(schema).parquet(source).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(source.rsplit("/", 1)[-1]):
        parent, name = source.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(source)


def event_time(col: str) -> Column:
    """A zone-less time as Spark's event-time type.

    Watermarks and windows need ``TIMESTAMP``; under a UTC session (see
    :func:`utc_session`) the cast keeps the wall-clock value, so hour and day
    windows line up with the stored times.
    """
    return F.col(col).cast("timestamp")


@contextlib.contextmanager
def utc_session(spark: SparkSession):
    """Run a streaming query with the session zone set to UTC, then restore it.

    A streaming query copies the session's settings when it starts, so the
    zone only needs to hold while the query is defined and started.
    """
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    spark.conf.set(key, "UTC")
    try:
        yield
    finally:
        spark.conf.set(key, before)


COMPACT_EVERY = 100


def upserting(log: BatchLog, keys: list[str], every: int = COMPACT_EVERY):
    """A batch handler that logs each micro-batch and compacts the log every ``every`` batches."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        if every and batch_id > 0 and batch_id % every == 0:
            log.compact(keys, batch_id)
    return handle


def run(df: DataFrame, handler, paths: StreamPaths, mode: str = "update",
        trigger: dict | None = None) -> None:
    """Run ``df`` through ``handler(batch_df, batch_id)`` until the trigger ends it."""
    q = (df.writeStream.outputMode(mode).foreachBatch(handler)
         .option("checkpointLocation", paths.checkpoint)
         .trigger(**(trigger or {"availableNow": True})).start())
    q.awaitTermination()


# -- stock events ------------------------------------------------------------

STOCK_LEVELS = T.StructType([T.StructField("product_id", T.StringType()),
                             T.StructField("net_stock", T.LongType()),
                             T.StructField("events", T.LongType()),
                             T.StructField("last_event_time", T.TimestampNTZType())])


def stock_levels(spark: SparkSession, source: str, paths: StreamPaths,
                 max_files_per_trigger: int | None = None, trigger: dict | None = None
                 ) -> DataFrame:
    """Net stock, event count and latest movement per product, kept up to date.

    Every row counts however late it is: the per-product state has no
    watermark, since a product's total never closes.
    """
    events = read_stream(spark, source, STOCK_EVENTS.schema, max_files_per_trigger)
    agg = events.groupBy("product_id").agg(
        F.sum("quantity_change").alias("net_stock"), F.count(F.lit(1)).alias("events"),
        F.max("event_timestamp").alias("last_event_time"))
    log = BatchLog(spark, paths.sink(), STOCK_LEVELS)
    run(agg, upserting(log, ["product_id"]), paths, "update", trigger)
    return log.latest(["product_id"])


HOURLY_SALES = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                             T.StructField("window_end", T.TimestampNTZType()),
                             T.StructField("category", T.StringType()),
                             T.StructField("units_sold", T.LongType()),
                             T.StructField("sale_events", T.LongType())])


def hourly_category_sales(spark: SparkSession, source: str, products: DataFrame,
                          paths: StreamPaths, lateness: str = "14 days",
                          max_files_per_trigger: int | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Units sold per category in tumbling one-hour event-time windows.

    Sale events join their product's category (a stream-static join against
    the catalogue read whole; events without a product drop out).  The
    watermark admits rows up to ``lateness`` behind the newest event time and
    lets Spark drop a window's state once that bound has passed.
    """
    log = BatchLog(spark, paths.sink(), HOURLY_SALES)
    with utc_session(spark):
        events = read_stream(spark, source, STOCK_EVENTS.schema, max_files_per_trigger)
        sales = (events.filter(F.col("event_type") == "sale")
                 .join(products.select("product_id", "category"), "product_id")
                 .withColumn("t", event_time("event_timestamp")))
        agg = (sales.withWatermark("t", lateness)
               .groupBy(F.window("t", "1 hour"), "category")
               .agg((-F.sum("quantity_change")).alias("units_sold"),
                    F.count(F.lit(1)).alias("sale_events"))
               .select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                       F.col("window.end").cast("timestamp_ntz").alias("window_end"),
                       "category", "units_sold", "sale_events"))
        run(agg, upserting(log, ["window_start", "category"]), paths, "update", trigger)
    return log.latest(["window_start", "category"])


STOCK_ALERTS = T.StructType([T.StructField("product_id", T.StringType()),
                             T.StructField("event_id", T.StringType()),
                             T.StructField("event_timestamp", T.TimestampNTZType()),
                             T.StructField("stock_before", T.LongType()),
                             T.StructField("stock_after", T.LongType())])


def _alert_on_stockout(key, batches, state):
    """Running stock per product; alert at each event that takes it to zero or below.

    The state is the stock after the last event seen.  Within a micro-batch
    events are applied in event-time order.  A product's very first event
    alerts if it leaves the stock at or below zero.
    """
    pdf = pd.concat(list(batches), ignore_index=True)
    seen = state.exists
    start = int(state.get[0]) if seen else 0
    pdf = pdf.sort_values(["event_timestamp", "event_id"], kind="mergesort")
    after = start + pdf["quantity_change"].fillna(0).astype("int64").cumsum()
    before = after.shift(1, fill_value=start)
    first = pd.Series(False, index=pdf.index)
    if not seen and len(pdf):
        first.iloc[0] = True
    hit = (after <= 0) & ((before > 0) | first)
    state.update((int(after.iloc[-1]) if len(pdf) else start,))
    out = pd.DataFrame({"product_id": key[0], "event_id": pdf["event_id"][hit],
                        "event_timestamp": pdf["event_timestamp"][hit],
                        "stock_before": before[hit].astype("int64"),
                        "stock_after": after[hit].astype("int64")})
    yield out


def stock_alerts(spark: SparkSession, source: str, paths: StreamPaths,
                 max_files_per_trigger: int | None = None, trigger: dict | None = None
                 ) -> DataFrame:
    """Alerts raised when a product's running stock falls to zero or below."""
    events = read_stream(spark, source, STOCK_EVENTS.schema, max_files_per_trigger).select(
        "product_id", "event_id", "event_timestamp", "quantity_change")
    alerts = events.groupBy("product_id").applyInPandasWithState(
        _alert_on_stockout, STOCK_ALERTS, T.StructType([T.StructField("stock", T.LongType())]),
        "append", GroupStateTimeout.NoTimeout)
    log = BatchLog(spark, paths.sink(), STOCK_ALERTS)
    run(alerts, log.write, paths, "append", trigger)
    return log.rows()


# -- orders --------------------------------------------------------------------

DAY_CUSTOMER = T.StructType([T.StructField("day", T.DateType()),
                             T.StructField("customer_id", T.StringType()),
                             T.StructField("orders", T.LongType()),
                             T.StructField("revenue", T.DecimalType(38, 2))])


def daily_order_revenue(spark: SparkSession, source: str, paths: StreamPaths,
                        lateness: str = "7 days", max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Orders, revenue and distinct customers per calendar day of order date.

    The stream aggregates per (day window, customer), which keeps the distinct
    count exact without a distinct aggregate in the stream; the sink's newest
    row per (day, customer) then rolls up per day.  The watermark admits
    orders up to ``lateness`` late and frees each day's state after that.
    """
    log = BatchLog(spark, paths.sink(), DAY_CUSTOMER)
    with utc_session(spark):
        orders = read_stream(spark, source, ORDERS.schema, max_files_per_trigger).withColumn(
            "t", event_time("order_date"))
        agg = (orders.withWatermark("t", lateness)
               .groupBy(F.window("t", "1 day"), "customer_id")
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.sum("total_amount").cast("decimal(38,2)").alias("revenue"))
               .select(F.to_date(F.col("window.start").cast("timestamp_ntz")).alias("day"),
                       "customer_id", "orders", "revenue"))
        run(agg, upserting(log, ["day", "customer_id"]), paths, "update", trigger)
    return (log.latest(["day", "customer_id"]).groupBy("day")
            .agg(F.sum("orders").alias("orders"),
                 F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("distinct_customers")))


CUSTOMER_TOTALS = T.StructType([T.StructField("customer_id", T.StringType()),
                                T.StructField("orders", T.LongType()),
                                T.StructField("spend", T.DecimalType(38, 2)),
                                T.StructField("last_order_date", T.TimestampNTZType())])


def customer_totals(spark: SparkSession, source: str, paths: StreamPaths,
                    max_files_per_trigger: int | None = None, trigger: dict | None = None
                    ) -> DataFrame:
    """A per-customer table of order count, spend and latest order, upserted per batch."""
    orders = read_stream(spark, source, ORDERS.schema, max_files_per_trigger)
    agg = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(38,2)").alias("spend"),
        F.max("order_date").alias("last_order_date"))
    log = BatchLog(spark, paths.sink(), CUSTOMER_TOTALS)
    run(agg, upserting(log, ["customer_id"]), paths, "update", trigger)
    return log.latest(["customer_id"])


SESSIONS = T.StructType([T.StructField("customer_id", T.StringType()),
                         T.StructField("session_start", T.TimestampNTZType()),
                         T.StructField("session_end", T.TimestampNTZType()),
                         T.StructField("orders", T.LongType()),
                         T.StructField("revenue", T.DecimalType(38, 2)),
                         T.StructField("deleted", T.BooleanType())])


def merge_sessions(prior: DataFrame, orders: DataFrame,
                   gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Fold new orders into customers' sessions (runs of orders at most ``gap`` apart).

    ``prior`` holds current sessions ``(customer_id, session_start, session_end,
    orders, revenue)`` and ``orders`` new ``(customer_id, order_date,
    total_amount)``.  Both become intervals, sorted per customer; an interval
    starts a new session when it begins more than ``gap`` after the furthest
    end so far.  Returns the merged sessions plus a deletion row for every
    prior session absorbed into another (its start no longer starts a session).
    """
    intervals = prior.select("customer_id", F.col("session_start").alias("s"),
                             F.col("session_end").alias("e"), F.col("orders").alias("n"),
                             F.col("revenue").alias("r")).unionByName(
        orders.select("customer_id", F.col("order_date").alias("s"), F.col("order_date").alias("e"),
                      F.lit(1).cast("bigint").alias("n"),
                      F.coalesce(F.col("total_amount"), F.lit(0)).cast("decimal(38,2)")
                      .alias("r")))
    w = Window.partitionBy("customer_id").orderBy("s", "e")
    reach = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("s") > reach + F.make_dt_interval(
        F.lit(gap.days), F.lit(0), F.lit(0), F.lit(gap.seconds))), 1).otherwise(0)
    numbered = intervals.withColumn("_open", opens).withColumn(
        "_sid", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("customer_id", "_sid").agg(
        F.min("s").alias("session_start"), F.max("e").alias("session_end"),
        F.sum("n").alias("orders"), F.sum("r").cast("decimal(38,2)").alias("revenue"))
    live = merged.select("customer_id", "session_start", "session_end", "orders", "revenue",
                         F.lit(False).alias("deleted"))
    gone = (prior.join(live.select("customer_id", "session_start"),
                       ["customer_id", "session_start"], "left_anti")
            .select("customer_id", "session_start", "session_end", "orders", "revenue",
                    F.lit(True).alias("deleted")))
    return live.unionByName(gone)


def purchase_sessions(spark: SparkSession, source: str, paths: StreamPaths,
                      max_files_per_trigger: int | None = None, trigger: dict | None = None
                      ) -> DataFrame:
    """Buying sessions per customer: runs of orders at most 30 days apart (inclusive).

    The sink is the session table.  Each micro-batch reads the current
    sessions of the customers it touches (as of the previous batches), merges
    its orders into them with window functions and writes the changed
    sessions plus deletions for sessions a late order bridged into another.
    Work per batch grows with the customers it touches, not with history.
    """
    orders = read_stream(spark, source, ORDERS.schema, max_files_per_trigger).select(
        "customer_id", "order_date", "total_amount")
    log = BatchLog(spark, paths.sink(), SESSIONS)
    keys = ["customer_id", "session_start"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("customer_id").distinct()
        prior = (log.latest(keys, deleted="deleted", before=batch_id)
                 .join(touched, "customer_id", "left_semi"))
        log.write(merge_sessions(prior, batch), batch_id)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            log.compact(keys, batch_id)

    run(orders, handle, paths, "append", trigger)
    return log.latest(keys, deleted="deleted")


# -- the inbound batch as a stream -----------------------------------------------

RAW_EVENTS = T.StructType([T.StructField(c, T.StringType()) for c in STOCK_EVENTS.columns])


def dedup_inbound_events(spark: SparkSession, source: str, paths: StreamPaths,
                         max_files_per_trigger: int | None = None, trigger: dict | None = None
                         ) -> DataFrame:
    """Drop redelivered stock events, keeping the first arrival of each event id.

    Arrival order is the file's modification time, path and row index.  A
    streaming aggregate keeps, per event id, the row with the earliest arrival
    (``min_by``) in Spark's checkpointed state store, so seen ids survive
    restarts and each micro-batch only touches the ids it contains.  A later
    copy leaves the kept row unchanged; the sink's newest row per id is that
    first arrival.  Null and empty ids are dropped.
    """
    raw = read_stream(spark, source, RAW_EVENTS, max_files_per_trigger)
    arrival = F.struct(F.col("_metadata.file_modification_time"),
                       F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    firsts = (raw.filter(F.col("event_id").isNotNull() & (F.col("event_id") != ""))
              .groupBy("event_id")
              .agg(F.min_by(F.struct(*RAW_EVENTS.fieldNames()), arrival).alias("r"))
              .select("r.*"))
    log = BatchLog(spark, paths.sink(), RAW_EVENTS)
    run(firsts, upserting(log, ["event_id"]), paths, "update", trigger)
    return log.latest(["event_id"])


def inbound_order_intake(spark: SparkSession, source: str, paths: StreamPaths,
                         max_files_per_trigger: int | None = None, trigger: dict | None = None
                         ) -> DataFrame:
    """Type inbound orders as they arrive; append clean rows, quarantine the rest.

    Clean means no parse failure, no null outside ``coupon_code``, status,
    channel and sentiment inside their domains and amounts reconciling within
    1.00.  Quarantined rows keep their raw text and every reason, as ``rule:column``.
    """
    raw_schema = T.StructType([T.StructField(c, T.StringType()) for c in ORDERS.columns])
    raw = read_stream(spark, source, raw_schema, max_files_per_trigger)
    typed = conform.conform(raw, SPECS["shop_orders"], keep_raw=True)
    clean_log = BatchLog(spark, paths.sink("clean"), ORDERS.schema)
    quarantine_schema = T.StructType(raw_schema.fields + [
        T.StructField("reasons", T.ArrayType(T.StringType()))])
    quarantine_log = BatchLog(spark, paths.sink("quarantine"), quarantine_schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = batch.withColumn("reasons", rejection_reasons(ORDERS))
        clean_log.write(judged.where("size(reasons) = 0"), batch_id)
        quarantine_log.write(judged.where("size(reasons) > 0").select(
            *[F.col(f"_raw_{c}").alias(c) for c in ORDERS.columns], "reasons"), batch_id)

    run(typed, handle, paths, "append", trigger)
    return clean_log.rows()
