"""Streaming jobs: final tables against whole-table answers, micro-batches and restarts."""

from __future__ import annotations

import os
import tempfile
import time

import pandas as pd
import pytest
from store_checks import assert_same, rows_of, sql_rows
from pyspark.sql import functions as F

from shopfloor.schema import STOCK_EVENTS
from shopfloor.sources.store import read_table
from shopfloor.streaming import jobs, tables

CASES = [
    (tables.stream_stock_levels, tables.STREAM_STOCK_LEVELS_SQL),
    (tables.stream_hourly_category_sales, tables.STREAM_HOURLY_CATEGORY_SALES_SQL),
    (tables.stream_daily_order_revenue, tables.STREAM_DAILY_ORDER_REVENUE_SQL),
    (tables.stream_customer_totals_upsert, tables.STREAM_CUSTOMER_TOTALS_UPSERT_SQL),
    (tables.stream_purchase_sessions, tables.STREAM_PURCHASE_SESSIONS_SQL),
    (tables.stream_inbound_order_intake, tables.STREAM_INBOUND_ORDER_INTAKE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def _split_in_row_order(table_df, folder: str, start: int, stop: int, parts: int) -> None:
    """Write rows ``start..stop`` (file row order) of a scanned table as ``parts`` files."""
    indexed = table_df.select("*", F.col("_metadata.row_index").alias("_i"))
    n = stop - start
    for k in range(parts):
        lo, hi = start + k * n // parts, start + (k + 1) * n // parts
        (indexed.filter((F.col("_i") >= lo) & (F.col("_i") < hi)).drop("_i").coalesce(1)
         .write.mode("append").parquet(folder))
        time.sleep(0.05)


def test_stock_levels_over_many_batches_and_a_restart(spark, sf01):
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    events = read_table(spark, sf01, "stock_events").select(*STOCK_EVENTS.columns)
    n = events.count()
    _split_in_row_order(events, src + "/in", 0, n // 2, 3)
    paths = jobs.StreamPaths(work)
    jobs.stock_levels(spark, src + "/in", paths, max_files_per_trigger=1)
    _split_in_row_order(events, src + "/in", n // 2, n, 3)
    final = jobs.stock_levels(spark, src + "/in", paths, max_files_per_trigger=1)
    assert rows_of(final) == sql_rows(sf01, tables.STREAM_STOCK_LEVELS_SQL)
    batches = {r.batch_id for r in jobs.BatchLog(spark, paths.sink(), jobs.STOCK_LEVELS)
               .read().select("batch_id").distinct().collect()}
    assert len(batches) >= 6


def test_sessions_with_late_orders_across_batches(spark, sf01):
    """Orders arrive in shuffled order over several batches; sessions still merge right."""
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    orders = read_table(spark, sf01, "shop_orders")
    shuffled = orders.withColumn("_k", F.pmod(F.xxhash64("order_id"), F.lit(5)))
    for k in range(5):
        shuffled.filter(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append") \
            .parquet(src)
        time.sleep(0.05)
    got = jobs.purchase_sessions(spark, src, jobs.StreamPaths(work), max_files_per_trigger=1)
    assert rows_of(got) == sql_rows(sf01, tables.STREAM_PURCHASE_SESSIONS_SQL)


def test_dedup_keeps_first_arrival(spark, sf01):
    got = {r.event_id: tuple(r) for r in tables.stream_dedup_inbound_events(spark, sf01)
           .collect()}
    raw = pd.read_parquet(os.path.join(sf01, "inbound_stock_events.parquet"))
    raw = raw[raw.event_id.notna() & (raw.event_id != "")]
    first = raw.drop_duplicates("event_id", keep="first").set_index("event_id", drop=False)
    assert set(got) == set(first.index)
    for eid, row in first.iterrows():
        assert got[eid] == tuple(None if pd.isna(v) else v for v in row[list(raw.columns)])


def test_stock_alerts_match_running_stock(spark, sf01):
    got = rows_of(tables.stream_stock_alerts(spark, sf01))
    ev = pd.read_parquet(os.path.join(sf01, "stock_events.parquet"))
    ev = ev.sort_values(["product_id", "event_timestamp", "event_id"])
    want = []
    for pid, g in ev.groupby("product_id"):
        stock = 0
        for i, r in enumerate(g.itertuples()):
            before, stock = stock, stock + int(r.quantity_change)
            if stock <= 0 and (before > 0 or i == 0):
                want.append((pid, r.event_id, r.event_timestamp.to_pydatetime(), before, stock))
    assert got == sorted(want, key=repr)


def test_windows_ignore_the_session_time_zone(spark, sf01):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = tables.stream_daily_order_revenue(spark, sf01)
        assert rows_of(got) == sql_rows(sf01, tables.STREAM_DAILY_ORDER_REVENUE_SQL)
        from shopfloor.plans import analysis
        from shopfloor.operators import analytics
        gaps = analysis.customer_order_gaps(spark, sf01)
        assert rows_of(gaps) == sql_rows(sf01, analytics.CUSTOMER_ORDER_GAPS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert spark.conf.get("spark.sql.session.timeZone") == zone


def test_dedup_over_batches_and_restart(spark, sf01):
    """Redeliveries spread over files and two runs still keep each id's first arrival."""
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    raw = spark.read.parquet(os.path.join(sf01, "inbound_stock_events.parquet"))
    n = raw.count()
    paths = jobs.StreamPaths(work)
    _split_in_row_order(raw, src + "/in", 0, n // 2, 2)
    jobs.dedup_inbound_events(spark, src + "/in", paths, max_files_per_trigger=1)
    _split_in_row_order(raw, src + "/in", n // 2, n, 2)
    got = {r.event_id: tuple(r) for r in
           jobs.dedup_inbound_events(spark, src + "/in", paths, max_files_per_trigger=1)
           .collect()}
    pdf = pd.read_parquet(os.path.join(sf01, "inbound_stock_events.parquet"))
    pdf = pdf[pdf.event_id.notna() & (pdf.event_id != "")]
    first = pdf.drop_duplicates("event_id", keep="first").set_index("event_id", drop=False)
    assert set(got) == set(first.index)
    for eid, row in first.iterrows():
        assert got[eid] == tuple(None if pd.isna(v) else v for v in row[list(pdf.columns)])


def test_compacted_log_reads_the_same(spark, sf01):
    """Compacting every two batches leaves the upserted table unchanged."""
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    events = read_table(spark, sf01, "stock_events").select(*STOCK_EVENTS.columns)
    _split_in_row_order(events, src + "/in", 0, events.count(), 5)
    paths = jobs.StreamPaths(work)
    log = jobs.BatchLog(spark, paths.sink(), jobs.STOCK_LEVELS)
    ev = jobs.read_stream(spark, src + "/in", STOCK_EVENTS.schema, 1)
    agg = ev.groupBy("product_id").agg(
        F.sum("quantity_change").alias("net_stock"), F.count(F.lit(1)).alias("events"),
        F.max("event_timestamp").alias("last_event_time"))
    jobs.run(agg, jobs.upserting(log, ["product_id"], every=2), paths)
    assert os.path.isdir(paths.sink() + "__snapshots")
    assert rows_of(log.latest(["product_id"])) == sql_rows(sf01, tables.STREAM_STOCK_LEVELS_SQL)


def test_replayed_batch_counts_once(spark):
    """A batch written twice (a replay after a stop) is read once; nothing is deleted."""
    from pyspark.sql import types as T
    root = tempfile.mkdtemp() + "/log"
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    log = jobs.BatchLog(spark, root, schema)
    first = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    log.write(first, 0)
    log.write(first, 0)
    log.write(spark.createDataFrame([("a", 5)], schema), 1)
    # An attempt that never committed (cut short) is ignored.
    spark.createDataFrame([("z", 9)], schema).write.parquet(f"{root}/batch_id=2/attempt=zz")
    assert sorted(tuple(r) for r in log.rows().collect()) == [("a", 1), ("a", 5), ("b", 2)]
    assert sorted(tuple(r) for r in log.latest(["k"]).collect()) == [("a", 5), ("b", 2)]
    assert len(os.listdir(f"{root}/batch_id=0")) == 2


def test_rejected_orders_keep_every_reason(spark, sf01):
    work = tempfile.mkdtemp()
    jobs.inbound_order_intake(spark, f"{sf01}/inbound_orders.parquet", jobs.StreamPaths(work))
    aside = spark.read.parquet(f"{work}/quarantine").collect()
    assert aside and all(r.reasons for r in aside)
    assert {"cast", "domain", "order_total"} <= {reason.split(":")[0] for r in aside for reason in r.reasons}
