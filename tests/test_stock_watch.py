"""Streams that watch sales: whole-table answers whatever the order of arrival, also after a restart."""

from __future__ import annotations

import tempfile
import time

import pytest
from pyspark.sql import functions as F
from store_checks import assert_same

from shopfloor.sources.store import read_table
from shopfloor.streaming import jobs, stock_watch, tables


@pytest.mark.parametrize("job,sql", [
    (tables.stream_match_orders_to_sales, stock_watch.MATCH_ORDERS_TO_SALES_SQL),
    (tables.stream_idle_product_alerts, stock_watch.IDLE_PRODUCT_ALERTS_SQL)], ids=["matches", "idle"])
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    path = request.getfixturevalue(scale)
    assert_same(job(spark, path), path, sql)


def add_part(table, key: str, folder: str, part: int, parts: int = 4) -> None:
    """One more file with a share of the rows that has nothing to do with their times."""
    table.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def test_orders_and_sales_in_any_order(spark, sf001):
    orders, events, items = (read_table(spark, sf001, t) for t in ("shop_orders", "stock_events", "shop_order_items"))
    source, paths = tempfile.mkdtemp(), jobs.StreamPaths(tempfile.mkdtemp())
    for placed, moved in (((0, 1), (3,)), ((2, 3), (0, 1, 2))):
        for part in placed:
            add_part(orders, "order_id", f"{source}/orders", part)
        for part in moved:
            add_part(events, "event_id", f"{source}/events", part)
        got = stock_watch.match_orders_to_sales(spark, f"{source}/orders", f"{source}/events", items, paths,
                                                max_files_per_trigger=1)
    assert_same(got, sf001, stock_watch.MATCH_ORDERS_TO_SALES_SQL)


def test_late_sales_withdraw_alerts(spark, sf001):
    events, source = read_table(spark, sf001, "stock_events"), tempfile.mkdtemp() + "/events"
    paths = jobs.StreamPaths(tempfile.mkdtemp())
    for parts in ((0, 1), (2, 3)):
        for part in parts:
            add_part(events, "event_id", source, part)
        got = stock_watch.idle_product_alerts(spark, source, paths, max_files_per_trigger=1)
    assert_same(got, sf001, stock_watch.IDLE_PRODUCT_ALERTS_SQL)
    written = jobs.BatchLog(spark, paths.sink(), stock_watch.IDLE_ALERTS).rows()
    assert written.where("withdrawn").count() > 0
    raised = written.where("not withdrawn").groupBy("product_id", "quiet_since", "sold_again_at").count()
    assert got.join(raised, ["product_id", "quiet_since"]).where("count > 1").isEmpty()


def test_a_restart_without_new_rows_raises_nothing(spark, sf001):
    paths, source = jobs.StreamPaths(tempfile.mkdtemp()), f"{sf001}/stock_events.parquet"
    first = stock_watch.idle_product_alerts(spark, source, paths).count()
    assert first > 0 and stock_watch.idle_product_alerts(spark, source, paths).count() == first
    assert jobs.BatchLog(spark, paths.sink(), stock_watch.IDLE_ALERTS).rows().count() == first


def test_orders_move_once_to_meet_their_sales(spark):
    """Sales at the edges of the 48 hours, also across stretches of time, with one shuffle."""
    moments = ["2024-03-01 10:00:00", "2024-03-02 23:59:59", "2024-03-03 10:00:00", "2024-03-05 09:59:59"]
    rows = spark.createDataFrame([("p", m, 1, n + 1, 0) for n, m in enumerate(moments)],
                                 "product_id string, at string, sale_events long, units_sold long, new_sales long")
    sales = rows.withColumn("at", F.col("at").cast("timestamp_ntz"))
    demand = sales.select("product_id", "at").unionByName(sales.select(F.lit("q").alias("product_id"), "at"))
    found = stock_watch.sales_after_orders(demand, sales)
    got = {(r.product_id, str(r.at)): (r.sale_events, r.units_sold, r.first_sale_at) for r in found.collect()}
    assert [got["p", m][:2] for m in moments] == [(2, 3), (2, 5), (2, 7), (1, 4)]
    assert all(str(got["p", m][2]) == m and got["q", m] == (0, 0, None) for m in moments)
    with_shuffles = found._jdf.queryExecution().executedPlan().toString()
    assert with_shuffles.split("== Initial Plan ==")[0].count("Exchange hashpartitioning") == 1
