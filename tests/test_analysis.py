"""Derivations and analytics against DuckDB SQL, plus boundary cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from store_checks import assert_same

from shopfloor.operators import analytics, derive
from shopfloor.plans import analysis

CASES = [
    (analysis.price_order_lines, derive.PRICE_ORDER_LINES_SQL),
    (analysis.recompute_order_totals, derive.RECOMPUTE_ORDER_TOTALS_SQL),
    (analysis.running_sentiment, derive.RUNNING_SENTIMENT_SQL),
    (analysis.customer_spend, derive.CUSTOMER_SPEND_SQL),
    (analysis.segment_customers, derive.SEGMENT_CUSTOMERS_SQL),
    (analysis.product_units_sold, derive.PRODUCT_UNITS_SOLD_SQL),
    (analysis.dominant_category, analytics.DOMINANT_CATEGORY_SQL),
    (analysis.customer_recency, analytics.CUSTOMER_RECENCY_SQL),
    (analysis.restock_recency, analytics.RESTOCK_RECENCY_SQL),
    (analysis.order_line_reconciliation, analytics.ORDER_LINE_RECONCILIATION_SQL),
    (analysis.stock_count_reconciliation, analytics.STOCK_COUNT_RECONCILIATION_SQL),
    (analysis.table_time_profile, analytics.TABLE_TIME_PROFILE_SQL),
    (analysis.duplicate_emails, analytics.DUPLICATE_EMAILS_SQL),
    (analysis.chronology_violations, analytics.CHRONOLOGY_VIOLATIONS_SQL),
    (analysis.order_value_outliers, analytics.ORDER_VALUE_OUTLIERS_SQL),
    (analysis.spend_distribution, analytics.SPEND_DISTRIBUTION_SQL),
    (analysis.monthly_revenue_trend, analytics.MONTHLY_REVENUE_TREND_SQL),
    (analysis.cohort_retention, analytics.COHORT_RETENTION_SQL),
    (analysis.rfm_segments, analytics.RFM_SEGMENTS_SQL),
    (analysis.stock_level_timeline, analytics.STOCK_LEVEL_TIMELINE_SQL),
    (analysis.stockout_periods, analytics.STOCKOUT_PERIODS_SQL),
    (analysis.customer_order_gaps, analytics.CUSTOMER_ORDER_GAPS_SQL),
    (analysis.coupon_performance, analytics.COUPON_PERFORMANCE_SQL),
    (analysis.geo_revenue_rollup, analytics.GEO_REVENUE_ROLLUP_SQL),
    (analysis.channel_status_cube, analytics.CHANNEL_STATUS_CUBE_SQL),
    (analysis.repeat_purchase_rate, analytics.REPEAT_PURCHASE_RATE_SQL),
    (analysis.channel_share_pivot, analytics.CHANNEL_SHARE_PIVOT_SQL),
    (analysis.category_alias_audit, analytics.CATEGORY_ALIAS_AUDIT_SQL),
    (analysis.price_drift, analytics.PRICE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    path = request.getfixturevalue(scale)
    assert_same(job(spark, path), path, sql)


def test_sentiment_thresholds(spark):
    d = dt.datetime
    rows = []
    for cust, n_orders in (("a", 3), ("b", 4), ("c", 9), ("d", 10)):
        for k in range(n_orders):
            rows.append((f"{cust}{k:02d}", cust, d(2024, 1, 1 + k),
                         "returned" if k == 0 else "delivered"))
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, "
                                         "order_date timestamp_ntz, order_status string")
    last = {r.customer_id: r.derived_sentiment for r in derive.running_sentiment(orders).collect()
            if r.orders_so_far == {"a": 3, "b": 4, "c": 9, "d": 10}[r.customer_id]}
    assert last == {"a": "negative", "b": "neutral", "c": "neutral", "d": "positive"}


def test_segment_boundaries(spark):
    spends = ["499.99", "500", "1000", "1000.01", "1999.99", "2000", "2000.01", "4000", "4000.01"]
    customers = spark.createDataFrame([(str(i), "bronze") for i in range(len(spends))],
                                      "customer_id string, loyalty_tier string")
    orders = spark.createDataFrame([(str(i), str(i), D(s)) for i, s in enumerate(spends)],
                                   "order_id string, customer_id string, "
                                   "total_amount decimal(18,2)")
    orders = orders.withColumn("order_status", orders.order_id.substr(0, 0))
    got = {r.customer_id: (r.lifetime_value_bucket, r.loyalty_tier)
           for r in derive.segment_customers(customers, orders).collect()}
    assert [got[str(i)] for i in range(len(spends))] == [
        ("low", "bronze"), ("medium", "bronze"), ("medium", "bronze"), ("medium", "silver"),
        ("medium", "silver"), ("high", "silver"), ("high", "gold"), ("high", "gold"),
        ("high", "platinum")]


def test_running_sum_matches_plain_window_under_skew(spark):
    """One key holding most rows, spread over many days, gives the same running totals."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from shopfloor.functions.ranking import running_sum
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 13).cast("string"))
        .alias("k"),
        (F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz")
         + F.make_dt_interval(F.lit(0), (F.col("id") * 7) % 50, F.lit(0), F.lit(0)))
        .alias("t"),
        F.col("id").cast("string").alias("tie"),
        (F.col("id") % 7 - 3).alias("v"))
    got = running_sum(df, ["k"], ["t", "tie"], F.to_date("t"), {"run": F.col("v")})
    w = Window.partitionBy("k").orderBy("t", "tie").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.sum("v").over(w))
    assert sorted(got.collect()) == sorted(want.collect())


def test_position_spreads_a_dominant_value(spark):
    """A value held by most rows: positions and percentiles stay exact."""
    from pyspark.sql import functions as F

    from shopfloor.functions.ranking import nearest_rank, with_position
    df = spark.range(20000).select(
        F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(F.lit(0)).alias("v"))
    pos = with_position(df, F.col("v"))
    got = {r.percentile: r.value for r in nearest_rank(df, "v", [0.5, 0.9]).collect()}
    values = sorted(r.v for r in df.collect())
    assert got == {0.5: values[9999], 0.9: values[17999]}
    assert sorted(r.pos for r in pos.collect()) == list(range(20000))


def test_sort_spreads_a_dominant_value(spark):
    from pyspark.sql import functions as F

    from shopfloor.functions.ranking import sort_spread
    df = spark.range(200000).select(
        F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(F.lit(0)).alias("v"))
    # Small test data would otherwise be coalesced into one partition.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        sizes = [r["count"] for r in sort_spread(df, "v").groupBy(F.spark_partition_id())
                 .count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 200000 and max(sizes) < 0.25 * 200000
