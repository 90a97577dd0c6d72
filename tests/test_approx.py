"""Approximate aggregates and sampling, checked against exact answers."""

from __future__ import annotations

import math

from store_checks import duck

from shopfloor.operators import approx
from shopfloor.plans import analysis


def test_distinct_buyers_within_error(spark, sf01):
    got = {r.product_id: r.est_buyers for r in
           analysis.approx_distinct_buyers(spark, sf01).collect()}
    exact = dict(duck(sf01).sql(
        "SELECT oi.product_id, COUNT(DISTINCT o.customer_id) FROM shop_order_items oi "
        "JOIN shop_orders o USING (order_id) GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for p, n in exact.items():
        if n <= 100:
            assert abs(got[p] - n) <= 1
        else:
            assert abs(got[p] - n) <= 0.1 * n


def test_small_counts_of_buyers_are_exact(spark):
    orders = spark.range(40_000).selectExpr("id order_id", "concat('c', id div 3) customer_id")
    items = orders.selectExpr("order_id", "order_id div 300 product_id")
    got = {r.est_buyers for r in approx.approx_distinct_buyers(orders, items).where("product_id < 133").collect()}
    assert got <= {99, 100, 101}


def test_heavy_products(spark, sf01):
    got = {r.product_id: (r.est_lines, r.share) for r in
           analysis.approx_heavy_products(spark, sf01).collect()}
    con = duck(sf01)
    total = con.sql("SELECT COUNT(*) FROM shop_order_items").fetchall()[0][0]
    counts = dict(con.sql("SELECT product_id, COUNT(*) FROM shop_order_items GROUP BY 1")
                  .fetchall())
    for p, n in counts.items():
        if n >= 0.01 * total:
            assert p in got
        if n < 0.005 * total:
            assert p not in got
    for p, (est, share) in got.items():
        assert abs(est - counts[p]) <= 0.001 * total
        assert abs(share - est / total) < 1e-12
    assert got  # the hot product is always there


def test_subtotal_quantiles_rank_error(spark, sf01):
    rows = analysis.approx_subtotal_quantiles(spark, sf01).orderBy("p").collect()
    values = sorted(v for (v,) in duck(sf01).sql("SELECT subtotal FROM shop_orders").fetchall())
    n = len(values)
    assert [r.p for r in rows] == [0.01, 0.25, 0.50, 0.75, 0.90, 0.99]
    prev = None
    for r in rows:
        assert r.value in set(values)
        below = sum(1 for v in values if v < r.value) / n
        at_most = sum(1 for v in values if v <= r.value) / n
        assert below <= r.p + 0.005 and at_most >= r.p - 0.005
        assert prev is None or r.value >= prev
        prev = r.value


def test_sample_is_exact_per_status_and_repeatable(spark, sf01):
    a = analysis.sampled_order_audit(spark, sf01).collect()
    b = analysis.sampled_order_audit(spark, sf01).collect()
    assert sorted(a) == sorted(b)
    con = duck(sf01)
    sizes = dict(con.sql("SELECT order_status, COUNT(*) FROM shop_orders GROUP BY 1").fetchall())
    per = {}
    for r in a:
        per[r.order_status] = per.get(r.order_status, 0) + 1
    assert per == {s: math.ceil(0.01 * n) for s, n in sizes.items()}
    assert len({r.order_id for r in a}) == len(a)
    stored = {r[0]: r for r in con.sql(
        "SELECT order_id, customer_id, order_date, order_status, total_amount "
        "FROM shop_orders").fetchall()}
    for r in a:
        assert tuple(r) == stored[r.order_id]


def test_sampling_moves_no_stratum_to_one_task(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        sample = approx.stratified_sample(spark.read.parquet(f"{sf001}/shop_orders.parquet"), "order_status",
                                          "order_id", 0.01)
        assert "SortMergeJoin" not in sample._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
