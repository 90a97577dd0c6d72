"""Graph jobs against SQL and a dense brute-force PageRank."""

from __future__ import annotations

import numpy as np
import pytest
from store_checks import duck

from shopfloor.functions.components import connected_components
from shopfloor.plans import analysis


def test_components_on_a_long_shuffled_chain(spark):
    """Plain propagation needs as many rounds as a chain with shuffled ids is long."""
    n = 3000
    ids = np.random.default_rng(7).permutation(n).tolist()
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "node long, other long")
    labels = connected_components(spark.range(n + 1).toDF("node"), edges).collect()
    assert {r.label for r in labels if r.node < n} == {0}
    assert [r.label for r in labels if r.node == n] == [n]


def test_pagerank_matches_dense_power_iteration(spark, sf01):
    got = {r.product_id: (r.rank, r.degree) for r in
           analysis.co_purchase_rank(spark, sf01).collect()}
    b = duck(sf01).sql("SELECT DISTINCT order_id, product_id FROM shop_order_items").fetchall()
    products = sorted({p for _, p in b})
    idx = {p: i for i, p in enumerate(products)}
    n = len(products)
    orders: dict[str, list[int]] = {}
    for o, p in b:
        orders.setdefault(o, []).append(idx[p])
    w = np.zeros((n, n))
    for members in orders.values():
        for i in members:
            for j in members:
                if i != j:
                    w[i, j] += 1
    wsum = w.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = r[wsum == 0].sum()
        flow = w @ np.where(wsum > 0, r / np.where(wsum > 0, wsum, 1), 0.0)
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    assert set(got) == set(products)
    for p, i in idx.items():
        assert got[p][0] == pytest.approx(r[i], rel=1e-6)
        assert got[p][1] == int((w[i] > 0).sum())
    assert sum(v[0] for v in got.values()) == pytest.approx(1.0)
