"""Predicted spend: better than last quarter's, and blind to what comes after the cut-off."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from store_checks import duck

from shopfloor.plans import analysis
from shopfloor.sources.store import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_beats_the_last_quarter(spark, tmp_path, scale):
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r.customer_id: r for r in analysis.predict_customer_value(spark, path, folder=f"{tmp_path}/run").collect()}
    want = duck(path).sql("""
        SELECT customer_id, coalesce(sum(total_amount) FILTER (order_date >= '2026-04-01' AND order_date < '2026-07-01'), 0),
               coalesce(sum(total_amount) FILTER (order_date >= '2025-12-31' AND order_date < '2026-04-01'), 0)
        FROM shop_orders GROUP BY customer_id HAVING min(order_date) < '2026-04-01'""").fetchall()
    assert {c: actual for c, actual, _ in want} == {c: r.actual_spend for c, r in got.items()}
    assert all(r.predicted_spend >= 0 for r in got.values())
    errors = spark.read.parquet(f"{tmp_path}/run/errors").first()
    assert errors.simple_error == pytest.approx(float(sum(abs(last - actual) for _, actual, last in want)))
    assert errors.model_error == pytest.approx(sum(abs(r.predicted_spend - float(r.actual_spend)) for r in got.values()))
    assert errors.model_error < errors.simple_error


def test_later_orders_change_no_prediction(spark, sf001, tmp_path):
    orders = read_table(spark, sf001, "shop_orders")
    orders.where(F.col("order_date") < F.lit(dt.datetime(2026, 4, 1))).write.parquet(f"{tmp_path}/shop_orders.parquet")
    columns = ["customer_id", "predicted_spend"]
    assert sorted(analysis.predict_customer_value(spark, sf001).select(columns).collect()) == sorted(
        analysis.predict_customer_value(spark, str(tmp_path)).select(columns).collect())
