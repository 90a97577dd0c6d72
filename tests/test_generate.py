"""Generated data: reproducible, partition-independent, valid and shaped as intended."""

from __future__ import annotations

import tempfile

import pytest
from store_checks import rows_of
from pyspark.sql import functions as F

from shopfloor.operators import conform, generate, integrity
from shopfloor.plans import generation
from shopfloor.schema import SPECS
from shopfloor.sources.csv import csv_scan


@pytest.fixture(scope="module")
def store(spark):
    return generate.generate_store(spark, 400, 60, 3000, seed=7)


def test_same_seed_same_rows_any_partitioning(spark, store):
    again = generate.generate_store(spark, 400, 60, 3000, seed=7)
    for name, df in store.items():
        assert rows_of(df) == rows_of(again[name].repartition(7))


def test_schemas_and_integrity(spark, store):
    for name, df in store.items():
        assert df.columns == SPECS[name].columns
        assert [f.dataType for f in df.schema.fields] == \
            [f.dataType for f in SPECS[name].schema.fields]
    # Validate the generated tables as an inbound batch against an empty store.
    raw = {n: df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
           for n, df in store.items()}
    batch = {n: conform.conform(df, SPECS[n], keep_raw=True) for n, df in raw.items()}
    bad = integrity.batch_violations(batch, None).filter(F.col("rule") != "cast")
    assert bad.count() == 0


def test_totals_and_lines(spark, store):
    o, i = store["shop_orders"], store["shop_order_items"]
    per = i.groupBy("order_id").agg(F.sum("line_total").alias("s"), F.count("*").alias("k"))
    joined = o.join(per, "order_id")
    assert joined.filter(F.col("subtotal") != F.col("s")).count() == 0
    assert joined.agg(F.min("k"), F.max("k")).first() == (1, 4)
    assert o.filter(F.abs(integrity.order_gap()) > 0).count() == 0


def test_status_weights_roughly_hold(spark, store):
    o = store["shop_orders"]
    n = o.count()
    share = {r.order_status: r["count"] / n for r in o.groupBy("order_status").count().collect()}
    for s, w in zip(("pending", "shipped", "delivered", "cancelled", "returned"),
                    generate.STATUS_WEIGHTS):
        assert abs(share[s] - w) < 0.03


def test_generated_csv_round_trip(spark, store):
    out = tempfile.mkdtemp()
    counts = {r.table_name: r.row_count
              for r in generation.export_tables(store, out).collect()}
    for name, df in store.items():
        assert counts[name] == df.count()
        back = conform.typed_only(conform.conform(csv_scan(spark, f"{out}/{name}"), SPECS[name]),
                                  name)
        assert rows_of(back) == rows_of(df)


def test_sized_from_store(spark, sf01):
    from store_checks import duck
    n = duck(sf01).sql("SELECT COUNT(*) FROM shop_orders").fetchall()[0][0]
    assert generation.generate_orders(spark, sf01).count() == n
