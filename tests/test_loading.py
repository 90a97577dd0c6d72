"""Loads, exports and other writing jobs: all-or-none behaviour and round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pandas as pd
import pytest
from store_checks import assert_same, rows_of

from shopfloor.operators import conform
from shopfloor.plans import loading, reporting
from shopfloor.schema import SPECS, STORE_TABLES
from shopfloor.sources.store import Store

CASES = [
    (loading.inbound_preflight, loading.INBOUND_PREFLIGHT_SQL),
    (loading.store_row_counts, loading.STORE_ROW_COUNTS_SQL),
    (loading.load_inbound_batch, loading.LOAD_INBOUND_BATCH_SQL),
    (loading.replace_store_from_batch, loading.REPLACE_STORE_FROM_BATCH_SQL),
    (loading.delete_cancelled_orders_cascade, loading.DELETE_CANCELLED_ORDERS_CASCADE_SQL),
    (loading.export_store_csv, loading.EXPORT_STORE_CSV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="shopfloor-load-")


def _write_batch(spark, folder: str, tables: dict[str, pd.DataFrame]):
    for name, pdf in tables.items():
        spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                              ", ".join(f"{c} string" for c in pdf.columns)) \
            .write.parquet(os.path.join(folder, f"{name}.parquet"))


def _clean_batch(spark, folder: str, customer="c9", order="o9", stored_customer="c1"):
    """A small valid batch (made up for the test): one new customer, two orders, lines, events."""
    _write_batch(spark, folder, {
        "inbound_customers": pd.DataFrame([dict(
            customer_id=customer, first_name="Eve", last_name="Moss", email="e@x.test",
            phone=None, created_at="2024-01-01", marketing_opt_in="yes", loyalty_tier="gold",
            lifetime_value_bucket="low")]),
        "inbound_products": pd.DataFrame([dict(
            product_id="p9", name="Lamp", category="home", brand="B", price="10.00",
            created_at="2024-01-01T00:00:00", inventory_count="5")]),
        "inbound_orders": pd.DataFrame([dict(
            order_id=oid, customer_id=cid, order_date="2024-05-01 10:00:00",
            order_status="delivered", shipping_address="1 Road", shipping_city="Town",
            shipping_state="ST", shipping_postal_code="01234", shipping_country="US",
            subtotal="20.00", shipping_cost="1.00", tax_amount="1.65", total_amount="22.65",
            coupon_code="", acquisition_channel="email", customer_sentiment="positive",
            source_file="x.csv") for oid, cid in ((order, customer), (order + "b",
                                                                       stored_customer))]),
        "inbound_order_items": pd.DataFrame([dict(
            order_item_id=f"{oid}-1", order_id=oid, product_id="p9", quantity="2",
            unit_price="10.00", discount_amount="0.00", line_total="20.00", tax_rate="0.08")
            for oid in (order, order + "b")]),
        "inbound_stock_events": pd.DataFrame([dict(
            event_id="e9", product_id="p9", event_type="restock", quantity_change="5",
            event_timestamp="2024-01-02", note=None, actor="system")]),
    })


def _seed_store(spark, folder: str):
    """A tiny stored shop (made up for the test) with two customers and one order."""
    d = dt.datetime
    rows = {
        "shop_customers": [("c1", "Ann", "Ash", "a@x.test", None, d(2023, 1, 1), True, "bronze",
                            "low"),
                           ("c2", "Bo", "Birch", "b@x.test", "555", d(2023, 1, 1), False, "gold",
                            "high")],
        "shop_products": [("p1", "Ball", "sports", "B", D("5.00"), d(2023, 1, 1), 10, True)],
        "shop_orders": [("o1", "c1", d(2024, 1, 1), "delivered", "1 Road", "Town", "ST", "01234",
                         "US", D("10.00"), D("0.00"), D("0.83"), D("10.83"), "", "sms",
                         "positive")],
        "shop_order_items": [("i1", "o1", "p1", 2, D("5.00"), D("0.00"), D("10.00"),
                              D("0.0800"))],
        "stock_events": [("e1", "p1", "restock", 10, d(2023, 1, 2), None, "system")],
    }
    for spec in STORE_TABLES:
        spark.createDataFrame(rows[spec.name], spec.schema).write.parquet(
            os.path.join(folder, f"{spec.name}.parquet"))


def test_clean_append_then_rerun_is_rejected(spark):
    seed, batch, root = _scratch(), _scratch(), _scratch()
    _seed_store(spark, seed)
    _clean_batch(spark, batch)
    store = Store(spark, root, seed=seed)
    first = loading.load_batch(spark, batch, store)
    assert first.committed
    after = {r.table_name: r.rows_after for r in first.summary.collect()}
    assert after == {"shop_customers": 3, "shop_products": 2, "shop_orders": 3,
                     "shop_order_items": 3, "stock_events": 2, "customer_kpis": 3}
    kp = {r.customer_id: r for r in store.table("customer_kpis").collect()}
    assert kp["c9"].total_orders == 1 and kp["c1"].total_orders == 2
    again = loading.load_batch(spark, batch, store)
    assert not again.committed
    rules = {r.rule for r in again.violations.collect()}
    assert rules == {"primary_key"}
    assert {r.table_name: r.rows_after for r in again.summary.collect()} == after


def test_bad_batch_writes_nothing(spark):
    seed, batch, root = _scratch(), _scratch(), _scratch()
    _seed_store(spark, seed)
    _clean_batch(spark, batch, stored_customer="nobody")
    store = Store(spark, root, seed=seed)
    res = loading.load_batch(spark, batch, store)
    assert not res.committed
    v = rows_of(res.violations)
    assert ("inbound_orders", "foreign_key", "customer_id", "o9b", "nobody") in v
    assert store.snapshot().version == 0
    assert store.table("shop_orders").count() == 1


def test_replace_store(spark):
    seed, batch, root = _scratch(), _scratch(), _scratch()
    _seed_store(spark, seed)
    _clean_batch(spark, batch, stored_customer="c9")
    store = Store(spark, root, seed=seed)
    res = loading.load_batch(spark, batch, store, mode="replace")
    assert res.committed
    assert sorted(r.customer_id for r in store.table("shop_customers").collect()) == ["c9"]
    assert store.table("customer_kpis").count() == 1


def test_export_round_trip(spark, odd):
    out = _scratch()
    store = Store(spark, odd)
    counts = {r.table_name: r.row_count for r in loading.export_store(store, out).collect()}
    for spec in STORE_TABLES:
        original = store.table(spec.name)
        assert counts[spec.name] == original.count()
        from shopfloor.sources.csv import csv_scan
        back = conform.typed_only(conform.conform(csv_scan(spark, f"{out}/{spec.name}"), spec),
                                  spec.name)
        assert rows_of(back) == rows_of(original.select(*spec.columns))


def test_upsert_customers(spark, sf01):
    merged = loading.upsert_inbound_customers(spark, sf01, store_dir=_scratch())
    again = loading.upsert_inbound_customers(spark, sf01, store_dir=_scratch())
    assert rows_of(merged) == rows_of(again)
    # Brute force in pandas: valid rows, last one in file order wins.
    raw = pd.read_parquet(os.path.join(sf01, "inbound_customers.parquet"))
    typed = conform.conform(spark.read.parquet(os.path.join(sf01, "inbound_customers.parquet")),
                            SPECS["shop_customers"]).toPandas()
    ok = typed.bad_columns.map(len).eq(0)
    for c in SPECS["shop_customers"].required:
        ok &= typed[c].notna()
    ok &= typed.loyalty_tier.isin(["bronze", "silver", "gold", "platinum"])
    ok &= typed.lifetime_value_bucket.isin(["low", "medium", "high"])
    winners = typed[ok].groupby("customer_id").tail(1).set_index("customer_id")
    stored = pd.read_parquet(os.path.join(sf01, "shop_customers.parquet")).set_index("customer_id")
    got = merged.toPandas().set_index("customer_id")
    assert len(got) == len(stored.index.union(winners.index))
    for cid, row in winners.iterrows():
        assert got.loc[cid, "email"] == row.email
    untouched = stored.index.difference(winners.index)
    assert (got.loc[untouched, "email"] == stored.loc[untouched, "email"]).all()
    assert len(raw) >= len(winners)


def test_report_run_matches_reports(spark, sf01):
    counts = {r.report_name: r.row_count for r in loading.ltv_report_run(spark, sf01).collect()}
    assert counts["ltv_leaderboard"] == reporting.ltv_leaderboard(spark, sf01).count()
    assert counts["inventory_health_summary"] == 25


def test_csv_scan_edge_cases(spark):
    """Reordered and extra columns, quoted commas, quotes and line breaks (made-up rows)."""
    from shopfloor.sources.csv import csv_scan
    folder = _scratch()
    with open(os.path.join(folder, "customers.csv"), "w", encoding="utf-8") as fh:
        fh.write('extra,last_name,customer_id,first_name,email,created_at,marketing_opt_in,'
                 'loyalty_tier,lifetime_value_bucket\n')
        fh.write('x,"Ash, Jr.",c1,"Ann ""Annie""",a@x.test,2024-01-01,yes,gold,low\n')
        fh.write('y,"Two\nLines",c2,Bo,,2024-01-02T03:04:05,,silver,high\n')
    typed = conform.conform(csv_scan(spark, os.path.join(folder, "customers.csv")),
                            SPECS["shop_customers"])
    got = {r.customer_id: r for r in typed.collect()}
    assert got["c1"].last_name == "Ash, Jr." and got["c1"].first_name == 'Ann "Annie"'
    assert got["c1"].marketing_opt_in is True and got["c1"].phone is None
    assert got["c2"].last_name == "Two\nLines" and got["c2"].marketing_opt_in is False
    assert got["c2"].email is None
    assert "extra" not in typed.columns


def test_csv_load_round_trip(spark):
    """Export a generated store as CSV, preflight it, and load it into an empty store."""
    from shopfloor.operators import generate
    from shopfloor.plans import generation
    tables = generate.generate_store(spark, 50, 10, 200, seed=3)
    out = _scratch()
    generation.export_tables(tables, out)
    files = {n: n for n in tables}
    pre = {r.table_name: r.row_count for r in loading.csv_preflight(spark, out, files).collect()}
    assert pre == {n: df.count() for n, df in tables.items()}
    store = Store(spark, _scratch())
    res = loading.load_raw(spark, loading.raw_csv_batch(spark, out, files), store)
    assert res.committed, res.violations.limit(5).collect()
    for n, df in tables.items():
        assert rows_of(store.table(n)) == rows_of(df)


def test_commit_survives_a_stop_and_refuses_a_second_writer(spark, monkeypatch):
    store = Store(spark, tempfile.mkdtemp())
    paths = {"shop_orders": ["/somewhere"]}

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Store, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            store.commit(paths, {}, 0)
    assert store.snapshot().version == 0
    assert store.commit(paths, {}, 0) == 1
    with pytest.raises(Exception, match="(?i)exist"):
        store.commit({"shop_orders": ["/elsewhere"]}, {}, 0)
    assert store.snapshot().paths == paths
