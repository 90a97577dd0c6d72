"""Loading the valid part of a batch, against the rules applied row by row."""

from __future__ import annotations

import tempfile

import pytest
from store_checks import duck

from shopfloor.operators import integrity
from shopfloor.plans import loading
from shopfloor.schema import INBOUND_OF, SPECS, STORE_TABLES
from shopfloor.sources.store import Store


def expected(spark, path: str) -> dict[str, tuple]:
    """Per table: distinct, loaded and rejected rows, and rows afterwards."""
    con, known, want = duck(path), {}, {}
    for spec in STORE_TABLES:
        raw = con.sql(f"SELECT DISTINCT * FROM {INBOUND_OF[spec.name]}").df().drop(
            columns="source_file", errors="ignore").drop_duplicates()
        frame = spark.createDataFrame(raw.astype(object).where(raw.notna(), None),
                                      ", ".join(f"{c} string" for c in raw.columns))
        typed = loading.conform.conform(frame, spec, keep_raw=True)
        bad = {r.row_key for r in integrity._findings(typed, spec.name).collect()}
        stored = {r[0] for r in con.sql(f"SELECT {spec.key} FROM {spec.name}").fetchall()}
        rows = [r.asDict() for r in typed.collect()]
        keys = [r[spec.key] for r in rows]
        loaded = {r[spec.key] for r in rows if r[spec.key] not in bad and r[spec.key] not in stored
                  and keys.count(r[spec.key]) == 1
                  and all(r[ref.column] in known[ref.parent] for ref in spec.references)}
        known[spec.name] = stored | loaded
        want[spec.name] = (len(rows), len(loaded), len(rows) - len(loaded), len(stored) + len(loaded))
    return want


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_valid_rows_load_once(spark, request, scale):
    path, folder = request.getfixturevalue(scale), tempfile.mkdtemp(prefix="shopfloor-load-")
    got = {r.table_name: tuple(r)[1:] for r in loading.load_valid_inbound_rows(spark, path, folder).collect()}
    assert got == expected(spark, path) and all(0 < loaded for _, loaded, _, _ in got.values())
    store = Store(spark, folder, seed=path)
    customers = store.table("shop_customers").count()
    assert store.table("customer_kpis").count() == customers == got["shop_customers"][3]
    again = {r.table_name: tuple(r)[1:] for r in loading.load_valid_inbound_rows(spark, path, folder).collect()}
    assert again == {t: (n, 0, n, after) for t, (n, _, _, after) in got.items()}


def test_rejected_rows_are_kept_with_reasons(spark, odd):
    folder = tempfile.mkdtemp(prefix="shopfloor-load-")
    loading.load_valid_inbound_rows(spark, odd, folder)
    aside = spark.read.parquet(f"{folder}/runs/*/_quarantine/shop_orders.parquet")
    assert aside.columns == [*SPECS["shop_orders"].columns, "reasons"]
    rules = {reason.split(":")[0] for r in aside.collect() for reason in r.reasons}
    assert {"cast", "foreign_key"} <= rules and aside.where("size(reasons) = 0").count() == 0
