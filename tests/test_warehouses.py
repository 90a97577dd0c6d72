"""Stock by warehouse, compared with plain SQL and at the ends of the lines."""

from __future__ import annotations

import datetime as dt

import pytest
from store_checks import assert_same

from shopfloor.operators import warehouses
from shopfloor.plans import analysis

CASES = [(analysis.warehouse_stock_report, warehouses.WAREHOUSE_STOCK_REPORT_SQL),
         (analysis.plan_stock_transfers, warehouses.PLAN_STOCK_TRANSFERS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    path = request.getfixturevalue(scale)
    assert_same(job(spark, path), path, sql)


def made_up_moves(spark, moves: list[tuple]):
    """Events and their places from (product, warehouse, change), an hour apart."""
    start = dt.datetime(2024, 5, 1)
    events = [(f"e{n}", p, start + dt.timedelta(hours=n), q) for n, (p, _, q) in enumerate(moves)]
    places = [(f"e{n}", w) for n, (_, w, _) in enumerate(moves) if w != "missing"]
    return (spark.createDataFrame(events, "event_id string, product_id string, event_timestamp timestamp_ntz, "
                                          "quantity_change bigint"),
            spark.createDataFrame(places + [("unknown", "a")], "event_id string, warehouse string"))


def test_transfers_follow_both_lines(spark):
    events, places = made_up_moves(spark, [
        ("p", "a", 5), ("p", " B", 5), ("p", "c", -5), ("p", "d", -3), ("p", "missing", 90), ("p", "e", 0),
        ("short", "a", 2), ("short", "b", -7), ("full", "a", 4), ("place unknown", None, -4)])
    got = sorted(map(tuple, warehouses.plan_stock_transfers(events, places).collect()))
    assert got == [("p", "a", "c", 5), ("p", "b", "d", 3), ("short", "a", "b", 2)]


def test_stockouts_at_a_warehouse(spark):
    events, places = made_up_moves(spark, [("p", "a", -1), ("p", "A ", 3), ("p", "b", 2), ("p", "a", -2),
                                           ("p", "a", -1), ("p", None, 1)])
    got = {r.warehouse: tuple(r)[2:] for r in warehouses.warehouse_stock_report(events, places).collect()}
    assert got == {"a": (-1, -1, 2, dt.datetime(2024, 5, 1, 3)), "b": (2, 2, 0, None), "": (1, 1, 0, None)}


def test_no_movements_no_rows(spark):
    events, places = made_up_moves(spark, [("p", "a", 1)])
    for job in (warehouses.warehouse_stock_report, warehouses.plan_stock_transfers):
        assert not job(events.limit(0), places).collect()
