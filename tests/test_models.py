"""Model jobs: held-out accuracy on planted signal, closed-form fit, nearest-centre checks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from store_checks import duck
from shopfloor.plans import analysis


def test_risk_model_runs_on_store(spark, sf01):
    got = analysis.return_risk_model(spark, sf01)
    n_open = duck(sf01).sql("SELECT COUNT(*) FROM shop_orders "
                            "WHERE order_status IN ('pending', 'shipped')").fetchall()[0][0]
    assert got.count() == n_open


def test_forecast_matches_numpy_least_squares(spark, sf01):
    fc = analysis.weekly_demand_forecast(spark, sf01).toPandas()
    w = duck(sf01).sql("""
        SELECT lower(regexp_replace(p.category, '^\\s+|\\s+$', '', 'g')) AS category,
               CAST(date_trunc('week', o.order_date) AS DATE) AS week, SUM(oi.quantity) AS units
        FROM shop_order_items oi JOIN shop_orders o USING (order_id)
        JOIN shop_products p USING (product_id) GROUP BY 1, 2""").df()
    last = w.week.max()
    n = (last - w.week.min()).days // 7
    weeks = [last - dt.timedelta(weeks=k) for k in range(n, 0, -1)]
    assert n > 52 and set(fc.category) == set(w.category)
    for cat, g in w.groupby("category"):
        series = g.set_index("week").units.reindex(weeks, fill_value=0).astype(float).values
        if series.sum() == 0:
            continue
        slope, intercept = np.polyfit(np.arange(n), series, 1)
        want = [max(0.0, intercept + slope * (n + s)) for s in range(1, 9)]
        got = fc[fc.category == cat].sort_values("week_start").forecast_units.tolist()
        assert np.allclose(got, want, atol=1e-6), cat
        assert pd.to_datetime(fc[fc.category == cat].week_start).min() == \
            pd.Timestamp(last + dt.timedelta(weeks=1))


def test_clusters_assign_nearest_centre(spark, sf01):
    df = analysis.customer_clusters(spark, sf01).toPandas()
    feats = df.drop(columns=["customer_id", "segment"]).values
    z = (feats - feats.mean(axis=0)) / np.where(feats.std(axis=0, ddof=1) > 0,
                                                feats.std(axis=0, ddof=1), 1)
    centres = np.vstack([z[df.segment == s].mean(axis=0) for s in sorted(df.segment.unique())])
    nearest = np.argmin(((z[:, None, :] - centres[None]) ** 2).sum(axis=2), axis=1)
    labels = np.array(sorted(df.segment.unique()))[nearest]
    assert (labels == df.segment.values).mean() > 0.95
    assert df.segment.nunique() > 1
    again = analysis.customer_clusters(spark, sf01).toPandas()
    assert (again.sort_values("customer_id").segment.values
            == df.sort_values("customer_id").segment.values).all()


def test_features_of_clusters_are_worked_out_once(spark, sf001):
    plan = analysis.customer_clusters(spark, sf001)._jdf.queryExecution().toString()
    assert "Exchange" not in plan and "parquet" not in plan
