"""Segment assignment and revenue forecast, checked by their purpose."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.operators.forecast import revenue_forecast
from vitrine.plans import jobs
from vitrine.plans.models import ShopModels

LABELS = {"Champions", "Loyal", "Promising", "At Risk", "Hibernating", "Lost", "no_purchase"}


def test_every_customer_gets_one_label(spark):
    folder = data_dir("odd")
    segments = jobs.customer_segment_assignment(spark, folder)
    customers = jobs.dim_customers(spark, folder).select("customer_id", "total_orders").collect()
    got = {}
    for r in segments.collect():
        assert r["customer_id"] not in got
        got[r["customer_id"]] = r["segment_label"]
    assert set(got) == {r["customer_id"] for r in customers}
    assert set(got.values()) <= LABELS
    for r in customers:
        assert (got[r["customer_id"]] == "no_purchase") == (r["total_orders"] == 0)


def test_forecast_actuals_and_horizon(spark):
    models = ShopModels.from_folder(spark, data_dir("sf0.01"))
    orders = models.fct_customer_orders
    out = revenue_forecast(orders, horizon=90).collect()
    live = orders.filter((F.col("order_status_id") != "Cancelado") & F.col("order_date").isNotNull()).collect()
    revenue, count = {}, defaultdict(set)
    for r in live:
        if r["revenue"] is not None:
            revenue[r["order_date"]] = (revenue.get(r["order_date"]) or 0.0) + float(r["revenue"])
        else:
            revenue.setdefault(r["order_date"], None)
        count[r["order_date"]].add(r["order_id"])
    past = [r for r in out if not r["is_forecast"]]
    future = [r for r in out if r["is_forecast"]]
    assert len(future) == 90
    assert future[0]["day"] == max(revenue) + dt.timedelta(days=1)
    assert all(r["predicted_revenue"] is not None and r["predicted_order_count"] is not None for r in out)
    for r in past:
        if r["day"] in revenue:
            expected = revenue[r["day"]]
            assert (r["actual_revenue"] is None) if expected is None else abs(r["actual_revenue"] - expected) < 1e-6
            assert r["actual_order_count"] == len(count[r["day"]])
        else:
            assert r["actual_revenue"] is None


def test_forecast_beats_flat_mean_on_held_out_days(spark):
    models = ShopModels.from_folder(spark, data_dir("sf0.1"))
    orders = models.fct_customer_orders
    last = orders.agg(F.max("order_date")).first()[0]
    cutoff = last - dt.timedelta(days=60)
    fitted = revenue_forecast(orders.filter(F.col("order_date") <= cutoff), horizon=60).collect()
    held = revenue_forecast(orders, horizon=1).collect()
    truth = {r["day"]: r["actual_revenue"] or 0.0 for r in held if cutoff < r["day"] <= last}
    train = [r["actual_revenue"] or 0.0 for r in fitted if not r["is_forecast"]]
    flat = sum(train) / len(train)
    predicted = {r["day"]: r["predicted_revenue"] for r in fitted if r["is_forecast"]}
    days = [d for d in truth if d in predicted]
    model_error = sum(abs(predicted[d] - truth[d]) for d in days) / len(days)
    flat_error = sum(abs(flat - truth[d]) for d in days) / len(days)
    assert model_error < flat_error
