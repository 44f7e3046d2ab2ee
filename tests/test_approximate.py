"""Approximate forms stay within their stated error of the exact results."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.operators import clickstream as E
from vitrine.plans import jobs
from vitrine.sources.tables import read_table


def test_site_traffic_approx_within_error(spark):
    events = read_table(spark, data_dir("odd"), "ga4_events")
    approx = jobs.site_traffic_approx(spark, data_dir("odd"))
    keyed = events.select(
        "event_date", "platform", F.col("traffic_source.medium").alias("medium"), E.session_id().alias("sid"), "user_pseudo_id"
    )
    exact = keyed.groupBy("event_date", "platform", "medium").agg(
        F.count_distinct("sid").alias("s"), F.count_distinct("user_pseudo_id").alias("v")
    )
    key = ["event_date", "platform", "medium"]
    a = {tuple(r[k] for k in key): (r["approx_sessions"], r["approx_visitors"]) for r in approx.collect()}
    e = {tuple(r[k] for k in key): (r["s"], r["v"]) for r in exact.collect()}
    assert a.keys() == e.keys()
    within = 0
    for k, (es, ev) in e.items():
        as_, av = a[k]
        for est, true in ((as_, es), (av, ev)):
            if true == 0:
                assert est == 0
            else:
                assert abs(est - true) <= 0.10 * true
        within += all(t == 0 or abs(x - t) <= 0.05 * t for x, t in ((as_, es), (av, ev)))
    assert within >= 0.95 * len(e)


def test_revenue_boxplot_approx_ranks_within_one_percent(spark):
    folder = data_dir("sf0.01")
    exact = {r["band"]: r for r in jobs.revenue_boxplot(spark, folder).collect()}
    approx = {r["band"]: r for r in jobs.revenue_boxplot_approx(spark, folder).collect()}
    customers = jobs.dim_customers(spark, folder).filter(F.col("total_orders") > 0)
    recency = F.col("recency_days")
    band = (
        F.when(recency <= 30, "0-30 dias").when(recency <= 60, "31-60 dias").when(recency <= 90, "61-90 dias").otherwise("90+ dias")
    )
    values = {}
    for r in customers.select(band.alias("b"), F.col("net_revenue").cast("double").alias("v")).collect():
        values.setdefault(r["b"], []).append(r["v"])
    assert exact.keys() == approx.keys()
    for b, vs in values.items():
        vs.sort()
        n = len(vs)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            target = math.floor(p * n)
            got = approx[b][name]
            ranks = [i for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(i - target) for i in ranks) <= math.ceil(0.01 * n)
        assert math.isclose(approx[b]["mean"], exact[b]["mean"], rel_tol=1e-9)
