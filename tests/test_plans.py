"""Physical plans stay JVM-side and read only the columns they need."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tests.conftest import data_dir
from vitrine.plans import jobs
from vitrine.session import filter_before_joins


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    ["gmv_monthly", "ga4_site_traffic", "ga4_customer_behavior", "dim_customers", "cohort_retention", "repurchase_rate"],
)
def test_no_python_evaluation(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_scans_are_pruned(spark):
    text = plan_text(jobs.gmv_monthly(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    orders = [s for s in schemas if "orderid" in s]
    assert orders and all("coupon" not in s and "paymentnames" not in s for s in orders)
    products = [s for s in schemas if "productid" in s]
    assert products and all("description" not in s for s in products)


def test_site_traffic_reads_only_needed_event_fields(spark):
    text = plan_text(jobs.ga4_site_traffic(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<(.*)", text)
    assert schemas and all("items" not in s and "geo" not in s for s in schemas)


def scans_of(df, table: str) -> int:
    return len(re.findall(rf"\nLocation: [^\n]*{table}", plan_text(df)))


def test_behavior_needs_one_scan_of_the_events(spark):
    assert scans_of(jobs.ga4_customer_behavior(spark, data_dir("sf0.001")), "ga4_events") == 1
    assert scans_of(jobs.revenue_by_region(spark, data_dir("sf0.001")), "ga4_events") == 1


@pytest.mark.parametrize(
    "name",
    ["average_ltv", "never_purchased", "average_recency", "opt_in_rates", "activation_customer_profile", "relationship_violations"],
)
def test_customer_metrics_without_behavior_read_no_events(spark, name):
    assert scans_of(getattr(jobs, name)(spark, data_dir("sf0.001")), "ga4_events") == 0


def test_events_are_filtered_before_they_are_shuffled_to_a_large_id_table(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    filter_before_joins(spark, 3_000_000)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = jobs.known_customer_events(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    events = plan[plan.index("Exchange") : plan.index("ga4_events.parquet")]
    assert "might_contain" in events and "24000000" in events
