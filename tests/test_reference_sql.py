"""Each job with a reference SQL statement returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from vitrine.operators.reference_sql import REFERENCE_SQL
from vitrine.plans import jobs

ORDERED = {
    "gmv_monthly", "monthly_revenue", "order_count_monthly", "active_customers_monthly", "skus_sold_monthly",
    "average_ticket", "cancellation_rate", "top_brands", "top_categories", "orders_in_status_monthly",
    "oldest_open_orders", "repurchase_rate", "sales_funnel", "conversion_rate_monthly",
    "revenue_trend_window", "order_volume_trend_window", "affiliate_detail", "opt_in_rates", "revenue_boxplot",
    "net_revenue_monthly", "top_affiliates", "cohort_retention",
}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, name, data):
    folder = data_dir(data)
    actual = getattr(jobs, name)(spark, folder).collect()
    expected = duck(folder).execute(REFERENCE_SQL[name]).fetchall()
    assert_same_rows(actual, expected, ordered=name in ORDERED)
