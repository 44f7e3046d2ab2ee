"""Each month of the customer history equals the customer view of what had landed by then."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from vitrine.operators import clickstream as E
from vitrine.operators import customer_history as H
from vitrine.operators import marts as M
from vitrine.operators.snapshots import latest_records
from vitrine.plans import jobs
from vitrine.plans.models import ShopModels
from vitrine.sources.tables import read_table


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_history_equals_the_view_over_what_had_landed(spark, data):
    folder = data_dir(data)
    history = jobs.dim_customers_history(spark, folder).checkpoint()
    assert history.count() == history.select("month_end", "customer_id").distinct().count()
    runs = read_table(spark, folder, "extraction_runs")
    for month_end in (dt.date(2024, 8, 31), dt.date(2025, 11, 30), dt.date(2026, 6, 30)):
        loads = runs.filter(F.col("finished_at") < F.lit(month_end + dt.timedelta(1)).cast("timestamp")).select("load_id").distinct()
        profiles, orders = (
            read_table(spark, folder, t).join(loads, "load_id", "left_semi") for t in ("customer_profiles", "shop_orders")
        )
        file_day = F.regexp_extract("source_file", r"\d{8}", 0)
        events = read_table(spark, folder, "ga4_events").filter(file_day <= month_end.strftime("%Y%m%d"))
        view = ShopModels(
            orders=latest_records(orders, "orderid"), profiles=profiles, as_of=month_end,
            behavior=E.customer_behavior(E.known_customer_events(events, profiles)),
            products=None, categories=None, promotions=None, affiliates=None, traffic=None,
        ).dim_customers
        assert_same_rows(history.filter(F.col("month_end") == month_end).drop("month_end").collect(), view.collect())


def test_quantities_are_not_shuffled_once_repeated_by_month(spark):
    items = spark.createDataFrame(
        [("a", [dt.date(2026, 1, 31), dt.date(2026, 2, 28)], "x", 1), ("a", [dt.date(2026, 2, 28)], "y", 2)],
        "customer_id string, months array<date>, category string, quantity bigint",
    )
    favorites = M.favorite_category(H._quantities(items, "category"), [H.MONTH])
    after_repeat = favorites._jdf.queryExecution().executedPlan().toString().split("Generate explode(months")
    assert len(after_repeat) == 2 and "Exchange" not in after_repeat[0]
    assert sorted(map(tuple, favorites.collect())) == [(dt.date(2026, 1, 31), "a", "x"), (dt.date(2026, 2, 28), "a", "y")]
