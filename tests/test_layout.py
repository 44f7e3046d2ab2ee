"""Stored marts: dates in file ranges, and counts taken while writing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from vitrine.operators import quality as Q
from vitrine.plans.models import MART_TABLES, ShopModels
from vitrine.session import new_run_dir


def test_files_of_dated_marts_cover_ranges_of_dates(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        models = ShopModels.from_folder(spark, data_dir("sf0.01"))
        models.materialize("fct_customer_orders", f"{new_run_dir(spark, 'test-layout')}/orders")
    finally:
        spark.conf.set(coalesce, before)
    files = models.fct_customer_orders.groupBy(F.input_file_name().alias("file")).agg(F.min("order_date"), F.max("order_date"), F.count("*"))
    ranges = sorted(tuple(r)[1:3] for r in files.collect() if r[1])
    assert len(ranges) > 4 and all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:], strict=False))


@pytest.mark.parametrize("data", ["odd"])
def test_counts_taken_while_writing_equal_a_scan(spark, data):
    models, folder = ShopModels.from_folder(spark, data_dir(data)), new_run_dir(spark, "test-counts")
    rules = [r for r in Q.DEFAULT_RULES if r.model in MART_TABLES and r.rule == "not_null"] + [Q.Rule("dim_customers", "gender", "not_null")]
    built = models.materialize_all({r.model: f"{folder}/{r.model}" for r in rules}, Q.not_null_columns(rules))
    assert models.row_counts == {name: table.count() for name, table in built.items()}
    report = Q.quality_report(built, rules, models.null_counts)
    assert "parquet" not in report._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(report.collect(), Q.quality_report(built, rules).collect())
    assert report.agg(F.sum("failures")).first()[0] > 0
