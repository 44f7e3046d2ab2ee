"""Erased customers leave no id behind, and sales and traffic figures stay as they were."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from vitrine.operators.clickstream import site_traffic
from vitrine.operators.snapshots import SnapshotStore
from vitrine.plans import jobs
from vitrine.plans.erasure import CLEANED, ID_COLUMNS, customers_without_consent, erase_customers
from vitrine.session import new_run_dir
from vitrine.sources.tables import read_table


def test_erasure_keeps_figures_and_finds_nothing_the_second_time(spark):
    folder = data_dir("odd")
    tables = {name: read_table(spark, folder, name) for name in ID_COLUMNS}
    requests = customers_without_consent(tables["customer_profiles"])
    ids = {row[0] for row in requests.collect()}
    assert ids
    store = SnapshotStore(spark, new_run_dir(spark, "test-erasure"))
    first = erase_customers(spark, store, tables, requests).collect()
    assert all(row["rows_removed"] or row["rows_changed"] for row in first)
    path = store.head(CLEANED)["path"]
    cleaned = {name: read_table(spark, path, name) for name in ID_COLUMNS}

    before, after = (t["shop_orders"].select("clientid", "orderid", "load_id", "page", "position").distinct().collect() for t in (tables, cleaned))
    new_ids = {tuple(row)[1:]: row[0] for row in after}
    pairs = {(row[0], new_ids[tuple(row)[1:]]) for row in before}
    changed = {(old, new) for old, new in pairs if old != new}
    assert {old for old, _ in changed} <= ids and len(changed) == len({old for old, _ in changed}) == len({new for _, new in changed})
    assert not ids & {new for _, new in pairs}

    assert_same_rows(site_traffic(cleaned["ga4_events"]).collect(), site_traffic(tables["ga4_events"]).collect())
    orders = [t["shop_orders"].drop("clientid") for t in (tables, cleaned)]
    assert orders[0].exceptAll(orders[1]).isEmpty() and orders[1].exceptAll(orders[0]).isEmpty()
    again = erase_customers(spark, store, cleaned, customers_without_consent(cleaned["customer_profiles"])).collect()
    assert all(row["rows_removed"] == row["rows_changed"] == 0 for row in again)


def test_the_secret_is_in_no_plan(spark, monkeypatch):
    plans = []
    monkeypatch.setattr("vitrine.plans.erasure.secrets.token_hex", lambda n: "made-up-secret")
    join = type(spark.range(1)).crossJoin

    def recorded(left, right):
        joined = join(left, right)
        plans.append(joined._jdf.queryExecution().toString())
        return joined

    monkeypatch.setattr(type(spark.range(1)), "crossJoin", recorded)
    jobs.customer_data_erasure(spark, data_dir("sf0.001"))
    assert plans and not any("made-up-secret" in plan for plan in plans)


def test_a_cookie_with_very_many_events_is_split(spark):
    # Made-up events, nearly all of one cookie.
    tables = {name: read_table(spark, data_dir("sf0.001"), name) for name in ID_COLUMNS}
    one = tables["ga4_events"].filter("user_pseudo_id is not null").limit(1)
    copies = spark.range(0, 40_000, 1, 8).select(F.col("id").alias("event_timestamp"))
    tables["ga4_events"] = copies.join(F.broadcast(one.drop("event_timestamp")), how="cross").select(*one.columns)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    store = SnapshotStore(spark, new_run_dir(spark, "test-erasure"))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        erase_customers(spark, store, tables, customers_without_consent(tables["customer_profiles"]))
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    written = read_table(spark, store.head(CLEANED)["path"], "ga4_events")
    by_task = [row["count"] for row in written.groupBy(F.input_file_name()).count().collect()]
    assert sum(by_task) == 40_000 and max(by_task) < 20_000
