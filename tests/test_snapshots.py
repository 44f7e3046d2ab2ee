"""Keyed snapshots as a base and deltas, and appended loads that are safe to repeat."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from vitrine.operators.snapshots import MOST_DELTAS, SnapshotStore, append_load, latest_records, upsert_snapshot
from vitrine.session import new_run_dir
from vitrine.sources.tables import read_table


@pytest.fixture
def store(spark):
    return SnapshotStore(spark, new_run_dir(spark, "test-snapshots"))


def orders(spark, first, last, load_id, status):
    """Made-up orders of which one has no id."""
    key = F.when(F.col("id") > 0, F.format_string("%05d-01", "id"))
    rows = spark.range(first, last).select(key.alias("orderid"), F.lit(status).alias("status"))
    return rows.select("*", F.lit(load_id).cast("bigint").alias("load_id"), F.lit(1).alias("page"), F.lit(0).alias("position"))


def test_a_small_batch_writes_few_rows_and_reads_without_a_shuffle(spark, store, monkeypatch):
    first, second = orders(spark, 0, 10_000, 1, "new"), orders(spark, 9_950, 10_050, 2, "paid").union(orders(spark, 0, 1, 2, "paid"))
    upsert_snapshot(store, "orders", first, "orderid")
    current = upsert_snapshot(store, "orders", second, "orderid")
    base, delta = store.parts("orders")
    assert (base["part_rows"], delta["part_rows"], delta["row_count"]) == (10_000, 101, 10_050)
    assert_same_rows(current.collect(), latest_records(first.union(second), "orderid").collect())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = store.current("orders")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_deltas_are_folded_into_a_new_base(spark, store):
    batches = [orders(spark, 0, 2000, 1, "new")] + [orders(spark, n * 7, n * 7 + 12, n, f"s{n}") for n in range(2, MOST_DELTAS + 4)]
    for batch in batches:
        upsert_snapshot(store, "orders", batch, "orderid")
        assert len(store.parts("orders")) <= MOST_DELTAS
    upsert_snapshot(store, "orders", batches[3], "orderid")  # an old run again
    whole = batches[0]
    for batch in batches[1:]:
        whole = whole.union(batch)
    assert_same_rows(store.current("orders").collect(), latest_records(whole, "orderid").collect())
    assert len(store.parts("orders")) == 1 + (MOST_DELTAS + 2) % MOST_DELTAS
    large = orders(spark, 0, 1500, 99, "late")
    upsert_snapshot(store, "orders", large, "orderid")
    assert len(store.parts("orders")) == 1 and store.head("orders")["row_count"] == 2000


@pytest.mark.parametrize("loaded_before", [False, True])
def test_an_append_stopped_before_its_log_line_is_repeated_safely(spark, store, monkeypatch, loaded_before):
    profiles = read_table(spark, data_dir("odd"), "customer_profiles")
    if loaded_before:
        append_load(store, "profiles", profiles.filter("load_id % 2 = 0"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(SnapshotStore, "log_version", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            append_load(store, "profiles", profiles)
    for _ in range(2):
        assert_same_rows(append_load(store, "profiles", profiles).collect(), profiles.collect())
    assert store.head("profiles")["row_count"] == profiles.count()
    assert len(store.parts("profiles")) == 1 + loaded_before


def test_nothing_landed_yet(spark, store):
    empty = orders(spark, 0, 0, 1, "new")
    assert upsert_snapshot(store, "orders", empty, "orderid").count() == 0 and store.current("orders") is None
    assert append_load(store, "rows", empty).count() == 0 and store.current("rows") is None


def test_a_large_base_is_written_by_several_tasks(spark, store):
    upsert_snapshot(store, "orders", orders(spark, 0, 350_000, 1, "new"), "orderid")
    files = store.current("orders").groupBy(F.input_file_name()).count().collect()
    assert len(files) > 2 and max(row["count"] for row in files) < 175_000
