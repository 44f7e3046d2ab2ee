"""Snapshots, incremental loads and streams: split runs equal one run, reruns
change nothing, and streams equal batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from vitrine.operators import clickstream as E
from vitrine.operators.snapshots import SnapshotStore, append_load, latest_records, upsert_snapshot
from vitrine.plans import ga4_loads, jobs
from vitrine.plans.ga4_loads import BehaviorLoad, SiteTrafficLoad
from vitrine.session import new_run_dir
from vitrine.sources.ga4_files import EventFiles, stream_ga4_files
from vitrine.sources.schemas import GA4_EVENTS
from vitrine.sources.tables import read_table
from vitrine.streaming.ga4_streams import (
    known_events_stream,
    read_behavior,
    read_kept,
    read_promotions,
    read_traffic,
    site_traffic_stream,
)

ODD = "odd"


def test_upsert_split_runs_equal_one_load_and_rerun_is_noop(spark):
    orders = read_table(spark, data_dir(ODD), "shop_orders")
    whole = latest_records(orders, "orderid").collect()
    store = SnapshotStore(spark, new_run_dir(spark, "test-upsert"))
    cuts = [30, 60, 90, 10**9]
    low = -1
    for cut in cuts:
        upsert_snapshot(store, "raw_orders", orders.filter((F.col("load_id") > low) & (F.col("load_id") <= cut)), "orderid")
        low = cut
    assert_same_rows(store.current("raw_orders").collect(), whole)
    versions = store.log("raw_orders").count()
    again = upsert_snapshot(store, "raw_orders", orders, "orderid")
    assert store.log("raw_orders").count() == versions
    assert_same_rows(again.collect(), whole)


def test_site_traffic_load_in_steps_equals_full_load(spark):
    events = read_table(spark, data_dir(ODD), "ga4_events")
    full = SiteTrafficLoad(spark, new_run_dir(spark, "test-traffic-full")).run(events).collect()
    stepped = SiteTrafficLoad(spark, new_run_dir(spark, "test-traffic-steps"))
    for _ in range(3):
        stepped.run(events, max_days=200)
    rows = stepped.run(events).collect()
    assert_same_rows(rows, full)
    assert_same_rows(full, E.site_traffic(events).collect())


def test_site_traffic_rerun_is_noop(spark):
    events = read_table(spark, data_dir(ODD), "ga4_events")
    load = SiteTrafficLoad(spark, new_run_dir(spark, "test-traffic-rerun"))
    first = load.run(events).collect()
    second = load.run(events).collect()
    assert_same_rows(second, first)


def test_bounded_backfill_reads_first_files_only(spark):
    events = read_table(spark, data_dir(ODD), "ga4_events")
    rows = jobs.ga4_bounded_backfill(spark, data_dir(ODD), max_days=5).collect()
    first5 = sorted(r[0] for r in events.select("source_file").distinct().collect())[:5]
    assert {r["source_file"] for r in rows} == set(first5)
    expected = E.site_traffic(events.filter(F.col("source_file").isin(first5))).collect()
    assert_same_rows(rows, expected)


def test_behavior_load_split_equals_one_run_and_force_reload(spark):
    folder = data_dir(ODD)
    events = read_table(spark, folder, "ga4_events")
    profiles = read_table(spark, folder, "customer_profiles")
    expected = E.customer_behavior(E.known_customer_events(events, profiles)).collect()
    load = BehaviorLoad(spark, new_run_dir(spark, "test-behavior"))
    for _ in range(3):
        load.run(events, profiles, max_days=250)
    assert_same_rows(load.run(events, profiles).collect(), expected)
    before = load.cursor()
    assert_same_rows(load.run(events, profiles).collect(), expected)
    assert load.cursor() == before
    assert_same_rows(load.run(events, profiles, force_reload=True).collect(), expected)


def test_customer_added_later_appears_only_after_force_reload(spark):
    folder = data_dir(ODD)
    events = read_table(spark, folder, "ga4_events")
    profiles = read_table(spark, folder, "customer_profiles")
    newcomer = profiles.filter(F.col("identity_userpseudoid") != "").select("identity_userpseudoid").first()[0]
    early = profiles.filter(F.col("identity_userpseudoid") != newcomer)
    load = BehaviorLoad(spark, new_run_dir(spark, "test-newcomer"))
    load.run(events, early)
    assert load.run(events, profiles).filter(F.col("user_pseudo_id") == newcomer).count() == 0
    reloaded = load.run(events, profiles, force_reload=True)
    assert reloaded.filter(F.col("user_pseudo_id") == newcomer).count() == 1


def test_streams_equal_batch(spark):
    folder = data_dir(ODD)
    events = read_table(spark, folder, "ga4_events")
    profiles = read_table(spark, folder, "customer_profiles")
    assert_same_rows(jobs.ga4_site_traffic_stream(spark, folder).collect(), E.site_traffic(events).collect())
    assert_same_rows(
        jobs.ga4_known_events_stream(spark, folder).collect(), E.known_customer_events(events, profiles).collect()
    )


def test_api_extract_load_counts(spark):
    folder = data_dir(ODD)
    rows = {r["entity"]: r for r in jobs.api_extract_load(spark, folder).collect()}
    orders = read_table(spark, folder, "shop_orders")
    assert rows["orders"]["records_read"] == orders.count()
    assert rows["orders"]["snapshot_rows"] == orders.select("orderid").distinct().count()
    profiles = read_table(spark, folder, "customer_profiles")
    assert rows["profiles"]["snapshot_rows"] == profiles.count()
    assert rows["categories"]["max_load_id"] == read_table(spark, folder, "product_categories").agg(F.max("load_id")).first()[0]


def test_new_run_dirs_are_distinct(spark):
    assert new_run_dir(spark, "x") != new_run_dir(spark, "x")


def test_loads_from_gzip_files_equal_loads_from_the_table(spark, scratch):
    import gzip
    import json
    import os

    folder = data_dir(ODD)
    events = read_table(spark, folder, "ga4_events")
    some = sorted(r[0] for r in events.select("source_file").distinct().collect())[:12]
    subset = events.filter(F.col("source_file").isin(some))
    export = os.path.join(scratch, "export")
    os.makedirs(export, exist_ok=True)
    for name in some:
        rows = subset.filter(F.col("source_file") == name).drop("source_file").toJSON().collect()
        with gzip.open(os.path.join(export, name), "wt", encoding="utf-8") as out:
            for line in rows:
                out.write(json.dumps(json.loads(line)) + "\n")
    files = EventFiles(spark, f"{export}/events_*.json.gz")
    assert files.names() == some
    run = new_run_dir(spark, "test-file-stream")
    site_traffic_stream(stream_ga4_files(spark, export, 5), run, f"{run}/_checkpoint").awaitTermination()
    assert_same_rows(read_traffic(spark, run).collect(), E.site_traffic(subset).collect())
    load = SiteTrafficLoad(spark, new_run_dir(spark, "test-files"))
    load.run(files, max_days=5)
    from_files = load.run(files)
    assert_same_rows(from_files.collect(), E.site_traffic(subset).collect())


def test_streams_take_files_in_parts_and_go_on_after_a_stop(spark, scratch):
    """Every export file arrives in three parts; the streams stop after the first and restart."""
    folder = data_dir(ODD)
    events = read_table(spark, folder, "ga4_events")
    profiles = read_table(spark, folder, "customer_profiles")
    landing, run = f"{scratch}/landing-parts", new_run_dir(spark, "test-streams")
    for part in range(3):
        rows = events.filter(F.pmod(F.xxhash64("event_timestamp", "user_pseudo_id"), F.lit(3)) == part)
        rows.coalesce(1).write.parquet(f"{landing}/part={part}")
        if part != 1:
            stream = spark.readStream.schema(GA4_EVENTS).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
            site_traffic_stream(stream, f"{run}/traffic", f"{run}/_traffic").awaitTermination()
            known_events_stream(stream, profiles, f"{run}/known", f"{run}/_known").awaitTermination()
    assert_same_rows(read_traffic(spark, f"{run}/traffic").collect(), E.site_traffic(events).collect())
    known = E.known_customer_events(events, profiles)
    assert_same_rows(read_kept(spark, f"{run}/known").collect(), known.collect())
    assert_same_rows(read_behavior(spark, f"{run}/known").collect(), E.customer_behavior(known).collect())
    assert_same_rows(read_promotions(spark, f"{run}/known").collect(), E.promotion_engagement(known).collect())


def test_behavior_load_merges_partials_and_keeps_earlier_results(spark, monkeypatch):
    monkeypatch.setattr(ga4_loads, "SEPARATE_RUNS", 2)
    folder = data_dir(ODD)
    events = read_table(spark, folder, "ga4_events")
    profiles = read_table(spark, folder, "customer_profiles")
    load = BehaviorLoad(spark, new_run_dir(spark, "test-merge"))
    first = load.run(events, profiles, max_days=200)
    before = first.collect()
    for _ in range(2):
        load.run(events, profiles, max_days=150)
    last = load.run(events, profiles)
    known = E.known_customer_events(events, profiles)
    assert_same_rows(last.collect(), E.customer_behavior(known).collect())
    assert_same_rows(load.promotion_engagement().collect(), E.promotion_engagement(known).collect())
    assert_same_rows(first.collect(), before)


def test_load_stopped_before_its_log_line_is_repeated(spark, monkeypatch):
    folder = data_dir(ODD)
    events = read_table(spark, folder, "ga4_events")
    load = SiteTrafficLoad(spark, new_run_dir(spark, "test-stopped"))

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(ga4_loads._RunLog, "append", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            load.run(events)
    assert load.rows().count() == 0
    assert_same_rows(load.run(events).collect(), E.site_traffic(events).collect())


def test_snapshots_take_later_pages_and_late_runs(spark):
    """A load split by page and a run that arrives late give the same tables as one full load."""
    folder = data_dir(ODD)
    orders, profiles = (read_table(spark, folder, t) for t in ("shop_orders", "customer_profiles"))
    store = SnapshotStore(spark, new_run_dir(spark, "test-late"))
    middle = orders.agg(F.percentile_approx("load_id", 0.5)).first()[0]
    late = F.col("load_id") == middle
    first_pages = F.col("page") <= 1
    for part in (~late & first_pages, ~late & ~first_pages, late, F.lit(True)):
        snapshot = upsert_snapshot(store, "late_orders", orders.filter(part), "orderid")
        appended = append_load(store, "late_profiles", profiles.filter(part))
    whole = latest_records(orders, "orderid")
    key = ["orderid", "load_id", "page", "position", "status"]
    assert_same_rows(snapshot.select(key).collect(), whole.select(key).collect())
    assert appended.count() == profiles.count()


def test_streams_read_a_table_stored_as_a_folder(spark):
    folder = new_run_dir(spark, "test-folder-table")
    for name in ("ga4_events", "customer_profiles"):
        rows = read_table(spark, data_dir("sf0.001"), name)
        if name == "customer_profiles":  # nobody is known yet
            rows = rows.filter("load_id < 0")
        rows.repartition(2).write.parquet(f"{folder}/{name}.parquet")
    assert jobs.ga4_site_traffic_stream(spark, folder).count() > 0
    assert jobs.ga4_known_events_stream(spark, folder).count() == 0
