"""Stream tables stay in few folders, survive a stop at any write, and equal batch results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from vitrine.operators import clickstream as E
from vitrine.plans import jobs
from vitrine.session import new_run_dir
from vitrine.sources.ga4_files import stream_ga4_files
from vitrine.sources.tables import read_table
from vitrine.streaming import ga4_streams, parts
from vitrine.streaming.parts import BatchedTable


def sums(spark, root):
    return BatchedTable(spark, root, "k string, n bigint", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))


def test_many_batches_leave_few_folders(spark, monkeypatch):
    monkeypatch.setattr(parts, "FAN_IN", 3)
    table = sums(spark, new_run_dir(spark, "test-parts"))
    for batch in range(28):
        table.add(batch, spark.createDataFrame([(f"k{batch % 4}", 1), ("all", 1)], table.schema))
        assert len(table.parts()) <= 2 * 4
    assert [level for level, _ in table.parts()] == [3, 0]
    assert_same_rows(table.merge(table.read()).collect(), [("all", 28)] + [(f"k{i}", 7) for i in range(4)])


def test_a_batch_that_stopped_in_a_merge_is_replayed(spark, monkeypatch):
    monkeypatch.setattr(parts, "FAN_IN", 2)
    table = sums(spark, new_run_dir(spark, "test-replay"))
    rows = spark.createDataFrame([("a", 1)], table.schema)
    table.add(0, rows)
    before = table.parts()

    def stop(rows):
        raise RuntimeError("stopped")

    merge, table.merge = table.merge, stop
    with pytest.raises(RuntimeError, match="stopped"):
        table.add(1, rows)
    assert table.parts() == before
    table.merge = merge
    for _ in range(2):  # the second time as if the stream had stopped before it noted the batch
        table.add(1, rows)
        assert_same_rows(table.read().collect(), [("a", 2)])


def test_a_late_batch_opens_only_the_folders_of_its_files(spark, monkeypatch):
    monkeypatch.setattr(parts, "FAN_IN", 2)
    events = read_table(spark, data_dir("odd"), "ga4_events").filter("source_file < 'events_20250201'")
    run = new_run_dir(spark, "test-late-batch")
    roll_up = ga4_streams._traffic_batch(spark, run)
    late = F.coalesce(F.col("event_timestamp") % 50 == 0, F.lit(False))
    name = events.filter(late).agg(F.max("source_file")).first()[0]
    for batch_id, part in enumerate((~late, late & (F.col("source_file") != name), late & (F.col("source_file") == name))):
        for _ in range(1 + batch_id % 2):  # one batch is replayed
            roll_up(events.filter(part), batch_id)
    assert_same_rows(ga4_streams.read_traffic(spark, run).collect(), E.site_traffic(events).collect())
    ids = ga4_streams._ids(spark, run)
    touched = ids.read().filter(F.col("source_file") == name).select("bucket", "source_file").distinct().collect()
    found = ga4_streams.ids_of_files(ids, 2, touched)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", plan)
    opened = {r[0].split("bucket=")[1].split("/")[0] for r in found.select(F.input_file_name()).distinct().collect()}
    assert opened == {str(touched[0]["bucket"])}


def test_small_files_share_a_batch(spark, scratch):
    folder = f"{scratch}/many-files"
    rows = spark.range(6).selectExpr("cast(id as string) user_pseudo_id", "'events_20260101' source_file")
    for user in range(6):
        rows.filter(f"user_pseudo_id = '{user}'").coalesce(1).write.mode("append").parquet(f"{folder}/ga4_events.parquet")
    seen = []
    stream = jobs._event_stream(spark, folder).select("user_pseudo_id").writeStream.foreachBatch(lambda batch, _: seen.append(batch.count()))
    stream.option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert seen == [6]


def test_a_large_export_file_is_shared_out_between_tasks(spark, scratch, monkeypatch):
    folder, seen = f"{scratch}/one-large-file", []
    params = "array(named_struct('key', 'page', 'value', named_struct('int_value', '1')), named_struct('key', 'ga_session_id', 'value', named_struct('int_value', '7')))"
    made_up = spark.range(0, 20_000, 1, 1).selectExpr("id event_timestamp", "cast(id as string) user_pseudo_id", f"{params} event_params")
    made_up.write.option("compression", "gzip").json(folder)

    def record(*_):
        def look(batch, _):
            sizes = [row["count"] for row in batch.groupBy(F.spark_partition_id()).count().collect()]
            seen.append((sum(sizes), max(sizes), batch.select(E.session_id(), F.size("event_params")).distinct().collect()))
        return look

    monkeypatch.setattr(ga4_streams, "_traffic_batch", record)
    monkeypatch.setattr(ga4_streams, "_known_batch", lambda *_: lambda *_: None)
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        events = stream_ga4_files(spark, folder)
        ga4_streams.export_files_stream(events, spark.range(0), f"{folder}-tables", f"{folder}-checkpoint").awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    [(events, largest, sessions)] = seen
    assert events == 20_000 and largest < 10_000 and [tuple(row) for row in sessions] == [("7", 1)]
